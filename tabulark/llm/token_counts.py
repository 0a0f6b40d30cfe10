"""Token counts of texts from the lengths of their pieces, without shuffling pieces.

A text is cut before each run of blanks and around line breaks. A vocabulary in
which no entry holds a blank after another character or a line break never joins
pieces across such cuts, so the counts of the pieces add up to the count of the
text; ``cuts_are_safe`` checks this, and other models get whole texts.

Two tiers answer for a piece: a small table of frequent pieces, sent to all
workers as sorted hashes and lengths, then the worker's own cache, which encodes
each new piece once. The frequent table comes from a bounded sample of texts. It
only decides what is looked up first; every text is counted whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import hash_segments, hash_share, in_pieces, text_bytes

FREQUENT_PIECES = 65_536
SAMPLED_TEXTS = 1_000
#: Pieces a worker keeps before it starts its cache anew.
CACHED_PIECES = 1_000_000
_BLANK, _BREAK = 32, 10


def cuts_are_safe(model) -> bool:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = model.encode("  a b\tc \n ", out_type=str) and model.normalize("a  ﬁ b") == "▁a▁▁ﬁ▁b"
    return plain and not any(re.search("[^▁]▁|\n", p) for p in pieces)


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of the texts between ``bounds``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank, line = data == _BLANK, data == _BREAK
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    begins = begins[:-1]
    begins[1:] |= (blank[1:] & ~blank[:-1]) | (line[1:] != line[:-1])
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data))


def piece_length(model, piece: str) -> int:
    """Tokens of a piece inside a text. Encoding puts a blank in front of its input."""
    if piece[0] == " ":
        return len(model.encode(piece[1:])) if len(piece) > 1 else 1
    return len(model.encode("\n" + piece)) - 2


class PieceLengths:
    """Both tiers, for one worker process."""

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model_bytes)
        self.safe = cuts_are_safe(self.model)
        self.own: dict[int, int] = {}

    def counts(self, texts: pa.Array, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Tokens of each text; each text that is not empty starts with one added blank."""
        if not self.safe:
            return np.array([len(self.model.encode(t[1:])) for t in texts.to_pylist()], np.int64)
        data, bounds = text_bytes(texts)
        starts, ends = cut(data, bounds)
        if not len(starts):
            return np.zeros(len(texts), np.int64)
        hashes, first, inverse = np.unique(hash_segments(data, starts, ends), return_index=True, return_inverse=True)
        known, lengths = frequent
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        found = np.zeros(len(hashes), np.int64)
        found[hit] = lengths[at[hit]]
        if len(self.own) > CACHED_PIECES:
            self.own.clear()
        raw = data.tobytes()
        for k in np.flatnonzero(~hit):
            key = int(hashes[k])
            n = self.own.get(key)
            if n is None:
                n = self.own[key] = piece_length(self.model, raw[starts[first[k]] : ends[first[k]]].decode())
            found[k] = n
        sums = np.concatenate(([0], np.cumsum(found[inverse])))
        return np.diff(sums[np.searchsorted(starts, bounds)])


_lengths: dict[int, PieceLengths] = {}


def piece_lengths(model_bytes: bytes) -> PieceLengths:
    key = zlib.crc32(model_bytes)
    if key not in _lengths:
        _lengths.clear()
        _lengths[key] = PieceLengths(model_bytes)
    return _lengths[key]


def frequent_table(texts: list[str], model_bytes: bytes, size: int = FREQUENT_PIECES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token lengths of the most frequent pieces of ``texts``."""
    model = piece_lengths(model_bytes).model
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    starts, ends = cut(data, bounds)
    hashes, first, n = np.unique(hash_segments(data, starts, ends), return_index=True, return_counts=True)
    top = np.sort(np.argsort(-n, kind="stable")[:size])
    raw = data.tobytes()
    lengths = [piece_length(model, raw[starts[k] : ends[k]].decode()) for k in first[top]]
    return hashes[top], np.array(lengths, np.int64)


def _counted(model, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_lengths(model.value)
        for batch in in_pieces(batches, "text"):
            n = own.counts(batch.column("text"), frequent.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return task


def count_tokens(docs: DataFrame, model_bytes: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs`` (doc_id, text).

    ``model_bytes`` is the content of a sentencepiece model file. Null texts
    count as empty: 0 bytes and 0 tokens. Rows stay as they are, repeated or not.
    """
    sc = docs.sparkSession.sparkContext
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.when(text == "", "").otherwise(F.concat(F.lit(" "), F.replace(text, F.lit("▁"), F.lit(" ")))).alias("text"))
    n = max(docs.count(), 1)
    sample = texts.where(hash_share(min(1.0, SAMPLED_TEXTS / n), "doc_id")).select("text").limit(2 * SAMPLED_TEXTS)
    frequent = frequent_table([r.text for r in sample.collect()], model_bytes)
    counted = texts.mapInArrow(_counted(sc.broadcast(model_bytes), sc.broadcast(frequent)), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
