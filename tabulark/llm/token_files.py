"""Token files: frequency-ranked token ids in a byte-aligned variable-length code.

A file is a row of blocks of about BLOCK_IDS ids. A block lists its ids by falling
frequency and holds each token as its place in that list, so frequent tokens take
one byte. Two bits per token in separate control bytes give the length of its value
(1 to 4 bytes, little-endian); four tokens share a control byte, so a 256-row table
decodes them without a loop. A block has all that its reader needs.

Texts are sorted by document id over many tasks, then encoded and written in one
pass. Totals of the files, one row each, turn places in a file into places in the
whole corpus.

Texts are cut at blanks and line breaks before encoding. ``Tokenizer`` splits
there in any case when its pre-tokenizer drops white space; ``cuts_at_blanks``
checks this, and other tokenizers get whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.common import in_pieces, written

CONTROL_LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)
#: Words whose ids a worker keeps; later words beyond it are encoded each time.
CACHED_WORDS = 1_000_000
#: A block ends with the text that brings it to so many ids.
BLOCK_IDS = 1 << 21
BLOCKS = "file int, before long, n_tokens long, doc_ids array<long>, sizes array<long>, ids binary, control binary, data binary"


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of non-negative values below 2**32."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF) + (values > 0xFFFF).astype(np.int64) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    lengths = CONTROL_LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def cuts_at_blanks(tokenizer) -> bool:
    """Whether no token of this tokenizer depends on what stands across a blank."""
    probe = "it's Ünder 12 blanks, they're “all” cut!\nσς no  more"
    whole = tokenizer.encode(probe, add_special_tokens=False).ids
    parts = [i for w in probe.replace("\n", " ").split(" ") for i in tokenizer.encode(w, add_special_tokens=False).ids]
    return whole == parts and not tokenizer.encode(" \n", add_special_tokens=False).ids


#: Byte-level vocabularies write a byte as itself if it is printable in Latin-1, else as the next character from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
MARKS = frozenset(".,;:!?")
PROBES = ("the", "Über", "naïve,", "ÉTÉ.", "it!", "привет?", "日本", "straßenbahn;", "a:")


class WordIds(dict):
    """The ids of words as bytes, encoded on first use.

    Words of letters, with or without a mark behind them, go straight to the
    tokenizer's model, which takes a fifth of the time of a whole encoding. This
    needs a byte-level vocabulary that ignores case; PROBES show whether it has one.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cuts = cuts_at_blanks(self.tokenizer)
        self.straight = self.cuts
        self.straight = self.cuts and all(self._encoded(w) == self._whole(w) for w in PROBES)
        self.clear()

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _encoded(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1:] in MARKS else (word, "")
        letters = stem.lower()
        if not (self.straight and letters.isalpha() and "Σ" not in stem and is_normalized("NFC", stem)):
            return self._whole(word)
        if letters != word:
            return self[letters] + (self[mark] if mark else b"")
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._encoded(word)
        if len(self) < CACHED_WORDS and len(word) < 100:
            self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ") if self.cuts else [text]

    def text_ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), "<u4")


_word_ids: dict[int, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """One cache for each worker process and tokenizer, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _word_ids:
        _word_ids.clear()
        _word_ids[key] = WordIds(definition)
    return _word_ids[key]


def encode_block(tokens: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids of a block by falling frequency, and the control and data bytes of its tokens."""
    counts = np.bincount(tokens)
    ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    places = np.zeros(len(counts), "<u4")
    places[ids] = np.arange(len(ids), dtype="<u4")
    return ids.astype("<u4").tobytes(), *encode_values(places[tokens])


def _encoded(shared, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, file, before, end = word_ids(shared.value), TaskContext.get().partitionId(), 0, np.array([end_id], "<u4")
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            row = {"file": file, "before": before, "n_tokens": len(tokens), "doc_ids": doc_ids, "sizes": [len(t) for t in held]}
            return pa.RecordBatch.from_pylist([row | dict(zip(("ids", "control", "data"), encode_block(tokens), strict=True))], schema)

        schema = pa.schema([("file", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        size = 0
        for batch in in_pieces(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                held.append(np.concatenate((cache.text_ids(text), end)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, doc_ids, held = before + size, 0, [], []
        if held:
            yield block()

    return task


def write_token_files(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode ``text`` of all rows of ``docs`` (doc_id, text) in ascending doc_id order; returns the written blocks.

    ``definition`` is the content of a tokenizers JSON file. Null texts count as
    empty and hold the end id alone; null ids come first; rows with one id keep
    an order by text. An empty table gives no blocks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return written(ordered.mapInArrow(_encoded(docs.sparkSession.sparkContext.broadcast(definition), end_id), BLOCKS), "tokens", compression="none")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
            tokens = np.frombuffer(block["ids"], "<u4")[decode_values(block["control"], block["data"], block["n_tokens"])]
            ends = np.cumsum(block["sizes"])
            starts = ends - block["sizes"]
            sums = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            columns = [pa.array(block["doc_ids"], pa.int64()), pa.array([block["file"]] * len(sums), pa.int32()), pa.array(block["before"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "before", "n_tokens", "ids_crc32"])


def read_index(blocks: DataFrame) -> DataFrame:
    """Decode the files: doc_id, start (ids before the text in the corpus), n_tokens, ids_crc32."""
    totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))  # a row for each file
    read = blocks.mapInArrow(_decoded, "doc_id long, file int, before long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(offsets), "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
