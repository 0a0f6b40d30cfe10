"""Encode texts with a sentencepiece model, keep the place of every piece, and decode them.

A model first rewrites a text by its character map: at each place the longest key that the
text begins with gives way to its replacement. Then blanks are escaped and, for some models,
squeezed. This module does both itself and records from which bytes of the text each byte
of the result comes. The pieces found in the rewritten text are projected back along this
record, so every piece has a span of bytes in the original text, whatever was rewritten.

The merges are the library's, under a copy of the model that rewrites nothing. Most
vocabularies have no entry with a blank behind another character or with a line break;
then no piece crosses such a place, and the parts between them are encoded once for each
worker. Other models get whole texts.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import in_pieces, text_session

BLANK = "▁"
#: Parts that a worker remembers, and their greatest length.
REMEMBERED, LONGEST = 300_000, 64
ENCODED = "ids array<int>, starts array<int>, ends array<int>"


def replacements(compiled: bytes) -> dict[str, str]:
    """Keys and values of a compiled character map.

    The map is the byte length of a double-array trie, the trie over the keys' UTF-8
    bytes, and the values, each ended by a zero byte. A trie unit holds its label in the
    lowest byte, a leaf flag in bit 8 and the offset of its children above; the unit of a
    leaf's value has the top bit set.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, values = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    below = np.arange(len(units)) ^ ((units >> 10) << ((units & (1 << 9)) >> 6))
    labels, found = np.arange(1, 256), {}
    open_nodes = [(int(below[0]), b"")]
    while open_nodes:
        base, key = open_nodes.pop()
        at = base ^ labels
        inside = at < len(units)
        for k in at[inside][(units[at[inside]] & 0x800000FF) == labels[inside]].tolist():
            own = key + bytes([k ^ base])
            if units[k] >> 8 & 1:
                start = int(units[below[k]]) & 0x7FFFFFFF
                found[own.decode()] = values[start : values.index(b"\0", start)].decode()
            open_nodes.append((int(below[k]), own))
    return found


class CharacterMap:
    """Rewrites texts by the longest key at each place."""

    def __init__(self, keys: dict[str, str]):
        self.keys, self.longest = keys, max(map(len, keys), default=0)
        single = "".join(map(re.escape, (k for k in keys if len(k) == 1)))
        first, second = ("".join(map(re.escape, {k[at] for k in keys if len(k) > 1})) for at in (0, 1))
        ways = [f"[{single}]"] * bool(single) + [f"[{first}](?=[{second}])"] * bool(first)
        self.candidates = re.compile("|".join(ways)) if ways else None

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The rewritten text, and for each of its bytes the start and end of its source in the text's bytes."""
        parts, at = [], 0  # (text, bytes, source bytes or 0 if copied)
        for match in self.candidates.finditer(text) if self.candidates else ():
            k = match.start()
            if k < at:
                continue
            key = next((text[k : k + n] for n in range(self.longest, 0, -1) if text[k : k + n] in self.keys), None)
            if key is not None:
                parts += [(text[at:k], 0), (self.keys[key], len(key.encode()))]
                at = k + len(key)
        parts.append((text[at:], 0))
        size = np.array([len(part.encode()) for part, _ in parts])
        source = np.array([n for _, n in parts])
        begin = np.cumsum(np.where(source, source, size)) - np.where(source, source, size)
        part, place = np.repeat(np.arange(len(parts)), size), np.arange(int(size.sum()))
        start = begin[part] + np.where(source[part], 0, place - (np.cumsum(size) - size)[part])
        return "".join(part for part, _ in parts), start, start + np.where(source[part], source[part], 1)


class PartCodes(dict):
    """For each part of a text its ids, each followed by the number of bytes that it covers."""

    def __init__(self, model):
        self.model, self.unknown = model, model.unk_id()
        self.pairs = [struct.pack("<ii", k, 1 if model.is_byte(k) else len(model.id_to_piece(k).encode())) for k in range(model.get_piece_size())]

    def __missing__(self, part: str) -> bytes:
        ids = self.model.encode(part)
        if self.unknown in ids:  # these cover what they stand for
            found = b"".join(struct.pack("<ii", p.id, len(p.surface.encode())) for p in self.model.encode(part, return_type="proto").pieces)
        else:
            found = b"".join([self.pairs[k] for k in ids])
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = found
        return found


class PieceCodec:
    """One model: ids and spans of texts, and texts of ids."""

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_proto=model_bytes)
        model = ModelProto.FromString(model_bytes)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put blanks behind words are not supported")
        rules = model.normalizer_spec
        self.prefix, self.squeeze, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        own = {p.piece: p.piece for p in model.pieces if p.type == ModelProto.SentencePiece.USER_DEFINED}
        self.map = CharacterMap(replacements(rules.precompiled_charsmap) | own)
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
        self.plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        crossing = any(re.search(f"[^{BLANK}]{BLANK}|\n", p.piece) for p in model.pieces)
        self.parts = re.compile("(?s).+" if crossing else f"\n+|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        self.known = PartCodes(self.plain)

    def rewritten(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text as the model sees it, with the source of each of its bytes."""
        if self.map.candidates:
            shown, start, end = self.map(text)
        else:
            shown, start = text, np.arange(len(text.encode()))
            end = start + 1
        raw = np.frombuffer(shown.encode(), np.uint8)
        if self.squeeze:
            blank = raw == 32
            kept = ~blank | np.concatenate(([False], ~blank[:-1])) & (np.arange(len(raw)) < len(shown.encode().rstrip(b" ")))
            start, end, raw = start[kept], end[kept], raw[kept]
            shown = raw.tobytes().decode()
        if not len(raw):
            return "", start, end
        if self.escape:
            width = np.where(raw == 32, len(BLANK.encode()), 1)
            shown, start, end = shown.replace(" ", BLANK), np.repeat(start, width), np.repeat(end, width)
        if self.prefix:
            mark = BLANK if self.escape else " "
            before = np.full(len(mark.encode()), start[0])
            shown, start, end = mark + shown, np.concatenate((before, start)), np.concatenate((before, end))
        return shown, start, end

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text, and the first byte and the byte behind the last of each piece's source.

        A piece made only of the blank that models put in front has an empty span.
        """
        shown, start, end = self.rewritten(text)
        ids, size = np.frombuffer(b"".join(map(self.known.__getitem__, self.parts.findall(shown))), "<i4").reshape(-1, 2).T
        behind = np.cumsum(size, dtype=np.int64)
        return ids, start[behind - size], end[behind - 1]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_codecs: dict[int, PieceCodec] = {}


def codec(model_bytes: bytes) -> PieceCodec:
    """The model's codec in this process, made once."""
    key = zlib.crc32(model_bytes)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model_bytes)
    return _codecs[key]


def _texts(docs: DataFrame) -> DataFrame:
    text_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def encode(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """doc_id, ids, starts and ends (byte spans in the text) of every row of ``docs`` (doc_id, text).

    Null texts count as empty and have no pieces. Rows stay as they are, repeated or not;
    other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in (b for whole in batches for b in in_pieces([whole], "text", 1 << 20)):
            found = [own.encode(text) for text in batch.column("text").to_pylist()]
            lists = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    return _texts(docs).mapInArrow(task, f"doc_id long, {ENCODED}")


def decode(encoded: DataFrame, model_bytes: bytes) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, ids); null ids give an empty text."""
    model = text_session(encoded.sparkSession).sparkContext.broadcast(model_bytes)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            texts = [own.decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(task, "doc_id long, text string")


def round_trips(docs: DataFrame, model_bytes: bytes, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and decode again, in one pass; only digests leave the task.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a blank), decoded_sha256 and
    covered_bytes: how many bytes of the text lie in the span of some piece.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def digests(own: PieceCodec, text: str) -> tuple[int, str, str, int]:
        ids, starts, ends = own.encode(text)
        listed = [*ids.tolist(), end_id]
        reached = np.maximum.accumulate(ends) if len(ends) else ends
        covered = int((reached - np.maximum(starts, np.concatenate(([0], reached[:-1])))).clip(0).sum()) if len(ends) else 0
        return len(listed), hashlib.sha256(" ".join(map(str, listed)).encode()).hexdigest(), hashlib.sha256(own.decode(listed).encode()).hexdigest(), covered

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            found = [digests(own, text.as_py()) for text in batch.column("text")]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return _texts(docs).mapInArrow(task, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
