"""Shared pieces of the corpus jobs: session settings, work tables, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.session import configure, new_work_dir

#: Rows per Arrow batch: texts may be long, so batches stay small.
ROWS_PER_BATCH = 1000
#: Bytes hashed in one step; bounds the temporary arrays whatever the length of a text.
HASH_CHUNK = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def text_session(spark: SparkSession) -> SparkSession:
    """The package's session settings, with batches small enough for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The rows of ``df`` written once to the shared work folder and read back.

    Cuts the lineage: later jobs reread the files, also after lost executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_words(text: Column) -> Column:
    """Lower-case letters, marks and digits, words parted by one space; null becomes empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column without nulls, and the offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end); ranges ascend and are not empty."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_CHUNK, "right")))
        s, e = starts[first:last], ends[first:last]
        lengths = e - s
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _FACTOR))
        value = (data[np.repeat(s, lengths) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
        h = np.add.reduceat(value, begins)
        h ^= h >> np.uint64(31)
        h *= _MIX
        out[first:last] = h ^ (h >> np.uint64(29))
        first = last
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts made by ``plain_words``, and the word offsets of each text."""
    data, bounds = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    letter = data != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate(([False], letter[:-1]))))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.concatenate((letter[1:], [False])))) + 1
    return hash_segments(data, starts, ends), np.searchsorted(starts, bounds)


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def hash_share(share: Column | float, *keys: str) -> Column:
    """Rows whose key hash falls in a share of all hashes: a repeatable sample."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < share * float(1 << 30)
