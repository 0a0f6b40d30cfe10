"""Large CSV files read by many tasks each, whatever their cells hold.

A quoted cell may hold line breaks, so a task that starts in the middle of a file can't
tell by itself whether its first line begins a record. The files are therefore read in
byte ranges, twice:

1. Each range notes, for a start inside and outside of a quoted cell, where it ends and
   how many records begin in it. A running composition of these small rows tells how each
   range really starts and the number of its first record.
2. Each range is cut into records. Only the few that cross from one range into the next
   are put together by a shuffle.

Cells follow the rules of :mod:`tabulark.sources.uploads`, and so do the rows and outcomes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, ship_package
from .uploads import CELLS_A_FRAME, header_names, has_header_problem, row_cells, text_records

#: Up to this many byte ranges, their starts (about 100 bytes each) are sent to every task; more are joined with a shuffle.
SMALL_RANGE_TABLE = 1 << 18
_RANGE = ["file", "range"]
_ENDS = "file string, range long, open_0 boolean, open_1 boolean, records_0 long, records_1 long, utf8 boolean"
_RECORDS = "file string, range long, record long, whole boolean, text binary"
_CELLS = "file string, line long, column_pos int, column_name string, value string"


@dataclass(frozen=True)
class CsvFiles:
    """``rows``: file, line, column_pos, column_name, value. ``outcomes``: file, accepted, reason, data_rows."""

    rows: DataFrame
    outcomes: DataFrame


def open_after(line: bytes, inside: bool) -> bool:
    """Whether a quoted cell is open after this line, if one was (``inside``) or was not before it.

    A quote opens a cell only as its first character; elsewhere in an unquoted cell it is text.
    """
    at = 0
    while True:
        if inside:
            at = line.find(b'"', at) + 1
            if at == 0:
                return True
            if line[at:at + 1] == b'"':
                at += 1
                continue
            at = line.find(b",", at) + 1
            if at == 0:
                return False
        if line[at:at + 1] != b'"':
            at = line.find(b',"', at) + 1
            if at == 0:
                return False
        inside, at = True, at + 1


def _is_empty(line: bytes) -> bool:
    return line in (b"", b"\r")


def _is_utf8(line: bytes) -> bool:
    try:
        line.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _range_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "range", "open_0", "open_1", "records_0", "records_1", "utf8"]
    current, opened, records, utf8 = None, [False, True], [0, 0], True
    for batch in batches:
        done = []
        for file, start, line in zip(batch["file"], batch["range"], batch["line"]):
            if (file, start) != current:
                if current:
                    done.append((*current, *opened, *records, utf8))
                current, opened, records, utf8 = (file, start), [False, True], [0, 0], True
            utf8 = utf8 and (line.isascii() or _is_utf8(line))
            quoted, empty = b'"' in line, _is_empty(line)
            for k in (0, 1):
                records[k] += not opened[k] and not empty
                if quoted:
                    opened[k] = open_after(line, opened[k])
        yield pd.DataFrame(done, columns=columns)
    if current:
        yield pd.DataFrame([(*current, *opened, *records, utf8)], columns=columns)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "range", "record", "whole", "text"]
    current, inside, record, begun, parts = None, False, 0, False, []
    for batch in batches:
        done = []
        for file, start, line, starts_inside, before in zip(*[batch[c] for c in ("file", "range", "line", "inside", "before")]):
            if (file, start) != current:
                if parts:
                    done.append((*current, record, False, b"\n".join(parts)))
                current, inside, record, begun, parts = (file, start), starts_inside, before - 1, False, []
            if not inside:
                if _is_empty(line):
                    continue
                record, begun = record + 1, True
            parts.append(line)
            inside = open_after(line, inside) if b'"' in line else inside
            if not inside:
                done.append((file, start, record, begun, b"\n".join(parts).removesuffix(b"\r")))
                parts = []
        yield pd.DataFrame(done, columns=columns)
    if parts:
        yield pd.DataFrame([(*current, record, False, b"\n".join(parts))], columns=columns)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "line", "column_pos", "column_name", "value"]
    for batch in batches:
        cells = []
        for file, line, text, utf8, names in zip(*[batch[c] for c in ("file", "record", "text", "utf8", "names")]):
            record = text_records(text.decode("utf-8" if utf8 else "latin-1"))[0]
            cells += [(file, line, pos, name, cell or None) for pos, (name, cell) in enumerate(zip(names, row_cells(record, len(names))), start=1)]
            if len(cells) >= CELLS_A_FRAME:
                yield pd.DataFrame(cells, columns=columns)
                cells = []
        yield pd.DataFrame(cells, columns=columns)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        names = [header_names(text_records(text.decode("utf-8" if utf8 else "latin-1"))[0]) for text, utf8 in zip(batch["text"], batch["utf8"])]
        yield pd.DataFrame({"file": batch["file"], "names": names, "bad": [has_header_problem(n) for n in names]})


def range_starts(ends: DataFrame) -> DataFrame:
    """file, range, inside (starts in a quoted cell), before (records that begin earlier in the file) and utf8 (of the file)."""
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    # A range ends the same way for both starts, or keeps the start, or turns it round.
    turns = (F.col("open_0") & ~F.col("open_1")).cast("int")
    turned = ends.withColumn("turned", F.sum(turns).over(up_to_here) % 2)
    fixed = F.when(F.col("open_0") == F.col("open_1"), (F.col("open_0").cast("int") + F.col("turned")) % 2)
    inside = (F.coalesce(F.last(fixed, ignorenulls=True).over(earlier), F.lit(0)) + F.coalesce(F.last("turned").over(earlier), F.lit(0))) % 2
    begun = F.when(F.col("inside"), F.col("records_1")).otherwise(F.col("records_0"))
    return turned.withColumn("inside", inside == 1).select(
        *_RANGE, "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"),
        F.min("utf8").over(Window.partitionBy("file")).alias("utf8"))


def read_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Rows and outcomes of all CSV files below ``path``, each with a header row of its own.

    Records end with LF or CRLF. ``line`` counts a file's data records from 1. A file that
    isn't UTF-8 throughout is read as Latin-1. Files with fewer than two, blank or repeated
    headers (``bad_headers``) or without records below (``no_data_rows``) give no rows; files
    without any record are not listed. A cell that is opened and never closed takes the rest
    of its file.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("line"))
    folder = new_work_dir(spark, "csv-files")
    lines.select(*_RANGE, "line").mapInPandas(_range_ends, _ENDS).write.parquet(f"{folder}/ends")
    range_starts(spark.read.parquet(f"{folder}/ends")).write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")
    if starts.count() <= SMALL_RANGE_TABLE:
        placed = lines.join(F.broadcast(starts), _RANGE)
    else:
        placed = lines.join(starts, _RANGE).repartition(*_RANGE).sortWithinPartitions(*_RANGE, "at")
    placed.select(*_RANGE, "line", "inside", "before").mapInPandas(_cut, _RECORDS).write.parquet(f"{folder}/records")
    cut = spark.read.parquet(f"{folder}/records")

    pieces = F.sort_array(F.collect_list(F.struct("range", F.col("text").cast("string").alias("text"))))["text"]
    crossing = cut.where("not whole").groupBy("file", "record").agg(F.min("range").alias("range"), F.array_join(pieces, "\n").cast("binary").alias("text"))
    records = cut.where("whole").drop("whole").unionByName(crossing)
    first = records.where("record = 0").join(starts, _RANGE).select("file", "text", "utf8")
    first.mapInPandas(_headers, "file string, names array<string>, bad boolean").write.parquet(f"{folder}/headers")
    headers = spark.read.parquet(f"{folder}/headers")

    # Headers meet their rows by range, so the rows of one large file stay spread over tasks.
    known = starts.join(headers.where("not bad"), "file").select(*_RANGE, "utf8", "names")
    rows = records.where("record > 0").join(known, _RANGE).select("file", "record", "text", "utf8", "names").mapInPandas(_decoded, _CELLS)
    counts = cut.groupBy("file").agg(F.max("record").alias("n"))
    reason = F.when(F.col("bad"), "bad_headers").when(F.col("n") == 0, "no_data_rows")
    outcomes = headers.join(counts, "file").select("file", reason.isNull().alias("accepted"), reason.alias("reason"), F.when(reason.isNull(), F.col("n")).alias("data_rows"))
    return CsvFiles(rows, outcomes)
