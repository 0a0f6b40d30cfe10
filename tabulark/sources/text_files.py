"""Large text exports sharing one header, read by Spark's CSV reader as all-text columns.

Per-file decoding (:mod:`tabulark.sources.uploads`) suits many small uploads
with their own headers; one big export split over many files with the same
header is read here instead, in parallel splits. Every cell stays text; cells
are stripped and blank cells become null as in a staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import strip_cell


def header_problems(names: list[str]) -> str | None:
    """Why a header row cannot make a table: too few, blank or repeated names (case kept)."""
    stripped = [(n or "").strip() for n in names]
    if len(stripped) < 2:
        return "fewer than two headers"
    if any(n == "" for n in stripped):
        return "blank header"
    if len(set(stripped)) != len(stripped):
        return "repeated header"
    if len({n.lower() for n in stripped}) != len(stripped):
        return "headers differing only by case"
    return None


def read_text_table(spark: SparkSession, path: str, encoding: str = "UTF-8", multiline: bool = False) -> DataFrame:
    """All-text DataFrame of CSV files with one shared header row.

    ``multiline=True`` keeps quoted newlines inside a cell but reads each file
    in one task; leave it off for line-per-record exports so files split.
    Headers are validated before any row is read; a written table refuses
    names that differ only by case.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
              .option("encoding", encoding).option("multiLine", multiline).option("mode", "PERMISSIVE")
              .option("enforceSchema", False))
    header = reader.csv(path).columns
    problem = header_problems(header)
    if problem:
        raise ValueError(f"cannot read {path}: {problem}")
    table = reader.csv(path)
    return table.select(*[strip_cell(F.col(f"`{c}`")).alias(c.strip()) for c in table.columns])
