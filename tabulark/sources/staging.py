"""Staging a text table once as a clean run table with a stable row ordinal.

A run table keeps every row of its source (repeats included) with each data
cell stripped of surrounding white space and blank cells as null, plus a
0-based ``row_index`` in the source's line order. It is written once as
Parquet, with a one-row metadata table beside it, and every later job reads
it back: filters on ``row_index`` (first rows, previews) then prune Parquet
row groups instead of re-sorting the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import field
from ..functions.values import strip_cell
from ..operators.ordinals import ordinal_name, with_line_ordinals, with_positions

ROW_INDEX = ordinal_name(())


def stage_cells(raw: DataFrame, data_columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Strip every data cell and turn blank cells into null; ``keep`` columns pass unchanged."""
    return raw.select(*[F.col(k) for k in keep], *[strip_cell(field(c)).alias(c) for c in data_columns])


def stage_with_row_index(raw: DataFrame, order: Sequence[str], data_columns: Sequence[str]) -> DataFrame:
    """Staged cells plus ``row_index``: 0-based position in ascending ``order``.

    With (file, integer line) keys the ordinal is computed per block of lines
    (:func:`~tabulark.operators.ordinals.with_line_ordinals`); any other order
    uses distributed positions. Either way a source file holding a large share
    of all lines is numbered by many tasks, and every task's rows come in order.
    """
    ordinal = ordinal_name(data_columns)
    integral = all(isinstance(raw.schema[c].dataType, (T.IntegerType, T.LongType)) for c in order[1:2])
    if len(order) == 2 and integral:
        numbered = with_line_ordinals(raw, order[0], order[1], name=ordinal)
    else:
        numbered = with_positions(raw, [F.col(c).asc() for c in order], name="__pos").withColumn(
            ordinal, F.col("__pos") - 1).sortWithinPartitions(ordinal)
    return numbered.select(ordinal, *order, *[strip_cell(field(c)).alias(c) for c in data_columns])


def write_staged(staged: DataFrame, path: str, source_name: str, source_type: str,
                 data_columns: Sequence[str]) -> DataFrame:
    """Write the staged table and its metadata row; return the metadata."""
    spark = staged.sparkSession
    staged.write.mode("errorifexists").parquet(f"{path}/table")
    rows = spark.read.parquet(f"{path}/table").count()
    meta = spark.createDataFrame(
        [(source_name, source_type, rows, len(data_columns))],
        "source_name string, source_type string, row_count bigint, column_count int",
    )
    meta.write.mode("errorifexists").parquet(f"{path}/metadata")
    return spark.read.parquet(f"{path}/metadata")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/table")


def read_staged_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/metadata")
