"""Approximate profiles for very wide or very large tables (opt-in).

* distinct counts: HyperLogLog++ (``approx_count_distinct``) in one pass;
  columns whose estimate is small get an exact count in a second, cheap pass
  (their distinct values are few, so the aggregation is tiny);
* quartiles: ``percentile_approx`` (rank error 1/accuracy), values that occur;
* frequent values: Spark's frequent-items sketch (``approx_top_k``), which
  tracks a bounded number of values per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import field
from ..functions.values import num_value

DISTINCT_RSD = 0.01
EXACT_BELOW = 2_000
PERCENTILE_ACCURACY = 10_000
TRACKED_VALUES = 10_000


def approx_distinct(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, distinct_estimate) of non-null values; small columns exact."""
    spark = table.sparkSession
    est = table.agg(*[F.approx_count_distinct(field(c), DISTINCT_RSD).alias(c) for c in columns]).first()
    small = [c for c in columns if est[c] <= EXACT_BELOW]
    rows = [(c, float(est[c])) for c in columns if c not in small]
    out = spark.createDataFrame(rows, "column string, distinct_estimate double")
    if small:
        long = table.select(*map(field, small)).unpivot([], [field(c) for c in small], "column", "value").where(F.col("value").isNotNull())
        exact = long.distinct().groupBy("column").agg(
            F.count(F.lit(1)).cast("double").alias("distinct_estimate"))
        # A column with no non-null value has no group above; it still gets a row.
        listed = spark.createDataFrame([(c,) for c in small], "column string")
        empty = listed.join(exact, "column", "left_anti").select("column", F.lit(0.0).alias("distinct_estimate"))
        out = out.unionByName(exact).unionByName(empty)
    return out


def approx_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, valid_count, p25, p50, p75) of NUM values of each column."""
    spark = table.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, valid_count long, p25 double, p50 double, p75 double")
    aggs = []
    for i, c in enumerate(columns):
        v = num_value(field(c))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias(f"q{i}")]
    wide = table.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("valid_count"), F.col(f"q{i}")[0].alias("p25"),
                      F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*cells)))


def approx_top_values(table: DataFrame, columns: Sequence[str], limit: int = 10,
                      tracked: int = TRACKED_VALUES) -> DataFrame:
    """(column, rank, value, count_estimate): frequent values per column in one pass."""
    spark = table.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, rank int, value string, count_estimate long")
    quoted = {c: "`" + c.replace("`", "``") + "`" for c in columns}
    wide = table.agg(*[F.expr(f"approx_top_k({q}, {limit}, {tracked}) FILTER (WHERE {q} IS NOT NULL)").alias(f"top{i}")
                       for i, q in enumerate(quoted.values())])
    lists = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"top{i}").alias("top")) for i, c in enumerate(columns)])
    found = wide.select(F.inline(lists)).select("column", F.inline("top").alias("value", "count_estimate"))
    w = Window.partitionBy("column").orderBy(F.col("count_estimate").desc(), F.col("value").asc())
    return found.select("column", F.row_number().over(w).alias("rank"), "value", "count_estimate")
