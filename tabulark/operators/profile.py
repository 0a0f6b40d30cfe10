"""Column profiles from one value histogram.

The histogram counts every distinct (column, value) pair of a text table in a
single scan and a single shuffle: the table is unpivoted to long form and
aggregated, with map-side partial aggregation absorbing frequent values.
Every per-column fact — kind, null and distinct counts, date bounds, number
summaries, frequent values, value lists — is then an aggregation over the
histogram, which is never larger than the table and usually far smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import DATE_NAME_HINTS, ID_NAME_HINTS, field, is_sensitive_col, is_sensitive_name
from ..functions.values import date_value, kind_date, num_value, numeric_like
from .ordinals import with_running_total

KINDS = ("time", "num", "cat", "id", "unknown")
MOSTLY_EMPTY_RATIO = 0.95
TOP_VALUES = 10


def value_histogram(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count) for every distinct cell of every column; null is a value."""
    long = table.select(*[field(c).cast("string").alias(c) for c in columns]).unpivot(
        [], [field(c) for c in columns], "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def column_catalog(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Schema metadata: one row per column with its position and name-based flags."""
    rows = []
    for i, name in enumerate(columns, start=1):
        lower = name.lower()
        rows.append((name, i, is_sensitive_name(name), any(h in lower for h in DATE_NAME_HINTS),
                     any(h in lower for h in ID_NAME_HINTS)))
    return spark.createDataFrame(rows, "column string, position int, sensitive boolean, date_hint boolean, id_hint boolean")


def column_stats(histogram: DataFrame, keys: Sequence[str] = ("column",)) -> DataFrame:
    """Per-column counts and typed bounds, all from one aggregation over the histogram."""
    v, n = F.col("value"), F.col("count")
    num = num_value(v)
    ts = date_value(v)
    return histogram.groupBy(*keys).agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_count"),
        F.count(v).alias("distinct_count"),
        F.sum(F.when(v.isNotNull() & kind_date(v), n).otherwise(0)).alias("date_like"),
        F.sum(F.when(v.isNotNull() & numeric_like(v), n).otherwise(0)).alias("number_like"),
        F.sum(F.when(num.isNotNull(), n).otherwise(0)).alias("num_valid"),
        F.min(num).alias("num_min"),
        F.max(num).alias("num_max"),
        F.sum(num * n).alias("num_sum"),
        F.sum(F.when(ts.isNotNull(), n).otherwise(0)).alias("date_valid"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def infer_kinds(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kind of each column by the first rule that holds.

    sensitive name → id; nothing observed → unknown; ≥ 90 % dates, or a date
    word in the name and ≥ 50 % dates → time; ≥ 95 % numbers → num; an id or
    code word in the name and ≥ 90 % distinct → id; otherwise cat.
    """
    return with_kind(catalog.join(stats, "column", "left"))


def name_flags(name: Column) -> list[Column]:
    """sensitive, date_hint and id_hint of a column-name expression (for names known only as data)."""
    lower = F.lower(F.coalesce(name, F.lit("")))
    date_hint = F.lit(False)
    for h in DATE_NAME_HINTS:
        date_hint = date_hint | lower.contains(h)
    id_hint = F.lit(False)
    for h in ID_NAME_HINTS:
        id_hint = id_hint | lower.contains(h)
    return [is_sensitive_col(name).alias("sensitive"), date_hint.alias("date_hint"), id_hint.alias("id_hint")]


def with_kind(s: DataFrame) -> DataFrame:
    """Add observed, the three ratios and kind to rows of column stats joined with name flags."""
    rows = F.coalesce(F.col("rows"), F.lit(0))
    observed = rows - F.coalesce(F.col("null_count"), F.lit(0))

    def ratio(c: str):
        return F.when(observed > 0, F.coalesce(F.col(c), F.lit(0)) / observed)

    s = (s.withColumn("observed", observed)
         .withColumn("date_ratio", ratio("date_like"))
         .withColumn("numeric_ratio", ratio("number_like"))
         .withColumn("distinct_ratio", ratio("distinct_count")))
    kind = (F.when(F.col("sensitive"), "id")
            .when(F.col("observed") == 0, "unknown")
            .when((F.col("date_ratio") >= 0.9) | (F.col("date_hint") & (F.col("date_ratio") >= 0.5)), "time")
            .when(F.col("numeric_ratio") >= 0.95, "num")
            .when(F.col("id_hint") & (F.col("distinct_ratio") >= 0.9), "id")
            .otherwise("cat"))
    return s.withColumn("kind", kind)


def profile_from_stats(kinds: DataFrame, status: str | None = None) -> DataFrame:
    """complete-profile columns from :func:`infer_kinds` output."""
    rows = F.coalesce(F.col("rows"), F.lit(0))
    nulls = F.coalesce(F.col("null_count"), F.lit(0))
    is_time = F.col("kind") == "time"
    out = kinds.select(
        "column", "position", "kind",
        nulls.cast("long").alias("null_count"),
        F.when(rows > 0, F.round(nulls / rows, 4)).otherwise(F.lit(0.0)).alias("null_ratio"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        "sensitive",
        F.when(is_time, F.to_date("first_ts")).alias("min_date"),
        F.when(is_time, F.to_date("last_ts")).alias("max_date"),
    )
    if status is not None:
        out = out.withColumn("profile_status", F.lit(status))
    return out


def quality_warnings(profile: DataFrame, sampled: bool = False) -> DataFrame:
    """mostly_empty per nearly empty column; mixed_units for quantity; sampled notice."""
    spark = profile.sparkSession
    mostly_empty = profile.where(F.col("null_ratio") >= MOSTLY_EMPTY_RATIO).select(
        F.lit("mostly_empty").alias("code"), F.col("column"))
    has_quantity = profile.where(F.lower("column") == "quantity").select(F.lit(1).alias("k")).limit(1)
    multi_unit = profile.where(F.lower("column").isin("unit_of_measure", "uom") & (F.col("distinct_count") > 1)).select(
        F.lit(1).alias("k")).limit(1)
    mixed = has_quantity.join(multi_unit, "k").select(F.lit("mixed_units").alias("code"), F.lit("quantity").alias("column"))
    out = mostly_empty.unionByName(mixed)
    if sampled:
        out = out.unionByName(spark.createDataFrame([("sampled", None)], "code string, column string"))
    return out


def numeric_medians(histogram: DataFrame) -> DataFrame:
    """Exact median of NUM per column, from the histogram, without one-task sorting.

    Values are regrouped by number (``1,234.5`` and ``1234.5`` are one value),
    a distributed weighted running count finds the value(s) at the middle
    rank(s), and an even count averages the two middle values.
    """
    nums = (histogram.select("column", num_value(F.col("value")).alias("v"), "count")
            .where(F.col("v").isNotNull())
            .groupBy("column", "v").agg(F.sum("count").alias("w")))
    totals = nums.groupBy("column").agg(F.sum("w").alias("n"))
    ranked = with_running_total(nums, [F.col("v").asc()], "w", group=["column"], name="before")
    ranked = ranked.join(F.broadcast(totals), "column")
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def covers(k):
        return (F.col("before") < k) & (k <= F.col("before") + F.col("w"))

    picked = ranked.where(covers(lo) | covers(hi))
    return picked.groupBy("column").agg(
        F.round((F.max(F.when(covers(lo), F.col("v"))) + F.max(F.when(covers(hi), F.col("v")))) / 2, 6).alias("median"))


def numeric_summary(kinds: DataFrame, medians: DataFrame) -> DataFrame:
    """valid/invalid counts, min, max, mean (6 dp), exact median (6 dp) per num column."""
    s = kinds.where(F.col("kind") == "num").join(medians, "column", "left")
    observed = F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("null_count"), F.lit(0))
    valid = F.coalesce(F.col("num_valid"), F.lit(0))
    has = valid > 0
    return s.select(
        "column", "position",
        valid.cast("long").alias("valid_count"),
        (observed - valid).cast("long").alias("invalid_count"),
        F.when(has, F.col("num_min")).alias("min"),
        F.when(has, F.col("num_max")).alias("max"),
        F.when(has, F.round(F.col("num_sum") / valid, 6)).alias("mean"),
        F.when(has, F.col("median")).alias("median"),
    )


def time_coverage(kinds: DataFrame) -> DataFrame:
    """valid/invalid date counts and first/last timestamp per time column."""
    observed = F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("null_count"), F.lit(0))
    valid = F.coalesce(F.col("date_valid"), F.lit(0))
    return kinds.where(F.col("kind") == "time").select(
        "column", "position",
        valid.cast("long").alias("valid_count"),
        (observed - valid).cast("long").alias("invalid_count"),
        F.col("first_ts").alias("first"),
        F.col("last_ts").alias("last"),
    )


def top_values(histogram: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """The ``limit`` most frequent non-null values per column: count desc, value asc.

    ``row_number() <= limit`` lets Spark keep only the top rows of each
    column inside every task before the shuffle (a window group limit).
    """
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return (histogram.where(F.col("value").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select("column", F.col("rank").cast("int").alias("rank"), "value", "count"))


def eda_report(kinds: DataFrame, medians: DataFrame, top: DataFrame, max_columns: int = 100) -> DataFrame:
    """Per safe column: counts and ratios, plus number, time or top-value detail by kind."""
    safe = kinds.where(~F.col("sensitive"))
    first = Window.orderBy("position")
    safe = safe.withColumn("__n", F.row_number().over(first)).where(F.col("__n") <= max_columns)
    rows = F.coalesce(F.col("rows"), F.lit(0))
    nulls = F.coalesce(F.col("null_count"), F.lit(0))
    non_null = rows - nulls
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0))
    tops = top.groupBy("column").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("__top"))
    s = safe.join(medians, "column", "left").join(tops, "column", "left")
    is_num, is_time, is_cat = (F.col("kind") == k for k in ("num", "time", "cat"))
    num_valid = F.coalesce(F.col("num_valid"), F.lit(0))
    date_valid = F.coalesce(F.col("date_valid"), F.lit(0))
    has_num = is_num & (num_valid > 0)
    top_list = F.transform(F.coalesce(F.col("__top"), F.array()), lambda x: F.struct(
        x["value"].alias("value"), x["count"].alias("count")))
    return s.select(
        "column", "position", "kind",
        non_null.cast("long").alias("non_null"),
        nulls.cast("long").alias("null_count"),
        F.when(rows > 0, F.round(nulls / rows, 4)).otherwise(F.lit(0.0)).alias("null_ratio"),
        distinct.cast("long").alias("distinct_count"),
        F.when(non_null > 0, F.round(distinct / non_null, 4)).otherwise(F.lit(0.0)).alias("distinct_ratio"),
        F.when(is_num, num_valid).when(is_time, date_valid).cast("long").alias("valid_count"),
        F.when(is_num, non_null - num_valid).when(is_time, non_null - date_valid).cast("long").alias("invalid_count"),
        F.when(has_num, F.col("num_min")).alias("min"),
        F.when(has_num, F.col("num_max")).alias("max"),
        F.when(has_num, F.round(F.col("num_sum") / num_valid, 6)).alias("mean"),
        F.when(has_num, F.col("median")).alias("median"),
        F.when(is_time, F.col("first_ts")).alias("first"),
        F.when(is_time, F.col("last_ts")).alias("last"),
        F.when(is_cat, top_list).alias("top"),
    )
