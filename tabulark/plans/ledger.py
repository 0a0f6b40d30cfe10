"""Standard jobs over the sales export table (``ledger_rows``).

Each job takes the Spark session and the folder holding the source tables
and returns a DataFrame. They share one :class:`~tabulark.plans.runs.TextRun`
per source, so the table is staged and profiled once per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import date_day, date_value, kind_date, num_value
from ..operators import approx
from ..operators import profile as prof
from ..sources.staging import ROW_INDEX
from . import sqltext as sq
from .runs import TextRun, text_run

LEDGER = "ledger_rows"
LEDGER_KEYS = ("batch_id", "row_no")
NUMERIC_COLUMNS = ("quantity", "net_sales", "gross_sales", "cost", "gross_profit")
SAMPLE_ROWS = 1000

# Equivalent DuckDB SQL (over the source tables, used by the tests) for the jobs below.
STAGED_RUN_TABLE_SQL = sq.staged_ledger(with_index=True)
VALUE_HISTOGRAM_SQL = f"""
WITH s AS ({sq.staged_ledger()})
SELECT "column", value, COUNT(*) AS count
FROM ({sq.long_form(sq.LEDGER_DATA_COLUMNS)})
GROUP BY 1, 2
"""
NUMERIC_CELL_VALUE_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
l AS ({sq.long_form(NUMERIC_COLUMNS, "raw")})
SELECT "column", raw, {sq.num("raw")} AS value, COUNT(*) AS occurrences FROM l GROUP BY 1, 2
"""
_NAME_RULES = " UNION ALL ".join(
    f"SELECT '{c}' AS name, {i} AS position" for i, c in enumerate(sq.LEDGER_DATA_COLUMNS, start=1))
_SENSITIVE = " OR ".join(f"contains(trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_'), '{t}')"
                         for t in ("email", "e_mail", "phone", "mobile", "address", "password", "token", "secret",
                                   "ssn", "passport", "national_id", "credit_card"))
_DATE_HINT = " OR ".join(f"contains(lower(name), '{t}')" for t in ("date", "day", "month", "year", "period"))
_ID_HINT = "contains(lower(name), 'id') OR contains(lower(name), 'code')"


def profile_ctes(rows: str = "s") -> str:
    """CTEs s (staged), f (first 1,000 rows), h (histogram of ``rows``), st, c, r and k (kinds)."""
    return f"""
WITH s AS ({sq.staged_ledger(with_index=True)}),
f AS (SELECT * FROM s WHERE row_index < 1000),
h AS (SELECT "column", value, COUNT(*) AS n FROM ({sq.long_form(sq.LEDGER_DATA_COLUMNS, source=rows)}) GROUP BY 1, 2),
st AS (SELECT "column", SUM(n) AS rows_, SUM(CASE WHEN value IS NULL THEN n ELSE 0 END) AS nulls,
              COUNT(value) AS distinct_count,
              SUM(CASE WHEN value IS NOT NULL AND {sq.date("value", kind_layouts_only=True)} IS NOT NULL
                       THEN n ELSE 0 END) AS dates,
              SUM(CASE WHEN value IS NOT NULL AND ({sq.num("value")} IS NOT NULL
                       OR regexp_full_match(lower(value), '[+-]?(nan|inf|infinity)')) THEN n ELSE 0 END) AS nums,
              MIN(CAST({sq.date("value")} AS DATE)) AS min_day, MAX(CAST({sq.date("value")} AS DATE)) AS max_day
       FROM h GROUP BY 1),
c AS (SELECT name, position, ({_SENSITIVE}) AS sensitive, ({_DATE_HINT}) AS date_hint, ({_ID_HINT}) AS id_hint
      FROM ({_NAME_RULES})),
r AS (SELECT c.*, st.*, rows_ - nulls AS observed,
             CASE WHEN rows_ - nulls > 0 THEN dates / (rows_ - nulls) END AS date_ratio,
             CASE WHEN rows_ - nulls > 0 THEN nums / (rows_ - nulls) END AS numeric_ratio,
             CASE WHEN rows_ - nulls > 0 THEN distinct_count / (rows_ - nulls) END AS distinct_ratio
      FROM c JOIN st ON st."column" = c.name),
k AS (SELECT *, CASE WHEN sensitive THEN 'id' WHEN observed = 0 THEN 'unknown'
                     WHEN date_ratio >= 0.9 OR (date_hint AND date_ratio >= 0.5) THEN 'time'
                     WHEN numeric_ratio >= 0.95 THEN 'num'
                     WHEN id_hint AND distinct_ratio >= 0.9 THEN 'id' ELSE 'cat' END AS kind FROM r)
"""


_PROFILE_CTES = profile_ctes()
SAMPLED_PROFILE_SQL = profile_ctes("f") + f""",
b AS (SELECT "column", MIN(CAST(d AS DATE)) AS lo, MAX(CAST(d AS DATE)) AS hi
      FROM (SELECT "column", {sq.date("value")} AS d FROM ({sq.long_form(sq.LEDGER_DATA_COLUMNS)})) GROUP BY 1)
SELECT name AS "column", CAST(position AS INTEGER) AS position, kind, nulls AS null_count,
       ROUND(nulls / rows_, 4) AS null_ratio, distinct_count, sensitive,
       CASE WHEN kind = 'time' THEN b.lo END AS min_date, CASE WHEN kind = 'time' THEN b.hi END AS max_date,
       CASE WHEN (SELECT COUNT(*) FROM s) > 1000 THEN 'sampled' ELSE 'complete' END AS profile_status,
       LEAST((SELECT COUNT(*) FROM s), 1000) AS profiled_rows
FROM k LEFT JOIN b ON b."column" = k.name
"""
KIND_INFERENCE_SQL = _PROFILE_CTES + """
SELECT name AS "column", kind, observed, date_ratio, numeric_ratio, distinct_ratio FROM k
"""
COMPLETE_PROFILE_SQL = _PROFILE_CTES + """
SELECT name AS "column", CAST(position AS INTEGER) AS position, kind, nulls AS null_count,
       ROUND(nulls / rows_, 4) AS null_ratio, distinct_count, sensitive,
       CASE WHEN kind = 'time' THEN min_day END AS min_date, CASE WHEN kind = 'time' THEN max_day END AS max_date,
       'complete' AS profile_status
FROM k
"""
NUMERIC_SUMMARY_SQL = _PROFILE_CTES + f""",
l AS ({sq.long_form(sq.LEDGER_DATA_COLUMNS)}),
v AS (SELECT l."column", {sq.num("l.value")} AS x, l.value FROM l JOIN k ON k.name = l."column"
      WHERE k.kind = 'num' AND l.value IS NOT NULL)
SELECT "column", COUNT(x) AS valid_count, COUNT(*) - COUNT(x) AS invalid_count, MIN(x) AS min, MAX(x) AS max,
       ROUND(AVG(x), 6) AS mean, ROUND(MEDIAN(x), 6) AS median
FROM v GROUP BY 1
"""
TIME_COVERAGE_SQL = _PROFILE_CTES + f""",
l AS ({sq.long_form(sq.LEDGER_DATA_COLUMNS)}),
v AS (SELECT l."column", {sq.date("l.value")} AS t FROM l JOIN k ON k.name = l."column"
      WHERE k.kind = 'time' AND l.value IS NOT NULL)
SELECT "column", COUNT(t) AS valid_count, COUNT(*) - COUNT(t) AS invalid_count, MIN(t) AS first, MAX(t) AS last
FROM v GROUP BY 1
"""
TOP_CATEGORIES_SQL = _PROFILE_CTES + """
SELECT * FROM (
  SELECT h."column", CAST(row_number() OVER (PARTITION BY h."column" ORDER BY h.n DESC, h.value) AS INTEGER) AS rank,
         h.value, h.n AS count
  FROM h JOIN k ON k.name = h."column" WHERE k.kind = 'cat' AND h.value IS NOT NULL)
WHERE rank <= 10
"""
QUALITY_WARNINGS_SQL = _PROFILE_CTES + """
SELECT 'mostly_empty' AS code, name AS "column" FROM k WHERE ROUND(nulls / rows_, 4) >= 0.95
UNION ALL
SELECT 'mixed_units', 'quantity' FROM k
WHERE EXISTS (SELECT 1 FROM k WHERE lower(name) = 'quantity')
  AND lower(name) IN ('unit_of_measure', 'uom') AND distinct_count > 1
"""
DATE_CELL_VALUE_SQL = f"""
WITH s AS ({sq.staged_ledger()})
SELECT sale_date AS raw, {sq.date("sale_date")} AS ts, {sq.day("sale_date")} AS day,
       COALESCE({sq.date("sale_date", kind_layouts_only=True)} IS NOT NULL, FALSE) AS kind_date,
       COUNT(*) AS occurrences
FROM s GROUP BY sale_date
"""


def ledger_run(spark: SparkSession, source_dir: str) -> TextRun:
    return text_run(spark, f"{source_dir.rstrip('/')}/{LEDGER}.parquet", LEDGER_KEYS)


def staged_run_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged sales table: stripped cells, blank as null, 0-based row_index in line order."""
    return ledger_run(spark, source_dir).staged()


def staged_run_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ledger_run(spark, source_dir)
    run.staged()
    return spark.read.parquet(f"{run.folder}/metadata")


def value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of every distinct (column, value) of the 19 data columns; null is a value."""
    return ledger_run(spark, source_dir).histogram()


def kind_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind of each data column with the ratios that decided it."""
    k = ledger_run(spark, source_dir).kinds()
    return k.select("column", "kind", F.col("observed").cast("long").alias("observed"), "date_ratio", "numeric_ratio",
                    "distinct_ratio")


def complete_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind, nulls, distinct values and date bounds of every column over all rows."""
    return ledger_run(spark, source_dir).profile("complete")


def sampled_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the first 1,000 staged rows; date bounds still over all rows."""
    run = ledger_run(spark, source_dir)
    staged = run.staged()
    total = staged.count()
    if total <= SAMPLE_ROWS:
        return run.profile("complete").withColumn("profiled_rows", F.lit(total).cast("long"))
    first = staged.where(F.col(ROW_INDEX) < SAMPLE_ROWS)
    catalog = prof.column_catalog(spark, run.data_columns)
    kinds = prof.infer_kinds(prof.column_stats(prof.value_histogram(first, run.data_columns)), catalog)
    sampled = prof.profile_from_stats(kinds, "sampled").drop("min_date", "max_date")
    bounds = run.kinds().select("column", "kind", "first_ts", "last_ts")
    out = sampled.join(bounds.select("column", "first_ts", "last_ts"), "column")
    is_time = F.col("kind") == "time"
    return out.select("column", "position", "kind", "null_count", "null_ratio", "distinct_count", "sensitive",
                      F.when(is_time, F.to_date("first_ts")).alias("min_date"),
                      F.when(is_time, F.to_date("last_ts")).alias("max_date"),
                      "profile_status", F.lit(SAMPLE_ROWS).cast("long").alias("profiled_rows"))


def quality_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearly empty columns and quantities that mix units, from the complete profile."""
    return prof.quality_warnings(complete_profile(spark, source_dir))


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """valid/invalid counts, min, max, mean and exact median of each num column."""
    run = ledger_run(spark, source_dir)
    medians = prof.numeric_medians(run.histogram())
    return prof.numeric_summary(run.kinds(), medians).drop("position")


def time_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """valid/invalid date counts with first and last timestamp of each time column."""
    return prof.time_coverage(ledger_run(spark, source_dir).kinds()).drop("position")


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent values of every cat column."""
    run = ledger_run(spark, source_dir)
    cats = run.kinds().where(F.col("kind") == "cat").select("column")
    return prof.top_values(run.histogram().join(F.broadcast(cats), "column"))


def eda_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploratory report of every non-sensitive column (first 100)."""
    run = ledger_run(spark, source_dir)
    hist = run.histogram()
    kinds = run.kinds()
    cats = kinds.where(F.col("kind") == "cat").select("column")
    top = prof.top_values(hist.join(F.broadcast(cats), "column"))
    return prof.eda_report(kinds, prof.numeric_medians(hist), top).drop("position")


def numeric_cell_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct numeric-column cell with its NUM reading and its row count."""
    hist = ledger_run(spark, source_dir).histogram().where(F.col("column").isin(*NUMERIC_COLUMNS))
    return hist.select("column", F.col("value").alias("raw"), num_value(F.col("value")).alias("value"),
                       F.col("count").alias("occurrences"))


def date_cell_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct sale_date text with its DATE reading."""
    hist = ledger_run(spark, source_dir).histogram().where(F.col("column") == "sale_date")
    raw = F.col("value")
    return hist.select(raw.alias("raw"), date_value(raw).alias("ts"), date_day(raw).alias("day"),
                       F.when(raw.isNotNull(), kind_date(raw)).otherwise(F.lit(False)).alias("kind_date"),
                       F.col("count").alias("occurrences"))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts of every column (exact for small ones), in one pass."""
    run = ledger_run(spark, source_dir)
    return approx.approx_distinct(run.staged(), run.data_columns)


def approx_median_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and exact valid counts of each num column."""
    run = ledger_run(spark, source_dir)
    nums = [c for c, k in run.info().kinds.items() if k == "num"]
    return approx.approx_quartiles(run.texts(), nums)


def approx_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate ten most frequent values of every cat column, with bounded memory per task."""
    run = ledger_run(spark, source_dir)
    cats = [c for c, k in run.info().kinds.items() if k == "cat"]
    return approx.approx_top_values(run.staged(), cats)
