"""Explorer, export, drill-through, value-list, preview and filter jobs over the staged sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import is_sensitive_name
from ..operators import explorer as ex
from ..operators.filters import all_conditions, number_of, time_of
from ..operators.ordinals import with_positions
from ..session import new_work_dir
from ..specs import ChartSpec, DataQuery, DateScope, FilterSpec
from . import sqltext as sq
from .charts import run_spec
from .guard import scope_reason
from .ledger import ledger_run

# Equivalent DuckDB SQL (over the source tables, used by the tests) for the jobs below.
TEXT_EQUALITY_FILTER_SQL = f"""
WITH s AS ({sq.staged_ledger(with_index=True)})
SELECT row_index, channel, region FROM s WHERE channel = 'Online' AND region IS NOT NULL AND region <> 'North'
"""
NUMERIC_COMPARISON_FILTER_SQL = f"""
WITH s AS ({sq.staged_ledger(with_index=True)})
SELECT row_index, net_sales, {sq.num("net_sales")} AS amount FROM s WHERE {sq.num("net_sales")} >= 1000
"""
IN_LIST_FILTER_SQL = f"""
WITH s AS ({sq.staged_ledger(with_index=True)})
SELECT row_index, channel FROM s WHERE channel IN ('Online', 'Retail', 'Marketplace')
"""
DATE_RANGE_FILTER_SQL = f"""
WITH s AS ({sq.staged_ledger(with_index=True)})
SELECT row_index, sale_date, {sq.date("sale_date")} AS ts FROM s
WHERE {sq.date("sale_date")} BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
"""
MASKED_PREVIEW_SQL = f"""
WITH s AS ({sq.staged_ledger(with_index=True)})
SELECT * EXCLUDE (batch_id, row_no)
         REPLACE (CASE WHEN customer_email IS NOT NULL THEN '[masked]' END AS customer_email,
                  CASE WHEN customer_phone IS NOT NULL THEN '[masked]' END AS customer_phone)
FROM s WHERE row_index < 20
"""
_VISIBLE = [c for c in sq.LEDGER_DATA_COLUMNS if c not in ("customer_id", "customer_email", "customer_phone")]
_SEARCH = " OR ".join(f"contains(lower(COALESCE({c}, '')), 'lotus')" for c in _VISIBLE)
_TIES = ", ".join(f"lower({c}) NULLS LAST, {c} NULLS LAST" for c in _VISIBLE if c != "net_sales")
_EXPLORER_ORDERED = f"""
WITH s AS ({sq.staged_ledger()}),
m AS (SELECT {", ".join(_VISIBLE)} FROM s WHERE channel = 'Online' AND ({_SEARCH})),
o AS (SELECT row_number() OVER (ORDER BY {sq.num("net_sales")} IS NULL, {sq.num("net_sales")} DESC, {_TIES})
             AS position, * FROM m)
"""
EXPLORER_PAGE_SQL = _EXPLORER_ORDERED + """
SELECT o.*, t.total, GREATEST(1, CAST(ceil(t.total / 25.0) AS BIGINT)) AS page_count
FROM o, (SELECT COUNT(*) AS total FROM m) t WHERE position BETWEEN 51 AND 75 ORDER BY position
"""
_APOSTROPHE = "''''"
_NEUTRAL = ", ".join(
    f"CASE WHEN regexp_matches({c}, '^[=+@-]') THEN {_APOSTROPHE} || {c} ELSE {c} END AS {c}" for c in _VISIBLE)
FILTERED_CSV_EXPORT_SQL = _EXPLORER_ORDERED + f"""
SELECT position, {_NEUTRAL} FROM o ORDER BY position
"""
_DRILL_ROWS = f"""
WITH s AS ({sq.staged_ledger(with_index=True)}),
c AS (SELECT label FROM ({sq.ranked_chart("site_name", f"SUM({sq.num('net_sales')})", where="channel = 'Online'",
                                          limit=5)})),
d AS (SELECT row_index, {", ".join(_VISIBLE)} FROM s WHERE channel = 'Online' AND site_name IN (SELECT label FROM c))
"""
DRILL_THROUGH_ROWS_SQL = _DRILL_ROWS + "SELECT * FROM d"
CHART_DRILL_EXPORT_SQL = _DRILL_ROWS + f"""
, o AS (SELECT row_number() OVER (ORDER BY row_index) AS position, * FROM d)
SELECT position, {_NEUTRAL} FROM o ORDER BY position
"""
DISTINCT_VALUE_LIST_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
v AS (SELECT DISTINCT site_name AS value FROM s WHERE site_name IS NOT NULL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS ordinal, value FROM v)
WHERE ordinal <= 100 ORDER BY ordinal
"""

# The explorer query of the standard jobs: Online rows mentioning "lotus",
# highest net sales first, 25 rows per page.
EXPLORER_QUERY = DataQuery(filters=(FilterSpec("channel", "equals", "Online"),), search="lotus",
                           sort_by="net_sales", descending=True, page=3, page_size=25)


def explorer_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page 3 of Online rows mentioning lotus, by net sales descending, with the match count."""
    run = ledger_run(spark, source_dir)
    return ex.explore_page(run.typed(), run.typed_info(), EXPLORER_QUERY)


def _export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ledger_run(spark, source_dir)
    return run.materialize("explorer_rows", lambda: ex.positioned_rows(run.typed(), run.typed_info(), EXPLORER_QUERY))


def filtered_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every matching explorer row in order, formula cells neutralised; also written as a CSV folder."""
    rows = _export_rows(spark, source_dir)
    out = ex.neutralise(rows, [c for c in rows.columns if c != "position"])
    ex.write_csv(out, new_work_dir(spark, "export"))
    return out


def explorer_page_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page of the explorer query, from the first to the last."""
    return ex.page_walk(_export_rows(spark, source_dir), EXPLORER_QUERY.page_size)


DRILL_CHART = ChartSpec("site_name", "net_sales", "sum", "bar", limit=5,
                        filters=(FilterSpec("channel", "equals", "Online"),))


def drill_through_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows behind the top-5 Online stores chart: Online rows of the five displayed stores."""
    run = ledger_run(spark, source_dir)
    chart = run_spec(run, DRILL_CHART)
    return ex.drill_rows(run.typed(), run.typed_info(), chart, DRILL_CHART.dimension, DRILL_CHART.filters)


def chart_drill_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drill-through rows in row order, neutralised and written as a CSV folder."""
    rows = drill_through_rows(spark, source_dir)
    positioned = with_positions(rows, [F.col("row_index").asc()], name="position").drop("row_index")
    visible = [c for c in rows.columns if c != "row_index"]
    out = ex.neutralise(positioned.select("position", *visible), visible)
    ex.write_csv(out, new_work_dir(spark, "drill-export"))
    return out


VALUE_LIST_LIMIT = 100


def distinct_values(spark: SparkSession, source_dir: str, column: str = "site_name") -> DataFrame:
    """Sorted distinct values of one column for a filter picker (first 100); refused for unsafe columns."""
    run = ledger_run(spark, source_dir)
    if is_sensitive_name(column) or run.info().kind(column) in (None, "id"):
        return spark.createDataFrame([], "ordinal int, value string")
    values = (run.histogram().where((F.col("column") == column) & F.col("value").isNotNull())
              .orderBy("value").limit(VALUE_LIST_LIMIT))
    # At most 100 values remain, so numbering them in one window is cheap.
    return values.select(F.row_number().over(Window.orderBy("value")).cast("int").alias("ordinal"), "value")


def distinct_value_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct store names for a filter picker."""
    return distinct_values(spark, source_dir, "site_name")


PREVIEW_ROWS = 20


def masked_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty staged rows with personal data masked."""
    run = ledger_run(spark, source_dir)
    first = run.staged().where(F.col("row_index") < PREVIEW_ROWS).select("row_index", *run.data_columns)
    return ex.mask_rows(first, [c for c in run.data_columns if is_sensitive_name(c)])


def _filtered(spark: SparkSession, source_dir: str, filters=(), scope=None) -> DataFrame:
    run = ledger_run(spark, source_dir)
    return run.typed().where(all_conditions(filters, scope, run.typed_info()))


def text_equality_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose channel is exactly Online and whose region is present and not North."""
    rows = _filtered(spark, source_dir, (FilterSpec("channel", "equals", "Online"),
                                         FilterSpec("region", "not_equals", "North")))
    return rows.select("row_index", "channel", "region")


def numeric_comparison_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose net sales read as at least 1,000."""
    rows = _filtered(spark, source_dir, (FilterSpec("net_sales", "greater_or_equal", "1,000"),))
    return rows.select("row_index", "net_sales", number_of("net_sales", ledger_run(spark, source_dir).typed_info()).alias("amount"))


def in_list_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose channel is Online, Retail or Marketplace."""
    rows = _filtered(spark, source_dir, (FilterSpec("channel", "in", values=("Online", "Retail", "Marketplace")),))
    return rows.select("row_index", "channel")


def date_range_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dated from 2025-06-01 00:00 to 2025-06-30 00:00 inclusive."""
    rows = _filtered(spark, source_dir, (FilterSpec("sale_date", "date_range", values=("2025-06-01", "2025-06-30")),))
    return rows.select("row_index", "sale_date", time_of("sale_date", ledger_run(spark, source_dir).typed_info()).alias("ts"))


SCOPE_Q1 = DateScope("sale_date", "2025-01-01", "2025-03-31")


def date_scope_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose sale day lies in the first quarter of 2025; refused scopes give no rows."""
    run = ledger_run(spark, source_dir)
    check = spark.range(1).select(scope_reason(F.lit(SCOPE_Q1.column), F.lit(SCOPE_Q1.start), F.lit(SCOPE_Q1.end),
                                               run.info(), run.bounds()).alias("reason")).first()["reason"]
    rows = _filtered(spark, source_dir, (), SCOPE_Q1)
    if check is not None:
        rows = rows.limit(0)
    return rows.select("row_index", "sale_date", F.to_date(time_of("sale_date", run.typed_info())).alias("day"))


def explorer_time_sort(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages of the explorer by sale date, oldest first and newest first; unreadable dates come last.

    Equal dates keep the same order in both directions, so the rows are sorted once and the
    places of newest first follow from the first and last place of each date.
    """
    run = ledger_run(spark, source_dir)
    visible = ex.visible_columns(run.info(), run.data_columns)
    others = [c for c in visible if c != "sale_date"]
    table, info = run.cells()
    rows = table.select(time_of("sale_date", info).alias("ts"), *visible)
    order = [F.col("ts").asc_nulls_last(),
             *[F.lower(c).asc_nulls_last() for c in others], *[F.col(c).asc_nulls_last() for c in others],
             F.col("sale_date").asc_nulls_last()]
    page = F.floor((F.col("position") - 1) / EXPLORER_QUERY.page_size).cast("long") + 1
    oldest = with_positions(rows, order, name="place")
    dated = oldest.where(F.col("ts").isNotNull())
    ends = dated.groupBy("ts").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    newest = F.lit(dated.count()) - F.col("last") + 1 + F.col("place") - F.col("first")
    placed = dated.join(ends, "ts").withColumn("newest", newest).drop("first", "last").unionByName(
        oldest.where(F.col("ts").isNull()).withColumn("newest", F.col("place")))
    both = F.array(*[F.struct(F.lit(d).alias("direction"), F.col(c).alias("position")) for d, c in (("asc", "place"), ("desc", "newest"))])
    return placed.select(F.inline(both), "ts", *visible).select("direction", "position", page.alias("page"), "ts", *visible)
