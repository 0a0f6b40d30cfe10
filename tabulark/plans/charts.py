"""Chart jobs over the staged sales table: single charts and the saved-request batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import date_value
from ..operators import charts as ch
from ..operators import profile as prof
from ..operators.filters import all_conditions, number_of
from ..specs import ChartSpec, DateScope, FilterSpec, TableInfo
from . import sqltext as sq
from .guard import check_spec, guard_requests, scope_checks, spec_from_row
from .ledger import ledger_run
from .runs import TextRun

CHART_REQUESTS = "chart_requests"

# Equivalent DuckDB SQL (over the source tables, used by the tests) for the single-chart jobs below.
_NET = sq.num("net_sales")
RANKED_TOP_N_SQL = sq.ranked_chart("site_name", f"SUM({_NET})")
SHARE_OF_TOTAL_SQL = f"""
WITH c AS ({sq.ranked_chart("channel", f"SUM({_NET})")}),
t AS (SELECT SUM(GREATEST(value, 0)) AS pos FROM c)
SELECT rank, label, value, CASE WHEN pos > 0 THEN GREATEST(value, 0) / pos * 100 ELSE 0 END AS share_pct
FROM c, t ORDER BY rank
"""
SCATTER_TWO_METRICS_SQL = f"""
SELECT rank, label, COALESCE(x, 0) AS x_value, value FROM ({sq.ranked_chart(
    "site_name", f"SUM({_NET})", limit=20, extra=f", SUM({sq.num('cost')}) AS x", extra_out=", x")}) ORDER BY rank
"""
COMBO_TWO_METRICS_SQL = f"""
SELECT rank, label, value, COALESCE(x, 0) AS secondary_value FROM ({sq.ranked_chart(
    "channel", f"SUM({_NET})", limit=10, extra=f", SUM({sq.num('cost')}) AS x", extra_out=", x")}) ORDER BY rank
"""
PARETO_RUNNING_SHARE_SQL = f"""
WITH c AS ({sq.ranked_chart("department", f"SUM({_NET})", limit=20)}),
t AS (SELECT SUM(value) AS total FROM c)
SELECT rank, label, value,
       CASE WHEN total = 0 THEN 0 ELSE ROUND(SUM(value) OVER (ORDER BY rank) / total * 100, 2) END
         AS cumulative_pct
FROM c, t ORDER BY rank
"""
FULL_CATEGORY_LIST_SQL = sq.ranked_chart("product_name", f"SUM({_NET})", limit=None)
CONTRIBUTION_TABLE_SQL = f"""
WITH a AS ({sq.ranked_chart("department", f"SUM({_NET})", limit=None)}),
t AS (SELECT SUM(value) AS total FROM a)
SELECT rank, label, value, CASE WHEN total = 0 THEN 0 ELSE ROUND(value / total * 100, 2) END AS contribution_pct
FROM a, t WHERE rank <= 5 ORDER BY rank
"""
TIME_SERIES_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
g AS (SELECT sale_date AS label, SUM({_NET}) AS value FROM s WHERE sale_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY {sq.date("label")} NULLS LAST, label) AS INTEGER) AS rank,
             label, {sq.date("label")} AS ts, value FROM g)
SELECT rank, label, ts, COALESCE(value, 0) AS value FROM r WHERE rank <= 30 ORDER BY rank
"""
TWO_DIMENSION_GRID_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
g AS (SELECT channel AS label, region AS secondary_label, SUM({_NET}) AS value FROM s
      WHERE channel IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label, secondary_label) AS INTEGER) AS rank, *
      FROM g)
SELECT rank, label, secondary_label, COALESCE(value, 0) AS value FROM r WHERE rank <= 30 ORDER BY rank
"""
TOP_N_PER_GROUP_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
g AS (SELECT site_name AS label, region AS secondary_label, SUM({_NET}) AS value FROM s
      WHERE site_name IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY secondary_label ORDER BY value DESC NULLS LAST, label)
                     AS INTEGER) AS group_rank FROM g)
SELECT CAST(row_number() OVER (ORDER BY secondary_label, value DESC NULLS LAST, label) AS INTEGER) AS rank,
       secondary_label, group_rank, label, COALESCE(value, 0) AS value
FROM k WHERE group_rank <= 3 ORDER BY rank
"""
SCOPE_TOTAL_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
f AS (SELECT {_NET} AS v FROM s WHERE site_name IS NOT NULL AND channel = 'Online'),
a AS (SELECT SUM(v) AS s_, AVG(v) AS a_, COUNT(*) AS n FROM f)
SELECT 'sum' AS aggregation, s_ AS scope_total, n AS rows_in_scope FROM a
UNION ALL SELECT 'avg', a_, n FROM a
UNION ALL SELECT 'count', CAST(n AS DOUBLE), n FROM a
"""
SUPERLATIVE_LOOKUP_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
g AS (SELECT sale_date AS label, SUM({_NET}) AS value FROM s WHERE sale_date IS NOT NULL GROUP BY 1)
(SELECT 'desc' AS direction, label, value FROM g ORDER BY value DESC NULLS LAST, label LIMIT 1)
UNION ALL
(SELECT 'asc' AS direction, label, value FROM g ORDER BY value ASC NULLS LAST, label LIMIT 1)
"""
NAMED_VALUE_COMPARISON_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
g AS (SELECT business_model AS label, SUM({_NET}) AS value, COUNT(*) AS rows FROM s
      WHERE business_model IN ('B2B', 'B2C') GROUP BY 1),
t AS (SELECT SUM(value) AS both_ FROM g)
SELECT label, value, rows, CASE WHEN both_ <> 0 THEN value / both_ * 100 END AS share_pct
FROM g, t ORDER BY value DESC NULLS LAST, label
"""
SHARE_OF_SCOPE_WITH_TOTAL_SQL = f"""
WITH c AS ({sq.ranked_chart("region", f"SUM({_NET})")}),
s AS ({sq.staged_ledger()}),
t AS (SELECT SUM({_NET}) AS total FROM s WHERE region IS NOT NULL)
SELECT rank, FALSE AS is_total, label, value,
       CASE WHEN total > 0 THEN ROUND(value / total * 100, 1) END AS share_pct FROM c, t
UNION ALL
SELECT NULL, TRUE, NULL, total, CASE WHEN total > 0 THEN 100.0 END FROM t
"""
B2B_B2C_PRIOR_PERIOD_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
d AS (SELECT business_model AS label, {sq.day("sale_date")} AS day, {_NET} AS v FROM s
      WHERE business_model IN ('B2B', 'B2C')),
g AS (SELECT label,
             SUM(CASE WHEN day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN v END) AS current_value,
             SUM(CASE WHEN day BETWEEN DATE '2024-12-31' AND DATE '2025-03-31' THEN v END) AS prior_value
      FROM d WHERE day BETWEEN DATE '2024-12-31' AND DATE '2025-06-30' GROUP BY 1)
SELECT label, current_value, prior_value,
       CASE WHEN prior_value <> 0 THEN ROUND((current_value - prior_value) / abs(prior_value) * 100, 2) END
         AS change_pct
FROM g
"""
QUANTITY_BY_UNIT_SQL = f"""
WITH s AS ({sq.staged_ledger()}),
u AS (SELECT COUNT(DISTINCT unit_of_measure) > 1 AS mixed FROM s)
SELECT unit_of_measure, region, SUM({sq.num("quantity")}) AS quantity_sum, COUNT(*) AS rows, mixed AS mixed_units
FROM s, u WHERE unit_of_measure IS NOT NULL AND region IS NOT NULL
GROUP BY unit_of_measure, region, mixed
ORDER BY unit_of_measure, quantity_sum DESC NULLS LAST, region
"""
# Requests are turned into plans in groups of this size, so a large request
# table becomes several moderate plans instead of one enormous one.
SPECS_PER_PLAN = 100


def run_spec(run: TextRun, spec: ChartSpec) -> DataFrame:
    """Validate one chart request against the run's profile and return its rows."""
    check_spec(run.spark, spec, run.info(), run.bounds())
    return ch.run_charts(run.typed(), [spec], run.typed_info())


def _chart(spark: SparkSession, source_dir: str, spec: ChartSpec) -> DataFrame:
    return run_spec(ledger_run(spark, source_dir), spec)


def ranked_top_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 stores by summed net sales (the default bar chart)."""
    out = _chart(spark, source_dir, ChartSpec("site_name", "net_sales", "sum", "bar", limit=12))
    return out.select("rank", "label", "value")


def time_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per raw date label, earliest 30 labels in date order."""
    out = _chart(spark, source_dir, ChartSpec("sale_date", "net_sales", "sum", "line", limit=30))
    return out.select("rank", "label", date_value(F.col("label")).alias("ts"), "value")


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel shares of the displayed positive net sales total (pie)."""
    out = _chart(spark, source_dir, ChartSpec("channel", "net_sales", "sum", "pie", limit=12))
    return out.select("rank", "label", "value", "share_pct")


def scatter_two_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales against cost per store, top 20 by net sales."""
    out = _chart(spark, source_dir, ChartSpec("site_name", "net_sales", "sum", "scatter", x_metric="cost", limit=20))
    return out.select("rank", "label", "x_value", "value")


def combo_two_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales with cost as secondary metric per channel, top 10."""
    out = _chart(spark, source_dir, ChartSpec("channel", "net_sales", "sum", "combo", secondary_metric="cost",
                                              limit=10))
    return out.select("rank", "label", "value", "secondary_value")


def two_dimension_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per (channel, region) pair, top 30 pairs (heatmap)."""
    out = _chart(spark, source_dir, ChartSpec("channel", "net_sales", "sum", "heatmap",
                                              secondary_dimension="region", limit=30))
    return out.select("rank", "label", "secondary_label", "value")


def top_n_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three stores by net sales inside every region."""
    out = _chart(spark, source_dir, ChartSpec("site_name", "net_sales", "sum", "bar", secondary_dimension="region",
                                              limit_per_secondary=3, limit=30))
    return out.select("rank", "secondary_label", "group_rank", "label", "value")


def pareto_running_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 departments with the running share of the displayed total."""
    out = _chart(spark, source_dir, ChartSpec("department", "net_sales", "sum", "pareto", limit=20))
    return out.select("rank", "label", "value", "cumulative_pct")


def full_category_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its net sales, in ranked order, no limit."""
    out = _chart(spark, source_dir, ChartSpec("product_name", "net_sales", "sum", "bar", include_all_categories=True))
    return out.select("rank", "label", "value")


ONLINE = (FilterSpec("channel", "equals", "Online"),)


def scope_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """sum, avg and count of net sales over all Online rows with a store, before any top-N cut."""
    run = ledger_run(spark, source_dir)
    spec = ChartSpec("site_name", "net_sales", "sum", "bar", filters=ONLINE)
    check_spec(spark, spec, run.info(), run.bounds())
    return ch.scope_totals(run.typed(), spec, run.typed_info())


def contribution_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 departments, each with its share of net sales over all departments."""
    run = ledger_run(spark, source_dir)
    spec = ChartSpec("department", "net_sales", "sum", "bar", limit=5)
    check_spec(spark, spec, run.info(), run.bounds())
    return ch.contribution(run.typed(), spec, run.typed_info())


def share_of_scope_with_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 12 regions with their share of the scope total, plus a grand-total row."""
    spec = ChartSpec("region", "net_sales", "sum", "bar", limit=12)
    rows = _chart(spark, source_dir, spec)
    total = F.col("scope_total")
    usable = total.isNotNull() & (total > 0) & F.lit(spec.aggregation != "avg")
    chart_rows = rows.select("rank", F.lit(False).alias("is_total"), "label", "value",
                             F.when(usable, F.round(F.col("value") / total * 100, 1)).alias("share_pct"))
    run = ledger_run(spark, source_dir)
    scope = ch.scope_totals(run.typed(), spec, run.typed_info()).where(F.col("aggregation") == spec.aggregation)
    grand = scope.select(
        F.lit(None).cast("int").alias("rank"), F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("label"),
        F.col("scope_total").alias("value"), F.when(usable, F.lit(100.0)).alias("share_pct"))
    return chart_rows.unionByName(grand)


def superlative_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale date label with the highest and with the lowest summed net sales."""
    run = ledger_run(spark, source_dir)
    spec = ChartSpec("sale_date", "net_sales", "sum", "bar")
    check_spec(spark, spec, run.info(), run.bounds())
    groups = ch.chart_groups(run.typed(), [spec], run.typed_info()).select(
        "label", F.col("m_sum").alias("value"))
    value = F.col("value")

    def first_by(key):
        return F.min(F.struct(value.isNull().alias("missing"), key.alias("key"), "label", "value"))

    # Both ends come from one aggregation, so the table is read once.
    ends = groups.agg(first_by(-value).alias("desc"), first_by(value).alias("asc"))
    rows = F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"{d}.label").alias("label"),
                              F.col(f"{d}.value").alias("value")) for d in ("desc", "asc")])
    return ends.select(F.inline(rows)).where(F.col("label").isNotNull())


B2B_B2C = (FilterSpec("business_model", "in", values=("B2B", "B2C")),)


def named_value_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2B against B2C net sales side by side, with row counts and shares."""
    run = ledger_run(spark, source_dir)
    spec = ChartSpec("business_model", "net_sales", "sum", "bar", filters=B2B_B2C)
    check_spec(spark, spec, run.info(), run.bounds())
    # One group per listed value (at most 30), so a window over all of them is small.
    groups = ch.chart_groups(run.typed(), [spec], run.typed_info())
    out = groups.withColumn("__both", F.sum("m_sum").over(Window.partitionBy()))
    share = F.when(F.col("__both") != 0, F.col("m_sum") / F.col("__both") * 100)
    return out.select("label", F.col("m_sum").alias("value"), F.col("rows").cast("long").alias("rows"),
                      share.alias("share_pct")).orderBy(F.col("value").desc_nulls_last(), "label")


def quantity_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity per (unit, region), never summed across units, with the mixed-unit warning."""
    run = ledger_run(spark, source_dir)
    mixed = prof.quality_warnings(run.profile()).where(F.col("code") == "mixed_units").count() > 0
    staged = run.typed().where(F.col("unit_of_measure").isNotNull() & F.col("region").isNotNull())
    out = staged.groupBy("unit_of_measure", "region").agg(
        F.sum(number_of("quantity", run.typed_info())).alias("quantity_sum"), F.count(F.lit(1)).alias("rows"))
    return out.withColumn("mixed_units", F.lit(mixed)).orderBy(
        "unit_of_measure", F.col("quantity_sum").desc_nulls_last(), "region")


CURRENT_QUARTER = ("2025-04-01", "2025-06-30")
PRIOR_QUARTER = ("2024-12-31", "2025-03-31")


def b2b_b2c_prior_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """B2B and B2C net sales in a quarter against the equally long period before it."""
    run = ledger_run(spark, source_dir)
    info = run.typed_info()
    staged = run.typed()
    current = all_conditions((), DateScope("sale_date", *CURRENT_QUARTER), info)
    prior = all_conditions((), DateScope("sale_date", *PRIOR_QUARTER), info)
    frame = staged.where(F.col("business_model").isNotNull() & all_conditions(B2B_B2C, None, info)
                         & (current | prior))
    v = number_of("net_sales", info)
    out = frame.groupBy(F.col("business_model").alias("label")).agg(
        F.sum(F.when(current, v)).alias("current_value"), F.sum(F.when(prior, v)).alias("prior_value"))
    cur, pri = F.col("current_value"), F.col("prior_value")
    change = F.when(cur.isNotNull() & pri.isNotNull() & (pri != 0), F.round((cur - pri) / F.abs(pri) * 100, 2))
    return out.withColumn("change_pct", change)


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{CHART_REQUESTS}.parquet")


def request_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """First broken rule of every saved chart request, before any data scan."""
    run = ledger_run(spark, source_dir)
    return guard_requests(_requests(spark, source_dir), run.info(), run.bounds())


def scope_bounds_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every saved request's date scope checked against the time column's kind and first and last day."""
    run = ledger_run(spark, source_dir)
    return scope_checks(_requests(spark, source_dir), run.info(), run.bounds())


BATCH_COLUMNS = ("request_id", "status", "rank", "label", "secondary_label", "value", "x_value", "secondary_value",
                 "share_pct", "cumulative_pct", "scope_total")


def run_requests(table: DataFrame, info: TableInfo, bounds: dict, requests: DataFrame) -> DataFrame:
    """Rows of every valid request over one table, and one rejected row for each of the others."""
    guarded = guard_requests(requests, info, bounds)
    # Valid request definitions are plan metadata: each becomes part of the expanded scan.
    valid = requests.join(guarded.where("valid").select("request_id"), "request_id").orderBy("request_id").collect()
    specs = [spec_from_row(r) for r in valid]
    parts = []
    for i in range(0, len(specs), SPECS_PER_PLAN):
        rows = ch.run_charts(table, specs[i:i + SPECS_PER_PLAN], info)
        parts.append(rows.select("request_id", F.lit("ok").alias("status"), *BATCH_COLUMNS[2:]))
    rejected = guarded.where(~F.col("valid")).select(
        "request_id", F.lit("rejected").alias("status"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(BATCH_COLUMNS[2:], ["int", "string", "string"] + ["double"] * 6)])
    out = rejected
    for p in parts:
        out = out.unionByName(p)
    return out if parts else out.limit(0).unionByName(rejected)


def chart_request_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every saved chart request run against the staged table; invalid requests become rejected rows.

    The long result is written once per run and shared by the jobs that
    derive notes, facts and display text from it.
    """
    run = ledger_run(spark, source_dir)
    return run.materialize("chart_batch", lambda: run_requests(run.typed(), run.typed_info(), run.bounds(), _requests(spark, source_dir)))
