"""Dataset overview jobs: business roles, scorecards, period comparison, sparklines, proposals, glossary.

Metric choice is schema metadata (one profile row per column, read on the
driver); every number is one aggregation over the staged table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import display_label, is_sensitive_name
from ..operators import headers as hd
from ..operators.filters import all_conditions, number_of, time_of
from ..operators.charts import run_charts
from ..specs import ChartSpec, DateScope
from .charts import _requests, request_guard
from . import ledger as ledger_sql
from .ledger import ledger_run
from .runs import TextRun

SCORECARD_LIMIT = 4
SELECTED_RANGE = ("2025-04-01", "2025-06-30")

# Equivalent DuckDB SQL (over the source tables, used by the tests) for the role catalog.
_ROLE_ROWS = ", ".join(f"('{role}', '{alias}', {rank}, '{kind}')" for role, (kind, aliases) in hd.ROLE_ALIASES.items()
                       for rank, alias in enumerate(aliases, start=1))
ROLE_CATALOG_SQL = ledger_sql.profile_ctes() + f""",
a(role, alias, rank, role_kind) AS (VALUES {_ROLE_ROWS})
SELECT role, name AS "column", CAST(rank AS INTEGER) AS rank
FROM k JOIN a ON trim(regexp_replace(replace(strip_accents(lower(name)), 'đ', 'd'), '[^a-z0-9]+', '_', 'g'), '_') = a.alias
              AND k.kind = a.role_kind
"""


def role_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business roles of the profiled sales-table columns."""
    return hd.role_catalog(ledger_run(spark, source_dir).profile()).select("role", "column", "rank")


def _scope_label(scope: tuple[str, str] | None) -> str:
    return "all" if scope is None else f"{scope[0]} to {scope[1]}"


def _daily(run: TextRun, metrics: list[str]) -> DataFrame:
    """Per calendar day of the time field: the sum of every candidate metric (written once per run).

    One row per day and one for rows without a day, so every total, prior window and sparkline
    is an aggregation over a table of a few thousand rows instead of another scan.
    """
    table, info = run.cells()
    time_cols = [c for c, k in info.kinds.items() if k == "time"]
    time_col = "sale_date" if "sale_date" in time_cols else (time_cols[0] if time_cols else "sale_date")
    day = F.to_date(time_of(time_col, info)) if time_col in run.data_columns else F.lit(None).cast("date")

    def build() -> DataFrame:
        return table.groupBy(day.alias("day")).agg(
            *[F.sum(number_of(m, info)).alias(f"m{i}") for i, m in enumerate(metrics)])

    return run.materialize("daily_sums", build)


def _sums(run: TextRun, metrics: list[str], scope: tuple[str, str] | None) -> DataFrame:
    """One row: the sum of every metric over all rows (no scope) or over the days of a scope."""
    days = _daily(run, metrics)
    if scope is not None:
        start, end = dt.date.fromisoformat(scope[0]), dt.date.fromisoformat(scope[1])
        days = days.where(F.col("day").between(F.lit(start), F.lit(end)))
    return days.agg(*[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(metrics))])


def scorecards_frame(run: TextRun, scopes: list[tuple[str, str] | None]) -> DataFrame:
    metrics = run.fields().scorecard_candidates()
    spark = run.spark
    if not metrics:
        return spark.createDataFrame([], "scope string, ordinal int, metric string, label string, value double")
    parts = []
    for scope in scopes:
        cells = [F.struct(F.lit(_scope_label(scope)).alias("scope"), F.lit(mi).alias("candidate"),
                          F.lit(m).alias("metric"), F.lit(display_label(m)).alias("label"),
                          F.col(f"m{mi}").alias("value")) for mi, m in enumerate(metrics)]
        parts.append(_sums(run, metrics, scope).select(F.inline(F.array(*cells))))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("value").isNotNull())
    # One row per (scope, candidate metric): a few dozen rows at most.
    w = Window.partitionBy("scope").orderBy("candidate")
    ranked = long.withColumn("ordinal", F.row_number().over(w)).where(F.col("ordinal") <= SCORECARD_LIMIT)
    return ranked.select("scope", F.col("ordinal").cast("int"), "metric", "label", "value")


def scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to four headline totals, for all data and for the selected quarter."""
    return scorecards_frame(ledger_run(spark, source_dir), [None, SELECTED_RANGE])


def _prior_window(start: str, end: str) -> tuple[dt.date, dt.date]:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (e - s).days + 1
    return s - dt.timedelta(days=days), s - dt.timedelta(days=1)


def prior_frame(run: TextRun, scope: tuple[str, str]) -> DataFrame:
    spark = run.spark
    empty = spark.createDataFrame([], "metric string, current_value double, prior_value double, change_pct double, "
                                      "current_label string, prior_label string")
    lo = run.bounds().get("sale_date", (None, None))[0]
    p_start, p_end = _prior_window(*scope)
    if lo is None or p_start < lo:
        return empty
    cards = scorecards_frame(run, [scope]).select("ordinal", "metric").collect()
    metrics = [r["metric"] for r in sorted(cards, key=lambda r: r["ordinal"])]
    if not metrics:
        return empty
    prior = (p_start.isoformat(), p_end.isoformat())
    candidates = run.fields().scorecard_candidates()
    index = {m: i for i, m in enumerate(candidates)}
    start, end = dt.date.fromisoformat(scope[0]), dt.date.fromisoformat(scope[1])
    daily = _daily(run, candidates)
    in_current = F.col("day").between(F.lit(start), F.lit(end))
    in_prior = F.col("day").between(F.lit(p_start), F.lit(p_end))
    sums = daily.agg(*[F.sum(F.when(in_current, F.col(f"m{index[m]}"))).alias(f"c{i}") for i, m in enumerate(metrics)],
                     *[F.sum(F.when(in_prior, F.col(f"m{index[m]}"))).alias(f"p{i}") for i, m in enumerate(metrics)])
    cells = [F.struct(F.lit(m).alias("metric"), F.col(f"c{i}").alias("current_value"),
                      F.col(f"p{i}").alias("prior_value")) for i, m in enumerate(metrics)]
    long = sums.select(F.inline(F.array(*cells))).where(
        F.col("current_value").isNotNull() & F.col("prior_value").isNotNull())
    cur, pri = F.col("current_value"), F.col("prior_value")
    return long.select("metric", "current_value", "prior_value",
                       F.when(pri != 0, F.round((cur - pri) / F.abs(pri) * 100, 2)).alias("change_pct"),
                       F.lit(_scope_label(scope)).alias("current_label"),
                       F.lit(_scope_label(prior)).alias("prior_label"))


def prior_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard metrics of the selected quarter against the 91 days before it."""
    return prior_frame(ledger_run(spark, source_dir), SELECTED_RANGE)


def _field(name: str):
    return lambda x: x[name]


def sparkline_frame(run: TextRun, scope: tuple[str, str] | None) -> DataFrame:
    """Per-day totals of each scorecard metric (days in order) for one scope."""
    time_cols = [c for c, k in run.info().kinds.items() if k == "time"]
    spark = run.spark
    empty = spark.createDataFrame([], "scope string, metric string, days array<date>, points array<double>")
    if not time_cols:
        return empty
    if scope is not None and prior_frame(run, scope).limit(1).count() == 0:
        return empty
    cards = scorecards_frame(run, [scope]).select("ordinal", "metric").collect()
    metrics = [r["metric"] for r in sorted(cards, key=lambda r: r["ordinal"])]
    if not metrics:
        return empty
    candidates = run.fields().scorecard_candidates()
    index = {m: i for i, m in enumerate(candidates)}
    per_day = _daily(run, candidates).where(F.col("day").isNotNull())
    if scope is not None:
        start, end = dt.date.fromisoformat(scope[0]), dt.date.fromisoformat(scope[1])
        per_day = per_day.where(F.col("day").between(F.lit(start), F.lit(end)))
    per_day = per_day.select("day", *[F.coalesce(F.col(f"m{index[m]}"), F.lit(0.0)).alias(f"m{i}")
                                      for i, m in enumerate(metrics)])
    # One row per calendar day: bounded by the calendar span of the data.
    series = per_day.agg(F.sort_array(F.collect_list(F.struct("day", *[f"m{i}" for i in range(len(metrics))])))
                         .alias("s"), F.count(F.lit(1)).alias("n"))
    if scope is None:
        series = series.where(F.col("n") >= 2)
    cells = [F.struct(F.lit(m).alias("metric"), F.transform("s", _field("day")).alias("days"),
                      F.transform("s", _field(f"m{i}")).alias("points")) for i, m in enumerate(metrics)]
    return series.select(F.inline(F.array(*cells))).select(F.lit(_scope_label(scope)).alias("scope"), "metric",
                                                           "days", "points")


def sparkline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals of each scorecard metric over all data and over the selected quarter."""
    run = ledger_run(spark, source_dir)
    return sparkline_frame(run, None).unionByName(sparkline_frame(run, SELECTED_RANGE))


PROPOSAL_LIMIT = 5


def starter_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five starter charts from the profile: time by metric first, then category by metric."""
    metrics, times, dims = ledger_run(spark, source_dir).fields().proposals()
    pairs = [(t, m, "line") for t in times for m in metrics] + [(d, m, "bar") for d in dims for m in metrics]
    seen, out = set(), []
    for dim, metric, chart in pairs:
        if (dim, metric) in seen or dim == metric:
            continue
        seen.add((dim, metric))
        out.append((len(out) + 1, dim, metric, chart, "sum", 12))
        if len(out) == PROPOSAL_LIMIT:
            break
    return spark.createDataFrame(out, "ordinal int, dimension string, metric string, chart_type string, "
                                      "aggregation string, result_limit int")


FIELD_HINTS = {
    "sale date": "When the line was sold, in the form its export file used.",
    "net sales": "Amount booked for the line; refunds are negative.",
    "quantity": "Units on the line, counted in its own unit of measure.",
    "gross margin": "What the line earned once its cost is paid.",
}
SENSITIVE_NOTE = "Sensitive field; values are masked and cannot be used in analysis."


def request_fields(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of all columns that valid saved chart requests use, sorted."""
    valid = _requests(spark, source_dir).join(request_guard(spark, source_dir).where("valid"), "request_id")
    fields = valid.select(F.explode(F.array("dimension", "metric", "x_metric", "secondary_metric",
                                            "secondary_dimension")).alias("name")).where(F.col("name").isNotNull())
    return sorted(r["name"] for r in fields.distinct().collect())


def field_glossary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, label, kind and description of every field used by a valid saved chart request."""
    run = ledger_run(spark, source_dir)
    info = run.info()
    rows = []
    for n in request_fields(spark, source_dir):
        kind = info.kind(n)
        hint = FIELD_HINTS.get(n.lower().replace("_", " "))
        if is_sensitive_name(n):
            desc = SENSITIVE_NOTE
        elif hint:
            desc = hint
        else:
            desc = f"Inferred {kind} field from column name and observed values."
        rows.append((n, display_label(n), kind, desc))
    return spark.createDataFrame(rows, "name string, label string, kind string, description string")


OVERVIEW_CHART_LIMIT = 12
NO_ROWS = "no rows in the selected dates"


def overview_frame(run: TextRun, scope: tuple[str, str] | None = None) -> DataFrame:
    """Scorecards, chart rows and omissions of one run, over all rows or the sale dates of a scope.

    ``ordinal`` is the place of the scorecard or chart. A chart that lacks a field,
    or has no rows in the scope, is an omission with its reason in ``note``.
    """
    spark = run.spark
    none_text, none_int = F.lit(None).cast("string"), F.lit(None).cast("int")
    cards = scorecards_frame(run, [scope]).select(
        F.lit("scorecard").alias("section"), "ordinal", none_text.alias("chart_type"), none_text.alias("dimension"),
        "metric", none_int.alias("rank"), "label", "value", none_text.alias("note"))
    wanted = dict(enumerate(run.fields().overview_charts(), start=1))
    dates = DateScope("sale_date", *scope) if scope else None
    table, info = run.cells()
    specs = [ChartSpec(dim, metric, "sum", chart, limit=OVERVIEW_CHART_LIMIT, request_id=i, scope=dates)
             for i, (chart, dim, metric, _) in wanted.items() if dim and metric]
    results = run_charts(table, specs, info).select("request_id", "rank", "label", "value")
    filled = {r["request_id"] for r in results.select("request_id").distinct().collect()}
    drawn = {s.request_id for s in specs}
    chosen = spark.createDataFrame(
        [(i, chart, dim, metric, i in filled, NO_ROWS if i in drawn else reason)
         for i, (chart, dim, metric, reason) in wanted.items()],
        "ordinal int, chart_type string, dimension string, metric string, filled boolean, reason string")
    shown = F.when(F.col("filled"), "chart").otherwise("omitted")
    charts = F.broadcast(chosen).join(results, F.col("ordinal") == F.col("request_id"), "left").select(
        shown.alias("section"), "ordinal", "chart_type", "dimension", "metric", "rank", "label", "value",
        F.when(~F.col("filled"), F.col("reason")).alias("note"))
    return cards.unionByName(charts)


def executive_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Automatic overview: up to four scorecards and up to five charts chosen from safe columns.

    Charts: a line of the main metric over time, bars of the main metric by
    the location and by another category, a donut for a category with 2 to
    12 values, and an area of a second metric over time. The chosen charts
    run together as one batch (one scan of the table).
    """
    return overview_frame(ledger_run(spark, source_dir))


def overview_for_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The automatic overview of the selected quarter, with each total's change and daily course."""
    run = ledger_run(spark, source_dir)
    course = sparkline_frame(run, SELECTED_RANGE).select("metric", "days", "points")
    compared = prior_frame(run, SELECTED_RANGE).select("metric", "prior_value", "change_pct").join(course, "metric")
    facts = compared.withColumn("section", F.lit("scorecard"))
    return overview_frame(run, SELECTED_RANGE).join(F.broadcast(facts), ["section", "metric"], "left").select(
        "section", "ordinal", "chart_type", "dimension", "metric", "rank", "label", "value", "note", "prior_value",
        "change_pct", "days", "points")
