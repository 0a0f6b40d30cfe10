"""Validated single-table aggregates ("charts"), one request or a whole batch per job.

A batch of chart requests is answered with one scan of the table: every row
is expanded into one small record per request whose filters it passes (the
same technique Spark uses for grouping sets), and a single aggregation
groups on (request, label, secondary label). Map-side partial aggregation
absorbs frequent labels, so a label holding a third of all rows costs no
more than any other.

Ranking then works on the aggregated groups only:

* requests with a result limit keep their top rows with
  ``row_number() <= limit`` per request, which Spark evaluates as a window
  group limit inside every task before the shuffle;
* requests without a limit (full category lists, top N per group) are
  numbered with :func:`tabulark.operators.ordinals.with_positions`, which
  never sorts one request's groups inside a single task.

Result columns: ``request_id, rank, label, secondary_label, group_rank,
value, x_value, secondary_value, share_pct, cumulative_pct, scope_total``.
A null aggregate is reported as 0 after ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import field
from ..session import checkpoint_root
from ..specs import COMPARISONS, ChartSpec, TableInfo
from .filters import all_conditions, number_of, text_of, time_of
from .ordinals import with_positions, with_running_total

RESULT_COLUMNS = ("request_id", "rank", "label", "secondary_label", "group_rank", "value", "x_value",
                  "secondary_value", "share_pct", "cumulative_pct", "scope_total")
SHARE_CHARTS = ("pie", "donut")


def frame_condition(spec: ChartSpec, info: TableInfo) -> Column:
    """Rows in a request's frame: dimension (and secondary) present, filters and date scope passed."""
    cond = field(spec.dimension).isNotNull() & all_conditions(spec.filters, spec.scope, info)
    if spec.secondary_dimension:
        cond = cond & field(spec.secondary_dimension).isNotNull()
    return cond


def frame_prefilter(spec: ChartSpec, info: TableInfo) -> Column:
    """A cheap superset of a request's frame: only the parts that need no number or date parsing.

    Text equality and list filters, and filters and scopes on columns that are
    typed or stored as read, are kept (they can reach the Parquet scan); number and
    date rules on other text columns are left to the exact frame evaluated after
    cells are parsed once.
    """
    def stored(column: str) -> bool:
        return info.typed.get(column) in ("number", "time")

    cond = field(spec.dimension).isNotNull()
    if spec.secondary_dimension:
        cond = cond & field(spec.secondary_dimension).isNotNull()
    for f in spec.filters:
        read = info.times if f.operator == "date_range" else info.numbers
        if f.operator in ("equals", "not_equals", "in") or stored(f.column) or f.column in read:
            cond = cond & all_conditions((f,), None, info)
    if spec.scope is not None and (stored(spec.scope.column) or spec.scope.column in info.times):
        cond = cond & all_conditions((), spec.scope, info)
    return cond


def _spec_record(spec: ChartSpec, info: TableInfo) -> Column:
    """The per-row record of one request: null when the row is outside its frame."""
    cond = frame_condition(spec, info)
    needs_numbers = spec.aggregation != "count"
    null_double = F.lit(None).cast("double")
    return F.when(cond, F.struct(
        F.lit(spec.request_id).cast("long").alias("request_id"),
        text_of(spec.dimension, info).alias("label"),
        (text_of(spec.secondary_dimension, info) if spec.secondary_dimension else F.lit(None).cast("string")).alias(
            "secondary_label"),
        (number_of(spec.metric, info) if needs_numbers else null_double).alias("m"),
        (number_of(spec.x_metric, info) if spec.x_metric and needs_numbers else null_double).alias("x"),
        (number_of(spec.secondary_metric, info) if spec.secondary_metric and needs_numbers else null_double).alias("s"),
    ))


def _aggregate(col_sum: str, col_count: str) -> Column:
    """sum / avg / count of one measure, chosen per request."""
    agg = F.col("aggregation")
    return (F.when(agg == "count", F.col("rows").cast("double"))
            .when(agg == "avg", F.when(F.col(col_count) > 0, F.col(col_sum) / F.col(col_count)))
            .otherwise(F.col(col_sum)))


def _spec_table(spark, specs: Sequence[ChartSpec], info: TableInfo) -> DataFrame:
    rows = []
    for s in specs:
        shape = s.shape(info.kind(s.dimension))
        rows.append((s.request_id, s.aggregation, s.chart_type, shape,
                     s.limit if s.limited and shape != "per_group" else None,
                     int(s.limit_per_secondary) if shape == "per_group" else None, info.typed.get(s.dimension) == "time"))
    return spark.createDataFrame(rows, "request_id long, aggregation string, chart_type string, shape string, "
                                       "result_limit int, group_limit int, typed_time boolean")


def _typed_projection(table: DataFrame, specs: Sequence[ChartSpec], info: TableInfo) -> tuple[DataFrame, TableInfo]:
    """Read every number and date the requests need once per row, before the per-request expansion.

    Inside the expansion each request's cells sit in conditional branches,
    which Spark does not share between requests; reading them up front
    parses each cell once however many requests use it.
    """
    numbers, times = set(), set()
    for s in specs:
        if s.aggregation != "count":
            numbers.update(c for c in (s.metric, s.x_metric, s.secondary_metric) if c)
        for f in s.filters:
            if f.operator in COMPARISONS:
                numbers.add(f.column)
            elif f.operator == "date_range":
                times.add(f.column)
        if s.scope is not None and info.typed.get(s.scope.column) != "time":
            times.add(s.scope.column)
    num_names = {c: f"__num_{i}" for i, c in enumerate(sorted(numbers - info.numbers.keys()))}
    time_names = {c: f"__ts_{i}" for i, c in enumerate(sorted(times - info.times.keys()))}
    projected = table.select("*", *[number_of(c, info).alias(n) for c, n in num_names.items()],
                             *[time_of(c, info).alias(n) for c, n in time_names.items()])
    return projected, replace(info, numbers=info.numbers | num_names, times=info.times | time_names)


def chart_groups(table: DataFrame, specs: Sequence[ChartSpec], info: TableInfo) -> DataFrame:
    """Aggregated groups of every request, in one scan and one shuffle.

    Rows outside every request's cheap pre-filter are dropped before the
    expansion; for a single request (or requests sharing predicates) that
    condition reaches the Parquet scan as pushed filters. Number and date
    rules are evaluated once per row on the parsed cells.
    """
    table = table.where(reduce(lambda a, b: a | b, [frame_prefilter(s, info) for s in specs]))
    table, info = _typed_projection(table, specs, info)
    records = F.filter(F.array(*[_spec_record(s, info) for s in specs]), lambda r: r.isNotNull())
    long = table.select(F.explode(records).alias("r")).select("r.*")
    return long.groupBy("request_id", "label", "secondary_label").agg(
        F.sum("m").alias("m_sum"), F.count("m").alias("m_n"),
        F.sum("x").alias("x_sum"), F.count("x").alias("x_n"),
        F.sum("s").alias("s_sum"), F.count("s").alias("s_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def _order_keys() -> list[Column]:
    shape = F.col("shape")
    chrono = shape == "chronological"
    return [
        F.when(shape == "per_group", F.col("secondary_label")).asc_nulls_first(),
        F.when(chrono, F.col("ts").isNull()).otherwise(F.col("value").isNull()).asc(),
        F.when(chrono, F.unix_micros(F.col("ts").cast("timestamp")).cast("double")).otherwise(-F.col("value")).asc(),
        F.col("label").asc(),
        F.when(shape == "grid", F.col("secondary_label")).asc_nulls_first(),
    ]


def run_charts(table: DataFrame, specs: Sequence[ChartSpec], info: TableInfo) -> DataFrame:
    """Result rows of every (already validated) request; see the module docstring.

    Besides the result columns, ``label_total`` is the sum of every label's
    value (null as 0) before any limit: the denominator of contribution tables.
    """
    spark = table.sparkSession
    if not specs:
        return spark.createDataFrame([], _result_schema())
    shapes = {s.request_id: s.shape(info.kind(s.dimension)) for s in specs}
    per_group = [s for s in specs if shapes[s.request_id] == "per_group"]
    limited = [s for s in specs if s.limited and shapes[s.request_id] != "per_group"]
    unlimited = [s for s in specs if not s.limited and shapes[s.request_id] != "per_group"]

    # Ranked rows and scope totals both read the aggregated groups (pruned differently, so Spark
    # would aggregate twice); fixing the groups once means the table is scanned once.
    checkpoint_root(spark)
    groups = chart_groups(table, specs, info).checkpoint(eager=True)
    spec_table = F.broadcast(_spec_table(spark, specs, info))
    g = groups.join(spec_table, "request_id")
    g = (g.withColumn("value", _aggregate("m_sum", "m_n"))
         .withColumn("x_value", _aggregate("x_sum", "x_n"))
         .withColumn("secondary_value", _aggregate("s_sum", "s_n"))
         .withColumn("ts", F.when(F.col("shape") == "chronological", F.when(
             F.col("typed_time"), F.col("label").try_cast("timestamp_ntz")).otherwise(time_of("label")))))

    totals = g.groupBy("request_id", "aggregation").agg(
        F.sum("m_sum").alias("m_sum"), F.sum("m_n").alias("m_n"), F.sum("rows").alias("rows"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("label_total"),
    ).select("request_id", _aggregate("m_sum", "m_n").alias("scope_total"), "label_total")

    parts, unbounded = [], []
    value_order = [F.col("value").isNull().asc(), (-F.col("value")).asc(), F.col("label").asc()]
    if per_group:
        cap = max(int(s.limit_per_secondary) for s in per_group)
        pg = g.where(F.col("shape") == "per_group")
        w = Window.partitionBy("request_id", "secondary_label").orderBy(*value_order)
        pg = pg.withColumn("group_rank", F.row_number().over(w)).where(F.col("group_rank") <= cap)
        unbounded.append(pg.where(F.col("group_rank") <= F.col("group_limit")))
    if unlimited:
        unl = g.where(F.col("result_limit").isNull() & (F.col("shape") != "per_group"))
        unbounded.append(unl.withColumn("group_rank", F.lit(None).cast("int")))
    if unbounded:
        rows = unbounded[0] if len(unbounded) == 1 else unbounded[0].unionByName(unbounded[1])
        parts.append(with_positions(rows, _order_keys(), group=["request_id"], name="rank"))
    if limited:
        cap = max(s.limit for s in limited)
        lim = g.where(F.col("result_limit").isNotNull())
        w = Window.partitionBy("request_id").orderBy(*_order_keys())
        lim = lim.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
        lim = lim.where(F.col("rank") <= F.col("result_limit")).withColumn("group_rank", F.lit(None).cast("int"))
        parts.append(lim)

    shown = parts[0]
    for p in parts[1:]:
        shown = shown.unionByName(p)
    shown = shown.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "label", "secondary_label",
        F.col("group_rank").cast("int").alias("group_rank"), "chart_type", "result_limit",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.when(F.col("shape") == "scatter", F.coalesce("x_value", F.lit(0.0))).alias("x_value"),
        F.when(F.col("shape") == "combo", F.coalesce("secondary_value", F.lit(0.0))).alias("secondary_value"),
    )
    shown = _add_shares(shown, specs)
    shown = _add_cumulative(shown, specs)
    # One row for each request of the plan.
    return shown.join(F.broadcast(totals), "request_id", "left").select(*RESULT_COLUMNS, "label_total")


def _add_shares(shown: DataFrame, specs: Sequence[ChartSpec]) -> DataFrame:
    if not any(s.chart_type in SHARE_CHARTS for s in specs):
        return shown.withColumn("share_pct", F.lit(None).cast("double"))
    positive = F.greatest(F.col("value"), F.lit(0.0))
    sums = (shown.where(F.col("chart_type").isin(*SHARE_CHARTS))
            .groupBy("request_id").agg(F.sum(positive).alias("__pos_total")))
    out = shown.join(F.broadcast(sums), "request_id", "left")
    share = F.when(F.col("__pos_total") > 0, positive / F.col("__pos_total") * 100).otherwise(F.lit(0.0))
    return out.withColumn("share_pct", F.when(F.col("chart_type").isin(*SHARE_CHARTS), share)).drop("__pos_total")


def _add_cumulative(shown: DataFrame, specs: Sequence[ChartSpec]) -> DataFrame:
    paretos = [s for s in specs if s.chart_type == "pareto"]
    if not paretos:
        return shown.withColumn("cumulative_pct", F.lit(None).cast("double"))
    is_pareto = F.col("chart_type") == "pareto"
    pareto = shown.where(is_pareto)
    rest = shown.where(~is_pareto).withColumn("cumulative_pct", F.lit(None).cast("double"))
    totals = pareto.groupBy("request_id").agg(F.sum("value").alias("__total"))
    if all(s.limited for s in paretos):
        # At most one result limit of rows per request: a per-request window is small.
        w = Window.partitionBy("request_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
        pareto = pareto.withColumn("__running", F.sum("value").over(w))
    else:
        pareto = with_running_total(pareto, [F.col("rank").asc()], "value", group=["request_id"], name="__before")
        pareto = pareto.withColumn("__running", F.col("__before") + F.col("value")).drop("__before")
    pareto = pareto.join(F.broadcast(totals), "request_id")
    pct = F.when(F.col("__total") == 0, F.lit(0.0)).otherwise(F.round(F.col("__running") / F.col("__total") * 100, 2))
    pareto = pareto.withColumn("cumulative_pct", pct).drop("__running", "__total")
    return rest.unionByName(pareto)


def _result_schema() -> str:
    return ("request_id long, rank int, label string, secondary_label string, group_rank int, value double, "
            "x_value double, secondary_value double, share_pct double, cumulative_pct double, scope_total double, "
            "label_total double")


def scope_totals(table: DataFrame, spec: ChartSpec, info: TableInfo) -> DataFrame:
    """sum, avg and count over the whole frame of one chart, with the frame's row count."""
    cond = field(spec.dimension).isNotNull() & all_conditions(spec.filters, spec.scope, info)
    m = number_of(spec.metric, info)
    agg = table.where(cond).agg(F.sum(m).alias("s"), F.avg(m).alias("a"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("sum").alias("aggregation"), F.col("s").alias("scope_total"), F.col("n").alias("rows_in_scope")),
        F.struct(F.lit("avg").alias("aggregation"), F.col("a").alias("scope_total"), F.col("n").alias("rows_in_scope")),
        F.struct(F.lit("count").alias("aggregation"), F.col("n").cast("double").alias("scope_total"),
                 F.col("n").alias("rows_in_scope")),
    )))


def contribution(table: DataFrame, spec: ChartSpec, info: TableInfo) -> DataFrame:
    """Top rows of a ranked chart with each row's percentage of the total over every label."""
    shown = run_charts(table, [spec], info)
    total = F.col("label_total")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(F.round(F.col("value") / total * 100, 2))
    return shown.select("rank", "label", "value", pct.alias("contribution_pct"))
