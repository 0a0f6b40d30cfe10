"""Validation of chart requests against a table profile, before any data is scanned.

The rules run as Spark expressions over a table of requests; the profile
enters as literal maps (column → kind, column → first and last day), which
are schema metadata with one entry per column. A request table of any size
is checked in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import is_sensitive_name
from ..functions.values import date_value, num_value, parse_number, parse_timestamp
from ..specs import ChartSpec, DateScope, FilterSpec, TableInfo

COMPARISON_OPS = ("greater_than", "greater_or_equal", "less_than", "less_or_equal")


def _map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for pair in d.items() for x in pair])


def _day_map(bounds: dict, index: int) -> Column:
    if not bounds:
        return F.create_map().cast("map<string,date>")
    return F.create_map(*[x for col, b in bounds.items() for x in (F.lit(col), F.lit(b[index]))])


def scope_reason(column: Column, start: Column, end: Column, info: TableInfo, bounds: dict) -> Column:
    """First failing scope rule: not_time, bad_date, reversed, before_data, after_data; else null."""
    kinds = _map(info.kinds)
    lo, hi = _day_map(bounds, 0), _day_map(bounds, 1)
    start_day, end_day = F.to_date(date_value(start)), F.to_date(date_value(end))
    return (F.when(F.coalesce(kinds[column], F.lit("")) != "time", "not_time")
            .when((start.isNotNull() & start_day.isNull()) | (end.isNotNull() & end_day.isNull()), "bad_date")
            .when(start_day.isNotNull() & end_day.isNotNull() & (start_day > end_day), "reversed")
            .when(start_day.isNotNull() & (start_day < lo[column]), "before_data")
            .when(end_day.isNotNull() & (end_day > hi[column]), "after_data"))


def guard_reason(info: TableInfo, bounds: dict) -> Column:
    """First broken rule of a request row (chart request columns), or null when valid."""
    kinds = _map(info.kinds)
    sensitive = [c for c in info.kinds if is_sensitive_name(c)]

    def kind(c: Column) -> Column:
        return kinds[c]

    def named(c: str) -> Column:
        return F.col(c)

    def unknown(c: Column) -> Column:
        return c.isNotNull() & kind(c).isNull()

    filters = F.coalesce(F.col("filters"), F.array())
    roles = ["dimension", "secondary_dimension", "x_metric", "secondary_metric"]
    identifier_field = F.lit(False)
    for r in roles:
        identifier_field = identifier_field | F.coalesce(kind(named(r)) == "id", F.lit(False))
    identifier_filter = F.exists(filters, lambda f: F.coalesce(kind(f["column"]) == "id", F.lit(False)))
    unknown_column = F.exists(filters, lambda f: unknown(f["column"]))
    for r in ["dimension", "metric", *roles[1:]]:
        unknown_column = unknown_column | unknown(named(r))
    bad_scope = F.col("scope_column").isNotNull() & scope_reason(
        F.col("scope_column"), F.col("scope_start"), F.col("scope_end"), info, bounds).isNotNull()
    chart, agg = F.col("chart_type"), F.col("aggregation")
    secondary = F.col("secondary_dimension").isNotNull()
    metric_not_numeric = (kind(named("metric")) != "num") & (agg != "count")
    missing_secondary = chart.isin("stacked_bar", "heatmap") & ~secondary
    bad_pie = chart.isin("pie", "donut") & (secondary | (F.coalesce(kind(named("dimension")), F.lit("")) != "cat"))
    x = F.col("x_metric")
    bad_scatter = (chart == "scatter") & (secondary | x.isNull() | (x == F.col("metric")) |
                                          (F.coalesce(kind(x), F.lit("")) != "num"))
    sm = F.col("secondary_metric")
    bad_combo = (chart == "combo") & (secondary | (agg == "count") | sm.isNull() | (sm == F.col("metric")) |
                                      (F.coalesce(kind(sm), F.lit("")) != "num"))

    def bad_clause(f: Column) -> Column:
        k = F.coalesce(kind(f["column"]), F.lit("unknown"))
        op = f["operator"]
        values = F.coalesce(f["values"], F.array())
        is_sensitive = f["column"].isin(*sensitive) if sensitive else F.lit(False)
        bad_in = (op == "in") & (~k.isin("cat", "time", "num") | (F.size(values) == 0) | (F.size(values) > 30))
        bad_range = (op == "date_range") & ((k != "time") | (F.size(values) != 2) |
                                            F.exists(values, lambda v: date_value(v).isNull()))
        bad_cmp = op.isin(*COMPARISON_OPS) & ((k != "num") | num_value(f["value"]).isNull())
        bad_op = ~op.isin("equals", "not_equals", "in", "date_range", *COMPARISON_OPS)
        return is_sensitive | (k == "unknown") | bad_in | bad_range | bad_cmp | bad_op

    bad_filter = F.exists(filters, bad_clause)
    return (F.when(identifier_field, "identifier_field")
            .when(identifier_filter, "identifier_filter")
            .when(unknown_column, "unknown_column")
            .when(bad_scope, "bad_scope")
            .when(F.coalesce(metric_not_numeric, F.lit(True)) & (agg != "count"), "metric_not_numeric")
            .when(missing_secondary, "missing_secondary")
            .when(bad_pie, "bad_pie")
            .when(bad_scatter, "bad_scatter")
            .when(bad_combo, "bad_combo")
            .when(bad_filter, "bad_filter"))


def guard_requests(requests: DataFrame, info: TableInfo, bounds: dict) -> DataFrame:
    """(request_id, valid, reason) for every request row."""
    reason = guard_reason(info, bounds)
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def scope_checks(requests: DataFrame, info: TableInfo, bounds: dict) -> DataFrame:
    """(request_id, scope_column, ok, reason) for every request with a date scope."""
    reason = scope_reason(F.col("scope_column"), F.col("scope_start"), F.col("scope_end"), info, bounds)
    return requests.where(F.col("scope_column").isNotNull()).select(
        "request_id", "scope_column", reason.isNull().alias("ok"), reason.alias("reason"))


def spec_from_row(row) -> ChartSpec:
    """A validated request row (as collected metadata) → ChartSpec."""
    filters = tuple(FilterSpec(f["column"], f["operator"], f["value"], tuple(f["values"] or ()))
                    for f in (row["filters"] or []))
    scope = DateScope(row["scope_column"], row["scope_start"], row["scope_end"]) if row["scope_column"] else None
    return ChartSpec(
        dimension=row["dimension"], metric=row["metric"], aggregation=row["aggregation"],
        chart_type=row["chart_type"], x_metric=row["x_metric"], secondary_metric=row["secondary_metric"],
        secondary_dimension=row["secondary_dimension"],
        limit_per_secondary=row["limit_per_secondary"], limit=int(row["result_limit"]),
        include_all_categories=bool(row["include_all_categories"]), filters=filters, scope=scope,
        request_id=int(row["request_id"]),
    )


def requests_frame(spark, specs: list[ChartSpec]) -> DataFrame:
    """A request table of ChartSpecs, for validating specs given in code."""
    rows = []
    for s in specs:
        rows.append((s.request_id, s.dimension, s.metric, s.aggregation, s.chart_type, s.x_metric,
                     s.secondary_metric, s.secondary_dimension, s.limit_per_secondary, s.limit,
                     s.include_all_categories,
                     [(f.column, f.operator, f.value, list(f.values) if f.values else None) for f in s.filters],
                     s.scope.column if s.scope else None, s.scope.start if s.scope else None,
                     s.scope.end if s.scope else None))
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


REQUEST_SCHEMA = ("request_id long, dimension string, metric string, aggregation string, chart_type string, "
                  "x_metric string, secondary_metric string, secondary_dimension string, limit_per_secondary int, "
                  "result_limit int, include_all_categories boolean, "
                  "filters array<struct<column:string,operator:string,value:string,values:array<string>>>, "
                  "scope_column string, scope_start string, scope_end string")


def scope_problem(scope: DateScope, info: TableInfo, bounds: dict) -> str | None:
    """The scope rules of :func:`scope_reason` for one scope given in code."""
    if info.kind(scope.column) != "time":
        return "not_time"
    start = parse_timestamp(scope.start) if scope.start is not None else None
    end = parse_timestamp(scope.end) if scope.end is not None else None
    if (scope.start is not None and start is None) or (scope.end is not None and end is None):
        return "bad_date"
    if start and end and start.date() > end.date():
        return "reversed"
    lo, hi = bounds.get(scope.column, (None, None))
    if start and lo is not None and start.date() < lo:
        return "before_data"
    if end and hi is not None and end.date() > hi:
        return "after_data"
    return None


def spec_reason(spec: ChartSpec, info: TableInfo, bounds: dict) -> str | None:
    """The rules of :func:`guard_reason` for one request given in code (no Spark job needed)."""
    kind = info.kind
    roles = [spec.dimension, spec.secondary_dimension, spec.x_metric, spec.secondary_metric]
    named = [spec.dimension, spec.metric, spec.x_metric, spec.secondary_metric, spec.secondary_dimension]
    if any(kind(c) == "id" for c in roles):
        return "identifier_field"
    if any(kind(f.column) == "id" for f in spec.filters):
        return "identifier_filter"
    if any(c and c not in info.kinds for c in named) or any(f.column not in info.kinds for f in spec.filters):
        return "unknown_column"
    if spec.scope is not None and scope_problem(spec.scope, info, bounds):
        return "bad_scope"
    chart, agg, secondary = spec.chart_type, spec.aggregation, spec.secondary_dimension
    if kind(spec.metric) != "num" and agg != "count":
        return "metric_not_numeric"
    if chart in ("stacked_bar", "heatmap") and not secondary:
        return "missing_secondary"
    if chart in ("pie", "donut") and (secondary or kind(spec.dimension) != "cat"):
        return "bad_pie"
    x, sm = spec.x_metric, spec.secondary_metric
    if chart == "scatter" and (secondary or not x or x == spec.metric or kind(x) != "num"):
        return "bad_scatter"
    if chart == "combo" and (secondary or agg == "count" or not sm or sm == spec.metric or kind(sm) != "num"):
        return "bad_combo"
    for f in spec.filters:
        k = kind(f.column) or "unknown"
        if is_sensitive_name(f.column) or k == "unknown":
            return "bad_filter"
        if f.operator == "in" and (k not in ("cat", "time", "num") or not f.values or len(f.values) > 30):
            return "bad_filter"
        if f.operator == "date_range" and (k != "time" or len(f.values) != 2
                                           or any(parse_timestamp(v) is None for v in f.values)):
            return "bad_filter"
        if f.operator in COMPARISON_OPS and (k != "num" or parse_number(f.value) is None):
            return "bad_filter"
        if f.operator not in ("equals", "not_equals", "in", "date_range", *COMPARISON_OPS):
            return "bad_filter"
    return None


def check_spec(spark, spec: ChartSpec, info: TableInfo, bounds: dict) -> None:
    """Raise ValueError with the broken rule when a spec given in code is invalid."""
    reason = spec_reason(spec, info, bounds)
    if reason is not None:
        raise ValueError(f"chart request rejected: {reason}")
