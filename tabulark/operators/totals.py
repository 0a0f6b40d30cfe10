"""Daily totals by category: one small table that answers charts and headline totals for any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import field
from ..specs import ChartSpec, TableInfo
from .filters import number_of, scope_condition, time_of


def daily_totals(table: DataFrame, info: TableInfo, time_column: str, dimensions: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """dimension, label, day, metric, rows, valued and total of every combination of label and day that occurs.

    ``rows`` counts all rows, ``valued`` those whose metric is a number; ``total`` is null
    if there are none. One scan and one aggregation serve all dimensions and metrics;
    a frequent label is added up inside each task first.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), field(d).alias("label")) for d in dimensions]))
    values = [number_of(m, info).alias(f"m{i}") for i, m in enumerate(metrics)]
    cells = table.select(labels.alias("cell"), F.to_date(time_of(time_column, info)).alias("day"), *values)
    sums = [s for i in range(len(metrics)) for s in (F.count(f"m{i}").alias(f"n{i}"), F.sum(f"m{i}").alias(f"s{i}"))]
    groups = cells.groupBy("cell.dimension", "cell.label", "day").agg(F.count("*").alias("rows"), *sums)
    found = [F.struct(F.lit(m).alias("metric"), "rows", F.col(f"n{i}").alias("valued"), F.col(f"s{i}").alias("total")) for i, m in enumerate(metrics)]
    return groups.select("dimension", "label", "day", F.inline(F.array(*found)))


def answers(spec: ChartSpec, time_column: str, dimensions: Sequence[str], metrics: Sequence[str]) -> bool:
    """Whether stored totals hold everything that a chart request needs."""
    stored = spec.dimension in dimensions and spec.metric in metrics and not (spec.secondary_dimension or spec.x_metric or spec.secondary_metric)
    return stored and not spec.filters and (spec.scope is None or spec.scope.column == time_column)


def _aggregate(aggregation: str) -> Column:
    return {"sum": F.sum("total"), "avg": F.sum("total") / F.nullif(F.sum("valued"), F.lit(0)), "count": F.sum("rows").cast("double")}[aggregation]


def category_values(totals: DataFrame, spec: ChartSpec) -> DataFrame:
    """label and value of every category of a chart request that the totals answer, before any limit."""
    own = totals.where((F.col("dimension") == spec.dimension) & (F.col("metric") == spec.metric) & F.col("label").isNotNull())
    if spec.scope is not None:
        day = TableInfo(kinds={}, times={spec.scope.column: "day"})
        own = own.where(scope_condition(spec.scope, day))
    return own.groupBy("label").agg(_aggregate(spec.aggregation).alias("value"))
