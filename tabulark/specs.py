"""The logical queries users ask for: filters, date scopes, chart requests, explorer queries.

Plain frozen dataclasses; they carry no data. Jobs turn them into Spark
column expressions (see :mod:`tabulark.operators.filters`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

FILTER_OPERATORS = ("equals", "not_equals", "in", "date_range", "greater_than", "greater_or_equal", "less_than",
                    "less_or_equal")
COMPARISONS = {"greater_than": ">", "greater_or_equal": ">=", "less_than": "<", "less_or_equal": "<="}
AGGREGATIONS = ("sum", "avg", "count")
CHART_TYPES = ("bar", "line", "area", "pie", "donut", "scatter", "combo", "stacked_bar", "heatmap", "pareto")
MAX_IN_VALUES = 30
MAX_RESULT_LIMIT = 30


@dataclass(frozen=True)
class FilterSpec:
    """One clause; clauses of a query are ANDed."""

    column: str
    operator: str
    value: str | None = None
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class DateScope:
    """A day-inclusive date range on a time column; start and/or end may be open."""

    column: str
    start: str | None = None
    end: str | None = None


@dataclass(frozen=True)
class ChartSpec:
    """A chart request: group ``dimension`` (and ``secondary_dimension``), aggregate ``metric``."""

    dimension: str
    metric: str
    aggregation: str = "sum"
    chart_type: str = "bar"
    x_metric: str | None = None
    secondary_metric: str | None = None
    secondary_dimension: str | None = None
    limit_per_secondary: int | None = None
    limit: int = 12
    include_all_categories: bool = False
    filters: tuple[FilterSpec, ...] = ()
    scope: DateScope | None = None
    request_id: int = 1

    def shape(self, dimension_kind: str | None) -> str:
        """Which result shape the request produces."""
        if self.chart_type == "scatter":
            return "scatter"
        if self.chart_type == "combo":
            return "combo"
        if self.secondary_dimension and self.limit_per_secondary:
            return "per_group"
        if self.secondary_dimension:
            return "grid"
        if self.chart_type in ("line", "area") and dimension_kind == "time":
            return "chronological"
        return "ranked"

    @property
    def limited(self) -> bool:
        return not self.include_all_categories

    def columns(self) -> list[str]:
        named = [self.dimension, self.metric, self.x_metric, self.secondary_metric, self.secondary_dimension]
        return [c for c in named if c] + [f.column for f in self.filters]


@dataclass(frozen=True)
class DataQuery:
    """An explorer query: typed filters, text search, typed sort, one page."""

    filters: tuple[FilterSpec, ...] = ()
    search: str = ""
    sort_by: str | None = None
    descending: bool = False
    page: int = 1
    page_size: int = 25
    scope: DateScope | None = None

    def __post_init__(self) -> None:
        if self.page < 1:
            raise ValueError("page starts at 1")
        if not 10 <= self.page_size <= 100:
            raise ValueError("page_size must be between 10 and 100")


@dataclass(frozen=True)
class TableInfo:
    """What the jobs know about a table's columns: kind per column and which are typed."""

    kinds: dict[str, str]
    typed: dict[str, str] = field(default_factory=dict)
    # Columns already read as numbers / timestamps in the current projection (column -> its typed column).
    numbers: dict[str, str] = field(default_factory=dict)
    times: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    def kind(self, name: str | None) -> str | None:
        return self.kinds.get(name) if name else None
