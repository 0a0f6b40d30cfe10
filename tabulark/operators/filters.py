"""Filter clauses and date scopes as Spark predicates.

Text columns are read with the shared NUM and DATE rules; typed columns
(numbers and timestamps from a database extract) are used directly, so their
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.names import field
from ..functions.values import date_value, num_value, parse_timestamp
from ..specs import COMPARISONS, DateScope, FilterSpec, TableInfo


def number_of(name: str, info: TableInfo | None = None) -> Column:
    """The column as a double: NUM for text, the value itself (NaN as null) for numbers."""
    c = field(name)
    if info is not None and name in info.numbers:
        return field(info.numbers[name])
    if info is not None and info.typed.get(name) == "number":
        return F.when(~F.isnan(c.cast("double")), c.cast("double"))
    return num_value(c)


def time_of(name: str, info: TableInfo | None = None) -> Column:
    """The column as a local timestamp: DATE for text, the value itself for timestamps."""
    c = field(name)
    if info is not None and name in info.times:
        return field(info.times[name])
    if info is not None and info.typed.get(name) == "time":
        return c.cast("timestamp_ntz")
    return date_value(c)


def text_of(name: str, info: TableInfo | None = None) -> Column:
    c = field(name)
    if info is not None and info.typed.get(name) in ("number", "time"):
        text = c.cast("string")
        # Fractions of a second have six digits, as in a table staged as text.
        return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text) if info.typed[name] == "time" else text
    return c


def _literal_for(name: str, text: str | None, info: TableInfo | None) -> Column:
    typed = info.typed.get(name) if info is not None else None
    if typed == "number":
        return num_value(F.lit(text))
    if typed == "time":
        return date_value(F.lit(text))
    return F.lit(text)


def filter_condition(spec: FilterSpec, info: TableInfo | None = None) -> Column:
    """One clause as a predicate. Null cells never pass."""
    c = field(spec.column)
    op = spec.operator
    if op == "equals":
        return c.isNotNull() & (c == _literal_for(spec.column, spec.value, info))
    if op == "not_equals":
        return c.isNotNull() & (c != _literal_for(spec.column, spec.value, info))
    if op == "in":
        values = list(dict.fromkeys(spec.values))
        return c.isNotNull() & c.isin(*[_literal_for(spec.column, v, info) for v in values])
    if op == "date_range":
        lo, hi = spec.values
        ts = time_of(spec.column, info)
        return ts.isNotNull() & (ts >= date_value(F.lit(lo))) & (ts <= date_value(F.lit(hi)))
    if op in COMPARISONS:
        v = number_of(spec.column, info)
        bound = num_value(F.lit(spec.value))
        return v.isNotNull() & {">": v > bound, ">=": v >= bound, "<": v < bound, "<=": v <= bound}[COMPARISONS[op]]
    raise ValueError(f"unknown filter operator {op!r}")


def _parse_day(text: str | None) -> dt.date | None:
    if text is None:
        return None
    at = parse_timestamp(text.strip())
    if at is None:
        raise ValueError(f"not a date: {text!r}")
    return at.date()


def scope_condition(scope: DateScope, info: TableInfo | None = None) -> Column:
    """Day-inclusive date scope: rows without a valid date never pass."""
    start, end = _parse_day(scope.start), _parse_day(scope.end)
    ts = time_of(scope.column, info)
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if end is not None:
        after = end + dt.timedelta(days=1)
        cond = cond & (ts < F.lit(f"{after.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return cond


def all_conditions(filters: Sequence[FilterSpec], scope: DateScope | None = None,
                   info: TableInfo | None = None) -> Column:
    cond = F.lit(True)
    for f in filters:
        cond = cond & filter_condition(f, info)
    if scope is not None:
        cond = cond & scope_condition(scope, info)
    return cond


def search_condition(columns: Sequence[str], term: str) -> Column:
    """Case-insensitive literal substring search over the given columns, ORed."""
    needle = term.strip().lower()
    if not needle:
        return F.lit(True)
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.lower(F.coalesce(field(c), F.lit(""))).contains(needle)
    return cond
