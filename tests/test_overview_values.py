"""Daily courses and period comparisons of the overview against sums in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tabulark.plans import overview
from tests.rules import expected_date, expected_number

QUARTER = (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
BEFORE = (dt.date(2024, 12, 31), dt.date(2025, 3, 31))


@pytest.fixture(scope="module")
def sales(spark, sf_tiny):
    """Day and cells of every sale."""
    strip = lambda cell: (cell or "").strip() or None
    rows = [{k: strip(v) if isinstance(v, str) else v for k, v in r.asDict().items()} for r in spark.read.parquet(f"{sf_tiny}/ledger_rows.parquet").collect()]
    dated = [(expected_date(r["sale_date"]), r) for r in rows]
    return [(at.date() if isinstance(at, dt.datetime) else at, r) for at, r in dated]


def total(rows, metric):
    numbers = [n for r in rows if (n := expected_number(r[metric])) is not None]
    return sum(numbers) if numbers else None


def test_daily_courses(spark, sf_tiny, sales):
    days = defaultdict(list)
    for day, row in sales:
        if day:
            days[day].append(row)
    found = overview.sparkline(spark, sf_tiny).collect()
    assert {r.scope for r in found} >= {"all"}
    for r in found:
        shown = sorted(d for d in days if r.scope == "all" or QUARTER[0] <= d <= QUARTER[1])
        assert r.days == shown
        assert r.points == pytest.approx([total(days[d], r.metric) or 0 for d in shown])


def test_quarter_against_the_days_before(spark, sf_tiny, sales):
    within = lambda span: [r for d, r in sales if d and span[0] <= d <= span[1]]
    found = overview.prior_period_comparison(spark, sf_tiny).collect()
    first = min(d for d, _ in sales if d)
    assert bool(found) == (first <= BEFORE[0])
    for r in found:
        now, before = total(within(QUARTER), r.metric), total(within(BEFORE), r.metric)
        assert (r.current_value, r.prior_value) == pytest.approx((now, before))
        assert r.change_pct == pytest.approx((now - before) / abs(before) * 100, abs=0.01)
        assert r.prior_label == "2024-12-31 to 2025-03-31"


def test_starting_charts_are_distinct_and_use_safe_columns(spark, sf_tiny):
    found = overview.starter_proposals(spark, sf_tiny).collect()
    assert [r.ordinal for r in found] == list(range(1, len(found) + 1)) and 0 < len(found) <= 5
    assert len({(r.dimension, r.metric) for r in found}) == len(found)
    kinds = [r.chart_type for r in found]
    assert kinds == sorted(kinds, key=["line", "bar"].index)
    assert not {r.dimension for r in found} & {"customer_email", "customer_phone", "customer_id"}
