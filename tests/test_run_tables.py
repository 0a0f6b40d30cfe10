"""What a run writes for its jobs: no sorted copy for jobs that need no row order, and a new try after a failed one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulark.plans import explore, ledger, overview

DAYS = ("2024-12-31", "2025-04-01", " 2025-04-01 ", "01/04/2025", "2025-06-30", "no day", None)


@pytest.fixture
def source(spark, sf_tiny, tmp_path) -> str:
    """Seven sales of 1 to 7, made up for the tests."""
    schema = spark.read.parquet(f"{sf_tiny}/ledger_rows.parquet").schema
    rows = [{"batch_id": 1, "row_no": i, "sale_date": day, "site_name": f"Store {i % 2}", "net_sales": f" {i}"} for i, day in enumerate(DAYS, start=1)]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/ledger_rows.parquet")
    return str(tmp_path)


def unsorted(spark, source: str) -> bool:
    run = ledger.ledger_run(spark, source)
    return run._staged is None and "typed" not in run._tables


def test_period_comparison_needs_no_sorted_table(spark, source):
    found = overview.prior_period_comparison(spark, source).collect()
    assert [(r.metric, r.current_value, r.prior_value) for r in found] == [("net_sales", 14.0, 1.0)]
    assert unsorted(spark, source)


def test_overview_needs_no_sorted_table(spark, source):
    cards = overview.executive_overview(spark, source).where("section = 'scorecard'").collect()
    assert [(r.metric, r.value) for r in cards] == [("net_sales", 28.0)]  # rows without a day count too
    assert unsorted(spark, source)


def test_overview_for_dates_needs_no_sorted_table(spark, source):
    card = overview.overview_for_date_range(spark, source).where("section = 'scorecard'").first()
    assert (card.value, card.prior_value, card.points) == (14.0, 1.0, [9.0, 5.0])
    assert unsorted(spark, source)


def test_quartiles_need_no_sorted_table(spark, source):
    found = ledger.approx_median_summary(spark, source).collect()
    assert [(r.column, r.valid_count, r.p50) for r in found] == [("net_sales", 7, 4.0)]
    assert unsorted(spark, source)


def test_equal_dates_keep_their_order_in_both_directions(spark, source):
    rows = explore.explorer_time_sort(spark, source).orderBy("direction", "position").collect()
    sales = {d: [int(r.net_sales) for r in rows if r.direction == d] for d in ("asc", "desc")}
    assert sales == {"asc": [1, 2, 4, 3, 5, 6, 7], "desc": [5, 2, 4, 3, 1, 6, 7]}
    assert [r.position for r in rows] == [*range(1, 8)] * 2 and rows[0].ts == dt.datetime(2024, 12, 31)
    assert unsorted(spark, source)


def test_a_failed_table_is_built_again(spark, source):
    run = ledger.ledger_run(spark, source)
    with pytest.raises(Exception, match="made up"):
        run.materialize("sums", lambda: spark.range(9).select(F.when(F.col("id") == 5, F.raise_error(F.lit("made up"))).otherwise("x").alias("v")))
    assert run.materialize("sums", lambda: spark.range(3)).count() == 3
