"""A Pareto chart of every category, and the notes, facts and texts that are derived from it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulark.plans import charts, saves

SALES = [("2025-01-01", "Bakery", "60"), ("2025-01-01", "Drinks", "10"), ("2025-01-02", "Produce", "30")]
NOW = dt.datetime(2025, 1, 3)


def _table(spark, like: str, folder: str, name: str, rows: list[dict]) -> None:
    schema = spark.read.parquet(f"{like}/{name}.parquet").schema
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def source(spark, sf_tiny, tmp_path_factory) -> str:
    """Three sales, a Pareto chart (1) of all departments and a line (2) over the days."""
    folder = str(tmp_path_factory.mktemp("pareto"))
    _table(spark, sf_tiny, folder, "ledger_rows", [
        {"batch_id": 1, "row_no": i, "sale_date": day, "department": name, "net_sales": value}
        for i, (day, name, value) in enumerate(SALES)])
    common = {"metric": "net_sales", "aggregation": "sum", "result_limit": 12, "filters": [], "requested_at": NOW}
    _table(spark, sf_tiny, folder, "chart_requests", [
        {"request_id": 1, "dimension": "department", "chart_type": "pareto", "include_all_categories": True, **common},
        {"request_id": 2, "dimension": "sale_date", "chart_type": "line", "include_all_categories": False, **common}])
    _table(spark, sf_tiny, folder, "artifact_saves", [
        {"save_id": 1, "artifact_id": 7, "report_id": 3, "request_id": 1, "revision": 1, "saved_at": NOW, "received_at": NOW,
         "artifact_hash": "a", "dataset_hash": "d", "title": "Departments", "payload": "{}"}])
    return folder


def test_batch_runs_a_pareto_chart_without_a_limit(spark, source):
    rows = charts.chart_request_batch(spark, source).where("request_id = 1").orderBy("rank")
    assert [tuple(r) for r in rows.select("rank", "label", "value", "cumulative_pct").collect()] == [
        (1, "Bakery", 60.0, 60.0), (2, "Produce", 30.0, 90.0), (3, "Drinks", 10.0, 100.0)]


def test_saved_chart_of_every_category_is_rebuilt(spark, source):
    row = saves.report_refresh(spark, source).first()
    assert (row["artifact_id"], row["status"], row["new_labels"], row["fresh_total"]) == (7, "rebuilt", 3, 100.0)


def after_a_failed_batch(spark, source, monkeypatch, query) -> list:
    """Rows of a query whose chart batch stopped at its first attempt (the error is made up for the test)."""
    charts.ledger_run(spark, source)._tables.pop("chart_batch", None)
    broken = spark.range(9).select(F.when(F.col("id") == 5, F.raise_error(F.lit("made up"))).otherwise("x").alias("v"))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="made up"):
        patched.setattr(charts, "run_requests", lambda *_: broken)
        query(spark, source).collect()
    return query(spark, source).orderBy("request_id").collect()


def test_saved_charts_are_rebuilt_after_a_failed_batch(spark, source, monkeypatch):
    rows = after_a_failed_batch(spark, source, monkeypatch, saves.report_refresh)
    assert [(r["artifact_id"], r["status"], r["fresh_total"]) for r in rows] == [(7, "rebuilt", 100.0)]
