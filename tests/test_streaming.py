"""Streaming jobs survive a stop and restart and end equal to the batch answer.

Input arrives by appending Parquet files to a landing folder; the made-up
saves and files below exist only for these tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tabulark.operators.snapshots import snapshot_from_saves
from tabulark.streaming import ledger as sl
from tabulark.streaming import saves as ss


def _stream_in_two_parts(spark, df, order_col, start):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect())
    half = len(keys) // 2
    for part in (keys[:half], keys[half:]):
        df.where(F.col(order_col).isin(*part)).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        query = start(stream, checkpoint, work)
        query.awaitTermination()
        query.stop()
    return work


def test_site_and_daily_totals_restart_without_double_counting(spark, sf_tiny):
    raw = spark.read.parquet(f"{sf_tiny}/ledger_rows.parquet")
    columns = [c for c in raw.columns if c not in ("batch_id", "row_no")]
    work = _stream_in_two_parts(spark, raw, "batch_id",
                                lambda s, c, w: sl.start_site_totals(s, columns, f"{w}/out", c))
    got = sorted(map(tuple, sl.read_totals(spark, f"{work}/out", ["label"]).collect()))
    want = sorted(map(tuple, sl.site_totals_updates(raw, columns).collect()))
    assert len(got) == len(want)
    assert all(g[0] == w[0] and g[2] == w[2] and abs((g[1] or 0) - (w[1] or 0)) < 1e-6 for g, w in zip(got, want))
    work = _stream_in_two_parts(spark, raw, "batch_id",
                                lambda s, c, w: sl.start_daily_totals(s, columns, f"{w}/out", c))
    got = {r["day"]: r["rows"] for r in sl.read_totals(spark, f"{work}/out", ["day"]).collect()}
    want = {r["day"]: r["rows"] for r in sl.daily_totals_updates(raw, columns).collect()}
    assert got == want


SAVES = ("save_id long, artifact_id long, report_id long, request_id long, revision long, saved_at timestamp, "
         "received_at timestamp, artifact_hash string, dataset_hash string, title string, payload string")


def test_snapshot_stream_ignores_late_and_repeated_saves(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, 7, 1, 1, 1, t, t, "a", "d", "x", "{}"),
        (2, 7, 1, 1, 3, t, t + dt.timedelta(hours=1), "b", "d", "x", "{}"),
        (3, 7, 1, 1, 2, t, t + dt.timedelta(hours=2), "c", "d", "x", "{}"),  # older revision arriving late
        (2, 7, 1, 1, 3, t, t + dt.timedelta(hours=1), "b", "d", "x", "{}"),  # same save delivered twice
        (4, 8, 1, 2, 1, t, t + dt.timedelta(hours=3), "z", "d", None, None),
        (5, 7, 1, 1, 4, t, t + dt.timedelta(hours=4), "b", "d", "y", "{}"),
    ]
    saves = spark.createDataFrame(rows, SAVES).withColumn("arrival", F.col("received_at").cast("long"))
    work = _stream_in_two_parts(
        spark, saves, "arrival",
        lambda s, c, w: ss.start_snapshot_merge(s.drop("arrival"), f"{w}/table", c))
    got = sorted(map(tuple, ss.read_snapshot(spark, f"{work}/table").collect()))
    want = sorted(map(tuple, snapshot_from_saves(saves.drop("arrival")).collect()))
    assert got == want
    newest = {r[0]: r for r in got}[7]
    assert newest[4] == "b" and newest[3] == 4


def test_totals_read_each_cell_once_and_leave_out_rows_without_a_key(spark):
    rows = spark.createDataFrame([(" North ", "2025-01-02", "1,000"), ("North", "02/01/2025", "5"), ("North", "soon", "7"),
                                  (" ", None, "9"), ("South", "2025-01-03", "n/a")],
                                 "site_name string, sale_date string, net_sales string")
    days = sl.daily_totals_updates(rows, rows.columns)
    assert sorted(map(tuple, days.collect())) == [(dt.date(2025, 1, 2), 1005.0, 2), (dt.date(2025, 1, 3), None, 1)]
    sites = sl.site_totals_updates(rows, rows.columns)
    assert sorted(map(tuple, sites.collect())) == [("North", 1012.0, 3), ("South", None, 1)]
    for totals in (days, sites):
        plan = totals._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" not in plan.split("Aggregate", 1)[1]
