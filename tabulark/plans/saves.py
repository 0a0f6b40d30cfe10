"""Snapshot and fingerprint jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import snapshots as sn
from ..session import checkpoint_root, new_work_dir
from .charts import CHART_REQUESTS, chart_request_batch
from .ledger import ledger_run

ARTIFACT_SAVES = "artifact_saves"

# Equivalent DuckDB SQL (over the source tables, used by the tests) for the snapshot merge.
ARTIFACT_SNAPSHOT_UPSERT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY save_id) AS k FROM artifact_saves) WHERE k = 1),
o AS (SELECT *,
             lag(artifact_hash) OVER (PARTITION BY artifact_id ORDER BY revision, received_at, save_id) AS prev,
             row_number() OVER (PARTITION BY artifact_id ORDER BY revision DESC, received_at DESC, save_id DESC)
               AS newest
      FROM d),
c AS (SELECT *, prev IS NULL OR prev <> artifact_hash AS change FROM o),
l AS (SELECT artifact_id, save_id AS changed_save_id FROM (
        SELECT artifact_id, save_id, row_number() OVER (PARTITION BY artifact_id
                 ORDER BY revision DESC, received_at DESC, save_id DESC) AS k FROM c WHERE change) WHERE k = 1),
a AS (SELECT artifact_id, COUNT(*) AS saves, SUM(CASE WHEN change THEN 1 ELSE 0 END) AS writes,
             MIN(saved_at) AS first_saved_at FROM c GROUP BY 1)
SELECT w.artifact_id, w.report_id, w.request_id, w.revision, w.artifact_hash, w.dataset_hash, w.title, w.payload,
       a.saves, CAST(a.writes AS BIGINT) AS writes, l.changed_save_id, a.first_saved_at
FROM c w JOIN a USING (artifact_id) JOIN l USING (artifact_id) WHERE w.newest = 1
"""


def artifact_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{ARTIFACT_SAVES}.parquet")


def artifact_snapshot_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """All saves of a folder merged into its snapshot table, which lasts as long as the application.

    Called again, it changes only artifacts that were saved since.
    """
    table_dir = f"{checkpoint_root(spark)}/tabulark/snapshots-{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"
    return sn.merge_snapshots(table_dir, sn.snapshot_from_saves(artifact_saves(spark, source_dir)))


def dataset_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-independent fingerprint of the staged sales table's data columns."""
    run = ledger_run(spark, source_dir)
    return sn.fingerprint(run.staged(), run.data_columns)


def monthly_snapshot_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's saves merged into the one snapshot table, with what every merge changed."""
    table_dir = new_work_dir(spark, "monthly-snapshots")
    month = F.to_date(F.date_trunc("month", "received_at"))
    # Ordered by month on disk, so every merge reads its own month only.
    newest = sn.newest_saves(artifact_saves(spark, source_dir).withColumn("month", month), ("month", "artifact_id"))
    newest.write.partitionBy("month").parquet(f"{table_dir}/arrived")
    arrived = spark.read.schema(newest.schema).parquet(f"{table_dir}/arrived")
    table = arrived.drop("month").limit(0)
    report = []
    for (start,) in arrived.select("month").distinct().orderBy("month").collect():
        merged = sn.merge_newest(table, arrived.where(F.col("month") == F.lit(start)).drop("month"))
        table = sn.write_version(merged, table_dir, len(report) + 1)
        counts = table.agg(*[F.count_if(F.col("change") == c) for c in ("inserted", "replaced", "unchanged")], F.count("*"))
        report.append((start, *counts.first()))
    return spark.createDataFrame(report, "month date, inserted long, replaced long, unchanged long, table_rows long")


def saved_chart_rows(snapshot: DataFrame) -> DataFrame:
    """(artifact_id, label, value) of the chart rows stored in the snapshots' JSON payloads."""
    rows = snapshot.select("artifact_id", F.explode(F.expr(
        "try_variant_get(try_parse_json(payload), '$.rows', 'array<variant>')")).alias("row"))
    rows = rows.select("artifact_id", F.try_variant_get("row", "$.label", "string").alias("label"),
                       F.schema_of_variant(F.try_variant_get("row", "$.value", "variant")).alias("type"),
                       F.try_variant_get("row", "$.value", "double").alias("value"))
    return rows.where(F.col("label").isNotNull() & F.col("type").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")).drop("type")


def report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every saved report chart rebuilt from the current data, and how far its saved result has drifted."""
    snapshot = artifact_snapshot_upsert(spark, source_dir).select("artifact_id", "report_id", "request_id", "payload")
    batch = chart_request_batch(spark, source_dir)
    fresh = batch.where("status = 'ok'").join(snapshot.select("request_id").distinct(), "request_id", "left_semi")
    folder = new_work_dir(spark, "refreshed-reports")
    fresh.write.parquet(folder)
    fresh = spark.read.parquet(folder)
    saved = saved_chart_rows(snapshot)

    requests = spark.read.parquet(f"{source_dir.rstrip('/')}/{CHART_REQUESTS}.parquet").select("request_id").distinct()
    rejected = batch.where("status = 'rejected'").select("request_id").distinct().withColumn("rejected", F.lit(True))
    status = requests.join(rejected, "request_id", "left").select(
        "request_id", F.when(F.col("rejected"), "rejected").otherwise("rebuilt").alias("status"))
    fresh_labels = fresh.where("label IS NOT NULL").select("request_id", "label").distinct()
    fresh_facts = fresh.groupBy("request_id").agg(F.sum("value").alias("fresh_total")).join(
        fresh_labels.groupBy("request_id").agg(F.count("*").alias("fresh_labels")), "request_id", "left")
    saved_labels = saved.select("artifact_id", "label").distinct().join(snapshot.drop("payload"), "artifact_id")
    in_both = saved_labels.join(fresh_labels.withColumn("fresh", F.lit(True)), ["request_id", "label"], "left")
    label_facts = in_both.groupBy("artifact_id").agg(F.count("fresh").alias("kept"), F.count("*").alias("saved_labels"))
    totals = saved.groupBy("artifact_id").agg(F.sum("value").alias("saved_total"))

    out = (snapshot.drop("payload").join(status, "request_id", "left").join(fresh_facts, "request_id", "left")
           .join(label_facts, "artifact_id", "left").join(totals, "artifact_id", "left")
           .withColumn("status", F.coalesce("status", F.lit("missing")))
           .na.fill(0, ["kept", "saved_labels", "fresh_labels"]).na.fill(0.0, ["saved_total", "fresh_total"]))

    def if_rebuilt(value, name: str):
        return F.when(F.col("status") == "rebuilt", value).alias(name)

    kept = F.col("kept")
    return out.select("artifact_id", "report_id", "request_id", "status", if_rebuilt(kept, "kept_labels"),
                      if_rebuilt(F.col("fresh_labels") - kept, "new_labels"),
                      if_rebuilt(F.col("saved_labels") - kept, "gone_labels"), "saved_total",
                      if_rebuilt(F.col("fresh_total"), "fresh_total"))
