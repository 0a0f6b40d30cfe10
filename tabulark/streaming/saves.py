"""Streaming merge of artifact saves into the snapshot table.

Every micro-batch appends its saves that were not seen before (by save_id)
to an append-only save log, then recomputes the snapshot rows of the
artifacts it touched from their full save history, with the same batch
operator as the one-off merge. A late save (older than one already applied)
therefore cannot overwrite a newer one, and a repeated delivery changes
nothing. Log and snapshot updates are written per epoch, so a replayed epoch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.snapshots import latest_per_key, snapshot_from_saves
from ..session import path_exists


class SnapshotMerge:
    """foreachBatch target keeping ``root/log`` (saves) and ``root/snapshot`` (per-artifact rows)."""

    def __init__(self, root: str):
        self.log = f"{root}/log"
        self.snapshot = f"{root}/snapshot"

    def _earlier_log(self, spark: SparkSession, epoch_id: int) -> DataFrame | None:
        if not path_exists(spark, self.log):
            return None
        return spark.read.parquet(self.log).where(F.col("epoch") < epoch_id).drop("epoch")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["save_id"])
        earlier = self._earlier_log(spark, epoch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select("save_id"), "save_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{self.log}/epoch={epoch_id}")
        added = spark.read.parquet(f"{self.log}/epoch={epoch_id}")
        touched = added.select("artifact_id").distinct()
        history = spark.read.parquet(self.log).where(F.col("epoch") <= epoch_id).drop("epoch")
        history = history.join(touched, "artifact_id", "left_semi")
        snapshot_from_saves(history).write.mode("overwrite").parquet(f"{self.snapshot}/epoch={epoch_id}")


def start_snapshot_merge(saves: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = (saves.writeStream.foreachBatch(SnapshotMerge(root)).option("checkpointLocation", checkpoint_dir)
              .queryName("snapshot_merge"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot table: the newest epoch's row of every artifact."""
    return latest_per_key(spark.read.parquet(f"{root}/snapshot"), ["artifact_id"])
