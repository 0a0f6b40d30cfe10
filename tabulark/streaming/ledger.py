"""Streaming jobs over arriving sales export rows.

Each job is a Structured Streaming aggregation in update mode: Spark keeps
the running totals in its checkpointed state store, and every micro-batch
emits the totals that changed. A ``foreachBatch`` sink writes those rows to
one folder per epoch; a replayed epoch (after a crash or restart) overwrites
its own folder, so no batch is counted twice. Readers take the newest epoch's
row per key.

No watermark is set: late rows (dated months before their file) must still
update the day they belong to, and the keys (stores, days, distinct cells)
are what the batch jobs keep anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import date_day, num_value
from ..operators.snapshots import latest_per_key
from ..sources.staging import stage_cells


class EpochSink:
    """foreachBatch target: each micro-batch's rows into ``path/epoch=<id>``, replacing a replayed epoch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")


def _start(updates: DataFrame, output_dir: str, checkpoint_dir: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").foreachBatch(EpochSink(output_dir))
              .option("checkpointLocation", checkpoint_dir).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _totals(staged: DataFrame, key: Column, name: str) -> DataFrame:
    """Net sales and row count per key, without the rows that have none.

    Those rows leave after the aggregation, as the group that counts no key: a condition on the
    key before it would read every cell again, once for each pattern of the key.
    """
    read = staged.select(key.alias(name), num_value("net_sales").alias("value"))
    totals = read.groupBy(name).agg(F.sum("value").alias("value"), F.count(name).alias("rows"))
    return totals.where(F.col("rows") > 0)


def site_totals_updates(rows: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    return _totals(stage_cells(rows, data_columns), F.col("site_name"), "label")


def daily_totals_updates(rows: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    return _totals(stage_cells(rows, data_columns), date_day("sale_date"), "day")


def histogram_updates(rows: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    staged = stage_cells(rows, data_columns)
    long = staged.unpivot([], list(data_columns), "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def start_site_totals(rows: DataFrame, data_columns: Sequence[str], output_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running net sales and row count per store."""
    return _start(site_totals_updates(rows, data_columns), output_dir, checkpoint_dir, "site_totals", available_now)


def start_daily_totals(rows: DataFrame, data_columns: Sequence[str], output_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running net sales and row count per calendar day; late rows update their own day."""
    return _start(daily_totals_updates(rows, data_columns), output_dir, checkpoint_dir, "daily_totals",
                  available_now)


def start_value_histogram(rows: DataFrame, data_columns: Sequence[str], output_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running count of every (column, value), null included."""
    return _start(histogram_updates(rows, data_columns), output_dir, checkpoint_dir, "value_histogram",
                  available_now)


def read_totals(spark: SparkSession, output_dir: str, key: Sequence[str]) -> DataFrame:
    """Current totals: the newest epoch's row of every key."""
    return latest_per_key(spark.read.parquet(output_dir), key)
