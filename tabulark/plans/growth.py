"""A sales run that grows file by file, and what each file did to its profile.

The run keeps the staged rows and the counts of distinct values of every file. A new file
adds its own and leaves the others as they are; counts add up, so the profile after any
file follows from these small tables and no earlier row is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import field
from ..operators import profile as prof
from ..session import new_work_dir, path_exists
from .ledger import ledger_run

#: Statistics of a file's columns that add up over files.
ADDED = ("rows", "null_count", "date_like", "number_like", "new_values")


def add_files(staged: DataFrame, file_key: str, columns: Sequence[str], folder: str) -> None:
    """Add the rows of new export files to the run in ``folder``; files that it already has are left out."""
    spark = staged.sparkSession
    if path_exists(spark, f"{folder}/values"):
        known = spark.read.parquet(f"{folder}/values").select(file_key).distinct()
        staged = staged.join(known, file_key, "left_anti")
    staged.write.mode("append").parquet(f"{folder}/table")
    texts = staged.select(file_key, *[field(c).cast("string").alias(c) for c in columns])
    counts = texts.unpivot(file_key, [field(c) for c in columns], "column", "value").groupBy(file_key, "column", "value")
    # Written last: a run that stopped before this line takes the file again.
    counts.agg(F.count("*").alias("count")).write.mode("append").parquet(f"{folder}/values")


def profile_by_file(spark: SparkSession, file_key: str, columns: Sequence[str], folder: str) -> DataFrame:
    """The profile of every column just after each file, in ascending order of files."""
    values = spark.read.parquet(f"{folder}/values")
    stats = prof.column_stats(values, [file_key, "column"]).drop("distinct_count")
    news = values.where("value IS NOT NULL").groupBy("column", "value").agg(F.min(file_key).alias(file_key)).groupBy(file_key, "column").agg(F.count("*").alias("new_values"))
    stats = stats.join(news, [file_key, "column"], "left").fillna(0, ["new_values"])
    # One row for each file in a column's window.
    in_order = Window.partitionBy("column").orderBy(file_key)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    grown = stats.select(file_key, "column", F.col("new_values").alias("own_new"), *[F.sum(c).over(so_far).alias(c) for c in ADDED],
                         F.min("first_ts").over(so_far).alias("first_ts"), F.max("last_ts").over(so_far).alias("last_ts"))
    named = grown.withColumnRenamed("new_values", "distinct_count").join(F.broadcast(prof.column_catalog(spark, columns)), "column")
    is_time = F.col("kind") == "time"
    before = F.lag("kind").over(in_order)
    return prof.with_kind(named).select(
        file_key, "column", F.col("rows").cast("long").alias("run_rows"), "kind", F.col("null_count").cast("long"), F.col("distinct_count").cast("long"),
        F.col("own_new").cast("long").alias("new_values"), F.when(is_time, F.to_date("first_ts")).alias("min_date"), F.when(is_time, F.to_date("last_ts")).alias("max_date"),
        F.coalesce(before != F.col("kind"), F.lit(False)).alias("kind_changed"))


def growing_run_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each export file changed the profile of the sales run that the files before it left."""
    run = ledger_run(spark, source_dir)
    folder = new_work_dir(spark, "growing-run")
    add_files(run.staged(), "batch_id", run.data_columns, folder)
    found = profile_by_file(spark, "batch_id", run.data_columns, folder)
    found.write.parquet(f"{folder}/profile")
    return spark.read.parquet(f"{folder}/profile")
