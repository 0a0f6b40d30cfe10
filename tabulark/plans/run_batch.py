"""Every upload and the registered database table as a run of its own, all in the same few jobs.

Tables with different headers can't share columns, so a row keeps its cells as an array
and the headers are data beside it. Profiles, chart choices and results are keyed by run:
the number of jobs is the same for one file and for a million.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import display_label
from ..functions.values import date_value, num_value, strip_cell
from ..operators import profile as prof
from ..operators.headers import role_catalog
from ..session import new_work_dir
from ..sources import database as db
from .choices import Fields
from .overview import NO_ROWS, OVERVIEW_CHART_LIMIT, SCORECARD_LIMIT
from .sources import TILL_EXTRACT
from .uploads import stored_uploads

CHOICES = ("run string, section string, ordinal int, chart_type string, dimension string, dimension_pos int, "
           "metric string, metric_pos int, label string, reason string")
_PROFILE = ["run", "column", "position", "kind", "sensitive", "null_ratio", "distinct_count", "roles"]


@dataclass(frozen=True)
class RunBatch:
    """Stored tables: ``runs`` (run, source, file_id, source_name, row_count), ``rows`` (run, line, cells), ``profile``."""

    runs: DataFrame
    rows: DataFrame
    profile: DataFrame


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _run(source: str, file_id: Column) -> list[Column]:
    return [F.concat_ws(":", F.lit(source), file_id.cast("string")).alias("run"), F.lit(source).alias("source"), file_id.cast("long").alias("file_id")]


def run_profile(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Profile of every column (run, position, column) of every run, each judged by its run alone.

    The columns of a run without rows are of kind unknown.
    """
    cells = rows.select("run", F.posexplode("cells").alias("at", "value"))
    histogram = cells.groupBy("run", "at", "value").agg(F.count("*").alias("count"))
    stats = prof.column_stats(histogram, ["run", "at"]).withColumn("position", F.col("at") + 1).drop("at")
    kinds = prof.with_kind(columns.join(stats, ["run", "position"], "left").select("*", *prof.name_flags(F.col("column"))))
    is_time = F.col("kind") == "time"
    return kinds.select("run", "column", "position", "kind", "sensitive", F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
                        F.coalesce(F.round(F.col("null_count") / F.col("rows"), 4), F.lit(0.0)).alias("null_ratio"),
                        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                        F.when(is_time, F.to_date("first_ts")).alias("min_date"), F.when(is_time, F.to_date("last_ts")).alias("max_date"))


def staged_runs(spark: SparkSession, source_dir: str) -> RunBatch:
    """Stage every accepted upload and the registered database table once, and profile each."""
    folder = new_work_dir(spark, "runs")
    cells, outcomes = stored_uploads(spark, source_dir)
    file_run = _run("file", F.col("file_id"))
    listed = F.sort_array(F.collect_list(F.struct("column_pos", "value")))["value"]  # as many cells as the file has columns
    files = cells.groupBy("file_id", "line").agg(listed.alias("cells")).select(file_run[0], "line", "cells")
    table = db.stage_as_text(spark.read.parquet(f"{source_dir.rstrip('/')}/{TILL_EXTRACT}.parquet"))
    database_run = _run("database", F.lit(None))
    extract = table.select(database_run[0], F.lit(None).cast("long").alias("line"), F.array(*[strip_cell(c) for c in table.columns]).alias("cells"))
    rows = _stored(files.unionByName(extract), f"{folder}/rows")

    named = cells.where("line = 1").select(file_run[0], F.col("column_pos").alias("position"), F.col("column_name").alias("column"))
    own = spark.createDataFrame(list(enumerate(table.columns, start=1)), "position int, column string")
    profile = _stored(run_profile(rows, named.unionByName(own.select(database_run[0], "position", "column"))), f"{folder}/profile")
    sources = outcomes.where("accepted").select(*file_run, F.col("safe_name").alias("source_name")).unionByName(
        spark.range(1).select(*database_run, F.lit(TILL_EXTRACT).alias("source_name")))
    counts = rows.groupBy("run").agg(F.count("*").alias("row_count"))
    # A database table without rows is still a run.
    runs = _stored(sources.join(counts, "run", "left").fillna(0, ["row_count"]), f"{folder}/runs")
    return RunBatch(runs, rows, profile)


def _chosen(profiles: pd.DataFrame) -> pd.DataFrame:
    """Scorecard candidates and overview charts of one run, from its profile."""
    run = profiles["run"].iloc[0]
    rows = profiles.sort_values("position").to_dict("records")
    roles = [{"role": role, "rank": int(rank), **r} for r in rows for role, rank in (x.split(" ") for x in r["roles"])]
    fields = Fields.of(rows, [{k: r[k] for k in ("role", "rank", "column", "position")} for r in roles])
    place = {r["column"]: r["position"] for r in rows} | {None: None}
    out = [(run, "scorecard", i, None, None, None, m, place[m], display_label(m), None) for i, m in enumerate(fields.scorecard_candidates(), start=1)]
    out += [(run, "chart", i, chart, dim, place[dim], metric, place[metric], None, reason)
            for i, (chart, dim, metric, reason) in enumerate(fields.overview_charts(), start=1)]
    return pd.DataFrame(out, columns=[c.split()[0] for c in CHOICES.split(", ")]).astype({"dimension_pos": "Int32", "metric_pos": "Int32"})


def chosen_fields(batch: RunBatch) -> DataFrame:
    """What the overview of each run shows; the rows of one run's profile are as many as its columns."""
    role = F.concat_ws(" ", "role", F.col("rank").cast("string"))
    roles = role_catalog(batch.profile, ["run"]).groupBy("run", "column").agg(F.collect_list(role).alias("roles"))
    profile = batch.profile.join(roles, ["run", "column"], "left").withColumn("roles", F.coalesce("roles", F.array().cast("array<string>")))
    return profile.select(*_PROFILE).groupBy("run").applyInPandas(_chosen, CHOICES)


def overviews(batch: RunBatch) -> DataFrame:
    """The automatic overview of every run.

    Each row meets what its run's overview shows in a join, so all totals and charts of
    all runs are one aggregation over one scan.
    """
    choices = _stored(chosen_fields(batch), new_work_dir(batch.rows.sparkSession, "run-choices"))
    drawn = choices.where("metric_pos IS NOT NULL AND (section = 'scorecard' OR dimension_pos IS NOT NULL)")
    wanted = drawn.select("run", "section", "ordinal", "chart_type", "dimension_pos", "metric_pos")
    value = num_value(F.element_at("cells", F.col("metric_pos")))
    cells = batch.rows.join(wanted, "run").select("run", "section", "ordinal", "chart_type", F.element_at("cells", F.col("dimension_pos")).alias("label"), value.alias("value"))
    groups = (cells.where("section = 'scorecard' OR label IS NOT NULL").groupBy("run", "section", "ordinal", "chart_type", "label")
              .agg(F.sum("value").alias("value")))
    groups = _stored(groups, new_work_dir(batch.rows.sparkSession, "run-groups"))

    none = {c: F.lit(None).cast(t).alias(c) for c, t in (("chart_type", "string"), ("dimension", "string"), ("rank", "int"), ("note", "string"))}
    by_run = Window.partitionBy("run").orderBy("ordinal")
    totals = groups.where("section = 'scorecard' AND value IS NOT NULL").select("run", "section", "ordinal", "value").withColumn("place", F.row_number().over(by_run)).where(F.col("place") <= SCORECARD_LIMIT)
    cards = totals.join(choices.select("run", "section", "ordinal", "metric", "label"), ["run", "section", "ordinal"]).select(
        "run", "section", F.col("place").alias("ordinal"), none["chart_type"], none["dimension"], "metric", none["rank"], "label", "value", none["note"])

    at = F.when(F.col("chart_type").isin("line", "area"), date_value("label"))
    in_time = F.col("chart_type").isin("line", "area")
    order = [F.when(in_time, at.isNull()).otherwise(F.col("value").isNull()), F.when(in_time, F.unix_micros(at.cast("timestamp")).cast("double")).otherwise(-F.col("value")), F.col("label")]
    ranked = groups.where("section = 'chart'").withColumn("rank", F.row_number().over(Window.partitionBy("run", "ordinal").orderBy(*order))).where(F.col("rank") <= OVERVIEW_CHART_LIMIT)
    shown = ranked.select("run", "ordinal", "rank", "label", F.coalesce("value", F.lit(0.0)).alias("value"))
    missing = F.col("rank").isNull()
    reason = F.when(F.col("metric_pos").isNotNull() & F.col("dimension_pos").isNotNull(), NO_ROWS).otherwise(F.col("reason"))
    charts = choices.where("section = 'chart'").drop("label").join(shown, ["run", "ordinal"], "left").select(
        "run", F.when(missing, "omitted").otherwise("chart").alias("section"), "ordinal", "chart_type", "dimension", "metric", "rank", "label", "value", F.when(missing, reason).alias("note"))
    return cards.unionByName(charts)


def run_overviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The automatic overview of every accepted upload and of the registered database table."""
    batch = staged_runs(spark, source_dir)
    return batch.runs.select("run", "source", "file_id").join(overviews(batch), "run").drop("run")
