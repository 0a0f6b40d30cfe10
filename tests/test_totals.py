"""Stored totals, the monthly review and the growing run against plain recomputations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tabulark.operators.charts import chart_groups
from tabulark.operators.totals import answers
from tabulark.plans import growth, ledger
from tabulark.session import new_work_dir


def test_files_added_one_by_one_give_the_profile_of_all_at_once(spark, sf_tiny):
    run = ledger.ledger_run(spark, sf_tiny)
    whole = growth.growing_run_profile(spark, sf_tiny)
    batches = [r[0] for r in run.staged().select("batch_id").distinct().orderBy("batch_id").collect()]
    folder, cut = new_work_dir(spark, "grown"), batches[len(batches) // 2]
    for part in (F.col("batch_id") < cut, F.col("batch_id") <= cut, F.lit(True)):  # files that are there already come again
        growth.add_files(run.staged().where(part), "batch_id", run.data_columns, folder)
    assert spark.read.parquet(f"{folder}/table").count() == run.staged().count()
    grown = growth.profile_by_file(spark, "batch_id", run.data_columns, folder)
    assert sorted(map(tuple, grown.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    final = {r.column: r for r in whole.where(F.col("batch_id") == batches[-1]).collect()}
    news = {r.column: r.n for r in whole.groupBy("column").agg(F.sum("new_values").alias("n")).collect()}
    for r in ledger.complete_profile(spark, sf_tiny).collect():
        f = final[r.column]
        assert (f.kind, f.null_count, f.distinct_count, f.min_date, f.max_date) == (r.kind, r.null_count, r.distinct_count, r.min_date, r.max_date)
        assert news[r.column] == r.distinct_count
