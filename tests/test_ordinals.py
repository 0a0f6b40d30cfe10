"""Distributed positions equal a plain row_number, also with a key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulark.operators.ordinals import with_line_ordinals, with_positions, with_running_total


def _data(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        rows.append((group, rng.randint(0, 500), i, rng.randint(1, 5)))
    return spark.createDataFrame(rows, "g string, k int, uid int, w int").repartition(7)


def test_positions_match_row_number(spark):
    df = _data(spark)
    order = [F.col("k").desc(), F.col("uid").asc()]
    got = with_positions(df, order, group=["g"], name="pos").select("uid", "pos")
    want = df.select("uid", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_positions_are_dense(spark):
    df = _data(spark)
    got = with_positions(df, [F.col("uid").asc()], name="pos").select("uid", "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 3001))
    assert all(r["pos"] == r["uid"] + 1 for r in got)


def test_running_total_matches_window(spark):
    df = _data(spark)
    order = [F.col("k").asc(), F.col("uid").asc()]
    got = with_running_total(df, order, "w", group=["g"], name="before").select("uid", "before")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("uid", F.coalesce(F.sum("w").over(w), F.lit(0)).alias("before"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_line_ordinals_with_repeated_lines_and_both_offset_paths(spark, monkeypatch):
    from tabulark.operators import ordinals

    rows = [(f, line, f"{f}-{line}") for f in (3, 1, 2) for line in range(1, 400 if f == 1 else 30)]
    rows += [(1, 5, "1-5"), (1, 5, "1-5"), (2, 7, "2-7")]
    df = spark.createDataFrame(rows, "file long, line long, text string").repartition(5)
    want = sorted(rows, key=lambda r: (r[0], r[1]))
    for small in (ordinals.SMALL_BLOCK_TABLE, 0):
        monkeypatch.setattr(ordinals, "SMALL_BLOCK_TABLE", small)
        got = with_line_ordinals_sorted(ordinals, df)
        assert [r[1:] for r in got] == [(f, line, t) for f, line, t in want]
        assert [r[0] for r in got] == list(range(len(rows)))


def with_line_ordinals_sorted(ordinals, df):
    out = ordinals.with_line_ordinals(df, "file", "line", name="ord", block=64)
    return sorted((r["ord"], r["file"], r["line"], r["text"]) for r in out.collect())


def test_lines_come_in_order_after_one_sort(spark):
    """The order that numbering leaves is kept, so writing the rows needs no second sort."""
    lines = spark.range(400).selectExpr("id % 4 AS file", "399 - id AS line").repartition(5)
    numbered = with_line_ordinals(lines, "file", "line", block=64)
    parts = numbered.rdd.mapPartitions(lambda rows: [[r["ordinal"] for r in rows]]).collect()
    assert all(p == sorted(p) for p in parts) and sorted(sum(parts, [])) == list(range(400))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    sorts = [x for x in plan.split("Initial Plan")[0].splitlines() if "Sort [" in x and "line#" in x]  # others are of the few block counts
    assert len(sorts) == 1
