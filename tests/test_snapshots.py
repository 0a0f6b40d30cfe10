"""Snapshot merge against a brute-force statement of it; fingerprint invariance."""

from __future__ import annotations

import datetime as dt
import random

from tabulark.operators.snapshots import fingerprint, snapshot_from_saves

SCHEMA = ("save_id long, artifact_id long, report_id long, request_id long, revision long, saved_at timestamp, "
          "received_at timestamp, artifact_hash string, dataset_hash string, title string, payload string")


def _saves():
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for save_id in range(1, 400):
        artifact = 1 if save_id % 2 else rng.randint(2, 12)
        revision = rng.randint(1, 30)
        received = base + dt.timedelta(minutes=rng.randint(0, 5000))
        row = (save_id, artifact, 1, artifact * 10, revision, received - dt.timedelta(seconds=5), received,
               rng.choice(["h1", "h2", "h3"]), "d", rng.choice([None, "t"]), "{}")
        rows.append(row)
        if save_id % 17 == 0:
            rows.append(row)
    return rows


def brute_force(rows):
    once = {r[0]: r for r in rows}.values()
    out = {}
    by_artifact: dict[int, list] = {}
    for r in once:
        by_artifact.setdefault(r[1], []).append(r)
    for artifact, saves in by_artifact.items():
        saves.sort(key=lambda r: (r[4], r[6], r[0]))
        writes, prev, run_start = 0, None, None
        for s in saves:
            if s[7] != prev:
                writes += 1
                run_start = s[0]
            prev = s[7]
        w = saves[-1]
        out[artifact] = (artifact, w[2], w[3], w[4], w[7], w[8], w[9], w[10], len(saves), writes, run_start,
                         min(s[5] for s in saves))
    return sorted(out.values())


def test_snapshot_equals_brute_force(spark):
    rows = _saves()
    shuffled = rows[:]
    random.Random(9).shuffle(shuffled)
    got = snapshot_from_saves(spark.createDataFrame(shuffled, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_fingerprint_ignores_order_and_sees_changes(spark):
    rows = [("a", None, "1"), ("a", "", "1"), ("b", "x", None), ("b", "x", None)]
    schema = "c1 string, c2 string, c3 string"
    cols = ["c1", "c2", "c3"]
    one = fingerprint(spark.createDataFrame(rows, schema), cols).first()
    two = fingerprint(spark.createDataFrame(list(reversed(rows)), schema).repartition(3), cols).first()
    assert one["fingerprint"] == two["fingerprint"] and one["row_count"] == 4 and len(one["fingerprint"]) == 64
    changed = fingerprint(spark.createDataFrame(rows[:3] + [("b", "x", "")], schema), cols).first()
    fewer = fingerprint(spark.createDataFrame(rows[:3], schema), cols).first()
    assert changed["fingerprint"] != one["fingerprint"] and fewer["fingerprint"] != one["fingerprint"]
