"""Jobs over all uploads, the dated explorer, monthly snapshot merges and refreshed reports, against plain statements."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from tabulark.plans import charts, explore, overview, saves

# Uploads made up for these tests: one with business columns, one without, one of an unknown type.
SALES = 'Sale Date,Store,SALE_EXCL_VAT,Customer Type,phone\n03/01/2025,"So ""uth",\"1,000\",B2C,1\n,=East,,B2C,\n2025-01-02,North,10,B2B,2\n'
FILES = [(1, "till/SALES.csv", SALES.encode()), (2, "plain.csv", b"note,other\na,b\na,b\n"), (3, "scan.pdf", b"x")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame(FILES, "file_id long, file_name string, content binary").write.parquet(f"{path}/upload_files.parquet")
    return path


def test_explorer_by_date_keeps_ties_in_order(spark, sf_tiny):
    rows = explore.explorer_time_sort(spark, sf_tiny).orderBy("position").collect()
    others = [c for c in rows[0].asDict() if c not in ("direction", "position", "page", "ts", "sale_date")]

    def key(r):
        texts = [r[c] for c in others]
        return [(t is None, (t or "").lower()) for t in texts], [(t is None, t or "") for t in texts], r["sale_date"] or "~"

    up, down = ([r for r in rows if r["direction"] == d] for d in ("asc", "desc"))
    dated, undated = [r for r in up if r["ts"]], [r for r in up if not r["ts"]]
    for got, newest_first in ((up, False), (down, True)):
        want = sorted(sorted(dated, key=key), key=lambda r: r["ts"], reverse=newest_first) + sorted(undated, key=key)
        assert [r[3:] for r in got] == [r[3:] for r in want]
        assert [r["page"] for r in got] == [i // 25 + 1 for i in range(len(got))]


def test_monthly_merges_equal_a_dictionary_of_saves(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for save in range(300):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 3000))
        rows.append((save, rng.randint(1, 40), 1, 2, rng.randint(1, 9), at, at, rng.choice("ab"), "d", None, "{}"))
    schema = ("save_id long, artifact_id long, report_id long, request_id long, revision long, saved_at timestamp, "
              "received_at timestamp, artifact_hash string, dataset_hash string, title string, payload string")
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(f"{tmp_path}/artifact_saves.parquet")
    held, want = {}, []
    for month in sorted({r[6].month for r in rows}):
        before = dict(held)
        for r in (r for r in rows if r[6].month == month):
            held[r[1]] = max(held.get(r[1], (-1,)), (r[4], r[6], r[0], r[7]))
        saved = {r[1] for r in rows if r[6].month == month}
        replaced = sum(a in before and before[a][3] != held[a][3] for a in saved)
        inserted = len(saved - set(before))
        want.append((dt.date(2025, month, 1), inserted, replaced, len(saved) - inserted - replaced, len(held)))
    assert sorted(tuple(r) for r in saves.monthly_snapshot_merge(spark, str(tmp_path)).collect()) == want


def test_refreshed_reports_compare_saved_and_fresh_rows(spark, sf_tiny):
    batch = charts.chart_request_batch(spark, sf_tiny).collect()
    current = {r["artifact_id"]: r for r in saves.artifact_snapshot_upsert(spark, sf_tiny).collect()}
    got = saves.report_refresh(spark, sf_tiny).collect()
    assert {r["artifact_id"] for r in got} == set(current) and len(got) == len(current)
    for r in got:
        saved = json.loads(current[r["artifact_id"]]["payload"] or "{}").get("rows", [])
        fresh = [b for b in batch if b["request_id"] == r["request_id"] and b["status"] == "ok"]
        assert r["saved_total"] == pytest.approx(sum(s["value"] for s in saved))
        if r["status"] == "rebuilt":
            old, new = {s["label"] for s in saved}, {b["label"] for b in fresh}
            assert (r["kept_labels"], r["new_labels"], r["gone_labels"]) == (len(old & new), len(new - old), len(old - new))
            assert r["fresh_total"] == pytest.approx(sum(b["value"] for b in fresh))
        else:
            assert not fresh and r["fresh_total"] is None and r["kept_labels"] is None


def test_overview_of_a_quarter_adds_up(spark, sf_tiny):
    rows = overview.overview_for_date_range(spark, sf_tiny).collect()
    cards = [r for r in rows if r["section"] == "scorecard"]
    assert cards and len({(r["section"], r["ordinal"], r["rank"]) for r in rows}) == len(rows)
    for r in cards:
        assert r["points"] is None or sum(r["points"]) == pytest.approx(r["value"])
    assert any(r["points"] for r in cards) and all(r["prior_value"] is None for r in rows if r["section"] != "scorecard")
    pairs = {(r["ordinal"], r["dimension"], r["metric"]) for r in rows if r["section"] == "chart"}
    assert len({p[1:] for p in pairs}) == len(pairs)


def test_snapshots_merge_into_one_lasting_table(spark, tmp_path):
    at = dt.datetime(2025, 5, 1)
    fields = ("save_id long, artifact_id long, report_id long, request_id long, revision long, saved_at timestamp, received_at timestamp, "
              "artifact_hash string, dataset_hash string, title string, payload string")
    log = [(1, 7, 1, 1, 1, at, at, "a", "d", "first", None), (2, 8, 1, 1, 1, at, at, "b", "d", None, "{}")]

    def merged(rows):
        spark.createDataFrame(rows, fields).write.mode("overwrite").parquet(f"{tmp_path}/artifact_saves.parquet")
        found = saves.artifact_snapshot_upsert(spark, str(tmp_path))
        return sorted((r.artifact_id, r.title, r.saves, r.changed_save_id) for r in found.collect()), found.inputFiles()

    first, files = merged(log)
    assert first == [(7, "first", 1, 1), (8, None, 1, 2)]
    assert merged([*log, log[0]]) == (first, files)  # a repeated delivery writes nothing
    later, changed = merged([*log, (3, 7, 1, 1, 2, at, at, "c", "d", "second", None)])
    assert later == [(7, "second", 2, 3), (8, None, 1, 2)] and changed != files
