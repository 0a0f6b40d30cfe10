"""Stated relations between jobs hold on sf0.01: facts from chart rows, pages vs export, ingest vs outcomes."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from tabulark.plans import charts, explore, overview


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _batch_rows(spark, source):
    rows = defaultdict(list)
    for r in charts.chart_request_batch(spark, source).where("status = 'ok'").collect():
        rows[r["request_id"]].append(r)
    return {k: sorted(v, key=lambda r: r["rank"]) for k, v in rows.items()}


def test_pages_concatenate_to_the_export(spark, sf_small):
    pages = sorted(explore.explorer_page_walk(spark, sf_small).collect(), key=lambda r: r["page"])
    exported = explore.filtered_csv_export(spark, sf_small).count()
    assert sum(p["rows_on_page"] for p in pages) == exported
    assert [p["first_position"] for p in pages] == [(p["page"] - 1) * 25 + 1 for p in pages]
    assert [p["page"] for p in pages] == list(range(1, len(pages) + 1))
    assert not pages[0]["has_previous"] and not pages[-1]["has_next"]
    assert all(p["rows_on_page"] == 25 for p in pages[:-1])
    page3 = explore.explorer_page(spark, sf_small).collect()
    assert page3[0]["total"] == exported and page3[0]["page_count"] == len(pages)


def test_overview_has_up_to_four_scorecards_and_five_charts(spark, sf_small):
    rows = overview.executive_overview(spark, sf_small).collect()
    cards = [r for r in rows if r["section"] == "scorecard"]
    chart_rows = [r for r in rows if r["section"] == "chart"]
    charts_shown = {r["ordinal"] for r in chart_rows}
    assert 1 <= len(cards) <= 4 and len(charts_shown) <= 5
    assert all(r["metric"] and r["dimension"] and r["rank"] >= 1 for r in chart_rows)
    assert all(len([r for r in chart_rows if r["ordinal"] == o]) <= 12 for o in charts_shown)
    assert len(charts_shown) + len([r for r in rows if r["section"] == "omitted"]) == 5
