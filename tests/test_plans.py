"""Physical plans have the intended shape: one shuffle, bounded top-N, pushed filters, pruned columns."""

from __future__ import annotations

from tabulark.operators import charts as ch
from tabulark.operators import profile as prof
from tabulark.plans import explore, ledger
from tabulark.specs import ChartSpec


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_histogram_is_one_shuffle(spark, sf_small):
    run = ledger.ledger_run(spark, sf_small)
    text = plan(prof.value_histogram(run.staged(), run.data_columns))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Expand" in text


def test_limited_ranking_uses_window_group_limit(spark, sf_small):
    run = ledger.ledger_run(spark, sf_small)
    specs = [ChartSpec("site_name", "net_sales", limit=12, request_id=1),
             ChartSpec("channel", "cost", "avg", limit=5, request_id=2)]
    assert "WindowGroupLimit" in plan(ch.run_charts(run.staged(), specs, run.info()))
    assert "WindowGroupLimit" in plan(prof.top_values(run.histogram()))


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf_small):
    text = plan(explore.text_equality_filter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,Online)" in text
    assert "ReadSchema: struct<row_index:bigint,region:string,channel:string>" in text
