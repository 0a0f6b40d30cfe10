"""Approximate profiles stay within their stated error bounds of the exact answers (sf0.01)."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tabulark.functions.values import num_value
from tabulark.plans import ledger


def test_distinct_estimates(spark, sf_small):
    exact = {r["column"]: r["distinct_count"] for r in ledger.complete_profile(spark, sf_small).collect()}
    for r in ledger.approx_distinct_profile(spark, sf_small).collect():
        want = exact[r["column"]]
        if want <= 1000:
            assert r["distinct_estimate"] == want, r
        else:
            assert abs(r["distinct_estimate"] - want) <= 0.05 * want, r


def test_quartiles_are_values_within_rank_error(spark, sf_small):
    run = ledger.ledger_run(spark, sf_small)
    for r in ledger.approx_median_summary(spark, sf_small).collect():
        values = sorted(x[0] for x in run.staged().select(num_value(F.col(r["column"]))).collect() if x[0] is not None)
        n = len(values)
        assert r["valid_count"] == n
        for p, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in values
            below, upto = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n, (r["column"], p, got)


def test_frequent_values_within_error(spark, sf_small):
    run = ledger.ledger_run(spark, sf_small)
    rows = run.staged().count()
    exact = {(r["column"], r["value"]): r["count"] for r in run.histogram().where(F.col("value").isNotNull()).collect()}
    got = ledger.approx_top_categories(spark, sf_small).collect()
    by_column: dict[str, list] = {}
    for r in got:
        assert abs(r["count_estimate"] - exact[(r["column"], r["value"])]) <= 0.001 * rows
        by_column.setdefault(r["column"], []).append(r)
    for column, listed in by_column.items():
        counts = sorted((c for (col, _), c in exact.items() if col == column), reverse=True)
        tenth = counts[min(9, len(counts) - 1)]
        must = {v for (col, v), c in exact.items() if col == column and c > tenth + 0.002 * rows}
        assert must <= {r["value"] for r in listed}, column
        estimates = [(-r["count_estimate"], r["value"]) for r in sorted(listed, key=lambda r: r["rank"])]
        assert estimates == sorted(estimates)
