"""The saved-request chart batch against a brute-force recomputation of every valid request in plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from tabulark.plans import charts

from .rules import expected_date, expected_number

COMPARE = {">": float.__gt__, ">=": float.__ge__, "<": float.__lt__, "<=": float.__le__}
OPS = {"greater_than": ">", "greater_or_equal": ">=", "less_than": "<", "less_or_equal": "<="}


def _strip(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    s = re.sub(r"^[\s\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+|"
               r"[\s\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$", "", v)
    return s or None


def _day(text):
    ts = expected_date(text)
    return ts.date() if ts else None


def _passes(row, f) -> bool:
    cell = row[f["column"]]
    op = f["operator"]
    if op == "equals":
        return cell is not None and cell == f["value"]
    if op == "not_equals":
        return cell is not None and cell != f["value"]
    if op == "in":
        return cell is not None and cell in set(f["values"])
    if op == "date_range":
        ts = expected_date(cell)
        lo, hi = (expected_date(v) for v in f["values"])
        return ts is not None and lo <= ts <= hi
    v = expected_number(cell)
    return v is not None and COMPARE[OPS[op]](v, expected_number(f["value"]))


def _aggregate(values, rows, aggregation):
    nums = [v for v in values if v is not None]
    if aggregation == "count":
        return float(rows)
    if not nums:
        return None
    return sum(nums) if aggregation == "sum" else sum(nums) / len(nums)


def brute_force(staged: list[dict], req: dict, kinds: dict) -> list[tuple]:
    dim, sec = req["dimension"], req["secondary_dimension"]
    scope = (req["scope_column"], req["scope_start"], req["scope_end"]) if req["scope_column"] else None
    groups = defaultdict(lambda: {"m": [], "x": [], "s": [], "n": 0})
    frame_m, frame_n = [], 0
    for row in staged:
        if row[dim] is None or (sec and row[sec] is None):
            continue
        if not all(_passes(row, f) for f in (req["filters"] or [])):
            continue
        if scope:
            d = _day(row[scope[0]])
            if d is None or (scope[1] and str(d) < scope[1]) or (scope[2] and str(d) > scope[2]):
                continue
        g = groups[(row[dim], row[sec] if sec else None)]
        g["n"] += 1
        frame_n += 1
        if req["aggregation"] != "count":
            g["m"].append(expected_number(row[req["metric"]]))
            frame_m.append(expected_number(row[req["metric"]]))
            if req["x_metric"]:
                g["x"].append(expected_number(row[req["x_metric"]]))
            if req["secondary_metric"]:
                g["s"].append(expected_number(row[req["secondary_metric"]]))
    agg = req["aggregation"]
    items = [(label, second, _aggregate(g["m"], g["n"], agg), _aggregate(g["x"], g["n"], agg),
              _aggregate(g["s"], g["n"], agg)) for (label, second), g in groups.items()]

    def by_value(t):
        return (t[2] is None, -(t[2] or 0.0), t[0], t[1] or "")

    chart = req["chart_type"]
    if sec and req["limit_per_secondary"]:
        kept = []
        for second in sorted({t[1] for t in items}):
            ranked = sorted([t for t in items if t[1] == second], key=by_value)
            kept += ranked[:req["limit_per_secondary"]]
        items = kept
    elif chart in ("line", "area") and kinds[dim] == "time" and not sec:
        items.sort(key=lambda t: (expected_date(t[0]) is None, expected_date(t[0]) or 0, t[0]))
    else:
        items.sort(key=by_value)
    if not req["include_all_categories"] and not (sec and req["limit_per_secondary"]):
        items = items[:req["result_limit"]]
    scope_total = float(frame_n) if agg == "count" else _aggregate(frame_m, frame_n, agg)
    values = [t[2] or 0.0 for t in items]
    positive = sum(max(v, 0.0) for v in values)
    total = sum(values)
    out, running = [], 0.0
    for rank, (t, v) in enumerate(zip(items, values), start=1):
        running += v
        share = (max(v, 0.0) / positive * 100 if positive > 0 else 0.0) if chart in ("pie", "donut") else None
        cumulative = (0.0 if total == 0 else round(running / total * 100, 2)) if chart == "pareto" else None
        out.append((req["request_id"], rank, t[0], t[1], v, (t[3] or 0.0) if chart == "scatter" else None,
                    (t[4] or 0.0) if chart == "combo" else None, share, cumulative, scope_total))
    return out


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("scale", ["sf_tiny", "sf_small"])
def test_batch_equals_brute_force(spark, request, scale):
    source = request.getfixturevalue(scale)
    raw = pd.read_parquet(f"{source}/ledger_rows.parquet")
    data_columns = [c for c in raw.columns if c not in ("batch_id", "row_no")]
    staged = [{c: _strip(r[c]) for c in data_columns} for r in raw.to_dict("records")]
    reqs = pd.read_parquet(f"{source}/chart_requests.parquet").to_dict("records")
    for r in reqs:
        r["filters"] = [dict(f) for f in r["filters"]] if r["filters"] is not None else []
        for f in r["filters"]:
            f["values"] = list(f["values"]) if f["values"] is not None else []
        r["limit_per_secondary"] = None if pd.isna(r["limit_per_secondary"]) else int(r["limit_per_secondary"])
        r["x_metric"] = r["x_metric"] or None
    batch = charts.chart_request_batch(spark, source)
    kinds = charts.ledger_run(spark, source).info().kinds
    valid = {r["request_id"] for r in charts.request_guard(spark, source).collect() if r["valid"]}
    got = [tuple(r) for r in batch.where("status = 'ok'").drop("status").collect()]
    want = [row for req in reqs if req["request_id"] in valid for row in brute_force(staged, req, kinds)]

    def key(t):
        return (t[0], t[1])

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def expected_scope_reason(column, start, end, kinds, bounds):
    if kinds.get(column) != "time":
        return "not_time"
    s, e = (_day(start) if start else None), (_day(end) if end else None)
    if (start and s is None) or (end and e is None):
        return "bad_date"
    if s and e and s > e:
        return "reversed"
    lo, hi = bounds[column]
    if s and s < lo:
        return "before_data"
    if e and e > hi:
        return "after_data"
    return None


def expected_guard_reason(req, kinds, bounds, sensitive):
    def kind(c):
        return kinds.get(c) if c else None

    filters = req["filters"] or []
    roles = [req["dimension"], req["secondary_dimension"], req["x_metric"], req["secondary_metric"]]
    named = [req["dimension"], req["metric"], req["x_metric"], req["secondary_metric"], req["secondary_dimension"]]
    if any(kind(c) == "id" for c in roles):
        return "identifier_field"
    if any(kind(f["column"]) == "id" for f in filters):
        return "identifier_filter"
    if any(c and c not in kinds for c in named) or any(f["column"] not in kinds for f in filters):
        return "unknown_column"
    if req["scope_column"] and expected_scope_reason(req["scope_column"], req["scope_start"], req["scope_end"],
                                                     kinds, bounds):
        return "bad_scope"
    chart, agg, sec = req["chart_type"], req["aggregation"], req["secondary_dimension"]
    if kind(req["metric"]) != "num" and agg != "count":
        return "metric_not_numeric"
    if chart in ("stacked_bar", "heatmap") and not sec:
        return "missing_secondary"
    if chart in ("pie", "donut") and (sec or kind(req["dimension"]) != "cat"):
        return "bad_pie"
    x = req["x_metric"]
    if chart == "scatter" and (sec or not x or x == req["metric"] or kind(x) != "num"):
        return "bad_scatter"
    sm = req["secondary_metric"]
    if chart == "combo" and (sec or agg == "count" or not sm or sm == req["metric"] or kind(sm) != "num"):
        return "bad_combo"
    for f in filters:
        k, op, values = kinds.get(f["column"], "unknown"), f["operator"], f["values"] or []
        if f["column"] in sensitive or k == "unknown":
            return "bad_filter"
        if op == "in" and (k not in ("cat", "time", "num") or not values or len(values) > 30):
            return "bad_filter"
        if op == "date_range" and (k != "time" or len(values) != 2 or any(expected_date(v) is None for v in values)):
            return "bad_filter"
        if op in OPS and (k != "num" or expected_number(f["value"]) is None):
            return "bad_filter"
    return None


def test_guard_and_scope_checks_equal_plain_rules(spark, sf_small):
    from tabulark.functions.names import is_sensitive_name

    run = charts.ledger_run(spark, sf_small)
    kinds, bounds = run.info().kinds, run.bounds()
    sensitive = {c for c in kinds if is_sensitive_name(c)}
    reqs = pd.read_parquet(f"{sf_small}/chart_requests.parquet").to_dict("records")
    for r in reqs:
        r["filters"] = [dict(f) for f in r["filters"]] if r["filters"] is not None else []
        for f in r["filters"]:
            f["values"] = list(f["values"]) if f["values"] is not None else []
    got = {r["request_id"]: r["reason"] for r in charts.request_guard(spark, sf_small).collect()}
    assert got == {r["request_id"]: expected_guard_reason(r, kinds, bounds, sensitive) for r in reqs}
    scoped = {r["request_id"]: r["reason"] for r in charts.scope_bounds_check(spark, sf_small).collect()}
    assert scoped == {r["request_id"]: expected_scope_reason(r["scope_column"], r["scope_start"], r["scope_end"],
                                                             kinds, bounds) for r in reqs if r["scope_column"]}



def test_python_guard_for_specs_agrees_with_the_table_guard(spark, sf_small):
    from tabulark.plans.guard import spec_from_row, spec_reason

    run = charts.ledger_run(spark, sf_small)
    requests = charts._requests(spark, sf_small).collect()
    table = {r["request_id"]: r["reason"] for r in charts.request_guard(spark, sf_small).collect()}
    assert {r["request_id"]: spec_reason(spec_from_row(r), run.info(), run.bounds()) for r in requests} == table
