"""Charts, explorer pages, exports and uploads of small tables against plain Python.

The bicycle workshop's jobs, the uploads and their damage are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import tempfile
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest
from tabulark.operators import headers
from tabulark.operators.charts import run_charts
from tabulark.plans.runs import text_run
from tabulark.specs import ChartSpec, FilterSpec

COLUMNS = ["bay", "task", "fee", "remark"]
JOBS = [(f"Bay {k % 4}", ("brakes", "gears", "wheel", "frame", "light")[k * 7 % 5], str((k * 37) % 101 + k / 4), ("=SUM(1)", 'say "hi"', "a,b", "two\nlines", "")[k % 5]) for k in range(60)]


@pytest.fixture(scope="module")
def jobs(spark):
    path = tempfile.mkdtemp(prefix="jobs-") + "/jobs.parquet"
    schema = "batch_id long, row_no long, " + ", ".join(f"{c} string" for c in COLUMNS)
    spark.createDataFrame([(1, k + 1, *row) for k, row in enumerate(JOBS)], schema).write.parquet(path)
    return text_run(spark, path, ("batch_id", "row_no"))


def fees(rows, *keys):
    sums = defaultdict(float)
    for row in rows:
        sums[tuple(row[COLUMNS.index(k)] for k in keys)] += float(row[2])
    return sums


def test_ranked_sums_with_and_without_a_filter(jobs):
    for filters, rows in (((), JOBS), ((FilterSpec("fee", "greater_than", "60"),), [r for r in JOBS if float(r[2]) > 60])):
        got = run_charts(jobs.staged(), [ChartSpec("task", "fee", filters=filters)], jobs.info()).orderBy("rank").collect()
        want = sorted(fees(rows, "task").items(), key=lambda x: (-x[1], x[0]))
        assert [(r["label"], r["value"]) for r in got] == [(k[0], pytest.approx(v)) for k, v in want]


def test_best_two_tasks_of_each_bay(jobs):
    spec = ChartSpec("task", "fee", secondary_dimension="bay", limit_per_secondary=2)
    got = {(r["secondary_label"], r["label"]) for r in run_charts(jobs.staged(), [spec], jobs.info()).collect()}
    sums = fees(JOBS, "bay", "task")
    assert got == {k for k in sums if sum(o[0] == k[0] and sums[o] > sums[k] for o in sums) < 2}


def test_repeated_blank_headers_are_duplicates(spark):
    rows = [(1, 1, "Fee"), (1, 2, " "), (1, 3, None), (1, 4, "fee"), (2, 1, "a"), (2, 2, "b")]
    got = {r.dataset_id: tuple(r)[1:] for r in headers.header_validation(spark.createDataFrame(rows, "dataset_id long, position int, header string")).collect()}
    assert got == {1: (4, 2, 1, 1, False), 2: (2, 0, 0, 0, True)}


def workbook(cell: str, strings: str = "") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        book.writestr("xl/workbook.xml", f'<workbook {main}><sheets><sheet name="s"/></sheets></workbook>')
        names = "".join(f'<c t="inlineStr"><is><t>{n}</t></is></c>' for n in "ab")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData><row>{names}</row><row>{cell}<c><v>1</v></c></row></sheetData></worksheet>")
    return out.getvalue()
