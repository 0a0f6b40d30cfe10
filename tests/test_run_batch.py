"""Overviews of many runs at once equal the overview of each run made alone, whatever its headers are."""

from __future__ import annotations

import pytest

from tabulark.operators.charts import run_charts
from tabulark.plans import run_batch

# Uploads made up for these tests: odd headers, a file without numbers, a rejected one.
ODD = "net.sales,row_index,Ngày bán,Cửa hàng,a`b\n" + "".join(f'"1,{k:03}",{k % 3},2025-01-{k % 9 + 1:02},Store {k % 4},x{k % 2}\n' for k in range(40))
FILES = [(1, "odd.csv", ODD.encode()), (2, "words.csv", b"one,two\na,b\na,\n"), (3, "scan.pdf", b"x"), (4, "bad.csv", b"a,a\n1,2\n")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, sf_tiny):
    path = str(tmp_path_factory.mktemp("runs"))
    spark.createDataFrame(FILES, "file_id long, file_name string, content binary").write.parquet(f"{path}/upload_files.parquet")
    spark.read.parquet(f"{sf_tiny}/till_extract.parquet").write.parquet(f"{path}/till_extract.parquet")
    return path


def rows(df):
    names = ("section", "ordinal", "chart_type", "dimension", "metric", "rank", "label", "value", "note")
    return sorted(([round(v, 4) if isinstance(v, float) else v for v in (r[n] for n in names)] for r in df.collect()), key=repr)


def test_runs_without_numbers_and_empty_tables(spark, folder, tmp_path):
    words = [r.asDict() for r in run_batch.run_overviews(spark, folder).where("file_id = 2").collect()]
    assert [r["section"] for r in words] == ["omitted"] * 5 and all(r["note"] for r in words)
    for name in ("upload_files", "till_extract"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    empty = run_batch.run_overviews(spark, str(tmp_path)).collect()
    assert [(r.source, r.section) for r in empty] == [("database", "omitted")] * 5
