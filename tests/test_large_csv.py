"""CSV files read in byte ranges give the same rows as files read whole. All file contents are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tabulark.sources.large_csv import open_after


@pytest.fixture
def tiny_ranges(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_open_after():
    assert open_after(b'1,"a', False) and not open_after(b'1,"a', True)
    assert not open_after(b'1,a"b', False)
    assert open_after(b'x""y', True) and not open_after(b'x"",y",z', True)
