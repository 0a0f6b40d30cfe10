"""The shared cell rules (NUM, DATE, stripping) against small plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulark.functions.values import date_value, kind_date, num_value, strip_cell

from .rules import LAYOUTS, expected_date, expected_number

NUMBER_CASES = ["1,234.50", "1234.5", "1.234e+03", "1_000", "1__000", "_1", "NaN", "inf", "-inf", "1d", "2f",
                "#N/A", "-", "", "+5", "-0", ".5", "5.", "1e999", "1E5", "12,34", "1,2,3.4", "0x10", " 7.5 ",
                "1_2_3", "-12.5e-3", "٣", None]
DATE_CASES = ["2025-03-14", "14/03/2025", "03/14/2025", "2025/03/14", "2025-03-14 10:20:30", "2025-03-14T10:20:30",
              "30/02/2025", "2025-13-01", "N/A", "03/04/2025", "12/31/2025", "2025-3-4", "2025-03-14 24:00:00",
              "2025-03-14 23:59:60", "2024-02-29", "2023-02-29", "29/02/2024", "02/29/2024", "99999-01-01",
              "2025-03-14 7:5:3", "2025-03-14  10:20:30", "yesterday", "2025-03-14T10:20", "", "٢٠٢٥-٠٣-١٤", None]


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_numbers_follow_the_rule(spark):
    rows = _column(spark, NUMBER_CASES).select("x", num_value(F.col("x")).alias("v")).collect()
    for r in rows:
        assert r["v"] == expected_number(r["x"]), r["x"]


def test_dates_follow_the_rule(spark):
    rows = _column(spark, DATE_CASES).select("x", date_value(F.col("x")).alias("ts"),
                                             kind_date(F.col("x")).alias("k")).collect()
    for r in rows:
        assert r["ts"] == expected_date(r["x"]), r["x"]
        assert r["k"] == (expected_date(r["x"], LAYOUTS[:5]) is not None), r["x"]


def test_day_first_before_month_first(spark):
    rows = _column(spark, ["03/04/2025", "12/31/2025"]).select(date_value(F.col("x")).alias("ts")).collect()
    assert [r["ts"] for r in rows] == [dt.datetime(2025, 4, 3), dt.datetime(2025, 12, 31)]


def test_every_slashed_day_and_month(spark):
    texts = [f"{a}/{b}/{year}" for a in range(33) for b in range(33) for year in (2023, 2024)]
    rows = _column(spark, texts + [f"0{t}" for t in texts]).select("x", date_value(F.col("x")).alias("ts")).collect()
    assert [r["x"] for r in rows if r["ts"] != expected_date(r["x"])] == []


def test_strip_removes_unicode_white_space_and_blank_is_null(spark):
    cases = ["  a b  ", " x　", "\t\n", "", None, " Retail", "B2B "]
    rows = _column(spark, cases).select(strip_cell(F.col("x")).alias("s")).collect()
    assert [r["s"] for r in rows] == ["a b", "x", None, None, None, "Retail", "B2B"]


cell_text = st.text(alphabet="0123456789-/:T ,._eE+aN", max_size=22)


@settings(max_examples=40, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=60))
def test_random_cells_match_the_rules(spark, cells):
    rows = _column(spark, cells).select("x", num_value(F.col("x")).alias("v"),
                                        date_value(F.col("x")).alias("ts")).collect()
    for r in rows:
        assert r["v"] == expected_number(r["x"]), r["x"]
        assert r["ts"] == expected_date(r["x"]), r["x"]


def _grid_number(text):
    """Browser display of a number cell: Number() of the comma-free text, en-US, ≤ 2 decimals, half up."""
    from decimal import ROUND_HALF_UP, Decimal

    cleaned = (text or "").replace(",", "").strip()
    if cleaned == "":
        value = 0.0
    elif NUMBER_TEXT.fullmatch(cleaned):
        value = float(cleaned)
    else:
        return text or ""
    if value != value or value in (float("inf"), float("-inf")):
        return text or ""
    rounded = Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    shown = f"{rounded:,.2f}".rstrip("0").rstrip(".")
    return "0" if shown in ("-0", "") else shown


NUMBER_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def test_plain_cells_are_not_trimmed(spark):
    """Cells that begin and end with a letter, a digit or a sign pass as they are; others lose white space of every kind."""
    cells = {"Đà Lạt": "Đà Lạt", "Hai Phong\n": "Hai Phong", "a\nb": "a\nb", "\u1680x\u3000": "x", "x\u00a0": "x", "店 ": "店", "Mỹ": "Mỹ", "\u2003": None, "-": "-"}
    found = _column(spark, list(cells)).select("x", strip_cell("x").alias("s"))
    assert {r["x"]: r["s"] for r in found.collect()} == cells
    assert "RLIKE" in found._jdf.queryExecution().optimizedPlan().toString()


def test_cells_that_only_look_like_numbers_or_dates(spark):
    cells = ["ann1@example.com", "C0012", "+44 20 1234", "e5", "5e", "1,e3", "12,", "1-2", "-2025-03-14", "/2025-03-14", ":1/2/2025", "1_0,0e-1"]  # made up
    rows = _column(spark, cells).select("x", num_value("x").alias("v"), date_value("x").alias("ts")).collect()
    for r in rows:
        assert (r["v"], r["ts"]) == (expected_number(r["x"]), expected_date(r["x"])), r["x"]
