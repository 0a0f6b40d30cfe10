"""DuckDB SQL fragments for the equivalent SQL queries that test the jobs.

The equivalent SQL queries state, in plain SQL over the source tables, what a job
returns; tests run them with DuckDB and compare. These helpers spell the
shared cell rules (stripping, NUM, DATE) in DuckDB's dialect.
"""

from __future__ import annotations

LEDGER_DATA_COLUMNS = ("sale_date", "site_name", "region", "city", "division", "department", "product_name",
                       "channel", "business_model", "unit_of_measure", "quantity", "net_sales", "gross_sales", "cost",
                       "gross_profit", "customer_id", "customer_email", "customer_phone", "note")
_SPACE = r"[\s\p{Z}\x{85}\x{0B}]"


def strip(expr: str) -> str:
    return f"NULLIF(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def num(expr: str) -> str:
    text = f"replace({expr}, ',', '')"
    for _ in range(2):
        text = f"regexp_replace({text}, '([0-9])_([0-9])', '\\1\\2', 'g')"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


_D2 = "([0-9]{1,2})"
_Y4 = "([0-9]{4})"
_LAYOUTS = (
    (f"{_Y4}-{_D2}-{_D2}", (1, 2, 3, 0, 0, 0)),
    (f"{_Y4}/{_D2}/{_D2}", (1, 2, 3, 0, 0, 0)),
    (f"{_D2}/{_D2}/{_Y4}", (3, 2, 1, 0, 0, 0)),
    (f"{_D2}/{_D2}/{_Y4}", (3, 1, 2, 0, 0, 0)),
    (f"{_Y4}-{_D2}-{_D2} {_D2}:{_D2}:{_D2}", (1, 2, 3, 4, 5, 6)),
    (f"{_Y4}-{_D2}-{_D2}T{_D2}:{_D2}:{_D2}", (1, 2, 3, 4, 5, 6)),
)


def _layout(expr: str, pattern: str, groups: tuple[int, ...]) -> str:
    parts = [("0" if g == 0 else f"CAST(regexp_extract({expr}, '^{pattern}$', {g}) AS INTEGER)") for g in groups]
    y, m, d, hh, mi, ss = parts
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {hh}, {mi}, {ss})"
    return (f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59 "
            f"THEN TRY_CAST({text} AS TIMESTAMP) END")


def date(expr: str, kind_layouts_only: bool = False) -> str:
    layouts = _LAYOUTS[:5] if kind_layouts_only else _LAYOUTS
    return "COALESCE(" + ", ".join(_layout(expr, p, g) for p, g in layouts) + ")"


def day(expr: str) -> str:
    return f"CAST({date(expr)} AS DATE)"


def staged_ledger(with_index: bool = False) -> str:
    """A CTE body: the staged sales table (stripped cells, blank as null)."""
    cells = ", ".join(f"{strip(c)} AS {c}" for c in LEDGER_DATA_COLUMNS)
    index = "row_number() OVER (ORDER BY batch_id, row_no) - 1 AS row_index, " if with_index else ""
    return f"SELECT {index}batch_id, row_no, {cells} FROM ledger_rows"


def ranked_chart(dimension: str, value: str, where: str = "TRUE", limit: int | None = 12,
                 extra: str = "", extra_out: str = "") -> str:
    """A ranked chart: group the staged frame on ``dimension``, order by value desc nulls last, label."""
    keep = f"WHERE rank <= {limit}" if limit is not None else ""
    return f"""
WITH s AS ({staged_ledger()}),
g AS (SELECT {dimension} AS label, {value} AS value{extra} FROM s
      WHERE {dimension} IS NOT NULL AND {where} GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label) AS INTEGER) AS rank, * FROM g)
SELECT rank, label, COALESCE(value, 0) AS value{extra_out} FROM r {keep} ORDER BY rank
"""


def long_form(columns, value_name: str = "value", source: str = "s") -> str:
    """One row per (row, column) of ``source``: ("column", value), nulls kept."""
    return " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS {value_name} FROM {source}" for c in columns)
