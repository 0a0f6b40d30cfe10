"""Reading text cells as numbers and dates.

Uploaded and exported tables carry every cell as text. These column
expressions give the one reading of a cell that every profile, filter, chart
and summary uses, so a number or a date means the same thing everywhere.
All of them are built-in Spark expressions: they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# A decimal number after grouping commas and digit-separating underscores are
# removed: optional sign, digits with an optional fraction (or a point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that a float parser accepts as a non-finite value; it counts as
# numeric-looking for kind inference although its value is rejected.
NON_FINITE_PATTERN = r"^[+-]?(nan|inf|infinity)$"

# The six accepted date layouts, in the order they are tried. Year has four
# digits; month, day, hour, minute and second one or two.
_D2 = "([0-9]{1,2})"
_Y4 = "([0-9]{4})"
_TIME = f"{_D2}:{_D2}:{_D2}"
DATE_LAYOUTS = (
    # (name, pattern, group index of year, month, day, hour, minute, second)
    ("yyyy-M-d", f"^{_Y4}-{_D2}-{_D2}$", (1, 2, 3, 0, 0, 0)),
    ("yyyy/M/d", f"^{_Y4}/{_D2}/{_D2}$", (1, 2, 3, 0, 0, 0)),
    ("d/M/yyyy", f"^{_D2}/{_D2}/{_Y4}$", (3, 2, 1, 0, 0, 0)),
    ("M/d/yyyy", f"^{_D2}/{_D2}/{_Y4}$", (3, 1, 2, 0, 0, 0)),
    ("yyyy-M-d H:m:s", f"^{_Y4}-{_D2}-{_D2} {_TIME}$", (1, 2, 3, 4, 5, 6)),
    ("yyyy-M-dTH:m:s", f"^{_Y4}-{_D2}-{_D2}T{_TIME}$", (1, 2, 3, 4, 5, 6)),
)
# The same layouts by shape, for columns.
_DASHED = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"
_DASHED_NO_T = _DASHED.replace("[ T]", " ")
_YEAR_SLASHED = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
_SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DAY_FIRST = r"^[0-9]{1,2}/(0?[1-9]|1[0-2])/[0-9]{4}$"


# Text that begins and ends with a Latin letter, a digit or a common sign: most cells, which need no trimming.
_EDGE = r"[!-~\x{c0}-\x{167f}\x{1e00}-\x{1eff}]"
_TRIMMED = rf"(?s)^{_EDGE}(.*{_EDGE})?\z"


def strip_cell(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; blank becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(c.rlike(_TRIMMED), c).when(stripped != "", stripped)


# Digits with an optional fraction, too short to overflow: most number cells, which need no cleaning.
_PLAIN_NUMBER = r"^[+-]?[0-9]{1,300}(\.[0-9]*)?$"
# The characters of every other number cell: names, addresses and codes are turned away before any cleaning.
_NUMBER_CHARACTERS = r"^[-+0-9.,_eE\s]+$"


def number_text(c: Column | str) -> Column:
    """The cell with grouping commas and digit-separating underscores removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.translate(c, ",", ""), r"(?<=[0-9])_(?=[0-9])", "")


def num_value(c: Column | str) -> Column:
    """A text cell read as a finite double, or null.

    ``1,234.5`` and ``1234.5`` read alike; ``1_000`` is 1000. Junk, unit
    suffixes (``1d``, ``2f``), a lone sign, ``NaN`` and ``inf`` give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = number_text(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    finite = F.when(F.abs(value) != F.lit(float("inf")), value)
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double")).when(c.rlike(_NUMBER_CHARACTERS), finite)


def numeric_like(c: Column | str) -> Column:
    """True when the cell reads as a number or is a spelled non-finite value."""
    c = F.col(c) if isinstance(c, str) else c
    return num_value(c).isNotNull() | F.lower(c).rlike(NON_FINITE_PATTERN)


def _date_value(c: Column, date_and_time: str) -> Column:
    """The cell put into year-month-day order by its shape, then cast once.

    A slashed date is day-first whenever its second part can be a month: then a
    day-first reading fails only for a day that cannot be a month either. Text that
    begins with no digit is no date and meets none of the patterns.
    """
    ordered = (F.when(c.rlike(date_and_time), c)
               .when(c.rlike(_YEAR_SLASHED), F.translate(c, "/", "-"))
               .when(c.rlike(_DAY_FIRST), F.regexp_replace(c, _SLASHED, "$3-$2-$1"))
               .when(c.rlike(_SLASHED), F.regexp_replace(c, _SLASHED, "$3-$1-$2")))
    return F.when(c.substr(1, 1).between("0", "9"), ordered.try_cast("timestamp_ntz"))


def date_value(c: Column | str) -> Column:
    """A text cell read as a local timestamp (no zone) under the six layouts.

    The first layout that gives a valid calendar date and time wins, so
    ``03/04/2025`` is 3 April and ``12/31/2025`` is 31 December. Invalid
    dates such as ``30/02/2025`` give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _date_value(c, _DASHED)


def date_day(c: Column | str) -> Column:
    """Calendar day of :func:`date_value`."""
    return F.to_date(date_value(c))


def kind_date(c: Column | str) -> Column:
    """Whether the cell is a date for kind inference (the ``T`` layout is not counted)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_date_value(c, _DASHED_NO_T).isNotNull(), F.lit(False))


def date_literal(text: str) -> Column:
    """A user-given date bound read with the same layouts."""
    return date_value(F.lit(text))


# Python readings of single values given in code (filter literals, scope bounds), with the same rules.
_NUMBER_RE = re.compile(NUMBER_PATTERN)


def parse_number(text: str | None) -> float | None:
    """NUM of one text value, in Python."""
    if text is None:
        return None
    t = re.sub(r"(?<=[0-9])_(?=[0-9])", "", text.replace(",", ""))
    if not _NUMBER_RE.match(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def parse_timestamp(text: str | None, kind_layouts_only: bool = False) -> dt.datetime | None:
    """DATE of one text value, in Python."""
    if text is None:
        return None
    for _, pattern, groups in DATE_LAYOUTS[:5] if kind_layouts_only else DATE_LAYOUTS:
        m = re.match(pattern, text, flags=re.ASCII)
        if not m:
            continue
        y, mo, d, hh, mi, ss = (0 if g == 0 else int(m.group(g)) for g in groups)
        try:
            return dt.datetime(y, mo, d, hh, mi, ss)
        except ValueError:
            continue
    return None
