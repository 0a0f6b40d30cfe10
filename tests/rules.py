"""Plain-Python statements of the cell rules, used by the tests as independent checks."""

from __future__ import annotations

import datetime as dt
import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LAYOUTS = [
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
    (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"),
    (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", "ymdhms"),
    (r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})", "ymdhms"),
]


def expected_number(text):
    if text is None:
        return None
    t = re.sub(r"(?<=[0-9])_(?=[0-9])", "", text.replace(",", ""))
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def expected_date(text, layouts=LAYOUTS):
    if text is None:
        return None
    for pattern, order in layouts:
        m = re.fullmatch(pattern, text, flags=re.ASCII)
        if not m:
            continue
        g = [int(x) for x in m.groups()]
        if order == "ymd":
            y, mo, d, hh, mi, ss = g[0], g[1], g[2], 0, 0, 0
        elif order == "dmy":
            d, mo, y, hh, mi, ss = g[0], g[1], g[2], 0, 0, 0
        elif order == "mdy":
            mo, d, y, hh, mi, ss = g[0], g[1], g[2], 0, 0, 0
        else:
            y, mo, d, hh, mi, ss = g
        try:
            return dt.datetime(y, mo, d, hh, mi, ss)
        except ValueError:
            continue
    return None
