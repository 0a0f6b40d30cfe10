"""Column-name rules: personal-data detection, canonical names, display labels.

Each rule exists twice with identical meaning: as a Spark column expression,
for auditing the headers of many uploaded datasets at once, and as a plain
Python function, for the column names of one table's schema (driver-side
metadata, a few dozen strings).
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name fragments that mark a column as personal data. ``e_mail`` is the
# normalised spelling of ``e-mail``.
SENSITIVE_TOKENS = ("email", "e_mail", "phone", "mobile", "address", "password", "token", "secret", "ssn",
                    "passport", "national_id", "credit_card")

# Lower-cased name fragments that hint a column holds dates.
DATE_NAME_HINTS = ("date", "day", "month", "year", "period")

# Lower-cased name fragments that hint a column holds identifiers.
ID_NAME_HINTS = ("id", "code")

# Fixed display labels for well-known canonical names.
KNOWN_LABELS = {
    "net_sales": "Net Sales",
    "gross_sales": "Gross Sales",
    "gross_profit": "Gross Profit",
    "sale_date": "Sale Date",
    "cogs": "Cost of Goods Sold",
    "uom": "Unit of Measure",
}

# Short words shown in upper case in display labels.
ACRONYMS = ("vat", "cogs", "uom", "sku", "id")


def _fold_table() -> tuple[str, str, dict[str, str]]:
    """Accent folding built from Unicode data: Latin letters with marks → base letters.

    Covers Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional (Vietnamese). Letters folding to one ASCII character go to
    ``translate``; the few that fold to several characters are replaced.
    """
    src, dst, multi = [], [], {}
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        folded = "".join(x for x in unicodedata.normalize("NFD", ch.casefold()) if not unicodedata.combining(x))
        if folded == ch or not re.fullmatch(r"[a-z0-9]+", folded):
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi[ch] = folded
    # đ has no decomposition but reads as d.
    for ch in ("đ", "Đ"):
        if ch not in src:
            src.append(ch)
            dst.append("d")
    return "".join(src), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _fold_table()


# ---------------------------------------------------------------- Python side

def normalized_name(name: str | None) -> str:
    """Lower case, runs of characters other than a-z/0-9 become one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", (name or "").lower()).strip("_")


def is_sensitive_name(name: str | None) -> bool:
    normalized = normalized_name(name)
    return any(token in normalized for token in SENSITIVE_TOKENS)


def canonical_name(name: str | None) -> str:
    """Case-folded, accent-free name with single inner underscores."""
    text = unicodedata.normalize("NFD", (name or "").casefold())
    text = "".join(ch for ch in text if not unicodedata.combining(ch)).replace("đ", "d")
    return re.sub(r"[^a-z0-9]+", "_", text).strip("_")


def display_label(name: str | None) -> str:
    canonical = canonical_name(name)
    if canonical in KNOWN_LABELS:
        return KNOWN_LABELS[canonical]
    parts = [p for p in re.split(r"[_\s-]+", name or "") if p]
    words = [p.upper() if p.lower() in ACRONYMS else p[:1].upper() + p[1:].lower() for p in parts]
    return " ".join(words)


# ----------------------------------------------------------------- Spark side

def field(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalized_name_col(c: Column) -> Column:
    lowered = F.lower(F.coalesce(c, F.lit("")))
    return F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def is_sensitive_col(c: Column) -> Column:
    normalized = normalized_name_col(c)
    checks = [normalized.contains(token) for token in SENSITIVE_TOKENS]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def canonical_name_col(c: Column) -> Column:
    text = F.lower(c)
    for ch, folded in _FOLD_MULTI.items():
        text = F.replace(text, F.lit(ch), F.lit(folded))
    text = F.translate(text, _FOLD_SRC, _FOLD_DST)
    text = F.regexp_replace(text, r"\p{M}+", "")
    return F.regexp_replace(F.regexp_replace(text, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def display_label_col(c: Column) -> Column:
    canonical = canonical_name_col(c)
    known = F.create_map(*[F.lit(x) for pair in KNOWN_LABELS.items() for x in pair])
    parts = F.filter(F.split(F.coalesce(c, F.lit("")), r"(?U)[_\s-]+"), lambda p: p != "")
    words = F.transform(
        parts,
        lambda p: F.when(F.lower(p).isin(*ACRONYMS), F.upper(p)).otherwise(
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2))))
        ),
    )
    return F.coalesce(known[canonical], F.array_join(words, " "))
