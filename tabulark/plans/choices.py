"""Which fields of a profiled table its headline totals, starter charts and overview use.

The choice needs only the profile: one small row for each column, with the business
roles that its name and kind give it. The same rules serve one table, whose profile is
read on the driver, and many tables at once, whose profiles stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from ..functions.names import canonical_name

SCORECARD_ROLES = ("sales", "quantity", "cost", "profit")
EXCLUDED_METRIC_WORDS = ("id", "code", "key")
MOSTLY_EMPTY = 0.95


def _plain_metric(name: str) -> bool:
    canonical = canonical_name(name)
    return not any(word in canonical for word in EXCLUDED_METRIC_WORDS)


@dataclass(frozen=True)
class Fields:
    """Profile rows by column, in table order, and the columns of each role, best match first."""

    columns: dict[str, Any]
    roles: dict[str, list[str]]

    @staticmethod
    def of(profile: Iterable[Any], roles: Iterable[Any]) -> Fields:
        """From rows with column, kind, sensitive, null_ratio and distinct_count, and rows of a role catalog."""
        found: dict[str, list[str]] = {}
        for r in sorted(roles, key=lambda r: (r["role"], r["rank"], r["position"])):
            found.setdefault(r["role"], []).append(r["column"])
        return Fields({r["column"]: r for r in profile}, found)

    def scorecard_candidates(self) -> list[str]:
        """Metric columns in scorecard order: role matches first, then other plain num columns."""
        ordered = [c for role in SCORECARD_ROLES for c in self.roles.get(role, [])]
        ordered += [c for c, r in self.columns.items() if r["kind"] == "num" and _plain_metric(c)]
        return list(dict.fromkeys(ordered))

    def proposals(self) -> tuple[list[str], list[str], list[str]]:
        """Metrics, time columns and categories that charts may use, best first."""
        safe = {c: r for c, r in self.columns.items() if not r["sensitive"] and r["kind"] != "id"}
        filled = {c: r["kind"] for c, r in safe.items() if r["null_ratio"] < MOSTLY_EMPTY}
        metrics = [c for c in self.roles.get("sales", []) if c in safe]
        metrics += [c for c, kind in filled.items() if kind == "num" and _plain_metric(c)]
        times = [c for c in self.roles.get("time", []) if c in safe] + [c for c, r in safe.items() if r["kind"] == "time"]
        dims = [c for c in self.roles.get("location", []) if c in safe] + [c for c, kind in filled.items() if kind == "cat"]
        return list(dict.fromkeys(metrics)), list(dict.fromkeys(times)), list(dict.fromkeys(dims))

    def overview_charts(self) -> list[tuple[str, str | None, str | None, str]]:
        """(chart type, dimension, metric, reason when it cannot be drawn); no pairing of fields comes twice if others are left."""
        metrics, times, dims = self.proposals()
        main, second = ([*metrics, None, None])[:2]
        time_col = times[0] if times else None
        bars = ([*dims, None, None])[:2]
        small = [d for d in dims if 2 <= self.columns[d]["distinct_count"] <= 12]
        donut = next((d for d in small if d not in bars), small[0] if small else None)
        donut_metric = second if donut in bars and second else main
        return [("line", time_col, main, "needs a time field and a metric"),
                ("bar", bars[0], main, "needs a category and a metric"),
                ("bar", bars[1], main, "needs a second category and a metric"),
                ("donut", donut, donut_metric, "needs a category with 2 to 12 values and a metric"),
                ("area", time_col, second, "needs a time field and a second metric")]
