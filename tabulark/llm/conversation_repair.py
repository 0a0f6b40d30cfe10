"""Repair the structure of conversations with the fewest edits.

A conversation should hold nothing or an optional system turn and then questions and
answers in turn, ended by an answer: ``(s?(ua)+)?`` in initials of roles. The edits:

====== ============================================ ====
Delete a turn; blank and repeated ones must go         3
Insert a turn without text                             2
Keep   a turn                                          0
Rerole a turn to user or assistant                     2
====== ============================================ ====

Each turn left with an unfinished text costs 1 more. Of equally cheap repairs the one
whose initials of edits come first in ASCII order wins.

The search is an iterative-deepening A*: depth first in ASCII order of the edits below a
bound on the cost that grows by 1, so the first path found is the answer. The least cost
of the turns ahead cuts paths early, and a table remembers how much cost each state has
failed with, so no state is searched twice with the same means.

Conversations are searched in blocks of BLOCK turns. A longer one gives the cheapest way
of each block between any two states, and a chain of these small rows picks the ways. No
task holds a whole conversation, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import text_session, written
from tabulark.operators.ordinals import with_positions

#: Turns searched at once.
BLOCK = 64
#: More than the edits of a block can be.
STEPS_A_BLOCK = 4 * BLOCK
BLANKS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
START, END = "^", "$"
#: The turn that may follow each state; a state is the initial of the last turn.
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
NEVER = 1 << 30
WAYS = "conv_id long, block long, last_block long, start string, end string, cost long, place int, edits string, roles string"


def cheapest(turns: str, start: str = START, end: str = END) -> tuple[int, str, str]:
    """Cost, edits and resulting roles that lead from a state to another one.

    ``turns`` has two characters for each turn: the initial of its role, then ``x`` if
    it must go, ``t`` if its text is unfinished or ``.``. A deleted turn has the role ``-``.
    """
    n = len(turns) // 2
    ahead = [0] * (n + 1)
    for k in range(n - 1, -1, -1):
        ahead[k] = ahead[k + 1] + {"x": DELETE, "t": UNFINISHED}.get(turns[2 * k + 1], 0)
    failed: dict[tuple[int, str], int] = {}

    def least(at: int, state: str) -> int:
        if end not in (START, "s"):
            return ahead[at]
        if state == end:  # only deletions leave these states as they are
            return DELETE * (n - at)
        return DELETE * (n - at - 1) if (state, end) == (START, "s") and at < n else NEVER

    def search(at: int, state: str, means: int) -> tuple[str, str] | None:
        if at == n and (state in (START, "a") if end == END else state == end):
            return "", ""
        if means < least(at, state) or failed.get((at, state), -1) >= means:
            return None
        follower, steps = NEXT[state], []
        if at < n:
            steps.append(("D", "-", at + 1, state, DELETE))
        if at < n or end == END:
            steps.append(("I", follower, at, follower, INSERT))
        if at < n and turns[2 * at + 1] != "x":
            role, extra = turns[2 * at], UNFINISHED * (turns[2 * at + 1] == "t")
            if role == follower or (state, role) == (START, "s"):
                steps.append(("K", role, at + 1, role, extra))
            steps.append(("R", follower, at + 1, follower, REROLE + extra))
        for edit, role, after, reached, cost in steps:
            if cost <= means and (rest := search(after, reached, means - cost)) is not None:
                return edit + rest[0], role + rest[1]
        failed[at, state] = means
        return None

    for bound in count(least(0, start)):
        if (found := search(0, start, bound)) is not None:
            return bound, *found
    raise AssertionError("every state asked for can be reached")


def block_ways(turns: str, first: bool, last: bool) -> list[tuple[str, str, int, int, str, str]]:
    """Start, end, cost, place among the ways from this start, edits and roles of a block's cheapest ways."""
    ways = []
    for start in (START,) if first else NEXT:
        ends = [END] if last else ["u", "a", *([start] if start in (START, "s") else [])]
        if not last and start == START and any(turns[k] == "s" and turns[k + 1] != "x" for k in range(0, len(turns), 2)):
            ends.append("s")
        found = sorted((edits, cost, roles, end) for end in ends for cost, edits, roles in (cheapest(turns, start, end),))
        ways += [(start, end, cost, place, edits, roles) for place, (edits, cost, roles, end) in enumerate(found)]
    return ways


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(conv, block, last, *way) for conv, block, last, turns in batch.itertuples(index=False) for way in block_ways(turns, block == 0, block == last)]
        yield pd.DataFrame(rows, columns=["conv_id", "block", "last_block", "start", "end", "cost", "place", "edits", "roles"])


def _chained(ways: pd.DataFrame) -> pd.DataFrame:
    """The ways that lead through one conversation: the last block first, then along the best ends."""
    best: list[dict[str, tuple[int, int, str]]] = []
    after = {END: 0}
    for _, block in ways.sort_values("block", ascending=False).groupby("block", sort=False):
        found: dict[str, tuple[int, int, str]] = {}
        for start, end, cost, place in block[["start", "end", "cost", "place"]].itertuples(index=False):
            found[start] = min(found.get(start, (NEVER, 0, "")), (cost + after[end], place, end))
        after = {start: total for start, (total, _, _) in found.items()}
        best.append(found)
    chosen, state = [], START
    for block, found in enumerate(reversed(best)):
        end = found[state][2]
        chosen.append((ways["conv_id"].iloc[0], block, state, end))
        state = end
    return pd.DataFrame(chosen, columns=["conv_id", "block", "start", "end"])


def _initial(role: Column) -> Column:
    """First character of a role; ``-`` stands for a missing or empty one."""
    return F.when(F.coalesce(role, F.lit("")) == "", "-").otherwise(F.substring(role, 1, 1))


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation, its first fault, and whether its role may not follow.

    ``fault`` is ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) or null; ``illegal`` is null for the first turn.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    placed = written(with_positions(turns.select("conv_id", "turn", "role", "text"), order, ["conv_id"], "place"), "turns")
    # One small row of each kind for a place: even keys, however often a text comes.
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"), F.lit(None).cast("string").alias("before"))
    before = placed.select("conv_id", F.col("place") + 1, F.lit(None).cast("boolean"), _initial(F.col("role")))
    facts = firsts.union(before).groupBy("conv_id", "place").agg(F.max("first").alias("first"), F.max("before").alias("before"))
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (F.when(text == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))
    pair = F.concat("before", _initial(F.col("role")))
    return placed.join(facts, ["conv_id", "place"]).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), (~pair.isin("su", "ua", "au")).alias("illegal"))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """conv_id and the number of turns missing between its first and last one."""
    present = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("n"))
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return present.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, step (ascending, with gaps), edit (``D``, ``I``, ``K``, ``R``), cost,
    turn, role and text after the edit, and the turn's ``fault`` and ``illegal``; an
    inserted turn has neither turn nor faults. Turns without number come first; equal
    numbers are ordered by role and text. A null or empty text is blank, a null or empty
    role fits nowhere. Other columns are left out. No turns give no rows.
    """
    text_session(turns.sparkSession)
    rows = written(with_faults(turns), "turn-faults")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    block = F.floor((F.col("place") - 1) / BLOCK).cast("long")
    listed = F.sort_array(F.collect_list(F.struct("place", F.concat(_initial(F.col("role")), mark).alias("code"))))
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(F.array_join(listed["code"], "").alias("turns"))
    last = blocks.groupBy("conv_id").agg(F.max("block").alias("last_block"))
    ways = written(blocks.join(last, "conv_id").select("conv_id", "block", "last_block", "turns").mapInPandas(_searched, WAYS), "block-ways")
    short, long = ways.where("last_block = 0"), ways.where("last_block > 0")
    chosen = long.select("conv_id", "block", "start", "end", "cost", "place").groupBy("conv_id").applyInPandas(_chained, "conv_id long, block long, start string, end string")
    picked = short.unionByName(long.join(chosen, ["conv_id", "block", "start", "end"]))
    steps = picked.select("conv_id", "block", "edits", "roles", F.posexplode(F.split("edits", "")).alias("at", "edit"))
    row = F.length(F.replace(F.substring(F.col("edits"), F.lit(1), F.col("at") + 1), F.lit("I")))
    steps = steps.select("conv_id", (F.col("block") * STEPS_A_BLOCK + F.col("at")).alias("step"), "edit", F.substring(F.col("roles"), F.col("at") + 1, F.lit(1)).alias("new"),
                         F.when(F.col("edit") != "I", F.col("block") * BLOCK + row).alias("place"))
    edit = F.col("edit")
    cost = F.when(edit == "D", DELETE).otherwise(F.when(edit == "I", INSERT).when(edit == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", UNFINISHED).otherwise(0))
    role = F.when(edit.isin("D", "K"), F.col("role")).when(F.col("new") == "u", "user").otherwise("assistant")
    return steps.join(rows, ["conv_id", "place"], "left").select("conv_id", "step", "edit", cost.cast("long").alias("cost"), "turn", role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), "fault", "illegal")
