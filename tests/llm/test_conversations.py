"""Conversation repair and prefix trie against plain searches. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

from tabulark.llm.conversation_repair import cheapest, repair, turn_gaps
from tabulark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def plain_search(turns: str) -> tuple[int, str]:
    """Least cost and edits by Dijkstra's algorithm over pairs of cost and edits."""
    follower, heap, seen = {"": "u", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(heap, (cost + 2, edits + "I", at, follower[state]))
        if at < len(turns):
            role, mark = turns[at : at + 2]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 2, state))
            if mark != "x":
                heapq.heappush(heap, (cost + 2 + (mark == "t"), edits + "R", at + 2, follower[state]))
                if role == follower[state] or (not state and role == "s"):
                    heapq.heappush(heap, (cost + (mark == "t"), edits + "K", at + 2, role))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(3)
    for _ in range(400):
        turns = "".join(rng.choice("suuaaa-") + rng.choice("...xt") for _ in range(rng.randint(0, 14)))
        cost, edits, roles = cheapest(turns)
        assert (cost, edits) == plain_search(turns)
        assert len(roles) == len(edits)


def test_long_conversations_are_repaired_as_a_whole(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for conv, n in enumerate((64, 65, 128, 300, 1, 7)):
        codes = "".join(rng.choice("suuuaaa") + rng.choice("....xt") for _ in range(n))
        want[conv] = plain_search(codes)
        names = {"s": "system", "u": "user", "a": "assistant"}
        rows += [(conv, k, names[codes[2 * k]], {"x": " \n", "t": f"part {k}", ".": f"Turn {k}."}[codes[2 * k + 1]], 0) for k in range(n)]
    rng.shuffle(rows)
    found = defaultdict(list)
    for r in repair(spark.createDataFrame(rows, SCHEMA)).collect():
        found[r.conv_id].append((r.step, r.edit, r.cost, r.role))
    for conv, steps in found.items():
        steps.sort()
        assert (sum(s[2] for s in steps), "".join(s[1] for s in steps)) == want[conv]
        roles = [s[3] for s in steps if s[1] != "D"]
        roles = roles[1:] if roles[:1] == ["system"] else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert found.keys() == want.keys()


def test_odd_turns_are_repaired(spark):
    rows = [(1, None, None, None, 0), (1, 4, "user", "Hi.", 0), (1, 4, "user", "Hi.", 0), (2, 0, "", "No role.", 0), (2, 9, "assistant", "x" * 100_000 + "?", 0), (3, None, "user", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = defaultdict(list)
    for r in sorted(repair(turns).collect(), key=lambda r: (r.conv_id, r.step)):
        found[r.conv_id].append((r.edit, r.role, r.fault))
    assert found == {1: [("D", None, "blank"), ("K", "user", None), ("D", "user", "duplicate"), ("I", "assistant", None)],
                     2: [("R", "user", None), ("K", "assistant", None)], 3: [("D", "user", "blank")]}
    assert sorted(map(tuple, turn_gaps(turns).collect())) == [(1, 0), (2, 8), (3, 0)]
    assert repair(turns.limit(0)).count() == 0


def test_totals_of_deep_tries(spark):
    rng = random.Random(4)
    paths = {0: (), 1: tuple(("user", f"é{k}") for k in range(40))}
    for conv in range(2, 60):
        start = paths[rng.randrange(conv)]
        paths[conv] = start[: rng.randint(0, len(start))] + tuple((rng.choice(["user", None]), rng.choice(["a", "bb", None])) for _ in range(rng.randint(0, 9)))
    rows = [(c, t, *turn, 0) for c, path in paths.items() for t, turn in enumerate(path)]
    members, ends = defaultdict(set), defaultdict(set)
    for c, path in paths.items():
        path = tuple((r or "", t or "") for r, t in path)
        ends[path].add(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    want = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(m[:-1] == n and m for m in members) for n in under)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        want.append((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), sum(m[:-1] == node and m != () for m in members), leaves, saved))
    turns, conversations = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in paths], "conv_id long")
    for height in (2, 16):
        trie = prefix_trie(turns, conversations, height)
        assert sorted(map(tuple, trie.nodes.drop("node").fillna(-1).collect())) == sorted(want)
        at = {r.node: (r.conv_id, r.depth) for r in trie.nodes.collect()}
        assert sorted((r.conv_id, at[r.node]) for r in trie.ends.collect()) == sorted((c, (min(members[p]), len(p))) for p, cs in ends.items() for c in cs)
    empty = prefix_trie(turns.limit(0), conversations.limit(0))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
