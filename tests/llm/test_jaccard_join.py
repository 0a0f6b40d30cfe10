"""The chosen-path join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from tabulark.llm import jaccard_join

SCHEMA = "doc_id long, text string, source string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_links(rows: list[tuple]) -> dict[int, set[int]]:
    sets, links = [shingle_set(r[1]) for r in rows], defaultdict(set)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    return links


def least_of_class(rows: list[tuple], links: dict[int, set[int]]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i in sorted(range(len(rows)), key=lambda k: rows[k][0]):
        reached, todo = {i}, [i]
        while i not in out and todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        for j in reached:
            out.setdefault(j, rows[i][0])
    return out


def edited_texts(seed: int, families: int, members: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(families):
        base = [word() for _ in range(rng.randint(40, 300))]
        for _ in range(members):
            text = list(base)
            for k in rng.sample(range(len(text)), rng.randint(0, len(text) // 25)):
                text[k] = word()
            rows.append((len(rows), " ".join(text), "made up"))
    return rows


def test_classes_and_links_equal_a_comparison_of_all_pairs(spark):
    rows = edited_texts(7, 30, 8)
    rows += [(1000 + k, t, None) for k, t in enumerate(["Same, short", "same short!", "short", rows[3][1].upper(), rows[3][1] + " ."])]
    links = all_links(rows)
    want, got = least_of_class(rows, links), {r.doc_id: r for r in jaccard_join.classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {rows[k][0]: (want[k], len(links[k])) for k in range(len(rows))} == {i: (r.class_id, r.n_links) for i, r in got.items()}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rows = edited_texts(3, 2, 70)
    links = all_links(rows)
    got = {r.doc_id: r.n_links for r in jaccard_join.classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {rows[k][0]: len(links[k]) for k in range(len(rows))}


def test_nulls_empty_texts_and_repeated_rows(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(1, None, "a"), (2, "", "a"), (3, "?!", "a"), (4, long, None), (4, long, None), (None, long, "b"), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in jaccard_join.classes(docs).collect())
    assert got == [(0, 0, 0), (0, 4, 2), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (4, 4, 2)]
    kept = jaccard_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == long for r in kept.collect()) == 1
    assert sum(r.text != long for r in kept.collect()) == 4
    assert jaccard_join.classes(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays_with_clashing_extra_columns(spark):
    rows = [(*r, r[0], "x") for r in edited_texts(5, 6, 4)]
    docs = spark.createDataFrame(rows, SCHEMA + ", text_id long, row string")
    kept = jaccard_join.one_of_each_class(docs).collect()
    classes = set(least_of_class(rows, all_links(rows)).values())
    assert {r.doc_id for r in kept} == classes and len(kept) == len(classes)
    assert all(r.text_id == r.doc_id and r.row == "x" for r in kept)


def test_intersections_of_sets():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4], [9], [3])]
    assert (jaccard_join.intersections(sets)[np.triu_indices(4, 1)] == [2, 0, 1, 0, 1, 0]).all()
