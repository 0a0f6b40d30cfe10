"""Find benchmark items inside training documents.

A BM25 index over the items is small; the documents are the queries. Each document
is cut into pieces that are at least as long as the longest item. A passage is a
piece with the next one, so passages overlap by half and every item lies whole in
one. Scores are parts of an item's own score: 1 means that a passage has all its words.

1. Words that most items share can't reach the threshold in any item alone. So only
   passages that gain enough weight from the remaining, rare words are looked at
   further. A bit table turns most words of a document away before they are looked up.
2. Block-max WAND walks the posting lists of such a passage and retrieves every
   item above the threshold. It skips blocks whose maxima can't add up to it.
3. A retrieved item counts if question and answer both stand near the passage,
   measured by the part of their words in common runs of three.

Items of a few words are looked up as they are: all their words in order. Chinese,
Japanese and Thai have no blanks between words, so each of their characters counts
as a word.

The index is cut into blocks of ITEMS_A_BLOCK items with statistics of all items;
each block is sent to the workers in turn, so any number of items gives the same
result with bounded memory. Inside a block, items of similar length are searched
together, so a very long item doesn't lengthen the passages of the others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import in_pieces, plain_words, text_bytes, word_hashes

ITEMS_A_BLOCK = 20_000
#: Items with fewer words must stand in a document with all words in order.
LEAST_WORDS = 8
#: Characters of scripts without blanks between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
SPACED_OUT = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
K1, B = 1.2, 0.75
#: Part of an item's own score that a passage must reach.
THRESHOLD = 0.4
#: Part of the words of question and of answer found in common runs.
OVERLAP, RUN = 0.6, 3
POSTINGS_A_BLOCK = 16
#: Least words of a passage; longer items are grouped by this length times powers of four.
PASSAGE = 64
#: Places of the bit table of rare words.
BITS = 1 << 20
FOUND = "item_id long, score double, question_overlap double, answer_overlap double"


def item_words(text: Column) -> Column:
    """``plain_words`` with each character of UNSPACED as a word."""
    return plain_words(F.regexp_replace(text, UNSPACED, " $1 "))


def document_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of texts made by ``plain_words``, with each character of UNSPACED as a word."""
    data, _ = text_bytes(column)
    if len(data) and data.max() >= 0xE0:  # all these characters take three bytes or more
        column = pc.replace_substring_regex(column, SPACED_OUT, r" \1 ")
    return word_hashes(column)


def runs(hashes: np.ndarray, size: int = RUN) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x100000001B3) + (out >> np.uint64(29))
    return out


@dataclass(frozen=True)
class Postings:
    """Items and parts of their scores for one word; last item and largest part of each block, and the largest of all."""

    items: list[int]
    parts: list[float]
    last: list[int]
    most: list[float]
    bound: float


class ItemIndex:
    """Posting lists of a block of items."""

    def __init__(self, ids: list[int], questions: list[np.ndarray], answers: list[np.ndarray], texts_with: dict[int, int], items: int, mean_words: float):
        self.ids, self.questions, self.answers = np.array(ids, np.int64), questions, answers
        words = [np.concatenate(p) for p in zip(questions, answers, strict=True)]
        self.short: dict[int, dict[int, list[int]]] = {}  # items by length and hash
        for k, w in enumerate(words):
            if 0 < len(w) < LEAST_WORDS:
                self.short.setdefault(len(w), {}).setdefault(int(runs(w, len(w))[0]), []).append(k)
        self.passage = max([PASSAGE, *map(len, words)])
        self.walked: dict[int, Postings] = {}
        term, item, part = [], [], []
        for k, w in enumerate(words):
            if len(w) < LEAST_WORDS:
                continue
            distinct, n = np.unique(w, return_counts=True)
            with_word = np.array([texts_with[int(x)] for x in distinct])
            rarity = np.log(1 + (items - with_word + 0.5) / (with_word + 0.5))
            weight = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(w) / mean_words))
            term.append(distinct)
            item.append(np.full(len(distinct), k))
            part.append(weight / weight.sum())
        term, item, part = (np.concatenate([*x, np.zeros(0, t)]) for x, t in ((term, np.uint64), (item, np.int64), (part, float)))
        order = np.lexsort((item, term))
        self.terms, first, self.sizes = np.unique(term[order], return_index=True, return_counts=True)
        self.first, self.item, self.part = first, item[order], part[order]
        self._common_words(len(ids))

    def _common_words(self, items: int) -> None:
        """Mark the most frequent words whose joint part stays below half the threshold in every item."""
        self.shared = np.zeros(items)
        self.rare = np.ones(len(self.terms), bool)
        for t in np.argsort(-self.sizes, kind="stable"):
            at = slice(self.first[t], self.first[t] + self.sizes[t])
            if self.sizes[t] < 2 or (self.shared[self.item[at]] + self.part[at]).max() > THRESHOLD / 2:
                break
            self.shared[self.item[at]] += self.part[at]
            self.rare[t] = False

        self.bits = np.zeros(BITS, bool)
        self.bits[self.terms[self.rare] % np.uint64(BITS)] = True

    def postings(self, t: int) -> Postings:
        if t not in self.walked:
            at = slice(self.first[t], self.first[t] + self.sizes[t])
            items, parts = self.item[at], self.part[at]
            starts = np.arange(0, len(items), POSTINGS_A_BLOCK)
            last, most = items[np.minimum(starts + POSTINGS_A_BLOCK, len(items)) - 1], np.maximum.reduceat(parts, starts)
            self.walked[t] = Postings(items.tolist(), parts.tolist(), last.tolist(), most.tolist(), float(parts.max()))
        return self.walked[t]

    def promising(self, piece: np.ndarray, term: np.ndarray) -> np.ndarray:
        """First pieces of the passages in which the rare words ``term`` of some item reach what its common words leave open."""
        n = self.sizes[term]
        place = np.repeat(self.first[term] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        pair, at = np.unique(np.repeat(piece, n) * len(self.ids) + self.item[place], return_inverse=True)
        if not len(pair):
            return pair
        gained = np.bincount(at, self.part[place])
        after = np.minimum(np.searchsorted(pair, pair + len(self.ids)), len(pair) - 1)
        both = gained + np.where(pair[after] == pair + len(self.ids), gained[after], 0)
        enough = both + self.shared[pair % len(self.ids)] >= THRESHOLD
        # an item may have all its rare words in the second piece and common ones in the first
        alone = gained + self.shared[pair % len(self.ids)] >= THRESHOLD
        return np.unique(np.concatenate((pair[enough] // len(self.ids), pair[alone] // len(self.ids) - 1)))

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for these distinct words reaches the threshold, by block-max WAND."""
        lists = [self.postings(t) for t in terms.tolist()]
        at, found = [0] * len(lists), []
        heads = sorted((words.items[0], k) for k, words in enumerate(lists))  # the next item of each list
        while True:
            total, pivot = 0.0, None
            for n, (_, k) in enumerate(heads):
                total += lists[k].bound
                if total >= THRESHOLD:
                    pivot = n
                    break
            if pivot is None:
                return found
            item = heads[pivot][0]
            while pivot + 1 < len(heads) and heads[pivot + 1][0] == item:
                pivot += 1
            ahead, heads = heads[: pivot + 1], heads[pivot + 1 :]
            most, target = 0.0, heads[0][0] if heads else None
            for _, k in ahead:
                block = bisect_left(lists[k].last, item)
                if block < len(lists[k].last):
                    most += lists[k].most[block]
                    end = lists[k].last[block] + 1
                    target = end if target is None else min(target, end)
            if most >= THRESHOLD:
                score, target = 0.0, item + 1
                for first, k in ahead:
                    place = at[k] if first == item else bisect_left(lists[k].items, item, at[k])
                    if place < len(lists[k].items) and lists[k].items[place] == item:
                        score += lists[k].parts[place]
                if score >= THRESHOLD:
                    found.append((item, score))
            # otherwise no item before the target can reach the threshold
            target = max(item + 1, target or 0)
            for _, k in ahead:
                at[k] = bisect_left(lists[k].items, target, at[k])
                if at[k] < len(lists[k].items):
                    heads.append((lists[k].items[at[k]], k))
            heads.sort()

    def overlaps(self, item: int, near: np.ndarray) -> tuple[float, float]:
        """Parts of the question's and the answer's words that stand in runs shared with ``near``."""
        question, answer = self.questions[item], self.answers[item]
        words = np.concatenate((question, answer))
        common = np.flatnonzero(np.isin(runs(words), runs(near)))
        covered = np.zeros(len(words), bool)
        for k in range(RUN):
            covered[common + k] = True
        parts = [float(p.mean()) if len(p) else 1.0 for p in (covered[: len(question)], covered[len(question) :])]
        return parts[0], parts[1]

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, tuple[float, float, float]]]:
        """For each text of a batch the items in it: score, question and answer overlap."""
        found = self._long_items(hashes, bounds)
        for size, items in self.short.items():
            there = runs(hashes, size)
            at = np.flatnonzero(np.isin(there, np.fromiter(items, np.uint64, len(items))))
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[text + 1]
            for t, h in set(zip(text[inside].tolist(), there[at[inside]].tolist(), strict=True)):
                found.setdefault(t, {}).update(dict.fromkeys(items[h], (1.0, 1.0, 1.0)))
        return found

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are in the index, and as which."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == hashes)
        return known, at[known]

    def _long_items(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, tuple[float, float, float]]]:
        hit = np.flatnonzero(self.bits[hashes % np.uint64(BITS)])
        if not len(hit):
            return {}
        known, term = self._places(hashes[hit])
        hit, term = hit[known][self.rare[term]], term[self.rare[term]]
        text = np.searchsorted(bounds, hit, "right") - 1
        most = int((np.diff(bounds).max() // self.passage) + 3)  # an empty piece before and behind each text
        piece = text * most + (hit - bounds[text]) // self.passage + 1
        pair = np.unique(piece * len(self.terms) + term)
        found: dict[int, dict[int, tuple[float, float, float]]] = {}
        for p in self.promising(pair // len(self.terms), pair % len(self.terms)):
            text, start = int(p // most), int(bounds[p // most] + (p % most - 1) * self.passage)
            passage = hashes[max(start, bounds[text]) : min(start + 2 * self.passage, bounds[text + 1])]
            near = hashes[max(start - self.passage, bounds[text]) : min(start + 3 * self.passage, bounds[text + 1])]
            for item, score in self.retrieve(np.unique(self._places(passage)[1])):
                parts = self.overlaps(item, near)
                if min(parts) >= OVERLAP:
                    old = found.setdefault(text, {}).get(item, (0.0, 0.0, 0.0))
                    found[text][item] = max(old, (score, *parts))
        return found


def search(block: list[ItemIndex], hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float, float, float]]:
    """Text, item_id, score, question and answer overlap of every item of a block in a batch of texts."""
    return [(text, int(index.ids[item]), *parts) for index in block for text, items in index.search(hashes, bounds).items() for item, parts in items.items()]


def split_item(text: Column) -> tuple[Column, Column]:
    """Question and answer of an item that has only a text: the last sentence, of five words at least, answers."""
    words = F.split(item_words(text), " ")
    last = F.size(F.split(item_words(F.regexp_extract(text, r"([^.!?\n]*)[.!?\s]*$", 1)), " "))
    n = F.least(F.greatest(last, F.lit(5)), F.floor(F.size(words) / 2).cast("int"))
    return F.array_join(F.slice(words, 1, F.greatest(F.size(words) - n, F.lit(0))), " "), F.array_join(F.slice(words, F.size(words) - n + 1, n), " ")


def build_index(items: DataFrame) -> list[list[ItemIndex]]:
    """Index blocks of ``items`` (item_id, question, answer), each with an index for every class of lengths.

    Items without an id or without a word are left out; repeated rows count once.
    No item gives no block.
    """
    rows = (items.select(F.col("item_id").cast("long").alias("item_id"), item_words(F.col("question")).alias("question"), item_words(F.col("answer")).alias("answer"))
            .where("item_id is not null and (question != '' or answer != '')").distinct().withColumn("words", F.split(F.trim(F.concat_ws(" ", "question", "answer")), " ")))
    long = F.size("words") >= LEAST_WORDS
    seen = rows.agg(F.count("*").alias("n"), F.count_if(long).alias("long"), F.avg(F.when(long, F.size("words"))).alias("mean")).first()
    if not seen.n:
        return []
    blocks = -(-seen.n // ITEMS_A_BLOCK)
    with_word = rows.where(long).select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    index = []
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == k)
        own = block.where(long).select(F.explode("words").alias("word")).distinct()
        counts = with_word.join(own, "word", "left_semi").collect()  # the words of one block
        texts = block.select("item_id", "question", "answer").collect()
        hashed = [word_hashes(pa.array([t[c] for t in texts], pa.string())) for c in ("question", "answer")]
        question, answer = ([h[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for h, bounds in hashed)
        hashes, _ = word_hashes(pa.array([r.word for r in counts], pa.string()))
        seen_in = dict(zip(map(int, hashes), (r["count"] for r in counts), strict=True))
        length = np.array([max(len(q) + len(a), PASSAGE) for q, a in zip(question, answer, strict=True)])
        group = np.ceil(np.log2(length / PASSAGE) / 2)
        index.append([ItemIndex([texts[i].item_id for i in own], [question[i] for i in own], [answer[i] for i in own], seen_in, seen.long, seen.mean)
                      for own in (np.flatnonzero(group == g) for g in np.unique(group))])
    return index


def _searched(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "words"):
            rows = search(index.value, *document_hashes(batch.column("words")))
            kept = batch.select([c for c in batch.schema.names if c != "words"]).take(pa.array([r[0] for r in rows], pa.int64()))
            own = [pa.array([r[k] for r in rows], t) for k, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *own], [*kept.schema.names, "item_id", "score", "question_overlap", "answer_overlap"])

    return task


def find_items(docs: DataFrame, index: list[list[ItemIndex]]) -> DataFrame:
    """doc_id and item_id of every benchmark item inside a row of ``docs`` (doc_id, text), with its score and overlaps.

    Null and empty texts hold nothing. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
    out = spark.createDataFrame([], f"doc_id long, {FOUND}")
    for block in index:
        out = out.union(rows.mapInArrow(_searched(spark.sparkContext.broadcast(block)), f"doc_id long, {FOUND}"))
    return out


def _clean(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "words"):
            clean = np.ones(batch.num_rows, bool)
            clean[[row[0] for row in search(index.value, *document_hashes(batch.column("words")))]] = False
            yield batch.select(["row"]).filter(pa.array(clean))

    return task


def without_items(docs: DataFrame, index: list[list[ItemIndex]]) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns in order."""
    names = docs.columns
    for block in index:
        row = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(names)))
        rows = docs.select(row.alias("row"), plain_words(docs["text"]).alias("words"))
        kept = rows.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(block)), f"row {rows.schema['row'].dataType.simpleString()}")
        docs = kept.select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(names)))
    return docs
