"""Join of texts whose word runs are alike: Jaccard similarity 0.8 or more on five-word shingles.

Equal texts are joined by a digest first, so a text takes part once however many
copies it has. The chosen-path method then finds candidates:

1. A text's shingles are sampled by minimum hashes, one for each of COORDINATES
   hash functions: similar sets agree on a coordinate as often as they are similar.
2. A run splits all texts by a chosen coordinate, and large buckets again by another
   one chosen for that bucket, down to DEPTH. Buckets of one text are dropped.
3. Buckets are compared by brute force on one-byte sketches. Pairs are not listed:
   a bucket only hands on which of its texts hang together.
4. Runs are repeated until a pair at the threshold is met with TARGET_RECALL.

Candidates that hang together form groups. Inside a group every pair is compared
exactly by its shingle sets; large groups are compared in blocks of BLOCK texts, each
block with each, in tasks of bounded size. The result is one row for each document
with its class and its number of links, so copies are never multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import in_pieces, plain_words, word_hashes, written

WORDS, SIMILARITY = 5, 0.8
COORDINATES, DEPTH, TARGET_RECALL = 128, 3, 0.999
RUNS = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - SIMILARITY**DEPTH))
#: Buckets above this size are split again while their depth allows.
BUCKET = 128
BLOCK = 512
#: Sketches estimate a similarity with a standard error of 0.035; candidates may lie so far below the threshold.
MARGIN = 0.12
_rng = np.random.default_rng(20_240)
_FACTORS, _SHIFTS = _rng.integers(0, 2**63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return value ^ (value >> np.uint64(29))


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of WORDS words, and their offsets by text; a shorter text is one run."""
    n = np.diff(bounds)
    counts = np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(bounds[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    end = np.repeat(bounds[1:], counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        at = first + k
        word = np.where(at < end, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k)) if len(hashes) else out
        out = _mixed(out * np.uint64(31) + word)
    return out, offsets


def minimum_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row for each text, whose shingles begin at its start; a column for each coordinate."""
    out = np.empty((len(starts), COORDINATES), np.uint32)
    for c in range(COORDINATES if len(starts) else 0):
        out[:, c] = np.minimum.reduceat(((values * _FACTORS[c] + _SHIFTS[c]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def paths(minima: np.ndarray) -> np.ndarray:
    """Paths of each text, by run and depth: each node of a path chooses the next coordinate."""
    out = np.empty((len(minima), RUNS, DEPTH), np.uint64)
    for run in range(RUNS):
        node = np.full(len(minima), run + 1, np.uint64)
        for depth in range(DEPTH):
            node = _mixed(node + np.uint64(depth))
            chosen = (node % np.uint64(COORDINATES)).astype(np.int64)
            node = _mixed(node ^ minima[np.arange(len(minima)), chosen].astype(np.uint64))
            out[:, run, depth] = node
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch and paths of each text; null for texts without a word."""
    for batch in in_pieces(batches, "words", 1 << 20):
        values, offsets = shingles(*word_hashes(batch.column("words")))
        there = np.diff(offsets) > 0
        minima = minimum_hashes(values, offsets[:-1][there])
        place = np.cumsum(there) - 1
        rows = pa.array(place, mask=~there)
        walks = pa.FixedSizeListArray.from_arrays(pa.array(paths(minima).astype(np.int64).reshape(-1)), RUNS * DEPTH).cast(pa.list_(pa.int64()))
        sketch = pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), sketch.take(rows), walks.take(rows)], ["doc_id", "text_id", "sketch", "paths"])


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key; batches come sorted by it, and one key's rows fit into memory."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key)
        if not len(values):
            continue
        codes = values.dictionary_encode().indices.to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if held and held[0].column(key)[0] != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def hanging_together(linked: np.ndarray) -> np.ndarray:
    """The lowest index that each one is linked to, directly or through others."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(linked)).min(axis=1)
        after = np.minimum(root, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket (or pair of its blocks) the texts that hang together by their sketches."""
    for rows in _by_key(batches, "bucket"):
        ids = rows.column("text_id").to_pylist()
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        same = np.zeros((len(ids), len(ids)), np.uint8)
        for c in range(COORDINATES):
            same += sketch[:, c, None] == sketch[None, :, c]
        root = hanging_together(same >= (SIMILARITY - MARGIN) * COORDINATES)
        other = np.flatnonzero(root != np.arange(len(ids)))
        if len(other):
            yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in other], pa.binary()), pa.array([ids[k] for k in root[other]], pa.binary())], ["a", "b"])


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of membership columns."""
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(value, return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1  # a shingle of one text alone is in no intersection
    common = n[column] > 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        out += member @ member.T
    return out


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links and joint root of each text within a pair of blocks; texts of one block are compared in its pair with itself."""
    for rows in _by_key(batches, "pair"):
        ids, copies = rows.column("text_id").to_pylist(), rows.column("copies").to_numpy()
        side, twice = rows.column("block").to_numpy(), rows.column("twice").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = intersections(sets)
        linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        linked &= (side[:, None] != side[None, :]) | ~twice[:, None]
        np.fill_diagonal(linked, False)
        root = hanging_together(linked)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array((linked * copies[None, :]).sum(axis=1), pa.int64()), pa.array([ids[k] for k in root], pa.binary())], ["text_id", "links", "root"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "words"):
        values, offsets = shingles(*word_hashes(batch.column("words")))
        sets = [np.unique(values[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(sets, pa.binary())], ["text_id", "shingles"])


def components(edges: DataFrame) -> DataFrame:
    """node and root (the least node it hangs together with) of all nodes of ``edges`` (a, b)."""
    both = written(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        least = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("least"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        after = written(least.join(above, F.col("least") == F.col("via")).select("node", F.least("least", "beyond").alias("root"), (F.least("least", "beyond") != F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots


def text_id(words: Column) -> Column:
    return F.unhex(F.md5(words))


def _blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Repeat rows for each pair of blocks of their group; ``n`` is the size of the group.

    Adds pair, block and whether two different blocks meet in the pair.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    own = rows.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("text_id"), blocks).cast("int")})
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return other.withColumns({"pair": F.xxhash64(key, low, high), "twice": low != high}).drop("blocks", "other", "n")


def _candidates(sketches: DataFrame) -> DataFrame:
    """Edges between texts (text_id, sketch, paths) that share a bucket and have similar sketches."""
    in_run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1)))
    node = lambda depth: F.element_at("paths", (F.col("run") * DEPTH + depth + 1).cast("int"))
    rows, found = sketches.select("text_id", "paths", in_run.alias("run")).select("text_id", *(node(d).alias(f"node{d}") for d in range(DEPTH))), []
    for depth in range(DEPTH):
        name = f"node{depth}"
        counts = rows.groupBy(name).agg(F.count("*").alias("n")).where("n > 1")
        rows = written(rows.join(counts, name), "buckets")
        last = depth == DEPTH - 1
        found.append((rows if last else rows.where(F.col("n") <= BUCKET)).select("text_id", F.col(name).alias("node"), "n"))
        rows = rows.where(F.col("n") > BUCKET).drop("n", name)
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.union(more)
    members = _blocks(buckets, "node", BLOCK).select("text_id", F.col("pair").alias("bucket")).join(sketches.select("text_id", "sketch"), "text_id")
    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_edges, "a binary, b binary").distinct()


def classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, class_key, class_id and n_links of every row of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their shingles is 0.8 or more;
    a class holds all that hang together through links. ``class_id`` is its least
    doc_id, ``n_links`` the number of other rows a document is linked to. Texts of
    one to four words are alike if equal. Null texts and texts without a word are
    linked to nothing: each row has its own id as class, and no class_key.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words")).select("doc_id", "words", F.when(F.col("words") != "", text_id(F.col("words"))).alias("text_id"))
    rows = written(texts.mapInArrow(_sketched, "doc_id long, text_id binary, sketch binary, paths array<long>"), "sketches")
    distinct = written(rows.where("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("lead"), F.count("*").alias("copies")), "texts")
    once = rows.where("text_id is not null").select("text_id", "sketch", "paths").dropDuplicates(["text_id"])
    group = components(_candidates(written(once, "distinct-sketches")))
    sizes = group.groupBy("root").agg(F.count("*").alias("n"))
    members = written(group.join(sizes, "root").withColumnRenamed("node", "text_id").join(distinct, "text_id"), "members")
    wanted = members.select(F.col("lead").alias("doc"), F.col("text_id").alias("of"))
    # the members grow with the corpus, so both sides are dealt by id at every size
    again = texts.join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_id") == F.col("of")), "left_semi")
    sets = written(again.select("text_id", "words").mapInArrow(_shingle_sets, "text_id binary, shingles binary").dropDuplicates(["text_id"]), "shingle-sets")
    pairs = _blocks(members.select("text_id", "root", "copies", "n"), "root", BLOCK).join(sets, "text_id")
    pairs = pairs.select("pair", "text_id", "copies", "block", "twice", "shingles").repartition("pair").sortWithinPartitions("pair")
    links = written(pairs.mapInArrow(_exact_links, "text_id binary, links long, root binary"), "exact-links")
    found = components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_id")
    counted = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    every = distinct.join(found, "text_id", "left").join(counted, "text_id", "left").withColumn("class_key", F.coalesce("root", "text_id"))
    least = every.groupBy("class_key").agg(F.min("lead").alias("class_id"))
    every = written(every.join(least, "class_key").select("text_id", "class_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    joined = rows.select("doc_id", "text_id").join(every, "text_id", "left")
    alone = F.col("text_id").isNull()
    return joined.select("doc_id", "text_id", "class_key", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class, that of the least doc_id; rows without a word all stay."""
    found = classes(docs.select("doc_id", "text")).where("class_key is not null")
    kept = found.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_id")).alias("kept")).select(F.col("kept.doc_id").alias("id"), F.col("kept.text_id").alias("text_id"))
    row = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)))
    rows = docs.select(row.alias("row"), docs["doc_id"].alias("doc"), plain_words(docs["text"]).alias("words")).select("row", "doc", F.when(F.col("words") != "", text_id(F.col("words"))).alias("of"))
    first = rows.join(kept, F.col("doc").eqNullSafe(F.col("id")) & (F.col("of") == F.col("text_id")), "left_semi").dropDuplicates(["doc", "of"])
    return first.union(rows.where("of is null")).select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)))
