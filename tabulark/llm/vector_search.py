"""Nearest neighbours by inner product: an adaptive dimension scan of inverted lists.

Vectors get one more dimension, so that all have the same length and the largest
inner product is the smallest distance, and a random rotation, after which any
part of the dimensions is a fair sample of the distance. Each vector lies in the
list of its nearest centroid. A query scans the lists nearest to it column block by
column block; after each block a hypothesis test abandons candidates whose partial
distance is too large for the query's 20 best. The rest are scored exactly, in
double precision, on the original vectors.

Centroids, the number of lists to probe and the first bound of each query come from
a bounded sample; every vector is indexed. The number of probes is set so that
sampled queries find TARGET_RECALL of their neighbours, however the vectors lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.common import hash_share, written

SAMPLE, MOST_LISTS = 8_000, 1_024
TARGET_RECALL = 0.99
#: Dimensions scanned between two tests, and how sure a test is: larger abandons later.
COLUMNS, CAUTION = 16, 3.0
#: Most candidates and queries of one task; larger lists are cut by a hash.
CANDIDATES, QUERIES = 4_096, 1_024
ROWS = "vec_id long, vector binary"


@dataclass(frozen=True)
class ListIndex:
    """``length``: that of all extended vectors; ``sample``: extended, rotated vectors, their ids and originals."""

    length: float
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    sample_ids: np.ndarray
    sample: np.ndarray
    originals: np.ndarray

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Extended and rotated vectors; a query is first scaled to the common length, which keeps its order of candidates."""
        if query:
            vectors = vectors * (self.length / np.linalg.norm(vectors, axis=1, keepdims=True))
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, np.zeros(len(vectors)) if query else rest)).astype(np.float32) @ self.rotation


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two small blocks."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


def fit(ids: np.ndarray, vectors: np.ndarray, length: float, total: int, neighbours: int) -> ListIndex:
    """Centroids by k-means on the sample, and the probes that find sampled neighbours."""
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1] + 1,) * 2))[0].astype(np.float32)
    index = ListIndex(length, rotation, np.zeros((0, 0)), 1, ids, np.zeros((0, 0)), vectors)
    x = index.rotated(vectors)
    lists = max(1, min(MOST_LISTS, int(total**0.5), len(x) // 8))
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(8):
        nearest = distances(x, centroids).argmin(axis=1)
        n = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(x[order], np.searchsorted(nearest[order], np.flatnonzero(n)))
        centroids[n > 0] = sums / n[n > 0][:, None]
    nearest = distances(x, centroids).argmin(axis=1)
    asked = rng.choice(len(x), min(500, len(x)), replace=False)
    queries = index.rotated(vectors[asked], query=True)
    apart = distances(queries, x)
    apart[np.arange(len(asked)), asked] = np.inf
    found = np.argsort(apart, axis=1)[:, : min(neighbours, len(x) - 1)]
    rank = np.argsort(np.argsort(distances(queries, centroids), axis=1), axis=1)
    needed = np.take_along_axis(rank, nearest[found], axis=1).ravel() + 1
    probes = int(np.quantile(needed, TARGET_RECALL, method="higher")) if len(needed) else lists
    return ListIndex(length, rotation, centroids, probes, ids, x, vectors)


def as_rows(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles as bytes) of all usable rows of (vec_id, embedding).

    Without use are null ids and vectors that are null, zero, of another length than
    most, or hold a null or non-finite component. Of rows with one id the least
    vector counts.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("value")).where(F.col("vec_id").isNotNull() & finite)
    length = usable.groupBy(F.size("value").alias("size")).count().orderBy(F.desc("count"), "size").first()
    once = usable.where(F.size("value") == (length.size if length else 0)).groupBy("vec_id").agg(F.min("value").alias("value"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("value").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "vector"])

    return written(once.mapInArrow(packed, ROWS), "vectors")


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), np.float64).reshape(len(column), -1)


def _listed(index) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                x = index.value.rotated(_matrix(rows.vector))
                yield rows.assign(list=distances(x, index.value.centroids).argmin(axis=1))

    return task


def _probing(index, neighbours: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The lists that each query probes, its neighbours in the sample, and the distance of the last of them."""

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: ListIndex = index.value
        for rows in frames:
            for first in range(0, len(rows), 256):
                part = rows.iloc[first : first + 256]
                q = own.rotated(_matrix(part.vector), query=True)
                lists = np.argsort(distances(q, own.centroids), axis=1)[:, : own.probes]
                apart = distances(q, own.sample)
                apart[part.vec_id.to_numpy()[:, None] == own.sample_ids[None, :]] = np.inf
                n = min(neighbours, apart.shape[1])
                seen = np.argpartition(apart, n - 1, axis=1)[:, :n]
                bound = np.take_along_axis(apart, seen, axis=1).max(axis=1) if n == neighbours else np.full(len(q), np.inf)
                exact = (_matrix(part.vector)[:, None, :] * own.originals[seen]).sum(axis=2)
                yield part.assign(bound=bound.astype(float), lists=list(lists), seen=list(own.sample_ids[seen]), scores=list(exact))

    return task


def scan(queries: np.ndarray, candidates: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and candidate that no test abandons; both are rotated, ``bound`` holds squared distances."""
    size = queries.shape[1]
    limit = lambda d: (bound * (1 + CAUTION / np.sqrt(d)) ** 2 * d / size if d < size else bound) * (1 + 1e-4) + 1e-5
    partial = distances(queries[:, :COLUMNS], candidates[:, :COLUMNS])
    q, c = np.nonzero(partial <= limit(min(COLUMNS, size))[:, None])
    partial = partial[q, c]
    for first in range(COLUMNS, size, COLUMNS):
        for at in range(0, len(q), 1 << 16):
            part = slice(at, at + (1 << 16))
            partial[part] += ((queries[q[part], first : first + COLUMNS] - candidates[c[part], first : first + COLUMNS]) ** 2).sum(axis=1)
        alive = partial <= limit(min(first + COLUMNS, size))[q]
        q, c, partial = q[alive], c[alive], partial[alive]
    return q, c


def _scanned(index, neighbours: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def task(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not len(queries) or not len(candidates):
            return empty
        # equal vectors tie, so a query can only return the first of them and its own
        candidates = candidates.sort_values("vec_id")
        candidates = candidates[candidates.groupby("vector").cumcount() <= neighbours]
        left, right = _matrix(queries.vector), _matrix(candidates.vector)
        q, c = scan(index.value.rotated(left, query=True), index.value.rotated(right), queries.bound.to_numpy())
        query_id, vec_id = queries.query_id.to_numpy()[q], candidates.vec_id.to_numpy()[c]
        score = np.concatenate([(left[q[k : k + 65_536]] * right[c[k : k + 65_536]]).sum(axis=1) for k in range(0, len(q), 65_536)] or [np.zeros(0)])
        found = pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})[query_id != vec_id]
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(neighbours)

    return task


def build_index(rows: DataFrame, neighbours: int = 20) -> ListIndex | None:
    """Fit the index on at most 2 * SAMPLE of the rows made by ``as_rows``; None without rows."""
    total = rows.count()
    sample = rows.where(hash_share(min(1.0, SAMPLE / max(total, 1)), "vec_id")).orderBy("vec_id").limit(2 * SAMPLE).toPandas()
    if not total or not len(sample):
        return None

    def longest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"length": [np.linalg.norm(_matrix(frame.vector), axis=1).max() if len(frame) else 0.0]})

    length = rows.mapInPandas(longest, "length double").agg(F.max("length")).first()[0]
    return fit(sample.vec_id.to_numpy(), _matrix(sample.vector), float(length), total, neighbours)


def nearest(vectors: DataFrame, is_query, neighbours: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest rows of (vec_id, embedding) for each row that ``is_query`` marks.

    Nearest has the largest inner product; ties go to the smaller id. See ``as_rows``
    for rows without use. A query never returns its own id; with fewer candidates
    than neighbours it returns those found.
    """
    spark = vectors.sparkSession
    rows = as_rows(vectors)
    fitted = build_index(rows, neighbours)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = spark.sparkContext.broadcast(fitted)
    listed = written(rows.mapInPandas(_listed(index), f"{ROWS}, list long"), "vector-lists")
    queries = rows.where(is_query).mapInPandas(_probing(index, neighbours), f"{ROWS}, bound double, lists array<long>, seen array<long>, scores array<double>")
    queries = written(queries.withColumnRenamed("vec_id", "query_id"), "vector-queries")
    asked = queries.select("query_id", "vector", "bound", F.explode("lists").alias("list"))
    sampled = queries.select("query_id", F.explode(F.arrays_zip("seen", "scores")).alias("p")).select("query_id", F.col("p.seen").alias("vec_id"), F.col("p.scores").alias("score")).where("vec_id != query_id")
    # a row for each list: how many blocks its candidates and its queries are cut into
    blocks = listed.groupBy("list").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("of_rows")).join(asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("of_queries")), "list")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    left = asked.join(F.broadcast(blocks), "list").withColumn("b", block("query_id", "of_queries")).withColumn("a", numbers("of_rows")).select("list", "a", "b", "query_id", "vector", "bound")
    right = listed.join(F.broadcast(blocks), "list").withColumn("a", block("vec_id", "of_rows")).withColumn("b", numbers("of_queries")).select("list", "a", "b", "vec_id", "vector")
    found = left.groupBy("list", "a", "b").cogroup(right.groupBy("list", "a", "b")).applyInPandas(_scanned(index, neighbours), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.union(sampled).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
