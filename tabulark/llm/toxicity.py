"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too, so treating it as clean would teach the
model to accept them. Non-negative positive-unlabelled learning corrects the
risk of the clean class by the toxic share it must contain,

    prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)),

with logistic losses. The model is linear over the words of a text that are
clearly commoner in toxic texts; all others have no weight, so long texts do not
drift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import hash_share, in_pieces, plain_words, word_hashes, written

#: About so many toxic and unlabelled texts are taken to fit a model.
TOXIC_TEXTS, UNLABELLED_TEXTS = 2_000, 20_000
#: A word counts if it is in so many toxic texts, and commoner in them with this log-likelihood ratio (chi-square with one degree).
LEAST_TEXTS, LEAST_EVIDENCE = 4, 14.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes, their weights, and the weight of any text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text (from ``plain_words``) to be toxic; a word counts once."""
        hashes, bounds = word_hashes(texts)
        total = np.full(len(texts), self.bias)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == hashes)
            text = np.searchsorted(bounds, hit, "right") - 1
            once = np.unique(text * len(self.words) + at[hit])
            np.add.at(total, once // len(self.words), self.weights[once % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling(in_toxic: np.ndarray, in_rest: np.ndarray, toxic: int, rest: int) -> np.ndarray:
    """Which words are clearly commoner in toxic texts, from the numbers of texts of both kinds with each word."""
    part = toxic / max(toxic + rest, 1)
    expected = [np.maximum((in_toxic + in_rest) * p, 1e-9) for p in (part, 1 - part)]
    evidence = 2 * sum(t * np.log(np.maximum(t, 1e-9) / e) for t, e in zip((in_toxic, in_rest), expected, strict=True))
    return (in_toxic > expected[0]) & (in_toxic >= LEAST_TEXTS) & (evidence >= LEAST_EVIDENCE)


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 400, sparsity: float = 1e-5) -> ToxicityModel:
    """Fit on the telling words of each text, as distinct hashes; ``toxic`` marks the confirmed ones, the rest is unlabelled."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    kept, column = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True)
    if not toxic.any() or toxic.all() or not len(kept):
        odds = np.clip(prior, 1e-4, 1 - 1e-4)
        return ToxicityModel(kept[:0], np.zeros(0), float(np.log(odds / (1 - odds))))
    w, bias = np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    of_toxic, of_rest = np.where(toxic, prior / toxic.sum(), 0.0), np.where(toxic, 0.0, 1 / (~toxic).sum())
    for k in range(1, steps + 1):
        value = bias + np.bincount(row, w[column], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        clean_loss = np.logaddexp(0, value)
        clean_risk = (of_rest - of_toxic) @ clean_loss
        slope = of_toxic * (chance - 1)
        # a negative risk of the clean class is overfitting: step back from it
        slope = slope + (of_rest - of_toxic) * chance if clean_risk >= 0 else (of_toxic - of_rest) * chance
        grad = np.append(np.bincount(column, slope[row], len(kept)), slope.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        rate = 0.1 / (np.sqrt(second / (1 - 0.99**k)) + 1e-3)
        step = rate * first / (1 - 0.9**k)
        w, bias = w - step[:-1], bias - step[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - rate[:-1] * sparsity, 0)
    used = np.flatnonzero(w)
    return ToxicityModel(kept[used], w[used], float(bias))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "text"):
        hashes, bounds = word_hashes(batch.column("text"))
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], ["toxic", "words"])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on bounded, repeatable samples of the texts of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) confirms toxic texts and gives the class prior;
    its clean marks are not learned from. Null ids, labels and texts are left
    out; texts with the same words count once; an id labelled both ways counts as toxic.
    Without confirmed texts every text gets the prior's score.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    seen = labels.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = float(np.clip((seen.toxic or 0) / max(seen.n, 1), 0.001, 0.9))
    confirmed = labels.where("toxic = 1").where(hash_share(min(1.0, TOXIC_TEXTS / max(seen.toxic or 0, 1)), "doc_id")).select("doc_id")
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    toxic = texts.join(F.broadcast(confirmed), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), plain_words(F.col("text")).alias("text"))
    rest = texts.where(hash_share(min(1.0, UNLABELLED_TEXTS / max(docs.count(), 1)), "doc_id", "text")).select(F.lit(False).alias("toxic"), plain_words(F.col("text")).alias("text"))
    sample = written(toxic.union(rest).mapInArrow(_word_sets, "toxic boolean, words array<long>").distinct(), "toxicity-sample")
    sizes = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest")).first()
    # Only words of several toxic texts reach the driver, and of each text only the telling ones.
    counts = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest")).where(F.col("toxic") >= LEAST_TEXTS).toPandas()
    chosen = np.sort(counts.word.to_numpy(np.int64)[telling(counts.toxic.to_numpy(float), counts.rest.to_numpy(float), sizes.toxic, sizes.rest)])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [words[np.isin(words, chosen)].tobytes() for words in batch.column("words").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "words"])

    found = sample.mapInArrow(kept, "toxic boolean, words binary").toPandas()
    return fit([np.frombuffer(bytes(b), np.uint64) for b in found.words], found.toxic.to_numpy(bool), prior)


def _scored(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "words"):
            score = model.value.scores(batch.column("words"))
            kept = [c for c in batch.schema.names if c != "words"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score, pa.float64())], [*kept, "score"])

    return task


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text); null and empty texts get the score of no words."""
    rows = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    return rows.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns in order."""
    row = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)))
    rows = docs.select(row.alias("row"), plain_words(F.col("text")).alias("words"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double"
    scored = rows.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)), schema)
    return scored.where(F.col("score") < threshold).select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)))
