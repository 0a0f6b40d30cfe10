"""Language identification: first the language family, then the language within it.

Texts become unit vectors of hashed letter trigrams. A linear support vector
machine for each pair of families votes for a family; machines for each pair of
languages of that family then tell close relatives apart. All machines of both
levels are columns of one matrix, so a batch of texts needs one product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import hash_share, in_pieces, plain_words, text_bytes

#: Families of ISO 639-1 codes; any other label is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "fo", "is", "lb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "ms"),
}
FEATURES = 4096
#: Most texts of one language, and of all, that the machines are fitted on.
TEXTS_A_LANGUAGE, TEXTS_IN_ALL = 600, 6_000
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """Unit vectors of square-rooted trigram counts; texts come from ``plain_words``."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for first in range(start, end, 1 << 20):  # a very long text is counted in steps
            b = data[max(first - 2, start) : min(first + (1 << 20), end)].astype(np.uint32)
            if len(b) > 2:
                h = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
                out[k] += np.bincount((h ^ (h >> np.uint32(15))) % FEATURES, minlength=FEATURES)
            elif len(b):
                out[k, int(b.sum()) % FEATURES] += 1
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, strength: float = 20.0) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated gradient steps."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = v = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 4 * strength)  # a bound on the curvature: rows have length sqrt(2)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v))
        after = v - rate * (v - 2 * strength * (x.T @ (share * y * slack)))
        v, w = after + k / (k + 3) * (after - w), after
    return w


@dataclass(frozen=True)
class LanguageModel:
    """``machines``: a column for each pair (group, a, b); a positive value votes for a. Families are in the group None."""

    pairs: tuple[tuple[str | None, str, str], ...]
    machines: np.ndarray
    families: dict[str, tuple[str, ...]]

    def _choose(self, group: str | None, names: tuple[str, ...], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name with most votes (then the largest margins), and its weakest probability."""
        votes, least = np.zeros((len(margins), len(names))), np.ones((len(margins), len(names)))
        for k, (g, a, b) in enumerate(self.pairs):
            if g == group:
                i, j, p = names.index(a), names.index(b), 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -9, 9)))
                votes[:, i] += (p >= 0.5) + 0.01 * p
                votes[:, j] += (p < 0.5) + 0.01 * (1 - p)
                least[:, i], least[:, j] = np.minimum(least[:, i], p), np.minimum(least[:, j], 1 - p)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(best)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.families:
            return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        margins = x @ self.machines[:-1] + self.machines[-1]
        families = tuple(sorted(self.families))
        chosen, sure = self._choose(None, families, margins)
        language = np.full(len(x), UNKNOWN, object)
        for k, family in enumerate(families):
            rows = np.flatnonzero(chosen == k)
            best, within = self._choose(family, self.families[family], margins[rows])
            language[rows] = np.array(self.families[family], object)[best]
            sure[rows] *= within
        return language, sure


def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Machines of both levels from unit vectors and their languages."""
    groups = np.array([family_of(v) for v in languages])
    families = {str(f): tuple(sorted({str(v) for v in languages[groups == f]})) for f in np.unique(groups)}
    pairs, columns = [], [np.zeros((FEATURES + 1, 0), np.float32)]
    for group, names, labels in [(None, tuple(sorted(families)), groups), *((f, members, languages) for f, members in families.items())]:
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            pairs.append((group, a, b))
            columns.append(fit_machine(x[rows], labels[rows] == a)[:, None])
    return LanguageModel(tuple(pairs), np.hstack(columns), families)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "text"):
        x = trigram_vectors(batch.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "vector"])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded, repeatable sample of rows (doc_id, text, lang) with a language and a letter.

    At most TEXTS_A_LANGUAGE texts of a language and TEXTS_IN_ALL together, by a
    hash of the id and the text; exact copies count once.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(TEXTS_IN_ALL)
    rows = known.join(F.broadcast(counts), "lang")
    most = F.least(F.lit(TEXTS_A_LANGUAGE), F.lit(TEXTS_IN_ALL) / F.greatest(F.lit(1), F.lit(counts.count())))
    sample = rows.where(hash_share(1.2 * most / F.col("count"), "doc_id", "text")).select("lang", plain_words(F.col("text")).alias("text")).distinct().limit(2 * TEXTS_IN_ALL)
    found = sample.mapInArrow(_vectors, "lang string, vector binary").toPandas()
    x = np.frombuffer(b"".join(map(bytes, found.vector)), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit(x, found.lang.to_numpy(str))


def _predicted(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            language, score = model.value.predict(trigram_vectors(batch.column("text")))
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            language[~letters], score = UNKNOWN, np.where(letters & (language != UNKNOWN), score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return task


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text).

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when the model knows no language.
    """
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(_predicted(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, lang_pred string, score double")
