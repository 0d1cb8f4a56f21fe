"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model has one weight for each word, shared by all grades,
and one threshold between each two neighbouring grades. The chance that a text
is above a threshold is the logistic function of its score less the threshold.
Most words get no weight at all: a first fit under an absolute-value penalty
chooses the words that tell grades apart, a second one weighs just these.
The penalty is what a word could gain by chance, whether it is rare or common,
so words of a small part of the texts, such as one language, are found as well.
Words only ever raise a grade: harmless ones do not make up for abuse. Word
beginnings that a text repeats count like words, for languages whose endings vary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import NOT_ALPHANUMERIC, blocks, lists, mix, split_words
from parcelflow.sources.tables import read_table


_BEGINNING = 6  # bytes
_REPEATS = (2, 4, 8)


def _features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words of each text, and the word beginnings that it repeats, once for each of ``_REPEATS`` it reaches.

    Beginnings stand for all forms of a word where endings vary. One of them
    is often harmless, many in one text are not.
    """
    words = split_words(texts, blanks=NOT_ALPHANUMERIC)
    long = words.end - words.start >= _BEGINNING
    beginning = np.zeros(len(words.start), np.uint64)
    for i in range(_BEGINNING):
        byte = words.data[words.start[long] + i].astype(np.uint64)
        beginning[long] = beginning[long] << np.uint64(8) | byte + np.uint64(32) * ((byte >= 65) & (byte <= 90))
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        begun, n = np.unique(beginning[a:b][long[a:b]], return_counts=True)
        repeated = [mix((begun[n >= least] << np.uint64(8)) + np.uint64(least)) for least in _REPEATS]
        out.append(np.unique(np.concatenate([words.hash[a:b], *repeated])))
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class SeverityModel:
    """Weights by hashed word, and the rising thresholds between grades 0, 1, 2, ..."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.words, self.weights, self.thresholds = words, weights, thresholds

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, least_texts: int = 5) -> SeverityModel:
        """Fit to texts, given as their distinct hashed words, and their grades.

        Only words of ``least_texts`` texts or more can have a weight. Without
        texts, or with one grade only, every text gets the lowest grade seen.
        """
        grades = np.asarray(grades, np.int64)
        top = int(grades.max()) if len(grades) else 0
        flat, row = np.concatenate([*texts, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        words, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
        above = np.array([(grades >= g).mean() for g in range(1, top + 1)])
        thresholds = np.log1p(-np.clip(above, 1e-6, 1 - 1e-6)) - np.log(np.clip(above, 1e-6, 1 - 1e-6))
        rare = np.sqrt(len(texts) / seen) if len(words) else np.zeros(0)
        known = seen >= least_texts
        # The steepest slope to expect among so many words that have nothing to do with the grades.
        chance = grades.std() * np.sqrt(2 * np.log(max(known.sum(), 2)) / len(texts)) if len(texts) else 0.0
        use = known[column]
        weights, thresholds = cls._descend(row[use], column[use], rare, grades, thresholds, chance, 0.0, 300)
        use = (weights > 0)[column]
        weights, thresholds = cls._descend(row[use], column[use], rare, grades, thresholds, 0.0, 1e-4, 1500)
        return cls(words[weights != 0], weights[weights != 0], thresholds)

    @staticmethod
    def _descend(row, column, scale, grades, thresholds, absolute, square, steps):
        """Gradient steps with momentum on the sum of all thresholds' losses; no weight falls below 0.

        A word counts as ``scale`` in the texts that have it, so that rare ones can learn as fast.
        """
        n_words, value = len(scale), scale[column]
        weights, n = np.zeros(n_words), max(len(grades), 1)
        ahead, ahead_thresholds, pace = weights, thresholds, 1.0
        above = grades[:, None] > np.arange(len(thresholds))
        # No step may be longer than the steepest curvature allows, which power iteration finds.
        v, size = np.ones(n_words), 0.0
        for _ in range(12):
            v = np.bincount(column, value * np.bincount(row, value * v[column], minlength=len(grades))[row], minlength=n_words)
            size = np.linalg.norm(v)
            v = v / size if size else v
        rate = 1 / (max(len(thresholds), 1) * (1.1 * size + n) / (4 * n) + square)
        for _ in range(steps):
            scores = np.bincount(row, value * ahead[column], minlength=len(grades))
            error = _logistic(scores[:, None] - ahead_thresholds) - above
            slope = np.bincount(column, value * error.sum(axis=1)[row], minlength=n_words) / n + square * ahead
            moved = ahead - rate * slope
            new = np.maximum(moved - rate * absolute, 0)
            new_thresholds = np.sort(ahead_thresholds + rate * error.sum(axis=0) / n)
            faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            ahead = new + (pace - 1) / faster * (new - weights)
            ahead_thresholds = new_thresholds + (pace - 1) / faster * (new_thresholds - thresholds)
            weights, thresholds, pace = new, new_thresholds, faster
        return weights * scale, thresholds

    def above(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text, the chance that its grade is above each threshold."""
        if not len(self.words):
            return np.tile(_logistic(-self.thresholds), (len(texts), 1))
        scores = []
        for words in texts:
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            scores.append(self.weights[at][self.words[at] == words].sum())
        return _logistic(np.array(scores)[:, None] - self.thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000) -> SeverityModel:
    """Learn from ``docs`` (doc_id, text) and their grades in ``labels`` (doc_id, grade).

    At most ``max_texts`` graded documents are used, chosen by a hash of
    their id, so the model's cost does not grow with the corpus. Rows without
    text, id or grade teach nothing.
    """
    chosen = labels.where("doc_id is not null and grade is not null").select(F.col("doc_id").cast("long").alias("labelled"), F.col("grade").cast("int").alias("grade"))
    chosen = chosen.dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(max_texts)

    def run(batches):
        for part in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("grade"), lists(_features(part.column("text")))], ["grade", "words"])

    texts = docs.where("text is not null").join(F.broadcast(chosen), F.col("labelled") == docs.doc_id).select("grade", "text")
    rows = texts.mapInArrow(run, "grade int, words array<long>").toArrow()
    words = [np.asarray(x.values).view(np.uint64) for x in rows.column("words")]
    return SeverityModel.fit(words, rows.column("grade").to_numpy())


def toxic_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, toxicity) of every row of ``docs`` (doc_id, text).

    severity is the expected grade, from 0 to the highest that the model
    knows; toxicity is the chance of any grade above 0. Texts without words,
    null ones included, get 0 for both.
    """

    def run(batches):
        for part in blocks(batches):
            words = _features(part.column("text"))
            above = model.above(words) * np.array([len(w) > 0 for w in words])[:, None]
            first = above[:, 0] if above.shape[1] else np.zeros(len(above))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(first)], ["doc_id", "severity", "toxicity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, severity double, toxicity double")


def without_toxic(docs: DataFrame, model: SeverityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose chance of being toxic is ``least`` or more."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chances = [np.zeros(0)]
        for part in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = _features(part.column("text"))
            above = model.above(words)
            chances.append(above[:, 0] * [len(w) > 0 for w in words] if above.shape[1] else np.zeros(len(words)))
        return pa.array(np.concatenate(chances), pa.float64())

    return docs.where(toxicity("text") < least)


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """Grades from the mark ``toxic`` of ``labels``: 0 harmless, 1 toxic."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def severity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every one of the ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return toxic_severity(docs, fit_severity(docs, grades_of_labels(read_table(spark, data_dir, "labels")))).withColumn("toxic", F.col("toxicity") >= 0.5)
