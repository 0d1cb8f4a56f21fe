"""Passages of benchmark items in training documents.

The test items form a BM25 index; every passage of every document is a query
against it. Scores are shares of the score an item gives itself, so one
threshold fits long and short items. Upper bounds decide what is scored: words
too common to matter are set aside first, passages whose other words cannot
reach the threshold are skipped, and of the index only blocks of items whose
best possible score reaches it are read. What is retrieved is then verified:
the passage must hold the item's question and its answer, in runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import blocks, shingles, split_words
from parcelflow.sources.tables import read_table

_K1, _B = 1.2, 0.75
_ITEMS_PER_BLOCK = 16
_RUN = 3


class ItemIndex:
    """Inverted index of up to a few thousand items, given as (question, answer) texts."""

    def __init__(self, questions: list[str], answers: list[str], threshold: float):
        self.threshold = threshold
        self.parts = [self._words(texts) for texts in (questions, answers)]
        items = [np.concatenate(parts) for parts in zip(*self.parts)]
        self.longest = max(map(len, items), default=0)
        item, word = np.repeat(np.arange(len(items)), [len(x) for x in items]), np.concatenate([*items, np.zeros(0, np.uint64)])
        self.terms, term = np.unique(word, return_inverse=True)
        pairs, count = np.unique(term * len(items) + item, return_counts=True)
        self.term, self.item = np.divmod(pairs, max(len(items), 1))
        sizes = np.bincount(item, minlength=len(items))
        found = np.bincount(self.term, minlength=len(self.terms))
        rarity = np.log1p((len(items) - found + 0.5) / (found + 0.5))
        weight = rarity[self.term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * sizes[self.item] / max(sizes.mean() if len(sizes) else 1, 1)))
        self.weight = weight / np.bincount(self.item, weight, minlength=len(items))[self.item]
        # Common words are set aside as long as all of them together give no item half of the threshold.
        order, held = np.argsort(-found, kind="stable"), np.zeros(len(items))
        self.common, self.set_aside = np.zeros(len(self.terms), bool), 0.0
        starts = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        for t in order:
            own = slice(starts[t], starts[t + 1])
            held[self.item[own]] += self.weight[own]
            if held.max() > threshold / 2:
                break
            self.common[t], self.set_aside = True, float(held.max())
        self.by_item = np.argsort(self.item, kind="stable")
        self.item_first = np.searchsorted(self.item[self.by_item], np.arange(len(items) + 1))
        self.n_blocks = len(items) // _ITEMS_PER_BLOCK + 1
        block = self.term * self.n_blocks + self.item // _ITEMS_PER_BLOCK
        self.first = np.searchsorted(block, np.arange(len(self.terms) * self.n_blocks + 1))
        self.best = np.zeros(len(self.terms) * self.n_blocks)
        np.maximum.at(self.best, block, self.weight)

    @staticmethod
    def _words(texts: list[str]) -> list[np.ndarray]:
        words = split_words(pa.array(texts, pa.string()))
        return [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]

    def retrieve(self, passage: np.ndarray, term: np.ndarray, n_passages: int) -> Iterator[tuple[int, int]]:
        """(passage, item) that may reach the threshold, from the distinct rarer terms of each passage.

        Block by block of items: only passages whose best possible score
        there suffices have the block's lists read and their items scored.
        """
        least = self.threshold - self.set_aside - 1e-6
        for block in range(self.n_blocks):
            cell = term * self.n_blocks + block
            near = np.bincount(passage, self.best[cell], minlength=n_passages) >= least
            use = near[passage]
            if use.any():
                start, size = self.first[cell[use]], self.first[cell[use] + 1] - self.first[cell[use]]
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                scored = np.repeat(passage[use], size) * _ITEMS_PER_BLOCK + self.item[at] % _ITEMS_PER_BLOCK
                for found in np.flatnonzero(np.bincount(scored, self.weight[at]) >= least):
                    yield int(found) // _ITEMS_PER_BLOCK, int(found) % _ITEMS_PER_BLOCK + block * _ITEMS_PER_BLOCK

    def score(self, item: int, terms: np.ndarray) -> float:
        """BM25 score of an item for the distinct terms of a passage, as a share of the item's own."""
        mine = self.by_item[self.item_first[item] : self.item_first[item + 1]]
        return float(self.weight[mine][np.isin(self.term[mine], terms)].sum())

    def overlap(self, part: int, item: int, passage: np.ndarray) -> float | None:
        """Share of the words of an item's question (0) or answer (1) that stand in the passage in runs."""
        words = self.parts[part][item]
        if not len(words):
            return None
        run = min(_RUN, len(words))
        found, covered = np.isin(shingles(words, run), shingles(passage, run)), np.zeros(len(words), bool)
        for i in range(run):
            covered[i : i + len(found)] |= found
        return float(covered.mean())

    def search(self, words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int, float, float | None, float | None]]:
        """(text, first word, item, score, question and answer overlap) of what the passages of a block of texts retrieve.

        A passage is twice as long as the longest item and starts in the
        middle of the one before, so one of them holds a copied item whole.
        """
        if not self.longest or not len(words):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        step, texts = self.longest, np.diff(text_of)
        count = np.where(texts > 0, np.maximum(-(-(texts - step) // step), 1), 0)  # passages of each text
        before = np.cumsum(count) - count
        at = np.flatnonzero(known & ~self.common[term])
        text = np.searchsorted(text_of, at, "right") - 1
        part = (at - text_of[text]) // step
        latest, earlier = part < count[text], part > 0
        passage = np.concatenate([(before[text] + part)[latest], (before[text] + part - 1)[earlier]])
        pairs = np.unique(passage * len(self.terms) + np.concatenate([term[at[latest]], term[at[earlier]]]))
        for found, item in self.retrieve(*np.divmod(pairs, len(self.terms)), int(count.sum())):
            i = int(np.searchsorted(before + count, found, "right"))
            a = int(text_of[i] + (found - before[i]) * step)
            b = int(min(a + 2 * step, text_of[i + 1]))
            score = self.score(item, term[a:b][known[a:b]])
            if score >= self.threshold:
                yield i, a - int(text_of[i]), item, score, self.overlap(0, item, words[a:b]), self.overlap(1, item, words[a:b])


def contaminated_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.7, items_at_once: int = 1024) -> DataFrame:
    """Places in ``docs`` (doc_id, text) that hold an item of ``items`` (item_id, question, answer).

    Returns doc_id, item_id, first_word (where the best passage starts),
    score (BM25, as a share of the item's own), question_overlap and
    answer_overlap (null if the item has no such part). Both overlaps that
    exist must reach ``overlap``. Each document and item come once.

    The index travels to the executors in parts of at most ``items_at_once``
    items, so its size there is bounded; each part reads the documents anew.
    Null or empty texts hold nothing, and items without words are in none.
    """
    schema = "doc_id long, item_id long, first_word int, score double, question_overlap double, answer_overlap double"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    found = docs.sparkSession.createDataFrame([], schema)
    ordered = items.orderBy("item_id", "question", "answer").toLocalIterator()  # sorted once, so each item is in one part
    while held := list(islice(ordered, items_at_once)):
        index = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in held], ItemIndex([r.question for r in held], [r.answer for r in held], threshold)))

        def run(batches, index=index):
            ids, searched = index.value
            for block in blocks(batches):
                words = split_words(block.column("text"))
                hits = [(block.column("doc_id")[t].as_py(), ids[item], *rest) for t, at, item, score, q, a in searched.search(words.hash, words.first) if min(x for x in (q, a, 1.0) if x is not None) >= overlap for rest in [(at, score, q, a)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*hits) if hits else [[]] * 6, [pa.int64(), pa.int64(), pa.int32(), *[pa.float64()] * 3])], ["doc_id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"])

        found = found.union(rows.mapInArrow(run, schema))
    best = F.max_by(F.struct("first_word", "score", "question_overlap", "answer_overlap"), F.struct("score", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text) with their last sentence as the answer and all before it as the question."""
    text, cut = F.trim(F.coalesce("text", F.lit(""))), r"^(?s)(.*[.!?])\s+(\S.*)$"
    question = F.regexp_extract(text, cut, 1)
    return benchmark.select("item_id", F.when(question == "", text).otherwise(question).alias("question"), F.regexp_extract(text, cut, 2).alias("answer"))


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id has an item in its text; all other rows stay as they are."""
    leaks = contaminated_passages(docs, items).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.col("leaked").eqNullSafe(docs.doc_id.cast("long")), "left_anti")


def benchmark_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` that hold items of ``benchmark``."""
    return contaminated_passages(read_table(spark, data_dir, "documents"), question_and_answer(read_table(spark, data_dir, "benchmark")))
