"""Benchmark passages found in documents, and retrieval against scoring every item."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from parcelflow.llm.contamination import ItemIndex, contaminated_passages, question_and_answer, without_contamination
from parcelflow.sources.tables import read_table


def test_skipping_loses_no_item():
    rng = random.Random(3)
    words = ["of", "the", "a"] * 30 + [f"w{i}" for i in range(150)]
    items = [" ".join(rng.choices(words, k=rng.randrange(15, 30))) for _ in range(100)]
    index = ItemIndex(items, [""] * 100, 0.5)
    text = np.concatenate([ItemIndex._words([" ".join(rng.choices(words, k=400))])[0] for _ in range(5)])
    cuts = np.array([0, 3, 900, 900, 2000])
    want = set()
    for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        for at in range(a, max(b - index.longest, a + 1) if b > a else a, index.longest):
            there = np.isin(index.terms[index.term], text[at : min(at + 2 * index.longest, b)])
            scores = np.bincount(index.item[there], index.weight[there], minlength=100)
            want |= {(t, at - a, i) for i in np.flatnonzero(scores >= 0.5)}
    assert {x[:3] for x in index.search(text, cuts)} == want and want and index.common.any()


def test_finds_documents_that_hold_items(spark, sf0001):
    docs, benchmark = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    holds = {(d.doc_id, i) for d in docs.collect() for i, t in items if t and t in (d.text or "")}
    found = contaminated_passages(docs, question_and_answer(benchmark), items_at_once=70)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == holds and holds


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "what is the largest moon of the planet Saturn? Titan."), (2, None), (3, " "), (None, "how many legs does a common house spider have? Eight of them.")], "item_id long, text string")
    split = {r.item_id: (r.question, r.answer) for r in question_and_answer(items).collect()}
    assert split[1] == ("what is the largest moon of the planet Saturn?", "Titan.") and split[2] == ("", "")
    text = "So: What is the largest moon of the planet Saturn? Titan. And more " + "filler " * 3000
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, None, 5), (3, "", 5), (None, "x how many legs does a common house spider have? Eight of them.", 5), (4, "what is the largest moon of the planet Saturn? Rhea", 5)], "doc_id long, text string, item_id int")
    found = contaminated_passages(docs, question_and_answer(items)).collect()
    assert sorted((r.doc_id or 0, r.item_id or 0) for r in found) == [(0, 0), (1, 1)]
    left = without_contamination(docs, question_and_answer(items))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    assert without_contamination(docs, question_and_answer(items).limit(0)).count() == 6
    assert contaminated_passages(docs.where(F.lit(False)), question_and_answer(items)).count() == 0


def test_many_items_are_all_found(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(6000)]
    items = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "item_id long, question string, answer string").repartition(3)
    docs = spark.createDataFrame([(d, "\n".join(texts[d::60])) for d in range(60)], "doc_id long, text string")
    found = contaminated_passages(docs, items, items_at_once=1500).collect()
    assert sorted((r.item_id, r.doc_id) for r in found) == [(i, i % 60) for i in range(6000)]
