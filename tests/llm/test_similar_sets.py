"""Groups of similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from parcelflow.llm import similar_sets
from parcelflow.llm.similar_sets import one_of_each_group, similar_documents

SCHEMA = "doc_id long, text string, set_id string, key int"


def brute_force(rows, percent, k):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def family(rng, words, copies, edits):
    """Made-up near copies: each has a few words of one text replaced, added or left out."""
    base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            at = rng.randrange(len(text))
            text[at : at + 1] = [[], [rng.choice(words)], [text[at], rng.choice(words)]][rng.randrange(3)]
            text = text or ["x"]
        yield " ".join(text)


@pytest.mark.parametrize("percent, k, seed, short_list", [(90, 3, 1, 2), (80, 5, 2, 3), (70, 1, 3, 2), (90, 3, 4, 32)])
def test_groups_equal_brute_force(spark, monkeypatch, percent, k, seed, short_list):
    monkeypatch.setattr(similar_sets, "_SHORT_LIST", short_list)
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12 if k == 3 else 400)]
    texts = [t for _ in range(12) for t in family(rng, words, rng.choice([1, 2, 25]), 5)]
    texts += ["Same Words", "same\twords\n", "é É", "É É", "", None, " \n", "one", "ONE", "a b c", "a b c a b c"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent, k).collect()}
    assert got == brute_force(rows, percent, k)


def test_long_lists_of_unlike_texts_need_no_centre(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "_SHORT_LIST", 8)
    monkeypatch.setattr(similar_sets, "_differences", None)  # compares members with their list's centre
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcd", k=60)) for _ in range(200)]  # few words, so all triples are shared
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3] + " a"])), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similar_documents(docs, 90, 3).collect()}
    assert groups == {i: i for i in range(200)} | {200: 3}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None), (7, "word " * 30000)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_documents(docs, 90, 3).collect())
    assert rows == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (7, 1, 7)]


def test_one_of_each_group_stays(spark):
    base = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(4, base), (9, base), (3, base + " more"), (5, None), (6, ""), (7, None), (8, "alone"), (None, "alone here"), (8, base)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    left = one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "alone here"), (3, base + " more"), (5, ""), (6, ""), (7, ""), (8, "alone")]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
