"""Repeated passages against a comparison of all word windows."""

from __future__ import annotations

import random
from collections import defaultdict

from parcelflow.llm.repeated_passages import repeated_passages, without_repeats


def covered(rows, n):
    """Words of each document that lie in a run of ``n`` words which another document also has."""
    where = defaultdict(set)
    for d, text in rows:
        words = (text or "").split()
        for i in range(len(words) - n + 1):
            where[tuple(words[i : i + n])].add(d)
    return {d: {j for i in range(len(w) - n + 1) if len(where[tuple(w[i : i + n])]) > 1 for j in range(i, i + n)} for d, text in rows for w in [(text or "").split()]}


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "w" + str(rng.randrange(10**6))
    shared = [[word() for _ in range(n)] for n in (20, 21, 35, 90, 19)]
    rows = []
    for d in range(60):
        text = [word() for _ in range(rng.randrange(60))]
        for passage in rng.sample(shared, rng.randrange(3)):
            text += passage + [word() for _ in range(rng.randrange(8))]
        rows.append((d, " ".join(text)))
    rows += [(60, rows[7][1] + " end"), (61, None), (62, ""), (63, "same " * 200), (64, "same " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = defaultdict(set)
    kept = defaultdict(list)
    words = {d: (t or "").split() for d, t in rows}
    for r in repeated_passages(docs, 20).collect():
        found[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
        kept[r.kept].append(words[r.doc_id][r.first_word : r.first_word + r.n_words])
    want = covered(rows, 20)
    assert {d: s for d, s in found.items() if s} == {d: s for d, s in want.items() if s}
    left = {r.doc_id: r.text for r in without_repeats(docs.selectExpr("*", "'x' as row", "7L as n_chars"), 20).collect()}
    assert not any(covered(list(left.items()), 20).values())
    assert all(left[d] == t for d, t in rows if not want[d])
    for passage in shared[:4]:
        assert sum(" ".join(passage) in (t or "") for t in left.values()) == 1


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
    assert without_repeats(docs).count() == 3
    assert repeated_passages(docs.limit(0)).count() == 0


def passages_of(spark, rows, n):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.text.split() for r in without_repeats(docs, n).collect()}


def test_documents_lose_only_what_another_keeps(spark):
    run = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage, before, after = run("p", 60), run("b", 70), run("a", 70)
    rows = [(1, run("x", 9) + passage + run("y", 9)), (2, before + passage + after), (3, before + passage + after)]
    chain = run("c", 100)  # the first and last document share nothing that is long enough
    rows += [(4, chain[:60]), (5, chain), (6, chain[40:])]
    left = passages_of(spark, [(d, " ".join(w)) for d, w in rows], 50)
    assert left == {1: rows[0][1], 2: before + after, 4: chain[:60], 5: chain[60:]}
    assert {w for _, words in rows for w in words} == {w for words in left.values() for w in words}


def test_frequent_sentence_hides_no_passage(spark):
    rng = random.Random(9)
    word = lambda: "w" + str(rng.randrange(10**9))
    sentence = [word() for _ in range(30)]
    rows = []
    for d in range(0, 80, 2):
        start = [word() for _ in range(22)]
        rows += [(i, " ".join([word() for _ in range(20)] + start + sentence + [word() for _ in range(20)])) for i in (d, d + 1)]
    found = {(r.doc_id, r.first_word, r.n_words, r.kept) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(d, 20, 52, d % 2 == 0) for d in range(80)}
