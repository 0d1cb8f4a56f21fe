"""Prefix hashes against plain string comparison; edited texts against a loop."""

from __future__ import annotations

import hashlib
import random

from parcelflow.llm.fingerprints import PrefixHashes, fingerprint_edits, likeness


def test_spans_and_extensions():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab🙂", k=rng.randrange(1, 60))) for _ in range(2))
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        want = next((n for n in range(60) if a[i : i + n + 1] != b[j : j + n + 1] or i + n >= len(a) or j + n >= len(b)), 0)
        assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == want


def test_likeness():
    text = "".join(random.Random(2).choices("abcdefgh ", k=4000))
    mark = lambda t: PrefixHashes(t).fingerprint()
    assert likeness(mark(text), mark(text)) == 1 and likeness(mark(""), mark("")) == 1
    assert 0.4 < likeness(mark(text), mark(text[:2000] + "x" * 2000)) <= 0.5
    assert 0.8 < likeness(mark(text), mark(text[:1500] + "!" + text[1500:])) < 1
    assert likeness(mark(text), mark(text[::-1])) < 0.01 and likeness(mark(text), mark("")) == 0


def test_edited_texts(spark):
    rng = random.Random(3)
    texts = {i * 7: "".join(rng.choices("xyz é🙂", k=rng.randrange(40))) for i in range(100)} | {5: None, 6: "long " * 20000}
    order = sorted(texts, reverse=True)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, bucket int").repartition(5)
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, next_text = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i].edited_fingerprint == PrefixHashes(edited).fingerprint()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert fingerprint_edits(docs).count() == 5
    assert fingerprint_edits(docs.limit(0)).count() == 0
    assert fingerprint_edits(docs.limit(1)).first().near_next == 1
