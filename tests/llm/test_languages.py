"""Language labels: held-out accuracy, mixed texts, the best path, odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from parcelflow.llm.languages import _SLOTS, LanguageModel, fit_languages, language_spans, languages_of_documents
from parcelflow.llm.words import split_words
from parcelflow.sources.tables import read_table


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(4)
    model = LanguageModel(["a", "b", "c"], rng.integers(0, 900, (3, _SLOTS)), np.ones((3, 16)), switch_penalty=3.0)
    words = split_words(pa.array(["one two three four five", None, "six seven", "eight nine ten eleven twelve thirteen"]))
    path, _ = model.label(words)
    scores, _ = model.word_scores(words)
    value = lambda p, s: sum(s[i, x] for i, x in enumerate(p)) - 3.0 * sum(x != y for x, y in zip(p, p[1:]))
    for a, b in zip(words.first[:-1], words.first[1:]):
        best = max((value(p, scores[a:b]) for p in itertools.product(range(3), repeat=b - a)), default=0)
        assert abs(value(path[a:b], scores[a:b]) - best) < 1e-9


def test_held_out_accuracy(spark, sf01):
    truth = {r.doc_id: r.lang for r in read_table(spark, sf01, "documents").where("lang is not null and length(text) > 20").collect()}
    rows = [r for r in languages_of_documents(spark, sf01).where("held_out").collect() if r.doc_id in truth]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97


def test_mixed_and_odd_rows(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").where("length(text) > 500")
    model = fit_languages(docs)
    fr, de = (" ".join(docs.where(f"lang = '{x}'").first().text.split()[:60]) for x in ("fr", "de"))
    rows = [(1, f"{fr} {de}", 0), (2, None, 0), (3, "12 !?", 0), (None, fr, 0), (1, fr, 0), (4, "слово", 0), (5, f"{de} " * 300, 0)]
    found = language_spans(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [s.lang for s in found[0].spans] == ["fr", "de"] and abs(found[0].spans[0].n_words - 60) < 4
    assert [r.lang_pred for r in found[1:5]] == ["und", "und", "fr", "fr"] and found[6].lang_pred == "de"
    assert language_spans(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language_spans(docs, fit_languages(docs.limit(0))).collect()} == {"und"}
