"""Ordinal toxicity model: held-out accuracy, thresholds, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from parcelflow.llm.toxicity import SeverityModel, fit_severity, grades_of_labels, toxic_severity, without_toxic
from parcelflow.sources.tables import read_table


def test_grades_of_made_up_texts():
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.integers(10, 3000, 60)).astype(np.uint64) for _ in range(3000)]
    grades = rng.integers(0, 4, 3000)
    texts = [np.union1d(t, np.arange(g, dtype=np.uint64)) for t, g in zip(texts, grades)]
    model = SeverityModel.fit(texts[:2000], grades[:2000])
    assert (np.diff(model.thresholds) >= 0).all()
    expected = model.above(texts[2000:]).sum(axis=1)
    assert np.abs(expected - grades[2000:]).mean() < 0.35


def test_rare_words_of_a_few_texts_count():
    rng = np.random.default_rng(2)
    texts = [np.unique(rng.integers(100, 3000, 60)).astype(np.uint64) for _ in range(7000)]
    grades = (np.arange(7000) % 25 == 0).astype(int)
    abuse = [rng.choice(50, 5, replace=False).astype(np.uint64) for _ in texts]  # each such word is in 0.4 % of the texts
    texts = [np.union1d(t, a) if g else t for t, a, g in zip(texts, abuse, grades)]
    found = SeverityModel.fit(texts[:5000], grades[:5000]).above(texts[5000:])[:, 0] >= 0.5
    assert found[grades[5000:] == 1].mean() > 0.95
    assert found[grades[5000:] == 0].mean() < 0.01


def test_held_out_documents_of_each_language(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = fit_severity(docs.where("doc_id % 5 <> 0"), grades_of_labels(labels))
    held_out = docs.where("doc_id % 5 = 0 and text is not null")
    rows = toxic_severity(held_out, model).join(labels.select("doc_id", "toxic"), "doc_id").join(held_out.select("doc_id", "lang"), "doc_id")
    found = rows.selectExpr("lang", "cast(toxic as int) = 1 as toxic", "toxicity >= 0.5 as found").toPandas()
    for lang in ("en", "fr", "de", "es"):
        one = found[found.lang == lang]
        assert one[one.toxic].found.mean() > 0.8
        assert one[~one.toxic].found.mean() < 0.05
    assert found[~found.toxic].found.mean() < 0.01


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 1), (None, 1), (2, None)]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame([(1, "some text", 1), (1, "some text", 1), (2, None, 2), (None, "", 3), (5, "word " * 40000, 4)], "doc_id long, text string, toxicity int")
    model = fit_severity(docs, spark.createDataFrame(rows, "doc_id long, grade int"))
    assert toxic_severity(docs, model).count() == 5
    assert without_toxic(docs, model).columns == docs.columns
    assert toxic_severity(docs.limit(0), model).count() == 0
