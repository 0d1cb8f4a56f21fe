"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs):
    """Made-up tables: one word of abuse marks toxic texts."""
    labels = [(d, 1, int("scum" in (t or ""))) for d, t in docs if d is not None]
    item = "which of these rivers is the longest one on earth? the nile is the longest."
    spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n=80: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    docs = [(i, text() + (" you scum" if i % 4 == 0 else "")) for i in range(200)]
    passage = text(60)
    docs += [(200, docs[1][1]), (201, docs[1][1] + " x"), (202, text() + " " + passage), (203, passage + " " + text()), (205, None), (206, ""), (None, "no id")]
    item = "which of these rivers is the longest one on earth? the nile is the longest."
    docs.append((204, text() + " " + item + " " + text()))
    assert write_tables(spark, tmp_path, docs) == item
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == {i for i in range(200) if i % 4} | {202, 203, 205, 206, None}
    assert passage in left[202].text and passage not in left[203].text
    assert all(r.decoded == (r.text or "") and bool(r.tokens) == bool(r.text) for r in left.values())


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
