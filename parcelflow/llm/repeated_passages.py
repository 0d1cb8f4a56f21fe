"""Passages that repeat across documents, found by their windows of words.

A passage of ``min_words`` words is equal in two documents exactly if the hashes
of that window are. To hash only what can repeat, each window has an anchor, the
run of words with the least hash in it, which is at the same place in each of
its copies. Windows whose anchor occurs in one document only are dropped; the
others are grouped across the cluster.

Each window that several documents have belongs to the one with the smallest
doc_id, and is a repetition in the others. As this is settled window by window,
a document only loses words that it shares with the one that keeps them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.words import blocks, mix, shingles, split_words
from parcelflow.llm.workspace import Workspace
from parcelflow.sources.tables import read_table

_FIRST_WORDS = 10
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ROW = "xxhash64(doc_id, text) as row"


def _anchors(keys: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of all windows of ``windows`` keys, and the first window and number of windows of each."""
    if len(keys) < windows:
        return (np.zeros(0, np.int64),) * 3
    runs = np.lib.stride_tricks.sliding_window_view(keys, windows)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)), return_index=True, return_counts=True)


def _window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words, each put together from two shorter runs."""
    size = 1
    while size < n:
        step = min(size, n - size)
        hashes = mix(mix(hashes[:-step]) * _ODD + hashes[step:])
        size += step
    return hashes


def _positions(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, row, first, n): the anchors of each document, and the windows they stand for."""
    length = min(_FIRST_WORDS, min_words)

    def run(batches):
        for part in blocks(batches):
            words, found = split_words(part.column("text"), lower=False), []
            for row, a, b in zip(part.column("row").to_numpy(), words.first[:-1], words.first[1:]):
                if b - a >= min_words:
                    keys = shingles(words.hash[a:b], length)
                    at, first, n = _anchors(keys, min_words - length + 1)
                    found.append((keys[at].view(np.int64), np.full(len(at), row), first, n))
            if found:
                key, row, first, n = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(row), pa.array(first, pa.int32()), pa.array(n, pa.int32())], ["key", "row", "first", "n"])

    return docs.selectExpr(_ROW, "text").mapInArrow(run, "key long, row long, first int, n int")


def _windows(found: DataFrame, min_words: int) -> DataFrame:
    """(window, doc_id, row, at): hash and first word of the windows that ``spans`` (first, n) list for each text."""

    def run(batches):
        for part in blocks(batches):
            words, hashes, ats = split_words(part.column("text"), lower=False), [], []
            spans = part.column("spans")
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                first, n = (np.asarray(x) for x in spans[i].values.flatten())
                at = np.sort(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
                hashes.append(_window_hashes(words.hash[a:b], min_words)[at].view(np.int64))
                ats.append(at)
            source = pa.array(np.repeat(np.arange(len(ats)), [len(x) for x in ats]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes)), part.column("doc_id").take(source), part.column("row").take(source), pa.array(np.concatenate(ats), pa.int32())],
                ["window", "doc_id", "row", "at"],
            )

    return found.mapInArrow(run, "window long, doc_id long, row long, at int")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that stand in several rows of ``docs`` (doc_id, text).

    Returns one row for each passage of each document: doc_id, row (a hash of
    the document's id and text), first_word and n_words (its place, counted
    in words that blanks separate), kept (true if no document with a smaller
    doc_id has it, false where the passage is a repetition). Words must be
    equal in case and punctuation. Touching or overlapping passages with the
    same ``kept`` are one. A kept passage can overlap a repeated one: others
    share more of the text around it than the document that keeps that one.

    Null, empty and shorter texts have no passages. Repetition inside one
    document does not count, and rows equal in doc_id and text are one
    document. Other columns play no part.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    positions = work.save(_positions(docs, min_words), "anchors")
    shared = positions.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    shared = work.save(shared.select("key"), "shared")  # a plain table, so that Spark can split the join at a very common key
    found = positions.join(shared, "key", "left_semi").groupBy("row").agg(F.collect_set(F.struct("first", "n")).alias("spans"))
    texts = docs.selectExpr("doc_id", "text", _ROW)
    windows = work.save(_windows(work.save(found, "positions").join(texts, "row").select("doc_id", "row", "spans", "text"), min_words), "windows")

    keepers = windows.groupBy("window").agg(F.min(F.struct("doc_id", "row")).alias("keeper"), F.max("row").alias("high"), F.min("row").alias("low")).where("low < high")
    keepers = work.save(keepers.select("window", F.col("keeper.row").alias("keeper")), "keepers")
    matched = work.save(windows.join(keepers, "window").select("doc_id", "row", "at", (F.col("row") == F.col("keeper")).alias("kept")), "matched")
    work.drop("anchors", "shared", "positions", "windows", "keepers")
    before = Window.partitionBy("row", "kept").orderBy("at")
    apart = matched.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(before) > min_words, F.lit(False)).cast("int"))
    return (
        apart.withColumn("passage", F.sum("new").over(before)).groupBy("doc_id", "row", "kept", "passage")
        .agg(F.min("at").alias("first_word"), (F.max("at") - F.min("at") + min_words).alias("n_words"))
        .select("doc_id", "row", "first_word", "n_words", "kept")
    )


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with each repeated passage left in one document only.

    Where a document loses a passage, a line break takes its place. Documents
    of which no word is left are dropped; all others keep their columns, and
    n_chars, if there is one, follows the new text. Documents without
    repetitions, null and empty ones included, stay as they are.
    """
    work = Workspace(docs.sparkSession, "without-repeats")
    cuts = repeated_passages(docs, min_words).where("not kept").groupBy(F.col("row").alias("cut_row")).agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("cuts"))
    cuts = work.save(cuts, "cuts")

    @F.pandas_udf("string")
    def cut(texts, cuts):
        out = []
        for text, spans in zip(texts, cuts):
            if text is not None and spans is not None:
                words, data, at, parts = split_words(pa.array([text]), lower=False), text.encode(), 0, []
                for span in spans:
                    parts.append(data[at : words.start[span["first_word"]]].strip())
                    at = words.end[span["first_word"] + span["n_words"] - 1]
                text = b"\n".join(p for p in [*parts, data[at:].strip()] if p).decode()
            out.append(text)
        return type(texts)(out, dtype=object)

    row = F.xxhash64(docs.doc_id.cast("long"), docs.text)
    joined = docs.join(cuts, row == cuts.cut_row, "left")
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(cut("text", "cuts"))
    out = joined.withColumn("text", text).where("cuts is null or length(text) > 0")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(docs.columns)


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that stand in several of the ``documents``."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
