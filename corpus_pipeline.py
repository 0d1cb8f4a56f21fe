"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents.

Run with ``run(spark, data_dir)``, or with
``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage's rows are
written to the shared checkpoint folder and read by the next one.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.byte_pairs import default_tokenizer, token_documents
from parcelflow.llm.contamination import question_and_answer, without_contamination
from parcelflow.llm.repeated_passages import without_repeats
from parcelflow.llm.similar_sets import one_of_each_group
from parcelflow.llm.toxicity import fit_severity, grades_of_labels, without_toxic
from parcelflow.llm.workspace import Workspace
from parcelflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not call toxic."""
    return without_toxic(docs, fit_severity(docs, grades_of_labels(read_table(spark, data_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, percent=80, k=5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each passage of fifty words or more left in one of them only."""
    return without_repeats(docs, min_words=50)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return without_contamination(docs, question_and_answer(read_table(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return token_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    work, docs = Workspace(spark, "corpus-pipeline"), read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{number}")
        work.drop(f"stage-{number - 1}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
