"""Structured Streaming jobs.

Each job reads a stream of newly landed Parquet files, keeps its state in
Spark's checkpointed state store or in an upsert store written from
``foreachBatch``, and can be stopped and restarted from its checkpoint
without losing or double-counting rows: every batch write is an idempotent
replace by key, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
