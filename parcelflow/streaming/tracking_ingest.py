"""Continuous ingestion of saved tracking pages.

Each micro-batch of newly saved pages runs the batch ingest step: its
records are merged into their date slices as a distinct union, outbox rows
are appended only when absent, and the has-new-items setting is raised when
the store grew. All three writes are idempotent, so duplicate pages in later
batches and replayed batches after a restart add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelflow.plans.ingest import IngestStores, ingest_tracking_pages


def start_tracking_ingest_stream(
    spark: SparkSession, pages: DataFrame, orders: DataFrame, stores: IngestStores, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the job on a streaming frame of tracking pages; ``orders`` is static."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_tracking_pages(spark, batch, orders, stores)

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
