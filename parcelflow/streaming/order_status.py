"""Order status kept current while order events stream in.

The per-order milestone state is a streaming aggregation (first event of
each type per order) held in Spark's state store. It has no watermark on
purpose: events may be logged days or weeks late and must still change the
status, so no event is dropped for lateness. Each micro-batch emits the
orders whose milestones changed (update mode); ``foreachBatch`` turns them
into statuses and upserts them by order into a bucketed status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelflow.operators.orders import order_milestones, order_status_column
from parcelflow.sources import store

STATUS_SCHEMA = StructType([StructField("order_id", LongType()), StructField("status", StringType())])


def start_order_status_stream(
    spark: SparkSession, events: DataFrame, orders: DataFrame, status_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the job: ``events`` is a streaming frame of order events, ``orders`` the static orders."""
    services = orders.select(F.col("id").alias("order_id"), "service_name")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        statuses = batch.join(services, "order_id", "left").select("order_id", order_status_column().alias("status"))
        store.upsert_by_key(spark, statuses, status_path, ["order_id"], STATUS_SCHEMA)

    writer = (
        order_milestones(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_order_status(spark: SparkSession, status_path: str, orders: DataFrame) -> DataFrame:
    """Status of every order: the streamed status, or Created / Returned to Sender for orders without events."""
    stored = store.read_keyed_store(spark, status_path, STATUS_SCHEMA)
    base = orders.select(F.col("id").alias("order_id"), "service_name").join(stored, "order_id", "left")
    no_events = F.when(F.coalesce(F.col("service_name") == "RTS", F.lit(False)), F.lit("Returned to Sender")).otherwise(
        F.lit("Created")
    )
    return base.select("order_id", F.coalesce(F.col("status"), no_events).alias("status"))
