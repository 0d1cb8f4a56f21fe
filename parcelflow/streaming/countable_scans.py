"""Per driver-day counts of countable deliveries and attempts, kept current while scans stream in.

Whether a scan counts depends on the other scans of its order number (the
first delivery decides which attempts count), and a later delivery can make
earlier attempts uncountable. The job therefore keeps, in Spark's state
store, the minimum id and earliest time of every (order number, assignee,
Pacific date, event) group, and after each batch recomputes the countable
scans of the order-number buckets that changed, replacing those buckets of
a countable-scan store. Counts per driver-day are an aggregate over that
store, so retractions are exact and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from parcelflow.functions.names import name_key
from parcelflow.operators.deliveries import with_local_delivery_time
from parcelflow.sources import store

GROUP_KEYS = ["order_number", "assignee_name", "delivery_date", "event"]

GROUP_SCHEMA = StructType(
    [
        StructField("order_number", StringType()),
        StructField("assignee_name", StringType()),
        StructField("delivery_date", DateType()),
        StructField("event", StringType()),
        StructField("min_id", LongType()),
        StructField("first_time", TimestampNTZType()),
    ]
)

COUNTABLE_SCHEMA = StructType(
    [
        StructField("order_number", StringType()),
        StructField("id", LongType()),
        StructField("driver", StringType()),
        StructField("delivery_date", DateType()),
        StructField("event", StringType()),
    ]
)


def scan_groups(pods: DataFrame) -> DataFrame:
    """Minimum id and earliest Pacific time per (order number, assignee, date, event) of delivery scans."""
    scans = with_local_delivery_time(pods.where(F.col("event").isin("Delivered", "Attempt")))
    return scans.groupBy(*GROUP_KEYS).agg(F.min("id").alias("min_id"), F.min("delivery_time").alias("first_time"))


def countable_from_groups(groups: DataFrame) -> DataFrame:
    """Countable scans derived from scan groups (same rules as the batch countable-scan operator)."""
    by_order = Window.partitionBy("order_number")
    delivered = F.col("event") == "Delivered"
    g = groups.withColumn("_first_delivery", F.min(F.when(delivered, F.col("first_time"))).over(by_order)).withColumn(
        "_min_delivered", F.min(F.when(delivered, F.col("min_id"))).over(by_order)
    )
    keep = (delivered & (F.col("min_id") == F.col("_min_delivered"))) | (
        (F.col("event") == "Attempt")
        & F.col("assignee_name").isNotNull()
        & (F.col("_first_delivery").isNull() | (F.col("first_time") < F.col("_first_delivery")))
    )
    return g.where(keep).select(
        "order_number",
        F.col("min_id").alias("id"),
        name_key(F.col("assignee_name")).alias("driver"),
        "delivery_date",
        "event",
        store.BUCKET_COL,
    )


def start_countable_scans_stream(
    spark: SparkSession, pods: DataFrame, groups_path: str, countable_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the job on a streaming frame of scans."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        touched = store.upsert_by_key(
            spark, batch, groups_path, GROUP_KEYS, GROUP_SCHEMA, bucket_keys=["order_number"]
        )
        store.replace_buckets(spark, countable_from_groups(touched), countable_path, touched.select(store.BUCKET_COL), COUNTABLE_SCHEMA)

    writer = scan_groups(pods).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_driver_day_counts(spark: SparkSession, countable_path: str) -> DataFrame:
    """Current countable deliveries and attempts per (driver, delivery date)."""
    rows = store.read_keyed_store(spark, countable_path, COUNTABLE_SCHEMA)
    return rows.groupBy("driver", "delivery_date").agg(
        F.count(F.when(F.col("event") == "Delivered", 1)).alias("delivered"),
        F.count(F.when(F.col("event") == "Attempt", 1)).alias("attempts"),
    )
