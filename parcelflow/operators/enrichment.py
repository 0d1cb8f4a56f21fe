"""Countable scans joined to everything the delivery reports need.

Every join below is keyed on ``order_id`` except the account lookup, so
Spark shuffles the scans once by order and the per-order aggregates
(pieces, fees, milestones) are each reduced map-side before their shuffle.
The account join is on ``customer_id``; a few accounts hold a large share of
orders, which AQE's skew-join splitting (or a broadcast of the small account
table, when its size allows) absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.names import name_key
from parcelflow.functions.timefuncs import local_zone, to_local_time
from parcelflow.operators.orders import latest_fees, order_milestones, resolve_territory
from parcelflow.rules import ZoneRules
from parcelflow.operators.relational import pick_per_key

JOB_COLUMNS = ("name", "address_one", "address_two", "city", "state", "zip", "phone")


def pickup_jobs(jobs: DataFrame) -> DataFrame:
    """One pickup job per order (the smallest by address, then name), columns prefixed ``pickup_``."""
    p = jobs.where(F.col("job_type") == "P").select("order_id", *JOB_COLUMNS)
    one = pick_per_key(p, ["order_id"], ["address_one", "name", "zip"], latest=False)
    return one.select("order_id", *[F.col(c).alias(f"pickup_{c}") for c in JOB_COLUMNS])


def delivery_jobs(jobs: DataFrame) -> DataFrame:
    """Every delivery job, columns prefixed ``delivery_``, with the normalised ``address`` key."""
    d = jobs.where(F.col("job_type") == "D").select("order_id", *JOB_COLUMNS)
    return d.select(
        "order_id",
        *[F.col(c).alias(f"delivery_{c}") for c in JOB_COLUMNS],
        F.concat(name_key(F.col("address_one")), name_key(F.col("zip"))).alias("address"),
    )


def piece_totals(pieces: DataFrame) -> DataFrame:
    """Packages (piece rows) and total known weight per order."""
    return pieces.groupBy("order_id").agg(F.count(F.lit(1)).alias("packages"), F.sum("weight").alias("weight"))


def delivery_milestones(events: DataFrame) -> DataFrame:
    """First sort, hub-arrival, out-for-delivery and attempt times per order (no note required)."""
    m = order_milestones(events, note_required=(), notes_of=("sort_scan",))
    return m.select("order_id", "sort_scan_time", "sort_scan_note", "hub_arrival_time", "out_for_delivery_time", "attempted_time")


def enrich_deliveries(
    countable: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    jobs: DataFrame,
    pieces: DataFrame,
    fees: DataFrame,
    events: DataFrame,
    zip_codes: DataFrame,
    territories: DataFrame,
    zones: ZoneRules = ZoneRules(),
) -> DataFrame:
    """Countable scans of known orders, one row per delivery job of the order.

    Adds the order, its account, pickup and delivery jobs, pieces, terminal
    and zone of the delivery ZIP, the newest charged fees and the first
    sort, hub, out-for-delivery and attempt times. Scans whose order is
    unknown are dropped; orders without a delivery job keep one row with
    NULL job columns. All times are wall-clock times at the delivery address.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "customer_id", "service_name", "order_date", "due_date", "pod_name",
        "reference_one", "reference_two", "notes",
    )
    a = accounts.select(F.col("id").alias("customer_id"), "account_number", "customer_name")
    # resolve_territory keeps one row per job: every lookup side is unique on its key
    d = resolve_territory(delivery_jobs(jobs).withColumn("zip", F.col("delivery_zip")), zip_codes, territories).drop(
        "zip", "zip5", "terminal_id", "zone_id"
    )
    fees_now = latest_fees(fees).drop("reattempt_fee")
    rows = (
        countable.join(o, "order_id", "inner")
        .join(pickup_jobs(jobs), "order_id", "left")
        .join(d, "order_id", "left")
        .join(piece_totals(pieces), "order_id", "left")
        .join(fees_now, "order_id", "left")
        .join(delivery_milestones(events), "order_id", "left")
        .join(a, "customer_id", "left")
    )
    return with_local_times(rows, zones).withColumn("driver", name_key(F.col("assignee_name"))).withColumn(
        "packages", F.coalesce(F.col("packages"), F.lit(0))
    )


def with_local_times(rows: DataFrame, zones: ZoneRules = ZoneRules()) -> DataFrame:
    """Move order, milestone and delivery times from UTC to the delivery address's ``time_zone``."""
    rows = rows.withColumn("time_zone", local_zone("delivery_zip", F.upper("delivery_state"), zones.mountain_zips))
    times = ("order_date", "sort_scan_time", "hub_arrival_time", "out_for_delivery_time", "attempted_time")
    local = {c: to_local_time(c, F.col("time_zone")) for c in times}
    delivered = to_local_time("pod_datetime", F.col("time_zone"))
    return rows.withColumns({**local, "delivery_time": delivered, "delivery_date": F.to_date(delivered)})
