"""Order queries: milestones, fees, territory, billing class, status and local times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.timefuncs import PACIFIC, hours_between, to_local_time
from parcelflow.operators import orders as ops
from parcelflow.rules import DEFAULT_RULES, Rules
from parcelflow.sources.tables import Tables


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First event time and note of every milestone type, per order with events."""
    return ops.order_milestones(Tables(spark, data_dir).order_events)


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order."""
    t = Tables(spark, data_dir)
    return ops.order_status(t.parcel_orders, ops.order_milestones(t.order_events))


def order_status_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per shipper account and current status (partial counts before the shuffle)."""
    t = Tables(spark, data_dir)
    status = ops.order_status(t.parcel_orders, ops.order_milestones(t.order_events))
    orders = t.parcel_orders.select(F.col("id").alias("order_id"), "customer_id")
    return orders.join(status, "order_id").groupBy("customer_id", "status").agg(F.count(F.lit(1)).alias("orders"))


def latest_order_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest parsed amount of each charged fee per order."""
    return ops.latest_fees(Tables(spark, data_dir).order_fees)


def fee_amount_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fee row with its numeric amount and a usable flag."""
    return ops.fee_amounts(Tables(spark, data_dir).order_fees)


def order_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal and zone of every delivery job."""
    t = Tables(spark, data_dir)
    jobs = t.order_jobs.where(F.col("job_type") == "D").select("order_id", "zip")
    return ops.resolve_territory(jobs, t.zip_codes, t.territories).select(
        "order_id", "zip", "zip5", "terminal_name", "zone_name"
    )


def package_classification(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Financial and operational billing class of every order."""
    t = Tables(spark, data_dir)
    return ops.classify_packages(t.parcel_orders, t.shipper_accounts, t.order_fees, rules.accounts)


def sort_hub_code(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sort-hub code of every sort-scan event."""
    return ops.sort_hub_code(Tables(spark, data_dir).order_events, rules.sort_hubs)


def due_time(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Delivery cut-off time of day of every order."""
    t = Tables(spark, data_dir)
    return ops.due_time(t.parcel_orders, t.shipper_accounts, rules.services)


def order_local_times(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order time as wall clock of every delivery job's area."""
    t = Tables(spark, data_dir)
    return ops.order_local_times(t.parcel_orders, t.order_jobs, rules.zones)


def order_milestone_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and Pacific delivery day: delivered orders and hours from sort scan to delivery.

    An order with several delivery jobs counts once per distinct terminal.
    """
    t = Tables(spark, data_dir)
    m = ops.order_milestones(t.order_events).where(
        F.col("sort_scan_time").isNotNull() & F.col("delivered_time").isNotNull()
    ).select("order_id", "sort_scan_time", "delivered_time")
    jobs = t.order_jobs.where(F.col("job_type") == "D").select("order_id", "zip")
    terminals = ops.resolve_territory(jobs, t.zip_codes, t.territories).select("order_id", "terminal_name").distinct()
    per_order = m.join(terminals, "order_id").select(
        "terminal_name",
        "order_id",
        F.to_date(to_local_time(F.col("delivered_time"), PACIFIC)).alias("day"),
        hours_between(F.col("sort_scan_time"), F.col("delivered_time")).alias("hours"),
    )
    return per_order.groupBy("terminal_name", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )


def overdue_orders(spark: SparkSession, data_dir: str, as_of: str = "2026-01-16 18:00:00", latest: int | None = None) -> DataFrame:
    """Orders past their due day and still open at ``as_of`` (UTC), once for each terminal, with status and days late.

    Only orders and events up to then count, by when they happened, not by when
    they were logged. Days end in Pacific time; the due day is the stored date.
    ``latest`` returns that many rows only, those due last first.
    """
    t, now = Tables(spark, data_dir), F.lit(as_of).cast("timestamp_ntz")
    today = F.to_date(to_local_time(now, PACIFIC))
    late = t.parcel_orders.where((F.col("order_date") <= now) & (F.to_date("due_date") < today))
    ids = late.select(F.col("id").alias("order_id"))
    events = t.order_events.where(F.col("event_timestamp") <= now).join(ids, "order_id", "left_semi")
    status = ops.order_status(late, ops.order_milestones(events)).where(~F.col("status").isin("Delivered", "Returned to Sender", "Deleted"))
    jobs = t.order_jobs.where("job_type = 'D'").select("order_id", "zip").join(ids, "order_id", "left_semi")
    terminals = ops.resolve_territory(jobs, t.zip_codes, t.territories).select("order_id", "terminal_name").distinct()
    accounts = t.shipper_accounts.select(F.col("id").alias("customer_id"), "account_number")
    rows = late.withColumnRenamed("id", "order_id").join(status, "order_id").join(terminals, "order_id", "left").join(accounts, "customer_id", "left")
    rows = rows.select(
        "order_id", F.coalesce("terminal_name", F.lit("Missing Terminal")).alias("terminal_name"), "order_number", "account_number",
        F.to_date("due_date").alias("due_day"), F.date_diff(today, F.to_date("due_date")).alias("days_late"), "status",
    )
    return rows if latest is None else rows.orderBy(F.desc("due_day"), "order_id", "terminal_name").limit(latest)


def terminal_backlog_by_day(spark: SparkSession, data_dir: str, first_day: str = "2026-01-05", last_day: str = "2026-07-05") -> DataFrame:
    """Open and overdue orders per terminal and status at the end of each Pacific day.

    An order's status changes only on days of its first events, so it gives a few
    spans of days, and a span gives a row where it starts and one where it ends.
    Summed per terminal, status and day these are small, however long orders stay open.
    """
    t = Tables(spark, data_dir)
    first, end = F.lit(first_day).cast("date"), F.date_add(F.lit(last_day).cast("date"), 1)

    def day(time: str) -> Column:
        return F.to_date(to_local_time(time, PACIFIC))

    milestones = ops.order_milestones(t.order_events)
    times = [c for c in milestones.columns if c.endswith("_time")]
    orders = t.parcel_orders.select(F.col("id").alias("order_id"), "service_name", "order_date", F.to_date("due_date").alias("due_day"))
    orders = orders.join(milestones.select("order_id", *times), "order_id", "left").where(day("order_date") < end)
    changes = F.array_sort(F.array_distinct(F.array_compact(F.array(day("order_date"), *(F.greatest(day(c), day("order_date")) for c in times)))))
    spans = orders.withColumn("changes", changes).select("*", F.posexplode("changes").alias("at", "day"))
    known = spans.withColumns({c: F.when(day(c) <= F.col("day"), F.col(c)) for c in times})
    next_change = F.try_element_at("changes", F.col("at") + 2)
    known = known.select(
        "order_id", ops.order_status_column().alias("status"), F.greatest("day", first).alias("start"), F.least(next_change, end).alias("end"), "due_day"
    ).where("start < end").where(~F.col("status").isin("Delivered", "Returned to Sender", "Deleted"))

    jobs = t.order_jobs.where("job_type = 'D'").select("order_id", "zip")
    terminals = ops.resolve_territory(jobs, t.zip_codes, t.territories).select("order_id", "terminal_name").distinct()
    placed = known.join(terminals, "order_id", "left").withColumn("terminal_name", F.coalesce("terminal_name", F.lit("Missing Terminal")))

    def step(day: Column, opened: int, overdue: int) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))

    start, end_of_span = F.col("start"), F.col("end")
    overdue_from = F.when(F.col("due_day").isNotNull(), F.least(F.greatest("start", "due_day"), end_of_span)).otherwise(end_of_span)
    steps = F.array(step(start, 1, 0), step(overdue_from, 0, 1), step(end_of_span, -1, -1))
    key = ["terminal_name", "status"]
    changed = placed.select(*key, F.inline(steps)).groupBy(*key, "day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    in_order = Window.partitionBy(*key).orderBy("day")
    running = changed.select(
        *key, "day", F.date_sub(F.coalesce(F.lead("day").over(in_order), end), 1).alias("until"),
        F.sum("opened").over(in_order).alias("open_orders"), F.sum("overdue").over(in_order).alias("overdue_orders"),
    )
    return running.where("open_orders > 0 and day <= until").select(F.explode(F.sequence("day", "until")).alias("day"), *key, "open_orders", "overdue_orders")


def delivery_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a delivered event but no delivery scan, or the other way round."""
    t = Tables(spark, data_dir)
    orders = t.parcel_orders.select(F.col("id").alias("order_id"), "order_number", "service_name")
    delivered = t.pods.where("event = 'Delivered'")
    seen = [F.min("pod_datetime").alias("scan_time"), F.count("*").alias("scans")]
    by_id = delivered.where("order_id is not null").groupBy("order_id").agg(*seen)
    by_number = delivered.where("order_id is null").groupBy("order_number").agg(*seen)
    scans = by_id.unionByName(by_number.join(orders, "order_number").select(*by_id.columns))
    scans = scans.groupBy("order_id").agg(F.min("scan_time").alias("scan_time"), F.sum("scans").alias("scans"))
    milestones = ops.order_milestones(t.order_events)
    rows = orders.join(milestones, "order_id", "left").join(scans, "order_id", "left").where("(delivered_time is null) <> (scans is null)")
    conflict = F.when(F.col("delivered_time").isNull(), "scan without event").otherwise("event without scan")
    status = ops.order_status_column()
    return rows.select("order_id", "order_number", conflict.alias("conflict"), status.alias("status"), "delivered_time", "scan_time", F.coalesce("scans", F.lit(0).cast("long")).alias("scans"))


def account_revenue_by_month(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders, billable orders and their newest charged fees per shipper account and Pacific month."""
    t = Tables(spark, data_dir)
    billable = ops.classify_packages(t.parcel_orders, t.shipper_accounts, t.order_fees, rules.accounts).where("package_financial = 1")
    fees = ["amount_charged", "service_fee", "fuel_fee"]
    charged = billable.select("order_id", F.lit(1).alias("billable")).join(ops.latest_fees(t.order_fees).select("order_id", *fees), "order_id", "left")
    month = F.trunc(to_local_time(F.col("order_date"), PACIFIC).cast("date"), "month")
    orders = t.parcel_orders.select(F.col("id").alias("order_id"), "customer_id", month.alias("month"))
    sums = orders.join(charged, "order_id", "left").groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), F.count("billable").alias("billable_orders"),
        *(F.coalesce(F.sum(F.col(c).cast("decimal(30,6)")).cast("double"), F.lit(0.0)).alias(c) for c in fees),
    )
    accounts = t.shipper_accounts.select(F.col("id").alias("customer_id"), "account_number", "customer_name")
    return sums.join(accounts, "customer_id", "left").select("customer_id", "month", "account_number", "customer_name", "orders", "billable_orders", *fees)


def order_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fifty-column order report over every order, job pair and piece."""
    t = Tables(spark, data_dir)
    return ops.order_report(
        t.parcel_orders, t.shipper_accounts, t.order_jobs, t.order_pieces, t.order_fees, t.order_events, t.zip_codes,
        t.territories, rules.accounts, rules.zones,
    )
