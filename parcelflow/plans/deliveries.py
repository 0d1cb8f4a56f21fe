"""Delivery queries: countable scans, stops, consolidation, attribution and scan statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.names import name_key
from parcelflow.functions.timefuncs import week_ending
from parcelflow.operators import deliveries as ops
from parcelflow.operators import enrichment, ontime
from parcelflow.operators.orders import due_time_column
from parcelflow.operators.relational import filter_membership
from parcelflow.plans.defaults import as_date, latest_scan_date, period_end_or_default
from parcelflow.rules import DEFAULT_RULES, Rules
from parcelflow.sources.tables import Tables


def countable_pods(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Scans that count: first delivery per order and first attempts per driver-day before it."""
    return ops.countable_pods(Tables(spark, data_dir).pods, since)


def six_month_scan_window(spark: SparkSession, data_dir: str, as_of=None, months: int = 6) -> DataFrame:
    """Scans at or after ``as_of`` minus ``months`` calendar months (default ``as_of``: newest scan date).

    The bound is a plain comparison on ``pod_datetime``, pushed into the Parquet scan.
    """
    t = Tables(spark, data_dir)
    end = latest_scan_date(spark, data_dir) if as_of is None else as_date(as_of)
    start = F.add_months(end, -months).cast("timestamp_ntz")
    return t.pods.where(F.col("pod_datetime") >= start)


def _stop_base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.delivery_stop_rows(ops.countable_pods(t.pods), t.parcel_orders, t.shipper_accounts, t.order_jobs)


def stop_counts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stop flag of every countable delivery scan at each of its delivery addresses."""
    out = ops.stop_counts(_stop_base(spark, data_dir), rules.accounts, rules.services, rules.stops)
    return out.select("id", "order_id", "driver", "customer_id", "address", "delivery_time", "stop_count")


def final_stop_counts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Final stop count of every payable detail scan."""
    detail = ops.detail_rows(_stop_base(spark, data_dir), rules.accounts, rules.services)
    out = ops.final_stop_counts(detail, rules.accounts, rules.stops)
    return out.select(
        "id", "order_id", "driver", "customer_id", "address", "delivery_time", "final_stop_count", "stop_count_old_model"
    )


def consolidated_stops(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Consolidation numbering and discounted stops of every payable detail scan."""
    detail = ops.detail_rows(_stop_base(spark, data_dir), rules.accounts, rules.services)
    out = ops.consolidate_stops(detail, rules.accounts, rules.stops)
    return out.select("id", "order_id", "address", "delivery_date", "consolidation_count", "discounted_stops")


def driver_attribution(spark: SparkSession, data_dir: str, period_end=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Directory employee, department and driver code of every scan of an in-scope employee."""
    t = Tables(spark, data_dir)
    end = period_end_or_default(spark, data_dir, period_end)
    out = ops.attribute_drivers(t.pods, t.employee_directory, end, rules.workforce)
    return out.select("id", "driver_name", "department_no", "driver_code")


def approx_orders_per_driver_week(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct delivered orders per driver and pay week (HyperLogLog++, mergeable partials)."""
    pods = ops.with_local_delivery_time(Tables(spark, data_dir).pods.where(F.col("event") == "Delivered"))
    keyed = pods.select(
        name_key(F.col("assignee_name")).alias("driver"), week_ending(F.col("delivery_date")).alias("week_ending"), "order_number"
    ).where(F.col("driver").isNotNull())
    return keyed.groupBy("driver", "week_ending").agg(
        F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders")
    )


def approx_scan_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of minutes between a driver's consecutive countable scans.

    Gaps are computed per driver-day; the quantiles are mergeable sketches
    per driver, so a driver with a large share of scans is aggregated in
    parallel partial sketches rather than in one task.
    """
    c = ops.countable_pods(Tables(spark, data_dir).pods)
    c = c.withColumn("driver", name_key(F.col("assignee_name"))).where(F.col("driver").isNotNull())
    w = Window.partitionBy("driver", "delivery_date").orderBy("delivery_time", "id")
    gaps = c.withColumn(
        "gap", F.timestamp_diff("MICROSECOND", F.col("delivery_time"), F.lead("delivery_time").over(w)) / F.lit(6e7)
    ).where(F.col("gap").isNotNull())
    return gaps.groupBy("driver").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", 0.5, accuracy).cast("double").alias("p50_minutes"),
        F.percentile_approx("gap", 0.9, accuracy).cast("double").alias("p90_minutes"),
    )


def unattributed_scans(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Countable scans that no payable driver gets, per scanned name and pay week, with the reason.

    The reason depends on name and week alone, so scans are summed before they
    meet the week's directory snapshot.
    """
    t, workforce = Tables(spark, data_dir), rules.workforce
    snapshots = [r.report_id for r in t.employee_directory.select("report_id").distinct().orderBy("report_id").collect()]
    listed = F.array(*map(F.lit, snapshots)).cast("array<date>")
    later = F.filter(listed, lambda s: s > F.date_add("week_ending", workforce.snapshot_lag_days))
    scans = ops.countable_pods(t.pods).groupBy(name_key("assignee_name").alias("name"), week_ending("delivery_date").alias("week_ending")).agg(
        F.count("*").alias("scans"), F.count_distinct("order_number").alias("orders"), F.min("delivery_time").alias("first_scan"), F.max("delivery_time").alias("last_scan")
    )
    scans = scans.withColumn("report_id", F.coalesce(F.try_element_at(later, F.lit(1)), F.try_element_at(listed, F.lit(-1))))
    payable = F.coalesce(F.col("department_no").isin(sorted(workforce.in_scope_departments)), F.lit(False))
    known = t.employee_directory.groupBy("report_id", name_key("scan_name").alias("name")).agg(F.max(payable).alias("payable"))
    reason = F.when(F.col("name").isNull(), "no name").when(F.col("payable").isNull(), "unknown name").when(~F.col("payable"), "other department")
    rows = scans.join(known, ["report_id", "name"], "left").withColumn("reason", reason).where("reason is not null")
    return rows.select("name", "week_ending", "reason", "scans", "orders", "first_scan", "last_scan")


def enriched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countable scans with order, account, jobs, pieces, territory, newest fees and first milestones.

    One row per countable scan and delivery job of its order; the
    ``attempt_number`` is the scan's position among its order's countable
    scans, numbered before the job join so extra jobs never extend it.
    """
    t = Tables(spark, data_dir)
    countable = ontime.attempt_numbers(ops.countable_pods(t.pods))
    return enrichment.enrich_deliveries(
        countable, t.parcel_orders, t.shipper_accounts, t.order_jobs, t.order_pieces,
        t.order_fees, t.order_events, t.zip_codes, t.territories,
    )


def _on_time_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    rows = enriched_deliveries(spark, data_dir)
    rows = ontime.possession_date(rows, rules.accounts, rules.transit)
    rows = ontime.transit_days(rows, rules.accounts, rules.transit)
    rows = rows.withColumn("due_time", due_time_column(rules.services))
    return ontime.on_time(rows, rules.calendar)


def possession_date(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Local date the carrier took each parcel, per countable scan and delivery job."""
    rows = ontime.possession_date(enriched_deliveries(spark, data_dir), rules.accounts, rules.transit)
    return rows.select(
        "id", "order_id", "event", "account_number", "terminal_name", "order_date", "sort_scan_time",
        "hub_arrival_time", "out_for_delivery_time", "possession_date",
    )


def transit_days(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attempt number and allowed business days (``tnt``) per countable scan and delivery job."""
    rows = ontime.transit_days(enriched_deliveries(spark, data_dir), rules.accounts, rules.transit)
    return rows.select("id", "order_id", "event", "delivery_time", "account_number", "terminal_name", "delivery_zip",
                       "attempt_number", "tnt")


def on_time_flag(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether each countable scan met its business-day due date at the order's cut-off time."""
    rows = _on_time_rows(spark, data_dir, rules)
    return rows.select("id", "order_id", "event", "delivery_time", "possession_date", "tnt", "business_due_date",
                       "due_time", "on_time")


def on_time_rate_by_terminal_week(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of on-time countable scans per delivery terminal and pay week (Saturday ending).

    Scans without a possession date have no on-time flag and are not
    counted; the mean is a plain ``groupBy`` average, so each task keeps a
    partial (sum, count) and only those are shuffled.
    """
    rows = _on_time_rows(spark, data_dir, rules)
    otp = rows.where(
        filter_membership(F.col("account_number"), rules.accounts.internal | rules.accounts.partner | rules.accounts.mistaken,
                          negate=True)
    )
    return (
        otp.where(F.col("on_time").isNotNull())
        .groupBy("terminal_name", week_ending(F.col("delivery_date")).alias("week_ending"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("on_time").alias("on_time_deliveries"),
            F.avg("on_time").alias("on_time_rate"),
        )
    )
