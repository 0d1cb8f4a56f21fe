"""Delivery payroll operators: signature deductions, stop rates, scan ladders, daily summaries, extracts.

Inputs are countable scans already enriched with their order, account and
on-time columns and attributed to a directory driver (``driver_name``,
``driver_code``). Attribution drops shared scanner and sort-belt
assignees, so every window below is partitioned by one person's day and
its size is bounded by what one driver can scan in a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.numbers import round_even
from parcelflow.functions.timefuncs import floor_minute, hours_between, week_ending
from parcelflow.operators.relational import filter_membership, first_distinct_values, pad_array
from parcelflow.rules import AccountRules, ServiceRules

LADDER_SIZE = 10
# Scans before this hour of the day never enter a ladder.
LADDER_FIRST_HOUR = 5
# A signature deduction is taken only when the previous scan came less than this many hours earlier.
SIGNATURE_MAX_GAP_HOURS = 1.5

PAYROLL_COLUMNS = (
    "account_number", "customer_name", "order_number", "reference_one", "reference_two", "terminal_name",
    "assignee_name", "pickup_name", "pickup_address_one", "pickup_address_two", "delivery_name",
    "delivery_address_one", "delivery_address_two", "delivery_city", "delivery_state", "delivery_zip", "weight",
    "service_name", "notes", "pod_name", "event", "service_fee", "amount_charged", "fuel_fee",
    "order_date", "delivery_time", "on_time", "package_operational", "package_financial",
)

OTP_COLUMNS = (
    "account_number", "customer_name", "order_number", "terminal_name", "delivery_zip", "event", "assignee_name",
    "service_name", "notes", "amount_charged", "order_date", "delivery_time", "sort_scan_time", "sort_scan_note",
    "hub_arrival_time", "out_for_delivery_time", "sort_hub", "package_operational", "package_financial",
    "possession_date", "attempt_number", "business_due_date", "due_time", "on_time",
)

PICKUP_COLUMNS = (
    "account_number", "delivery_name", "delivery_time", "delivery_address_one", "delivery_state", "delivery_zip",
    "customer_name", "reference_one", "reference_two", "driver_name", "driver_code", "pod_name", "service_name",
    "service_fee", "order_number", "pickup_name", "pickup_address_one", "amount_charged", "delivery_date",
)

# What the daily summary, the pickup accounts and the piece-pay detail need of a scan credited to its driver.
CREDITED_COLUMNS = ("id", "order_id", "customer_id", "driver", "address", "event", "on_time", *PICKUP_COLUMNS)

DETAIL_COLUMNS = (
    "account_number", "delivery_name", "delivery_time", "delivery_address_one", "customer_name", "driver_name",
    "pod_name", "service_name", "service_fee", "order_number", "amount_charged", "delivery_date", "week_ending",
    "address", "final_stop_count", "stop_count_old_model", "consolidation_customer", "consolidation_count",
    "premium_stops", "full_stop_rate", "discounted_stops", "package_count", "driver_code",
)


def _service_key() -> Column:
    return F.upper(F.trim(F.col("service_name")))


def payroll_extract(rows: DataFrame, accounts: AccountRules = AccountRules()) -> DataFrame:
    """Countable scans of billable accounts: internal, partner, linehaul and monthly accounts removed."""
    excluded = accounts.internal | accounts.partner | accounts.linehaul | accounts.monthly
    return rows.where(filter_membership(F.col("account_number"), excluded, negate=True))


def otp_extract(rows: DataFrame, accounts: AccountRules = AccountRules()) -> DataFrame:
    """Countable scans for on-time reporting: internal, partner and mistaken accounts removed."""
    excluded = accounts.internal | accounts.partner | accounts.mistaken
    return rows.where(filter_membership(F.col("account_number"), excluded, negate=True))


def pickup_extract(rows: DataFrame, accounts: AccountRules = AccountRules()) -> DataFrame:
    """Attributed payroll scans of pickup-desk accounts only."""
    return rows.where(filter_membership(F.col("account_number"), accounts.pickup))


def without_unused_values(rows: DataFrame) -> DataFrame:
    """``rows`` with NULL in all but ``CREDITED_COLUMNS``, so that the steps by driver and address move little else.

    Rows of one scan, one for each delivery job, are put in order by all their
    values. So orders with several rows (``several_rows``, which is dropped) keep them.
    """
    kept = (*CREDITED_COLUMNS, "several_rows")
    return rows.select(*[F.col(c) if c in kept else F.when(F.col("several_rows"), F.col(c)).alias(c) for c in rows.columns]).drop("several_rows")


def signature_deductions(rows: DataFrame, accounts: AccountRules = AccountRules()) -> DataFrame:
    """Hours deducted for delivered signature-account parcels.

    A driver's scans of one day are ordered by time, account, address and
    order number; a delivered parcel of a signature account deducts the
    hours since the previous scan of that day when they are fewer than
    ``SIGNATURE_MAX_GAP_HOURS`` (rounded to 2 places, halves to even), else 0. The first
    scan of a day deducts nothing. ``signature_time_deduction_taken`` is 1
    when a deduction is positive.
    """
    day = Window.partitionBy("driver_name", "delivery_date").orderBy(
        F.col("delivery_time"), F.col("account_number").asc_nulls_first(), F.col("address").asc_nulls_first(),
        F.col("order_number"), F.col("id"),
    )
    gap = hours_between(F.lag("delivery_time").over(day), F.col("delivery_time"))
    signed = (F.col("event") == "Delivered") & filter_membership(F.col("account_number"), accounts.signature)
    deduction = F.when(signed & (F.abs(gap) < SIGNATURE_MAX_GAP_HOURS), round_even(gap, 2)).otherwise(F.lit(0.0))
    out = rows.withColumn("signature_time_deduction", deduction)
    return out.withColumn("signature_time_deduction_taken", (F.col("signature_time_deduction") > 0).cast("int"))


def rate_stops(rows: DataFrame, accounts: AccountRules = AccountRules(), services: ServiceRules = ServiceRules()) -> DataFrame:
    """Premium and full-rate stop flags of detail scans for piece-rate pay.

    Needs ``final_stop_count`` and ``consolidation_count``. ``premium_stops``
    is 1 for a priority service (its name contains the STAT marker, any
    case) of a customer whose name starts with the priority prefix
    (case-sensitive) charged at least 1, or for a delivered parcel of a
    premium account. ``full_stop_rate`` is 1 for consolidation accounts;
    0 when premium, when a priority service of a customer whose name
    contains the prefix (any case) is charged under 1, or when the next scan
    at the same place joins this stop; else 1; less 1 from the third
    consolidated parcel of an address and day on.
    """
    stat = F.coalesce(F.upper(F.col("service_name")).contains(services.stat_marker.upper()), F.lit(False))
    prefix = accounts.priority_name_prefix
    starts = F.coalesce(F.col("customer_name").startswith(prefix), F.lit(False))
    contains_any_case = F.coalesce(F.upper(F.col("customer_name")).contains(prefix.upper()), F.lit(False))
    amount = F.col("amount_charged")
    premium_acct = filter_membership(F.col("account_number"), accounts.premium) & (F.col("event") == "Delivered")
    premium = (stat & starts & F.coalesce(amount >= 1, F.lit(False))) | F.coalesce(premium_acct, F.lit(False))
    is_cons = filter_membership(F.col("account_number"), accounts.consolidation)
    full = (
        F.when(is_cons, F.lit(1))
        .when(premium | (stat & contains_any_case & F.coalesce(amount < 1, F.lit(False))) | (F.col("final_stop_count") == 0), F.lit(0))
        .otherwise(F.lit(1))
    ) - (F.col("consolidation_count") > 2).cast("int")
    return (
        rows.withColumn("premium_stops", premium.cast("int"))
        .withColumn("full_stop_rate", full.cast("int"))
        .withColumn("consolidation_customer", is_cons)
    )


def summary_rows(rows: DataFrame, accounts: AccountRules = AccountRules(), services: ServiceRules = ServiceRules()) -> DataFrame:
    """Scans that enter the daily summary.

    Pickup-desk accounts, non-delivery and return services are dropped, and
    only scans charged more than 1 are kept.
    """
    svc_out = filter_membership(_service_key(), services.non_delivery | services.returns)
    return rows.where(
        filter_membership(F.col("account_number"), accounts.pickup, negate=True)
        & ~svc_out
        & F.coalesce(F.col("amount_charged") > 1, F.lit(False))
    )


def pod_ladders(rows: DataFrame, keys=("driver_name", "delivery_date"), size: int = LADDER_SIZE) -> DataFrame:
    """First and last ``size`` distinct scan minutes per driver-day, from ``LADDER_FIRST_HOUR`` on.

    Scans with a signature deduction are skipped, except that the day's
    first scan minute always opens the first ladder and its last minute
    always opens the last ladder. Short ladders end in NULLs. Output columns
    are ``first_pod_1`` .. ``first_pod_<size>`` and ``last_pod_1`` .. ``last_pod_<size>``.
    """
    keys = list(keys)
    minute = floor_minute(F.col("delivery_time"))
    day = Window.partitionBy(*keys)
    base = (
        rows.where(F.hour("delivery_time") >= LADDER_FIRST_HOUR)
        .select(*keys, minute.alias("pod_minute"), F.coalesce(F.col("signature_time_deduction"), F.lit(0.0)).alias("_ded"))
        .withColumn("_lo", F.min("pod_minute").over(day))
        .withColumn("_hi", F.max("pod_minute").over(day))
    )
    kept = F.col("_ded") == 0
    first = first_distinct_values(
        base.where(kept | (F.col("pod_minute") == F.col("_lo"))), keys, "pod_minute", size, out_col="_first"
    )
    last = first_distinct_values(
        base.where(kept | (F.col("pod_minute") == F.col("_hi"))), keys, "pod_minute", size, largest=True, out_col="_last"
    )
    both = first.join(last, keys, "full_outer")
    f_arr, l_arr = pad_array(F.col("_first"), size, False), pad_array(F.col("_last"), size, False)
    return both.select(
        *keys,
        *[f_arr[i].alias(f"first_pod_{i + 1}") for i in range(size)],
        *[l_arr[i].alias(f"last_pod_{i + 1}") for i in range(size)],
    )


def daily_delivery_summary(rows: DataFrame) -> DataFrame:
    """Per driver, driver code and date: packages, stops, amounts, deductions, on-time share and ladders.

    ``rows`` are :func:`summary_rows` with ``stop_count`` and the signature
    deduction columns. ``on_time`` is the mean of the non-NULL flags. Sums
    are partial aggregates before the shuffle; the ladders join on the
    driver-day.
    """
    totals = rows.groupBy("driver_name", "driver_code", "delivery_date").agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum("stop_count").alias("stops"),
        F.sum("service_fee").alias("service_amount"),
        F.sum("amount_charged").alias("amount_charged"),
        F.sum("signature_time_deduction").alias("signature_time_deduction"),
        F.sum("signature_time_deduction_taken").alias("signature_time_deductions_taken"),
        F.avg("on_time").alias("on_time"),
    )
    return totals.join(pod_ladders(rows), ["driver_name", "delivery_date"], "left")


def detail_extract_columns(rows: DataFrame) -> DataFrame:
    """The piece-pay detail columns with the pay week and one package per row."""
    out = rows.withColumn("week_ending", week_ending(F.col("delivery_date"))).withColumn("package_count", F.lit(1))
    return out.select(*DETAIL_COLUMNS)
