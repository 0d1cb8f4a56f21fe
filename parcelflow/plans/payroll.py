"""Delivery-data refresh: payroll, on-time, daily summary, pickup-account and piece-pay detail tables.

The refresh reads the scans of the rolling horizon once, enriches them and
derives every output from that one plan. ``delivery_data_refresh`` writes
the five tables, each replaced as a whole, into an output folder; the other functions return one output each for ad-hoc use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelflow.operators import deliveries as dops
from parcelflow.operators import enrichment, ontime
from parcelflow.operators import payroll as ops
from parcelflow.operators.orders import due_time_column, sort_hub_column, with_package_classes
from parcelflow.plans.defaults import as_date, latest_scan_date, period_end_or_default
from parcelflow.rules import DEFAULT_RULES, Rules
from parcelflow.session import scratch_path
from parcelflow.sources import store
from parcelflow.sources.tables import Tables
from parcelflow.sources.versioned import VersionedTable, replace_table

REFRESH_MONTHS = 6
SUMMARY = {
    "driver_name": "string", "driver_code": "string", "delivery_date": "date", "packages": "long", "stops": "long",
    "service_amount": "double", "amount_charged": "double", "signature_time_deduction": "double",
    "signature_time_deductions_taken": "long", "on_time": "double",
    **{f"first_pod_{i}": "timestamp_ntz" for i in range(1, ops.LADDER_SIZE + 1)},
    **{f"last_pod_{i}": "timestamp_ntz" for i in range(ops.LADDER_SIZE, 0, -1)},
}


def delivery_rows(spark: SparkSession, data_dir: str, as_of=None, months: int = REFRESH_MONTHS,
                  rules: Rules = DEFAULT_RULES, since=None) -> DataFrame:
    """Countable scans of the horizon, enriched, with on-time, package class and sort hub columns.

    The horizon starts ``months`` calendar months before ``as_of`` (default:
    the newest scan date), or before ``since`` when given; the bound reaches the
    Parquet scan as a pushed filter. Scans are chosen and attempts numbered over
    the whole horizon; only then does ``since`` leave out earlier days.
    """
    t = Tables(spark, data_dir)
    end = as_date(since if since is not None else as_of) if since is not None or as_of is not None else latest_scan_date(spark, data_dir)
    pods = t.pods.where(F.col("pod_datetime") >= F.add_months(end, -months).cast("timestamp_ntz"))
    countable = ontime.attempt_numbers(dops.countable_pods(pods))
    if since is not None:
        countable = countable.where(F.col("delivery_date") >= as_date(since))
    rows = enrichment.enrich_deliveries(
        countable, t.parcel_orders, t.shipper_accounts, t.order_jobs, t.order_pieces,
        t.order_fees, t.order_events, t.zip_codes, t.territories, rules.zones,
    )
    rows = ontime.possession_date(rows, rules.accounts, rules.transit)
    rows = ontime.transit_days(rows, rules.accounts, rules.transit)
    rows = ontime.on_time(rows.withColumn("due_time", due_time_column(rules.services)), rules.calendar)
    rows = with_package_classes(rows, rules.accounts).withColumn("sort_hub", sort_hub_column(F.col("sort_scan_note"), rules.sort_hubs))
    several_rows = F.count("*").over(Window.partitionBy("order_id")) > 1
    return rows.select("order_id", *[c for c in rows.columns if c != "order_id"], several_rows.alias("several_rows"))


def attributed_payroll_rows(spark: SparkSession, data_dir: str, period_end=None, as_of=None,
                            rules: Rules = DEFAULT_RULES, since=None) -> DataFrame:
    """Payroll scans attributed to directory drivers, with signature deductions and stop counts."""
    t = Tables(spark, data_dir)
    end = period_end_or_default(spark, data_dir, period_end)
    rows = ops.payroll_extract(delivery_rows(spark, data_dir, as_of, rules=rules, since=since), rules.accounts)
    return credited_scans(rows, t.employee_directory, end, rules)


def credited_scans(rows: DataFrame, directory: DataFrame, end, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payroll rows credited to the drivers of ``directory``, with signature deductions and stop counts."""
    rows = ops.without_unused_values(dops.attribute_drivers(rows, directory, end, rules.workforce))
    return dops.stop_counts(ops.signature_deductions(rows, rules.accounts), rules.accounts, rules.services, rules.stops)


def delivery_payroll_extract(spark: SparkSession, data_dir: str, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Countable scans of billable accounts with the payroll columns."""
    rows = ops.payroll_extract(delivery_rows(spark, data_dir, as_of, rules=rules), rules.accounts)
    return rows.select("id", *ops.PAYROLL_COLUMNS)


def delivery_otp_extract(spark: SparkSession, data_dir: str, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Countable scans for on-time reporting with possession, due date and on-time columns."""
    rows = ops.otp_extract(delivery_rows(spark, data_dir, as_of, rules=rules), rules.accounts)
    return rows.select("id", *ops.OTP_COLUMNS)


def pickup_account_extract(spark: SparkSession, data_dir: str, period_end=None, as_of=None,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed payroll scans of pickup-desk accounts."""
    rows = ops.pickup_extract(attributed_payroll_rows(spark, data_dir, period_end, as_of, rules), rules.accounts)
    return rows.select("id", *ops.PICKUP_COLUMNS)


def signature_deductions(spark: SparkSession, data_dir: str, period_end=None, as_of=None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Signature-time deduction of every attributed payroll scan."""
    rows = attributed_payroll_rows(spark, data_dir, period_end, as_of, rules)
    return rows.select(
        "id", "order_number", "driver_name", "delivery_date", "delivery_time", "account_number", "event",
        "signature_time_deduction", "signature_time_deduction_taken",
    )


def rated_detail(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payable detail scans of attributed payroll rows with final stops, consolidation and rate flags."""
    rows = dops.detail_rows(attributed, rules.accounts, rules.services)
    rows = dops.final_stop_counts(rows, rules.accounts, rules.stops)
    rows = dops.consolidate_stops(rows, rules.accounts, rules.stops)
    return ops.rate_stops(rows, rules.accounts, rules.services)


def _detail(spark: SparkSession, data_dir: str, period_end, as_of, rules: Rules) -> DataFrame:
    return rated_detail(attributed_payroll_rows(spark, data_dir, period_end, as_of, rules), rules)


def stop_rates(spark: SparkSession, data_dir: str, period_end=None, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Premium and full-rate stop flags of every payable detail scan."""
    return _detail(spark, data_dir, period_end, as_of, rules).select(
        "id", "order_number", "driver_name", "delivery_time", "account_number", "service_name", "amount_charged",
        "final_stop_count", "consolidation_count", "premium_stops", "full_stop_rate", "discounted_stops",
    )


def delivery_detail_extract(spark: SparkSession, data_dir: str, period_end=None, as_of=None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payable detail scans with stop, premium, consolidation and full-rate flags for piece pay."""
    return ops.detail_extract_columns(_detail(spark, data_dir, period_end, as_of, rules))


def _summary_rows(spark: SparkSession, data_dir: str, period_end, as_of, rules: Rules) -> DataFrame:
    rows = attributed_payroll_rows(spark, data_dir, period_end, as_of, rules)
    return ops.summary_rows(rows, rules.accounts, rules.services)


def daily_pod_ladder(spark: SparkSession, data_dir: str, period_end=None, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First ten and last ten distinct scan minutes per driver-day, skipping deducted scans."""
    return ops.pod_ladders(_summary_rows(spark, data_dir, period_end, as_of, rules))


def daily_delivery_summary(spark: SparkSession, data_dir: str, period_end=None, as_of=None,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per driver, code and date: packages, stops, amounts, deductions, on-time share and scan ladders."""
    return ops.daily_delivery_summary(_summary_rows(spark, data_dir, period_end, as_of, rules))


def refresh_delivery_tables(spark: SparkSession, data_dir: str, out_root: str, period_end=None, as_of=None,
                            rules: Rules = DEFAULT_RULES) -> dict[str, int]:
    """Write the payroll, OTP, summary, pickup-account and detail tables under ``out_root``.

    The enriched horizon is written once to a staging folder of this run, and
    the attributed scans once more, so the expensive joins run once and the
    lineage of each output starts there. Each table is replaced whole, as one
    version that readers of :class:`VersionedTable` follow; a stopped run leaves
    the old one. Returns the row count of each table.
    """
    root = out_root.rstrip("/")
    staged, staging = store.stage(spark, delivery_rows(spark, data_dir, as_of, rules=rules), f"{root}/enriched")
    payroll = ops.payroll_extract(staged, rules.accounts)
    end = period_end_or_default(spark, data_dir, period_end)
    outputs = {
        "payroll_delivery_data": payroll.select("id", *ops.PAYROLL_COLUMNS),
        "otp_data": ops.otp_extract(staged, rules.accounts).select("id", *ops.OTP_COLUMNS),
    }
    counts = {name: replace_table(df, f"{root}/{name}")[1] for name, df in outputs.items()}
    counts |= write_driver_tables(payroll, Tables(spark, data_dir).employee_directory, end, root, rules)
    store.remove_own(spark, staging)
    return counts


def write_driver_tables(payroll: DataFrame, directory: DataFrame, end, root: str, rules: Rules = DEFAULT_RULES) -> dict[str, int]:
    """Write the summary, pickup-account and detail tables of the payroll rows under ``root``; returns their row counts.

    Deductions and stops look at these rows only, so the first scan has none before it.
    """
    attributed, staging = store.stage(payroll.sparkSession, credited_scans(payroll, directory, end, rules), f"{root}/attributed")
    summary = ops.daily_delivery_summary(ops.summary_rows(attributed, rules.accounts, rules.services))
    outputs = {
        "summarized_delivery_data": summary.select(*SUMMARY),
        "other_delivery_data": ops.pickup_extract(attributed, rules.accounts).select("id", *ops.PICKUP_COLUMNS),
        "detailed_delivery_data": ops.detail_extract_columns(rated_detail(attributed, rules)),
    }
    counts = {name: replace_table(df, f"{root}/{name}")[1] for name, df in outputs.items()}
    store.remove_own(payroll.sparkSession, staging)
    return counts


def store_payroll(spark: SparkSession, data_dir: str, root: str, rules: Rules = DEFAULT_RULES) -> VersionedTable:
    """Store the full payroll table under ``root``, with all that later summaries need of it."""
    rows = ops.payroll_extract(delivery_rows(spark, data_dir, rules=rules), rules.accounts)
    table = VersionedTable(spark, f"{root}/payroll_rows", rows.schema)
    table.replace_all(rows)
    return table


def refresh_from_stored(payroll: VersionedTable, directory: DataFrame, start: str, end: str, root: str, rules: Rules = DEFAULT_RULES) -> dict[str, int]:
    """Rebuild the summary, pickup and detail tables of a period from the stored payroll table alone.

    ``start`` and ``end`` are local times, both included. What orders, scans and
    fees say since the payroll table was stored changes nothing.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    rows = payroll.read().where((F.col("delivery_time") >= first) & (F.col("delivery_time") <= last))
    return write_driver_tables(rows, directory, F.to_date(last), root, rules)


def stored_delivery_refresh(spark: SparkSession, data_dir: str, start: str = "2026-01-12 00:00:00", end: str = "2026-01-18 23:59:59",
                            root: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the payroll table, rebuild a period's tables from it, and return the period's daily summary."""
    root = root or scratch_path(spark, "stored-delivery")
    refresh_from_stored(store_payroll(spark, data_dir, root, rules), Tables(spark, data_dir).employee_directory, start, end, root, rules)
    return VersionedTable(spark, f"{root}/summarized_delivery_data", StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in SUMMARY.items()))).read()


def delivery_data_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None, period_end=None, as_of=None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the delivery refresh into ``out_root`` (a new folder when None) and return the table row counts."""
    root = out_root or scratch_path(spark, "delivery-refresh")
    counts = refresh_delivery_tables(spark, data_dir, root, period_end, as_of, rules)
    return spark.createDataFrame(
        [(name, int(n), f"{root}/{name}") for name, n in counts.items()], "table string, rows long, path string"
    )
