"""Timecard queries: weeks, hours, breaks, clock audits, employee and directory resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import deliveries as dops
from parcelflow.operators import timecards as ops
from parcelflow.operators.relational import snapshot_as_of
from parcelflow.plans.defaults import period_end_or_default
from parcelflow.rules import DEFAULT_RULES, Rules
from parcelflow.sources.tables import Tables


def days_worked_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct worked dates per driver and pay week."""
    return ops.days_worked_per_week(Tables(spark, data_dir).driver_hours)


def weekly_hours_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular, overtime, double-time, paid and total hours per driver and pay week."""
    return ops.weekly_hours(Tables(spark, data_dir).driver_hours)


def rest_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest breaks and break time earned per distinct timecard line."""
    lines = ops.with_final_name(ops.distinct_lines(Tables(spark, data_dir).driver_hours))
    return ops.rest_breaks(lines).select(
        "report_id", "final_name", "date", "clock_in", "clock_out", "paid_hours", "breaks", "break_time"
    )


def clock_errors(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clock audit message of every distinct timecard line (NULL when clean)."""
    lines = ops.with_final_name(ops.distinct_lines(Tables(spark, data_dir).driver_hours))
    return ops.clock_errors(lines, rules.workforce).select("report_id", "final_name", "date", "clock_in", "clock_out", "message")


def directory_snapshot_as_of(spark: SparkSession, data_dir: str, period_end=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All directory rows of the snapshot that applies to the pay period ending ``period_end``."""
    end = period_end_or_default(spark, data_dir, period_end)
    return snapshot_as_of(Tables(spark, data_dir).employee_directory, "report_id", end, rules.workforce.snapshot_lag_days)


def employee_resolution(
    spark: SparkSession, data_dir: str, period_end=None, aliases: dict[str, str] | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every timecard line with its employee's directory record for the period."""
    t = Tables(spark, data_dir)
    end = period_end_or_default(spark, data_dir, period_end)
    lines = ops.with_final_name(t.driver_hours, aliases)
    out = ops.resolve_employees(lines, t.employee_directory, end, rules.workforce)
    return out.select(
        "report_id", "final_name", "date", "clock_in", "department_no", "job_title", "employee_status", "location",
        "pay_rate_1", "base_rate",
    )


def break_pods(
    spark: SparkSession, data_dir: str, period_end=None, aliases: dict[str, str] | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """First half-hour scan gap per driver-day and the scans inside punched lunches."""
    t = Tables(spark, data_dir)
    end = period_end_or_default(spark, data_dir, period_end)
    scans = dops.attribute_drivers(dops.countable_pods(t.pods), t.employee_directory, end, rules.workforce).select(
        F.col("driver_name").alias("final_name"), F.col("delivery_date").alias("date"), "delivery_time"
    )
    lines = ops.with_final_name(t.driver_hours, aliases)
    return ops.break_pods(scans, lines, rules.workforce)
