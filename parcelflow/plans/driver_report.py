"""Driver report: each timecard line of a pay period with its delivery day, hours split, pay and audits.

The chain reads the period's timecard lines and the period's scans once,
derives the daily summary and piece-pay detail from those scans (the same
operators as the delivery refresh), and joins them per driver-day. Each
function below returns one stage of the chain; ``calculated_driver_report``
returns the whole line table.

A pay period is named by the first five characters of its lines' ``report_id``;
what follows them numbers the exports. A report takes all lines of its period,
so pay weeks are whole as far as the period has them. Many periods can run in
one plan: while it runs, people's names carry the period, so every window, join
and sum by person stays inside one period. Scans are read, enriched and
checkpointed only when a stage needs them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import audits
from parcelflow.operators import driver_lines as dl
from parcelflow.operators import payroll as pops
from parcelflow.operators import timecards as tops
from parcelflow.plans import payroll, reviews
from parcelflow.rules import Rules
from parcelflow.session import checkpoint_root, scratch_path
from parcelflow.sources.delivery_rules import read_rules
from parcelflow.sources.tables import Tables
from parcelflow.sources.versioned import VersionedTable, replace_table

LINE_ID = ("final_name", "date", "clock_in", "clock_out")
_OF_PERIOD = "|"


class PayPeriod(NamedTuple):
    """Exports of one pay period's timecards, and the first and last date of their lines."""

    code: str
    report_ids: tuple[str, ...]
    first: dt.date
    last: dt.date


def pay_periods(hours: DataFrame, last_export_only: bool = False) -> list[PayPeriod]:
    """All pay periods of ``hours`` in order: a few dozen a year, each with a few exports."""
    exports: dict[str, list] = {}
    for row in hours.groupBy("report_id").agg(F.min("date").alias("first"), F.max("date").alias("last")).collect():
        exports.setdefault(row.report_id[:5], []).append(row)
    periods = []
    for code, rows in sorted(exports.items()):
        chosen = [max(rows, key=lambda r: r.report_id)] if last_export_only else rows
        periods.append(PayPeriod(code, tuple(sorted(r.report_id for r in chosen)), min(r.first for r in rows), max(r.last for r in rows)))
    return periods


class DriverReport:
    """The stages of one driver-report run, built lazily on one set of inputs.

    ``periods`` names the pay periods; without it the report covers the newest
    one, or the newest that had begun by ``period_end``. With several,
    ``final_name`` starts with the period's code; :func:`by_period` takes it off.
    """

    def __init__(self, spark: SparkSession, data_dir: str, period_end=None, aliases: dict[str, str] | None = None,
                 rules: Rules | None = None, periods: list[PayPeriod] | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.rules = rules = rules or read_rules(spark, data_dir)
        self.tables = t = Tables(spark, data_dir)
        if periods is None:
            known = pay_periods(t.driver_hours)
            begun = [p for p in known if period_end is None or str(p.first) <= str(period_end)]
            periods = begun[-1:] or known[:1]
        self.periods, self.many = periods, len(periods) > 1
        hours = tops.distinct_lines(t.driver_hours.where(F.col("report_id").isin([i for p in periods for i in p.report_ids])))
        lines = tops.with_noted_aliases(tops.with_final_name(hours, aliases), t.driver_notes)
        period = F.substring("report_id", 1, 5)
        lines = lines.withColumn("final_name", self._of_period(period, F.col("final_name")))
        lines = tops.resolve_employees(lines, self.directory, self._last_day(), rules.workforce)
        first, last = (F.create_map(*[F.lit(x) for p in periods for x in (p.code, day(p))]) if periods else None for day in (lambda p: p.first, lambda p: p.last))
        bounds = (F.lit(None).cast("date"),) * 2 if first is None else (F.try_element_at(first, period), F.try_element_at(last, period))
        self.flagged = dl.timecard_flags(lines, *bounds, rules.workforce, rules.pay)

    def _of_period(self, period: Column, name: Column) -> Column:
        return F.concat(period, F.lit(_OF_PERIOD), name) if self.many else name

    def _last_day(self) -> Column:
        return F.lit(max((p.last for p in self.periods), default=None)).cast("date")

    @cached_property
    def directory(self) -> DataFrame:
        """The directory rows that apply to each period, as one snapshot whose names carry the period."""
        directory = self.tables.employee_directory
        if not self.many:
            return directory
        snapshots = sorted(r.report_id for r in directory.select("report_id").distinct().collect())
        lag = dt.timedelta(days=self.rules.workforce.snapshot_lag_days)
        chosen = [(p.code, next((s for s in snapshots if s > p.last + lag), snapshots[-1] if snapshots else None)) for p in self.periods]
        of_period = self.spark.createDataFrame(chosen, "period string, snapshot date")
        rows = directory.join(F.broadcast(of_period), F.col("report_id") == F.col("snapshot"))
        named = {c: self._of_period(F.col("period"), F.trim(c)) for c in ("last_name", "scan_name")}
        return rows.withColumns({**named, "report_id": self._last_day()}).select(*directory.columns)

    @cached_property
    def attributed(self) -> DataFrame:
        """Scans of the periods' days, each credited to its driver.

        They feed six branches (summary, detail, gaps, pickups, people, ladders). A
        reliable checkpoint in the shared checkpoint folder computes them once,
        survives lost executors, and keeps every later plan small.
        """
        rules, since = self.rules, min((p.first for p in self.periods), default=None)
        rows = pops.payroll_extract(payroll.delivery_rows(self.spark, self.data_dir, rules=rules, since=since), rules.accounts)
        # A day that two periods share belongs to the later one.
        days = {p.first + dt.timedelta(days=n): p.code for p in self.periods for n in range((p.last - p.first).days + 1)}
        period_of_day = self.spark.createDataFrame([*days.items()], "delivery_date date, _period string")
        rows = rows.join(F.broadcast(period_of_day), "delivery_date")
        rows = rows.withColumn("assignee_name", self._of_period(F.col("_period"), F.col("assignee_name"))).drop("_period")
        checkpoint_root(self.spark)
        return payroll.credited_scans(rows, self.directory, self._last_day(), rules).checkpoint()

    @cached_property
    def summary(self) -> DataFrame:
        return pops.daily_delivery_summary(pops.summary_rows(self.attributed, self.rules.accounts, self.rules.services))

    @cached_property
    def detail(self) -> DataFrame:
        return pops.detail_extract_columns(payroll.rated_detail(self.attributed, self.rules))

    @cached_property
    def people(self) -> DataFrame:
        names = self.attributed.select(F.col("driver_name").alias("final_name")).distinct()
        return tops.resolve_employees(names, self.directory, self._last_day(), self.rules.workforce)

    def scans(self) -> DataFrame:
        return self.attributed.select(
            F.col("driver_name").alias("final_name"), F.col("delivery_date").alias("date"), "delivery_time"
        )

    def gaps(self) -> DataFrame:
        return tops.break_pods(self.scans(), self.flagged, self.rules.workforce)

    def imputed(self) -> DataFrame:
        gaps = self.gaps()
        lines = self.flagged.join(gaps.select(*dl.DAY, "lunch_pod_count"), list(dl.DAY), "left")
        return dl.impute_lunch(lines, gaps)

    def consolidated(self) -> DataFrame:
        return dl.consolidate_lines(self.imputed())

    def typed(self) -> DataFrame:
        return dl.assign_pay_type(
            self.consolidated(), dl.detail_day(self.detail), dl.summary_day(self.summary), dl.weekly_codes(self.summary),
            self.rules.workforce, self.rules.pay,
        )

    def prorated(self) -> DataFrame:
        return dl.piece_rate_pay(dl.prorate_lines(self.typed()), self.rules.pay)

    def windowed(self) -> DataFrame:
        return dl.delivery_window(dl.pod_ladder(dl.lunch_windows(self.prorated())))

    def hours(self) -> DataFrame:
        df = dl.delivery_hours(dl.side_job_reductions(self.windowed()))
        return dl.allocate_hours(dl.rest_break_time(df))

    def paid(self) -> DataFrame:
        df = dl.per_stop_earnings(dl.minimum_rate_top_up(dl.stops_per_hour(self.hours())))
        df = dl.productivity_earnings(dl.productivity_rate(df, self.rules.pay))
        return dl.overtime_costs(df)

    def kpis(self) -> DataFrame:
        df = dl.sort_labor(dl.weekday_statistics(self.paid()))
        return dl.route_kpis(df, self.rules.pay)

    def report(self) -> DataFrame:
        return dl.lunch_errors(dl.off_clock_pods(self.kpis(), self.rules.workforce))

    def pickups(self) -> DataFrame:
        rows = pops.pickup_extract(self.attributed, self.rules.accounts)
        return rows.select(F.col("driver_name").alias("final_name"), F.col("delivery_date").alias("date"), "delivery_time")

    def audited(self) -> DataFrame:
        """The report lines with clock and end-of-shift audit messages."""
        df = self.report()
        if "report_id" not in df.columns:
            df = df.withColumn("report_id", F.lit(None).cast("string"))
        df = tops.clock_errors(df, self.rules.workforce).withColumnRenamed("message", "clock_in_clock_out_errors")
        return audits.end_of_shift_audit(df, self.pickups(), workforce=self.rules.workforce, review=self.rules.review)

    def missing(self) -> DataFrame:
        return dl.stops_without_hours(self.summary, self.flagged, self.people, self.rules.workforce)

    def errors(self) -> DataFrame:
        return audits.error_report(self.audited(), self.missing())


def timecard_flags(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Line, week and day numbers plus in-period, visible, in-scope and per-stop flags per timecard line."""
    return DriverReport(spark, data_dir, period_end).flagged.select(
        "report_id", *LINE_ID, "line", "week_ending", "week_number", "day_of_week", "department_no", "hub", "in_period", "visible",
        "in_scope", "per_stop_driver", "paid_hours", "final_lunch_time",
    )


def lunch_imputation(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Imputed lunch start, end and length per line, and second lunches of long unpunched days."""
    return DriverReport(spark, data_dir, period_end).imputed().select(
        "report_id", *LINE_ID, "lunch_start", "lunch_end", "final_lunch_time", "adj_lunch_start", "adj_lunch_end",
        "adj_lunch_start_2", "adj_lunch_end_2", "include_2nd_lunch_on_timecard",
    )


def timecard_line_consolidation(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """In-scope lines merged on identity and time columns, measures summed, day totals recomputed."""
    return DriverReport(spark, data_dir, period_end).consolidated().select(
        *dl.CONSOLIDATION_KEYS, "date", *dl.CONSOLIDATION_MEASURES, "first_clock_in", "last_clock_out",
        "day_total_hours", "day_paid", "lunch_punch_count", "day_lines",
    )


def pay_type_assignment(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Driver code, hub stop rate and PS or PRODUCTIVITY pay type per line."""
    return DriverReport(spark, data_dir, period_end).typed().select(
        *LINE_ID, "department_no", "hub", "driver_code", "rate_for_hub", "pay_type"
    )


def prorated_line_measures(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Day stops, amounts and packages split equally over the day's lines."""
    return DriverReport(spark, data_dir, period_end).prorated().select(
        *LINE_ID, "pay_type", "day_lines", "stop_count", "final_stop_count", "stop_count_old_model", "premium_stops",
        "discounted_stops", "full_stop_rate", "amount_charged", "package_count", "sdd_packages_line",
        "sdd_amount_charged_line", "sdd_signature_time_deduction_line", "sdd_signature_time_deductions_taken_line",
        "combined_stops",
    )


def piece_rate_day_pay(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Per-stop day pay from full, premium and discounted stops at the hub rate, plus route supplements."""
    return DriverReport(spark, data_dir, period_end).prorated().select(
        *LINE_ID, "pay_type", "driver_code", "rate_for_hub", "day_full_stop_rate", "day_premium_stops",
        "day_discounted_stops", "full_stop_rate", "route_supplemental_pay", "total_production_pay",
    )


def lunch_windows(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """First and second lunch intervals and lengths per line."""
    return dl.lunch_windows(DriverReport(spark, data_dir, period_end).prorated()).select(
        *LINE_ID, "split_lunch", "first_lunch_starting_time", "first_lunch_ending_time", "time_of_first_lunch",
        "second_lunch_starting_time", "second_lunch_ending_time", "time_of_second_lunch",
    )


def timecard_pod_ladder(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """First and last ten scan times per line, from detail scans for PS lines, else from the daily summary."""
    df = DriverReport(spark, data_dir, period_end).windowed()
    return df.select(
        *LINE_ID, "pay_type",
        *[F.col("first_pods")[i].alias(f"first_pod_{i + 1}") for i in range(dl.LADDER)],
        *[F.col("last_pods")[i].alias(f"last_pod_{i + 1}") for i in range(dl.LADDER)],
    )


def delivery_window(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Effective first, last and second-to-last scan bounding each line's delivery work."""
    return DriverReport(spark, data_dir, period_end).windowed().select(
        *LINE_ID, "pay_type", "first_clock_in", "last_clock_out", "first_pod", "second_pod", "last_pod",
        "first_pod_to_use", "last_pod_to_use", "second_to_last_pod",
    )


def side_job_reductions(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Side-job hours inside the delivery window without scans, removed from production."""
    df = dl.side_job_reductions(DriverReport(spark, data_dir, period_end).windowed())
    return df.select(*LINE_ID, "pay_type", *[f"{j}_time_reduction" for j in dl.JOBS], "side_job_reduction")


def delivery_hours(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Hours of each line inside its delivery window, less lunches."""
    df = dl.delivery_hours(DriverReport(spark, data_dir, period_end).windowed())
    return df.select(*LINE_ID, "pay_type", "first_pod_to_use", "last_pod_to_use", "delivery_time")


def hour_allocation(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Hours before and after delivery, production and non-production totals and regular production time."""
    return DriverReport(spark, data_dir, period_end).hours().select(
        *LINE_ID, "pay_type", "paid_hours", "delivery_time", "before_delivery", "after_delivery", "side_job_reduction",
        "breaks", "total_break_time", "total_delivery_time", "total_non_productive_time",
        "total_delivery_time_wo_breaks", "total_non_productive_time_wo_breaks", "regular_production_time",
        "regular_non_productive_time",
    )


def stops_per_hour(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Estimated and final stops per delivery hour of each driver-day."""
    df = dl.stops_per_hour(DriverReport(spark, data_dir, period_end).hours())
    return df.select("final_name", "date", "stops_per_hour_est_productivity", "final_stops_per_hour").distinct()


def minimum_rate_top_up(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Per-stop pay raised to the employee's hourly rate over production hours."""
    df = dl.minimum_rate_top_up(dl.stops_per_hour(DriverReport(spark, data_dir, period_end).hours()))
    return df.select(
        *LINE_ID, "pay_type", "pay_rate_1", "total_production_pay", "effective_production_rate_per_day",
        "adjustment_for_non_productive_rate", "total_route_compensation", "total_non_production_pay_wo_breaks",
    )


def per_stop_weekly_earnings(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Weekly wage-statement rate, regular rate and gross pay of per-stop drivers."""
    return DriverReport(spark, data_dir, period_end).paid().select(
        *LINE_ID, "week_ending", "pay_type", "effective_production_rate_for_wage_statement", "regular_rate_calculation",
        "gross_earnings",
    )


def productivity_tier_rate(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Hourly productivity rate from stops-per-hour tiers by department, with its earnings code."""
    return DriverReport(spark, data_dir, period_end).paid().select(
        *LINE_ID, "department_no", "pay_type", "stops_per_hour_est_productivity", "base_rate", "cumulative_increment",
        "production_rate", "earnings_code",
    )


def productivity_earnings(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Weekly blended rate and gross pay of hourly productivity drivers."""
    return DriverReport(spark, data_dir, period_end).paid().select(
        *LINE_ID, "week_ending", "pay_type", "daily_amount", "weekly_regular_rate_prod", "gross_earnings_prod",
        "combined_gross_earnings",
    )


def overtime_cost_split(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Overtime and double time split into production and non-production hours, and their cost."""
    return DriverReport(spark, data_dir, period_end).paid().select(
        *LINE_ID, "pay_type", "ot_hours", "dt_hours", "ot_production", "ot_non_production", "dt_production",
        "dt_non_production", "ot_cost", "dt_cost",
    )


def post_lunch_pods(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """First five scan times after the punched lunch start of each timecard line."""
    r = DriverReport(spark, data_dir, period_end)
    return dl.post_lunch_pods(r.scans(), r.flagged)


def weekday_driver_statistics(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Driving days, weekday mean and deviation of stops and productivity per driver over the period."""
    df = dl.weekday_statistics(DriverReport(spark, data_dir, period_end).paid())
    return df.select(
        *LINE_ID, "pay_type", "driving_days", "avg_stops_weekday", "stops_standard_deviation", "avg_productivity_weekday",
        "productivity_standard_deviation", "include_in_production_summary", "delivery_days_per_week",
    )


def sort_labor_hours(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Morning, route, evening and weekend sort hours and costs; driving-only time before and after delivery."""
    return DriverReport(spark, data_dir, period_end).kpis().select(
        *LINE_ID, "pay_type", "morning_warehouse_sort", "route_sort", "additional_morning_warehouse_sort",
        "final_additional_morning_warehouse_sort_hours", "final_route_sort_hours", "final_evening_sort_hours",
        "final_weekend_sort_hours", "morning_warehouse_sort_cost", "route_sort_cost", "evening_sort_cost",
        "weekend_sort_cost", "time_before_delivery_driving_only", "time_after_delivery_driving_only",
    )


def route_kpis(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Hub region, stops and parcels per day, stops per hour, cost per stop and a late-last-scan flag per line."""
    return DriverReport(spark, data_dir, period_end).kpis().select(
        *LINE_ID, "driver_code", "reported_hub", "region", "spd", "ppd", "sph", "cost_per_stop", "cost_per_stop_wo_other_jobs",
        "pod_difference_to_show",
    )


def off_clock_pods(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Scans before the first clock-in or after the last clock-out per line, with an error message."""
    df = dl.off_clock_pods(DriverReport(spark, data_dir, period_end).windowed())
    return df.select(*LINE_ID, "department_no", "pods_before_clock_in", "pods_after_clock_out", "pod_errors")


def lunch_errors(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Missing, excessive, high, short or worked-through lunch message per line."""
    df = dl.lunch_errors(DriverReport(spark, data_dir, period_end).consolidated())
    return df.select(*LINE_ID, "day_total_hours", "day_paid", "lunch_punch_count", "lunch_pod_count", "lunch_errors")


def stops_without_hours(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Driver-days with twenty or more stops and no clock-in, for active in-scope staff."""
    r = DriverReport(spark, data_dir, period_end)
    return dl.stops_without_hours(r.summary, r.flagged, r.people, r.rules.workforce)


def calculated_driver_report(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """The full driver report: one row per consolidated timecard line with hours, pay, KPIs and audits."""
    return _report_columns(DriverReport(spark, data_dir, period_end).report())


def _report_columns(df: DataFrame) -> DataFrame:
    drop = [c for c in df.columns if c.startswith("sdd_first_pod_") or c.startswith("sdd_last_pod_")]
    df = df.drop(*drop, "detail_times")
    return df.select(
        *[c for c in df.columns if c not in ("first_pods", "last_pods")],
        *[F.col("first_pods")[i].alias(f"first_pod_{i + 1}") for i in range(dl.LADDER)],
        *[F.col("last_pods")[i].alias(f"last_pod_{i + 1}") for i in range(dl.LADDER)],
    )


def by_period(report: DriverReport) -> DataFrame:
    """The report lines of one or many periods with ``period`` and its newest ``report_id``, names as usual."""
    df = _report_columns(report.report())
    period = F.lit(report.periods[0].code) if len(report.periods) == 1 else None
    if report.many:
        period = F.substring_index("final_name", _OF_PERIOD, 1)
        df = df.withColumns({"_period": period, "final_name": F.substring(F.col("final_name"), F.length(period) + 2, F.length("final_name"))})
        period = F.col("_period")
    newest = F.create_map(*[F.lit(x) for p in report.periods for x in (p.code, p.report_ids[-1])])
    own = [c for c in df.columns if c not in ("_period", "report_id")]
    return df.select(period.alias("period"), F.try_element_at(newest, period).alias("report_id"), *own)


def _every_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of all exports of all pay periods."""
    report = DriverReport(spark, data_dir, periods=pay_periods(Tables(spark, data_dir).driver_hours))
    return by_period(report) if report.periods else _report_columns(report.report())


def _total(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("decimal(30,6)")).cast("double"), F.lit(0.0))


def weekly_payroll_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable hours and gross pay per person, pay week, pay scheme and earnings code, over all pay periods.

    Per-stop pay has no earnings code. A week that two pay periods share adds up
    what each of them pays.
    """
    hours = ("reg_hours", "ot_hours", "dt_hours", "paid_hours")
    return _every_line(spark, data_dir).groupBy(F.col("final_name").alias("name"), "week_ending", "pay_type", "earnings_code").agg(
        *(_total(c).alias(c) for c in hours), _total("combined_gross_earnings").alias("gross_pay")
    )


def hub_margin_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged amounts less gross driver pay per reported hub and pay week, with the stops and hours behind them."""
    sums = _every_line(spark, data_dir).groupBy("reported_hub", "week_ending").agg(
        _total("combined_stops").alias("stops"), _total("paid_hours").alias("paid_hours"),
        _total("amount_charged").alias("amount_charged"), _total("combined_gross_earnings").alias("gross_pay"),
    )
    return sums.withColumn("margin", F.round(F.col("amount_charged") - F.col("gross_pay"), 2))


def store_reports(spark: SparkSession, data_dir: str, path: str, codes: list[str] | None = None, rules: Rules | None = None) -> VersionedTable | None:
    """Write the driver reports of the pay periods ``codes`` (default: all) into the store at ``path``.

    Each takes its period's newest export. All periods run as one plan and
    replace their own slices at once; other periods, and all of them if the run
    stops, keep their rows. Returns the store, or None without any timecards.
    """
    periods = [p for p in pay_periods(Tables(spark, data_dir).driver_hours, last_export_only=True) if codes is None or p.code in codes]
    if not periods:
        return None
    rows = by_period(DriverReport(spark, data_dir, rules=rules, periods=periods))
    table = VersionedTable(spark, path, rows.schema)
    table.replace(rows, F.col("period"), clear=[p.code for p in periods])
    return table


def driver_report_backfill(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build every pay period's driver report in one store; returns lines, days and paid hours per period and person."""
    table = store_reports(spark, data_dir, path or scratch_path(spark, "driver-reports"))
    kinds = "period string, name string, report_id string, lines long, days long, paid_hours double, first_date date, last_date date"
    if table is None:
        return spark.createDataFrame([], kinds)
    return table.read().groupBy("period", F.col("final_name").alias("name")).agg(
        F.max("report_id").alias("report_id"), F.count("*").alias("lines"), F.count_distinct("date").alias("days"),
        F.sum(F.col("paid_hours").cast("decimal(30,6)")).cast("double").alias("paid_hours"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def end_of_shift_audit(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Idle time after the last activity and a proposed clock-out for route drivers."""
    return DriverReport(spark, data_dir, period_end).audited().select(
        *LINE_ID, "department_no", "stop_count", "last_pod_1", "max_subfunction_timestamp", "pickup_datetime",
        "end_of_shift_difference", "new_clock_out_time", "end_of_shift_protocol",
    )


def driver_error_report(spark: SparkSession, data_dir: str, period_end=None) -> DataFrame:
    """Lines and stop-without-hours days with any audit error, in the 21 review columns."""
    return DriverReport(spark, data_dir, period_end).errors()


def review_group_routing(spark: SparkSession, data_dir: str, period_end=None, rules: Rules | None = None) -> DataFrame:
    """Each error row's review group by its hub; rows of hubs that no group reviews go nowhere."""
    report = DriverReport(spark, data_dir, period_end, rules=rules)
    group = audits.review_group_column(report.rules.review).alias("review_group")
    return report.errors().select("name", "hub", "date", "clock_in", group).where("review_group is not null")


def review_export(spark: SparkSession, data_dir: str, period_end=None, approvals: DataFrame | None = None,
                  rules: Rules | None = None) -> DataFrame:
    """Review rows of the errors not already approved, as text, with their review group."""
    report = DriverReport(spark, data_dir, period_end, rules=rules)
    errors = report.errors()
    if approvals is not None:
        errors = audits.suppress_approved(errors, approvals)
    return audits.review_export(errors, report.rules.review)


BREAK_COLUMNS = ("final_name", "date", "first_pod_before_break", "first_pod_after_break", "break_diff", "lunch_pod_count")


def refresh_driver_tables(spark: SparkSession, data_dir: str, out_root: str, period_end=None, reviewed: DataFrame | None = None,
                          rules: Rules | None = None) -> dict[str, int]:
    """Write the break table, driver report, error report, approvals and review rows under ``out_root``.

    The report replaces its own pay period only and is written first; the error
    outputs read it back, so their lineage starts at a stored table. Rows that
    reviewers sent back (``reviewed``, default: the table ``reviewed_errors``) are
    added to the approval history, and approved errors drop out. Each table
    changes as a whole, so a stopped run leaves the old one. Returns row counts.
    """
    root = out_root.rstrip("/")
    r = DriverReport(spark, data_dir, period_end, rules=rules)
    counts = {"break_pods": replace_table(r.gaps().select(*BREAK_COLUMNS), f"{root}/break_pods")[1]}
    code = r.periods[0].code if r.periods else "none"
    lines = r.audited().drop("detail_times").withColumn("period", F.lit(code))
    report = VersionedTable(spark, f"{root}/calculated_driver_data", lines.schema)
    counts["calculated_driver_data"] = sum(report.replace(lines, F.col("period"), clear=[code]).values())
    errors = audits.error_report(report.read([code]), r.missing())
    history = reviews.collect_reviews(r.tables.reviewed_errors if reviewed is None else reviewed, root)
    current, counts["current_driver_errors"] = replace_table(audits.without_approved(errors, history.read()), f"{root}/current_driver_errors")
    counts["review"] = sum(reviews.publish_errors(current, history.read(), root, r.rules).slices().values())
    return counts | {"approvals": sum(history.slices().values())}


def driver_data_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None, period_end=None,
                        rules: Rules | None = None) -> DataFrame:
    """Run the driver refresh into ``out_root`` (a new folder when None) and return the table row counts."""
    root = out_root or scratch_path(spark, "driver-refresh")
    counts = refresh_driver_tables(spark, data_dir, root, period_end, rules=rules)
    return spark.createDataFrame(
        [(name, int(n), f"{root}/{name}") for name, n in counts.items()], "table string, rows long, path string"
    )
