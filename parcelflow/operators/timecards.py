"""Timecard operators: identities, pay weeks, rest breaks, clock audits, breaks in scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.names import person_name
from parcelflow.functions.numbers import round_half_up, short_decimal_text
from parcelflow.functions.timefuncs import floor_minute, hours_between, week_ending
from parcelflow.operators.deliveries import directory_by_name
from parcelflow.operators.relational import snapshot_as_of
from parcelflow.rules import WorkforceRules


def _paid() -> Column:
    return F.col("reg_hours") + F.col("ot_hours") + F.col("dt_hours")


def with_final_name(hours: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Add ``final_name`` = ``LAST, FIRST`` (trimmed, upper-cased), replaced by its alias when listed."""
    name = person_name(F.col("last_name"), F.col("first_name"))
    if aliases:
        alias_map = F.create_map(*[x for k, v in sorted(aliases.items()) for x in (F.lit(k), F.lit(v))])
        name = F.coalesce(F.try_element_at(alias_map, name), name)
    return hours.withColumn("final_name", name)


def with_noted_aliases(lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Replace ``final_name`` by the directory name that ``notes`` give it.

    An alias for the line's hub comes before one for every hub; of several the
    smallest id counts. Names match by letters, not by case or outer spaces.
    """
    known = notes.where(F.col("directory_name").isNotNull()).select(
        F.upper(F.trim("name")).alias("final_name"), "hub", F.struct("id", F.upper(F.trim("directory_name")).alias("name")).alias("alias")
    )
    at_hub = known.where(F.col("hub").isNotNull()).groupBy("final_name", "hub").agg(F.min("alias").alias("_at_hub"))
    anywhere = known.where(F.col("hub").isNull()).groupBy("final_name").agg(F.min("alias").alias("_anywhere"))
    named = lines.join(at_hub, ["final_name", "hub"], "left").join(anywhere, "final_name", "left")
    return named.withColumn("final_name", F.coalesce("_at_hub.name", "_anywhere.name", "final_name")).select(*lines.columns)


def distinct_lines(hours: DataFrame) -> DataFrame:
    """Timecard lines with exact duplicate rows removed (repeated exports of one line)."""
    return hours.dropDuplicates()


def days_worked_per_week(hours: DataFrame) -> DataFrame:
    """Distinct dates with paid time (total hours > 0) per driver and pay week ending Saturday."""
    worked = with_final_name(hours.where(F.col("total_hours") > 0).select("last_name", "first_name", "date"))
    return worked.groupBy("final_name", week_ending(F.col("date")).alias("week_ending")).agg(
        F.count_distinct("date").alias("days_worked")
    )


def weekly_hours(hours: DataFrame) -> DataFrame:
    """Regular, overtime, double-time, paid and total hours and line count per driver and pay week."""
    lines = with_final_name(distinct_lines(hours))

    def d(c: str) -> Column:
        return F.col(c).cast("decimal(30,6)")

    grouped = lines.groupBy("final_name", week_ending(F.col("date")).alias("week_ending")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(d("reg_hours")).alias("reg"),
        F.sum(d("ot_hours")).alias("ot"),
        F.sum(d("dt_hours")).alias("dt"),
        F.sum(d("total_hours")).alias("total"),
    )
    return grouped.select(
        "final_name",
        "week_ending",
        "lines",
        F.col("reg").cast("double").alias("reg"),
        F.col("ot").cast("double").alias("ot"),
        F.col("dt").cast("double").alias("dt"),
        (F.col("reg") + F.col("ot") + F.col("dt")).cast("double").alias("paid"),
        F.col("total").cast("double").alias("total"),
    )


def line_order(*extra: Column) -> list[Column]:
    """Order of a day's lines: clock-in, clock-out (NULLs last), paid descending, report id."""
    return [
        F.col("clock_in").asc_nulls_last(),
        F.col("clock_out").asc_nulls_last(),
        F.col("paid_hours").desc_nulls_last(),
        F.col("report_id").asc_nulls_last(),
        *extra,
    ]


def rest_breaks(lines: DataFrame) -> DataFrame:
    """Rest breaks earned per line: one ten-minute break per four paid hours over the day.

    With ``r`` the day's running paid hours through the line,
    ``C = 0 if r < 2 else round(round(r, 2) / 4, 0)``; the line earns
    ``C - previous C`` breaks and ``round(breaks / 6, 2)`` hours of break time.
    Running sums are exact decimals. Windows are per driver-day.
    """
    df = lines.withColumn("paid_hours", _paid())
    day = Window.partitionBy("final_name", "date").orderBy(*line_order())
    running = F.sum(F.col("paid_hours").cast("decimal(30,6)")).over(day.rowsBetween(Window.unboundedPreceding, 0))
    c = F.when(running < 2, F.lit(0)).otherwise(F.round(F.round(running, 2) / F.lit(4), 0)).cast("int")
    df = df.withColumn("_c", c)
    df = df.withColumn("breaks", (F.col("_c") - F.lag("_c", 1, 0).over(day)).cast("int"))
    return df.withColumn("break_time", round_half_up(F.col("breaks") / F.lit(6.0), 2)).drop("_c")


def day_paid(lines: DataFrame) -> DataFrame:
    """Add ``day_paid``: paid hours summed over the driver-day's lines (exact decimal sum)."""
    w = Window.partitionBy("final_name", "date")
    total = F.sum(_paid().cast("decimal(30,6)")).over(w)
    return lines.withColumn("day_paid", total.cast("double"))


def clock_errors(lines: DataFrame, rules: WorkforceRules = WorkforceRules(), excepted: DataFrame | None = None) -> DataFrame:
    """Clock audit message per line (first match wins).

    Still clocked in; overlapping a neighbouring line of the same driver
    (minute-floored, both with hours and a clock-out, sharing more than one
    instant); clock-in after clock-out; day paid hours above the excessive
    or high thresholds. ``excepted`` (``final_name``, ``date``) waives the hour checks.
    """
    df = day_paid(lines)
    w = Window.partitionBy("final_name").orderBy(
        F.col("clock_in").asc_nulls_last(), F.col("clock_out").asc_nulls_last(), F.col("report_id").asc_nulls_last()
    )
    cin, cout = floor_minute(F.col("clock_in")), floor_minute(F.col("clock_out"))
    df = df.withColumn("_in", cin).withColumn("_out", cout)
    valid = (F.col("total_hours") > 0) & F.col("_out").isNotNull()
    df = df.withColumn("_valid", valid)

    def overlaps(offset: int) -> Column:
        n_in = F.lag("_in", offset).over(w) if offset > 0 else F.lead("_in", -offset).over(w)
        n_out = F.lag("_out", offset).over(w) if offset > 0 else F.lead("_out", -offset).over(w)
        n_valid = F.lag("_valid", offset).over(w) if offset > 0 else F.lead("_valid", -offset).over(w)
        shared = F.greatest(F.col("_in"), n_in) < F.least(F.col("_out"), n_out)
        return F.coalesce(F.col("_valid") & n_valid & shared, F.lit(False))

    df = df.withColumn("_overlap", overlaps(1) | overlaps(-1))
    if excepted is not None:
        exc = excepted.select("final_name", "date").distinct().withColumn("_excepted", F.lit(True))
        df = df.join(exc, ["final_name", "date"], "left")
    else:
        df = df.withColumn("_excepted", F.lit(None).cast("boolean"))
    not_excepted = F.col("_excepted").isNull()
    x = short_decimal_text(F.col("day_paid"), 2)
    message = (
        F.when(F.col("clock_out").isNull(), F.lit("Still Clocked-In - Must Fix"))
        .when(F.col("_overlap"), F.lit("Overlapping Shifts - Must Fix"))
        .when(F.col("clock_in") > F.col("clock_out"), F.lit("Clock-In After Clock-Out - Must Fix"))
        .when(not_excepted & (F.col("day_paid") > rules.excessive_hours), F.concat(F.lit("Excessive Hours: "), x, F.lit(" - Must Fix")))
        .when(not_excepted & (F.col("day_paid") > rules.high_hours), F.concat(F.lit("High Hours: "), x, F.lit(" - Please Confirm")))
    )
    return df.withColumn("message", message).drop("_in", "_out", "_valid", "_overlap", "_excepted")


def resolve_employees(lines: DataFrame, directory: DataFrame, period_end, rules: WorkforceRules = WorkforceRules()) -> DataFrame:
    """Attach each line's directory record of the period's snapshot, keyed on ``LAST, FIRST``.

    Adds department, title, status, location, hourly rate ``pay_rate_1`` and
    ``base_rate`` (per-stop rate, or the hourly rate when that is 0 or NULL).
    Lines without a match keep NULL directory columns.
    """
    snap = snapshot_as_of(directory, "report_id", period_end, rules.snapshot_lag_days)
    people = directory_by_name(snap, person_name(F.col("last_name"), F.col("first_name")), "final_name").select(
        "final_name",
        "department_no",
        "job_title",
        "employee_status",
        "location",
        "hire_date",
        "pay_rate_1",
        F.when(F.coalesce(F.col("pay_rate_7"), F.lit(0.0)) == 0, F.col("pay_rate_1")).otherwise(F.col("pay_rate_7")).alias("base_rate"),
    )
    return lines.join(people, "final_name", "left")


def break_pods(scans: DataFrame, lines: DataFrame, rules: WorkforceRules = WorkforceRules()) -> DataFrame:
    """Each driver-day's first scan gap of at least ``break_gap_hours`` and scans during punched lunch.

    ``scans`` carry ``final_name``, ``date`` and ``delivery_time``; ``lines``
    carry ``final_name``, ``date``, ``lunch_start`` and ``lunch_end``. A day
    without such a gap has no row. ``lunch_pod_count`` counts the day's
    minute-floored scans strictly inside each distinct punched lunch window
    (NULL when none).
    """
    s = scans.select("final_name", "date", "delivery_time")
    w = Window.partitionBy("final_name", "date").orderBy("delivery_time")
    gaps = s.withColumn("_next", F.lead("delivery_time").over(w)).where(
        F.col("_next").isNotNull() & (hours_between(F.col("delivery_time"), F.col("_next")) >= rules.break_gap_hours)
    )
    first_gap = gaps.groupBy("final_name", "date").agg(
        F.min(F.struct(F.col("delivery_time").alias("b"), F.col("_next").alias("a"))).alias("_g")
    )
    first_gap = first_gap.select(
        "final_name",
        "date",
        F.col("_g.b").alias("first_pod_before_break"),
        F.col("_g.a").alias("first_pod_after_break"),
        hours_between(F.col("_g.b"), F.col("_g.a")).alias("break_diff"),
    )
    windows = (
        lines.where(F.col("lunch_start").isNotNull() & F.col("lunch_end").isNotNull())
        .select("final_name", "date", "lunch_start", "lunch_end")
        .distinct()
    )
    minute = floor_minute(F.col("delivery_time"))
    in_lunch = (
        s.join(windows, ["final_name", "date"], "inner")
        .where((minute > F.col("lunch_start")) & (minute < F.col("lunch_end")))
        .groupBy("final_name", "date")
        .agg(F.count(F.lit(1)).alias("lunch_pod_count"))
    )
    return first_gap.join(in_lunch, ["final_name", "date"], "left")
