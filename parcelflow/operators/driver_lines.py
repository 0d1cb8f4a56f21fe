"""Driver report operators: timecard lines joined with their delivery day, hours split and pay.

Every window here is partitioned by one driver's day, pay week or pay
period, so its size is bounded by how many lines and scans one person
produces; nothing gathers a whole table into one task. Day-level delivery
facts (summary sums, detail sums, the day's sorted detail scan times) are
aggregated per driver-day before they meet the lines, so the join carries
one row per driver-day.

Rounding follows the pay rules: ``R`` is half-up to cents
(:func:`round_half_up`), ``U`` rounds away from zero (:func:`round_up`).
A comparison with a missing value is false, so a ``when`` branch with a
NULL test falls through to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.numbers import round_half_up, round_up, safe_ratio, short_decimal_text
from parcelflow.functions.timefuncs import add_hours, floor_minute, hours_between, week_ending, week_number
from parcelflow.operators.relational import pad_array
from parcelflow.rules import PayRules, WorkforceRules

JOBS = ("sorting", "pickup_dropoff", "line_haul", "vehicle_maintenance")
DAY = ("final_name", "date")
LADDER = 10
# Lunch defaults: an unpunched lunch starts this long after the first clock-in.
DEFAULT_LUNCH_OFFSET_HOURS = 4 + 59 / 60
# A split one-hour lunch puts its second half this long after clock-in.
SPLIT_LUNCH_OFFSET_HOURS = 10 + 29 / 60
HALF_HOUR = 0.5

CONSOLIDATION_KEYS = (
    "department_no", "job_title", "employee_status", "route", "hire_date", "final_name", "hub",
    "clock_in", "clock_out", "lunch_start", "lunch_end", "adj_lunch_start", "adj_lunch_end",
    *[f"{j}_{e}" for j in JOBS for e in ("start", "end")],
)
CONSOLIDATION_MEASURES = (
    "total_hours", "reg_hours", "ot_hours", "dt_hours", "final_lunch_time",
    *[f"{j}_time" for j in JOBS], "lunch_pod_count",
)


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _paid() -> Column:
    return _num("reg_hours") + _num("ot_hours") + _num("dt_hours")


def _unpaid() -> Column:
    return _num("total_hours") - _paid()


def _exact_sum(c: Column, w: Window | None = None) -> Column:
    total = F.sum(c.cast("decimal(30,6)"))
    return (total if w is None else total.over(w)).cast("double")


def _cents(x: Column) -> Column:
    return F.coalesce(round_half_up(x, 2), F.lit(0.0))


def _day() -> Window:
    return Window.partitionBy(*DAY)


def _day_lines() -> Window:
    return Window.partitionBy(*DAY).orderBy(
        F.col("clock_in").asc_nulls_last(), F.col("clock_out").asc_nulls_last(),
        F.col("total_hours").asc_nulls_last(), F.col("reg_hours").asc_nulls_last(),
        F.col("ot_hours").asc_nulls_last(), F.col("dt_hours").asc_nulls_last(),
    )


def with_day_totals(lines: DataFrame) -> DataFrame:
    """Day aggregates on every line: first clock-in, last clock-out, hour sums, punch and line counts.

    ``day_lines`` (``m``) counts the day's lines that have a clock-in.
    """
    w = _day()
    return lines.withColumns({
        "first_clock_in": F.min("clock_in").over(w),
        "last_clock_out": F.max("clock_out").over(w),
        "day_total_hours": _exact_sum(F.col("total_hours"), w),
        "day_max_total_hours": F.max("total_hours").over(w),
        "day_paid": _exact_sum(_paid(), w),
        "lunch_punch_count": F.count("lunch_start").over(w),
        "day_lines": F.count("clock_in").over(w),
    })


def timecard_flags(lines: DataFrame, period_start: Column, period_end: Column,
                   workforce: WorkforceRules = WorkforceRules(), pay: PayRules = PayRules()) -> DataFrame:
    """Line, week and day numbers plus in-period, visible, in-scope and per-stop flags.

    ``lines`` carry the directory columns of :func:`resolve_employees`; the
    line's ``hub`` becomes the directory location (the employee's current
    hub). ``line`` numbers the day's lines by clock times and hours;
    ``day_of_week`` is 1 for Sunday to 7 for Saturday.
    """
    df = lines.withColumn("timecard_hub", F.col("hub")).withColumn("hub", F.col("location"))
    flt = F.when(F.col("lunch_time") > 0, F.col("lunch_time")).otherwise(
        F.col("total_hours") - (F.col("reg_hours") + F.col("ot_hours") + F.col("dt_hours"))
    )
    return df.withColumns({
        "paid_hours": _paid(),
        "final_lunch_time": round_half_up(flt, 2),
        "line": F.row_number().over(_day_lines()),
        "week_ending": week_ending(F.col("date")),
        "week_number": week_number(F.col("clock_in")),
        "day_of_week": F.dayofweek("clock_in"),
        "in_period": F.coalesce((F.col("date") >= period_start) & (F.col("date") <= period_end), F.lit(False)),
        "visible": F.coalesce(F.col("total_hours") > 0, F.lit(False)) | F.col("lunch_start").isNotNull(),
        "in_scope": F.coalesce(F.col("department_no").isin(sorted(workforce.in_scope_departments)), F.lit(False)),
        "per_stop_driver": F.coalesce(
            F.col("hub").isin(sorted(pay.per_stop_hubs)) & (F.col("department_no") == workforce.route_driver_department),
            F.lit(False),
        ),
    })


def impute_lunch(lines: DataFrame, gaps: DataFrame) -> DataFrame:
    """Adjusted lunch start and end per line, and a second lunch for long unpunched days.

    ``gaps`` gives each driver-day's ``first_pod_before_break`` (the scan
    before its first long gap). With ``u`` the line's unpaid hours and ``T``
    the day's total hours, the start is the punch when the lunch fits before
    clock-out; NULL for short days, unpunched lines of a day with a punch,
    non-longest lines of an unpunched day, hidden lines and unpunched lines
    followed by a later line more than a quarter hour after; else the radio
    button time, the break-gap scan, or first clock-in + 4:59, whichever
    first fits. The end is start + 30 min on long unpunched days, the
    punched end when it is real, else start + ``u``.
    """
    df = with_day_totals(lines).join(gaps.select(*DAY, "first_pod_before_break"), list(DAY), "left")
    u = _unpaid()
    punch, button, gap = F.col("lunch_start"), F.col("lunch_start_radio_button"), F.col("first_pod_before_break")
    big_t, cnt = F.col("day_total_hours"), F.col("lunch_punch_count")
    next_in = F.lead("clock_in").over(_day_lines())
    default_start = add_hours(F.col("first_clock_in"), DEFAULT_LUNCH_OFFSET_HOURS)

    def fits(t: Column) -> Column:
        return add_hours(t, u) < F.col("clock_out")

    start = (
        F.when(punch.isNotNull() & fits(punch), punch)
        .when(
            (big_t < 6) | (punch.isNull() & (cnt > 0))
            | ((cnt == 0) & ~F.col("total_hours").eqNullSafe(F.col("day_max_total_hours")))
            | ~F.col("visible")
            | (punch.isNull() & (hours_between(F.col("clock_out"), next_in) > 0.25)),
            F.lit(None),
        )
        .when(button.isNotNull() & (button < default_start) & fits(button), button)
        .when(gap.isNotNull() & (gap > F.col("clock_in")) & fits(gap), gap)
        .otherwise(default_start)
    )
    long_unpunched = (big_t > 12.5) & (cnt == 0)
    df = df.withColumn("adj_lunch_start", start.cast("timestamp_ntz"))
    s = F.col("adj_lunch_start")
    end = (
        F.when(s.isNull(), F.lit(None))
        .when(long_unpunched, add_hours(s, HALF_HOUR))
        .when((hours_between(punch, F.col("lunch_end")) > 1 / 60) & (F.col("lunch_end") < F.col("clock_out")), F.col("lunch_end"))
        .otherwise(add_hours(s, u))
    )
    df = df.withColumn("adj_lunch_end", end.cast("timestamp_ntz"))
    df = df.withColumn("adj_lunch_start_2", F.when(long_unpunched, add_hours(F.col("adj_lunch_end"), 4)).cast("timestamp_ntz"))
    df = df.withColumn("adj_lunch_end_2", add_hours(F.col("adj_lunch_start_2"), HALF_HOUR))
    driver = Window.partitionBy("final_name")
    return df.withColumn("include_2nd_lunch_on_timecard", F.count("adj_lunch_start_2").over(driver) > 0)


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Merge in-scope lines that share all identity and time columns, summing their measures.

    NULL keys form their own groups. ``date`` becomes the clock-in date
    (the timecard date when clock-in is missing) and day totals are
    recomputed on the merged lines. Per-person columns (rates, flags) are
    functionally dependent on the name and carried along.
    """
    carried = (
        "pay_rate_1", "base_rate", "location", "timecard_hub", "per_stop_driver", "in_period", "visible",
        "adj_lunch_start_2", "adj_lunch_end_2", "include_2nd_lunch_on_timecard",
        "lunch_start_radio_button", "first_pod_before_break",
    )
    merged = lines.where(F.col("in_scope")).groupBy(*CONSOLIDATION_KEYS).agg(
        F.min("date").alias("_date"),
        *[F.coalesce(_exact_sum(F.col(m)), F.lit(0.0)).alias(m) for m in CONSOLIDATION_MEASURES],
        *[F.first(c, ignorenulls=True).alias(c) for c in carried],
    )
    merged = merged.withColumn("date", F.coalesce(F.to_date("clock_in"), F.col("_date"))).drop("_date")
    merged = merged.withColumn("week_ending", week_ending(F.col("date"))).withColumn("day_of_week", F.dayofweek("date"))
    merged = merged.withColumn("paid_hours", _paid())
    return with_day_totals(merged)


def summary_day(summary: DataFrame) -> DataFrame:
    """Daily summary rows summed per driver-day, with the day's summary scan ladders."""
    ladders = [F.min(f"first_pod_{i}").alias(f"sdd_first_pod_{i}") for i in range(1, LADDER + 1)] + [
        F.max(f"last_pod_{i}").alias(f"sdd_last_pod_{i}") for i in range(1, LADDER + 1)
    ]
    return summary.groupBy(F.col("driver_name").alias("final_name"), F.col("delivery_date").alias("date")).agg(
        F.sum("packages").alias("sdd_packages"),
        F.sum("stops").alias("sdd_stops"),
        F.sum("service_amount").alias("sdd_service_amount"),
        F.sum("amount_charged").alias("sdd_amount_charged"),
        F.sum("signature_time_deduction").alias("sdd_signature_time_deduction"),
        F.sum("signature_time_deductions_taken").alias("sdd_signature_time_deductions_taken"),
        F.avg("on_time").alias("on_time_percent"),
        *ladders,
    )


def weekly_codes(summary: DataFrame) -> DataFrame:
    """The first driver code of each driver's pay week in the daily summary."""
    return summary.groupBy(
        F.col("driver_name").alias("final_name"), week_ending(F.col("delivery_date")).alias("week_ending")
    ).agg(F.min_by("driver_code", F.struct("delivery_date", "driver_code")).alias("weekly_driver_code"))


def detail_day(detail: DataFrame) -> DataFrame:
    """Piece-pay detail summed per driver-day, with its code, first scan name and sorted scan times.

    ``detail_times`` holds the day's distinct scan times in order; one
    driver's day of scans is small, so the array is bounded.
    """
    return detail.groupBy(F.col("driver_name").alias("final_name"), F.col("delivery_date").alias("date")).agg(
        F.sum("final_stop_count").alias("day_final_stop_count"),
        F.sum("stop_count_old_model").alias("day_stop_count_old_model"),
        F.sum("full_stop_rate").alias("day_full_stop_rate"),
        F.sum("premium_stops").alias("day_premium_stops"),
        F.sum("discounted_stops").alias("day_discounted_stops"),
        F.sum("amount_charged").alias("day_amount_charged"),
        F.sum("package_count").alias("day_package_count"),
        F.max("driver_code").alias("day_driver_code"),
        F.min_by("pod_name", F.struct("delivery_time", "pod_name")).alias("first_pod_name"),
        F.array_sort(F.collect_set("delivery_time")).alias("detail_times"),
    )


def _looked_up(pairs, kind: str, *keys: Column) -> Column:
    """The value that ``pairs`` list for the first of ``keys`` they have; NULL if none."""
    if not pairs:
        return F.lit(None).cast(kind)
    listed = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return F.coalesce(*[F.try_element_at(listed, k) for k in keys]).cast(kind)


def assign_pay_type(lines: DataFrame, day_detail: DataFrame, day_summary: DataFrame, codes: DataFrame,
                    workforce: WorkforceRules = WorkforceRules(), pay: PayRules = PayRules()) -> DataFrame:
    """Driver code, hub stop rate and ``PS`` or ``PRODUCTIVITY`` pay type per line.

    The code is the day's largest detail code, else the week's first
    summary code, else the hub. The rate is looked up by the code's first
    three characters (0 when unlisted); ``PS`` needs a positive rate and
    the route-driver department.
    """
    df = lines.join(day_summary, list(DAY), "left").join(day_detail, list(DAY), "left").join(
        codes, ["final_name", "week_ending"], "left"
    )
    df = df.withColumn("driver_code", F.coalesce("day_driver_code", "weekly_driver_code", "hub"))
    rate = _looked_up(pay.hub_stop_rates, "double", F.substring("driver_code", 1, 3))
    df = df.withColumn("rate_for_hub", F.coalesce(rate, F.lit(0.0)))
    ps = (F.col("rate_for_hub") > 0) & F.coalesce(F.col("department_no") == workforce.route_driver_department, F.lit(False))
    return df.withColumn("pay_type", F.when(ps, F.lit("PS")).otherwise(F.lit("PRODUCTIVITY")))


def prorate_lines(lines: DataFrame) -> DataFrame:
    """Split the day's delivery measures equally over its ``m`` lines.

    Summary measures and amounts are rounded to cents again after the
    split; detail stop counts are not. ``full_stop_rate`` is split only when
    the day value exceeds 1, else 0. ``combined_stops`` is the detail stop
    count for PS lines, else the summary stop count; packages and charged
    amounts follow the pay type in the same way.
    """
    m = F.col("day_lines")

    def split(c: str, again: bool) -> Column:
        v = F.coalesce(F.try_divide(round_half_up(F.col(c), 2), m.cast("double")), F.lit(0.0))
        return round_half_up(v, 2) if again else v

    splits = {
        out: split(src, again)
        for out, src, again in (
            ("stop_count", "sdd_stops", True),
            ("final_stop_count", "day_final_stop_count", False),
            ("stop_count_old_model", "day_stop_count_old_model", False),
            ("premium_stops", "day_premium_stops", False),
            ("discounted_stops", "day_discounted_stops", False),
            ("amount_charged", "day_amount_charged", True),
            ("package_count", "day_package_count", True),
            ("sdd_packages_line", "sdd_packages", True),
            ("sdd_amount_charged_line", "sdd_amount_charged", True),
            ("sdd_signature_time_deduction_line", "sdd_signature_time_deduction", True),
            ("sdd_signature_time_deductions_taken_line", "sdd_signature_time_deductions_taken", True),
        )
    }
    full = F.when(F.col("day_full_stop_rate") > 1, F.try_divide(F.col("day_full_stop_rate"), m.cast("double")))
    splits["full_stop_rate"] = F.coalesce(full, F.lit(0.0))
    df = lines.withColumns(splits)
    ps = F.col("pay_type") == "PS"
    return df.withColumns({
        "combined_stops": F.when(ps, F.col("final_stop_count")).otherwise(F.col("stop_count")),
        "package_count": F.when(ps, F.col("package_count")).otherwise(F.col("sdd_packages_line")),
        "amount_charged": F.when(ps, F.col("amount_charged")).otherwise(F.col("sdd_amount_charged_line")),
    })


def piece_rate_pay(lines: DataFrame, pay: PayRules = PayRules()) -> DataFrame:
    """Per-stop day pay from the day's full, premium and discounted stops, plus route supplements.

    ``total_production_pay = R(rate*full + (rate+1)*premium + U(rate/2)*discounted)``
    on day sums (NULL without detail), repeated on each line. A driver
    holding a supplement code earns its amount on lines whose split
    ``full_stop_rate`` exceeds 1.
    """
    rate = F.col("rate_for_hub")
    base = round_half_up(
        rate * F.col("day_full_stop_rate") + (rate + 1) * F.col("day_premium_stops")
        + round_up(rate * 0.5, 2) * F.col("day_discounted_stops"),
        2,
    )
    driver = Window.partitionBy("final_name")
    code = F.col("driver_code")
    df = lines.withColumn("_sup", _looked_up(pay.route_supplements, "double", code, F.substring(code, 1, 3)))
    df = df.withColumn("route_supplemental_pay", F.max("_sup").over(driver)).drop("_sup")
    bonus = F.when(F.col("full_stop_rate") > 1, F.coalesce(F.col("route_supplemental_pay"), F.lit(0.0))).otherwise(F.lit(0.0))
    return df.withColumn("total_production_pay", base + bonus)


def lunch_windows(lines: DataFrame) -> DataFrame:
    """First and second lunch intervals and lengths per line.

    ``min_starting_lunch_time`` / ``min_ending_lunch_time`` are the day's
    earliest adjusted lunch over lines with a lunch. A one-hour lunch on a
    single-line day without a usable punch is split: 30 minutes at the
    earliest start and 30 more from clock-in + 10:29.
    """
    has = F.col("adj_lunch_start").isNotNull() & (F.col("final_lunch_time") > 0)
    w = _day()
    df = lines.withColumn("min_starting_lunch_time", F.min(F.when(has, F.col("adj_lunch_start"))).over(w))
    df = df.withColumn("min_ending_lunch_time", F.min(F.when(has, F.col("adj_lunch_end"))).over(w))
    punch_gap = round_half_up(hours_between(F.col("lunch_start"), F.col("clock_out")), 2)
    split = (F.col("final_lunch_time") == 1) & (F.col("day_lines") == 1) & (F.col("lunch_start").isNull() | (punch_gap == 0))
    df = df.withColumn("split_lunch", F.coalesce(split, F.lit(False)))
    df = df.withColumn(
        "min_ending_lunch_time",
        F.when(F.col("split_lunch"), add_hours(F.col("min_starting_lunch_time"), HALF_HOUR)).otherwise(F.col("min_ending_lunch_time")),
    )
    own = (F.col("day_lines") > 1) & (F.col("final_lunch_time") > 0)
    df = df.withColumn(
        "first_lunch_starting_time",
        F.when(F.col("adj_lunch_start").isNotNull() & own, F.col("adj_lunch_start"))
        .when(F.col("adj_lunch_start").isNotNull(), F.col("min_starting_lunch_time")),
    ).withColumn(
        "first_lunch_ending_time",
        F.when(F.col("adj_lunch_end").isNotNull() & own, F.col("adj_lunch_end"))
        .when(F.col("adj_lunch_end").isNotNull(), F.col("min_ending_lunch_time")),
    )
    start2 = F.when(F.col("split_lunch"), add_hours(F.col("clock_in"), SPLIT_LUNCH_OFFSET_HOURS))
    df = df.withColumn("second_lunch_starting_time", start2.cast("timestamp_ntz"))
    df = df.withColumn("second_lunch_ending_time", add_hours(F.col("second_lunch_starting_time"), HALF_HOUR))
    t1 = F.when(F.col("second_lunch_starting_time").isNull(), F.col("final_lunch_time")).otherwise(
        hours_between(F.col("first_lunch_starting_time"), F.col("first_lunch_ending_time"))
    )
    t2 = F.coalesce(hours_between(F.col("second_lunch_starting_time"), F.col("second_lunch_ending_time")), F.lit(0.0))
    return df.withColumn("time_of_first_lunch", round_half_up(t1, 2)).withColumn("time_of_second_lunch", round_half_up(t2, 2))


def pod_ladder(lines: DataFrame) -> DataFrame:
    """First and last ten scan times per line: the day's distinct detail times for PS, else the summary ladders.

    Adds arrays ``first_pods`` (earliest first) and ``last_pods`` (latest
    first), each of exactly ten elements padded with NULL.
    """
    times = F.coalesce(F.col("detail_times"), F.array().cast("array<timestamp_ntz>"))
    detail_first = pad_array(F.slice(times, 1, LADDER), LADDER, False)
    detail_last = pad_array(F.slice(F.reverse(times), 1, LADDER), LADDER, False)
    sdd_first = F.array(*[F.col(f"sdd_first_pod_{i}") for i in range(1, LADDER + 1)])
    sdd_last = F.array(*[F.col(f"sdd_last_pod_{i}") for i in range(1, LADDER + 1)])
    ps = F.col("pay_type") == "PS"
    return lines.withColumn("first_pods", F.when(ps, detail_first).otherwise(sdd_first)).withColumn(
        "last_pods", F.when(ps, detail_last).otherwise(sdd_last)
    )


def _first_at_or_after(arr: Column, bound: Column) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x >= bound), F.lit(1))


def _first_after(arr: Column, bound: Column) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x > bound), F.lit(1))


def delivery_window(lines: DataFrame) -> DataFrame:
    """Effective first (``first_pod_to_use``), last (``last_pod_to_use``) and second-to-last scan per line.

    The first scan is replaced by a later one when it falls inside the
    lunch, when the day's second scan came an hour (0.65 h for a scan named
    ``86``) after it, or when it precedes the first clock-in; the last scan
    is capped at the last clock-out. Equal first and last scans leave the
    window empty.
    """
    times = F.coalesce(F.col("detail_times"), F.array().cast("array<timestamp_ntz>"))
    ps = F.col("pay_type") == "PS"
    first, last = F.col("first_pods")[0], F.col("last_pods")[0]
    fin = F.col("first_clock_in")
    second = F.when(ps, F.col("first_pods")[1]).otherwise(_first_at_or_after(F.slice(F.col("first_pods"), 2, LADDER - 1), fin))
    df = lines.withColumn("first_pod", first).withColumn("last_pod", last).withColumn("second_pod", second)
    f, lp, sp = F.col("first_pod"), F.col("last_pod"), F.col("second_pod")
    df = df.withColumn(
        "last_pod_to_use",
        F.when(f == lp, F.lit(None)).when(lp > F.col("last_clock_out"), F.col("last_clock_out")).otherwise(lp),
    )
    gap = round_half_up(hours_between(f, sp), 2)
    # The name is that of the day's first detail scan, which need not be the line's first scan.
    named_86 = (F.col("first_pod_name") == "86") & (floor_minute(F.try_element_at(times, F.lit(1))) == floor_minute(f))
    in_lunch = (F.col("min_starting_lunch_time") < f) & (f < F.col("min_ending_lunch_time"))
    after_lunch = F.when(ps, _first_after(times, floor_minute(F.col("min_ending_lunch_time")))).otherwise(sp)
    df = df.withColumn(
        "first_pod_to_use",
        F.when((f == lp) | (f.isNull() & lp.isNull()), F.lit(None))
        .when(in_lunch, after_lunch)
        .when((gap >= 1) | ((gap >= 0.65) & named_86), sp)
        .when(f >= fin, f)
        .otherwise(_first_after(times, fin)),
    )
    before_last = F.try_element_at(F.filter(times, lambda x: x < F.col("last_pod_to_use")), F.lit(-1))
    non_ps = F.coalesce(_first_at_or_after(F.slice(F.col("last_pods"), 2, LADDER - 2), fin), F.col("last_pods")[LADDER - 1])
    return df.withColumn("second_to_last_pod", F.when(ps, before_last).otherwise(non_ps))


def side_job_reductions(lines: DataFrame) -> DataFrame:
    """Hours of side jobs inside the delivery window without scans, removed from production (PS only).

    For sorting, pickup/drop-off, line haul and maintenance, a PS line's job
    time counts when the job lies within [first, last] scan to use and no
    detail scan of the day falls inside the job (ends included).
    """
    times = F.coalesce(F.col("detail_times"), F.array().cast("array<timestamp_ntz>"))
    df = lines
    total = F.lit(0.0)
    for j in JOBS:
        s, e, t = F.col(f"{j}_start"), F.col(f"{j}_end"), F.col(f"{j}_time")
        scanned = F.exists(times, lambda x: (x >= s) & (x <= e))
        cut = (
            F.when((F.coalesce(t, F.lit(0.0)) == 0) | (F.col("pay_type") == "PRODUCTIVITY"), F.lit(0.0))
            .when(s.isNotNull() & scanned, F.lit(0.0))
            .when((s >= F.col("first_pod_to_use")) & (e <= F.col("last_pod_to_use")), t)
            .otherwise(F.lit(0.0))
        )
        df = df.withColumn(f"{j}_time_reduction", cut)
        total = total + F.col(f"{j}_time_reduction")
    return df.withColumn("side_job_reduction", total)


def delivery_hours(lines: DataFrame) -> DataFrame:
    """Hours of the line inside its delivery window, less the lunches taken inside it (``delivery_time``)."""
    fp, lp = F.col("first_pod_to_use"), F.col("last_pod_to_use")
    cin, cout = F.col("clock_in"), F.col("clock_out")
    s1, e1, t1 = F.col("first_lunch_starting_time"), F.col("first_lunch_ending_time"), F.col("time_of_first_lunch")
    s2, e2, t2 = F.col("second_lunch_starting_time"), F.col("second_lunch_ending_time"), F.col("time_of_second_lunch")
    no_hours = F.coalesce(F.col("total_hours"), F.lit(0.0)) == 0
    outside = fp.isNull() | (fp >= cout) | (cin >= lp)
    a = (
        F.when(no_hours | outside, F.lit(0.0))
        .when(fp >= cin, hours_between(fp, F.least(lp, cout)))
        .otherwise(hours_between(F.greatest(fp, cin), lp))
    )
    b = (
        F.when(s1.isNull() | (t1 == 0) | outside, F.lit(0.0))
        .when((s1 >= fp) & (e1 <= lp) & (t2 == 0), t1)
        .when((s1 >= fp) & (e2 <= lp) & (t2 > 0), t1 + t2)
        .when((fp < s1) & (s1 < lp), hours_between(s1, F.least(lp, e1)))
        .otherwise(F.lit(0.0))
    )
    c = (
        F.when((s1 >= fp) & (e2 <= lp) & (t2 > 0), F.lit(0.0))
        .when((t2 > 0) & (fp < s2) & (s2 < lp), hours_between(s2, F.least(lp, e2)))
        .otherwise(F.lit(0.0))
    )
    return lines.withColumn("delivery_time", _cents(a) - _cents(b) - _cents(c))


def rest_break_time(lines: DataFrame) -> DataFrame:
    """Rest breaks earned per line (one per four paid hours over the day) and their hours.

    ``total_break_time`` is non-production when the day's piece pay is
    missing or at most the hub rate, else production.
    """
    w = _day_lines()
    running = F.sum(_paid().cast("decimal(30,6)")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    c = F.when(running < 2, F.lit(0)).otherwise(F.round(F.round(running, 2) / F.lit(4), 0)).cast("int")
    df = lines.withColumn("_c", c)
    df = df.withColumn("breaks", (F.col("_c") - F.lag("_c", 1, 0).over(w)).cast("int")).drop("_c")
    df = df.withColumn("total_break_time", round_half_up(F.col("breaks") / F.lit(6.0), 2))
    non_prod = F.col("total_production_pay").isNull() | (F.col("total_production_pay") <= F.col("rate_for_hub"))
    return df.withColumn("break_is_production", ~non_prod)


def allocate_hours(lines: DataFrame) -> DataFrame:
    """Hours before and after delivery, production and non-production totals and regular production time."""
    lp, cin, cout = F.col("last_pod_to_use"), F.col("clock_in"), F.col("clock_out")
    paid = F.col("paid_hours")
    s1, e1, t1 = F.col("first_lunch_starting_time"), F.col("first_lunch_ending_time"), F.col("time_of_first_lunch")
    no_hours = F.coalesce(F.col("total_hours"), F.lit(0.0)) == 0
    a = (
        F.when((F.col("combined_stops") <= 1) | no_hours | (floor_minute(lp) >= cout), F.lit(0.0))
        .when(lp.isNull() | (cin > lp), paid)
        .otherwise(hours_between(lp, cout))
    )
    b = (
        F.when((no_hours & (t1 == 0)) | e1.isNull() | (cin > lp) | (lp >= cout), F.lit(0.0))
        .when((s1 >= lp) & (e1 <= cout), t1)
        .when(s1 >= lp, hours_between(s1, F.least(e1, cout)))
        .when((s1 < lp) & (lp < e1), hours_between(lp, F.least(e1, cout)))
        .otherwise(F.lit(0.0))
    )
    df = lines.withColumn("after_delivery", _cents(a) - _cents(b))
    df = df.withColumn("before_delivery", paid - F.col("delivery_time") - F.col("after_delivery"))
    df = df.withColumn("total_delivery_time", F.col("delivery_time") - F.col("side_job_reduction"))
    df = df.withColumn(
        "total_non_productive_time", F.col("before_delivery") + F.col("after_delivery") + F.col("side_job_reduction")
    )
    brk = F.col("total_break_time")
    prod_brk = F.when(F.col("break_is_production"), brk).otherwise(F.lit(0.0))
    df = df.withColumn("total_delivery_time_wo_breaks", F.col("total_delivery_time") - prod_brk)
    df = df.withColumn("total_non_productive_time_wo_breaks", F.col("total_non_productive_time") - (brk - prod_brk))
    reg, dlv, before = _num("reg_hours"), F.col("delivery_time"), F.col("before_delivery")
    rpt = F.when((dlv == 0) | (reg == 0) | (before >= reg), F.lit(0.0)).otherwise(F.least(dlv, reg - before))
    df = df.withColumn("regular_production_time", round_half_up(rpt, 2))
    return df.withColumn("regular_non_productive_time", reg - F.col("regular_production_time"))


def stops_per_hour(lines: DataFrame) -> DataFrame:
    """Estimated and final stops per delivery hour of each driver-day, on every line of the day."""
    w = _day()
    est = safe_ratio(
        round_half_up(F.sum("stop_count").over(w), 2),
        round_half_up(F.sum("delivery_time").over(w) - F.sum("sdd_signature_time_deduction_line").over(w), 2),
    )
    final = safe_ratio(F.sum("final_stop_count").over(w), F.sum("total_delivery_time").over(w))
    return lines.withColumn("stops_per_hour_est_productivity", round_half_up(est, 2)).withColumn(
        "final_stops_per_hour", round_half_up(final, 2)
    )


def minimum_rate_top_up(lines: DataFrame) -> DataFrame:
    """Raise per-stop pay to the employee's hourly rate over production hours.

    ``eff = R3(R(pay) / R(day production hours))``; PS lines whose rate
    rounds below the hourly rate ``n`` get ``U(prod * (n - eff))`` more.
    """
    n = F.col("pay_rate_1")
    prod = F.col("total_delivery_time_wo_breaks")
    day_prod = F.sum(prod).over(_day())
    eff = round_half_up(safe_ratio(round_half_up(F.col("total_production_pay"), 2), round_half_up(day_prod, 2)), 3)
    df = lines.withColumn("effective_production_rate_per_day", eff)
    short = (F.col("pay_type") == "PS") & (round_half_up(F.col("effective_production_rate_per_day"), 2) < n)
    adj = F.when(short, round_up(prod * (n - F.col("effective_production_rate_per_day")), 2)).otherwise(F.lit(0.0))
    df = df.withColumn("adjustment_for_non_productive_rate", F.coalesce(adj, F.lit(0.0)))
    df = df.withColumn(
        "total_route_compensation",
        round_half_up(F.col("effective_production_rate_per_day") * prod, 2) + F.col("adjustment_for_non_productive_rate"),
    )
    return df.withColumn("total_non_production_pay_wo_breaks", round_half_up(n * F.col("total_non_productive_time_wo_breaks"), 2))


def per_stop_earnings(lines: DataFrame) -> DataFrame:
    """Weekly wage-statement rate, regular rate and gross pay of per-stop lines (0 for others)."""
    wk = Window.partitionBy("final_name", "week_ending")
    route, other = F.sum("total_route_compensation").over(wk), F.sum("total_non_production_pay_wo_breaks").over(wk)
    prod, paid, brk = F.sum("total_delivery_time_wo_breaks").over(wk), F.sum("paid_hours").over(wk), F.sum("total_break_time").over(wk)
    df = lines.withColumn("effective_production_rate_for_wage_statement", round_up(safe_ratio(route, prod), 2))
    df = df.withColumn("regular_rate_calculation", round_half_up(safe_ratio(route + other, paid - brk), 2))
    rr = F.col("regular_rate_calculation")
    gross = round_half_up(
        F.col("total_route_compensation") + F.col("total_non_production_pay_wo_breaks") + rr * F.col("total_break_time")
        + _num("ot_hours") * round_half_up(rr * 0.5, 2) + _num("dt_hours") * rr,
        2,
    )
    return df.withColumn("gross_earnings", F.when(F.col("pay_type") == "PS", gross).otherwise(F.lit(0.0)))


def productivity_rate(lines: DataFrame, pay: PayRules = PayRules()) -> DataFrame:
    """Hourly productivity rate from the day's estimated stops per hour and the department's tiers.

    A department's tiers form one array, from which the line takes the tier
    that holds its estimate; the upper end counts for the estimate in cents. The
    rate is the base rate plus the tier's increment (0 without a tier).
    PRODUCTIVITY lines get the tier's earnings code.
    """
    sph = F.col("stops_per_hour_est_productivity")

    def holds(tier: Column) -> Column:
        return (sph >= tier["floor"]) & (tier["ceiling"].isNull() | (F.round(sph, 2) < tier["ceiling"]))

    tier = F.lit(None).cast("struct<floor: double, ceiling: double, increment: double, earnings_code: int>")
    for department in sorted({t.department for t in pay.tiers}):
        own = [
            F.struct(F.lit(float(t.floor)).alias("floor"), F.lit(t.ceiling).cast("double").alias("ceiling"), F.lit(float(t.increment)).alias("increment"), F.lit(t.earnings_code).cast("int").alias("earnings_code"))
            for t in pay.tiers if t.department == department
        ]
        tier = F.when(F.col("department_no") == department, F.try_element_at(F.filter(F.array(*own), holds), F.lit(1))).otherwise(tier)
    df = lines.withColumn("_tier", tier)
    df = df.withColumn("cumulative_increment", F.coalesce("_tier.increment", F.lit(0.0)))
    df = df.withColumn("production_rate", F.col("base_rate") + F.col("cumulative_increment"))
    return df.withColumn("earnings_code", F.when(F.col("pay_type") == "PRODUCTIVITY", F.col("_tier.earnings_code"))).drop("_tier")


def productivity_earnings(lines: DataFrame) -> DataFrame:
    """Weekly blended rate and gross pay of hourly productivity lines; ``combined_gross_earnings`` for all."""
    n, p = F.col("pay_rate_1"), F.col("production_rate")
    df = lines.withColumn("daily_amount", p * F.col("total_delivery_time") + n * F.col("total_non_productive_time"))
    wk = Window.partitionBy("final_name", "week_ending")
    df = df.withColumn("weekly_regular_rate_prod", round_half_up(safe_ratio(F.sum("daily_amount").over(wk), F.sum("paid_hours").over(wk)), 2))
    w = F.col("weekly_regular_rate_prod")
    gross = (
        round_half_up(n * F.col("regular_non_productive_time"), 2) + round_half_up(p * F.col("regular_production_time"), 2)
        + round_half_up(w * 1.5, 2) * _num("ot_hours") + round_half_up(w * 2 * _num("dt_hours"), 2)
    )
    df = df.withColumn("gross_earnings_prod", F.when(F.col("pay_type") == "PRODUCTIVITY", gross).otherwise(F.lit(0.0)))
    return df.withColumn(
        "combined_gross_earnings",
        F.when(F.col("pay_type") == "PS", F.col("gross_earnings")).otherwise(F.col("gross_earnings_prod")),
    )


def overtime_costs(lines: DataFrame) -> DataFrame:
    """Split overtime and double time into production and non-production hours and cost them."""
    after, ot, dt = F.col("after_delivery"), _num("ot_hours"), _num("dt_hours")
    dt_non = F.when((after == 0) | (dt == 0), F.lit(0.0)).otherwise(F.least(after, dt))
    df = lines.withColumn("dt_non_production", dt_non)
    dn = F.col("dt_non_production")
    ot_non = (
        F.when(ot == 0, F.lit(0.0))
        .when((dn < after) & (after < ot + dt), after - dn)
        .when(after >= ot + dt, ot)
        .otherwise(F.lit(0.0))
    )
    df = df.withColumn("ot_non_production", ot_non)
    on = F.col("ot_non_production")
    df = df.withColumn("ot_production", F.when((ot != 0) & (F.col("delivery_time") > ot), ot - on).otherwise(F.lit(0.0)))
    df = df.withColumn("dt_production", F.when(on > 0, F.lit(0.0)).otherwise(dt - dn))
    n, eff, rr, w = F.col("pay_rate_1"), F.col("effective_production_rate_per_day"), F.col("regular_rate_calculation"), F.col("weekly_regular_rate_prod")
    ps = F.col("pay_type") == "PS"

    def cost(prod: str, non: str, hours: Column, k: float, mult: float) -> Column:
        ps_cost = F.least(n, eff) * F.col(prod) + n * F.col(non) + hours * rr * k
        return F.when(ps, ps_cost).otherwise(hours * w * mult)

    df = df.withColumn("ot_cost", cost("ot_production", "ot_non_production", ot, 0.5, 1.5))
    return df.withColumn("dt_cost", cost("dt_production", "dt_non_production", dt, 1.0, 2.0))


def off_clock_pods(lines: DataFrame, workforce: WorkforceRules = WorkforceRules()) -> DataFrame:
    """Deepest ladder position before the first clock-in and after the last clock-out, with a message.

    Depths reach 9 and none gives -1. Scans count strictly outside the shift,
    but the last one also at the clock-out. Ten scans outside the shift flag
    route drivers and relief rovers: before clock-in first, else after clock-out.
    """
    first, last = F.col("first_pods"), F.col("last_pods")
    fin, lout = F.col("first_clock_in"), F.col("last_clock_out")

    def depth(arr: Column, outside) -> Column:
        hits = [F.when(outside(arr[i], i), F.lit(i + 1)) for i in range(LADDER - 1)]
        return F.coalesce(F.greatest(*hits), F.lit(-1))

    before = depth(first, lambda x, i: x < fin)
    after = depth(last, lambda x, i: (x >= lout) if i == 0 else (x > lout))
    df = lines.withColumn("pods_before_clock_in", before).withColumn("pods_after_clock_out", after)
    relief = F.coalesce(F.lower(F.col("job_title")).contains("relief"), F.lit(False))
    eligible = (F.col("department_no") == workforce.route_driver_department) | (
        (F.col("department_no") == workforce.rover_department) & relief
    )
    msg = (
        F.when(eligible & (first[LADDER - 1] < fin), F.lit("Deliveries Before Clock-In"))
        .when(eligible & (last[LADDER - 1] > lout), F.lit("Deliveries After Clock-Out"))
    )
    return df.withColumn("pod_errors", msg)


def lunch_errors(lines: DataFrame, excepted: DataFrame | None = None) -> DataFrame:
    """Lunch audit message per line: missing, excessive, high, short lunch, else scans during lunch.

    ``x`` is the day's unpaid hours. On days over six hours a missing punch
    is reported first; excepted driver-days skip the excessive and high checks.
    """
    df = lines.withColumn("_x", F.col("day_total_hours") - F.col("day_paid"))
    if excepted is not None:
        exc = excepted.select(*DAY).distinct().withColumn("_exc", F.lit(True))
        df = df.join(exc, list(DAY), "left")
    else:
        df = df.withColumn("_exc", F.lit(None).cast("boolean"))
    x = F.col("_x")
    xt = short_decimal_text(x)
    ok = F.col("_exc").isNull()
    long_day = F.col("day_total_hours") > 6
    msg = (
        F.when(long_day & (F.col("lunch_punch_count") == 0), F.lit("Missing Lunch Subfunction"))
        .when(long_day & ok & (x > 4), F.concat(F.lit("Excessive Lunch Break: "), xt, F.lit(" hours - Must Fix")))
        .when(long_day & ok & (x > 1), F.concat(F.lit("High Lunch Break: "), xt, F.lit(" hours - Please Confirm")))
        .when(long_day & (round_half_up(x, 2) < 0.5), F.concat(F.lit("Short Lunch Break: "), xt, F.lit(" hours")))
        .when(F.col("lunch_pod_count") > 0, F.concat(F.lit("PODs During Lunch: "), F.col("lunch_pod_count").cast("int").cast("string")))
    )
    return df.withColumn("lunch_errors", msg).drop("_x", "_exc")


def stops_without_hours(summary: DataFrame, lines: DataFrame, people: DataFrame,
                        workforce: WorkforceRules = WorkforceRules()) -> DataFrame:
    """Driver-days with enough summary stops and no clock-in, for active in-scope staff.

    ``people`` has one directory row per ``final_name`` with status,
    department, title and location.
    """
    day = summary_day(summary).select(*DAY, "sdd_stops", "sdd_first_pod_1", "sdd_first_pod_2", "sdd_first_pod_10",
                                      "sdd_last_pod_10", "sdd_last_pod_2", "sdd_last_pod_1")
    clocked = lines.where(F.col("clock_in").isNotNull()).select(*DAY).distinct()
    relief = F.coalesce(F.lower(F.col("job_title")).contains("relief"), F.lit(False))
    staff = people.where(
        (F.col("employee_status") == "A")
        & (F.col("department_no").isin(workforce.courier_department, workforce.route_driver_department)
           | ((F.col("department_no") == workforce.rover_department) & relief))
    )
    out = day.where(F.col("sdd_stops") >= workforce.stops_without_hours_min).join(clocked, list(DAY), "left_anti")
    out = out.join(staff.select("final_name", "location"), "final_name", "inner")
    return out.select(
        F.col("final_name").alias("name"), F.col("location").alias("hub"), "date",
        *[c for c in day.columns if c.startswith("sdd_") and c != "sdd_stops"],
        F.concat(F.col("sdd_stops").cast("long").cast("string"), F.lit(" stops but no hours")).alias("pod_errors"),
        F.col("date").cast("timestamp_ntz").alias("clock_in"),
    )


def _weekday() -> Column:
    return F.dayofweek("date").between(2, 6)


def weekday_statistics(lines: DataFrame) -> DataFrame:
    """Driving days and each driver's weekday mean and deviation of stops and productivity.

    ``driving_days`` is ``R(1/m)`` on lines with stops (or split full-rate
    stops) above 1. Over a driver's Monday-Friday lines of the period the
    mean stops are rounded to whole stops and deviations are
    ``R(sqrt(sum of squares / driving days))``; squares are taken per line,
    a split day's stops scaled back by ``m``. ``delivery_days_per_week``
    counts the driver's dates in the pay week.
    """
    m = F.col("day_lines")
    drives = (F.col("stop_count") > 1) | (F.col("full_stop_rate") > 1)
    df = lines.withColumn(
        "driving_days", F.when(drives, round_half_up(F.try_divide(F.lit(1.0), m.cast("double")), 2)).otherwise(F.lit(0.0))
    )
    wd = _weekday()
    driver = Window.partitionBy("final_name")

    def wsum(c: Column) -> Column:
        return F.sum(F.when(wd, c)).over(driver)

    days = wsum(F.col("driving_days"))
    df = df.withColumn("avg_stops_weekday", round_half_up(safe_ratio(wsum(F.col("combined_stops")), days), 0))
    sq_stops = F.pow(F.col("combined_stops") * m - F.col("avg_stops_weekday"), 2)
    df = df.withColumn("squared_difference_stops", F.when(wd, sq_stops).otherwise(F.lit(0.0)))
    df = df.withColumn("stops_standard_deviation", round_half_up(F.sqrt(safe_ratio(wsum(F.col("squared_difference_stops")), days)), 2))
    df = df.withColumn(
        "avg_productivity_weekday", round_half_up(safe_ratio(wsum(F.col("combined_stops")), wsum(F.col("total_delivery_time"))), 2)
    )
    sph = F.when(F.col("pay_type") == "PS", F.col("final_stops_per_hour")).otherwise(F.col("stops_per_hour_est_productivity"))
    df = df.withColumn("squared_difference", F.when(wd, F.pow(sph - F.col("avg_productivity_weekday"), 2)).otherwise(F.lit(0.0)))
    df = df.withColumn(
        "productivity_standard_deviation", round_half_up(F.sqrt(safe_ratio(wsum(F.col("squared_difference")), days)), 2)
    )
    df = df.withColumn("include_in_production_summary", (F.col("combined_stops") > 0) & F.col("in_period"))
    week = Window.partitionBy("final_name", "week_ending")
    return df.withColumn("delivery_days_per_week", F.size(F.collect_set("date").over(week)))


def sort_labor(lines: DataFrame) -> DataFrame:
    """Morning, route, evening and weekend sort hours and costs, and driving-only time around delivery.

    Needs the hour allocation, pay and :func:`weekday_statistics` columns.
    Sort hours are costed at the hourly rate; weekend sort costs the day's
    gross pay.
    """
    m, fp, lp = F.col("day_lines"), F.col("first_pod_to_use"), F.col("last_pod_to_use")
    sort_t, paid, n = _num("sorting_time"), F.col("paid_hours"), F.col("pay_rate_1")
    morning = (
        F.when((m > 1) & (F.col("clock_out") < fp), paid)
        .when((m > 1) & (sort_t > 0) & (F.col("sorting_end") < fp), sort_t)
        .otherwise(F.lit(0.0))
    )
    df = lines.withColumn("morning_warehouse_sort", _cents(morning))
    before_only = (
        F.when((m == 1) & (F.col("total_delivery_time") > 0.5), F.col("before_delivery"))
        .when(F.col("final_stop_count") > 1, F.col("before_delivery") - F.col("morning_warehouse_sort"))
        .otherwise(F.lit(0.0))
    )
    df = df.withColumn("time_before_delivery_driving_only", before_only)
    df = df.withColumn(
        "time_after_delivery_driving_only", F.when(F.col("total_delivery_time") > 0.5, F.col("after_delivery")).otherwise(F.lit(0.0))
    )
    no_route = (F.col("morning_warehouse_sort") > 0) | fp.isNull() | (_num("total_hours") == 0) | (F.col("clock_in") > fp)
    df = df.withColumn("route_sort", F.when(no_route, F.lit(0.0)).otherwise(_cents(hours_between(F.col("clock_in"), fp) * 0.5)))
    early = (m == 1) & (F.date_format("clock_in", "HH:mm:ss") <= F.lit("04:30:00"))
    df = df.withColumn("additional_morning_warehouse_sort", F.when(early, F.col("route_sort") * 0.5).otherwise(F.lit(0.0)))
    df = df.withColumn(
        "final_additional_morning_warehouse_sort_hours", F.col("morning_warehouse_sort") + F.col("additional_morning_warehouse_sort")
    )
    df = df.withColumn("final_route_sort_hours", F.col("route_sort") - F.col("additional_morning_warehouse_sort"))
    evening = fp.isNotNull() & (sort_t > 0) & (
        F.date_format(floor_minute(F.col("sorting_start")), "HH:mm") >= F.date_format(floor_minute(lp), "HH:mm")
    )
    df = df.withColumn("final_evening_sort_hours", F.when(evening, _cents(sort_t)).otherwise(F.lit(0.0)))
    weekend = fp.isNull() & F.dayofweek("clock_in").isin(1, 7)
    df = df.withColumn("final_weekend_sort_hours", F.when(weekend, paid).otherwise(F.lit(0.0)))
    df = df.withColumn("morning_warehouse_sort_cost", F.col("final_additional_morning_warehouse_sort_hours") * n)
    df = df.withColumn("route_sort_cost", F.col("final_route_sort_hours") * n)
    df = df.withColumn("evening_sort_cost", F.col("final_evening_sort_hours") * n)
    wk = F.col("final_weekend_sort_hours") > 0
    return df.withColumn(
        "weekend_sort_cost",
        F.when((F.col("pay_type") == "PS") & wk, F.col("gross_earnings")).when(wk, F.col("daily_amount")).otherwise(F.lit(0.0)),
    )


def route_kpis(lines: DataFrame, pay: PayRules = PayRules()) -> DataFrame:
    """Reported hub and region, stops and parcels per day, stops per hour, cost per stop and a late-last-scan flag per line.

    Needs :func:`sort_labor` columns. ``cost_per_stop_wo_other_jobs``
    leaves out the day's morning and evening sort costs and the per-stop
    pay of lines starting after the last scan.
    """
    code = F.substring("driver_code", 1, 3)
    df = lines.withColumn("reported_hub", _looked_up(pay.reported_hubs, "string", code)).withColumn("region", _looked_up(pay.hub_regions, "string", code))
    w = _day()
    df = df.withColumns({
        "spd": F.sum("combined_stops").over(w),
        "ppd": F.sum("package_count").over(w),
        "daily_delivery_time": F.sum("delivery_time").over(w),
        "daily_gross_earnings": F.sum("gross_earnings").over(w),
        "daily_gross_earnings_prod": F.sum("gross_earnings_prod").over(w),
    })
    df = df.withColumn("sph", round_half_up(safe_ratio(F.col("spd"), F.col("daily_delivery_time")), 2))
    stops = F.col("combined_stops") * F.col("day_lines")
    gross = F.col("daily_gross_earnings") + F.col("daily_gross_earnings_prod")
    df = df.withColumn("cost_per_stop", safe_ratio(gross, stops))
    lp = F.col("last_pod_to_use")
    late = (
        F.when(lp.isNotNull() & (lp > F.col("clock_out")), F.lit(0))
        .when(lp.isNotNull() & F.col("second_to_last_pod").isNotNull()
              & (hours_between(F.col("second_to_last_pod"), lp) >= 0.7), F.lit(1))
        .otherwise(F.lit(0))
    )
    df = df.withColumn("pod_difference_to_show", late)
    df = df.withColumn("jobs_after_delivery", lp.isNotNull() & (F.col("clock_in") > lp))
    df = df.withColumn(
        "daily_gross_earnings_w_jobs_after_delivery",
        F.coalesce(F.sum(F.when(F.col("jobs_after_delivery"), F.col("gross_earnings"))).over(w), F.lit(0.0)),
    )
    other = (
        F.sum("morning_warehouse_sort_cost").over(w) + F.sum("evening_sort_cost").over(w)
        + F.col("daily_gross_earnings_w_jobs_after_delivery")
    )
    return df.withColumn("cost_per_stop_wo_other_jobs", safe_ratio(gross - other, stops))


def post_lunch_pods(scans: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` scan times after a line's punched lunch start, for driver-days with scans.

    Lines of a day with the same lunch start share a row. Short lists repeat
    their last time; lines without a lunch start or a later scan get NULLs.
    """
    days = scans.select(*DAY).distinct().join(lines.select(*DAY, "lunch_start").distinct(), list(DAY), "left")
    after = scans.select(*DAY, "delivery_time").distinct().join(days.where("lunch_start is not null"), list(DAY)).where("delivery_time > lunch_start")
    of_lunch = [*DAY, "lunch_start"]
    ranked = after.withColumn("_r", F.row_number().over(Window.partitionBy(*of_lunch).orderBy("delivery_time"))).where(F.col("_r") <= k)
    top = ranked.groupBy(*of_lunch).agg(F.array_sort(F.collect_list("delivery_time")).alias("_pods"))
    padded = pad_array(F.col("_pods"), k, True)
    return days.join(top, of_lunch, "left").select(*of_lunch, *[padded[i].alias(f"first_lunch_pod_{i + 1}") for i in range(k)])
