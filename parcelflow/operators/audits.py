"""Timecard audits for review: end-of-shift clock-outs, the error report, approvals and the review export.

The error report has one row per driver line with an audit message; the
review export turns it into text rows for hub reviewers, who mark rows
approved. Approved rows come back through :func:`collect_approvals` and
suppress the same error in later runs unless the message demands a fix.
All steps are joins, filters and per-key windows on bounded keys (one
shift identity), so they scale with the number of error rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import title_case
from parcelflow.functions.timefuncs import add_hours, floor_minute, hours_between
from parcelflow.rules import ReviewRules, WorkforceRules

ERROR_COLUMNS = (
    "name", "hub", "route", "date", "clock_in", "clock_out", "reg_hours", "ot_hours", "dt_hours",
    "clock_in_clock_out_errors", "lunch_start", "lunch_end", "lunch_errors", "first_pod", "second_pod", "tenth_pod",
    "tenth_last_pod", "second_last_pod", "last_pod", "pod_errors", "end_of_shift_protocol",
)
POD_COLUMNS = ("first_pod", "second_pod", "tenth_pod", "tenth_last_pod", "second_last_pod", "last_pod")
MESSAGE_COLUMNS = ("clock_in_clock_out_errors", "lunch_errors", "pod_errors", "end_of_shift_protocol")
# A reviewed shift is identified by these columns; the latest approval of an identity wins.
SHIFT_IDENTITY = ("name", "route", "clock_in", "clock_out", "lunch_start", "lunch_end")
STAMP = "MM/dd/yyyy HH:mm"
CLOCK = "HH:mm"


def end_of_shift_audit(lines: DataFrame, pickups: DataFrame, excepted_names: DataFrame | None = None,
                       excepted_days: DataFrame | None = None, workforce: WorkforceRules = WorkforceRules(),
                       review: ReviewRules = ReviewRules()) -> DataFrame:
    """Idle time after a route driver's last activity and a proposed clock-out.

    The last activity is the latest of the line's last scan, lunch end and
    side-job ends. Route drivers with enough stops on weekdays get
    ``end_of_shift_difference`` = idle hours less the allowance; none for
    other staff, terminated or terminal staff, reversed clocks, or days whose
    last pickup-account scan is at or after the last scan. From
    ``min_change_hours`` a message proposes the new clock-out, marked
    ``Must Fix`` above ``must_fix_hours``, unless the name or driver-day is excepted.
    ``pickups`` has ``final_name``, ``date`` and ``delivery_time``.
    """
    last_pickup = pickups.groupBy("final_name", "date").agg(F.max("delivery_time").alias("pickup_datetime"))
    df = lines.join(last_pickup, ["final_name", "date"], "left")
    last = F.col("last_pods")[0]
    activity = F.greatest(last, F.col("lunch_end"), *[F.col(f"{j}_end") for j in ("sorting", "pickup_dropoff", "line_haul", "vehicle_maintenance")])
    df = df.withColumn("last_pod_1", last).withColumn("max_subfunction_timestamp", activity)
    idle = hours_between(F.col("max_subfunction_timestamp"), F.col("clock_out"))
    skip = (
        ~F.col("department_no").eqNullSafe(F.lit(workforce.route_driver_department))
        | (F.col("employee_status") == "T")
        | (F.col("hub") == review.terminal_hub)
        | (F.col("stop_count") <= review.min_stops)
        | F.dayofweek("date").isin(1, 7)
        | (F.col("clock_out") <= F.col("clock_in"))
        | (F.col("pickup_datetime") >= F.col("last_pod_1"))
    )
    diff = F.when(skip, F.lit(0.0)).when(idle > review.idle_allowance_hours, idle - review.idle_allowance_hours).otherwise(F.lit(0.0))
    df = df.withColumn("end_of_shift_difference", diff)
    df = df.withColumn(
        "new_clock_out_time",
        F.when(F.col("end_of_shift_difference") >= review.min_change_hours,
               add_hours(F.col("clock_out"), -F.col("end_of_shift_difference"))),
    )
    excepted = F.lit(False)
    if excepted_names is not None:
        names = excepted_names.select("final_name").distinct().withColumn("_name_exc", F.lit(True))
        df = df.join(names, "final_name", "left")
        excepted = excepted | F.coalesce(F.col("_name_exc"), F.lit(False))
    if excepted_days is not None:
        days = excepted_days.select("final_name", "date").distinct().withColumn("_day_exc", F.lit(True))
        df = df.join(days, ["final_name", "date"], "left")
        excepted = excepted | F.coalesce(F.col("_day_exc"), F.lit(False))
    text = F.concat(F.lit("New Clock-Out Time: "), F.date_format("new_clock_out_time", STAMP))
    msg = (
        F.when(excepted, F.lit(None))
        .when(F.col("end_of_shift_difference") > review.must_fix_hours, F.concat(text, F.lit(" - Must Fix")))
        .when(F.col("new_clock_out_time").isNotNull(), text)
    )
    return df.withColumn("end_of_shift_protocol", msg).drop("_name_exc", "_day_exc")


def error_report(lines: DataFrame, missing: DataFrame) -> DataFrame:
    """Lines of active staff and stop-without-hours days that carry any audit message, in 21 columns.

    Lunch times are blanked where there is no lunch message, and scan
    times where there is neither a scan nor an end-of-shift message.
    ``lines`` carry the audit messages and the ladders; ``missing`` comes
    from :func:`stops_without_hours`.
    """
    active = lines.where(F.col("employee_status") == "A").select(
        F.col("final_name").alias("name"), "hub", "route", "date", "clock_in", "clock_out", "reg_hours", "ot_hours",
        "dt_hours", "clock_in_clock_out_errors", "lunch_start", "lunch_end", "lunch_errors",
        F.col("first_pods")[0].alias("first_pod"), F.col("first_pods")[1].alias("second_pod"),
        F.col("first_pods")[9].alias("tenth_pod"), F.col("last_pods")[9].alias("tenth_last_pod"),
        F.col("last_pods")[1].alias("second_last_pod"), F.col("last_pods")[0].alias("last_pod"),
        "pod_errors", "end_of_shift_protocol",
    )
    extra = missing.select(
        "name", "hub", F.lit(None).cast("string").alias("route"), "date", "clock_in",
        F.lit(None).cast("timestamp_ntz").alias("clock_out"),
        *[F.lit(None).cast("double").alias(c) for c in ("reg_hours", "ot_hours", "dt_hours")],
        F.lit(None).cast("string").alias("clock_in_clock_out_errors"),
        F.lit(None).cast("timestamp_ntz").alias("lunch_start"), F.lit(None).cast("timestamp_ntz").alias("lunch_end"),
        F.lit(None).cast("string").alias("lunch_errors"),
        F.col("sdd_first_pod_1").alias("first_pod"), F.col("sdd_first_pod_2").alias("second_pod"),
        F.col("sdd_first_pod_10").alias("tenth_pod"), F.col("sdd_last_pod_10").alias("tenth_last_pod"),
        F.col("sdd_last_pod_2").alias("second_last_pod"), F.col("sdd_last_pod_1").alias("last_pod"),
        "pod_errors", F.lit(None).cast("string").alias("end_of_shift_protocol"),
    )
    return with_relevant_times(active.unionByName(extra))


def with_relevant_times(rows: DataFrame) -> DataFrame:
    """Rows of the 21 error columns that have a message, without the times that their messages are not about."""
    any_error = F.lit(False)
    for c in MESSAGE_COLUMNS:
        any_error = any_error | F.col(c).isNotNull()
    rows = rows.where(any_error)
    no_lunch_msg = F.col("lunch_errors").isNull()
    rows = rows.withColumn("lunch_start", F.when(~no_lunch_msg, F.col("lunch_start"))).withColumn(
        "lunch_end", F.when(~no_lunch_msg, F.col("lunch_end"))
    )
    keep_pods = F.col("pod_errors").isNotNull() | F.col("end_of_shift_protocol").isNotNull()
    for c in POD_COLUMNS:
        rows = rows.withColumn(c, F.when(keep_pods, F.col(c)))
    return rows.select(*ERROR_COLUMNS)


def with_typed_stamps(reviewed: DataFrame) -> DataFrame:
    """Clock and lunch times of review rows as timestamps, and ``readable``: no other text stands in any of them.

    Missing texts (NULL or empty) are missing times.
    """
    times = ("clock_in", "clock_out", "lunch_start", "lunch_end")
    typed = {c: F.when(F.col(c).rlike(r"\A\d\d/\d\d/\d{4} \d\d:\d\d\z"), F.try_to_timestamp(c, F.lit(STAMP))).cast("timestamp_ntz") for c in times}
    readable = F.lit(True)
    for c, time in typed.items():
        readable = readable & ((F.coalesce(F.col(c), F.lit("")) == "") | time.isNotNull())
    return reviewed.withColumns({**typed, "readable": readable})


def without_approved(errors: DataFrame, approvals: DataFrame) -> DataFrame:
    """Errors that no row of ``approvals`` equals, and those whose message asks for a fix.

    They are equal in name (in any case), route and clock and lunch times, the
    errors' times cut to the minute; missing values equal each other.
    """
    fix = F.lit(False)
    for c in ("clock_in_clock_out_errors", "lunch_errors", "end_of_shift_protocol"):
        fix = fix | F.coalesce(F.lower(c).contains("fix"), F.lit(False))
    blank = F.lit("")
    own = {"name": F.upper("name"), "route": F.coalesce("route", blank), **{c: floor_minute(F.col(c)) for c in SHIFT_IDENTITY[2:]}}
    known = approvals.select(F.upper("name").alias("_name"), F.coalesce("route", blank).alias("_route"), *(F.col(c).alias(f"_{c}") for c in SHIFT_IDENTITY[2:])).distinct()
    same = ~fix
    for c, value in own.items():
        same = same & value.eqNullSafe(F.col(f"_{c}"))
    return errors.join(known, same, "left_anti")


def _parse_stamp(c: str) -> Column:
    return F.try_to_timestamp(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(STAMP)).cast("timestamp_ntz")


def _parse_clock_on(date_col: Column, c: str) -> Column:
    text = F.nullif(F.trim(F.col(c)), F.lit(""))
    return F.try_to_timestamp(F.concat_ws(" ", F.date_format(date_col, "yyyy-MM-dd"), text), F.lit("yyyy-MM-dd HH:mm")).cast(
        "timestamp_ntz"
    )


def parse_reviewed(reviewed: DataFrame) -> DataFrame:
    """Typed error rows from review text rows; only rows marked approved are kept.

    Names are upper-cased, dates read as ``yyyy-MM-dd``, clock and lunch
    times as ``MM/dd/yyyy HH:mm`` and scan times as ``HH:mm`` on the row's date.
    """
    date = F.try_to_date(F.nullif(F.trim(F.col("date")), F.lit("")), "yyyy-MM-dd")
    df = reviewed.where(F.lower(F.trim(F.col("approved"))) == "true")
    df = df.withColumn("date", date)
    out = df.select(
        F.upper(F.col("name")).alias("name"), "hub", F.nullif(F.col("route"), F.lit("")).alias("route"), "date",
        _parse_stamp("clock_in").alias("clock_in"), _parse_stamp("clock_out").alias("clock_out"),
        *[F.nullif(F.col(c), F.lit("")).try_cast("double").alias(c) for c in ("reg_hours", "ot_hours", "dt_hours")],
        F.nullif(F.col("clock_in_clock_out_errors"), F.lit("")).alias("clock_in_clock_out_errors"),
        _parse_stamp("lunch_start").alias("lunch_start"), _parse_stamp("lunch_end").alias("lunch_end"),
        F.nullif(F.col("lunch_errors"), F.lit("")).alias("lunch_errors"),
        *[_parse_clock_on(F.col("date"), c).alias(c) for c in POD_COLUMNS],
        F.nullif(F.col("pod_errors"), F.lit("")).alias("pod_errors"),
        F.nullif(F.col("end_of_shift_protocol"), F.lit("")).alias("end_of_shift_protocol"),
    )
    return out.withColumn("approved", F.lit(True))


def stamped_approvals(reviewed: DataFrame, as_of: Column) -> DataFrame:
    """The approved review rows, typed and stamped with ``as_of`` in ``report_id``."""
    return parse_reviewed(reviewed).withColumn("report_id", as_of.cast("timestamp_ntz"))


def latest_approvals(rows: DataFrame) -> DataFrame:
    """The latest stamped approval of each shift identity; missing lunch times match each other."""
    w = Window.partitionBy(*[F.col(c) for c in SHIFT_IDENTITY]).orderBy(F.col("report_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def collect_approvals(reviewed: DataFrame, history: DataFrame | None, as_of: Column) -> DataFrame:
    """Stamp the approved review rows with ``as_of``, add them to the history, keep the latest per shift."""
    new = stamped_approvals(reviewed, as_of)
    return latest_approvals(new if history is None else history.unionByName(new))


def suppress_approved(errors: DataFrame, approvals: DataFrame) -> DataFrame:
    """Drop errors already approved unless a clock, lunch or end-of-shift message asks for a fix.

    Errors match approvals on the shift identity with clock times floored
    to the minute; missing lunch times match missing ones.
    """
    times = ["clock_in", "clock_out", "lunch_start", "lunch_end"]
    e = errors.withColumns({c: floor_minute(F.col(c)) for c in times if c in errors.columns})
    a = approvals.select(*[F.col(c).alias(f"_a_{c}") for c in SHIFT_IDENTITY], F.col("approved").alias("_approved"))
    cond = None
    for c in SHIFT_IDENTITY:
        term = F.col(c).eqNullSafe(F.col(f"_a_{c}"))
        cond = term if cond is None else cond & term
    joined = e.join(a, cond, "left")
    fix = F.lit(False)
    for c in ("clock_in_clock_out_errors", "lunch_errors", "end_of_shift_protocol"):
        fix = fix | F.coalesce(F.lower(F.col(c)).contains("fix"), F.lit(False))
    approved = F.coalesce(F.col("_approved"), F.lit(False))
    return joined.where(~approved | fix).select(*errors.columns)


def review_group_column(review: ReviewRules = ReviewRules()) -> Column:
    """The review group of a row's hub (NULL for hubs no group reviews)."""
    pairs = [x for group, hubs in review.review_groups for hub in hubs for x in (F.lit(hub), F.lit(group))]
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*pairs), F.col("hub"))


def for_review_groups(errors: DataFrame, review: ReviewRules) -> DataFrame:
    """One row per error and group that reviews its hub; errors of other hubs go nowhere.

    Names are in title case, dates and times text, missing texts and times
    blank; hours stay numbers.
    """
    pairs = sorted({(hub, group) for group, hubs in review.review_groups for hub in hubs})
    groups = errors.sparkSession.createDataFrame(pairs, "hub string, review_group string")
    text = {
        "name": title_case(F.col("name")),
        "date": F.date_format("date", "yyyy-MM-dd"),
        **{c: F.date_format(c, STAMP) for c in ("clock_in", "clock_out", "lunch_start", "lunch_end")},
        **{c: F.date_format(c, CLOCK) for c in POD_COLUMNS},
    }
    hours = ("reg_hours", "ot_hours", "dt_hours")
    columns = [F.col(c) if c in hours else F.coalesce(text.get(c, F.col(c)), F.lit("")).alias(c) for c in ERROR_COLUMNS]
    return errors.join(F.broadcast(groups), "hub").select("review_group", F.lit(False).alias("approved"), *columns)


def review_export(errors: DataFrame, review: ReviewRules = ReviewRules()) -> DataFrame:
    """Text rows for reviewers: approval reset, title-case names, formatted times, blanks for NULLs, review group."""
    text = {
        "name": title_case(F.col("name")),
        "date": F.date_format("date", "yyyy-MM-dd"),
        **{c: F.date_format(c, STAMP) for c in ("clock_in", "clock_out", "lunch_start", "lunch_end")},
        **{c: F.date_format(c, CLOCK) for c in POD_COLUMNS},
        **{c: F.col(c).cast("string") for c in ("reg_hours", "ot_hours", "dt_hours")},
    }
    cols = [F.coalesce(text.get(c, F.col(c)), F.lit("")).alias(c) for c in ERROR_COLUMNS]
    return errors.select(
        review_group_column(review).alias("review_group"), F.lit(False).alias("approved"), *cols
    )
