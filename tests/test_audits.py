"""Audit and review operators: export/parse round trip, approval history and suppression, post-lunch scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelflow.operators import audits
from parcelflow.operators import driver_lines as dl

ERROR_SCHEMA = (
    "name string, hub string, route string, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, "
    "reg_hours double, ot_hours double, dt_hours double, clock_in_clock_out_errors string, "
    "lunch_start timestamp_ntz, lunch_end timestamp_ntz, lunch_errors string, first_pod timestamp_ntz, "
    "second_pod timestamp_ntz, tenth_pod timestamp_ntz, tenth_last_pod timestamp_ntz, "
    "second_last_pod timestamp_ntz, last_pod timestamp_ntz, pod_errors string, end_of_shift_protocol string"
)


def t(h: int, m: int = 0, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, 1, day, h, m)


def error_rows():
    d = dt.date(2026, 1, 5)
    # Made-up drivers and shifts for the test.
    return [
        ("DOE, JANE", "TEM", "TEM08", d, t(6), t(15), 8.0, 0.5, 0.0, "High Hours: 14.50 - Please Confirm", None, None,
         None, None, None, None, None, None, None, None, None),
        ("ROE, RAY", "LNW", None, d, t(7), t(16), 8.0, 0.0, 0.0, None, t(11), t(12), "High Lunch Break: 1.00 hours - Please Confirm",
         None, None, None, None, None, None, None, None),
        ("LEE, AL", "KDR", "KDR27", d, t(5), t(17), 8.0, 2.0, 1.0, "Overlapping Shifts - Must Fix", None, None, None,
         t(6, 5), t(6, 10), t(7, 0), t(16, 0), t(16, 40), t(16, 50), "Deliveries After Clock-Out", None),
        ("KIM, SO", "XYZ", "XYZ01", d, t(8), t(12), 4.0, 0.0, 0.0, None, None, None, None, None, None, None, None, None,
         None, None, "New Clock-Out Time: 01/05/2026 11:30"),
    ]


def test_review_export_formats_and_routes(spark):
    errors = spark.createDataFrame(error_rows(), ERROR_SCHEMA)
    rows = {r["name"]: r for r in audits.review_export(errors).collect()}
    assert rows["Doe, Jane"]["review_group"] == "South"
    assert rows["Roe, Ray"]["review_group"] == "North"
    assert rows["Kim, So"]["review_group"] is None
    assert rows["Doe, Jane"]["clock_in"] == "01/05/2026 06:00"
    assert rows["Doe, Jane"]["lunch_start"] == ""
    assert rows["Roe, Ray"]["route"] == ""
    assert rows["Lee, Al"]["last_pod"] == "16:50"
    assert all(r["approved"] is False for r in rows.values())


def test_export_then_parse_is_a_round_trip(spark):
    errors = spark.createDataFrame(error_rows(), ERROR_SCHEMA)
    reviewed = audits.review_export(errors).withColumn("approved", F.lit("True"))
    back = audits.parse_reviewed(reviewed).drop("approved")
    assert sorted(back.collect()) == sorted(errors.collect())


def test_unapproved_rows_are_not_collected(spark):
    errors = spark.createDataFrame(error_rows(), ERROR_SCHEMA)
    reviewed = audits.review_export(errors).withColumn("approved", F.lit(""))
    assert audits.parse_reviewed(reviewed).count() == 0


def test_latest_approval_wins_and_fix_messages_stay(spark):
    errors = spark.createDataFrame(error_rows(), ERROR_SCHEMA)
    reviewed = audits.review_export(errors).withColumn("approved", F.lit("True"))
    first = audits.collect_approvals(reviewed, None, F.lit("2026-01-10 08:00:00").cast("timestamp"))
    again = audits.collect_approvals(reviewed, first, F.lit("2026-01-11 08:00:00").cast("timestamp"))
    assert again.count() == 4
    assert {r["report_id"] for r in again.collect()} == {dt.datetime(2026, 1, 11, 8, 0)}
    kept = audits.suppress_approved(errors, again).collect()
    # the overlapping shift must still be fixed; the other approved errors are dropped
    assert [r["name"] for r in kept] == ["LEE, AL"]
    assert audits.suppress_approved(errors, again.limit(0)).count() == 4


def test_error_report_blanks_unrelated_columns(spark):
    lines = spark.createDataFrame(
        [("DOE, JANE", "A", "TEM", "TEM08", dt.date(2026, 1, 5), t(6), t(15), 8.0, 0.5, 0.0, "High Hours", t(11), t(11, 30),
          None, [t(6, 30)] * 10, [t(14)] * 10, None, None),
         ("ROE, RAY", "T", "LNW", None, dt.date(2026, 1, 5), t(6), t(15), 8.0, 0.0, 0.0, "High Hours", None, None,
          None, [t(6, 30)] * 10, [t(14)] * 10, None, None),
         ("LEE, AL", "A", "KDR", None, dt.date(2026, 1, 5), t(6), t(15), 8.0, 0.0, 0.0, None, None, None,
          None, [t(6, 30)] * 10, [t(14)] * 10, None, None)],
        "final_name string, employee_status string, hub string, route string, date date, clock_in timestamp_ntz, "
        "clock_out timestamp_ntz, reg_hours double, ot_hours double, dt_hours double, clock_in_clock_out_errors string, "
        "lunch_start timestamp_ntz, lunch_end timestamp_ntz, lunch_errors string, first_pods array<timestamp_ntz>, "
        "last_pods array<timestamp_ntz>, pod_errors string, end_of_shift_protocol string",
    )
    missing = spark.createDataFrame(
        [("KIM, SO", "TEM", dt.date(2026, 1, 6), t(6, day=6), t(6, 10, day=6), t(7, day=6), t(15, day=6), t(15, 50, day=6),
          t(16, day=6), "25 stops but no hours", dt.datetime(2026, 1, 6))],
        "name string, hub string, date date, sdd_first_pod_1 timestamp_ntz, sdd_first_pod_2 timestamp_ntz, "
        "sdd_first_pod_10 timestamp_ntz, sdd_last_pod_10 timestamp_ntz, sdd_last_pod_2 timestamp_ntz, "
        "sdd_last_pod_1 timestamp_ntz, pod_errors string, clock_in timestamp_ntz",
    )
    out = {r["name"]: r for r in audits.error_report(lines, missing).collect()}
    assert set(out) == {"DOE, JANE", "KIM, SO"}
    assert out["DOE, JANE"]["lunch_start"] is None and out["DOE, JANE"]["first_pod"] is None
    assert out["KIM, SO"]["first_pod"] == t(6, day=6) and out["KIM, SO"]["last_pod"] == t(16, day=6)
    assert out["KIM, SO"]["pod_errors"] == "25 stops but no hours"


def test_post_lunch_pods_repeat_the_last(spark):
    d = dt.date(2026, 1, 5)
    scans = spark.createDataFrame(
        [("DOE, JANE", d, t(10)), ("DOE, JANE", d, t(12, 5)), ("DOE, JANE", d, t(12, 40)), ("ROE, RAY", d, t(9))],
        "final_name string, date date, delivery_time timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [("DOE, JANE", d, t(12)), ("ROE, RAY", d, None)], "final_name string, date date, lunch_start timestamp_ntz"
    )
    out = {r["final_name"]: r for r in dl.post_lunch_pods(scans, lines).collect()}
    assert [out["DOE, JANE"][f"first_lunch_pod_{i}"] for i in range(1, 6)] == [t(12, 5), t(12, 40), t(12, 40), t(12, 40), t(12, 40)]
    assert out["ROE, RAY"]["first_lunch_pod_1"] is None


def test_weekday_statistics(spark):
    rows = [
        # Monday, one line with 20 stops over 5 hours
        ("DOE, JANE", dt.date(2026, 1, 5), 1, 20.0, 0.0, 20.0, 5.0, "PRODUCTIVITY", 0.0, 4.0, True, dt.date(2026, 1, 10)),
        # Tuesday, two lines sharing 30 stops
        ("DOE, JANE", dt.date(2026, 1, 6), 2, 15.0, 0.0, 15.0, 3.0, "PRODUCTIVITY", 0.0, 5.0, True, dt.date(2026, 1, 10)),
        ("DOE, JANE", dt.date(2026, 1, 6), 2, 15.0, 0.0, 15.0, 3.0, "PRODUCTIVITY", 0.0, 5.0, True, dt.date(2026, 1, 10)),
        # Saturday is left out of the weekday figures
        ("DOE, JANE", dt.date(2026, 1, 10), 1, 50.0, 0.0, 50.0, 5.0, "PRODUCTIVITY", 0.0, 10.0, True, dt.date(2026, 1, 10)),
    ]
    schema = (
        "final_name string, date date, day_lines long, stop_count double, full_stop_rate double, combined_stops double, "
        "total_delivery_time double, pay_type string, final_stops_per_hour double, stops_per_hour_est_productivity double, "
        "in_period boolean, week_ending date"
    )
    out = dl.weekday_statistics(spark.createDataFrame(rows, schema)).collect()
    r = out[0]
    # driving days 1 + 0.5 + 0.5 = 2; mean stops 50 / 2 = 25; squares (20-25)^2 + 2 * (30-25)^2 = 75
    assert r["avg_stops_weekday"] == 25.0
    assert r["stops_standard_deviation"] == round((75 / 2) ** 0.5, 2)
    assert r["avg_productivity_weekday"] == round(50 / 11, 2)
    assert r["delivery_days_per_week"] == 3
