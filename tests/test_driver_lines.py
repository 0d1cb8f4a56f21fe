"""Driver report operators on small hand-built lines, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import driver_lines as dl
from parcelflow.rules import PayRules, Tier


def ts(h: int, m: int = 0, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, 1, day, h, m)


def test_delivery_hours_and_allocation(spark):
    # One 06:00-15:00 line, delivering 07:00-14:00 with a 30-minute lunch inside the window.
    row = dict(
        final_name="DOE, JANE", date=dt.date(2026, 1, 5), clock_in=ts(6), clock_out=ts(15), total_hours=9.0,
        reg_hours=8.0, ot_hours=0.5, dt_hours=0.0, paid_hours=8.5, first_pod_to_use=ts(7), last_pod_to_use=ts(14),
        first_lunch_starting_time=ts(11), first_lunch_ending_time=ts(11, 30), time_of_first_lunch=0.5,
        second_lunch_starting_time=None, second_lunch_ending_time=None, time_of_second_lunch=0.0,
        combined_stops=20.0, side_job_reduction=0.25, total_break_time=0.33, break_is_production=True,
    )
    schema = (
        "final_name string, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, total_hours double, "
        "reg_hours double, ot_hours double, dt_hours double, paid_hours double, first_pod_to_use timestamp_ntz, "
        "last_pod_to_use timestamp_ntz, first_lunch_starting_time timestamp_ntz, first_lunch_ending_time timestamp_ntz, "
        "time_of_first_lunch double, second_lunch_starting_time timestamp_ntz, second_lunch_ending_time timestamp_ntz, "
        "time_of_second_lunch double, combined_stops double, side_job_reduction double, total_break_time double, "
        "break_is_production boolean"
    )
    df = spark.createDataFrame([tuple(row.values())], schema)
    out = dl.allocate_hours(dl.delivery_hours(df)).first()
    assert out["delivery_time"] == pytest.approx(6.5)
    assert out["after_delivery"] == pytest.approx(1.0)
    assert out["before_delivery"] == pytest.approx(1.0)
    assert out["total_delivery_time"] == pytest.approx(6.25)
    assert out["total_non_productive_time"] == pytest.approx(2.25)
    assert out["total_delivery_time_wo_breaks"] == pytest.approx(5.92)
    assert out["regular_production_time"] == pytest.approx(6.5)
    assert out["regular_non_productive_time"] == pytest.approx(1.5)


def test_empty_window_gives_no_delivery_time(spark):
    schema = (
        "total_hours double, clock_in timestamp_ntz, clock_out timestamp_ntz, first_pod_to_use timestamp_ntz, "
        "last_pod_to_use timestamp_ntz, first_lunch_starting_time timestamp_ntz, first_lunch_ending_time timestamp_ntz, "
        "time_of_first_lunch double, second_lunch_starting_time timestamp_ntz, second_lunch_ending_time timestamp_ntz, "
        "time_of_second_lunch double"
    )
    rows = [(8.0, ts(6), ts(14), None, None, None, None, 0.5, None, None, 0.0)]
    assert dl.delivery_hours(spark.createDataFrame(rows, schema)).first()["delivery_time"] == 0.0


def test_piece_rate_pay_and_supplement(spark):
    schema = (
        "final_name string, driver_code string, rate_for_hub double, day_full_stop_rate double, "
        "day_premium_stops double, day_discounted_stops double, full_stop_rate double"
    )
    rows = [
        ("A", "TEM", 1.6, 10.0, 2.0, 3.0, 10.0),
        ("B", "RDG", 1.55, 10.0, 0.0, 0.0, 5.0),
        ("B", "RDG", 1.55, 10.0, 0.0, 0.0, 1.0),
        ("C", "TEM", 1.6, None, None, None, 0.0),
    ]
    out = {(r["final_name"], r["full_stop_rate"]): r["total_production_pay"]
           for r in dl.piece_rate_pay(spark.createDataFrame(rows, schema), PayRules(route_supplements=(("RDG", 10.0),))).collect()}
    # 1.6*10 + 2.6*2 + round_up(0.8)*3
    assert out[("A", 10.0)] == pytest.approx(23.6)
    # the RDG supplement of 10 is paid only where the split full-rate stops exceed 1
    assert out[("B", 5.0)] == pytest.approx(25.5)
    assert out[("B", 1.0)] == pytest.approx(15.5)
    assert out[("C", 0.0)] is None


def test_productivity_tiers_by_department(spark):
    schema = "department_no string, pay_type string, stops_per_hour_est_productivity double, base_rate double"
    rows = [("55", "PRODUCTIVITY", 9.5, 20.0), ("20", "PRODUCTIVITY", 9.5, 20.0), ("10", "PRODUCTIVITY", 9.5, 20.0),
            ("55", "PS", 45.0, 20.0), ("55", "PRODUCTIVITY", 0.0, 20.0)]
    pay = PayRules(tiers=(
        Tier("55", 0, 8, 0, 101), Tier("55", 8, 40, 2, 102), Tier("55", 40, None, 44, 118),
        Tier("20", 0, 6, 0, 101), Tier("20", 6, 8, 2, 102), Tier("20", 8, None, 4, 103),
    ))

    def rates(pay):
        return [(r["production_rate"], r["earnings_code"]) for r in dl.productivity_rate(spark.createDataFrame(rows, schema), pay).collect()]

    assert rates(pay) == [(22.0, 102), (24.0, 103), (20.0, None), (64.0, None), (20.0, 101)]
    # Another row in the table of tiers changes the rate.
    changed = PayRules(tiers=(Tier("55", 0, 9.5, 1, 7), Tier("55", 9.5, None, 3.25, 8)))
    assert rates(changed) == [(23.25, 8), (20.0, None), (20.0, None), (23.25, None), (21.0, 7)]


def test_off_clock_depth_and_message(spark):
    before = [ts(5, i) for i in range(10)]
    after = [ts(18, 9 - i) for i in range(10)]
    schema = (
        "department_no string, job_title string, first_clock_in timestamp_ntz, last_clock_out timestamp_ntz, "
        "first_pods array<timestamp_ntz>, last_pods array<timestamp_ntz>"
    )
    rows = [
        ("55", "Driver", ts(6), ts(17), before, after),
        ("10", "Courier", ts(6), ts(17), before, after),
        ("10", "Courier", ts(5, 3), ts(18, 9), before, after),
        ("20", "Relief Rover", ts(5), ts(18), before, after),
        ("10", "Relief Courier", ts(6), ts(17), before, after),
        ("20", "Relief Rover", ts(6), ts(17), before, after),
    ]
    out = dl.off_clock_pods(spark.createDataFrame(rows, schema)).collect()
    assert [(r["pods_before_clock_in"], r["pods_after_clock_out"], r["pod_errors"]) for r in out] == [
        (9, 9, "Deliveries Before Clock-In"),
        (9, 9, None),
        # 05:00-05:02 precede the clock-in; the last scan equals the clock-out
        (3, 1, None),
        # the first scan at the clock-in is no early one, nor is the tenth-to-last at the clock-out a late one
        (-1, 9, None),
        (9, 9, None),
        (9, 9, "Deliveries Before Clock-In"),
    ]


def test_lunch_error_messages(spark):
    schema = "day_total_hours double, day_paid double, lunch_punch_count long, lunch_pod_count long"
    rows = [(9.0, 8.0, 0, None), (10.0, 5.0, 1, None), (9.0, 7.5, 1, None), (9.0, 8.7, 1, 2), (9.0, 8.5, 1, 3),
            (4.0, 4.0, 0, 1)]
    got = [r["lunch_errors"] for r in dl.lunch_errors(spark.createDataFrame(rows, schema)).collect()]
    assert got == [
        "Missing Lunch Subfunction",
        "Excessive Lunch Break: 5.0 hours - Must Fix",
        "High Lunch Break: 1.5 hours - Please Confirm",
        "Short Lunch Break: 0.3 hours",
        "PODs During Lunch: 3",
        "PODs During Lunch: 1",
    ]


def test_long_unpunched_day_gets_default_and_second_lunch(spark):
    schema = (
        "final_name string, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, total_hours double, "
        "reg_hours double, ot_hours double, dt_hours double, lunch_start timestamp_ntz, lunch_end timestamp_ntz, "
        "lunch_start_radio_button timestamp_ntz, visible boolean"
    )
    rows = [("DOE, JANE", dt.date(2026, 1, 5), ts(5), ts(18, 30), 13.5, 8.0, 4.0, 1.0, None, None, None, True)]
    gaps = spark.createDataFrame([], "final_name string, date date, first_pod_before_break timestamp_ntz")
    out = dl.impute_lunch(spark.createDataFrame(rows, schema), gaps).first()
    assert out["adj_lunch_start"] == ts(9, 59)
    assert out["adj_lunch_end"] == ts(10, 29)
    assert out["adj_lunch_start_2"] == ts(14, 29)
    assert out["adj_lunch_end_2"] == ts(14, 59)
    assert out["include_2nd_lunch_on_timecard"] is True


def test_short_day_has_no_lunch(spark):
    schema = (
        "final_name string, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, total_hours double, "
        "reg_hours double, ot_hours double, dt_hours double, lunch_start timestamp_ntz, lunch_end timestamp_ntz, "
        "lunch_start_radio_button timestamp_ntz, visible boolean"
    )
    rows = [("DOE, JANE", dt.date(2026, 1, 5), ts(6), ts(11), 5.0, 5.0, 0.0, 0.0, None, None, None, True)]
    gaps = spark.createDataFrame([], "final_name string, date date, first_pod_before_break timestamp_ntz")
    out = dl.impute_lunch(spark.createDataFrame(rows, schema), gaps).first()
    assert out["adj_lunch_start"] is None and out["adj_lunch_end"] is None


def test_overtime_split(spark):
    schema = (
        "after_delivery double, ot_hours double, dt_hours double, delivery_time double, pay_type string, "
        "pay_rate_1 double, effective_production_rate_per_day double, regular_rate_calculation double, "
        "weekly_regular_rate_prod double"
    )
    rows = [(1.5, 2.0, 1.0, 9.0, "PS", 20.0, 25.0, 22.0, 0.0), (0.0, 2.0, 0.0, 9.0, "PRODUCTIVITY", 20.0, 0.0, 0.0, 24.0)]
    a, b = dl.overtime_costs(spark.createDataFrame(rows, schema)).collect()
    assert (a["dt_non_production"], a["ot_non_production"], a["ot_production"], a["dt_production"]) == (1.0, 0.5, 1.5, 0.0)
    assert a["ot_cost"] == pytest.approx(20 * 1.5 + 20 * 0.5 + 2 * 22 * 0.5)
    assert b["ot_cost"] == pytest.approx(2 * 24 * 1.5)
    assert b["dt_cost"] == 0.0


def test_stops_without_hours(spark):
    summary = spark.createDataFrame(
        [("DOE, JANE", "TEM", dt.date(2026, 1, 5), 25), ("DOE, JANE", "TEM", dt.date(2026, 1, 6), 19),
         ("ROE, RAY", "TEM", dt.date(2026, 1, 5), 30), ("LEE, AL", "TEM", dt.date(2026, 1, 5), 40)],
        "driver_name string, driver_code string, delivery_date date, stops long",
    )
    for c in ("packages", "service_amount", "amount_charged", "signature_time_deduction",
              "signature_time_deductions_taken", "on_time"):
        summary = summary.withColumn(c, F.lit(0.0))
    for i in range(1, dl.LADDER + 1):
        summary = summary.withColumn(f"first_pod_{i}", F.lit(None).cast("timestamp_ntz"))
        summary = summary.withColumn(f"last_pod_{i}", F.lit(None).cast("timestamp_ntz"))
    lines = spark.createDataFrame([("ROE, RAY", dt.date(2026, 1, 5), ts(6))], "final_name string, date date, clock_in timestamp_ntz")
    people = spark.createDataFrame(
        [("DOE, JANE", "A", "55", "Driver", "TEM"), ("ROE, RAY", "A", "55", "Driver", "TEM"),
         ("LEE, AL", "T", "55", "Driver", "TEM")],
        "final_name string, employee_status string, department_no string, job_title string, location string",
    )
    out = dl.stops_without_hours(summary, lines, people).collect()
    assert [(r["name"], r["date"], r["pod_errors"]) for r in out] == [("DOE, JANE", dt.date(2026, 1, 5), "25 stops but no hours")]


def test_packages_and_amounts_follow_the_pay_type(spark):
    measures = ("sdd_stops", "day_final_stop_count", "day_stop_count_old_model", "day_premium_stops", "day_discounted_stops",
                "day_full_stop_rate", "sdd_signature_time_deduction", "sdd_signature_time_deductions_taken")
    rows = [("PS", 2, 10.0, 5.0, 40.0, 30.0), ("PRODUCTIVITY", 2, 10.0, 5.0, 40.0, 30.0)]
    lines = spark.createDataFrame(
        rows, "pay_type string, day_lines long, day_package_count double, sdd_packages double, day_amount_charged double, sdd_amount_charged double"
    ).withColumns({m: F.lit(0.0) for m in measures})
    got = {r["pay_type"]: (r["package_count"], r["amount_charged"]) for r in dl.prorate_lines(lines).collect()}
    assert got == {"PS": (5.0, 20.0), "PRODUCTIVITY": (2.5, 15.0)}
