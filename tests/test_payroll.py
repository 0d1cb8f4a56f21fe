"""Delivery payroll operators on small hand-built scans, checked against values worked out by hand."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import payroll
from parcelflow.operators.deliveries import consolidate_stops
from parcelflow.operators.relational import flag_close_neighbor
from parcelflow.plans.payroll import credited_scans, delivery_rows
from parcelflow.rules import AccountRules
from parcelflow.sources.tables import SCHEMAS


def t(h: int, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 5, h, m, s)


DAY = dt.date(2026, 1, 5)


def test_signature_deductions(spark):
    # Made-up scans of one driver's day; SIG410 is a signature account in the demo rules.
    rows = [
        (1, "DOE, JANE", DAY, t(10), "SIG410", "A1", "O1", "Delivered"),
        (2, "DOE, JANE", DAY, t(10, 30), "SIG410", "A2", "O2", "Delivered"),
        (3, "DOE, JANE", DAY, t(13), "SIG410", "A3", "O3", "Delivered"),
        (4, "DOE, JANE", DAY, t(13, 10), "HB0104", "A4", "O4", "Delivered"),
        (5, "DOE, JANE", DAY, t(13, 20), "SIG410", "A5", "O5", "Attempt"),
        (6, "ROE, RAY", DAY, t(13, 15), "SIG410", "A6", "O6", "Delivered"),
        (7, "ROE, RAY", DAY, t(13, 15, 18), "SIG410", "A7", "O7", "Delivered"),  # 0.005 hours round to the even 0.00
    ]
    schema = (
        "id long, driver_name string, delivery_date date, delivery_time timestamp_ntz, account_number string, "
        "address string, order_number string, event string"
    )
    out = {r["id"]: r for r in payroll.signature_deductions(spark.createDataFrame(rows, schema)).collect()}
    assert [out[i]["signature_time_deduction"] for i in range(1, 8)] == [0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert [out[i]["signature_time_deduction_taken"] for i in range(1, 8)] == [0, 1, 0, 0, 0, 0, 0]


def test_stop_rate_flags(spark):
    rows = [
        # priority service of a priority-named shipper, charged: premium, not full rate
        (1, "STAT Same Day", "STATCARE Labs", 5.0, "AC1", "Delivered", 1, 0),
        # delivered parcel of a premium account
        (2, "Next Day", "Phoenix Co", 9.0, "PHX300", "Delivered", 1, 0),
        # ordinary stop, and one that joins the next scan's stop
        (3, "Next Day", "Acme", 9.0, "AC1", "Delivered", 1, 0),
        (4, "Next Day", "Acme", 9.0, "AC1", "Delivered", 0, 0),
        # consolidation account: full rate, less one from the third parcel at an address on
        (5, "Next Day", "Cons", 9.0, "CNS777", "Delivered", 0, 2),
        (6, "Next Day", "Cons", 9.0, "CNS777", "Delivered", 0, 3),
        # name only contains the prefix in another case and is charged under 1: neither premium nor full rate
        (7, "stat rush", "west statcare", 0.5, "AC1", "Delivered", 1, 0),
    ]
    schema = (
        "id long, service_name string, customer_name string, amount_charged double, account_number string, "
        "event string, final_stop_count int, consolidation_count int"
    )
    out = {r["id"]: r for r in payroll.rate_stops(spark.createDataFrame(rows, schema)).collect()}
    assert [out[i]["premium_stops"] for i in range(1, 8)] == [1, 1, 0, 0, 0, 0, 0]
    assert [out[i]["full_stop_rate"] for i in range(1, 8)] == [0, 0, 1, 0, 1, 0, 0]


def test_pod_ladders(spark):
    rows = [
        ("DOE, JANE", DAY, t(4, 30), 0.0),  # before 05:00: never in a ladder
        ("DOE, JANE", DAY, t(6), 0.0),
        ("DOE, JANE", DAY, t(6, 0, 30), 0.0),  # same minute as 06:00
        ("DOE, JANE", DAY, t(7), 0.4),  # deducted: skipped
        ("DOE, JANE", DAY, t(8), 0.0),
    ]
    schema = "driver_name string, delivery_date date, delivery_time timestamp_ntz, signature_time_deduction double"
    r = payroll.pod_ladders(spark.createDataFrame(rows, schema)).first()
    assert [r[f"first_pod_{i}"] for i in (1, 2, 3)] == [t(6), t(8), None]
    assert [r[f"last_pod_{i}"] for i in (1, 2, 3)] == [t(8), t(6), None]


@pytest.mark.parametrize("amount,kept", [(1.5, True), (1.0, False), (None, False)])
def test_summary_rows_keep_charged_scans(spark, amount, kept):
    rows = [("HB0104", "Next Day", amount)]
    df = spark.createDataFrame(rows, "account_number string, service_name string, amount_charged double")
    assert (payroll.summary_rows(df).count() == 1) is kept


def test_stops_are_consolidated_in_one_pass(spark):
    at = dt.datetime(2026, 1, 5, 9)
    rows = [(1, 1, "C", "x", at), (2, 2, "C", "x", at), (3, 3, "C", None, at), (4, 4, "C", None, at), (5, 5, "D", "x", at), (6, 6, None, "x", at), (None, 7, "D", "x", at)]
    scans = spark.createDataFrame(rows, "id long, order_id long, account_number string, address string, delivery_time timestamp_ntz")
    numbered = consolidate_stops(scans.withColumn("delivery_date", F.to_date("delivery_time")), AccountRules(consolidation=frozenset("C")))
    assert {r.order_id: r.consolidation_count for r in numbered.collect()} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        numbered.explain()
    assert "Union" not in plan.getvalue()  # a union would read and join the scans twice


def test_scans_are_shuffled_once_to_find_close_neighbours(spark):
    rows = spark.range(2_000).select(
        "id", (F.col("id") % 7).alias("place"), F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("at"),
        F.rpad(F.col("id").cast("string"), 1_000, "x").alias("notes"),
    )
    flagged = flag_close_neighbor(rows, ["place"], "at", ["id"], 7 * 60, "previous", "close")
    assert sum(not r.close for r in flagged.collect()) == 7
    plan = spark._jvm.PythonSQLUtils.explainString(flagged._jdf.queryExecution(), "formatted")
    (shuffled,) = re.findall(r"sizeInBytes=([\d.]+) MiB", plan)
    assert float(shuffled) < 3  # the notes alone take 2


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_equal_scans_are_close_with_or_without_a_time(spark, direction):
    at = dt.datetime(2026, 1, 5, 10)
    rows = [(1, "A", at), (1, "A", at), (2, "A", at + dt.timedelta(minutes=21)), (3, "A", None), (3, "A", None), (4, None, at), (4, None, at)]
    df = spark.createDataFrame(rows, "id int, place string, at timestamp_ntz")
    flagged = flag_close_neighbor(df, ["place"], "at", ["id"], 20 * 60, direction, "close")
    assert sorted((r.id, r.close) for r in flagged.collect()) == [(1, False), (1, True), (2, False), (3, False), (3, True), (4, False), (4, False)]


def test_delivery_rows_read_the_fees_once(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        delivery_rows(spark, str(tmp_path), as_of="2026-01-05").explain()
    assert len(re.findall(r"ReadSchema: struct<[^>]*amount:string", printed.getvalue())) == 1


def test_credited_scans_carry_little_that_pay_tables_do_not_need(spark):
    # Made-up scans of one parcel drop each; two of them are a minute apart at one address.
    scans = [(i, "Jane Doe", t(10, m), "a note that no pay table shows") for i, m in ((1, 0), (2, 1), (3, 50))]
    rows = spark.createDataFrame(scans, "id long, assignee_name string, delivery_time timestamp_ntz, notes string").withColumns({
        "driver": F.lit("JANEDOE"), "delivery_date": F.lit(DAY), "customer_id": F.lit(1), "order_id": F.col("id"), "on_time": F.lit(1),
        "service_fee": F.lit(1.0), "amount_charged": F.lit(2.0), "several_rows": F.col("id") == 3,
        **{c: F.lit("X") for c in (
            "address", "event", "account_number", "delivery_name", "delivery_address_one", "delivery_state", "delivery_zip", "customer_name", "reference_one",
            "reference_two", "pod_name", "service_name", "order_number", "pickup_name", "pickup_address_one")},
    })
    directory = spark.createDataFrame(
        [(DAY, "10", "Doe", "Jane", "Driver", "A", "HUB", "Jane Doe")],
        "report_id date, department_no string, last_name string, first_name string, job_title string, employee_status string, location string, scan_name string")
    credited = credited_scans(rows, directory, DAY)
    assert [r.notes is None for r in credited.orderBy("id").collect()] == [True, True, False]
    assert [(r.id, r.driver_name, r.stop_count) for r in credited.orderBy("id").collect()] == [(1, "DOE, JANE", 1), (2, "DOE, JANE", 0), (3, "DOE, JANE", 1)]
