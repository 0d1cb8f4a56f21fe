"""On-time rules on made-up deliveries, checked against dates worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow.operators import ontime
from parcelflow.operators.enrichment import with_local_times
from parcelflow.rules import AccountRules, TransitRules

ACCOUNTS = AccountRules(order_date_possession=frozenset({"ORD"}), slow=frozenset({"SLO"}))
TRANSIT = TransitRules(
    remote_terminals=frozenset({"Far"}), remote_customers=frozenset({"RMT"}), remote_zip3=frozenset({"939"}),
    same_day_terminal="Near", late_sort_terminals=frozenset({"Late"}), priority_customers=frozenset({"PRI"}),
)
TIMES = "order_date timestamp_ntz, sort_scan_time timestamp_ntz, hub_arrival_time timestamp_ntz, out_for_delivery_time timestamp_ntz"


def at(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute)


def test_possession_date(spark):
    cases = [  # account, terminal, order, sort scan, hub arrival, out for delivery, possession day
        ("ORD", "Near", at(5), at(7), at(7), at(8), 5),
        ("ACC", "Near", at(5), None, None, None, None),
        ("RMT", "Far", at(5), at(7), at(6, 17), at(8), 6),
        ("RMT", "Far", at(5), at(7), at(6, 16, 59), at(8), 7),
        ("ACC", "Far", at(5), at(7, 3, 59), at(6), at(8), 6),
        ("ACC", "Far", at(5), at(7, 4), at(6), at(8), 7),
        ("ACC", "Near ", at(5), None, at(7, 17), at(8), 7),
        ("ACC", "Near", at(5), None, at(7, 23, 59), at(8), 7),
        ("ACC", "Near", at(5), None, at(7, 16), at(8), 6),
        ("ACC", None, at(5), None, None, at(8), 7),
    ]
    rows = spark.createDataFrame([(i, *c[:-1]) for i, c in enumerate(cases)], f"id int, account_number string, terminal_name string, {TIMES}")
    found = {r.id: r.possession_date for r in ontime.possession_date(rows, ACCOUNTS, TRANSIT).collect()}
    assert [found[i] and found[i].day for i in range(len(cases))] == [c[-1] for c in cases]


def test_transit_days(spark):
    cases = [  # account, terminal, ZIP, sort scan, attempt, days
        ("SLO", "Late", "93901", at(7, 22), 1, 3),
        ("RMT", "Far", "93901", at(7), 1, 2),
        ("RMT", "Far", "90001", at(7), 1, 1),
        ("ACC", "Late", "90001", at(7, 21), 2, 3),
        ("ACC", "Late", "90001", at(7, 3), 1, 2),
        ("ACC", "Late", "90001", at(7, 20, 59), 1, 1),
        ("PRI", "Late", "90001", at(7, 21), 1, 1),
        (None, None, None, None, 1, 1),
    ]
    rows = spark.createDataFrame([(i, *c[:-1]) for i, c in enumerate(cases)], "id int, account_number string, terminal_name string, delivery_zip string, sort_scan_time timestamp_ntz, attempt_number int")
    found = {r.id: r.tnt for r in ontime.transit_days(rows, ACCOUNTS, TRANSIT).collect()}
    assert [found[i] for i in range(len(cases))] == [c[-1] for c in cases]


@pytest.mark.parametrize(("possession", "days", "delivered", "expected"), [
    (dt.date(2026, 1, 8), 1, at(9, 17), 1),
    (dt.date(2026, 1, 8), 1, at(9, 17, 1), 0),
    (dt.date(2026, 1, 9), 1, at(12, 16), 1),  # Friday to Monday
    (None, 1, at(9), None),
    (dt.date(2026, 1, 8), 40, at(9), 0),  # no such business day within the horizon
])
def test_on_time(spark, possession, days, delivered, expected):
    rows = spark.createDataFrame([(possession, days, "17:00:00", delivered)], "possession_date date, tnt int, due_time string, delivery_time timestamp_ntz")
    assert ontime.on_time(rows).first().on_time == expected


def test_times_are_those_of_the_delivery_address(spark):
    late = dt.datetime(2026, 7, 1, 6, 30)  # UTC
    columns = ["order_date", "sort_scan_time", "hub_arrival_time", "out_for_delivery_time", "attempted_time", "pod_datetime"]
    places = [("92480-1", "CA"), ("85001", "az"), ("90001", "CA"), (None, None)]
    rows = spark.createDataFrame([(i, *p, *[late] * 6) for i, p in enumerate(places)], "id int, delivery_zip string, delivery_state string, " + ", ".join(f"{c} timestamp_ntz" for c in columns))
    found = {r.id: r for r in with_local_times(rows).collect()}
    assert [found[i].delivery_time.hour for i in range(4)] == [0, 23, 23, 23]
    assert [found[i].delivery_date.day for i in range(4)] == [1, 30, 30, 30]
    assert all(r.order_date == r.sort_scan_time == r.attempted_time == r.delivery_time for r in found.values())
