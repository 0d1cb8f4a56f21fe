"""Time helpers: zones, pay weeks, business days and hour arithmetic.

Source times of orders, events, fees and scans are UTC without a zone
(``timestamp_ntz``); wall-clock conversion is explicit through
``convert_timezone`` so results never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
MOUNTAIN = "America/Denver"
ARIZONA = "America/Phoenix"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_time(ts, zone) -> Column:
    """UTC ``timestamp_ntz`` shown as wall-clock time of ``zone`` (name or column)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _col(ts).cast("timestamp_ntz"))


def local_zone(zip_col, state_col, mountain_zips: Iterable[str]) -> Column:
    """Zone of a delivery address: listed ZIP5 -> Mountain; state AZ -> Phoenix; else Pacific."""
    zips = sorted(set(mountain_zips))
    zip5 = F.substring(_col(zip_col), 1, 5)
    in_mountain = zip5.isin(zips) if zips else F.lit(False)
    return (
        F.when(F.coalesce(in_mountain, F.lit(False)), F.lit(MOUNTAIN))
        .when(F.coalesce(_col(state_col) == "AZ", F.lit(False)), F.lit(ARIZONA))
        .otherwise(F.lit(PACIFIC))
    )


def week_ending(d) -> Column:
    """The Saturday on or after the date (a Saturday maps to itself)."""
    return F.next_day(F.date_sub(_col(d).cast("date"), 1), "SAT")


def week_number(t) -> Column:
    """Number of the payroll week, which starts on Sunday: the ISO week + 1, on a Sunday + 2."""
    return F.weekofyear(_col(t)) + F.when(F.dayofweek(_col(t)) == 1, 2).otherwise(1)


def add_business_days(start, n, holidays: Iterable[date | str] = (), horizon_days: int = 17) -> Column:
    """The ``n``-th Monday-to-Friday non-holiday after ``start`` (exclusive).

    Only the ``horizon_days`` calendar days after ``start`` are examined; if
    fewer than ``n`` business days fall there the result is NULL.
    """
    s = _col(start).cast("date")
    hol = sorted({str(h) for h in holidays})
    hol_arr = F.array(*[F.lit(h).cast("date") for h in hol]) if hol else F.array().cast("array<date>")
    days = F.sequence(F.date_add(s, 1), F.date_add(s, horizon_days))
    business = F.filter(
        days,
        lambda x: (~F.dayofweek(x).isin(1, 7)) & (~F.array_contains(hol_arr, x)),
    )
    n_col = _col(n) if not isinstance(n, int) else F.lit(n)
    return F.when(n_col >= 1, F.try_element_at(business, n_col.cast("int")))


def floor_minute(ts) -> Column:
    """Timestamp truncated to the minute, keeping ``timestamp_ntz``."""
    return F.date_trunc("minute", _col(ts)).cast("timestamp_ntz")


def hours_between(a, b) -> Column:
    """Fractional hours from ``a`` to ``b`` (negative when ``b`` precedes ``a``)."""
    return F.timestamp_diff("MICROSECOND", _col(a), _col(b)).cast("double") / F.lit(3.6e9)


def add_hours(ts, hours) -> Column:
    """Timestamp plus a fractional number of hours (microsecond precision)."""
    h = F.lit(hours) if isinstance(hours, (int, float)) else _col(hours)
    return F.timestamp_add("MICROSECOND", F.round(h * F.lit(3.6e9)).cast("long"), _col(ts))
