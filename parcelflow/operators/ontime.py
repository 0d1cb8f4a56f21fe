"""On-time rules: possession date, allowed transit days, business-day due date and the on-time flag.

Times are local to the delivery address, as enrichment leaves them. All four are row-level column expressions over enriched delivery rows
(plus one window over the scans of an order for the attempt number), so
they run inside the same stage as the enrichment joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.timefuncs import add_business_days
from parcelflow.operators.relational import filter_membership
from parcelflow.rules import AccountRules, CalendarRules, TransitRules


def _hour(ts: Column) -> Column:
    return F.hour(ts)


def _clock(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def _terminal_in(values) -> Column:
    return filter_membership(F.trim(F.col("terminal_name")), values)


def possession_date(df: DataFrame, accounts: AccountRules = AccountRules(), transit: TransitRules = TransitRules()) -> DataFrame:
    """Add ``possession_date``: the local date the carrier took the parcel.

    First match wins: order-date accounts use the order date; without any
    sort, hub or out-for-delivery scan it is NULL; a remote terminal and
    remote customer with hub arrival in the evening keep the hub date; a sort
    scan before the early-sort hour gives the day before the sort; any sort
    scan gives the sort date; the same-day terminal with a hub arrival in its
    evening window keeps the hub date; a hub arrival gives the day before it; else
    the day before out-for-delivery.
    """
    sort_t = F.col("sort_scan_time")
    hub_t = F.col("hub_arrival_time")
    ofd_t = F.col("out_for_delivery_time")
    order_t = F.col("order_date")
    remote = _terminal_in(transit.remote_terminals) & filter_membership(F.col("account_number"), transit.remote_customers)
    evening_hub = F.coalesce(_hour(hub_t) >= transit.evening_hour, F.lit(False))
    same_day = F.coalesce(F.trim(F.col("terminal_name")) == transit.same_day_terminal, F.lit(False))
    same_day_evening = F.coalesce(_clock(hub_t).between(transit.same_day_window[0], transit.same_day_window[1]), F.lit(False))
    value = (
        F.when(filter_membership(F.col("account_number"), accounts.order_date_possession), F.to_date(order_t))
        .when(sort_t.isNull() & hub_t.isNull() & ofd_t.isNull(), F.lit(None).cast("date"))
        .when(remote & evening_hub, F.to_date(hub_t))
        .when(sort_t.isNotNull() & (_hour(sort_t) < transit.early_sort_hour), F.date_sub(F.to_date(sort_t), 1))
        .when(sort_t.isNotNull(), F.to_date(sort_t))
        .when(same_day & same_day_evening, F.to_date(hub_t))
        .when(hub_t.isNotNull(), F.date_sub(F.to_date(hub_t), 1))
        .otherwise(F.date_sub(F.to_date(ofd_t), 1))
    )
    return df.withColumn("possession_date", value)


def attempt_numbers(countable: DataFrame) -> DataFrame:
    """Add ``attempt_number``: position of the scan among its order's countable scans by time, then id."""
    w = Window.partitionBy("order_id").orderBy("delivery_time", "id")
    return countable.withColumn("attempt_number", F.row_number().over(w).cast("int"))


def transit_days(df: DataFrame, accounts: AccountRules = AccountRules(), transit: TransitRules = TransitRules()) -> DataFrame:
    """Add ``tnt``: allowed business days, the attempt number plus 2, 1 or 0.

    Plus 2 for slow accounts. Plus 1 for a remote terminal, remote customer
    and listed ZIP3, or for a late sort (from the late-sort hour or before the
    early-sort hour) bound for a late-sort terminal when the customer is not
    a priority customer.
    """
    sort_t = F.col("sort_scan_time")
    zip3 = F.substring(F.col("delivery_zip"), 1, 3)
    remote = (
        _terminal_in(transit.remote_terminals)
        & filter_membership(F.col("account_number"), transit.remote_customers)
        & filter_membership(zip3, transit.remote_zip3)
    )
    late_sort = (
        ((_hour(sort_t) >= transit.late_sort_hour) | (_hour(sort_t) < transit.early_sort_hour))
        & _terminal_in(transit.late_sort_terminals)
        & ~F.coalesce(F.col("account_number").isin(sorted(transit.priority_customers)), F.lit(False))
    )
    extra = (
        F.when(filter_membership(F.col("account_number"), accounts.slow), F.lit(2))
        .when(F.coalesce(remote, F.lit(False)) | F.coalesce(late_sort, F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
    )
    return df.withColumn("tnt", (F.col("attempt_number") + extra).cast("int"))


def on_time(df: DataFrame, calendar: CalendarRules = CalendarRules()) -> DataFrame:
    """Add ``business_due_date`` and ``on_time``.

    The due date is the ``tnt``-th business day after the possession date
    within the calendar horizon. ``on_time`` is NULL without a possession
    date, 1 if the due date at the order's cut-off time is not before the
    delivery time, else 0 (also when no due date falls in the horizon).
    """
    due = add_business_days(F.col("possession_date"), F.col("tnt"), calendar.holidays, calendar.horizon_days)
    due_ts = F.try_to_timestamp(F.concat(F.col("business_due_date").cast("string"), F.lit(" "), F.col("due_time"))).cast("timestamp_ntz")
    flag = (
        F.when(F.col("possession_date").isNull(), F.lit(None))
        .when(F.coalesce(due_ts >= F.col("delivery_time"), F.lit(False)), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return df.withColumn("business_due_date", due).withColumn("on_time", flag)
