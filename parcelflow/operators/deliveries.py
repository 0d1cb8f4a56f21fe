"""Delivery operators: countable scans, stop counting, consolidation, driver attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.names import name_key, person_name
from parcelflow.functions.timefuncs import PACIFIC, to_local_time
from parcelflow.operators.relational import filter_membership, flag_close_neighbor, snapshot_as_of
from parcelflow.rules import AccountRules, ServiceRules, StopRules, WorkforceRules

POD_COLUMNS = ("id", "order_id", "order_number", "assignee_name", "pod_datetime", "event")


def with_local_delivery_time(pods: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Add ``delivery_time`` (scan time as wall clock of ``zone``) and its ``delivery_date``."""
    local = to_local_time(F.col("pod_datetime"), zone)
    return pods.withColumn("delivery_time", local).withColumn("delivery_date", F.to_date(F.col("delivery_time")))


def countable_pods(pods: DataFrame, since=None) -> DataFrame:
    """The scans that count for pay and on-time reporting.

    * the lowest-id ``Delivered`` scan of each order number;
    * per (order number, assignee, Pacific date) of ``Attempt`` scans, the
      lowest-id one, if the group's earliest time precedes the order's first
      delivery or the order was never delivered. Scans without an assignee
      are never kept. Lowest id and earliest time are taken independently.

    Both rules need only the scans of one order number, so the filtered scans
    are shuffled once by ``order_number`` and both windows run on that
    partitioning (the attempt-group window clusters on a superset of it).
    """
    df = pods.select(*POD_COLUMNS)
    if since is not None:
        df = df.where(F.col("pod_datetime") >= F.lit(str(since)).cast("timestamp_ntz"))
    df = df.where(F.col("event").isin("Delivered", "Attempt"))
    df = with_local_delivery_time(df).repartition("order_number")
    is_delivered = F.col("event") == "Delivered"
    by_order = Window.partitionBy("order_number")
    df = df.withColumn("_first_delivery", F.min(F.when(is_delivered, F.col("delivery_time"))).over(by_order)).withColumn(
        "_min_delivered_id", F.min(F.when(is_delivered, F.col("id"))).over(by_order)
    )
    group = Window.partitionBy("order_number", "assignee_name", "delivery_date", "event")
    df = df.withColumn("_g_min_id", F.min("id").over(group)).withColumn("_g_first", F.min("delivery_time").over(group))
    keep_delivered = is_delivered & (F.col("id") == F.col("_min_delivered_id"))
    keep_attempt = (
        (F.col("event") == "Attempt")
        & F.col("assignee_name").isNotNull()
        & (F.col("id") == F.col("_g_min_id"))
        & (F.col("_first_delivery").isNull() | (F.col("_g_first") < F.col("_first_delivery")))
    )
    return df.where(keep_delivered | keep_attempt).select(*POD_COLUMNS, "delivery_time", "delivery_date")


def delivery_stop_rows(countable: DataFrame, orders: DataFrame, accounts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Countable scans of known orders with their account and every delivery job of the order.

    ``driver`` is the normalised assignee and ``address`` the normalised
    address line followed by the normalised ZIP (NULL if either is missing).
    """
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "service_name")
    a = accounts.select(F.col("id").alias("customer_id"), "account_number", "customer_name")
    d_jobs = jobs.where(F.col("job_type") == "D").select("order_id", "address_one", "zip")
    rows = countable.join(o, "order_id", "inner").join(a, "customer_id", "left").join(d_jobs, "order_id", "inner")
    return rows.withColumn("driver", name_key(F.col("assignee_name"))).withColumn(
        "address", F.concat(name_key(F.col("address_one")), name_key(F.col("zip")))
    )


def _service_key(col: str = "service_name") -> Column:
    return F.upper(F.trim(F.col(col)))


STOP_TIES = ("order_id", "id")


def stop_counts(rows: DataFrame, accounts: AccountRules = AccountRules(), services: ServiceRules = ServiceRules(),
                stops: StopRules = StopRules()) -> DataFrame:
    """Whether each delivery scan starts a new stop.

    1 for always-a-stop accounts; 0 for the zero-stop service or account; 0
    if the previous scan of the same (driver, customer, address) came at most
    ``merge_window_minutes`` earlier; else 1.
    """
    flagged = flag_close_neighbor(
        rows, ["driver", "customer_id", "address"], "delivery_time", list(STOP_TIES),
        stops.merge_window_minutes * 60, "previous", "_prev_close",
    )
    acct = F.col("account_number")
    value = (
        F.when(filter_membership(acct, accounts.always_a_stop), F.lit(1))
        .when(F.coalesce(_service_key() == services.zero_stop_service, F.lit(False)) | F.coalesce(acct == accounts.zero_stop, F.lit(False)), F.lit(0))
        .when(F.col("_prev_close"), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )
    return flagged.withColumn("stop_count", value).drop("_prev_close")


def detail_rows(rows: DataFrame, accounts: AccountRules = AccountRules(), services: ServiceRules = ServiceRules()) -> DataFrame:
    """Rows that enter the piece-pay detail: excluded accounts and non-delivery or return services dropped."""
    svc_out = filter_membership(_service_key(), services.non_delivery | services.returns)
    return rows.where(filter_membership(F.col("account_number"), accounts.detail_excluded, negate=True) & ~svc_out)


def final_stop_counts(rows: DataFrame, accounts: AccountRules = AccountRules(), stops: StopRules = StopRules()) -> DataFrame:
    """Final stop count per detail scan: 0 if the next scan at the same place follows within the window.

    ``stop_count_old_model`` is 1 for always-a-stop accounts, else the final count.
    """
    flagged = flag_close_neighbor(
        rows, ["driver", "customer_id", "address"], "delivery_time", list(STOP_TIES),
        stops.merge_window_minutes * 60, "next", "_next_close",
    )
    final = F.when(F.col("_next_close"), F.lit(0)).otherwise(F.lit(1)).cast("int")
    old = F.when(filter_membership(F.col("account_number"), accounts.always_a_stop), F.lit(1)).otherwise(final).cast("int")
    return flagged.withColumn("final_stop_count", final).withColumn("stop_count_old_model", old).drop("_next_close")


def consolidate_stops(rows: DataFrame, accounts: AccountRules = AccountRules(), stops: StopRules = StopRules()) -> DataFrame:
    """Number consolidation-account parcels per address and day; later ones are discounted.

    ``consolidation_count`` is the 1-based position among that account
    class's rows with the same address and date (any driver), by time, order
    and scan id; a NULL address counts 1; other accounts get 0.
    ``discounted_stops`` is 1 past ``consolidation_discount_after``.
    """
    is_cons = filter_membership(F.col("account_number"), accounts.consolidation)
    placed = is_cons & F.col("address").isNotNull()
    # Rows without a place each stand alone, so that one pass numbers all and no partition collects them.
    place = [F.when(placed, F.col("address")), F.when(placed, F.col("delivery_date")), F.when(~placed, F.col("id"))]
    w = Window.partitionBy(*place).orderBy("delivery_time", "order_id", "id")
    count = F.when(placed, F.row_number().over(w)).when(is_cons, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return rows.withColumn("consolidation_count", count).withColumn(
        "discounted_stops", (F.col("consolidation_count") > stops.consolidation_discount_after).cast("int")
    )


def directory_by_name(directory: DataFrame, key: Column, key_name: str) -> DataFrame:
    """One directory row per name key: the smallest (department, location, last, first), NULLs last."""
    keyed = directory.withColumn(key_name, key).where(F.col(key_name).isNotNull())
    w = Window.partitionBy(key_name).orderBy(
        F.col("department_no").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
    )
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def attribute_drivers(pods: DataFrame, directory: DataFrame, period_end, rules: WorkforceRules = WorkforceRules()) -> DataFrame:
    """Map each scan's assignee to the directory employee of the period's snapshot.

    Names match on :func:`name_key` (case and spaces never matter); scans of
    unknown names or out-of-scope departments are dropped. Adds
    ``driver_name`` (``LAST, FIRST``), ``department_no`` and ``driver_code``
    (the employee's location).
    """
    snap = snapshot_as_of(directory, "report_id", period_end, rules.snapshot_lag_days)
    snap = snap.where(F.col("department_no").isin(sorted(rules.in_scope_departments)))
    people = directory_by_name(snap, name_key(F.col("scan_name")), "_key").select(
        "_key",
        person_name(F.col("last_name"), F.col("first_name")).alias("driver_name"),
        "department_no",
        F.col("location").alias("driver_code"),
        "job_title",
        "employee_status",
    )
    return pods.withColumn("_key", name_key(F.col("assignee_name"))).join(people, "_key", "inner").drop("_key")
