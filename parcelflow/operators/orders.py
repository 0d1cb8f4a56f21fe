"""Order operators: milestones, fees, territory, billing class, status, local times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.numbers import parse_decimal_text
from parcelflow.functions.timefuncs import local_zone, to_local_time
from parcelflow.operators.relational import filter_membership, pick_per_key
from parcelflow.rules import AccountRules, ServiceRules, SortHubRules, ZoneRules

# Milestone event types and their column prefixes.
MILESTONES = (
    (2, "deleted"),
    (6, "sort_scan"),
    (8, "hub_arrival"),
    (10, "out_for_delivery"),
    (11, "delivered"),
    (12, "attempted"),
    (13, "delayed"),
    (14, "returned"),
)

# Fee names carried on the order report and the column each fills.
CHARGED_FEES = (
    ("AmountCharged", "amount_charged"),
    ("Service", "service_fee"),
    ("Fuel", "fuel_fee"),
    ("Reattempt", "reattempt_fee"),
)


def order_milestones(events: DataFrame, note_required=(10,), notes_of=tuple(name for _, name in MILESTONES)) -> DataFrame:
    """Time of each order's first event of every milestone type, and its note for the types in ``notes_of``.

    One row per distinct ``order_id``. "First" is the earliest
    ``event_timestamp``, ties to the lowest ``id``. For the types in
    ``note_required`` only events with a non-blank note count. A single
    ``groupBy(order_id)`` with one conditional ``min(struct)`` per type:
    partial aggregation before the shuffle, no per-type self-joins.
    """
    aggs = []
    for code, name in MILESTONES:
        cond = F.col("event_id") == code
        if code in note_required:
            cond = cond & F.col("event_note").isNotNull() & (F.trim(F.col("event_note")) != "")
        with_note = [F.col("id").alias("i"), F.col("event_note").alias("n")] if name in notes_of else []
        packed = F.struct(F.col("event_timestamp").alias("t"), *with_note)
        aggs.append(F.min(F.when(cond, packed)).alias(name))
    grouped = events.select("order_id", "event_id", "event_timestamp", "id", "event_note").groupBy("order_id").agg(*aggs)
    out = [F.col("order_id")]
    for _, name in MILESTONES:
        out.append(F.col(f"{name}.t").cast("timestamp_ntz").alias(f"{name}_time"))
        if name in notes_of:
            out.append(F.col(f"{name}.n").alias(f"{name}_note"))
    return grouped.select(*out)


def order_status_column(service_name: str = "service_name"):
    """Status from milestone time columns: delivered, returned-to-sender, created or latest milestone."""
    others = ["deleted", "sort_scan", "hub_arrival", "out_for_delivery", "attempted", "delayed"]
    times = [F.col(f"{m}_time") for m in others]
    latest = F.greatest(*times)
    none_exists = F.lit(True)
    for t in times:
        none_exists = none_exists & t.isNull()
    return (
        F.when(F.col("delivered_time").isNotNull(), F.lit("Delivered"))
        .when(F.coalesce(F.col(service_name) == "RTS", F.lit(False)), F.lit("Returned to Sender"))
        .when(none_exists, F.lit("Created"))
        .when(F.col("deleted_time") == latest, F.lit("Deleted"))
        .when(F.col("delayed_time") == latest, F.lit("Delayed"))
        .when(F.col("attempted_time") == latest, F.lit("Attempted"))
        .when(F.col("out_for_delivery_time") == latest, F.lit("Out for Delivery"))
        .otherwise(F.lit("Received"))
    )


def order_status(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Current status of every order (one row per order, orders without events included)."""
    joined = orders.select(F.col("id").alias("order_id"), "service_name").join(milestones, "order_id", "left")
    return joined.select("order_id", order_status_column().alias("status"))


def fee_amounts(fees: DataFrame) -> DataFrame:
    """Every fee row with its typed amount; unparseable text is NULL and marked unusable."""
    value = parse_decimal_text(F.col("amount"))
    return fees.select(
        "id", "order_id", "name", "created_at", value.alias("amount_value")
    ).withColumn("usable", F.col("amount_value").isNotNull())


def latest_fees(fees: DataFrame, fee_names=CHARGED_FEES) -> DataFrame:
    """Newest version (latest ``created_at``, then highest id) of each charged fee per order.

    One row per order that has at least one of the listed fee names (exact
    match). The newest version's text is parsed; if it does not parse the
    value is NULL even when an older version did.
    """
    names = [n for n, _ in fee_names]
    relevant = fees.where(F.col("name").isin(names)).select("order_id", "name", "created_at", "id", "amount")
    packed = F.struct(F.col("created_at").alias("c"), F.col("id").alias("i"), F.col("amount").alias("a"))
    aggs = [F.max(F.when(F.col("name") == n, packed)).alias(col) for n, col in fee_names]
    grouped = relevant.groupBy("order_id").agg(*aggs)
    return grouped.select("order_id", *[parse_decimal_text(F.col(f"{col}.a")).alias(col) for _, col in fee_names])


def resolve_territory(jobs: DataFrame, zip_codes: DataFrame, territories: DataFrame) -> DataFrame:
    """Terminal and zone names of each job from its ZIP5's newest mapping.

    Zones are deduplicated by name (newest row per name) but matched by id,
    so a superseded zone id finds nothing. Unmatched names become
    ``Missing Terminal`` / ``Missing Zone``. ``zip_codes`` and ``territories``
    are fixed-size reference tables; their deduplicated forms are tiny and
    AQE broadcasts them at run time.
    """
    newest_zip = pick_per_key(zip_codes.select("zip", "updated_at", "id", "terminal_id", "zone_id"), ["zip"], ["updated_at", "id"])
    terminals = territories.where(F.col("kind") == "terminal").select(
        F.col("id").alias("terminal_id"), F.col("name").alias("terminal_name")
    )
    zones_newest = pick_per_key(
        territories.where(F.col("kind") == "zone").select("name", "updated_at", "id"), ["name"], ["updated_at", "id"]
    ).select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name"))
    with_zip5 = jobs.withColumn("zip5", F.substring(F.col("zip"), 1, 5))
    mapped = with_zip5.join(
        newest_zip.select(F.col("zip").alias("zip5"), "terminal_id", "zone_id"), "zip5", "left"
    )
    named = mapped.join(terminals, "terminal_id", "left").join(zones_newest, "zone_id", "left")
    return named.withColumn("terminal_name", F.coalesce(F.col("terminal_name"), F.lit("Missing Terminal"))).withColumn(
        "zone_name", F.coalesce(F.col("zone_name"), F.lit("Missing Zone"))
    )


def classify_packages(
    orders: DataFrame,
    accounts: DataFrame,
    fees: DataFrame,
    rules: AccountRules = AccountRules(),
    exempt_skips_revenue_without_account: bool = False,
) -> DataFrame:
    """Financial and operational billing class of each order, see :func:`with_package_classes`."""
    acct = accounts.select(F.col("id").alias("customer_id"), "account_number")
    revenue = latest_fees(fees, (("AmountCharged", "amount_charged"),))
    base = orders.select(F.col("id").alias("order_id"), "customer_id").join(acct, "customer_id", "left").join(
        revenue, "order_id", "left"
    )
    return with_package_classes(base, rules).select("order_id", "package_financial", "package_operational")


def with_package_classes(rows: DataFrame, rules: AccountRules = AccountRules()) -> DataFrame:
    """Add the billing classes of rows that have their order's ``account_number`` and newest ``amount_charged``.

    ``package_financial``: internal -1; partner or mistaken -2; linehaul or
    monthly 0; charged amount (NULL as 0) below 1 -> 0; else 1.
    ``package_operational`` applies the revenue test only to accounts that are
    not revenue-exempt.
    """
    a = F.col("account_number")
    rev = F.coalesce(F.col("amount_charged"), F.lit(0.0))

    def klass(revenue_rule):
        return (
            F.when(filter_membership(a, rules.internal), F.lit(-1))
            .when(filter_membership(a, rules.partner | rules.mistaken), F.lit(-2))
            .when(filter_membership(a, rules.linehaul | rules.monthly), F.lit(0))
            .when(revenue_rule, F.lit(0))
            .otherwise(F.lit(1))
            .cast("int")
        )

    not_exempt = filter_membership(a, rules.revenue_exempt, negate=True)
    return rows.withColumns({"package_financial": klass(rev < 1), "package_operational": klass((rev < 1) & not_exempt)})


def sort_hub_column(note: Column, rules: SortHubRules = SortHubRules()) -> Column:
    """Sort-hub code from a scan note: the first listed keyword found (any case), else its first three characters upper-cased."""
    lowered = F.lower(note)
    expr = None
    for keyword, code in rules.keywords:
        cond = lowered.contains(keyword.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    fallback = F.upper(F.substring(note, 1, 3))
    code_col = (expr.otherwise(fallback) if expr is not None else fallback)
    return F.when(note.isNull(), F.lit(None)).otherwise(code_col)


def sort_hub_code(events: DataFrame, rules: SortHubRules = SortHubRules()) -> DataFrame:
    """Sort-hub code of every sort-scan event (type 6) from keywords in its note.

    The first keyword in list order that occurs in the note (any case) wins;
    otherwise the note's first three characters upper-cased; NULL note gives NULL.
    """
    return events.where(F.col("event_id") == 6).select(
        "id", "order_id", "event_note", sort_hub_column(F.col("event_note"), rules).alias("hub_code")
    )


def due_time_column(rules: ServiceRules = ServiceRules()):
    """Cut-off time of day (``HH:mm:ss`` text) from ``service_name`` and ``customer_name`` columns.

    The first customer override whose name substring occurs in the customer
    name (case-sensitive) and whose services include the upper-cased service
    name; else the service's cut-off; else the default. The service key is not
    trimmed, so ``'SAME DAY '`` does not match ``'SAME DAY'``.
    """
    key = F.upper(F.col("service_name"))
    cut_map = F.create_map(*[x for k, v in rules.cutoffs for x in (F.lit(k), F.lit(v))]) if rules.cutoffs else None
    expr = None
    for pattern, services, time_text in rules.overrides:
        cond = F.coalesce(F.col("customer_name").contains(pattern) & key.isin(sorted(services)), F.lit(False))
        expr = F.when(cond, F.lit(time_text)) if expr is None else expr.when(cond, F.lit(time_text))
    fallback = F.coalesce(F.try_element_at(cut_map, key), F.lit(rules.default_cutoff)) if cut_map is not None else F.lit(
        rules.default_cutoff
    )
    return expr.otherwise(fallback) if expr is not None else fallback


def due_time(orders: DataFrame, accounts: DataFrame, rules: ServiceRules = ServiceRules()) -> DataFrame:
    """Delivery cut-off time of day of every order (see :func:`due_time_column`)."""
    acct = accounts.select(F.col("id").alias("customer_id"), "customer_name")
    return (
        orders.select(F.col("id").alias("order_id"), "customer_id", "service_name")
        .join(acct, "customer_id", "left")
        .select("order_id", due_time_column(rules).alias("due_time"))
    )


def order_local_times(orders: DataFrame, jobs: DataFrame, rules: ZoneRules = ZoneRules()) -> DataFrame:
    """Order time as wall clock of each delivery job's area (Mountain ZIPs, Arizona, else Pacific)."""
    d_jobs = jobs.where(F.col("job_type") == "D").select("order_id", "zip", "state")
    joined = d_jobs.join(orders.select(F.col("id").alias("order_id"), "order_date"), "order_id", "inner")
    zone = local_zone(F.col("zip"), F.col("state"), rules.mountain_zips)
    return joined.select(
        "order_id", "zip", "state", zone.alias("time_zone"), to_local_time(F.col("order_date"), zone).alias("order_date_local")
    )


def business_day_due_dates(starts: DataFrame, holidays, horizon_days: int = 17) -> DataFrame:
    """Add ``due_date``: the ``n``-th business day after ``start_date`` within the horizon (else NULL)."""
    from parcelflow.functions.timefuncs import add_business_days

    return starts.withColumn(
        "due_date", add_business_days(F.col("start_date"), F.col("n"), holidays, horizon_days)
    )


REPORT_JOB_COLUMNS = ("name", "address_one", "address_two", "city", "state", "zip")
JOB_COLUMNS_WITH_PHONE = (*REPORT_JOB_COLUMNS, "phone")


def order_report(orders: DataFrame, accounts: DataFrame, jobs: DataFrame, pieces: DataFrame, fees: DataFrame,
                 events: DataFrame, zip_codes: DataFrame, territories: DataFrame, account_rules: AccountRules = AccountRules(),
                 zones: ZoneRules = ZoneRules()) -> DataFrame:
    """Fifty-column order report: one row per order, pickup job, delivery job and piece; nothing is filtered.

    Dates and milestone times are wall clock of the delivery job's area.
    Every side is keyed on ``order_id`` and reduced per order before the
    join (milestones, fees, classes) or bounded per order (jobs, pieces), so
    the fan-out of an order is the product of its few jobs and pieces.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "customer_id", "order_number", "reference_one", "reference_two", "service_name",
        "notes", "order_date", "due_date", "pod_name",
    )
    acct = accounts.select(F.col("id").alias("customer_id"), F.col("account_number").alias("customer_code"), "customer_name")
    pickup = jobs.where(F.col("job_type") == "P").select("order_id", *[F.col(c).alias(f"pickup_{c}") for c in REPORT_JOB_COLUMNS])
    delivery = resolve_territory(jobs.where(F.col("job_type") == "D"), zip_codes, territories).select(
        "order_id", "driver_id", "driver_name", *[F.col(c).alias(f"delivery_{c}") for c in JOB_COLUMNS_WITH_PHONE],
        F.col("terminal_name").alias("terminal"), F.col("zone_name").alias("zone"),
    )
    piece = pieces.select("order_id", "weight")
    milestones = order_milestones(events)
    money = latest_fees(fees, (("Service", "service_amount"), ("AmountCharged", "revenue"), ("Fuel", "fuel_fee")))
    classes = classify_packages(orders, accounts, fees, account_rules)
    df = (
        o.join(acct, "customer_id", "left")
        .join(pickup, "order_id", "left")
        .join(delivery, "order_id", "left")
        .join(piece, "order_id", "left")
        .join(milestones, "order_id", "left")
        .join(money, "order_id", "left")
        .join(classes, "order_id", "left")
    )
    zone = local_zone(F.col("delivery_zip"), F.col("delivery_state"), zones.mountain_zips)

    def local(c: str) -> Column:
        return to_local_time(F.col(c), zone)

    milestone_cols = []
    for src, out in (
        ("sort_scan", "sortscan"), ("hub_arrival", "hub_arrival"), ("out_for_delivery", "out_for_delivery"),
        ("attempted", "attempted"), ("delayed", "delayed"), ("delivered", "delivered"), ("deleted", "deleted"),
        ("returned", "rts"),
    ):
        milestone_cols += [local(f"{src}_time").alias(f"{out}_time"), F.col(f"{src}_note").alias(f"{out}_note")]
    return df.select(
        "customer_code", "customer_name", *[f"pickup_{c}" for c in REPORT_JOB_COLUMNS], "driver_id", "driver_name",
        "order_number", "reference_one", "reference_two", *[f"delivery_{c}" for c in JOB_COLUMNS_WITH_PHONE], "weight",
        F.col("service_name").alias("service_type"), "terminal", "zone", "notes",
        F.to_date("due_date").alias("due_date"), F.to_date(local("order_date")).alias("order_date"),
        *milestone_cols, "pod_name", "service_amount", "revenue", "fuel_fee", "package_operational", "package_financial",
        order_status_column().alias("status"),
    )
