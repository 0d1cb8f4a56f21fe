"""Pay and review rules from the table ``delivery_rules``, one listed value of a rule per row."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from parcelflow.rules import DEFAULT_RULES, Rules, Tier
from parcelflow.sources.tables import read_table

# The table is configuration that people keep; more rows than this are a mistake.
MOST_ROWS = 10_000


def read_rules(spark: SparkSession, data_dir: str, base: Rules = DEFAULT_RULES) -> Rules:
    """``base`` with hubs, rates, supplements, tiers, regions and review groups as the table has them.

    Of a value listed twice, the row with the greater id counts. Missing amounts and
    lower ends of tiers are 0; a tier without an upper end is open.
    """
    rows = read_table(spark, data_dir, "delivery_rules").orderBy("id").limit(MOST_ROWS + 1).collect()
    if len(rows) > MOST_ROWS:
        raise ValueError(f"delivery_rules has more than {MOST_ROWS} rows")
    hubs = {r.value: r for r in rows if r.rule == "hub"}
    supplements = {r.value: r.amount or 0.0 for r in rows if r.rule == "route_supplement"}
    groups: dict[str, list[str]] = {}
    for code, hub in hubs.items():
        if hub.review_group is not None:
            groups.setdefault(hub.review_group, []).append(code)
    pay = replace(
        base.pay,
        hub_stop_rates=tuple((code, hub.amount or 0.0) for code, hub in hubs.items()),
        route_supplements=tuple(supplements.items()),
        tiers=tuple(Tier(r.value, r.min_stops_per_hour or 0.0, r.max_stops_per_hour, r.amount or 0.0, r.earnings_code) for r in rows if r.rule == "productivity_tier"),
        reported_hubs=tuple((code, hub.hub) for code, hub in hubs.items() if hub.hub is not None),
        hub_regions=tuple((code, hub.region) for code, hub in hubs.items() if hub.region is not None),
    )
    return replace(base, pay=pay, review=replace(base.review, review_groups=tuple((group, tuple(codes)) for group, codes in groups.items())))
