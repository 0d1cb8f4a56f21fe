"""Reading tables by their declared columns, and the rules kept in a table."""

from __future__ import annotations

from parcelflow.plans import orders
from parcelflow.rules import Tier
from parcelflow.sources.delivery_rules import read_rules
from parcelflow.sources.tables import Tables


def test_absent_columns_read_as_missing(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "order_id long, event_id int").selectExpr("*", "timestamp_ntz'2026-01-05 10:00:00' event_timestamp", "7L id").write.parquet(str(tmp_path / "order_events.parquet"))
    row = orders.order_milestones(spark, str(tmp_path)).first()
    assert row.deleted_time.hour == 10 and row.deleted_note is None
    assert dict(Tables(spark, str(tmp_path)).order_events.dtypes)["created_at"] == "timestamp_ntz"


def test_rules_of_a_table(spark, tmp_path):
    rows = [
        (1, "hub", "AAA", 1.5, "AAA/BBB", "North", "review a", None, None, None),
        (2, "hub", "BBB", 0.0, "AAA/BBB", None, None, None, None, None),
        (3, "route_supplement", "AAA01", 3.5, None, None, None, None, None, None),
        (4, "route_supplement", "AAA01", 6.0, None, None, None, None, None, None),
        (5, "productivity_tier", "55", 2.0, None, None, None, 8.0, None, 102),
        (6, "productivity_tier", "20", None, None, None, None, None, None, None),
    ]
    kinds = "id long, rule string, value string, amount double, hub string, region string, review_group string, min_stops_per_hour double, max_stops_per_hour double, earnings_code int"
    spark.createDataFrame(rows, kinds).write.parquet(str(tmp_path / "delivery_rules.parquet"))
    rules = read_rules(spark, str(tmp_path))
    assert rules.pay.per_stop_hubs == {"AAA"} and dict(rules.pay.route_supplements) == {"AAA01": 6.0}
    assert rules.review.review_groups == (("review a", ("AAA",)),) and rules.pay.tiers == (Tier("55", 8.0, None, 2.0, 102), Tier("20", 0.0, None, 0.0, None))
