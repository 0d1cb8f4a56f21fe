"""The order report keeps every order and multiplies it by its pickup jobs, delivery jobs and pieces."""

from __future__ import annotations

import pytest

from parcelflow.plans import orders
from tests.conftest import duck_query, sample_dirs

FAN_OUT_SQL = """
SELECT sum(greatest(coalesce(p, 0), 1) * greatest(coalesce(d, 0), 1) * greatest(coalesce(k, 0), 1))
FROM parcel_orders o
LEFT JOIN (SELECT order_id, count(*) FILTER (WHERE job_type = 'P') AS p, count(*) FILTER (WHERE job_type = 'D') AS d
           FROM order_jobs GROUP BY order_id) j ON j.order_id = o.id
LEFT JOIN (SELECT order_id, count(*) AS k FROM order_pieces GROUP BY order_id) c ON c.order_id = o.id
"""


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_order_report_rows_and_columns(spark, data_dir):
    df = orders.order_report(spark, data_dir)
    assert len(df.columns) == 50
    _, rows = duck_query(data_dir, FAN_OUT_SQL)
    assert df.count() == rows[0][0]
    assert df.select("order_number").distinct().count() == duck_query(data_dir, "SELECT count(*) FROM parcel_orders")[1][0][0]


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_due_dates_are_those_stored(spark, data_dir):
    found = {(r.order_number, r.due_date) for r in orders.order_report(spark, data_dir).select("order_number", "due_date").distinct().collect()}
    assert found == {*duck_query(data_dir, "SELECT order_number, CAST(due_date AS DATE) FROM parcel_orders")[1]}
