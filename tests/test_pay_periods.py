"""Driver reports of many pay periods, secondary runs and refreshes from stored payroll, on the smallest sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import driver_report, payroll
from parcelflow.sources.tables import Tables


def as_rows(df):
    return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.collect())


@pytest.fixture(scope="module")
def reports(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    return path, driver_report.store_reports(spark, sf0001, path)


def test_periods_together_are_as_each_alone(spark, sf0001, reports):
    """A rerun of one period, alone in its plan, leaves the store as it was."""
    path, table = reports
    before, slices = as_rows(table.read()), table.slices()
    assert len(slices) > 1
    again = driver_report.store_reports(spark, sf0001, path, [min(slices)])
    assert again.slices() == slices and as_rows(again.read()) == before


def test_report_takes_the_newest_export_of_each_period(spark, sf0001, reports):
    lines = Tables(spark, sf0001).driver_hours
    newest = {r.period: r.newest for r in lines.groupBy(F.substring("report_id", 1, 5).alias("period")).agg(F.max("report_id").alias("newest")).collect()}
    rows = reports[1].read()
    assert {(r.period, r.report_id) for r in rows.select("period", "report_id").distinct().collect()} <= {*newest.items()}
    assert not rows.where("final_name like '%|%'").count()
    paid = lines.where(F.col("report_id").isin([*newest.values()])).distinct().agg(F.sum(F.col("reg_hours") + F.col("ot_hours") + F.col("dt_hours"))).first()[0]
    assert 0 < rows.agg(F.sum("paid_hours")).first()[0] <= paid + 1e-6
