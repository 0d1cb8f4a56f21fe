"""Report dates derived from the data when the caller gives none.

Each default is evaluated once as a single aggregate value (one row, one
column) and used as a date literal. A literal bound reaches the Parquet
scans as a pushed filter, so row groups outside the period are skipped;
a bound left as a scalar subquery would only be applied after reading
every row group.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.tables import read_table


def as_date(value) -> Column:
    """A date literal, or the given column unchanged."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def _date_literal(value) -> Column:
    return F.lit(value).cast("date") if value is not None else F.lit(None).cast("date")


def latest_timecard_date(spark: SparkSession, data_dir: str) -> Column:
    """End of the latest pay period: the last timecard date."""
    return _date_literal(read_table(spark, data_dir, "driver_hours").agg(F.max("date")).first()[0])


def latest_scan_date(spark: SparkSession, data_dir: str) -> Column:
    """Date (UTC) of the newest scan."""
    return _date_literal(read_table(spark, data_dir, "pods").agg(F.to_date(F.max("pod_datetime"))).first()[0])


def period_end_or_default(spark: SparkSession, data_dir: str, period_end) -> Column:
    return latest_timecard_date(spark, data_dir) if period_end is None else as_date(period_end)
