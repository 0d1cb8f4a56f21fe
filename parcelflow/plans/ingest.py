"""Tracking-page ingestion and the timecard report store.

The batch ingest job turns saved tracking pages into cleaned records of
known orders, merges them into a date-sliced records store, queues an
outbox message for every record not yet queued and sets the application's
has-new-items setting when the store grew. Each step is idempotent: a
rerun, or a retry after a stop, adds no record and no outbox row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from parcelflow.operators import ingest as ops
from parcelflow.operators.html_rows import extract_html_rows
from parcelflow.session import scratch_path
from parcelflow.sources import store
from parcelflow.sources.tables import Tables
from parcelflow.sources.versioned import VersionedTable

RECORD_SCHEMA = StructType(
    [StructField("date", DateType())]
    + [StructField(c, StringType()) for c in ops.RECORD_COLUMNS if c not in ("date", "order_id")]
    + [StructField("order_id", LongType())]
)

OUTBOX_SCHEMA = StructType(
    [
        StructField("event", StringType()),
        StructField("order_number", StringType()),
        StructField("event_note", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("processed", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("order_id", LongType()),
    ]
)

OUTBOX_KEYS = ("order_number", "event_note", "order_id")

NEW_ITEMS_KEY = "DeliveryNotes:HasNewItems"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestStores:
    """Folders of the records store, the outbox and the settings table."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def settings(self) -> str:
        return f"{self.root}/app_configs"


def html_row_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell texts of every table row with data cells, from listing and detail pages."""
    return extract_html_rows(Tables(spark, data_dir).tracking_pages, ops.PAGE_SOURCES)


def tracking_detail_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tracking record per page with a detail table."""
    return ops.pivot_detail_records(Tables(spark, data_dir).tracking_pages)


def tracking_text_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking records with free text cleaned and every string cut to 255 characters."""
    return ops.sanitize_records(ops.pivot_detail_records(Tables(spark, data_dir).tracking_pages))


def records_table(spark: SparkSession, stores: IngestStores) -> VersionedTable:
    """The stored tracking records, one slice for each date."""
    return VersionedTable(spark, stores.records, RECORD_SCHEMA)


def merge_records(records: DataFrame, table: VersionedTable) -> dict[str, int]:
    """Merge ``records`` with the stored ones of their dates, each distinct record once.

    Returns, and logs, how many records these dates had (``existing_rows``) and
    how many came to them (``new_rows``).
    """
    touched = [r.day or "none" for r in records.select(F.col("date").cast("string").alias("day")).distinct().collect()]
    stored = table.slices()
    existing = sum(stored.get(day, 0) for day in touched)
    merged = records.select(*RECORD_SCHEMA.names).unionByName(table.read(touched)).distinct()
    counts = {"existing_rows": existing, "new_rows": sum(table.replace(merged, F.col("date")).values()) - existing}
    log.info("tracking records of %d dates: %s", len(touched), counts)
    return counts


def ingest_tracking_pages(
    spark: SparkSession, pages: DataFrame, orders: DataFrame, stores: IngestStores, report_date=None
) -> dict[str, int]:
    """Run the ingest job once; returns the existing/new record counts and appended outbox rows.

    ``report_date`` limits the run to that date's records (all dates when None).
    """
    records = ops.tracking_records(pages, orders)
    if report_date is not None:
        records = records.where(F.col("date") == F.lit(str(report_date)).cast("date"))
    table = records_table(spark, stores)
    counts = merge_records(records, table)
    appended = store.append_absent(spark, ops.outbox_rows(table.read()), stores.outbox, OUTBOX_KEYS, OUTBOX_SCHEMA)
    if counts["new_rows"]:
        store.set_setting(spark, stores.settings, NEW_ITEMS_KEY, "1")
    return {**counts, "outbox_appended": appended}


def _fresh_stores(spark: SparkSession, store_root: str | None) -> IngestStores:
    return IngestStores(store_root or scratch_path(spark, "tracking-ingest"))


def tracking_page_ingest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Records store after ingesting all saved pages (into a new store unless one is given)."""
    t = Tables(spark, data_dir)
    stores = _fresh_stores(spark, store_root)
    ingest_tracking_pages(spark, t.tracking_pages, t.parcel_orders, stores)
    return records_table(spark, stores).read().select(*ops.RECORD_COLUMNS)


def tracking_records_daily_merge(
    spark: SparkSession, data_dir: str, report_date=None, store_root: str | None = None
) -> DataFrame:
    """That date's records slice after merging the day's new records (default date: newest record date)."""
    t = Tables(spark, data_dir)
    stores = _fresh_stores(spark, store_root)
    records = ops.tracking_records(t.tracking_pages, t.parcel_orders)
    day = records.agg(F.max("date")).scalar() if report_date is None else F.lit(str(report_date)).cast("date")
    table = records_table(spark, stores)
    merge_records(records.where(F.col("date") == day), table)
    return table.read().where(F.col("date") == day).select(*ops.RECORD_COLUMNS)


def outbox_delivery_updates(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Outbox after one ingest run: one delivery-update message per record not queued before."""
    t = Tables(spark, data_dir)
    stores = _fresh_stores(spark, store_root)
    ingest_tracking_pages(spark, t.tracking_pages, t.parcel_orders, stores)
    return store.read_store(spark, stores.outbox, OUTBOX_SCHEMA)


def new_items_flag_update(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Settings table after an ingest run: the has-new-items key is set when records were added."""
    t = Tables(spark, data_dir)
    stores = _fresh_stores(spark, store_root)
    store.set_setting(spark, stores.settings, NEW_ITEMS_KEY, "0")
    ingest_tracking_pages(spark, t.tracking_pages, t.parcel_orders, stores)
    return store.read_settings(spark, stores.settings)


def load_timecard_period(export: DataFrame, table: VersionedTable, period: str) -> None:
    """Replace the stored slice of pay period ``period`` with the export's lines of that period.

    A period is the first five characters of ``report_id``. Exact duplicate
    lines are kept once; other periods are untouched; an export without the
    period's lines leaves its slice empty.
    """
    of_line = F.substring("report_id", 1, 5)
    table.replace(export.where(of_line == period).dropDuplicates(), of_line, clear=[period])


def timecard_period_load(spark: SparkSession, data_dir: str, period: str | None = None, store_path: str | None = None) -> DataFrame:
    """Stored slice of ``period`` (default: the latest period in the export) after loading it."""
    hours = Tables(spark, data_dir).driver_hours
    if period is None:
        period = hours.agg(F.max(F.substring("report_id", 1, 5))).first()[0]
    table = VersionedTable(spark, store_path or scratch_path(spark, "timecard-store"), hours.schema)
    load_timecard_period(hours, table, period)
    return table.read([period]).select("report_id", "last_name", "first_name", "date", "clock_in", "clock_out", "total_hours")
