"""Tracking-page ingestion: pivot detail rows into records, sanitise text, merge, outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import printable_ascii, strip_separators
from parcelflow.operators.html_rows import extract_html_rows

# Detail labels shown on a tracking page and the record column each fills.
DETAIL_LABELS = (
    ("Shipment", "shipment"),
    ("Action", "action"),
    ("Content", "content"),
    ("Signature", "signature"),
    ("Gate Code", "gate_code"),
    ("Suite #", "suite_number"),
    ("Driver", "driver"),
    ("Route", "route"),
    ("Expected Delivery", "expected_delivery"),
    ("Recipient Notes", "recipient_notes"),
    ("Dispatcher Notes", "dispatcher_notes"),
    ("Delivery Information", "delivery_information"),
)

# Free-text fields cleaned to printable ASCII without separator tokens.
FREE_TEXT = ("content", "gate_code", "suite_number", "recipient_notes", "delivery_information")

MAX_TEXT = 255

RECORD_COLUMNS = ("date", "alert") + tuple(c for _, c in DETAIL_LABELS) + ("order_id",)

PAGE_SOURCES = {"listing": "listing_html", "detail": "detail_html"}


def pivot_detail_records(pages: DataFrame) -> DataFrame:
    """One tracking record per page with a detail table.

    The listing row's first cell gives ``date`` (``MM-dd-yyyy``); a one-cell
    detail row is the ``alert``; other rows are label/value pairs, the last
    occurrence of a label winning. Labels match exactly; empty text is NULL.
    The pivot is one conditional aggregate per label over the page's rows.
    """
    rows = extract_html_rows(pages.where(F.col("detail_html").isNotNull()), PAGE_SOURCES)
    listing = rows.where(F.col("source") == "listing")
    dates = listing.groupBy("page_id").agg(
        F.min(F.struct(F.col("row_pos"), F.try_element_at("cells", F.lit(1)).alias("v"))).alias("_first")
    ).select("page_id", F.try_to_date(F.col("_first.v"), "MM-dd-yyyy").alias("date"))
    detail = rows.where(F.col("source") == "detail").withColumn("_n", F.size("cells"))
    label = F.col("cells")[0]
    value = F.try_element_at("cells", F.lit(2))

    def last_where(cond: Column, v: Column) -> Column:
        return F.max(F.when(cond, F.struct(F.col("row_pos").alias("p"), v.alias("v")))).getField("v")

    aggs = [last_where(F.col("_n") == 1, label).alias("alert")]
    for text, col in DETAIL_LABELS:
        aggs.append(last_where((F.col("_n") >= 2) & (label == text), value).alias(col))
    pivoted = detail.groupBy("page_id").agg(*aggs)
    base = pages.where(F.col("detail_html").isNotNull()).select("page_id")
    out = base.join(dates, "page_id", "left").join(pivoted, "page_id", "left")
    cols = ["alert"] + [c for _, c in DETAIL_LABELS]
    return out.select("page_id", "date", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])


def sanitize_records(records: DataFrame, free_text=FREE_TEXT, max_len: int = MAX_TEXT) -> DataFrame:
    """Clean free-text fields, then cut every string column to ``max_len`` characters.

    Free text keeps code points 32-126 only, then loses each '::', ';;' and
    '>>' found in one left-to-right pass. NULL stays NULL.
    """
    out = []
    for field in records.schema.fields:
        c = F.col(field.name)
        if field.name in free_text:
            c = strip_separators(printable_ascii(c))
        if field.dataType.simpleString() == "string":
            c = F.substring(c, 1, max_len)
        out.append(c.alias(field.name))
    return records.select(*out)


def attach_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach ``order_id`` of the order whose number equals the shipment; unknown shipments drop out."""
    o = orders.select(F.col("order_number").alias("shipment"), F.col("id").alias("order_id"))
    return records.join(o, "shipment", "inner")


def tracking_records(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct cleaned tracking records of known orders (``page_id`` is not part of a record)."""
    recs = attach_orders(sanitize_records(pivot_detail_records(pages)), orders)
    return recs.select(*RECORD_COLUMNS).distinct()


def outbox_rows(records: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Delivery-update messages for records: gate code and recipient notes in one note text."""
    note = F.concat(
        F.lit("gatecode:: "),
        F.coalesce(F.col("gate_code"), F.lit("")),
        F.lit(";;deliverynotes:: "),
        F.coalesce(F.col("recipient_notes"), F.lit("")),
    )
    now = run_time if run_time is not None else F.localtimestamp()
    return records.select(
        F.lit("deliveryUpdates").alias("event"),
        F.col("shipment").alias("order_number"),
        note.alias("event_note"),
        now.cast("timestamp_ntz").alias("event_timestamp"),
        F.lit("-3").alias("processed"),
        now.cast("timestamp_ntz").alias("created_at"),
        F.col("order_id").cast("long").alias("order_id"),
    )
