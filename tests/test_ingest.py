"""Tracking-page ingest on made-up pages: records, counts, outbox and flag over repeated runs."""

from __future__ import annotations

import pyarrow as pa
import pytest

from parcelflow.operators.html_rows import rows_of_pages
from parcelflow.plans import ingest


def page(number: int, day: str, shipment: str, action: str = "Leave at door"):
    """An invented saved page with one listing row and a small detail table."""
    listing = f"<tr><td>{day}</td>" + "<td>x</td>" * 7 + "</tr>"
    detail = f"<table><tr><td>Shipment</td><td>{shipment}</td></tr><tr><td>Action</td><td>{action}</td></tr></table>"
    return number, listing, detail


PAGES = "page_id long, listing_html string, detail_html string"


@pytest.fixture
def orders(spark):
    return spark.createDataFrame([(1, "A1"), (2, "A2")], "id long, order_number string")


def test_rows_of_many_pages_come_in_small_batches():
    pages = pa.RecordBatch.from_pydict({"page_id": range(1000), "html": ["<tr><td>a</td><td>b</td></tr><tr><td>c</td></tr>", None] * 500})
    batches = list(rows_of_pages(iter([pages])))
    assert max(b.num_rows for b in batches) <= 400
    rows = [tuple(r.values()) for b in batches for r in b.to_pylist()]
    assert rows == [r for i in range(0, 1000, 2) for r in ((i, 1, ["a", "b"]), (i, 2, ["c"]))]
