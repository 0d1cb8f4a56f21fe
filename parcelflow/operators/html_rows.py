"""Table-row extraction from saved HTML pages.

Browsers decode entities and nested markup in ways a regular expression
cannot follow, so each page is parsed by the standard-library HTML parser
a few pages at a time. Spark still partitions the pages; the
parser only turns one page's text into its rows of cell texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from pyspark import cloudpickle

# Ship this small parser with the UDF itself, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"[ \t\n\r\f]+")
# Pages parsed before their rows are handed on, so memory does not grow with the pages of a task.
_PAGES_AT_ONCE = 200


class _RowParser(HTMLParser):
    """Collects the texts of the ``td`` cells of every ``tr`` that has at least one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self._cells: list[str] | None = None
        self._buf: list[str] | None = None
        self._skip = 0

    def _close_cell(self):
        if self._buf is not None and self._cells is not None:
            self._cells.append(_SPACES.sub(" ", "".join(self._buf)).strip(" "))
        self._buf = None

    def _close_row(self):
        self._close_cell()
        if self._cells:
            self.rows.append(self._cells)
        self._cells = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._skip += 1
        elif tag == "tr":
            self._close_row()
            self._cells = []
        elif tag == "td":
            self._close_cell()
            if self._cells is None:
                self._cells = []
            self._buf = []
        elif tag == "th":
            self._close_cell()

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._skip = max(0, self._skip - 1)
        elif tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._close_row()

    def handle_data(self, data):
        if self._buf is not None and not self._skip:
            self._buf.append(data)

    def finish(self) -> list[list[str]]:
        self.close()
        self._close_row()
        return self.rows


def parse_rows(html: str | None) -> list[list[str]] | None:
    """Rows of cell texts of one page; ``None`` for a missing page."""
    if html is None:
        return None
    parser = _RowParser()
    parser.feed(html)
    return parser.finish()


def rows_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page_id, row_pos, cells) of each table row in batches of (page_id, html)."""
    for batch in batches:
        for at in range(0, batch.num_rows, _PAGES_AT_ONCE):
            part = batch.slice(at, _PAGES_AT_ONCE)
            found = [(i, n, cells) for i, html in enumerate(part.column(1)) for n, cells in enumerate(parse_rows(html.as_py()) or [], 1)]
            page, row_pos, cells = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(page, pa.int64())), pa.array(row_pos, pa.int32()), pa.array(cells, pa.list_(pa.string()))],
                ["page_id", "row_pos", "cells"],
            )


def extract_html_rows(pages: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per table row with data cells, per page and source column.

    ``columns`` maps a source label to the HTML column holding it, e.g.
    ``{"listing": "listing_html", "detail": "detail_html"}``. Output columns:
    ``page_id``, ``source``, ``row_pos`` (1-based among such rows) and ``cells``.
    """
    schema = StructType([pages.schema["page_id"]]).add("row_pos", IntegerType()).add("cells", ArrayType(StringType()))
    parts = []
    for source, column in columns.items():
        rows = pages.select("page_id", column).mapInArrow(rows_of_pages, schema)
        parts.append(rows.select("page_id", F.lit(source).alias("source"), "row_pos", "cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
