"""Name normalisation used to match scanner names, timecards and the directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Upper-cased text with every white-space character removed (NULL stays NULL)."""
    return F.upper(F.regexp_replace(_col(c), r"\s+", ""))


def normalize_key(*cols) -> Column:
    """Concatenation of :func:`name_key` of each column; NULL if any part is NULL."""
    return F.concat(*[name_key(c) for c in cols])


def person_name(last, first) -> Column:
    """``LAST, FIRST``: both parts trimmed and upper-cased (the timecard identity)."""
    return F.concat(F.upper(F.trim(_col(last))), F.lit(", "), F.upper(F.trim(_col(first))))
