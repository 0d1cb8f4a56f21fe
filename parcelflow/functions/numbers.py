"""Rounding and number parsing with the exact semantics pay rules need.

Three rounding modes appear in pay formulas and their position matters:

* :func:`round_half_up` -- round to 6 places first, then half away from zero
  (1.0049996 -> 1.01, 2.675 -> 2.68). Done in decimal arithmetic so binary
  float noise cannot flip a cent.
* :func:`round_up` -- away from zero after flooring at ``places + 4`` digits
  (0.775 -> 0.78, 0.8000001 -> 0.80).
* :func:`round_even` -- banker's rounding of the scaled value (NumPy style).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x)


def round_half_up(c, places: int = 2) -> Column:
    """Round to 6 decimals, then to ``places`` with halves away from zero; returns double.

    NaN and infinite inputs give NULL.
    """
    x = _finite(_col(c).cast("double"))
    return F.round(x.cast("decimal(30,6)"), places).cast("double")


def round_up(c, places: int = 2) -> Column:
    """Away-from-zero rounding after flooring at ``places + 4`` digits; returns double."""
    x = _finite(_col(c).cast("double"))
    scaled = F.floor(x * F.lit(10.0 ** (places + 4))) / F.lit(1e4)
    whole = F.when(scaled < 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    return (whole / F.lit(10.0**places)).cast("double")


def round_even(c, places: int = 2) -> Column:
    """Half-to-even rounding of the scaled double (``rint(x * 10^p) / 10^p``)."""
    x = _finite(_col(c).cast("double"))
    return F.rint(x * F.lit(10.0**places)) / F.lit(10.0**places)


def safe_ratio(a, b) -> Column:
    """``a / b`` with a zero, missing or non-finite result replaced by 0."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.coalesce(_finite(q), F.lit(0.0))


def parse_decimal_text(c) -> Column:
    """Parse fee-style amount text; NULL for '', 'None', 'nan', 'n/a' or any non-number.

    Surrounding white space is ignored. The result is never NaN or infinite.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def short_decimal_text(c, places: int = 2) -> Column:
    """Half-up rounded value as its shortest decimal text with at least one decimal (15.0, 14.25)."""
    return round_half_up(c, places).cast("string")
