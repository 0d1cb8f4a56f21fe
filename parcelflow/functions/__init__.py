"""Column-level helpers. Every helper returns a native Spark ``Column``."""

from parcelflow.functions.names import name_key, person_name, normalize_key
from parcelflow.functions.numbers import (
    round_half_up,
    round_up,
    round_even,
    safe_ratio,
    parse_decimal_text,
    short_decimal_text,
)
from parcelflow.functions.timefuncs import (
    to_local_time,
    local_zone,
    week_ending,
    add_business_days,
    floor_minute,
    hours_between,
    add_hours,
    PACIFIC,
)

__all__ = [
    "name_key",
    "person_name",
    "normalize_key",
    "round_half_up",
    "round_up",
    "round_even",
    "safe_ratio",
    "parse_decimal_text",
    "short_decimal_text",
    "to_local_time",
    "local_zone",
    "week_ending",
    "add_business_days",
    "floor_minute",
    "hours_between",
    "add_hours",
    "PACIFIC",
]
