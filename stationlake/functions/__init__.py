"""Column -> Column scalar functions, all built from Spark SQL built-ins."""

from stationlake.functions.geo import dms_to_decimal, haversine_metres
from stationlake.functions.text import (
    is_plain_decimal,
    normalize_text,
    parse_date,
    parse_utc_timestamp,
    trim_spaces,
    truncate_to_int,
)

__all__ = [
    "dms_to_decimal",
    "haversine_metres",
    "is_plain_decimal",
    "normalize_text",
    "parse_date",
    "parse_utc_timestamp",
    "trim_spaces",
    "truncate_to_int",
]
