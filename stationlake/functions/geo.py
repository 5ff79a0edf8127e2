"""Coordinate conversion and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of degrees:minutes:seconds text: a decimal number, with white space around it or not.
DMS_FIELD = r"^\s*([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
DMS_UNITS = (1.0, 60.0, 3600.0)  # degrees, minutes and seconds in a degree

# Mean Earth radius in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def dms_to_decimal(text: Column | str) -> Column:
    """Decimal degrees of coordinate text such as '-09:30:00,000' (-9.5).

    Numbers are read with either decimal sign and without their hyphens; only
    a hyphen at the very start makes the result negative. NULL unless the
    first three fields are numbers; further fields and the range do not matter.
    """
    text = F.col(text) if isinstance(text, str) else text
    fields = F.slice(F.split(F.translate(text, ",-", "."), ":"), 1, len(DMS_UNITS))
    shares = F.zip_with(fields, F.array(*map(F.lit, DMS_UNITS)),
                        lambda field, unit: F.when(field.rlike(DMS_FIELD), field.try_cast("double")) / unit)
    degrees = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share)
    return F.when(text.startswith("-"), -degrees).otherwise(degrees)


def haversine_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
