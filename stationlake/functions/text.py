"""Text cleaning, strict parsing and lenient casts.

Every function here is null-safe and independent of ANSI mode: malformed
input gives NULL, never an error, so one bad value cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A registry date: two-digit day, two-digit month, four-digit year.
REGISTRY_DATE_FORMAT = "dd/MM/yyyy"
REGISTRY_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# A trailing UTC designator or numeric offset on ISO timestamp text.
ISO_OFFSET = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_json_object(text: Column) -> Column:
    """Text that is exactly one JSON object, parsed; NULL for anything else.

    The parser ignores what follows the first value. Text after an object
    breaks the JSON of at least one of an array and an object around it. The
    value is taken from the array, so that the text is not parsed a third time.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(text.rlike(r"^\s*\{") & in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def normalize_text(c: Column | str) -> Column:
    """Upper-case after trimming ASCII spaces; accents and '' are kept."""
    return F.upper(F.trim(_col(c)))


def parse_date(c: Column | str) -> Column:
    """Strict dd/MM/yyyy text to date; any other shape or an impossible date gives NULL."""
    c = _col(c)
    return F.when(c.rlike(REGISTRY_DATE_SHAPE), F.try_to_date(c, REGISTRY_DATE_FORMAT))


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO timestamp text read as UTC when it carries no offset; not ISO gives NULL.

    The result does not depend on the session time zone.
    """
    c = F.trim(_col(c))
    with_zone = F.when(c.rlike(ISO_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]"), F.try_to_timestamp(with_zone))


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def truncate_to_int(c: Column | str) -> Column:
    """Space-trimmed plain decimal text truncated toward zero to int; else NULL.

    The integer part is read directly from the text, so no rounding through
    floating point can change it; values outside int range give NULL.
    """
    t = F.trim(_col(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast("int"))
