"""Event time: parsing the message ``Date`` text and calendar keys.

Accepted ``Date`` forms are ``yyyy-MM-dd``, or that followed by ``T`` or one
space and ``HH:mm:ss`` with an optional fraction and then an optional ``Z`` or
``±hh:mm`` offset.  A time without an offset is UTC.  Any other text, the empty
one included, gives a null timestamp; so does a well-formed but impossible
calendar date.  Fractions beyond microseconds are truncated.

Month keys are taken from the instant in UTC, independent of the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = (
    "^(\\d{4}-\\d{2}-\\d{2})"
    "(?:[T ](\\d{2}:\\d{2}:\\d{2}(?:\\.\\d+)?)(Z|[+-]\\d{2}:\\d{2})?)?\\z")


def parse_event_time(text: Column, further_format: str | None = None) -> Column:
    """Parse a ``Date`` text into a timestamp; null when it does not fit the forms above.

    ``further_format`` is a Spark date pattern without a zone, such as
    ``dd/MM/yyyy HH:mm``, for texts in another form; these are UTC too.
    """
    day = F.regexp_extract(text, DATE_PATTERN, 1)
    clock = F.regexp_extract(text, DATE_PATTERN, 2)
    zone = F.regexp_extract(text, DATE_PATTERN, 3)
    canonical = F.concat(
        day, F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(zone == "", F.lit("Z")).otherwise(zone))
    known = F.when(text.rlike(DATE_PATTERN), canonical.try_cast("timestamp"))
    if further_format is None:
        return known
    return F.coalesce(known, F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{further_format} X")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of the instant in UTC; null for a null instant."""
    day = utc_date(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))


def year_of_month(month: Column) -> Column:
    """The text before the hyphen of a ``yyyy-MM`` key."""
    return F.substring_index(month, "-", 1)


def month_of_month(month: Column) -> Column:
    """The two-digit month after the hyphen of a ``yyyy-MM`` key."""
    return F.substring_index(month, "-", -1)
