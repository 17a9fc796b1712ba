"""Column functions for rental times: strict parsing, epoch seconds, durations and day keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted form of a rental time, as Spark datetime pattern and as a shape check.
RENTAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# \z is the absolute end of the text; $ would also accept a trailing line break.
RENTAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FORMAT = "yyyy-MM-dd"
SECONDS_PER_HOUR = 3600


def parse_rental_time(text: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` to a timestamp (session zone); any other form gives NULL.

    The shape check rejects a ``T`` separator, fractional seconds, unpadded fields and other field
    orders. Text of that exact shape is then converted by Spark's built-in string-to-timestamp cast,
    which is several times cheaper per row than pattern-based parsing and, through ``try_cast``,
    turns impossible dates and times (Feb 30, hour 24) into NULL instead of raising under ANSI mode.
    """
    return F.when(text.rlike(RENTAL_TIME_SHAPE), text.try_cast("timestamp"))


def day_of_valid_text(text: Column, parsed: Column) -> Column:
    """The ``yyyy-MM-dd`` day of a rental time whose text parsed, read straight from the text.

    Equal to formatting the parsed UTC time, without formatting every row.
    """
    return F.when(parsed.isNotNull(), F.substring(text, 1, 10))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_seconds(ts)


def duration_seconds(start: Column, end: Column) -> Column:
    """End minus start in whole seconds; negative when the end precedes the start."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_to_hours(seconds: Column) -> Column:
    return seconds / F.lit(float(SECONDS_PER_HOUR))


def day_key(ts: Column) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd`` text (session zone, pinned to UTC)."""
    return F.date_format(ts, DAY_FORMAT)
