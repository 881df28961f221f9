"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``timestamp_diff`` and ``date_format`` use the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(_EPOCH), time)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def date_time_label(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd_HHmmss."""
    whole_seconds = F.substring_index(time.cast("string"), ".", 1)
    return F.translate(whole_seconds, " :", "_")
