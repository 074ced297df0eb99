"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_wall_time(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def to_epoch_microseconds(wall_time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), wall_time)


def to_epoch_minutes(wall_time: Column) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return F.timestamp_diff("MINUTE", F.expr(_EPOCH), wall_time)
