"""Trip time parsing, time-of-day buckets and calendar weeks (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted trip time form: date, a space or T, time, an optional fraction of up
# to six digits and an optional offset (Z or +HH:mm / -HH:mm). Anything else is invalid.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_timestamp(text) -> Column:
    """A UTC timestamp from trip time text; NULL for other forms or impossible dates.

    Text without an offset is taken as UTC (the session time zone is pinned to UTC).
    """
    t = _col(text)
    return F.when(t.rlike(TRIP_TIME_PATTERN), t.try_cast("timestamp"))


def time_bucket(ts) -> Column:
    """night (0-5), morning (6-11), afternoon (12-17), otherwise evening, by UTC hour."""
    hour = F.hour(_col(ts))
    return (
        F.when(hour < 6, F.lit("night"))
        .when(hour < 12, F.lit("morning"))
        .when(hour < 18, F.lit("afternoon"))
        .otherwise(F.lit("evening"))
    )


def week_start(ts) -> Column:
    """The date of the Monday (UTC) on or before the timestamp."""
    return F.date_trunc("week", _col(ts)).cast("date")
