"""Column-level building blocks: every function returns a Spark ``Column``.

All of them are compositions of built-in expressions, so they stay inside
whole-stage code generation and run unchanged on streams.
"""

from tripgrid.functions.geo import geohash, parse_point_text, point_struct
from tripgrid.functions.text import channel_ingestion_id, strip_unicode_space
from tripgrid.functions.timeparse import parse_trip_timestamp, time_bucket, week_start
from tripgrid.functions.numeric import mean_rounded_2dp

__all__ = [
    "channel_ingestion_id",
    "geohash",
    "mean_rounded_2dp",
    "parse_point_text",
    "parse_trip_timestamp",
    "point_struct",
    "strip_unicode_space",
    "time_bucket",
    "week_start",
]
