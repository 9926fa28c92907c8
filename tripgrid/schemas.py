"""Table schemas and column lists of the trip model."""

from __future__ import annotations

from pyspark.sql import types as T

# Header names a trip CSV must carry, in the order they are reported as missing.
REQUIRED_CSV_COLUMNS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

LAT_TYPE = T.DecimalType(10, 8)
LON_TYPE = T.DecimalType(11, 8)

RAW_COLUMNS = [
    "id",
    "ingestion_id",
    "region",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
    "trip_datetime",
    "datasource",
    "ingested_at",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("ingestion_id", T.StringType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("origin_lat", LAT_TYPE, False),
        T.StructField("origin_lon", LON_TYPE, False),
        T.StructField("destination_lat", LAT_TYPE, False),
        T.StructField("destination_lon", LON_TYPE, False),
        T.StructField("trip_datetime", T.TimestampType(), False),
        T.StructField("datasource", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

POINT_TYPE = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

STAGED_COLUMNS = RAW_COLUMNS + [
    "origin_geom",
    "destination_geom",
    "origin_grid",
    "destination_grid",
    "time_bucket",
    "week_start",
]

TRIP_GROUP_KEYS = ["origin_grid", "destination_grid", "time_bucket"]
WEEKLY_KEYS = ["region", "week_start", "origin_grid"]

LEDGER_COLUMNS = [
    "id",
    "file_path",
    "status",
    "run_id",
    "rows_received",
    "rows_loaded",
    "rows_rejected",
    "error_message",
    "started_at",
    "finished_at",
    "created_at",
    "updated_at",
]

EVENT_LOG_COLUMNS = [
    "msg_id",
    "ingestion_id",
    "event_time",
    "received_at",
    "decoded",
    "status",
    "step",
    "seq",
    "file_path",
    "run_id",
    "rows_received",
    "rows_loaded",
    "rows_rejected",
    "error",
]

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("ingestion_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("decoded", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("rows_received", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

STATUS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Statuses that end an ingestion's event feed.
TERMINAL_STATUSES = ["completed", "failed"]
