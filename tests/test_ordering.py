"""Positions within groups, strict event decoding and exact marks."""

import datetime as dt
from pyspark.sql import functions as F

from tripgrid.operators.audit import decode_status_messages


def test_payloads_must_be_one_object_and_times_complete(spark):
    received = dt.datetime(2024, 5, 1, 8)
    # Payloads made up for this test.
    payloads = ['{"status":"completed"} trailing', '{"status":"completed"},{}', '{"timestamp":"2024"}', '{"timestamp":"12:30"}',
                '{"timestamp":"2024-04-30T10:00:00"}', '{"timestamp":"2024-04-30T10:00:00+02:00"}']
    messages = spark.createDataFrame([(i, "ingestion:x:events", received, p) for i, p in enumerate(payloads)], "msg_id long, channel string, received_at timestamp, payload string")
    rows = decode_status_messages(messages).orderBy("msg_id").select("decoded", (F.col("event_time") == F.col("received_at")).alias("arrival"), "status").collect()
    assert [r["decoded"] for r in rows] == [False, False, True, True, True, True]
    assert [r["arrival"] for r in rows] == [True, True, True, True, True, False]
    assert rows[0]["status"] is None
