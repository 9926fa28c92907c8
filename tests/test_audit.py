"""Ledger, feeds and integrity on made-up status messages."""

from __future__ import annotations

import datetime as dt
import json

from tripgrid.operators import audit

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _messages(spark, feeds):
    """feeds: {ingestion_id: [payload dict or raw text, ...]} -> status message rows."""
    rows, msg_id = [], 0
    for ingestion_id, payloads in feeds.items():
        for i, payload in enumerate(payloads):
            msg_id += 1
            text = payload if isinstance(payload, str) else json.dumps(payload)
            rows.append((msg_id, f"ingestion:{ingestion_id}:events", T0 + dt.timedelta(seconds=msg_id), text))
    return spark.createDataFrame(rows, "msg_id long, channel string, received_at timestamp, payload string")


def _ev(status, seq, step=None, **extra):
    return {"status": status, "seq": seq, "step": step or status, **extra}


# Made-up ingestion feeds covering the ledger cases.
FEEDS = {
    "done": [_ev("pending", 1), _ev("running", 2), _ev("validating_csv", 3),
             _ev("loading_raw", 4, rows_loaded=10), _ev("loading_raw", 5, rows_received=12, rows_loaded=10, rows_rejected=2),
             _ev("completed", 6, "finalize_ingestion_status")],
    "failed": [_ev("pending", 1), _ev("running", 2), _ev("validating_csv", 3),
               _ev("failed", 4, "validate_csv", error="bad header"),
               _ev("failed", 5, "finalize_ingestion_status", error="validate_csv failed")],
    "stuck": [_ev("pending", 1), _ev("running", 2), _ev("validating_csv", 3), _ev("loading_raw", 4)],
    "waiting": [_ev("pending", 1)],
    "noisy": [_ev("running", 1), "heartbeat", _ev("completed", 3, "finalize_ingestion_status")],
    "late": [_ev("pending", 1), _ev("completed", 3, "finalize_ingestion_status"), _ev("running", 2)],
}


def _requests(spark, ids):
    return spark.createDataFrame([(i, f"{i}.csv", T0) for i in ids], "ingestion_id string, file_path string, requested_at timestamp")


def test_ledger_cases(spark):
    messages = _messages(spark, FEEDS)
    requests = _requests(spark, list(FEEDS) + ["silent"])
    ledger = {r.id: r for r in audit.ingestion_ledger(requests, audit.status_event_log(messages)).collect()}
    assert (ledger["done"].status, ledger["done"].rows_received, ledger["done"].rows_loaded,
            ledger["done"].rows_rejected) == ("completed", 12, 10, 2)
    assert ledger["failed"].status == "failed" and ledger["failed"].error_message == "validate_csv failed"
    assert (ledger["failed"].rows_received, ledger["failed"].rows_loaded) == (0, 0)
    assert ledger["stuck"].status == "running" and ledger["stuck"].finished_at is None
    assert ledger["waiting"].status == "pending" and ledger["waiting"].started_at is None
    assert ledger["silent"].status == "pending" and ledger["silent"].updated_at == T0
    assert ledger["noisy"].status == "completed"
    assert ledger["late"].status == "completed" and ledger["late"].started_at is not None


def test_feed_cut_and_positions(spark):
    messages = _messages(spark, FEEDS)
    rows = audit.events_until_terminal(messages).collect()
    kept = {}
    for r in rows:
        kept.setdefault(r.ingestion_id, []).append((r.position, r.msg_id))
    assert [p for p, _ in sorted(kept["failed"])] == [1, 2, 3, 4]
    assert len(kept["done"]) == 6 and len(kept["stuck"]) == 4 and len(kept["noisy"]) == 3
    assert len(kept["late"]) == 2


def test_redelivered_copies_count_once(spark):
    messages = _messages(spark, {"x": [_ev("pending", 1), _ev("running", 2)]})
    doubled = messages.unionByName(messages.where("msg_id = 2"))
    assert audit.status_event_log(doubled).count() == 2
    assert audit.events_until_terminal(doubled).count() == 2


def test_typed_fields(spark):
    messages = _messages(spark, {"x": [
        {"status": "loading_raw", "seq": 2, "rows_loaded": "n/a", "rows_received": 5, "ingestion_id": "",
         "timestamp": "2024-03-01T14:00:00+02:00"},
        '{"status": "loading_raw", "seq": 3',
        '[1, 2]',
    ]})
    log = {r.msg_id: r for r in audit.status_event_log(messages).collect()}
    first = log[1]
    assert first.decoded and first.rows_loaded is None and first.rows_received == 5
    assert first.ingestion_id == "x" and first.event_time == dt.datetime(2024, 3, 1, 12, 0)
    assert not log[2].decoded and not log[3].decoded and log[2].event_time == log[2].received_at


def test_integrity_counts(spark):
    messages = _messages(spark, {"known": [_ev("pending", 1)], "stranger": [_ev("pending", 1), _ev("running", 2)]})
    requests = _requests(spark, ["known", "known2"]).unionByName(_requests(spark, ["known2"]))
    raw = spark.createDataFrame([(1, "known"), (1, "ghost"), (2, "known")], "id long, ingestion_id string")
    got = {r.rule: r.violations for r in audit.check_integrity(raw, requests, messages).collect()}
    assert got == {"raw_without_request": 1, "duplicate_raw_id": 2, "duplicate_request_id": 2,
                   "messages_without_request": 2}


def test_repeated_key_payload_is_decoded_with_last_value(spark):
    messages = _messages(spark, {"x": ['{"status": "pending", "seq": 1, "status": "running"}']})
    row = audit.status_event_log(messages).first()
    assert row.decoded and row.status == "running" and row.seq == 1


def test_event_times_in_all_iso_forms(spark):
    """Made-up messages; a text that is no full time with offset falls back to the arrival time."""
    arrival, event = dt.datetime(2024, 6, 1), dt.datetime(2024, 5, 1, 8)
    forms = {
        "2024-05-01T10:00+02:00": event, "2024-05-01T10:00:00,5+00:00": dt.datetime(2024, 5, 1, 10, 0, 0, 500_000), "20240501T080000Z": event,
        "2024-05-01 08:00:00Z": event, "2024-05-01T10:00:00+0200": event, "2024-05-01T10+02": arrival, "20240501T0300-05": event,
        "2024-05-01T08:00:00.123456789Z": dt.datetime(2024, 5, 1, 8, 0, 0, 123_456), "2024-05-01T08:00:00": arrival, "2024-02-30T08:00:00Z": arrival,
    }
    rows = [(i, "ingestion:a:events", arrival, json.dumps({"timestamp": text})) for i, text in enumerate(forms)]
    found = audit.decode_status_messages(spark.createDataFrame(rows, "msg_id long, channel string, received_at timestamp, payload string")).collect()
    assert {list(forms)[r.msg_id]: r.event_time for r in found} == forms


def test_payloads_are_parsed_once(spark):
    log = audit.status_event_log(_messages(spark, FEEDS))
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("payload#") < 20  # one mention for every use of the text, not for every field
