"""Status events, the ingestion ledger folded from them, and audits of the control data.

Status messages arrive as JSON text on per-ingestion channels. They become a typed,
durable event log; the ledger is a pure fold of that log (order-insensitive
aggregates), so it can be computed in batch or maintained by a streaming
aggregation and gives the same rows either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import channel_ingestion_id
from tripgrid.operators.ordering import positions_within
from tripgrid.schemas import EVENT_LOG_COLUMNS, LEDGER_COLUMNS, TERMINAL_STATUSES

FINALIZE_STEP = "finalize_ingestion_status"
_STRING_FIELDS = ["status", "step", "file_path", "run_id", "error"]
# Date, time of day and offset; a partial time would be read as another day's.
_ISO_TIME = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"
    r"|\d{8}T\d{4}(\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(\d{2})?))$"
)
# Year, month, day, hour, minute, second, fraction, and hours and minutes of the offset.
_ISO_PARTS = r"^(\d{4})-?(\d{2})-?(\d{2}).(\d{2}):?(\d{2})(?::?(\d{2}))?(?:[.,](\d+))?(?:Z|([+-]\d{2}):?(\d{2})?)$"
_INTEGER_FIELDS = ["seq", "rows_received", "rows_loaded", "rows_rejected"]


def _json_field(variant: Column, name: str, kind: str) -> Column:
    """A top-level JSON field, NULL unless present with the JSON type ``kind``."""
    path = F.lit(f"$.{name}")
    raw = F.call_function("variant_get", variant, path)
    json_type = F.call_function("schema_of_variant", raw)
    if kind == "string":
        return F.when(json_type == "STRING", F.call_function("try_variant_get", variant, path, F.lit("string")))
    return F.when(json_type == "BIGINT", F.call_function("try_variant_get", variant, path, F.lit("bigint")))


def _iso_time(text: Column) -> Column:
    """The instant of an ISO 8601 time with offset, in any of its usual forms; NULL for other text."""
    year, month, day, hour, minute, second, fraction, offset_hours, offset_minutes = (
        F.regexp_extract(text, _ISO_PARTS, i + 1) for i in range(9)
    )

    def filled(part: Column, default: str) -> Column:
        return F.when(part == "", default).otherwise(part)

    date, clock = F.concat_ws("-", year, month, day), F.concat_ws(":", hour, minute, filled(second, "00"))
    offset = F.concat_ws(":", filled(offset_hours, "+00"), filled(offset_minutes, "00"))
    plain = F.concat(date, F.lit("T"), clock, F.lit("."), filled(F.substring(fraction, 1, 6), "0"), offset)
    return F.when(text.rlike(_ISO_TIME), plain.try_cast("timestamp"))


def decode_status_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed event rows from raw status messages (one per input row; no de-duplication).

    ``decoded`` is true when the payload is a JSON object. Text fields keep their
    exact values; integer fields are NULL when absent or of another JSON type
    (a counter sent as text is NULL). The ingestion id falls back to the channel's
    and the event time to the arrival time. Key order and spacing do not matter.
    Columns named in ``keep`` are passed through after the log columns.
    """
    # Within brackets, text after the object makes the JSON invalid or a longer array.
    bracketed = F.call_function("try_parse_json", F.concat(F.lit("["), "payload", F.lit("]")))
    alone = F.size(F.call_function("try_variant_get", bracketed, F.lit("$"), F.lit("array<variant>"))) == 1
    # Each projection names what later ones use many times, so a payload is parsed once.
    parsed = messages.withColumn("_json", F.when(alone, F.call_function("try_parse_json", F.col("payload"))))
    is_object = F.call_function("schema_of_variant", F.col("_json")).startswith("OBJECT")
    v = F.col("_object")
    decoded = parsed.withColumn("_object", F.when(is_object, F.col("_json")))
    fields = {name: _json_field(v, name, "string") for name in _STRING_FIELDS}
    fields.update({name: _json_field(v, name, "bigint") for name in _INTEGER_FIELDS})
    payload_id = F.nullif(_json_field(v, "ingestion_id", "string"), F.lit(""))
    payload_time = _iso_time(F.col("_time"))
    return decoded.withColumn("_time", _json_field(v, "timestamp", "string")).select(
        "msg_id",
        F.coalesce(payload_id, channel_ingestion_id("channel")).alias("ingestion_id"),
        F.coalesce(payload_time, F.col("received_at")).alias("event_time"),
        "received_at",
        v.isNotNull().alias("decoded"),
        *[fields[name].alias(name) for name in ["status", "step", "seq", "file_path", "run_id"]],
        *[fields[name].alias(name) for name in ["rows_received", "rows_loaded", "rows_rejected", "error"]],
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
    ).select(*EVENT_LOG_COLUMNS, *[F.col(f"_keep_{c}").alias(c) for c in keep])


def status_event_log(messages: DataFrame) -> DataFrame:
    """The typed event log: one row per distinct msg_id (redelivered copies once)."""
    return decode_status_messages(messages.dropDuplicates(["msg_id"]))


def _first_key() -> Column:
    # "First" in seq order, then event time; events without seq come last.
    return F.struct(F.col("seq").isNull().alias("no_seq"), "seq", "event_time", "msg_id")


def _last_key() -> Column:
    # "Highest seq": events without seq rank lowest.
    return F.struct(F.col("seq").isNotNull().alias("has_seq"), "seq", "event_time", "msg_id")


def ledger_aggregates(events: DataFrame) -> DataFrame:
    """Per-ingestion fold of decoded events into ledger facts.

    Only order-insensitive, duplicate-insensitive aggregates (min_by / max_by over
    an explicit sequence key, min, max), so batch and streaming folds agree and a
    message arriving after a later-seq one changes nothing.
    """
    status = F.col("status")
    first = _first_key()
    terminal = status.isin(*TERMINAL_STATUSES)
    return (
        events.where(F.col("decoded"))
        .groupBy("ingestion_id")
        .agg(
            F.min_by(status, F.when(terminal, first)).alias("terminal_status"),
            F.max(status.isNotNull() & (status != F.lit("pending"))).alias("has_progress"),
            F.min_by("run_id", F.when(F.col("run_id").isNotNull(), first)).alias("run_id"),
            F.max_by(
                F.struct("rows_received", "rows_loaded", "rows_rejected"),
                F.when(F.col("rows_received").isNotNull(), _last_key()),
            ).alias("counters"),
            F.min_by(F.struct("error", "event_time"), F.when(F.col("step") == FINALIZE_STEP, first)).alias("finalize"),
            F.min_by("error", F.when(status == F.lit("failed"), first)).alias("failure_error"),
            F.min_by("event_time", F.when(status == F.lit("running"), first)).alias("started_at"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def ledger_from_aggregates(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """One ledger row per ingestion request, joining its folded facts (if any)."""
    joined = requests.select(
        F.col("ingestion_id").alias("id"), "file_path", F.col("requested_at").alias("created_at")
    ).join(facts.withColumnRenamed("ingestion_id", "id"), on="id", how="left")
    status = F.coalesce(
        F.col("terminal_status"),
        F.when(F.col("has_progress"), F.lit("running")),
        F.lit("pending"),
    )
    return joined.select(
        "id",
        "file_path",
        status.alias("status"),
        "run_id",
        F.coalesce("counters.rows_received", F.lit(0)).cast("long").alias("rows_received"),
        F.coalesce("counters.rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("counters.rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        F.coalesce("finalize.error", "failure_error").alias("error_message"),
        "started_at",
        F.col("finalize.event_time").alias("finished_at"),
        "created_at",
        F.greatest("created_at", "last_event_time").alias("updated_at"),
    ).select(*LEDGER_COLUMNS)


def ingestion_ledger(requests: DataFrame, event_log: DataFrame) -> DataFrame:
    """Current status, counters, error and times of every requested ingestion.

    status is that of the first completed/failed event by seq, else pending when no
    event shows another status, else running. Events of unknown ingestions are ignored.
    """
    return ledger_from_aggregates(requests, ledger_aggregates(event_log))


def ingestion_status(ledger: DataFrame, ingestion_id: str) -> DataFrame:
    """The ledger row of one ingestion id, compared exactly; no row when unknown."""
    return ledger.where(F.col("id") == F.lit(ingestion_id))


def latest_requested_id(requests: DataFrame) -> str | None:
    """Id of the most recent request (ties by greatest id), fetched as one scalar."""
    row = requests.select(F.max(F.struct("requested_at", "ingestion_id")).alias("m")).first()["m"]
    return None if row is None else row["ingestion_id"]


def events_until_terminal(messages: DataFrame) -> DataFrame:
    """What a subscriber of each ingestion's channel sees: its messages in arrival order
    (received_at, then msg_id), up to and including the first completed or failed one.

    Payloads that are not JSON objects are relayed and do not end the feed. The cut
    is found per channel by an aggregate and applied by a join; positions are
    numbered per channel by a range-partitioned ranking, so a busy channel is split
    across tasks.
    """
    typed = decode_status_messages(messages.dropDuplicates(["msg_id"]), keep=("channel", "payload")).select(
        channel_ingestion_id("channel").alias("ingestion_id"), "msg_id", "received_at", "payload", "status", "decoded"
    )
    arrival = F.struct("received_at", "msg_id")
    cuts = (
        typed.where(F.col("decoded") & F.col("status").isin(*TERMINAL_STATUSES))
        .groupBy("ingestion_id")
        .agg(F.min(arrival).alias("cut"))
    )
    numbered = positions_within(typed, ["ingestion_id"], ["received_at", "msg_id"], slice_by=F.date_trunc("hour", "received_at"))
    kept = numbered.join(cuts, on="ingestion_id", how="left").where(
        F.col("cut").isNull() | (arrival <= F.col("cut"))
    )
    return kept.select("ingestion_id", "position", "msg_id", "received_at", "payload")


def ingestion_durations(ledger: DataFrame) -> DataFrame:
    """Finished ingestions with both times: run time in seconds (microseconds as fraction)."""
    done = ledger.where(
        F.col("status").isin(*TERMINAL_STATUSES) & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return done.select(
        F.col("id").alias("ingestion_id"), "status", "started_at", "finished_at", seconds.alias("seconds"), "rows_loaded"
    )


def ingestion_load_rates(ledger: DataFrame) -> DataFrame:
    """Completed ingestions with their run time and loaded rows per second (NULL for zero time)."""
    done = ledger.where(
        (F.col("status") == "completed") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return done.select(
        F.col("id").alias("ingestion_id"),
        "rows_received",
        "rows_loaded",
        (micros / F.lit(1_000_000.0)).alias("seconds"),
        F.when(micros > 0, F.col("rows_loaded") * F.lit(1_000_000.0) / micros).alias("rows_per_second"),
    )


def unfinished_ingestions(ledger: DataFrame, event_log: DataFrame) -> DataFrame:
    """Ingestions still pending or running, with their latest status and event time."""
    last = (
        event_log.where(F.col("decoded"))
        .groupBy("ingestion_id")
        .agg(
            F.max_by("status", F.when(F.col("seq").isNotNull(), F.struct("seq", "event_time", "msg_id"))).alias(
                "last_status"
            ),
            F.max("event_time").alias("last_event_at"),
        )
    )
    open_rows = ledger.where(F.col("status").isin("pending", "running")).select(
        F.col("id").alias("ingestion_id"), "file_path", "status"
    )
    return open_rows.join(last, on="ingestion_id", how="left").select(
        "ingestion_id", "file_path", "status", "last_status", "last_event_at"
    )


def orphan_event_channels(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Channels whose ingestion id matches no request exactly, with message counts and times."""
    per_channel = (
        messages.select(channel_ingestion_id("channel").alias("ingestion_id"), "msg_id", "received_at")
        .groupBy("ingestion_id")
        .agg(
            F.countDistinct("msg_id").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return per_channel.join(requests.select("ingestion_id"), on="ingestion_id", how="left_anti")


def undecodable_status_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose payload is not a JSON object, kept for inspection."""
    log = decode_status_messages(messages.dropDuplicates(["msg_id"]), keep=("channel", "payload"))
    return log.where(~F.col("decoded")).select(
        "msg_id", channel_ingestion_id("channel").alias("ingestion_id"), "received_at", "payload"
    )


def started_ingestions(messages: DataFrame) -> DataFrame:
    """Ingestion ids (from the channel) with a JSON status message other than pending."""
    return shown_progress(decode_status_messages(messages, keep=("channel",)))


def shown_progress(typed: DataFrame) -> DataFrame:
    """Ingestion ids, from the channels of decoded messages, that show a status other than pending."""
    shown = typed.where(F.col("decoded") & F.col("status").isNotNull() & (F.col("status") != F.lit("pending")))
    return shown.select(channel_ingestion_id("channel").alias("ingestion_id")).distinct()


def requests_not_started(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Requests whose channel shows no status but pending: the ones still to run."""
    return requests.join(started_ingestions(messages), on="ingestion_id", how="left_anti")


def missing_file_requests(requests: DataFrame, messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests not yet started whose exact file path is not in the landing folder."""
    waiting = requests_not_started(requests, messages)
    return waiting.join(landed.select("file_path"), on="file_path", how="left_anti").select(
        "ingestion_id", "file_path", "requested_at"
    )


def stale_landed_files(landed: DataFrame, requests: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Landed files that nobody asked to ingest within ``days`` days of their landing.

    Files that landed later than that before ``as_of`` are not judged yet. A request counts for
    a file with exactly its path, from the moment it landed. ``later_requested_at`` is the first
    request after the window, if there is one.
    """
    due = F.timestamp_micros(F.unix_micros("landed_at") + days * 86_400_000_000)
    judged = landed.select("file_id", "file_path", "landed_at", due.alias("due")).where(F.col("due") <= F.lit(as_of))
    asked = judged.join(requests.select("file_path", "requested_at"), on="file_path", how="left")
    files = asked.groupBy("file_id", "file_path", "landed_at").agg(
        F.count_if(F.col("requested_at").between(F.col("landed_at"), F.col("due"))).alias("in_time"),
        F.min(F.when(F.col("requested_at") > F.col("due"), F.col("requested_at"))).alias("later_requested_at"),
    )
    return files.where("in_time = 0").drop("in_time")


def duplicate_file_requests(requests: DataFrame) -> DataFrame:
    """File paths (compared exactly) requested two or more times."""
    return (
        requests.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("requests") >= 2)
    )


def _single_count(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def _rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def check_integrity(raw: DataFrame, requests: DataFrame, messages: DataFrame) -> DataFrame:
    """One violation count per key or referential rule of the raw and control data."""
    request_ids = requests.select("ingestion_id")
    raw_orphans = _single_count(raw.select("ingestion_id").join(request_ids, on="ingestion_id", how="left_anti"),
                                "raw_without_request")
    dup_raw = _rows_with_repeated_key(raw.select("id"), "id").select(F.lit("duplicate_raw_id").alias("rule"), "violations")
    dup_req = _rows_with_repeated_key(request_ids, "ingestion_id").select(
        F.lit("duplicate_request_id").alias("rule"), "violations"
    )
    orphan_msgs = _single_count(
        messages.select("msg_id", channel_ingestion_id("channel").alias("ingestion_id"))
        .join(request_ids, on="ingestion_id", how="left_anti")
        .select("msg_id")
        .distinct(),
        "messages_without_request",
    )
    return raw_orphans.unionByName(dup_raw).unionByName(dup_req).unionByName(orphan_msgs)


def failed_load_leftovers(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows of ingestions that failed, never finished, or have no ledger row."""
    per_ingestion = raw.groupBy("ingestion_id").agg(
        F.count(F.lit(1)).alias("leftover_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    statuses = ledger.select(F.col("id").alias("ingestion_id"), "status")
    joined = per_ingestion.join(statuses, on="ingestion_id", how="left")
    return joined.where(F.col("status").isNull() | F.col("status").isin("failed", "running", "pending")).select(
        "ingestion_id", "status", "leftover_rows", "first_ingested_at", "last_ingested_at"
    )
