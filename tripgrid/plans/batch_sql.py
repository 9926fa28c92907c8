"""Reference SQL (DuckDB dialect) for the batch jobs, used to test them.

Each constant computes, over the Parquet tables registered as views under their
table names, what the job of the same name returns. Times are compared in UTC:
every timestamp is converted with ``timezone('UTC', ...)`` before hours, weeks or
output. Averages use integer arithmetic for exact half-away-from-zero rounding.
"""

from __future__ import annotations

_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def duckdb_geohash(lon: str, lat: str, precision: int = 5) -> str:
    """A DuckDB expression for the precision-p geohash of 8-decimal (lon, lat) columns."""
    lon_bits = (5 * precision + 1) // 2
    lat_bits = (5 * precision) // 2

    def index(col: str, offset: int, bits: int, span_power: int) -> str:
        up = max(bits - span_power, 0)
        down = max(span_power - bits, 0)
        units = f"CAST(({col} + {offset}) * 100000000 AS BIGINT)"
        return f"least(({units} * {1 << up}) // {17578125 * (1 << down)}, {(1 << bits) - 1})"

    x = index(lon, 180, lon_bits, 11)
    y = index(lat, 90, lat_bits, 10)
    chars = []
    for i in range(precision):
        terms = []
        for j in range(5):
            k = 5 * i + j
            if k % 2 == 0:
                bit = f"((({x}) >> {lon_bits - 1 - k // 2}) & 1)"
            else:
                bit = f"((({y}) >> {lat_bits - 1 - k // 2}) & 1)"
            terms.append(f"({bit} << {4 - j})")
        chars.append(f"substr('{_BASE32}', CAST(({' | '.join(terms)}) AS INTEGER) + 1, 1)")
    on_globe = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return f"(CASE WHEN {on_globe} THEN concat({', '.join(chars)}) END)"


def _average(total: str, count: str) -> str:
    return (
        f"CAST(CASE WHEN {count} > 0 THEN CAST((200 * {total} + {count}) // (2 * {count}) AS DECIMAL(18,0)) * 0.01 "
        f"ELSE 0 END AS DECIMAL(10,2))"
    )


ORIGIN_GRID = duckdb_geohash("origin_lon", "origin_lat")
DESTINATION_GRID = duckdb_geohash("destination_lon", "destination_lat")
TRIP_TIME = "timezone('UTC', trip_datetime)"
WEEK = f"CAST(date_trunc('week', {TRIP_TIME}) AS DATE)"
BUCKET = (
    f"CASE WHEN hour({TRIP_TIME}) < 6 THEN 'night' WHEN hour({TRIP_TIME}) < 12 THEN 'morning' "
    f"WHEN hour({TRIP_TIME}) < 18 THEN 'afternoon' ELSE 'evening' END"
)
STAGED = f"""(SELECT id, ingestion_id, region, origin_lat, origin_lon, destination_lat, destination_lon,
    {TRIP_TIME} AS trip_datetime, datasource, timezone('UTC', ingested_at) AS ingested_at,
    {ORIGIN_GRID} AS origin_grid, {DESTINATION_GRID} AS destination_grid, {BUCKET} AS time_bucket,
    {WEEK} AS week_start
  FROM raw_trips)"""
BOX_PREDICATE = "origin_lon BETWEEN -87.95 AND -87.85 AND origin_lat BETWEEN -1.25 AND -1.15"
MARK = "TIMESTAMP '2024-06-30 00:00:00'"

WITH_GRIDS_SQL = f"SELECT id, {ORIGIN_GRID} AS origin_grid, {DESTINATION_GRID} AS destination_grid FROM raw_trips"
WITH_TIME_BUCKET_SQL = f"SELECT id, {BUCKET} AS time_bucket FROM raw_trips"
WITH_WEEK_START_SQL = f"SELECT id, {WEEK} AS week_start FROM raw_trips"
WITH_GEOMETRY_SQL = """SELECT id,
  struct_pack(lon := CAST(origin_lon AS DOUBLE), lat := CAST(origin_lat AS DOUBLE), srid := 4326) AS origin_geom,
  struct_pack(lon := CAST(destination_lon AS DOUBLE), lat := CAST(destination_lat AS DOUBLE), srid := 4326)
    AS destination_geom
FROM raw_trips"""

STAGE_TRIPS_SQL = f"""SELECT id, ingestion_id, region, origin_lat, origin_lon, destination_lat, destination_lon,
  trip_datetime, datasource, ingested_at,
  struct_pack(lon := CAST(origin_lon AS DOUBLE), lat := CAST(origin_lat AS DOUBLE), srid := 4326) AS origin_geom,
  struct_pack(lon := CAST(destination_lon AS DOUBLE), lat := CAST(destination_lat AS DOUBLE), srid := 4326)
    AS destination_geom,
  origin_grid, destination_grid, time_bucket, week_start
FROM {STAGED}"""

SCAN_TRIPS_SQL = f"""SELECT id, ingestion_id, region, origin_lat, origin_lon, destination_lat, destination_lon,
  {TRIP_TIME} AS trip_datetime, datasource, timezone('UTC', ingested_at) AS ingested_at
FROM raw_trips
WHERE {TRIP_TIME} >= TIMESTAMP '2024-01-01 00:00:00' AND {TRIP_TIME} < TIMESTAMP '2024-04-01 00:00:00'"""

WRITE_RAW_SQL = f"""SELECT id, ingestion_id, region, origin_lat, origin_lon, destination_lat, destination_lon,
  {TRIP_TIME} AS trip_datetime, datasource, timezone('UTC', ingested_at) AS ingested_at
FROM raw_trips"""

FILTER_BBOX_SQL = f"""SELECT id, region, origin_lon, origin_lat, {TRIP_TIME} AS trip_datetime
FROM raw_trips WHERE {BOX_PREDICATE}"""

NEW_SINCE_SQL = f"""SELECT id, ingestion_id, region, {TRIP_TIME} AS trip_datetime, datasource,
  timezone('UTC', ingested_at) AS ingested_at
FROM raw_trips
WHERE timezone('UTC', ingested_at) > (
  SELECT coalesce(max(timezone('UTC', ingested_at)), TIMESTAMP '1970-01-01 00:00:00')
  FROM raw_trips WHERE timezone('UTC', ingested_at) <= {MARK})"""

WITH_BATCH_MARK_SQL = f"""SELECT id, (SELECT max(timezone('UTC', ingested_at)) FROM raw_trips
    WHERE timezone('UTC', ingested_at) > {MARK}) AS batch_mark
FROM raw_trips WHERE timezone('UTC', ingested_at) > {MARK}"""

TRIP_GROUP_PARTIALS_SQL = f"""SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
  min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at,
  (SELECT max(ingested_at) FROM {STAGED} WHERE ingested_at > {MARK}) AS max_ingested_at
FROM {STAGED} s WHERE ingested_at > {MARK}
GROUP BY origin_grid, destination_grid, time_bucket"""

WEEKLY_TRIP_PARTIALS_SQL = f"""SELECT region, week_start, origin_grid, count(*) AS trip_count,
  (SELECT max(ingested_at) FROM {STAGED} WHERE ingested_at > {MARK}) AS max_ingested_at
FROM {STAGED} s WHERE ingested_at > {MARK}
GROUP BY region, week_start, origin_grid"""

TRIP_GROUPS_SQL = f"""SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
  min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at
FROM {STAGED} GROUP BY origin_grid, destination_grid, time_bucket"""

WEEKLY_TRIPS_SQL = f"""SELECT region, week_start, origin_grid, count(*) AS trip_count
FROM {STAGED} GROUP BY region, week_start, origin_grid"""

TOP_TRIP_GROUPS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, origin_grid, destination_grid,
    time_bucket) AS INTEGER) AS rank, origin_grid, destination_grid, time_bucket, trip_count
FROM (SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count FROM {STAGED}
      WHERE origin_grid IS NOT NULL AND destination_grid IS NOT NULL
      GROUP BY origin_grid, destination_grid, time_bucket)
QUALIFY rank <= 20"""

TOP_ORIGIN_CELLS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, origin_grid) AS INTEGER) AS rank,
  origin_grid, trip_count, regions
FROM (SELECT origin_grid, count(*) AS trip_count, count(DISTINCT region) AS regions FROM {STAGED}
      WHERE origin_grid IS NOT NULL GROUP BY origin_grid)
QUALIFY rank <= 20"""

UPSERT_STAGED_SQL = f"""WITH target AS (SELECT * FROM {STAGED} WHERE ingested_at <= {MARK}),
updates AS (SELECT id, upper(region) AS region, trip_datetime, datasource, ingested_at, origin_grid,
    destination_grid, time_bucket, week_start
  FROM {STAGED} WHERE ingested_at > TIMESTAMP '2024-06-23 00:00:00')
SELECT id, region, trip_datetime, datasource, ingested_at, origin_grid, destination_grid, time_bucket, week_start
FROM target WHERE id NOT IN (SELECT id FROM updates)
UNION ALL SELECT * FROM updates"""

REFRESH_STAGED_TRIPS_SQL = f"""SELECT id, ingestion_id, region, trip_datetime, datasource, ingested_at, origin_grid,
  destination_grid, time_bucket, week_start
FROM {STAGED}
WHERE ingested_at <= {MARK}
   OR ingested_at > (SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01') FROM {STAGED}
                     WHERE ingested_at <= {MARK})"""

_GROUP_BATCH = """SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
  min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at, max(max(ingested_at)) OVER () AS max_ingested_at
FROM {source} GROUP BY origin_grid, destination_grid, time_bucket"""
_WEEKLY_BATCH = """SELECT region, week_start, origin_grid, count(*) AS trip_count,
  max(max(ingested_at)) OVER () AS max_ingested_at
FROM {source} GROUP BY region, week_start, origin_grid"""
_FIRST = f"(SELECT * FROM {STAGED} WHERE ingested_at <= {MARK})"
_SECOND = f"(SELECT * FROM {STAGED} WHERE ingested_at > (SELECT max(ingested_at) FROM {STAGED} WHERE ingested_at <= {MARK}))"

REFRESH_TRIP_GROUP_PARTIALS_SQL = (
    _GROUP_BATCH.format(source=_FIRST) + "\nUNION ALL\n" + _GROUP_BATCH.format(source=_SECOND)
)
REFRESH_WEEKLY_PARTIALS_SQL = _WEEKLY_BATCH.format(source=_FIRST) + "\nUNION ALL\n" + _WEEKLY_BATCH.format(source=_SECOND)

BACKFILL_PARTIALS_BY_INGESTION_SQL = f"""SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
  min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at, ingested_at AS max_ingested_at
FROM {STAGED} WHERE ingested_at IS NOT NULL
GROUP BY ingested_at, origin_grid, destination_grid, time_bucket"""

WEEKLY_AVERAGE_BBOX_SQL = f"""SELECT {_average('coalesce(sum(n), 0)', 'count(*)')} AS weekly_average
FROM (SELECT {WEEK} AS week_start, count(*) AS n FROM raw_trips WHERE {BOX_PREDICATE} GROUP BY 1)"""

BBOX_WEEKLY_SERIES_SQL = f"""SELECT {WEEK} AS week_start, count(*) AS trips FROM raw_trips WHERE {BOX_PREDICATE}
GROUP BY 1"""

WEEKLY_AVERAGE_REGION_SQL = f"""SELECT {_average('coalesce(sum(n), 0)', 'count(*)')} AS weekly_average,
  'Velmora' AS region
FROM (SELECT {WEEK} AS week_start, count(*) AS n FROM raw_trips WHERE region = 'Velmora' GROUP BY 1)"""

WEEKLY_AVERAGE_ALL_REGIONS_SQL = f"""SELECT region, count(*) AS weeks, CAST(sum(n) AS BIGINT) AS trips,
  {_average('sum(n)', 'count(*)')} AS weekly_average
FROM (SELECT region, {WEEK} AS week_start, count(*) AS n FROM raw_trips GROUP BY 1, 2) GROUP BY region"""

REGION_WEEKLY_SERIES_SQL = f"""SELECT region, week_start, count(*) AS trips, count(DISTINCT origin_grid) AS origin_cells
FROM {STAGED} GROUP BY region, week_start"""

WEEKLY_VOLUME_CHANGE_SQL = f"""WITH s AS (SELECT region, {WEEK} AS week_start, count(*) AS trips FROM raw_trips
  GROUP BY 1, 2)
SELECT c.region, c.week_start, c.trips, coalesce(p.trips, 0) AS previous_trips,
  c.trips - coalesce(p.trips, 0) AS change,
  CASE WHEN coalesce(p.trips, 0) <> 0 THEN (c.trips - p.trips) / p.trips END AS change_ratio
FROM s c LEFT JOIN s p ON p.region = c.region AND p.week_start + INTERVAL 7 DAY = c.week_start"""

TOP_REGIONS_SQL = """SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region) AS INTEGER) AS rank, region,
  trip_count
FROM (SELECT region, count(*) AS trip_count FROM raw_trips GROUP BY region)
QUALIFY rank <= 2"""

_TOP2 = "(SELECT region FROM raw_trips GROUP BY region ORDER BY count(*) DESC, region LIMIT 2)"

TRIPS_IN_TOP_REGIONS_SQL = f"""SELECT id, region, datasource, {TRIP_TIME} AS trip_datetime FROM raw_trips
WHERE region IN {_TOP2}"""

LATEST_TRIP_PER_DATASOURCE_SQL = f"SELECT datasource, max({TRIP_TIME}) AS latest_trip FROM raw_trips GROUP BY datasource"

LATEST_DATASOURCE_IN_TOP_REGIONS_SQL = f"""SELECT datasource, max({TRIP_TIME}) AS latest_trip FROM raw_trips
WHERE region IN {_TOP2} GROUP BY datasource ORDER BY latest_trip DESC, datasource LIMIT 1"""

LATEST_DATASOURCE_PER_REGION_SQL = f"""WITH latest AS (SELECT region, max(trip_datetime) AS t FROM raw_trips GROUP BY region)
SELECT r.region, min(r.datasource) AS datasource, timezone('UTC', l.t) AS latest_trip
FROM raw_trips r JOIN latest l ON r.region = l.region AND r.trip_datetime = l.t
GROUP BY r.region, l.t"""

REGIONS_FOR_DATASOURCE_SQL = "SELECT DISTINCT region FROM raw_trips WHERE datasource = 'cheap_mobile'"

DATASOURCE_REGION_MATRIX_SQL = f"""SELECT datasource, region, count(*) AS trip_count, min({TRIP_TIME}) AS first_trip,
  max({TRIP_TIME}) AS latest_trip
FROM raw_trips GROUP BY datasource, region"""

DATASOURCE_WEEKLY_SERIES_SQL = f"""SELECT datasource, {WEEK} AS week_start, count(*) AS trips,
  count(DISTINCT region) AS regions
FROM raw_trips GROUP BY 1, 2"""

TIME_BUCKET_PROFILE_SQL = f"""SELECT region, time_bucket, trip_count,
  trip_count / sum(trip_count) OVER (PARTITION BY region) AS share
FROM (SELECT region, {BUCKET} AS time_bucket, count(*) AS trip_count FROM raw_trips GROUP BY 1, 2)"""

LATE_TRIP_PROFILE_SQL = f"""SELECT ingestion_id, count(*) AS trips,
  count(*) FILTER (WHERE ingested_at - trip_datetime > INTERVAL 7 DAY) AS late_trips,
  count(*) FILTER (WHERE trip_datetime > ingested_at) AS future_trips,
  min({TRIP_TIME}) AS oldest_trip, max({TRIP_TIME}) AS newest_trip,
  count(DISTINCT CASE WHEN ingested_at - trip_datetime > INTERVAL 7 DAY THEN {WEEK} END) AS late_weeks
FROM raw_trips GROUP BY ingestion_id"""

REPEATED_TRIP_CONTENT_SQL = f"""SELECT region, origin_lat, origin_lon, destination_lat, destination_lon,
  {TRIP_TIME} AS trip_datetime, datasource, count(*) AS copies, count(DISTINCT ingestion_id) AS ingestions,
  min(timezone('UTC', ingested_at)) AS first_ingested_at
FROM raw_trips GROUP BY region, origin_lat, origin_lon, destination_lat, destination_lon, trip_datetime, datasource
HAVING count(*) >= 2"""

# --- status messages -----------------------------------------------------------------------

CHANNEL_ID = "regexp_extract(channel, '^ingestion:(.*):events$', 1)"
_IS_OBJECT = "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"


def _json_text(field: str) -> str:
    typed = f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN json_extract_string(payload, '$.{field}') END"
    return f"(CASE WHEN {_IS_OBJECT} THEN {typed} END)"


def _json_int(field: str) -> str:
    typed = (
        f"CASE WHEN json_type(payload, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(payload, '$.{field}') AS BIGINT) END"
    )
    return f"(CASE WHEN {_IS_OBJECT} THEN {typed} END)"


EVENT_LOG = f"""(SELECT msg_id,
  coalesce(nullif({_json_text('ingestion_id')}, ''), {CHANNEL_ID}) AS ingestion_id,
  coalesce(timezone('UTC', TRY_CAST({_json_text('timestamp')} AS TIMESTAMPTZ)), timezone('UTC', received_at))
    AS event_time,
  timezone('UTC', received_at) AS received_at,
  coalesce({_IS_OBJECT}, false) AS decoded,
  {_json_text('status')} AS status, {_json_text('step')} AS step, {_json_int('seq')} AS seq,
  {_json_text('file_path')} AS file_path, {_json_text('run_id')} AS run_id,
  {_json_int('rows_received')} AS rows_received, {_json_int('rows_loaded')} AS rows_loaded,
  {_json_int('rows_rejected')} AS rows_rejected, {_json_text('error')} AS error
FROM (SELECT DISTINCT ON (msg_id) * FROM status_messages))"""

STATUS_EVENT_LOG_SQL = f"SELECT * FROM {EVENT_LOG}"

_FIRST_ORDER = "seq IS NULL, seq, event_time, msg_id"
LEDGER = f"""(WITH ev AS (SELECT * FROM {EVENT_LOG} WHERE decoded),
facts AS (SELECT ingestion_id,
    arg_min(status, ({_FIRST_ORDER})) FILTER (WHERE status IN ('completed', 'failed')) AS terminal_status,
    bool_or(status IS NOT NULL AND status <> 'pending') AS has_progress,
    arg_min(run_id, ({_FIRST_ORDER})) FILTER (WHERE run_id IS NOT NULL) AS run_id,
    arg_max({{'r': rows_received, 'l': rows_loaded, 'j': rows_rejected}}, (seq IS NOT NULL, seq, event_time, msg_id))
      FILTER (WHERE rows_received IS NOT NULL) AS counters,
    arg_min({{'e': error, 't': event_time}}, ({_FIRST_ORDER})) FILTER (WHERE step = 'finalize_ingestion_status')
      AS finalize,
    arg_min({{'e': error}}, ({_FIRST_ORDER})) FILTER (WHERE status = 'failed') AS failure,
    arg_min(event_time, ({_FIRST_ORDER})) FILTER (WHERE status = 'running') AS started_at,
    max(event_time) AS last_event_time
  FROM ev GROUP BY ingestion_id)
SELECT r.ingestion_id AS id, r.file_path,
  coalesce(f.terminal_status, CASE WHEN f.has_progress THEN 'running' END, 'pending') AS status,
  f.run_id, coalesce(f.counters.r, 0) AS rows_received, coalesce(f.counters.l, 0) AS rows_loaded,
  coalesce(f.counters.j, 0) AS rows_rejected, coalesce(f.finalize.e, f.failure.e) AS error_message,
  f.started_at, f.finalize.t AS finished_at, timezone('UTC', r.requested_at) AS created_at,
  greatest(timezone('UTC', r.requested_at), coalesce(f.last_event_time, timezone('UTC', r.requested_at)))
    AS updated_at
FROM ingestion_requests r LEFT JOIN facts f ON f.ingestion_id = r.ingestion_id)"""

INGESTION_LEDGER_SQL = f"SELECT * FROM {LEDGER}"

INGESTION_STATUS_SQL = f"""SELECT * FROM {LEDGER} l WHERE l.id = (SELECT ingestion_id FROM ingestion_requests
  ORDER BY requested_at DESC, ingestion_id DESC LIMIT 1)"""

INGESTION_DURATIONS_SQL = f"""SELECT id AS ingestion_id, status, started_at, finished_at,
  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds, rows_loaded
FROM {LEDGER} WHERE status IN ('completed', 'failed') AND started_at IS NOT NULL AND finished_at IS NOT NULL"""

INGESTION_LOAD_RATES_SQL = f"""SELECT id AS ingestion_id, rows_received, rows_loaded,
  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
  CASE WHEN epoch_us(finished_at) > epoch_us(started_at)
       THEN rows_loaded * 1e6 / (epoch_us(finished_at) - epoch_us(started_at)) END AS rows_per_second
FROM {LEDGER} WHERE status = 'completed' AND started_at IS NOT NULL AND finished_at IS NOT NULL"""

UNFINISHED_INGESTIONS_SQL = f"""SELECT l.id AS ingestion_id, l.file_path, l.status,
  (SELECT arg_max(e.status, (e.seq, e.event_time, e.msg_id)) FROM {EVENT_LOG} e
     WHERE e.decoded AND e.ingestion_id = l.id AND e.seq IS NOT NULL) AS last_status,
  (SELECT max(e.event_time) FROM {EVENT_LOG} e WHERE e.decoded AND e.ingestion_id = l.id) AS last_event_at
FROM {LEDGER} l WHERE l.status IN ('pending', 'running')"""

EVENTS_UNTIL_TERMINAL_SQL = f"""WITH m AS (SELECT DISTINCT ON (msg_id) {CHANNEL_ID} AS ingestion_id, msg_id,
    timezone('UTC', received_at) AS received_at, payload,
    coalesce({_json_text('status')} IN ('completed', 'failed'), false) AS terminal
  FROM status_messages),
n AS (SELECT *, row_number() OVER (PARTITION BY ingestion_id ORDER BY received_at, msg_id) AS position,
    coalesce(sum(CASE WHEN terminal THEN 1 ELSE 0 END) OVER (PARTITION BY ingestion_id ORDER BY received_at, msg_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_terminals
  FROM m)
SELECT ingestion_id, position, msg_id, received_at, payload FROM n WHERE earlier_terminals = 0"""

UNDECODABLE_STATUS_MESSAGES_SQL = f"""SELECT DISTINCT ON (msg_id) msg_id, {CHANNEL_ID} AS ingestion_id,
  timezone('UTC', received_at) AS received_at, payload
FROM status_messages WHERE NOT coalesce({_IS_OBJECT}, false)"""

ORPHAN_EVENT_CHANNELS_SQL = f"""SELECT {CHANNEL_ID} AS ingestion_id, count(DISTINCT msg_id) AS messages,
  min(timezone('UTC', received_at)) AS first_received_at, max(timezone('UTC', received_at)) AS last_received_at
FROM status_messages WHERE {CHANNEL_ID} NOT IN (SELECT ingestion_id FROM ingestion_requests)
GROUP BY 1"""

_STARTED = f"""(SELECT DISTINCT {CHANNEL_ID} AS ingestion_id FROM status_messages
  WHERE {_json_text('status')} IS NOT NULL AND {_json_text('status')} <> 'pending')"""

MISSING_FILE_REQUESTS_SQL = f"""SELECT ingestion_id, file_path, timezone('UTC', requested_at) AS requested_at
FROM ingestion_requests
WHERE ingestion_id NOT IN (SELECT ingestion_id FROM {_STARTED})
  AND file_path NOT IN (SELECT file_path FROM landed_files)"""

DUPLICATE_FILE_REQUESTS_SQL = """SELECT file_path, count(*) AS requests, min(timezone('UTC', requested_at))
  AS first_requested_at, max(timezone('UTC', requested_at)) AS last_requested_at
FROM ingestion_requests GROUP BY file_path HAVING count(*) >= 2"""

CHECK_INTEGRITY_SQL = f"""SELECT 'raw_without_request' AS rule, count(*) AS violations FROM raw_trips
  WHERE ingestion_id NOT IN (SELECT ingestion_id FROM ingestion_requests)
UNION ALL SELECT 'duplicate_raw_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_trips GROUP BY id
  HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_request_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ingestion_requests
  GROUP BY ingestion_id HAVING count(*) > 1)
UNION ALL SELECT 'messages_without_request', count(DISTINCT msg_id) FROM status_messages
  WHERE {CHANNEL_ID} NOT IN (SELECT ingestion_id FROM ingestion_requests)"""

FAILED_LOAD_LEFTOVERS_SQL = f"""SELECT r.ingestion_id, l.status, count(*) AS leftover_rows,
  min(timezone('UTC', r.ingested_at)) AS first_ingested_at, max(timezone('UTC', r.ingested_at)) AS last_ingested_at
FROM raw_trips r LEFT JOIN {LEDGER} l ON l.id = r.ingestion_id
GROUP BY r.ingestion_id, l.status
HAVING l.status IS NULL OR l.status IN ('failed', 'running', 'pending')"""

DUPLICATE_LANDED_FILES_SQL = """WITH content AS (
  SELECT f.file_id, f.file_path, f.landed_at,
    coalesce((SELECT string_agg(l.line_no || ':' || length(l.line) || ':' || l.line, chr(10) ORDER BY l.line_no)
              FROM landed_lines l WHERE l.file_id = f.file_id), '') AS body
  FROM landed_files f),
ranked AS (SELECT *, first_value(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id) AS first_file_id
  FROM content)
SELECT file_id, file_path, first_file_id FROM ranked WHERE file_id <> first_file_id"""

# Header audit of landed files whose header line has no quoted names (true of the
# landed files): line 1 without a leading byte-order mark, split at commas.
VALIDATE_HEADERS_SQL = """WITH header AS (
  SELECT file_id, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS names
  FROM (SELECT DISTINCT file_id, line FROM landed_lines WHERE line_no = 1)),
audited AS (
  SELECT f.file_id, f.file_path,
    list_filter(['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource'],
                lambda x: NOT list_contains(coalesce(h.names, []::VARCHAR[]), x)) AS missing_columns
  FROM landed_files f LEFT JOIN header h ON h.file_id = f.file_id)
SELECT file_id, file_path, missing_columns, len(missing_columns) = 0 AS valid FROM audited"""

REGION_FLOWS_SQL = f"""WITH homes AS (
  SELECT origin_grid, region FROM (SELECT origin_grid, region, count(*) AS n FROM {STAGED} WHERE origin_grid IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY origin_grid ORDER BY n DESC, encode(region)) = 1)
SELECT t.region, h.region AS destination_region, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY t.region) AS share
FROM {STAGED} t LEFT JOIN homes h ON t.destination_grid = h.origin_grid GROUP BY t.region, h.region"""

STALE_LANDED_FILES_SQL = """SELECT file_id, f.file_path, landed_at,
  min(requested_at) FILTER (requested_at > landed_at + INTERVAL 168 HOUR) AS later_requested_at
FROM landed_files f LEFT JOIN ingestion_requests r ON f.file_path = r.file_path
WHERE landed_at + INTERVAL 168 HOUR <= TIMESTAMPTZ '2025-01-05 00:00:00+00'
GROUP BY ALL HAVING count(*) FILTER (requested_at BETWEEN landed_at AND landed_at + INTERVAL 168 HOUR) = 0"""
