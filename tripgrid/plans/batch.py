"""Batch jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``raw_trips.parquet``,
``ingestion_requests.parquet``, ``status_messages.parquet``, ``report_requests.parquet``,
``landed_files.parquet`` and ``landed_lines.parquet``. Jobs return lazy DataFrames
unless their work is itself a sequence of writes (the refresh jobs), in which case
they write under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import audit, marts, places, quality, reports, rides
from tripgrid.operators.enrich import stage_trips, with_geometry, with_grids, with_time_bucket, with_week_start
from tripgrid.plans.refresh import backfill_partials, refresh_partials, refresh_staged
from tripgrid.schemas import RAW_COLUMNS, STAGED_COLUMNS
from tripgrid.session import configure, fresh_dir
from tripgrid.sources.landing import duplicate_landed_files
from tripgrid.sources.tables import load_table, read_ingested, read_raw, scan_trips as scan_raw, write_raw as write_raw_table

UTC = dt.timezone.utc
# The day on which the backlog of the landing folder is judged.
BACKLOG_AS_OF = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
# Mark separating the "earlier" and "later" loads in the incremental-refresh jobs.
REFRESH_MARK = dt.datetime(2024, 6, 30, tzinfo=UTC)
# The updates of the merge job start a week before REFRESH_MARK, overlapping the target.
UPSERT_FROM = dt.datetime(2024, 6, 23, tzinfo=UTC)
# Example box used by the box reports.
BOX = (-87.95, -1.25, -87.85, -1.15)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return load_table(spark, tables_dir, "raw_trips").select(*RAW_COLUMNS)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_trips(_raw(spark, tables_dir))


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    requests = load_table(spark, tables_dir, "ingestion_requests")
    log = audit.status_event_log(load_table(spark, tables_dir, "status_messages"))
    return audit.ingestion_ledger(requests, log)


# --- staging projections ---------------------------------------------------------------


def with_geometry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination of every raw trip as WGS84 points."""
    return with_geometry(_raw(spark, tables_dir)).select("id", "origin_geom", "destination_geom")


def with_grids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-5 geohash cells of both ends of every raw trip."""
    return with_grids(_raw(spark, tables_dir)).select("id", "origin_grid", "destination_grid")


def with_time_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day bucket of every raw trip by UTC hour."""
    return with_time_bucket(_raw(spark, tables_dir)).select("id", "time_bucket")


def with_week_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday (UTC) of every raw trip's week."""
    return with_week_start(_raw(spark, tables_dir)).select("id", "week_start")


def stage_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every raw trip and write the staged table; returns it read back."""
    staged = _staged(spark, tables_dir)
    root = fresh_dir(spark, "staged")
    (
        staged.hint("rebalance", "ingestion_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_id")
        .parquet(root)
    )
    return spark.read.parquet(root).select(*STAGED_COLUMNS)


# --- raw table ---------------------------------------------------------------------------


def scan_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips of the first quarter of 2024 as a pruned scan."""
    return scan_raw(
        _raw(spark, tables_dir), dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC)
    )


def write_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the given raw trips to a fresh partitioned raw table and read it back."""
    root = fresh_dir(spark, "raw")
    write_raw_table(_raw(spark, tables_dir), root)
    return read_raw(spark, root).select(*RAW_COLUMNS)


def filter_bbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips whose origin lies in the example box, edges included."""
    return reports.filter_bbox(_raw(spark, tables_dir), *BOX).select(
        "id", "region", "origin_lon", "origin_lat", "trip_datetime"
    )


def new_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows loaded strictly after the mark of a target holding the loads up to REFRESH_MARK."""
    raw = _raw(spark, tables_dir)
    target = raw.where(F.col("ingested_at") <= F.lit(REFRESH_MARK))
    return marts.new_since(raw, target).select(
        "id", "ingestion_id", "region", "trip_datetime", "datasource", "ingested_at"
    )


# --- partials and marts -------------------------------------------------------------------


def _later_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).where(F.col("ingested_at") > F.lit(REFRESH_MARK))


def with_batch_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the later batch with the batch's greatest load time."""
    batch = _raw(spark, tables_dir).where(F.col("ingested_at") > F.lit(REFRESH_MARK))
    return marts.with_batch_mark(batch).select("id", "batch_mark")


def trip_group_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-group partials of the batch loaded after REFRESH_MARK."""
    return marts.trip_group_partials(_later_batch(spark, tables_dir))


def weekly_trip_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly partials of the batch loaded after REFRESH_MARK."""
    return marts.weekly_trip_partials(_later_batch(spark, tables_dir))


def _whole_history_partials(staged: DataFrame, kind: str) -> DataFrame:
    # The whole history as one batch; the mark is irrelevant to the mart.
    mark = F.lit(None).cast("timestamp")
    if kind == "groups":
        return marts.trip_group_partials(staged, mark=mark)
    return marts.weekly_trip_partials(staged, mark=mark)


def trip_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip-groups mart over the whole raw history."""
    return marts.trip_groups(_whole_history_partials(_staged(spark, tables_dir), "groups"))


def weekly_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly trips mart over the whole raw history."""
    return marts.weekly_trips(_whole_history_partials(_staged(spark, tables_dir), "weekly"))


def top_trip_groups_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest trip groups without a NULL cell."""
    groups = marts.trip_groups(_whole_history_partials(_staged(spark, tables_dir), "groups"))
    return reports.top_trip_groups(groups, k)


def upsert_staged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge re-staged rows of the last week (region upper-cased) into the earlier staged table."""
    staged = _staged(spark, tables_dir)
    root = fresh_dir(spark, "upsert")
    staged.where(F.col("ingested_at") <= F.lit(REFRESH_MARK)).write.parquet(f"{root}/target")
    target = spark.read.parquet(f"{root}/target")
    updates = staged.where(F.col("ingested_at") > F.lit(UPSERT_FROM)).withColumn("region", F.upper("region"))
    marts.upsert_staged(target, updates).write.parquet(f"{root}/merged")
    return spark.read.parquet(f"{root}/merged").select(
        "id", "region", "trip_datetime", "datasource", "ingested_at", "origin_grid", "destination_grid",
        "time_bucket", "week_start",
    )


# --- reports -------------------------------------------------------------------------------


def weekly_average_bbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly average of trips starting in the example box."""
    return reports.weekly_average_bbox(_raw(spark, tables_dir), *BOX)


def bbox_weekly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of trips starting in the example box."""
    return reports.bbox_weekly_series(_raw(spark, tables_dir), *BOX)


def weekly_average_region_job(spark: SparkSession, tables_dir: str, region: str = "Velmora") -> DataFrame:
    """Weekly average trips of one region, read from the weekly mart."""
    weekly = marts.weekly_trips(_whole_history_partials(_staged(spark, tables_dir), "weekly"))
    return reports.weekly_average_region(weekly, region)


def weekly_average_all_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks, trips and weekly average of every stored region."""
    return reports.weekly_average_all_regions(_raw(spark, tables_dir))


def region_weekly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and distinct origin cells per region and week."""
    return reports.region_weekly_series(_staged(spark, tables_dir))


def weekly_volume_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of trips per region."""
    return reports.weekly_volume_change(reports.region_weekly_series(_staged(spark, tables_dir)))


def top_regions_job(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The k regions with most trips."""
    return reports.top_regions(_raw(spark, tables_dir), k)


def trips_in_top_regions_job(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Trips of the k busiest regions."""
    return reports.trips_in_top_regions(_raw(spark, tables_dir), k).select("id", "region", "datasource", "trip_datetime")


def latest_trip_per_datasource_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trip time per stored datasource."""
    return reports.latest_trip_per_datasource(_raw(spark, tables_dir))


def latest_datasource_in_top_regions_job(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The datasource with the latest trip among the k busiest regions."""
    return reports.latest_datasource_in_top_regions(_raw(spark, tables_dir), k)


def latest_datasource_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, its latest trip time and the datasource reporting it."""
    return reports.latest_datasource_per_region(_raw(spark, tables_dir))


def regions_for_datasource_job(spark: SparkSession, tables_dir: str, datasource: str = "cheap_mobile") -> DataFrame:
    """Distinct regions in which one datasource appears."""
    return reports.regions_for_datasource(_raw(spark, tables_dir), datasource)


def datasource_weekly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and distinct regions per datasource and week."""
    return reports.datasource_weekly_series(_raw(spark, tables_dir))


def ingestion_load_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time and loaded rows per second of completed ingestions."""
    return audit.ingestion_load_rates(_ledger(spark, tables_dir))


def datasource_region_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, first and latest trip per datasource and region."""
    return reports.datasource_region_matrix(_raw(spark, tables_dir))


def time_bucket_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per region and time bucket, with each bucket's share."""
    return reports.time_bucket_profile(_staged(spark, tables_dir))


def top_origin_cells_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k origin cells where most trips start."""
    return reports.top_origin_cells(_staged(spark, tables_dir), k)


def answer_report_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged weekly-average request (region or box)."""
    configure(spark)
    return reports.answer_report_requests(load_table(spark, tables_dir, "report_requests"), _raw(spark, tables_dir))


# --- quality profiles ----------------------------------------------------------------------


def late_trip_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion: old, future and late-week counts of its trips."""
    return quality.late_trip_profile(_raw(spark, tables_dir))


def repeated_trip_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip contents stored more than once, as after a reload."""
    return quality.repeated_trip_content(_raw(spark, tables_dir))


def region_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region names that differ only by case, Unicode form or white space."""
    return quality.region_name_variants(_raw(spark, tables_dir))


def approx_distinct_origin_cells_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: trips and an estimate of distinct origin cells."""
    return quality.approx_distinct_origin_cells_per_region(_staged(spark, tables_dir))


def approx_top_origin_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter origin cells from a frequent-items sketch."""
    return quality.approx_top_origin_cells(_staged(spark, tables_dir))


def approx_trip_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of load lag in hours from a percentile sketch."""
    return quality.approx_trip_lag_quantiles(_raw(spark, tables_dir))


# --- status events and the ledger ------------------------------------------------------------


def status_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the status messages and append them to a durable event table; read it back."""
    configure(spark)
    log = audit.status_event_log(load_table(spark, tables_dir, "status_messages"))
    root = fresh_dir(spark, "event-log")
    log.write.mode("append").parquet(root)
    return spark.read.parquet(root)


def ingestion_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion ledger folded from the status event log."""
    return _ledger(spark, tables_dir)


def ingestion_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger row of the most recently requested ingestion."""
    configure(spark)
    latest = audit.latest_requested_id(load_table(spark, tables_dir, "ingestion_requests"))
    ledger = _ledger(spark, tables_dir)
    return ledger.limit(0) if latest is None else audit.ingestion_status(ledger, latest)


def events_until_terminal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingestion's messages up to its first completed or failed one."""
    configure(spark)
    return audit.events_until_terminal(load_table(spark, tables_dir, "status_messages"))


def ingestion_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time of every finished ingestion."""
    return audit.ingestion_durations(_ledger(spark, tables_dir))


def unfinished_ingestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestions still pending or running, with their last sign of life."""
    configure(spark)
    log = audit.status_event_log(load_table(spark, tables_dir, "status_messages"))
    return audit.unfinished_ingestions(_ledger(spark, tables_dir), log)


def orphan_event_channels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels of ingestions that were never requested."""
    configure(spark)
    return audit.orphan_event_channels(
        load_table(spark, tables_dir, "ingestion_requests"), load_table(spark, tables_dir, "status_messages")
    )


def undecodable_status_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status messages whose payload is not a JSON object."""
    configure(spark)
    return audit.undecodable_status_messages(load_table(spark, tables_dir, "status_messages"))


def missing_file_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests not yet started whose file is not in the landing folder."""
    configure(spark)
    return audit.missing_file_requests(
        load_table(spark, tables_dir, "ingestion_requests"),
        load_table(spark, tables_dir, "status_messages"),
        load_table(spark, tables_dir, "landed_files"),
    )


def duplicate_file_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files requested for ingestion more than once."""
    configure(spark)
    return audit.duplicate_file_requests(load_table(spark, tables_dir, "ingestion_requests"))


def check_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the key and referential rules."""
    configure(spark)
    return audit.check_integrity(
        _raw(spark, tables_dir),
        load_table(spark, tables_dir, "ingestion_requests"),
        load_table(spark, tables_dir, "status_messages"),
    )


def failed_load_leftovers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows left by ingestions that failed or never finished."""
    return audit.failed_load_leftovers(_raw(spark, tables_dir), _ledger(spark, tables_dir))


def region_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from region to region: the origin-destination matrix."""
    return places.region_flows(_raw(spark, tables_dir))


def hotspot_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy origin cells joined into connected areas."""
    return places.hotspot_areas(_raw(spark, tables_dir))


def deduplicate_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every trip, whatever number of times it was loaded."""
    return quality.deduplicate_trips(_raw(spark, tables_dir))


def shared_ride_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that could have shared a ride; copies of one trip count as one."""
    return rides.shared_ride_candidates(quality.deduplicate_trips(_raw(spark, tables_dir)))


def weekly_average_region_normalised_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly average of every region over all spellings of its name."""
    return quality.weekly_average_region_normalised(_raw(spark, tables_dir))


def stale_landed_files_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """The landing folder's backlog: files not requested within a week of landing."""
    configure(spark)
    return audit.stale_landed_files(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "ingestion_requests"), as_of)


# --- incremental refreshes -------------------------------------------------------------------


def refresh_staged_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage loads up to the mark, then refresh once: stage what came later and merge it by id."""
    raw = _raw(spark, tables_dir)
    table = fresh_dir(spark, "staged-refresh")
    refresh_staged(spark, raw.where(F.col("ingested_at") <= F.lit(REFRESH_MARK)), table)
    refresh_staged(spark, raw, table)
    return read_ingested(spark, table).select(
        "id", "ingestion_id", "region", "trip_datetime", "datasource", "ingested_at", "origin_grid",
        "destination_grid", "time_bucket", "week_start",
    )


def _refresh_partials_twice(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    path = fresh_dir(spark, f"{kind}-partials")
    first = staged.where(F.col("ingested_at").isNotNull() & (F.col("ingested_at") <= F.lit(REFRESH_MARK)))
    refresh_partials(spark, first, path, kind)
    refresh_partials(spark, staged, path, kind)
    return spark.read.parquet(path).drop("batch")


def refresh_trip_group_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental refreshes of the trip-group partials; all stored batches."""
    return _refresh_partials_twice(spark, tables_dir, "groups")


def refresh_weekly_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental refreshes of the weekly partials; all stored batches."""
    return _refresh_partials_twice(spark, tables_dir, "weekly")


def backfill_partials_by_ingestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip-group partials of every load batch, as a replay would append them."""
    path = fresh_dir(spark, "backfill-partials")
    backfill_partials(spark, _staged(spark, tables_dir), path, "groups")
    return spark.read.parquet(path).drop("batch")


def duplicate_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files repeating an earlier file's content under another path."""
    configure(spark)
    return duplicate_landed_files(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "landed_lines"))
