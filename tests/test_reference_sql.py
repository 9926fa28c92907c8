"""Batch jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.support import diff, duckdb_rows, spark_rows, tables_dir
from tripgrid.plans import batch, batch_sql

PAIRS = {
    "status_event_log": (batch.status_event_log_job, batch_sql.STATUS_EVENT_LOG_SQL),
    "ingestion_ledger": (batch.ingestion_ledger_job, batch_sql.INGESTION_LEDGER_SQL),
    "events_until_terminal": (batch.events_until_terminal_job, batch_sql.EVENTS_UNTIL_TERMINAL_SQL),
    "ingestion_durations": (batch.ingestion_durations_job, batch_sql.INGESTION_DURATIONS_SQL),
    "unfinished_ingestions": (batch.unfinished_ingestions_job, batch_sql.UNFINISHED_INGESTIONS_SQL),
    "orphan_event_channels": (batch.orphan_event_channels_job, batch_sql.ORPHAN_EVENT_CHANNELS_SQL),
    "undecodable_status_messages": (batch.undecodable_status_messages_job, batch_sql.UNDECODABLE_STATUS_MESSAGES_SQL),
    "ingestion_status": (batch.ingestion_status_job, batch_sql.INGESTION_STATUS_SQL),
    "missing_file_requests": (batch.missing_file_requests_job, batch_sql.MISSING_FILE_REQUESTS_SQL),
    "duplicate_file_requests": (batch.duplicate_file_requests_job, batch_sql.DUPLICATE_FILE_REQUESTS_SQL),
    "duplicate_landed_files": (batch.duplicate_landed_files_job, batch_sql.DUPLICATE_LANDED_FILES_SQL),
    "check_integrity": (batch.check_integrity_job, batch_sql.CHECK_INTEGRITY_SQL),
    "failed_load_leftovers": (batch.failed_load_leftovers_job, batch_sql.FAILED_LOAD_LEFTOVERS_SQL),
    "region_weekly_series": (batch.region_weekly_series_job, batch_sql.REGION_WEEKLY_SERIES_SQL),
    "weekly_volume_change": (batch.weekly_volume_change_job, batch_sql.WEEKLY_VOLUME_CHANGE_SQL),
    "bbox_weekly_series": (batch.bbox_weekly_series_job, batch_sql.BBOX_WEEKLY_SERIES_SQL),
    "late_trip_profile": (batch.late_trip_profile_job, batch_sql.LATE_TRIP_PROFILE_SQL),
    "repeated_trip_content": (batch.repeated_trip_content_job, batch_sql.REPEATED_TRIP_CONTENT_SQL),
    "latest_datasource_per_region": (batch.latest_datasource_per_region_job, batch_sql.LATEST_DATASOURCE_PER_REGION_SQL),
    "write_raw": (batch.write_raw_job, batch_sql.WRITE_RAW_SQL),
    "scan_trips": (batch.scan_trips_job, batch_sql.SCAN_TRIPS_SQL),
    "trip_group_partials": (batch.trip_group_partials_job, batch_sql.TRIP_GROUP_PARTIALS_SQL),
    "with_batch_mark": (batch.with_batch_mark_job, batch_sql.WITH_BATCH_MARK_SQL),
    "refresh_trip_group_partials": (batch.refresh_trip_group_partials_job, batch_sql.REFRESH_TRIP_GROUP_PARTIALS_SQL),
    "trip_groups": (batch.trip_groups_job, batch_sql.TRIP_GROUPS_SQL),
    "weekly_trip_partials": (batch.weekly_trip_partials_job, batch_sql.WEEKLY_TRIP_PARTIALS_SQL),
    "refresh_weekly_partials": (batch.refresh_weekly_partials_job, batch_sql.REFRESH_WEEKLY_PARTIALS_SQL),
    "weekly_trips": (batch.weekly_trips_job, batch_sql.WEEKLY_TRIPS_SQL),
    "top_trip_groups": (batch.top_trip_groups_job, batch_sql.TOP_TRIP_GROUPS_SQL),
    "top_origin_cells": (batch.top_origin_cells_job, batch_sql.TOP_ORIGIN_CELLS_SQL),
    "time_bucket_profile": (batch.time_bucket_profile_job, batch_sql.TIME_BUCKET_PROFILE_SQL),
    "weekly_average_bbox": (batch.weekly_average_bbox_job, batch_sql.WEEKLY_AVERAGE_BBOX_SQL),
    "weekly_average_region": (batch.weekly_average_region_job, batch_sql.WEEKLY_AVERAGE_REGION_SQL),
    "weekly_average_all_regions": (batch.weekly_average_all_regions_job, batch_sql.WEEKLY_AVERAGE_ALL_REGIONS_SQL),
    "top_regions": (batch.top_regions_job, batch_sql.TOP_REGIONS_SQL),
    "trips_in_top_regions": (batch.trips_in_top_regions_job, batch_sql.TRIPS_IN_TOP_REGIONS_SQL),
    "latest_trip_per_datasource": (batch.latest_trip_per_datasource_job, batch_sql.LATEST_TRIP_PER_DATASOURCE_SQL),
    "latest_datasource_in_top_regions": (
        batch.latest_datasource_in_top_regions_job,
        batch_sql.LATEST_DATASOURCE_IN_TOP_REGIONS_SQL,
    ),
    "regions_for_datasource": (batch.regions_for_datasource_job, batch_sql.REGIONS_FOR_DATASOURCE_SQL),
    "datasource_region_matrix": (batch.datasource_region_matrix_job, batch_sql.DATASOURCE_REGION_MATRIX_SQL),
    "stage_trips": (batch.stage_trips_job, batch_sql.STAGE_TRIPS_SQL),
    "with_geometry": (batch.with_geometry_job, batch_sql.WITH_GEOMETRY_SQL),
    "with_grids": (batch.with_grids_job, batch_sql.WITH_GRIDS_SQL),
    "with_time_bucket": (batch.with_time_bucket_job, batch_sql.WITH_TIME_BUCKET_SQL),
    "with_week_start": (batch.with_week_start_job, batch_sql.WITH_WEEK_START_SQL),
    "refresh_staged_trips": (batch.refresh_staged_trips_job, batch_sql.REFRESH_STAGED_TRIPS_SQL),
    "new_since": (batch.new_since_job, batch_sql.NEW_SINCE_SQL),
    "upsert_staged": (batch.upsert_staged_job, batch_sql.UPSERT_STAGED_SQL),
    "filter_bbox": (batch.filter_bbox_job, batch_sql.FILTER_BBOX_SQL),
    "datasource_weekly_series": (batch.datasource_weekly_series_job, batch_sql.DATASOURCE_WEEKLY_SERIES_SQL),
    "ingestion_load_rates": (batch.ingestion_load_rates_job, batch_sql.INGESTION_LOAD_RATES_SQL),
    "region_flows": (batch.region_flows_job, batch_sql.REGION_FLOWS_SQL),
    "stale_landed_files": (batch.stale_landed_files_job, batch_sql.STALE_LANDED_FILES_SQL),
    "backfill_partials_by_ingestion": (
        batch.backfill_partials_by_ingestion_job,
        batch_sql.BACKFILL_PARTIALS_BY_INGESTION_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = PAIRS[name]
    folder = tables_dir(scale)
    got, want = spark_rows(job(spark, folder)), duckdb_rows(sql, folder)
    assert got == want, diff(got, want)
