"""Physical plans: staying in the JVM, pushed filters, pruned partitions, bounded broadcasts."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from tests.support import tables_dir
from tripgrid.operators import reports
from tripgrid.operators.enrich import stage_trips
from tripgrid.plans import batch
from tripgrid.session import fresh_dir
from tripgrid.sources.tables import read_raw, scan_trips, write_raw


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_staging_has_no_python_and_is_code_generated(spark):
    staged = stage_trips(batch._raw(spark, tables_dir("sf0.01")))
    plan = _formatted(staged)
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "[codegen id" in plan


def test_box_filter_is_pushed_to_parquet(spark):
    trips = batch._raw(spark, tables_dir("sf0.01"))
    plan = _formatted(reports.filter_bbox(trips, -87.95, -1.25, -87.85, -1.15))
    assert "GreaterThanOrEqual(origin_lon,-87.95000000)" in plan
    assert "LessThanOrEqual(origin_lat,-1.15000000)" in plan


def test_top_regions_semi_join_is_broadcast(spark):
    plan = _formatted(batch.trips_in_top_regions_job(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan


def test_time_range_scan_prunes_months(spark):
    root = fresh_dir(spark, "pruned-raw")
    write_raw(batch._raw(spark, tables_dir("sf0.01")), root)
    scan = scan_trips(read_raw(spark, root), dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))
    plan = _formatted(scan)
    assert "PartitionFilters: [" in plan and "trip_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert scan.count() == batch.scan_trips_job(spark, tables_dir("sf0.01")).count()


def test_region_filter_reaches_scan_through_the_mart(spark):
    plan = _formatted(batch.weekly_average_region_job(spark, tables_dir("sf0.01")))
    assert "EqualTo(region,Velmora)" in plan


def test_scan_layer_reads_a_store_layer(spark):
    from tripgrid.sources.tables import scan_layer

    root = fresh_dir(spark, "layer-store")
    raw = batch._raw(spark, tables_dir("sf0.001"))
    write_raw(raw, f"{root}/raw")
    stage_trips(raw).write.parquet(f"{root}/staged")
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
    expected = scan_trips(raw, start, end).count()
    assert scan_layer(spark, root, "raw", start, end).count() == expected
    assert scan_layer(spark, root, "staged", start, end).count() == expected
    assert scan_layer(spark, root, "raw", limit=5).count() == 5
