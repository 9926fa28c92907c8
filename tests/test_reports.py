"""Report questions: exact brute force over the tables and small made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import tables_dir
from tripgrid.operators import reports
from tripgrid.plans import batch


def _average(counts) -> Decimal:
    weeks = len(counts)
    if weeks == 0:
        return Decimal("0.00")
    total = sum(counts)
    return Decimal((200 * total + weeks) // (2 * weeks)) / 100


def _monday(ts: dt.datetime) -> dt.date:
    return (ts - dt.timedelta(days=ts.weekday())).date()


def test_answer_report_requests_matches_exact_brute_force(spark):
    folder = tables_dir("sf0.01")
    trips = [
        (r.region, r.origin_lon, r.origin_lat, _monday(r.t))
        for r in batch._raw(spark, folder)
        .select("region", "origin_lon", "origin_lat", F.to_utc_timestamp("trip_datetime", "UTC").alias("t"))
        .collect()
    ]
    by_region = defaultdict(lambda: defaultdict(int))
    for region, _, _, week in trips:
        by_region[region][week] += 1
    requests = spark.read.parquet(f"{folder}/report_requests.parquet").collect()
    want = {}
    for q in requests:
        if q.endpoint == "weekly-average/region":
            want[q.request_id] = None if q.region is None else _average(list(by_region.get(q.region, {}).values()))
        elif q.endpoint == "weekly-average/bbox":
            bounds = (q.min_lon, q.min_lat, q.max_lon, q.max_lat)
            if any(b is None for b in bounds):
                want[q.request_id] = None
                continue
            lo_lon, hi_lon = sorted([Decimal(q.min_lon), Decimal(q.max_lon)])
            lo_lat, hi_lat = sorted([Decimal(q.min_lat), Decimal(q.max_lat)])
            weeks = defaultdict(int)
            for _, lon, lat, week in trips:
                if lo_lon <= lon <= hi_lon and lo_lat <= lat <= hi_lat:
                    weeks[week] += 1
            want[q.request_id] = _average(list(weeks.values()))
        else:
            want[q.request_id] = None
    got = {r.request_id: r.weekly_average for r in batch.answer_report_requests_job(spark, folder).collect()}
    assert got == want


def _trips(spark, rows):
    schema = "id long, region string, origin_lon decimal(11,8), origin_lat decimal(10,8), trip_datetime timestamp, datasource string"
    return spark.createDataFrame(rows, schema)


def test_weekly_average_box_edges_and_swapped_corners(spark):
    t = dt.datetime(2024, 1, 2, 12, 0)
    rows = [
        (1, "A", Decimal("10.00000000"), Decimal("20.00000000"), t, "s"),  # on the lower corner
        (2, "A", Decimal("11.00000000"), Decimal("21.00000000"), t, "s"),  # on the upper corner
        (3, "A", Decimal("11.00000001"), Decimal("20.50000000"), t, "s"),  # just outside
        (4, "A", Decimal("10.50000000"), Decimal("20.50000000"), t + dt.timedelta(days=7), "s"),
    ]
    trips = _trips(spark, rows)
    ids = sorted(r.id for r in reports.filter_bbox(trips, 11.0, 21.0, 10.0, 20.0).collect())
    assert ids == [1, 2, 4]
    assert reports.weekly_average_bbox(trips, 10.0, 20.0, 11.0, 21.0).first()[0] == Decimal("1.50")
    assert reports.weekly_average_bbox(trips, 50.0, 50.0, 51.0, 51.0).first()[0] == Decimal("0.00")


def test_box_bounds_compare_with_exact_double_values(spark):
    t = dt.datetime(2024, 1, 2, 12, 0)
    # -87.85 as a double lies slightly above -87.85, so a stored -87.85 is inside an upper
    # bound of -87.85; 0.1 as a double lies above 0.1, so a stored 0.1 is outside a lower bound of 0.1.
    rows = [(1, "A", Decimal("-87.85000000"), Decimal("0.10000000"), t, "s")]
    trips = _trips(spark, rows)
    assert reports.filter_bbox(trips, -88.0, 0.0, -87.85, 1.0).count() == 1
    assert reports.filter_bbox(trips, -88.0, 0.1, -87.0, 1.0).count() == 0


def test_boxes_of_all_sizes_match_brute_force(spark):
    # Made-up trips and boxes; many boxes span nearly the whole world, some only a point.
    draw = random.Random(7)
    places = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(150)] + [(14.4 + draw.random() / 5, 50 + draw.random() / 5) for _ in range(150)]
    places += [(10, 20), (-180, -90), (180, 90), (999.99999999, 99.99999999), (0, 0)]
    points = [(Decimal(f"{lon:.8f}"), Decimal(f"{lat:.8f}")) for lon, lat in places]
    start = dt.datetime(2024, 1, 2)
    trips = [(i, "R", lon, lat, start + dt.timedelta(weeks=i % 5), "s") for i, (lon, lat) in enumerate(points)]
    boxes = [(-180.0 + i / 7, -90.0 + i / 9, 180.0, 90.0) for i in range(40)]
    boxes += [(-1e9, -1e9, 1e9, 1e9), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 10.0, 20.0), (500.0, 0.0, 600.0, 1.0)]
    for size in (0.003, 0.05, 0.3, 2.0, 11.0, 90.0):
        boxes += [(lon, lat, lon + size, lat + size * draw.random()) for lon, lat in draw.choices(places, k=6)]
        boxes += [(14.5 - size / 2, 50.1 - size / 2, 14.5 + size / 2, 50.1 + size / 2)]
    schema = "request_id long, endpoint string, region string, min_lon double, min_lat double, max_lon double, max_lat double"
    requests = spark.createDataFrame([(i, "weekly-average/bbox", None, *map(float, box)) for i, box in enumerate(boxes)], schema)
    want = {}
    for i, box in enumerate(boxes):
        lo_lon, lo_lat, hi_lon, hi_lat = map(Decimal, map(float, box))
        weeks = defaultdict(int)
        for trip in trips:
            if lo_lon <= trip[2] <= hi_lon and lo_lat <= trip[3] <= hi_lat:
                weeks[trip[4]] += 1
        want[i] = _average(list(weeks.values()))
    got = {r.request_id: r.weekly_average for r in reports.answer_report_requests(requests, _trips(spark, trips)).collect()}
    assert got == want


def test_weekly_average_rounding_cases(spark):
    base = dt.datetime(2020, 1, 6)
    rows = [(i, "R", Decimal("1"), Decimal("1"), base + dt.timedelta(weeks=i), "s") for i in range(200)]
    rows.append((999, "R", Decimal("1"), Decimal("1"), base, "s"))
    averages = reports.weekly_average_all_regions(_trips(spark, rows)).collect()
    assert [(a.weeks, a.trips, a.weekly_average) for a in averages] == [(200, 201, Decimal("1.01"))]


def test_top_regions_ties_by_name(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [(i, region, Decimal("1"), Decimal("1"), t, "s") for i, region in enumerate(["b", "b", "a", "c", "c", "d"])]
    got = [(r.rank, r.region, r.trip_count) for r in reports.top_regions(_trips(spark, rows), 2).collect()]
    assert got == [(1, "b", 2), (2, "c", 2)]
    latest = reports.latest_datasource_in_top_regions(_trips(spark, rows).limit(0), 2).collect()
    assert latest == []


def test_latest_datasource_per_region_least_on_tie(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [(1, "R", Decimal("1"), Decimal("1"), t, "zeta"), (2, "R", Decimal("1"), Decimal("1"), t, "alpha"),
            (3, "R", Decimal("1"), Decimal("1"), t - dt.timedelta(days=1), "aaa")]
    got = [tuple(r) for r in reports.latest_datasource_per_region(_trips(spark, rows)).collect()]
    assert got == [("R", "alpha", t)]
