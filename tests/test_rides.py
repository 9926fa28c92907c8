"""Shared rides and faults of points, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from tests.support import tables_dir
from tripgrid.operators import ingest, rides
from tripgrid.plans import batch

SCHEMA = "id long, origin_lat decimal(10,8), origin_lon decimal(11,8), destination_lat decimal(10,8), destination_lon decimal(11,8), trip_datetime timestamp"
ENDS = ["origin_lat", "origin_lon", "destination_lat", "destination_lon"]


def expected_partners(rows):
    rows, found = sorted(rows, key=lambda r: r["trip_datetime"]), {}
    for i, one in enumerate(rows):
        for other in rows[i + 1 :]:
            apart = other["trip_datetime"] - one["trip_datetime"]
            if apart > dt.timedelta(minutes=30):
                break
            if all(abs(one[c] - other[c]) <= Decimal("0.02") for c in ENDS):
                found.setdefault(one["id"], []).append((apart, other["id"]))
                found.setdefault(other["id"], []).append((apart, one["id"]))
    return {(own, len(partners), min(partners)[1]) for own, partners in found.items()}


def test_partners_meet_across_cells_and_at_the_limits(spark):
    draw, start = random.Random(5), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    steps = [Decimal(n) * Decimal("0.01") for n in range(-4, 5)] + [Decimal("0.02000001"), Decimal("-0.00000001")]
    rows = [(i, *[draw.choice(steps) for _ in ENDS], start + dt.timedelta(minutes=draw.choice([0, 15, 30, 45, 60, 120]), microseconds=draw.choice([0, 0, 1]))) for i in range(600)]
    rows += [(1000, Decimal("99.99"), Decimal(180), Decimal(0), Decimal(0), start), (1001, Decimal("99.99"), Decimal(-180), Decimal(0), Decimal(0), start)]
    trips = spark.createDataFrame(rows, SCHEMA)
    found = rides.shared_ride_candidates(trips)
    expected = expected_partners(trips.collect())
    assert {tuple(r) for r in found.collect()} == expected
    assert len(expected) > 100 and not {1000, 1001} & {r[0] for r in expected}
    assert rides.shared_ride_candidates(trips.where("id < 0")).isEmpty()


def test_partners_among_given_trips(spark):
    folder = tables_dir("sf0.01")
    found = {tuple(r) for r in batch.shared_ride_candidates_job(spark, folder).collect()}
    assert found == expected_partners(batch.deduplicate_trips_job(spark, folder).select("id", *ENDS, "trip_datetime").collect())


def test_faults_of_points(spark):
    good = "POINT (1.5 -2)"
    cases = {
        "empty": [None, "", "  ", "POINT EMPTY "],
        "lower_case": ["point (1 2)", "Point(1e3 +2 3)"],
        "exponent": ["POINT (1e3 2)", "POINT ( 1.5E-3 +2 )"],
        "sign": ["POINT (+1 2)", "POINT (1 --2 3)"],
        "third_ordinate": ["POINT (1 2 3)", "POINT (1 2 3 4) x"],
        "other": ["POINT (1.2.3 4)", "a POINT (1 2)", "POINT (1)", "POINT 1 2", "POINT (1,2)"],
    }
    rows = [(text, good, " feed ", "bad_point") for texts in cases.values() for text in texts]
    rows += [("", "", "\t", "bad_point"), ("", "POINT (1 2 3)", None, "bad_point"), ("", "", "feed", "overflow")]
    rejected = spark.createDataFrame(rows, "origin_coord string, destination_coord string, datasource string, reject_reason string")
    expected = {("feed", fault, len(texts), len(texts)) for fault, texts in cases.items()} | {(None, "empty", 3, 2), (None, "third_ordinate", 1, 1)}
    assert {tuple(r) for r in ingest.rejected_points_by_pattern(rejected).collect()} == expected


def test_trips_meet_by_one_number_for_a_cell(spark):
    found = rides.shared_ride_candidates(batch.deduplicate_trips_job(spark, tables_dir("sf0.001")))
    assert re.search(r"Join \[cell#\d+L?\], \[cell#\d+L?\]", found._jdf.queryExecution().executedPlan().toString())
