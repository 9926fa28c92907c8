"""Column functions on small rows built here, including edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripgrid import functions as TF
from tripgrid.functions.text import strip_to_null


def _one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


@pytest.mark.parametrize(
    "lon, lat, cell",
    [
        ("14.42", "50.08", "u2fkb"),
        ("-5.6", "42.6", "ezs42"),
        ("10.40744", "57.64911", "u4pru"),
        ("0", "0", "s0000"),
        ("-0.00000001", "-0.00000001", "7zzzz"),
        ("180", "90", "zzzzz"),
        ("-180", "-90", "00000"),
    ],
)
def test_geohash_examples(spark, lon, lat, cell):
    rows = [(Decimal(lon), Decimal(lat))]
    got = _one(spark, TF.geohash("lon", "lat"), rows, "lon decimal(11,8), lat decimal(10,8)")
    assert got == [cell]


def test_geohash_off_globe_is_null(spark):
    rows = [(Decimal("180.00000001"), Decimal("0")), (Decimal("0"), Decimal("95")), (None, Decimal("1"))]
    got = _one(spark, TF.geohash("lon", "lat"), rows, "lon decimal(11,8), lat decimal(10,8)")
    assert got == [None, None, None]


def _bisect(lon: float, lat: float, precision: int) -> str:
    # Classic interval-halving geohash, used here as an independent check.
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lon_range, lat_range = [Decimal(-180), Decimal(180)], [Decimal(-90), Decimal(90)]
    bits, even, out, value = 0, True, "", 0
    while len(out) < precision:
        rng, v = (lon_range, lon) if even else (lat_range, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            value = value * 2 + 1
            rng[0] = mid
        else:
            value = value * 2
            rng[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out += alphabet[value]
            bits, value = 0, 0
    return out


def test_geohash_matches_bisection_on_cell_edges(spark):
    step_lon, step_lat = Decimal(360) / 8192, Decimal(180) / 4096
    rows = []
    for i in range(-3, 4):
        for j in range(-3, 4):
            base_lon = (Decimal(-180) + step_lon * (4096 + 17 * i)).quantize(Decimal("0.00000001"))
            base_lat = (Decimal(-90) + step_lat * (2048 + 13 * j)).quantize(Decimal("0.00000001"))
            for d in (Decimal("-0.00000001"), Decimal(0), Decimal("0.00000001")):
                rows.append((base_lon + d, base_lat + d))
    got = _one(spark, TF.geohash("lon", "lat"), rows, "lon decimal(11,8), lat decimal(10,8)")
    assert got == [_bisect(lon, lat, 5) for lon, lat in rows]


@pytest.mark.parametrize(
    "total, count, expected",
    [(201, 200, "1.01"), (202, 201, "1.00"), (4, 2, "2.00"), (0, 0, "0.00"), (5, 3, "1.67"), (1, 8, "0.13")],
)
def test_mean_rounded_2dp(spark, total, count, expected):
    got = _one(spark, TF.mean_rounded_2dp("t", "n"), [(total, count)], "t long, n long")
    assert got == [Decimal(expected)]


@pytest.mark.parametrize(
    "text, lon, lat",
    [
        ("POINT (14.42 50.08)", 14.42, 50.08),
        ("POINT(1 2)", 1.0, 2.0),
        ("POINT (1 2) z", 1.0, 2.0),
        ("POINT (.5 5.)", 0.5, 5.0),
        ("  POINT (1 2)\t", 1.0, 2.0),
        ("point (1 2)", None, None),
        ("x POINT (1 2)", None, None),
        ("POINT (1e1 2)", None, None),
        ("POINT (+1 2)", None, None),
        ("POINT (1 2 3)", None, None),
        ("POINT (1.2.3 4)", None, None),
        ("POINT (- 4)", None, None),
        (None, None, None),
    ],
)
def test_parse_point_text(spark, text, lon, lat):
    lon_c, lat_c = TF.parse_point_text("t")
    row = spark.createDataFrame([(text,)], "t string").select(lon_c, lat_c).first()
    assert (row[0], row[1]) == (lon, lat)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2018-05-28 09:03:40", dt.datetime(2018, 5, 28, 9, 3, 40)),
        ("2018-05-28T09:03:40+02:00", dt.datetime(2018, 5, 28, 7, 3, 40)),
        ("2018-05-28 09:03:40.123456Z", dt.datetime(2018, 5, 28, 9, 3, 40, 123456)),
        ("2018-02-30 00:00:00", None),
        ("2018-05-28 24:00:00", None),
        ("05/28/2018 09:03", None),
        ("2018", None),
        ("2018-05-28 09:03:40.1234567", None),
    ],
)
def test_parse_trip_timestamp(spark, text, expected):
    got = _one(spark, F.unix_micros(TF.parse_trip_timestamp("t")), [(text,)], "t string")
    want = None if expected is None else int(expected.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [want]


def test_time_bucket_and_week(spark):
    rows = [
        ("2018-05-06 05:59:59.999999", "night", dt.date(2018, 4, 30)),
        ("2018-05-07 06:00:00", "morning", dt.date(2018, 5, 7)),
        ("2018-05-07 12:00:00", "afternoon", dt.date(2018, 5, 7)),
        ("2018-05-06 23:59:59", "evening", dt.date(2018, 4, 30)),
        ("2021-01-01 12:00:00", "afternoon", dt.date(2020, 12, 28)),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string").select(F.col("t").cast("timestamp").alias("ts"))
    got = df.select(TF.time_bucket("ts"), TF.week_start("ts")).collect()
    assert [(g[0], g[1]) for g in got] == [(r[1], r[2]) for r in rows]


def test_strip_to_null_keeps_case_and_inner_space(spark):
    rows = [("  Velmora\t\n",), ("  ",), (None,), ("a  b",), ("　x ",)]
    got = _one(spark, strip_to_null("t"), rows, "t string")
    assert got == ["Velmora", None, None, "a  b", "x"]
    again = spark.createDataFrame([(g,) for g in got], "t string").select(strip_to_null("t")).collect()
    assert [r[0] for r in again] == got


def test_channel_ingestion_id(spark):
    rows = [("ingestion:abc:events",), ("ingestion::events",), ("other",)]
    got = _one(spark, TF.channel_ingestion_id("c"), rows, "c string")
    assert got == ["abc", "", None]


def test_double_bounds_equal_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_CEILING, ROUND_FLOOR

    from tripgrid.functions.numeric import double_to_8dp_bound

    rng = random.Random(7)
    values = [0.0, -0.0, 1e-300, -1e-300, 5e-9, -5e-9, 1e-8, 0.1, -0.1, -87.95, -87.85, -1.15, 180.0, -180.0,
              1e9, -1e9, 999.99999999, 0.30000000000000004, 2.0 ** -30, -(2.0 ** -31)]
    values += [rng.uniform(-1000, 1000) for _ in range(300)]
    values += [round(rng.uniform(-180, 180), rng.randint(1, 8)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(double_to_8dp_bound("v", "ceiling"), double_to_8dp_bound("v", "floor")).collect()
    q = Decimal("0.00000001")
    for v, (up, down) in zip(values, got):
        exact = max(Decimal(-1000), min(Decimal(1000), Decimal(v)))
        assert up == exact.quantize(q, rounding=ROUND_CEILING), v
        assert down == exact.quantize(q, rounding=ROUND_FLOOR), v
