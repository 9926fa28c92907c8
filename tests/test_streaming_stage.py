"""Staging runs unchanged on a stream of raw rows, and geohash agrees with bisection on random points."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import tables_dir
from tests.test_functions import _bisect
from tripgrid import functions as TF
from tripgrid.operators.enrich import stage_trips
from tripgrid.plans import batch
from tripgrid.schemas import RAW_SCHEMA
from tripgrid.session import fresh_dir


def test_stage_trips_on_a_stream_equals_batch(spark):
    folder = tables_dir("sf0.001")
    raw = batch._raw(spark, folder)
    source = fresh_dir(spark, "raw-stream-source")
    raw.repartition(4).write.parquet(source)
    out, checkpoint = fresh_dir(spark, "staged-stream"), fresh_dir(spark, "staged-stream-checkpoint")
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "1").parquet(source)
    query = (
        stage_trips(stream).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == Counter(tuple(r) for r in stage_trips(raw).collect())


points = st.tuples(
    st.decimals(min_value=Decimal("-180"), max_value=Decimal("180"), places=8),
    st.decimals(min_value=Decimal("-90"), max_value=Decimal("90"), places=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(points, min_size=1, max_size=40))
def test_geohash_equals_bisection_on_random_points(spark, rows):
    df = spark.createDataFrame(rows, "lon decimal(11,8), lat decimal(10,8)")
    got = [r[0] for r in df.select(TF.geohash("lon", "lat")).collect()]
    assert got == [_bisect(lon, lat, 5) for lon, lat in rows]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.one_of(st.just(0), st.integers(11, 10**6))), min_size=1, max_size=30))
def test_mean_rounding_matches_decimal_half_up(spark, pairs):
    from decimal import ROUND_HALF_UP

    df = spark.createDataFrame(pairs, "t long, n long")
    got = [r[0] for r in df.select(TF.mean_rounded_2dp("t", "n")).collect()]
    want = [
        (Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n else Decimal("0.00")
        for t, n in pairs
    ]
    assert got == want
