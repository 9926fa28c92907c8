"""Laws of the partial aggregates, refreshes and the staged merge."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.support import tables_dir
from tripgrid.operators.enrich import stage_trips
from tripgrid.plans import batch
from tripgrid.plans.refresh import backfill_partials, refresh_partials
from tripgrid.session import fresh_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_with_nothing_new_appends_nothing(spark):
    staged = stage_trips(batch._raw(spark, tables_dir("sf0.001")))
    path = fresh_dir(spark, "law-partials")
    refresh_partials(spark, staged, path, "groups")
    first = spark.read.parquet(path).count()
    refresh_partials(spark, staged, path, "groups")
    assert spark.read.parquet(path).count() == first


def test_backfill_equals_one_by_one_replay(spark):
    staged = stage_trips(batch._raw(spark, tables_dir("sf0.001"))).where(F.col("ingested_at").isNotNull()).cache()
    marks = [r[0] for r in staged.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    replay = fresh_dir(spark, "replay")
    for mark in marks:
        refresh_partials(spark, staged.where(F.col("ingested_at") <= F.lit(mark)), replay, "groups")
    single = fresh_dir(spark, "single")
    backfill_partials(spark, staged, single, "groups")
    assert _rows(spark.read.parquet(replay).drop("batch")) == _rows(spark.read.parquet(single).drop("batch"))
