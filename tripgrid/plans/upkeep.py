"""Upkeep of a trip store: trips that refreshes skipped, and trips that must go again.

A store's staged trips and partial aggregates are kept per ingestion. So both jobs touch
only the ingestions concerned, and the marts, which merge whatever partials count, are
right again at once: first and last trip times as well as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.plans.ingestion import TripStore, write_partials, write_staged
from tripgrid.plans.refresh import refresh_staged
from tripgrid.schemas import RAW_COLUMNS, WEEKLY_KEYS
from tripgrid.session import configure
from tripgrid.sources.tables import mark_loaded, read_ingested


def refresh_store(spark: SparkSession, store: TripStore) -> None:
    """Bring staged trips and partials up to date with raw trips loaded after their mark.

    The mark is the latest load time staged so far. Trips of a load that began before it but
    ended after the last refresh are skipped, until :func:`repair_store` finds them.
    """
    configure(spark)
    changed = refresh_staged(spark, read_ingested(spark, store.raw), store.staged)
    if not changed.isEmpty():
        write_partials(store, read_ingested(spark, store.staged).join(changed, on="ingestion_id", how="left_semi"), changed)


def _contents(spark: SparkSession, path: str, name: str, *content) -> DataFrame:
    """What a table holds of every ingestion, in one value."""
    rows = read_ingested(spark, path)
    if rows is None:
        return spark.createDataFrame([], f"ingestion_id string, {name} struct<trips: bigint, ids: bigint>")
    return rows.groupBy("ingestion_id").agg(F.struct(*content).alias(name))


def repair_store(spark: SparkSession, store: TripStore) -> DataFrame:
    """Add every raw trip that is not staged to the staged trips and both partials.

    Each table is compared with the raw trips by number of trips per ingestion, and staged
    trips by their ids as well. Ingestions that differ anywhere are staged and aggregated
    anew; a stopped repair is completed by the next one. Load times stay as they are, so the
    mark of later refreshes never drops. Returns the trips added: id, ingestion_id, region,
    trip_datetime and ingested_at.
    """
    configure(spark)
    work = store.work("repair")
    ids = [F.count(F.lit(1)).alias("trips"), F.bit_xor(F.xxhash64("id")).alias("ids")]
    counts = [F.sum("trip_count").alias("trips"), F.lit(0).cast("long").alias("ids")]
    held = _contents(spark, store.raw, "raw", *ids).join(_contents(spark, store.staged, "staged", *ids), "ingestion_id", "full")
    for name, path in (("groups", store.group_partials), ("weekly", store.weekly_partials)):
        held = held.join(_contents(spark, path, name, *counts), "ingestion_id", "full")
    same = F.col("raw").eqNullSafe(F.col("staged"))
    for name in ("groups", "weekly"):
        same &= F.col("raw.trips").eqNullSafe(F.col(f"{name}.trips"))
    held.where(~same).select("ingestion_id").write.parquet(f"{work}/ingestions")
    incomplete = spark.read.parquet(f"{work}/ingestions")

    trips = read_ingested(spark, store.raw).select(*RAW_COLUMNS).join(incomplete, on="ingestion_id", how="left_semi")
    staged, added = read_ingested(spark, store.staged), trips
    if staged is not None:
        added = trips.join(staged.join(incomplete, on="ingestion_id", how="left_semi").select("id"), on="id", how="left_anti")
    added.select("id", "ingestion_id", "region", "trip_datetime", "ingested_at").write.parquet(f"{work}/added")
    if not incomplete.isEmpty():
        write_partials(store, write_staged(spark, store, trips, incomplete), incomplete)
    return spark.read.parquet(f"{work}/added")


def retract_ingestions(spark: SparkSession, store: TripStore, ingestions: DataFrame) -> DataFrame:
    """Withdraw all trips of the given ingestions (ingestion_id) from every table of the store.

    Nothing is rewritten: the tables' load logs say that these ingestions have no trips any
    more. Their status events stay, and so does their place in the ledger. Returns every group
    of the weekly trips mart as it was before (region, week_start, origin_grid), with the
    trips left (trip_count) and taken out (withdrawn).
    """
    configure(spark)
    work = store.work("retract")
    ingestions.select("ingestion_id").distinct().write.parquet(f"{work}/ingestions")
    ingestions = spark.read.parquet(f"{work}/ingestions")
    partials = read_ingested(spark, store.weekly_partials).join(ingestions.withColumn("goes", F.lit(True)), on="ingestion_id", how="left")
    goes = F.coalesce("goes", F.lit(False))
    groups = partials.groupBy(*WEEKLY_KEYS).agg(
        F.sum(F.when(goes, 0).otherwise(F.col("trip_count"))).alias("trip_count"),
        F.sum(F.when(goes, F.col("trip_count")).otherwise(0)).alias("withdrawn"),
    )
    groups.write.parquet(f"{work}/groups")
    for table in store.trip_tables:
        mark_loaded(ingestions, table)
    return spark.read.parquet(f"{work}/groups")
