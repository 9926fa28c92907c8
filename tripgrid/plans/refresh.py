"""Incremental refresh of the staged table and the two partial aggregates.

Each target keeps its own high-water mark on load time. A refresh selects the
source rows loaded strictly after the mark, aggregates (or stages) them, and
appends them as a new batch; a refresh with nothing new appends nothing, and
earlier batches are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import marts
from tripgrid.operators.enrich import stage_trips
from tripgrid.schemas import STAGED_COLUMNS
from tripgrid.session import fresh_dir
from tripgrid.sources.tables import in_groups, read_ingested, read_store_table, replace_ingestions

PARTIAL_BUILDERS = {"groups": marts.trip_group_partials, "weekly": marts.weekly_trip_partials}


def refresh_staged(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Stage raw rows loaded after the staged table's mark and merge them in by id.

    Only the ingestions that have such rows, or hold rows with the same ids, are written
    anew; with nothing new, nothing is. Returns the ingestions written (ingestion_id).
    """
    current = read_ingested(spark, path)
    updates = stage_trips(marts.new_since(raw.where(F.col("ingested_at").isNotNull()), current))
    changed = updates.select("ingestion_id")
    if current is not None:
        current = current.select(*STAGED_COLUMNS)
        first, last = updates.select(F.min("id"), F.max("id")).first()
        # New ids lie above all earlier ones as a rule, so this reads next to nothing.
        replaced = current.where(F.col("id").between(first, last)) if last is not None else current.limit(0)
        changed = changed.union(replaced.join(updates.select("id"), on="id", how="left_semi").select("ingestion_id"))
    work = fresh_dir(spark, "refreshed-ingestions")
    changed.distinct().write.parquet(work)
    changed = spark.read.parquet(work)
    if not changed.isEmpty():
        if current is not None:
            updates = marts.upsert_staged(current.join(changed, on="ingestion_id", how="left_semi"), updates)
        replace_ingestions(in_groups(updates), path, changed)
    return changed


def refresh_partials(spark: SparkSession, staged: DataFrame, partials_path: str, kind: str) -> None:
    """Append the partials of the staged rows loaded after the stored mark.

    The first refresh (nothing stored) takes every row with a load time. The new
    batch is written to its own partition (``batch`` = its mark), so earlier batches
    are never rewritten.
    """
    stored = read_store_table(spark, partials_path)
    if stored is None:
        batch = staged.where(F.col("ingested_at").isNotNull())
    else:
        batch = marts.new_since(staged, stored.select(F.col("max_ingested_at").alias("ingested_at")))
    partials = PARTIAL_BUILDERS[kind](batch)
    partials = partials.withColumn("batch", F.date_format("max_ingested_at", "yyyyMMddHHmmssSSSSSS"))
    partials.write.mode("append").partitionBy("batch").parquet(partials_path)


def backfill_partials(spark: SparkSession, staged: DataFrame, partials_path: str, kind: str = "groups") -> None:
    """Replay the load history through the refresh: one batch per distinct load time.

    Replaying refreshes in ascending load-time order, each taking the rows above
    the previous mark, gives batch b exactly the rows loaded at b. So all batches
    are aggregated in one pass grouped by load time and appended, one partition per
    batch — the same partials as the one-by-one replay, in one job.
    """
    rows = staged.where(F.col("ingested_at").isNotNull())
    keys = ["origin_grid", "destination_grid", "time_bucket"] if kind == "groups" else ["region", "week_start", "origin_grid"]
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    if kind == "groups":
        aggs += [F.min("trip_datetime").alias("first_trip_at"), F.max("trip_datetime").alias("last_trip_at")]
    partials = rows.groupBy(F.col("ingested_at").alias("max_ingested_at"), *keys).agg(*aggs)
    ordered = partials.select(*keys, *[a for a in partials.columns if a not in keys and a != "max_ingested_at"],
                              "max_ingested_at")
    (
        ordered.withColumn("batch", F.date_format("max_ingested_at", "yyyyMMddHHmmssSSSSSS"))
        .repartition("batch")
        .write.mode("append")
        .partitionBy("batch")
        .parquet(partials_path)
    )
