"""Data-quality profiles of loaded trips: late data, reloads, name variants and sketches."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions import mean_rounded_2dp, week_start

TRIP_CONTENT = [
    "region",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
    "trip_datetime",
    "datasource",
]

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def late_trip_profile(raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per ingestion: trips, trips older than ``lag_days`` at load time, trips later than
    their load, oldest and newest trip, and distinct weeks among the late ones.

    Rows with a NULL load time count in neither the late nor the future column.
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("trip_datetime")
    late = lag > F.lit(lag_days * _MICROS_PER_DAY)
    future = F.col("trip_datetime") > F.col("ingested_at")
    return raw.groupBy("ingestion_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_trips"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_trips"),
        F.min("trip_datetime").alias("oldest_trip"),
        F.max("trip_datetime").alias("newest_trip"),
        F.countDistinct(F.when(late, week_start("trip_datetime"))).alias("late_weeks"),
    )


def repeated_trip_content(raw: DataFrame) -> DataFrame:
    """Trip contents stored two or more times (under different ids), as after a reload.

    Content is compared exactly (case and Unicode form matter).
    """
    return (
        raw.groupBy(*TRIP_CONTENT)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("ingestion_id").alias("ingestions"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .where(F.col("copies") >= 2)
    )


def fold_region_name(name: str | None) -> str | None:
    """NFC, then full Unicode case folding, then white space trimmed and runs collapsed."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@F.pandas_udf(T.StringType())
def _fold_region_names(names: pd.Series) -> pd.Series:
    return names.map(fold_region_name)


def region_name_variants(raw: DataFrame) -> DataFrame:
    """Stored region values that share a folded form with another stored value.

    The fold runs once per distinct region value (after the per-region count), not
    per trip, so the Python step sees only the small set of names.
    """
    regions = raw.groupBy("region").agg(F.count(F.lit(1)).alias("trips"))
    folded = regions.withColumn("folded", _fold_region_names("region"))
    variants = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
    return (
        folded.join(variants.where(F.col("variants") >= 2), on="folded")
        .select("region", "folded", "trips", "variants")
    )


def _folded_names(names: DataFrame) -> DataFrame:
    """Every distinct name with its folded form: (name, folded)."""
    return names.distinct().withColumn("folded", _fold_region_names("name"))


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """One row for every trip that was loaded once or more, with the number of its ``copies``.

    Copies have the same points and time, and the same region and datasource but for case,
    Unicode form and white space. The row loaded first stays as it is; rows without a load time
    come last, and ties go to the least id. Only distinct names are folded, not every trip's.
    """
    names = _folded_names(raw.select(F.explode(F.array("region", "datasource")).alias("name")))
    folded = raw
    for column in ("region", "datasource"):
        folded = folded.join(names.select(F.col("name").alias(column), F.col("folded").alias(f"_{column}")), on=column, how="left")
    content = [f"_{c}" if c in ("region", "datasource") else c for c in TRIP_CONTENT]
    loaded = F.struct(F.col("ingested_at").isNull().alias("unknown"), "ingested_at", "id")
    rows = folded.groupBy(*content).agg(F.min_by(F.struct(*raw.columns), loaded).alias("trip"), F.count(F.lit(1)).alias("copies"))
    return rows.select("trip.*", "copies")


def weekly_average_region_normalised(raw: DataFrame) -> DataFrame:
    """Average trips per week of every region, with all spellings of its name counted together.

    Returns region (the folded name), variants (stored spellings), weeks with trips, trips and
    weekly_average. Trips are counted per stored name and week before names are folded.
    """
    weekly = raw.groupBy(F.col("region").alias("name"), week_start("trip_datetime").alias("week")).agg(F.count(F.lit(1)).alias("trips"))
    regions = weekly.join(_folded_names(weekly.select("name")), on="name").groupBy(F.col("folded").alias("region")).agg(
        F.countDistinct("name").alias("variants"), F.countDistinct("week").alias("weeks"), F.sum("trips").alias("trips")
    )
    return regions.withColumn("weekly_average", mean_rounded_2dp("trips", "weeks"))


def approx_distinct_origin_cells_per_region(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per stored region: exact trips and a HyperLogLog++ estimate of distinct origin cells."""
    return staged.groupBy("region").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("origin_grid", rsd=relative_sd).cast("double").alias("cells_estimate"),
    )


def approx_top_origin_cells(
    staged: DataFrame, min_share: float = 0.02, floor_share: float = 0.01, tracked: int = 20000
) -> DataFrame:
    """Heavy-hitter origin cells from one frequent-items sketch pass.

    The sketch keeps at most ``tracked`` counters per task and merges them, so its
    count error is a small multiple of N / tracked. Cells whose estimate reaches the
    midpoint of ``floor_share`` and ``min_share`` of N are returned; with the default
    sizes every cell of at least ``min_share`` is in, none below ``floor_share``, and
    estimates are within a few tenths of a percent of N.
    """
    cells = staged.where(F.col("origin_grid").isNotNull()).select("origin_grid")
    max_cells = int(1.0 / floor_share) + 1
    summary = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("origin_grid"), F.lit(max_cells), F.lit(tracked)).alias("top"),
    )
    threshold = (min_share + floor_share) / 2.0
    return (
        summary.select("n", F.explode("top").alias("hit"))
        .select(F.col("hit.item").alias("origin_grid"), F.col("hit.count").cast("double").alias("trips_estimate"), "n")
        .where(F.col("trips_estimate") >= F.lit(threshold) * F.col("n"))
        .select("origin_grid", "trips_estimate")
    )


def approx_trip_lag_quantiles(
    raw: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Quantiles of load lag in hours (ingested_at - trip_datetime) from a percentile sketch.

    ``percentile_approx`` returns stored values whose rank error is at most
    N / ``accuracy``; rows without a load time are left out.
    """
    lag_hours = (F.unix_micros("ingested_at") - F.unix_micros("trip_datetime")) / F.lit(float(_MICROS_PER_HOUR))
    lags = raw.where(F.col("ingested_at").isNotNull()).select(lag_hours.alias("lag_hours"))
    estimates = lags.agg(F.percentile_approx("lag_hours", list(quantiles), accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("q").alias("lag_hours"))
    return estimates.select(F.explode(rows).alias("r")).select(
        F.col("r.quantile").alias("quantile"), F.col("r.lag_hours").cast("double").alias("lag_hours")
    )
