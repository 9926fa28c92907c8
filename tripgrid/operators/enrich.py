"""Staging: raw trips plus points, geohash cells, time-of-day bucket and week.

All projections are narrow (no shuffle) and run unchanged on a stream of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid import functions as TF
from tripgrid.functions.geo import cell_indices, geohash_from_indices, on_globe
from tripgrid.schemas import RAW_COLUMNS, STAGED_COLUMNS


def with_geometry(df: DataFrame) -> DataFrame:
    """Add origin_geom and destination_geom as WGS84 points (x = longitude)."""
    return df.withColumns(
        {
            "origin_geom": TF.point_struct("origin_lon", "origin_lat"),
            "destination_geom": TF.point_struct("destination_lon", "destination_lat"),
        }
    )


def with_grids(df: DataFrame, precision: int = 5) -> DataFrame:
    """Add origin_grid and destination_grid: geohash cells of the stored 8-decimal points.

    The integer cell indices are projected first and the symbols built from them,
    so each index is computed once per row.
    """
    ox, oy = cell_indices("origin_lon", "origin_lat", precision)
    dx, dy = cell_indices("destination_lon", "destination_lat", precision)
    indexed = df.withColumns({"_grid_ox": ox, "_grid_oy": oy, "_grid_dx": dx, "_grid_dy": dy})
    return indexed.withColumns(
        {
            "origin_grid": F.when(
                on_globe("origin_lon", "origin_lat"), geohash_from_indices("_grid_ox", "_grid_oy", precision)
            ),
            "destination_grid": F.when(
                on_globe("destination_lon", "destination_lat"),
                geohash_from_indices("_grid_dx", "_grid_dy", precision),
            ),
        }
    ).drop("_grid_ox", "_grid_oy", "_grid_dx", "_grid_dy")


def with_time_bucket(df: DataFrame) -> DataFrame:
    """Add time_bucket from the UTC hour of trip_datetime."""
    return df.withColumn("time_bucket", TF.time_bucket("trip_datetime"))


def with_week_start(df: DataFrame) -> DataFrame:
    """Add week_start, the Monday (UTC) of the trip's week; trips of any age keep their week."""
    return df.withColumn("week_start", TF.week_start("trip_datetime"))


def stage_trips(raw: DataFrame, precision: int = 5) -> DataFrame:
    """The 16-column staged trip table: every raw column, then the derived ones. Drops no rows."""
    staged = with_week_start(with_time_bucket(with_grids(with_geometry(raw.select(*RAW_COLUMNS)), precision)))
    return staged.select(*STAGED_COLUMNS)
