"""Where trips begin and end: flows between regions, and busy areas of several cells."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.geo import cell_indices, geohash, geohash_from_indices, on_globe

_PRECISION = 5
_COLUMNS = 1 << 13  # of cells around the globe at this precision


def region_flows(raw: DataFrame) -> DataFrame:
    """Trips from each region to each region, with their share of all trips of the first.

    A trip ends in the home region of its destination's cell: the region that most trips from
    this cell belong to, ties by name. It is NULL where no trip starts. Trips are counted per
    region and cell before anything is joined.
    """
    origins = raw.groupBy(geohash("origin_lon", "origin_lat", _PRECISION).alias("cell"), "region").agg(F.count(F.lit(1)).alias("trips"))
    homes = origins.where("cell IS NOT NULL").groupBy("cell").agg(F.min(F.struct(-F.col("trips"), "region")).alias("first"))
    homes = homes.select("cell", F.col("first.region").alias("destination_region"))
    ends = raw.groupBy("region", geohash("destination_lon", "destination_lat", _PRECISION).alias("cell")).agg(F.count(F.lit(1)).alias("trips"))
    flows = ends.join(homes, on="cell", how="left").groupBy("region", "destination_region").agg(F.sum("trips").alias("trips"))
    return flows.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("region")))


def _with_areas(cells: pd.DataFrame) -> pd.DataFrame:
    """Label every cell with the least cell that steps to neighbouring cells lead to."""
    left = dict(zip(zip(cells["x"], cells["y"]), cells["origin_grid"]))
    area = {}
    for start in sorted(left, key=left.get):
        reached = [start] if start in left else []
        name = left.pop(start, None)
        while reached:
            x, y = reached.pop()
            area[x, y] = name
            for near in [((x + dx) % _COLUMNS, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]:
                if left.pop(near, None):
                    reached.append(near)
    return cells.assign(area=[area[place] for place in zip(cells["x"], cells["y"])]).drop(columns=["x", "y"])


def hotspot_areas(raw: DataFrame, one_in: int = 5000) -> DataFrame:
    """Connected areas of busy origin cells, one row per busy cell.

    A cell is busy when at least one in ``one_in`` trips from the globe starts there, so there
    are at most ``one_in`` such cells, and one task can join them up. Cells are neighbours when
    they touch at an edge or corner, also across the antimeridian, but not across a pole.
    Returns origin_grid, trips, area (the least cell of the area), area_cells and area_trips.
    """
    x, y = cell_indices("origin_lon", "origin_lat", _PRECISION)
    cells = raw.where(on_globe("origin_lon", "origin_lat")).groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("trips"))
    busy = cells.where(F.col("trips") * one_in >= cells.select(F.sum("trips")).scalar())
    busy = busy.withColumn("origin_grid", geohash_from_indices("x", "y", _PRECISION))
    areas = busy.groupBy().applyInPandas(_with_areas, "trips long, origin_grid string, area string")
    of_area = Window.partitionBy("area")
    return areas.select("origin_grid", "trips", "area", F.count(F.lit(1)).over(of_area).alias("area_cells"), F.sum("trips").over(of_area).alias("area_trips"))
