"""Trips that lie close to each other in space and time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = 10**8  # stored coordinates count in units of 10**-8 degrees
_ENDS = ["origin_lat", "origin_lon", "destination_lat", "destination_lon"]
# Side of a cell, as a multiple of the limit. Larger cells hold more trips that are too far
# apart; smaller ones make each trip ask in more cells.
_SIDE = 4


def _extended(cells: str, touched: str) -> Column:
    """The numbers of all cells that ``cells`` become with one more dimension."""
    return F.flatten(F.transform(cells, lambda known: F.transform(touched, lambda place: F.xxhash64(known, place))))


def shared_ride_candidates(trips: DataFrame, degrees: Decimal = Decimal("0.02"), within: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Trips with partners: others whose start, end and time are all close to their own.

    Partners differ by at most ``degrees`` in each latitude and longitude and by at most
    ``within`` in trip_datetime, limits included; nothing wraps at the antimeridian.
    Returns id, partners (their number) and closest_id (the nearest in time, ties by the
    least id). Ids must be distinct.

    Trips lie in cells of all five dimensions. Each looks for later partners in the cells that
    its limits touch, so two partners meet once, and a busy place is split by destination and
    time.
    """
    limits = dict.fromkeys(_ENDS, int(degrees * _UNITS)) | {"trip_datetime": within // dt.timedelta(microseconds=1)}
    places = {c: (F.col(c).cast("decimal(20,8)") * _UNITS).cast("long") for c in _ENDS} | {"trip_datetime": F.unix_micros("trip_datetime")}
    points = trips.select("id", *[place.alias(c) for c, place in places.items()])

    def cell(place: Column, limit: int) -> Column:
        side = F.lit(max(1, _SIDE * limit)).cast("long")
        return place - F.pmod(place, side)

    # One number stands for a cell. A trip asks for each number once, so that cells which
    # happen to share one don't make partners meet twice.
    found = points.withColumn("cell", F.lit(0).cast("long"))
    asking = points.select(*[F.col(c).alias(f"own_{c}") for c in points.columns]).withColumn("cells", F.array(F.lit(0).cast("long")))
    for c, limit in limits.items():
        found = found.withColumn("cell", F.xxhash64("cell", cell(F.col(c), limit)))
        ways = (0, 1) if c == "trip_datetime" else (-1, 1)
        touched = F.array_distinct(F.array(*[cell(F.col(f"own_{c}") + way * limit, limit) for way in ways]))
        asking = asking.withColumn("touched", touched).withColumn("cells", _extended("cells", "touched"))
    asking = asking.withColumn("cell", F.explode(F.array_distinct("cells"))).drop("cells", "touched")
    near = (F.struct("own_trip_datetime", "own_id") < F.struct("trip_datetime", "id")) & (F.col("id") != F.col("own_id"))
    for c, limit in limits.items():
        near &= F.abs(F.col(c) - F.col(f"own_{c}")) <= limit
    apart = F.col("trip_datetime") - F.col("own_trip_datetime")
    pairs = asking.join(found, on="cell").where(near).select("id", "own_id", apart.alias("apart"))
    sides = [F.struct(F.col(one).alias("id"), F.struct("apart", F.col(other).alias("id")).alias("partner")) for one, other in (("id", "own_id"), ("own_id", "id"))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("id").agg(F.count(F.lit(1)).alias("partners"), F.min("partner").alias("closest")).select(
        "id", "partners", F.col("closest.id").alias("closest_id")
    )
