"""Busy areas, copies of trips and folded names against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import tables_dir
from tripgrid.functions.geo import geohash_from_indices
from tripgrid.operators import places, quality
from tripgrid.plans import batch


def trips_from_cells(spark, cells):
    """Made-up trips: as many from the middle of each cell (x, y) as asked for."""
    middles = [(Decimal(x) * 360 / 8192 - 180 + Decimal("0.02"), Decimal(y) * 180 / 4096 - 90 + Decimal("0.02"), n) for (x, y), n in cells.items()]
    rows = spark.createDataFrame([(round(lon, 8), round(lat, 8), n) for lon, lat, n in middles], "origin_lon decimal(11,8), origin_lat decimal(10,8), n int")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))


def test_areas_are_what_neighbours_reach(spark):
    draw = random.Random(3)
    cells = {(8192 - 40 + i if i < 40 else i - 40, 100 + (i % 2)): 2 for i in range(90)}  # one long chain over the antimeridian
    cells |= {(draw.randrange(1000, 1030), draw.randrange(0, 30)): draw.randrange(1, 5) for _ in range(350)}
    cells |= {(3000, 0): 2, (3000, 4095): 2, (0, 4095): 2, (4096, 4095): 2}  # poles join nothing
    busy = {cell for cell, n in cells.items() if 1000 * n >= sum(cells.values()) * 2}
    label = {cell: cell for cell in busy}
    changed = True
    while changed:  # neighbours take the least label until nothing changes
        changed = False
        for x, y in busy:
            least = min(label[near] for near in [((x + a) % 8192, y + b) for a in (-1, 0, 1) for b in (-1, 0, 1)] if near in label)
            changed |= least != label[x, y]
            label[x, y] = least
    names = {(r.x, r.y): r.cell for r in spark.createDataFrame(list(busy), "x long, y long").withColumn("cell", geohash_from_indices("x", "y")).collect()}
    members = {}
    for cell, of in label.items():
        members.setdefault(of, []).append(cell)
    expected = {(names[c], cells[c], min(names[m] for m in group), len(group), sum(cells[m] for m in group)) for group in members.values() for c in group}
    assert {tuple(r) for r in places.hotspot_areas(trips_from_cells(spark, cells), one_in=500).collect()} == expected
    assert max(len(group) for group in members.values()) >= 90


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_of_trips_are_found_by_folded_names(spark, scale):
    raw = batch._raw(spark, tables_dir(scale))
    fold, groups = quality.fold_region_name, {}
    for r in raw.collect():
        content = (fold(r.region), fold(r.datasource), r.origin_lat, r.origin_lon, r.destination_lat, r.destination_lon, r.trip_datetime)
        groups.setdefault(content, []).append(r)
    firsts = {min(rows, key=lambda r: (r.ingested_at is None, r.ingested_at or 0, r.id)): len(rows) for rows in groups.values()}
    found = batch.deduplicate_trips_job(spark, tables_dir(scale))
    again = quality.deduplicate_trips(found.select(*raw.columns).withColumn("region", F.upper("region")))
    assert Counter(tuple(r) for r in found.select(*raw.columns, "copies").collect()) == Counter((*row, n) for row, n in firsts.items())
    assert again.where("copies > 1").isEmpty()


def test_weekly_averages_over_all_spellings(spark):
    folder = tables_dir("sf0.01")
    found = batch.weekly_average_region_normalised_job(spark, folder).collect()
    names, weeks, trips = {}, {}, Counter()
    for region, week in batch._staged(spark, folder).select("region", "week_start").collect():
        folded = quality.fold_region_name(region)
        names.setdefault(folded, set()).add(region)
        weeks.setdefault(folded, set()).add(week)
        trips[folded] += 1
    expected = {
        (n, len(names[n]), len(weeks[n]), trips[n], (Decimal(trips[n]) / len(weeks[n])).quantize(Decimal("0.01"), ROUND_HALF_UP)) for n in names
    }
    assert {tuple(r) for r in found} == expected
