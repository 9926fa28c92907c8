"""Quality profiles and sketches checked against exact answers computed here."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import tables_dir
from tripgrid.operators import quality
from tripgrid.operators.enrich import stage_trips
from tripgrid.plans import batch


def _fold(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_name_variants_matches_python_fold(spark, scale):
    folder = tables_dir(scale)
    counts = Counter(r.region for r in batch._raw(spark, folder).select("region").collect())
    groups = defaultdict(set)
    for region in counts:
        groups[_fold(region)].add(region)
    want = {
        (region, folded, counts[region], len(names))
        for folded, names in groups.items()
        if len(names) >= 2
        for region in names
    }
    got = {tuple(r) for r in batch.region_name_variants_job(spark, folder).collect()}
    assert got == want


def test_region_fold_rules():
    # Made-up names: composed vs decomposed accent, sharp s, tab and doubled space.
    assert _fold("Ürgenfeld") == quality.fold_region_name("Ürgenfeld")
    assert quality.fold_region_name("STRAẞE\tNord  ") == "strasse nord"
    assert quality.fold_region_name("  Port  Alder ") == "port alder"


@pytest.fixture(scope="module")
def staged(spark):
    return stage_trips(batch._raw(spark, tables_dir("sf0.1"))).cache()


def test_approx_distinct_cells_within_ten_percent(spark, staged):
    exact = {
        r.region: (r.trips, r.cells)
        for r in staged.groupBy("region")
        .agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("origin_grid").alias("cells"))
        .collect()
    }
    got = {r.region: (r.trips, r.cells_estimate) for r in quality.approx_distinct_origin_cells_per_region(staged).collect()}
    assert set(got) == set(exact)
    for region, (trips, cells) in exact.items():
        assert got[region][0] == trips
        if cells == 0:
            assert got[region][1] == 0
        else:
            assert abs(got[region][1] - cells) <= 0.1 * cells


def test_approx_top_cells_bounds(spark, staged):
    cells = staged.where(F.col("origin_grid").isNotNull())
    n = cells.count()
    exact = {r.origin_grid: r["count"] for r in cells.groupBy("origin_grid").count().collect()}
    got = {r.origin_grid: r.trips_estimate for r in quality.approx_top_origin_cells(staged).collect()}
    for cell, count in exact.items():
        if count >= 0.02 * n:
            assert cell in got
        if count < 0.01 * n:
            assert cell not in got
    for cell, estimate in got.items():
        assert abs(estimate - exact[cell]) <= 0.05 * exact[cell]


def test_approx_lag_quantiles_rank_bound(spark):
    raw = batch._raw(spark, tables_dir("sf0.1"))
    lags = sorted(
        r[0]
        for r in raw.where(F.col("ingested_at").isNotNull())
        .select(((F.unix_micros("ingested_at") - F.unix_micros("trip_datetime")) / 3.6e9).alias("lag"))
        .collect()
    )
    n = len(lags)
    got = {r.quantile: r.lag_hours for r in quality.approx_trip_lag_quantiles(raw).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        ranks = [i for i, v in enumerate(lags) if v == value]
        assert ranks, "not a lag value of any row"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n
