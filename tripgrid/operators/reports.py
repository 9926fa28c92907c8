"""The report questions: weekly averages, top regions, datasource activity and profiles.

Every report is a declarative plan over staged trips or the weekly mart: filters
reach the Parquet scan, aggregations combine map-side, and top-k lists use
``orderBy(...).limit(k)`` (a TakeOrderedAndProject, no full sort).
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions import mean_rounded_2dp, week_start
from tripgrid.functions.numeric import double_to_8dp_bound
from tripgrid.session import fresh_dir

_EIGHT_DECIMALS = Decimal("0.00000001")
# Stored coordinates never exceed these magnitudes (decimal(11,8) / decimal(10,8)),
# so clamping a bound to them keeps every comparison unchanged.
_LON_LIMIT = Decimal("1000")
_LAT_LIMIT = Decimal("100")


def _exact_bound(value: float, rounding: str, limit: Decimal) -> Decimal:
    """The 8-decimal bound equivalent to comparing against the double's exact value."""
    exact = Decimal(value)
    exact = max(-limit, min(limit, exact))
    return exact.quantize(_EIGHT_DECIMALS, rounding=rounding)


def _box_literals(min_lon: float, min_lat: float, max_lon: float, max_lat: float):
    lo_lon, hi_lon = sorted([float(min_lon), float(max_lon)])
    lo_lat, hi_lat = sorted([float(min_lat), float(max_lat)])
    return (
        F.lit(_exact_bound(lo_lon, ROUND_CEILING, _LON_LIMIT)).cast("decimal(12,8)"),
        F.lit(_exact_bound(hi_lon, ROUND_FLOOR, _LON_LIMIT)).cast("decimal(12,8)"),
        F.lit(_exact_bound(lo_lat, ROUND_CEILING, _LAT_LIMIT)).cast("decimal(11,8)"),
        F.lit(_exact_bound(hi_lat, ROUND_FLOOR, _LAT_LIMIT)).cast("decimal(11,8)"),
    )


def in_box(min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> Column:
    """Origin inside the box, edges included, compared exactly with the bounds' values.

    Corners may come in either order; nothing wraps the antimeridian. Bounds become
    decimal literals (lower ones rounded up, upper ones down, to 8 decimals), which
    is exact for 8-decimal coordinates and keeps the predicate pushed to Parquet.
    """
    lo_lon, hi_lon, lo_lat, hi_lat = _box_literals(min_lon, min_lat, max_lon, max_lat)
    return F.col("origin_lon").between(lo_lon, hi_lon) & F.col("origin_lat").between(lo_lat, hi_lat)


def filter_bbox(trips: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> DataFrame:
    """Trips whose origin lies in the box (edges in); the destination does not matter."""
    return trips.where(in_box(min_lon, min_lat, max_lon, max_lat))


def bbox_weekly_series(trips: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> DataFrame:
    """Trips starting in the box per week_start, for weeks with at least one such trip."""
    return (
        filter_bbox(trips, min_lon, min_lat, max_lon, max_lat)
        .select(week_start("trip_datetime").alias("week_start"))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _mean_of_weekly_counts(series: DataFrame, count_col: str) -> DataFrame:
    return series.agg(
        mean_rounded_2dp(F.coalesce(F.sum(count_col), F.lit(0)), F.count(F.lit(1))).alias("weekly_average")
    )


def weekly_average_bbox(trips: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> DataFrame:
    """Mean trips per week over weeks with a trip starting in the box; one row, 0.00 if none."""
    return _mean_of_weekly_counts(bbox_weekly_series(trips, min_lon, min_lat, max_lon, max_lat), "trips")


def weekly_average_region(weekly: DataFrame, region: str) -> DataFrame:
    """Mean of the region's weekly totals in the weekly mart, over weeks present.

    The region is matched exactly (case, spaces and Unicode form matter). One row
    echoing the region; 0.00 when it has no trip.
    """
    per_week = (
        weekly.where(F.col("region") == F.lit(region))
        .groupBy("week_start")
        .agg(F.sum("trip_count").alias("trips"))
    )
    return _mean_of_weekly_counts(per_week, "trips").withColumn("region", F.lit(region))


def region_weekly_series(staged: DataFrame) -> DataFrame:
    """Trips and distinct origin cells per (region, week_start); weeks without trips have no row."""
    return staged.groupBy("region", "week_start").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("origin_grid").alias("origin_cells"),
    )


def weekly_average_all_regions(trips: DataFrame) -> DataFrame:
    """Per stored region: active weeks, trips and their rounded weekly average."""
    per_week = trips.select("region", week_start("trip_datetime").alias("week_start"))
    weekly = per_week.groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("n"))
    return (
        weekly.groupBy("region")
        .agg(F.count(F.lit(1)).alias("weeks"), F.sum("n").cast("long").alias("trips"))
        .withColumn("weekly_average", mean_rounded_2dp("trips", "weeks"))
        .select("region", "weeks", "trips", "weekly_average")
    )


def weekly_volume_change(series: DataFrame) -> DataFrame:
    """Week-over-week change per region: this week's trips against the week seven days before.

    Joins the (small) weekly series with itself shifted by one week, rather than
    taking the previous row, so a gap week counts as 0.
    """
    current = series.select("region", "week_start", "trips")
    previous = series.select(
        "region",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("trips").alias("previous_trips"),
    )
    joined = current.join(previous, on=["region", "week_start"], how="left").withColumn(
        "previous_trips", F.coalesce("previous_trips", F.lit(0)).cast("long")
    )
    change = F.col("trips") - F.col("previous_trips")
    return joined.select(
        "region",
        "week_start",
        "trips",
        "previous_trips",
        change.cast("long").alias("change"),
        F.when(F.col("previous_trips") != 0, change / F.col("previous_trips")).alias("change_ratio"),
    )


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k; k bounds everything after the limit."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The k stored regions with most trips, ties by region in binary order; rank 1..k."""
    counts = trips.groupBy("region").agg(F.count(F.lit(1)).alias("trip_count"))
    return _ranked(counts, [F.desc("trip_count"), F.asc("region")], k).select("rank", "region", "trip_count")


def trips_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Trips whose region is one of the k busiest; the k regions are broadcast (k rows)."""
    top = F.broadcast(top_regions(trips, k).select("region"))
    return trips.join(top, on="region", how="left_semi")


def latest_trip_per_datasource(trips: DataFrame) -> DataFrame:
    """Greatest trip_datetime per stored datasource (case matters)."""
    return trips.groupBy("datasource").agg(F.max("trip_datetime").alias("latest_trip"))


def _latest_first_then_name(name_col: str) -> Column:
    # Ordering key: latest time first, then the name in binary order.
    return F.struct((-F.unix_micros("trip_datetime")).alias("neg_time"), F.col(name_col).alias("name"))


def latest_datasource_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Among trips of the k busiest regions, the one datasource with the latest trip.

    One answer across the regions, ties by datasource ascending; no row for empty input.
    """
    latest = latest_trip_per_datasource(trips_in_top_regions(trips, k))
    return latest.orderBy(F.desc("latest_trip"), F.asc("datasource")).limit(1)


def latest_datasource_per_region(trips: DataFrame) -> DataFrame:
    """For every stored region, its latest trip time and the (least) datasource reporting it."""
    best = trips.groupBy("region").agg(F.min(_latest_first_then_name("datasource")).alias("best"))
    return best.select(
        "region",
        F.col("best.name").alias("datasource"),
        F.timestamp_micros(-F.col("best.neg_time")).alias("latest_trip"),
    )


def regions_for_datasource(trips: DataFrame, datasource: str = "cheap_mobile") -> DataFrame:
    """Distinct stored regions in which the datasource (matched exactly) appears."""
    return trips.where(F.col("datasource") == F.lit(datasource)).select("region").distinct()


def datasource_weekly_series(trips: DataFrame) -> DataFrame:
    """Trips and distinct regions per (datasource, week_start): when each feed was active."""
    weekly = trips.select("datasource", "region", week_start("trip_datetime").alias("week_start"))
    return weekly.groupBy("datasource", "week_start").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("region").alias("regions")
    )


def datasource_region_matrix(trips: DataFrame) -> DataFrame:
    """Trips, first and latest trip time per (datasource, region) pair present."""
    return trips.groupBy("datasource", "region").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("trip_datetime").alias("first_trip"),
        F.max("trip_datetime").alias("latest_trip"),
    )


def time_bucket_profile(staged: DataFrame) -> DataFrame:
    """Trips per (region, time_bucket) and the bucket's share of the region's trips."""
    counts = staged.groupBy("region", "time_bucket").agg(F.count(F.lit(1)).alias("trip_count"))
    region_total = F.sum("trip_count").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("trip_count") / region_total)


def top_origin_cells(staged: DataFrame, k: int = 20) -> DataFrame:
    """The k origin cells where most trips start (NULL cells left out), with their
    number of distinct regions; ties by cell ascending, rank 1..k."""
    cells = (
        staged.where(F.col("origin_grid").isNotNull())
        .groupBy("origin_grid")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.countDistinct("region").alias("regions"))
    )
    return _ranked(cells, [F.desc("trip_count"), F.asc("origin_grid")], k).select(
        "rank", "origin_grid", "trip_count", "regions"
    )


def top_trip_groups(groups: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest trip groups without a NULL grid; ties by the three keys ascending."""
    valid = groups.where(F.col("origin_grid").isNotNull() & F.col("destination_grid").isNotNull())
    order = [F.desc("trip_count"), F.asc("origin_grid"), F.asc("destination_grid"), F.asc("time_bucket")]
    return _ranked(valid, order, k).select("rank", "origin_grid", "destination_grid", "time_bucket", "trip_count")


# --- answering logged report requests -------------------------------------------------

REGION_ENDPOINT = "weekly-average/region"
BBOX_ENDPOINT = "weekly-average/bbox"

# Stored coordinates count in units of 10**-8 degrees.
_UNITS = 10**8
# Sides of the grid cells that boxes are cut into: 0.01, 0.1, 1 and 10 degrees.
_CELL_SIDES = [10**6, 10**7, 10**8, 10**9]
# A box is cut down to the finest cells of which about this many lie side by side in it.
_MOST_ACROSS = 100

_BOX_KEYS = ["lo_lon_d", "hi_lon_d", "lo_lat_d", "hi_lat_d"]
_BOX_BOUNDS = ["lo_lon", "hi_lon", "lo_lat", "hi_lat"]


def _in_units(degrees: Column, limit: int = 1000) -> Column:
    units = (degrees.cast("decimal(20,8)") * _UNITS).cast("long")
    return F.greatest(F.least(units, F.lit(limit * _UNITS)), F.lit(-limit * _UNITS))


def _exact_boxes(requests: DataFrame) -> DataFrame:
    """Distinct boxes of the box requests, with their exact bounds in units.

    Latitudes are stored below 100 degrees, so bounds beyond that are moved there.
    """
    boxes = requests.where(
        (F.col("endpoint") == BBOX_ENDPOINT)
        & F.col("min_lon").isNotNull()
        & F.col("min_lat").isNotNull()
        & F.col("max_lon").isNotNull()
        & F.col("max_lat").isNotNull()
    ).select(
        F.least("min_lon", "max_lon").alias("lo_lon_d"),
        F.greatest("min_lon", "max_lon").alias("hi_lon_d"),
        F.least("min_lat", "max_lat").alias("lo_lat_d"),
        F.greatest("min_lat", "max_lat").alias("hi_lat_d"),
    ).distinct()
    return boxes.select(
        *_BOX_KEYS,
        _in_units(double_to_8dp_bound("lo_lon_d", "ceiling")).alias("lo_lon"),
        _in_units(double_to_8dp_bound("hi_lon_d", "floor")).alias("hi_lon"),
        _in_units(double_to_8dp_bound("lo_lat_d", "ceiling"), 100).alias("lo_lat"),
        _in_units(double_to_8dp_bound("hi_lat_d", "floor"), 100).alias("hi_lat"),
    )


def _box_cells(boxes: DataFrame) -> DataFrame:
    """Boxes cut into grid cells that do not overlap: the largest that fit inside, and the
    finest along the border (``inside`` false), which only partly belong to the box."""
    extent = F.greatest(F.col("hi_lon") - F.col("lo_lon"), F.col("hi_lat") - F.col("lo_lat"))
    finest = F.lit(_CELL_SIDES[-1])
    for side in reversed(_CELL_SIDES[:-1]):
        finest = F.when(extent <= side * _MOST_ACROSS, F.lit(side)).otherwise(finest)

    def places(lo: str, hi: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(lo) / F.col("side")), F.floor(F.col(hi) / F.col("side"))))

    cut = (
        boxes.select(*_BOX_BOUNDS)
        .distinct()
        .where((F.col("lo_lon") <= F.col("hi_lon")) & (F.col("lo_lat") <= F.col("hi_lat")))
        .withColumn("finest", finest.cast("long"))
        .withColumn("side", F.explode(F.array(*[F.lit(side).cast("long") for side in _CELL_SIDES])))
        .where(F.col("side") >= F.col("finest"))
        .withColumn("cell_lon", places("lo_lon", "hi_lon"))
        .withColumn("cell_lat", places("lo_lat", "hi_lat"))
    )

    def fits(side: Column) -> Column:
        """Whether the cell of this side that holds the row's cell lies inside the box."""
        lon, lat = (F.floor(F.col(cell) * F.col("side") / side) * side for cell in ("cell_lon", "cell_lat"))
        return (
            (lon >= F.col("lo_lon"))
            & (lon + side - 1 <= F.col("hi_lon"))
            & (lat >= F.col("lo_lat"))
            & (lat + side - 1 <= F.col("hi_lat"))
        )

    in_larger = (F.col("side") < _CELL_SIDES[-1]) & fits(F.col("side") * 10)
    return (
        cut.withColumn("inside", fits(F.col("side")))
        .where(~in_larger & (F.col("inside") | (F.col("side") == F.col("finest"))))
        .drop("finest")
    )


def _box_weekly_averages(boxes: DataFrame, trips: DataFrame) -> DataFrame:
    """Weekly average per box, from trip counts per grid cell and week.

    Cells inside a box add their counts, however many trips they hold; single trips are
    compared only with boxes whose border crosses their cell. The cells of all boxes are
    written first, so that Spark knows their size when it chooses how to join.
    """
    spark = boxes.sparkSession
    cells_path = fresh_dir(spark, "box-cells")
    _box_cells(boxes).write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    located = (
        trips.select(
            _in_units(F.col("origin_lon")).alias("lon"),
            _in_units(F.col("origin_lat")).alias("lat"),
            week_start("trip_datetime").alias("week_start"),
            F.explode(F.array(*[F.lit(side).cast("long") for side in _CELL_SIDES])).alias("side"),
        )
        .withColumn("cell_lon", F.floor(F.col("lon") / F.col("side")))
        .withColumn("cell_lat", F.floor(F.col("lat") / F.col("side")))
    )
    place = ["side", "cell_lon", "cell_lat"]
    counts = located.groupBy(*place, "week_start").agg(F.count(F.lit(1)).alias("n"))
    whole = counts.join(cells.where("inside"), on=place).select(*_BOX_BOUNDS, "week_start", "n")
    in_box = F.col("lon").between(F.col("lo_lon"), F.col("hi_lon")) & F.col("lat").between(F.col("lo_lat"), F.col("hi_lat"))
    border = (
        located.join(cells.where("NOT inside"), on=place)
        .where(in_box)
        .select(*_BOX_BOUNDS, "week_start", F.lit(1).cast("long").alias("n"))
    )
    weekly = whole.unionByName(border).groupBy(*_BOX_BOUNDS, "week_start").agg(F.sum("n").alias("n"))
    per_box = weekly.groupBy(*_BOX_BOUNDS).agg(mean_rounded_2dp(F.sum("n"), F.count(F.lit(1))).alias("box_average"))
    return boxes.join(per_box, on=_BOX_BOUNDS, how="left").select(
        *_BOX_KEYS, F.coalesce("box_average", F.lit(0).cast("decimal(10,2)")).alias("box_average")
    )


def answer_report_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Answer every logged weekly-average request, region or box, in one job.

    Region requests read the region's weekly totals (matched exactly, so a trailing
    space or other case finds nothing and gives 0.00); box requests use the origin
    box test with sorted corners. A NULL bound or region, or an unknown endpoint,
    gives NULL.
    """
    weekly = trips.select("region", week_start("trip_datetime").alias("week_start"))
    region_stats = (
        weekly.groupBy("region", "week_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("region")
        .agg(mean_rounded_2dp(F.sum("n"), F.count(F.lit(1))).alias("region_average"))
    )
    box_averages = _box_weekly_averages(_exact_boxes(requests), trips)

    keyed = requests.select(
        "request_id",
        "endpoint",
        "region",
        F.least("min_lon", "max_lon").alias("lo_lon_d"),
        F.greatest("min_lon", "max_lon").alias("hi_lon_d"),
        F.least("min_lat", "max_lat").alias("lo_lat_d"),
        F.greatest("min_lat", "max_lat").alias("hi_lat_d"),
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
    )
    with_region = keyed.join(region_stats, on="region", how="left")
    with_box = with_region.join(box_averages, on=["lo_lon_d", "hi_lon_d", "lo_lat_d", "hi_lat_d"], how="left")
    zero = F.lit(0).cast("decimal(10,2)")
    bounds_present = (
        F.col("min_lon").isNotNull() & F.col("min_lat").isNotNull() & F.col("max_lon").isNotNull() & F.col("max_lat").isNotNull()
    )
    answer = (
        F.when((F.col("endpoint") == REGION_ENDPOINT) & F.col("region").isNotNull(), F.coalesce("region_average", zero))
        .when((F.col("endpoint") == BBOX_ENDPOINT) & bounds_present, F.coalesce("box_average", zero))
    )
    return with_box.select("request_id", "endpoint", answer.cast("decimal(10,2)").alias("weekly_average"))
