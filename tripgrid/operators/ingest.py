"""From CSV records to raw trips: parse, clean, type, classify, count and stamp.

All steps are narrow projections over the records read by
``tripgrid.sources.landing``; only the per-file checks and counters aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions import parse_point_text, parse_trip_timestamp, strip_unicode_space
from tripgrid.functions.geo import POINT_PATTERN, point_numbers
from tripgrid.functions.text import strip_to_null
from tripgrid.schemas import LAT_TYPE, LON_TYPE, RAW_COLUMNS, REQUIRED_CSV_COLUMNS

# Reject reasons, in precedence order.
BAD_POINT = "bad_point"
MISSING_FIELD = "missing_field"
BAD_DATETIME = "bad_datetime"
OVERFLOW = "overflow"

KEY = ["file_path", "record_no"]
_POINT_COLUMNS = ["origin_coord", "destination_coord"]


def parse_points(records: DataFrame) -> DataFrame:
    """Both ``POINT (lon lat)`` texts of every record as four doubles (NULL when invalid)."""
    o_lon, o_lat = parse_point_text("origin_coord")
    d_lon, d_lat = parse_point_text("destination_coord")
    return records.select(
        *KEY,
        o_lon.alias("origin_lon"),
        o_lat.alias("origin_lat"),
        d_lon.alias("destination_lon"),
        d_lat.alias("destination_lat"),
    )


def clean_text(records: DataFrame) -> DataFrame:
    """region, datetime and datasource stripped of Unicode white space; empty becomes NULL."""
    return records.select(*KEY, *[strip_to_null(c).alias(c) for c in ["region", "datetime", "datasource"]])


def _decimal(value: Column, dtype) -> Column:
    # Through the double's shortest text, rounded half away from zero; NULL on overflow.
    return value.try_cast(dtype)


def _with_typed_columns(records: DataFrame) -> DataFrame:
    """Add the numbers of both points (NULL unless the point has both) and the cleaned texts.

    Texts are stripped and numbers read in projections of their own, so each is worked out
    once and not again for every column that is made from it.
    """
    typed = records.withColumns({f"{name}_stripped": strip_unicode_space(name) for name in REQUIRED_CSV_COLUMNS})
    cleaned = {f"{name}_clean": F.nullif(f"{name}_stripped", F.lit("")) for name in ("region", "datetime", "datasource")}
    numbers, points = {}, {}
    for end in ("origin", "destination"):
        lon, lat = f"{end}_lon_read", f"{end}_lat_read"
        numbers[lon], numbers[lat] = point_numbers(f"{end}_coord_stripped")
        both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
        points |= {f"{end}_lon_d": F.when(both, F.col(lon)), f"{end}_lat_d": F.when(both, F.col(lat))}
    return typed.withColumns(cleaned | numbers).withColumns(points)


def coerce_types(records: DataFrame) -> DataFrame:
    """Stored types of every record: 8-decimal coordinates and a UTC trip timestamp."""
    typed = _with_typed_columns(records)
    return typed.select(
        *KEY,
        _decimal(F.col("origin_lat_d"), LAT_TYPE).alias("origin_lat"),
        _decimal(F.col("origin_lon_d"), LON_TYPE).alias("origin_lon"),
        _decimal(F.col("destination_lat_d"), LAT_TYPE).alias("destination_lat"),
        _decimal(F.col("destination_lon_d"), LON_TYPE).alias("destination_lon"),
        parse_trip_timestamp(F.col("datetime_clean")).alias("trip_datetime"),
    )


def classify(records: DataFrame) -> DataFrame:
    """Records with their typed values and the first matching reject reason (NULL if loadable).

    Reasons, in order: bad_point (a point does not parse), missing_field (region,
    datetime or datasource empty), bad_datetime (time not in an accepted form or
    impossible), overflow (a coordinate too large for its column). Points off the
    globe within those limits are loadable.
    """
    typed = _with_typed_columns(records)
    typed = typed.withColumns(
        {
            "origin_lat_n": _decimal(F.col("origin_lat_d"), LAT_TYPE),
            "origin_lon_n": _decimal(F.col("origin_lon_d"), LON_TYPE),
            "destination_lat_n": _decimal(F.col("destination_lat_d"), LAT_TYPE),
            "destination_lon_n": _decimal(F.col("destination_lon_d"), LON_TYPE),
            "trip_datetime": parse_trip_timestamp(F.col("datetime_clean")),
        }
    )
    point_missing = F.col("origin_lon_d").isNull() | F.col("destination_lon_d").isNull()
    field_missing = (
        F.col("region_clean").isNull() | F.col("datetime_clean").isNull() | F.col("datasource_clean").isNull()
    )
    overflow = (
        F.col("origin_lat_n").isNull()
        | F.col("origin_lon_n").isNull()
        | F.col("destination_lat_n").isNull()
        | F.col("destination_lon_n").isNull()
    )
    reason = (
        F.when(point_missing, F.lit(BAD_POINT))
        .when(field_missing, F.lit(MISSING_FIELD))
        .when(F.col("trip_datetime").isNull(), F.lit(BAD_DATETIME))
        .when(overflow, F.lit(OVERFLOW))
    )
    return typed.select(
        *KEY,
        *REQUIRED_CSV_COLUMNS,
        F.col("region_clean").alias("clean_region"),
        F.col("datasource_clean").alias("clean_datasource"),
        F.col("origin_lat_n").alias("origin_lat"),
        F.col("origin_lon_n").alias("origin_lon"),
        F.col("destination_lat_n").alias("destination_lat"),
        F.col("destination_lon_n").alias("destination_lon"),
        "trip_datetime",
        reason.alias("reject_reason"),
    )


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from one classified frame; rejects keep the five raw strings."""
    accepted = classified.where(F.col("reject_reason").isNull())
    rejected = classified.where(F.col("reject_reason").isNotNull()).select(*KEY, *REQUIRED_CSV_COLUMNS, "reject_reason")
    return accepted, rejected


def point_sample_check(records: DataFrame, valid_files: DataFrame, n: int | None = 3) -> DataFrame:
    """Per valid-header file: are both points of records 1..n well-formed?

    Only the pattern is checked (``1.2.3`` passes); a missing cell fails.
    ``first_bad_record`` counts the header as 1; ``n=None`` checks every record.
    """
    sample = records if n is None else records.where(F.col("record_no") <= n)
    failures = []
    for order, column in enumerate(_POINT_COLUMNS):
        ok = F.coalesce(strip_unicode_space(F.col(column)).rlike(POINT_PATTERN), F.lit(False))
        failures.append(F.when(~ok, F.struct(F.col("record_no").alias("record_no"), F.lit(order).alias("o"),
                                             F.lit(column).alias("column"))))
    first = sample.groupBy("file_path").agg(F.min(F.least(*failures)).alias("first_bad"))
    return valid_files.select("file_path").join(first, on="file_path", how="left").select(
        "file_path",
        F.col("first_bad").isNull().alias("valid"),
        (F.col("first_bad.record_no") + 1).cast("long").alias("first_bad_record"),
        F.col("first_bad.column").alias("bad_column"),
    )


def load_metrics(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Per file in ``files``: records received, loaded and rejected (zeros for no records)."""
    counts = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
    )
    joined = files.join(counts, on="file_path", how="left")
    received = F.coalesce("rows_received", F.lit(0)).cast("long")
    rejected = F.coalesce("rows_rejected", F.lit(0)).cast("long")
    return joined.withColumns(
        {"rows_received": received, "rows_rejected": rejected, "rows_loaded": received - rejected}
    )


def reject_reason_summary(rejected: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rejected records per (file_path, reject_reason) and their share of the file's records."""
    counts = rejected.groupBy("file_path", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(metrics.select("file_path", "rows_received"), on="file_path", how="left").select(
        "file_path", "reject_reason", "rejected", (F.col("rejected") / F.col("rows_received")).alias("share")
    )


# A point's text with two or more numbers in its parentheses, whatever their notation.
_NUMBER = r"[+-]*+(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LOOSE_POINT = rf"(?U)^(?i:POINT)\s*+\(\s*+({_NUMBER}(?:\s++{_NUMBER})++)\s*+\)"


def _point_fault(text: str) -> Column:
    """What keeps a point's text from being read; NULL if nothing does."""
    stripped = strip_unicode_space(F.coalesce(text, F.lit("")))
    numbers = F.regexp_extract(stripped, _LOOSE_POINT, 1)  # empty if the text has another form
    fault = (
        F.when(stripped.isin("", "POINT EMPTY"), "empty")
        .when(numbers == "", "other")
        .when(~stripped.startswith("POINT"), "lower_case")
        .when(numbers.rlike("[eE]"), "exponent")
        .when(numbers.rlike(r"(?U)(^|\s)(\+|-[+-])"), "sign")
        .when(numbers.rlike(r"(?U)^\S+\s+\S+\s"), "third_ordinate")
        .otherwise("other")
    )
    return F.when(parse_point_text(text)[0].isNull(), fault)


def rejected_points_by_pattern(rejected: DataFrame) -> DataFrame:
    """Unreadable points of quarantined records, per datasource and kind of fault.

    A point has the first fault that applies: empty, lower_case (of the word POINT),
    exponent, sign (a plus, or several signs), third_ordinate, or other. ``points`` counts
    the points and ``records`` the records that hold them; a datasource may be NULL.
    """
    own = [_point_fault(column) for column in _POINT_COLUMNS]
    faults = rejected.where(F.col("reject_reason") == BAD_POINT).select(
        strip_to_null("datasource").alias("datasource"), F.array_compact(F.array(*own)).alias("faults")
    )
    each = faults.select("datasource", F.size("faults").alias("n"), F.explode(F.array_distinct("faults")).alias("fault"), F.size(F.array_distinct("faults")).alias("kinds"))
    # Of two points, both have the fault or one has.
    points = F.when(F.col("kinds") == 1, F.col("n")).otherwise(1)
    return each.groupBy("datasource", "fault").agg(F.sum(points).alias("points"), F.count(F.lit(1)).alias("records"))


def id_offsets(sizes: DataFrame, keys: list[str], size_col: str, base) -> DataFrame:
    """Start offsets for dense id blocks: ``base`` plus the sizes of all earlier keys.

    ``sizes`` has one row per key (one per file of a load), so the running sum over
    it is small; it never touches trip rows.
    """
    ordered = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *keys, (F.lit(base).cast("long") + F.coalesce(F.sum(size_col).over(ordered), F.lit(0))).alias("id_offset")
    )


def stamp_lineage(accepted: DataFrame, ingestion_id, ingested_at, id_base, keys: list[str] | None = None) -> DataFrame:
    """Accepted records in raw-table form: a new unique id, the ingestion id and the load time.

    Ids are ``id_base`` + the record counts of earlier files (ordered by ``keys``) +
    the record number, so they are distinct, all above ``id_base``, and a rerun of
    the same input gives the same ids. ``ingestion_id`` and ``ingested_at`` may be
    Python values or columns of ``accepted``.
    """
    keys = keys or ["file_path"]
    sizes = accepted.groupBy(*keys).agg(F.max("record_no").alias("records"))
    offsets = id_offsets(sizes, keys, "records", id_base)
    with_ids = accepted.join(F.broadcast(offsets), on=keys)  # one short row per key
    ing_id = ingestion_id if isinstance(ingestion_id, Column) else F.lit(ingestion_id)
    ing_at = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at)
    return with_ids.select(
        (F.col("id_offset") + F.col("record_no")).cast("long").alias("id"),
        ing_id.cast("string").alias("ingestion_id"),
        F.col("clean_region").alias("region"),
        "origin_lat",
        "origin_lon",
        "destination_lat",
        "destination_lon",
        "trip_datetime",
        F.col("clean_datasource").alias("datasource"),
        ing_at.cast("timestamp").alias("ingested_at"),
    ).select(*RAW_COLUMNS)
