"""Parquet tables: named inputs, the raw trip table and its pruned scans."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripgrid.schemas import RAW_COLUMNS, STAGED_COLUMNS

# Ingestions share folders by the last character of their ids, which spreads numbers, hashes and
# UUIDs evenly. So the number of files does not grow with the number of ingestions.
INGESTION_GROUP = "end_of_ingestion_id"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trip_month(ts_col: str = "trip_datetime"):
    """Partition value for the raw table: the first day of the trip's month (UTC)."""
    return F.date_trunc("month", F.col(ts_col)).cast("date")


def read_store_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A store table, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, without a look into its files for the schema."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _load_log(root: str) -> str:
    # Spark's readers of the table skip folders whose name starts with an underscore.
    return f"{root.rstrip('/')}/_loads/log"


def mark_loaded(ingestions: DataFrame, root: str, load: str | None = None) -> None:
    """Make ``load`` the current load of the given ingestions; with none, they have no rows."""
    load = load or new_load()
    ingestions.select("ingestion_id").distinct().withColumn("load", F.lit(load)).write.mode("append").parquet(_load_log(root))


def new_load() -> str:
    """The name of a new load; later loads sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def ingestion_group() -> Column:
    """The group of a row's ingestion."""
    return F.right("ingestion_id", F.lit(1))


def in_groups(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with their ingestion group, those of one group (and of equal ``columns``) brought together.

    Adaptive execution splits large groups over several tasks and merges small ones.
    """
    return df.withColumn(INGESTION_GROUP, ingestion_group()).hint("rebalance", INGESTION_GROUP, *columns)


def replace_ingestions(df: DataFrame, root: str, ingestions: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as all that the table at ``root`` holds of the given ingestions; returns the load.

    Rows come from :func:`in_groups`. Every load writes files of its own, and the table's load
    log then names it as the current load of these ingestions. Until then, and in readers that
    have already started, the earlier load counts; a write that stops before it can simply be
    repeated. Files of earlier loads and of other ingestions are left as they are.
    """
    load = new_load()
    _append(df, root, load, partition_by)
    mark_loaded(ingestions, root, load)
    return load


def _load_folder(root: str, load: str) -> str:
    return f"{root.rstrip('/')}/load={load}"


def _append(df: DataFrame, root: str, load: str, partition_by: tuple[str, ...]) -> None:
    df.write.mode("append").partitionBy(INGESTION_GROUP, *partition_by).parquet(_load_folder(root, load))


def read_load(spark: SparkSession, root: str, load: str, schema: StructType) -> DataFrame:
    """What one load has written, without a look at the rest of the table."""
    return spark.read.schema(schema).parquet(_load_folder(root, load)).select(*schema.names)


def read_ingested(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a table written by ingestion, or None when it has none yet."""
    rows, log = read_store_table(spark, root), read_store_table(spark, _load_log(root))
    if rows is None or log is None:
        return rows
    current = log.groupBy(F.col("ingestion_id").alias("of")).agg(F.max("load").alias("current"))
    same = rows["ingestion_id"].eqNullSafe(current["of"]) & (rows["load"] == current["current"])
    return rows.join(current, same, "left_semi").drop("load", INGESTION_GROUP)


def write_raw(df: DataFrame, root: str, files_per_month: int = 1, ingestions: DataFrame | None = None, load: str | None = None) -> str:
    """Append stamped trips to the raw table at ``root``; known ingestions are replaced.

    The table is partitioned by groups of ingestions, then trip_month, so trip-time filters
    prune whole months; within a file, trips lie by ingestion. Writing an ingestion again
    replaces all of its trips, also in months that have none any more. ``ingestions`` names
    the ingestions written, by default those that ``df`` has rows of. Rows are clustered by
    month before writing so each task writes few files (adaptive execution splits a hot
    month); ``files_per_month`` instead fixes the number of files per month by a salt.

    With ``load`` (see :func:`new_load`), the rows become part of this load, which may be
    written in several steps and counts once :func:`mark_loaded` names it. Returns the load.
    """
    out = df.select(*RAW_COLUMNS).withColumn("trip_month", trip_month())
    if files_per_month > 1:
        salt = F.pmod(F.xxhash64("id"), F.lit(files_per_month))
        out = out.withColumn(INGESTION_GROUP, ingestion_group()).repartition(INGESTION_GROUP, "trip_month", salt)
    else:
        out = in_groups(out, "trip_month")
    out = out.sortWithinPartitions(INGESTION_GROUP, "trip_month", "ingestion_id", "trip_datetime")
    if load:
        _append(out, root, load, ("trip_month",))
        return load
    return replace_ingestions(out, root, df if ingestions is None else ingestions, ("trip_month",))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table at ``root`` with trip_month, its partition column."""
    return read_ingested(spark, root)


def _as_utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def scan_trips(
    raw: DataFrame,
    start=None,
    end=None,
    limit: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Raw trips with start <= trip_datetime < end, optionally limited to ``limit`` rows.

    When the table carries a ``trip_month`` partition column, the month predicate
    is added as well so whole partitions are pruned; the timestamp bounds are
    literals, so Parquet row groups are skipped by their statistics.
    """
    out = raw
    has_month = "trip_month" in raw.columns
    if start is not None:
        s = _as_utc(start)
        out = out.where(F.col("trip_datetime") >= F.lit(s))
        if has_month:
            out = out.where(F.col("trip_month") >= F.lit(s.date().replace(day=1)))
    if end is not None:
        e = _as_utc(end)
        out = out.where(F.col("trip_datetime") < F.lit(e))
        if has_month:
            out = out.where(F.col("trip_month") <= F.lit(e.date()))
    out = out.select(*(columns or RAW_COLUMNS))
    if limit is not None:
        out = out.limit(limit)
    return out


def scan_layer(spark: SparkSession, root: str, layer: str = "raw", start=None, end=None, limit: int | None = None):
    """Raw or staged trips stored under ``root/<layer>``, with trip-time pruning or a row limit."""
    if layer not in ("raw", "staged"):
        raise ValueError("layer must be 'raw' or 'staged'")
    table = read_ingested(spark, f"{root.rstrip('/')}/{layer}")
    columns = RAW_COLUMNS if layer == "raw" else STAGED_COLUMNS
    return scan_trips(table, start, end, limit, columns)
