"""Jobs over a landing folder of trip CSV files.

``files`` is a DataFrame of the landed files to consider, with ``file_path``
(relative to ``root``) and usually ``file_id``. Every job scans the CSV text once,
writes the numbered records to a work table (cutting the lineage so later steps
and retries never re-parse the files), and derives its answer from that table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import ingest
from tripgrid.schemas import RAW_COLUMNS
from tripgrid.session import at_once, configure, fresh_dir
from tripgrid.sources import landing
from tripgrid.sources.tables import read_raw, write_and_read, write_raw


@dataclass
class LandingScan:
    """One parse of a set of landed files."""

    files: DataFrame  # the listed files (file_path, file_id, ...)
    records: DataFrame  # file_path, record_no (0 = header), cells
    audit: DataFrame  # files + header, missing_columns, valid
    bound: DataFrame  # records of valid-header files, five columns by name

    def point_sample(self, n: int | None = 3) -> DataFrame:
        """Point-pattern check of records 1..n of every valid-header file."""
        valid = self.audit.where(F.col("valid"))
        return ingest.point_sample_check(self.bound, valid, n)

    def passing_files(self, n: int | None = 3) -> DataFrame:
        """Files passing both the header check and the point-sample check."""
        ok = self.point_sample(n).where(F.col("valid")).select("file_path")
        return self.audit.where(F.col("valid")).join(ok, on="file_path", how="left_semi")

    def classified(self, n: int | None = 3) -> DataFrame:
        """Records of passing files with typed values and reject reasons."""
        passing = self.passing_files(n).select("file_path")
        return ingest.classify(self.bound.join(passing, on="file_path", how="left_semi"))


def scan_landing(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    work_dir: str | None = None,
    modified: tuple[dt.datetime, dt.datetime] | None = None,
    keep_records: bool = True,
) -> LandingScan:
    """Parse the listed files once and keep the records in a work table.

    Large files are read by several tasks. Every listed file must be there. ``modified``
    bounds when the files were changed; other files in the folder are then not opened.
    Without ``keep_records``, only the lines are kept, for callers that read the records once.
    """
    configure(spark)
    listed = files.dropDuplicates(["file_path"])
    work_dir = work_dir or fresh_dir(spark, "landing-scan")
    lines = write_and_read(spark, landing.lines_with_starts(landing.read_lines(spark, root, listed, modified)), f"{work_dir}/lines")
    without_lines = listed.join(lines, on="file_path", how="left_anti")
    width, _, blocks = at_once(
        spark,
        lambda: landing.header_width(lines),
        lambda: landing.check_present(spark, root, without_lines),
        lambda: write_and_read(spark, landing.block_starts(lines), f"{work_dir}/blocks"),
    )
    records = landing.parse_records(landing.records_of_lines(lines, blocks), width)
    if keep_records:
        records = headers = write_and_read(spark, records, f"{work_dir}/records")
    else:  # up to the end of a header, a block has no second start of a record
        headers = landing.parse_records(landing.records_of_lines(lines.where("least(starts_0, starts_1) <= 1"), blocks), width)
    audit = write_and_read(spark, landing.header_audit(listed, headers), f"{work_dir}/audit")
    bound = landing.bind_by_header(records, audit)
    return LandingScan(listed, records, audit, bound)


def validate_headers(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Per landed file: required trip columns its header lacks, and validity."""
    scan = scan_landing(spark, root, files)
    return scan.audit.select("file_id", "file_path", "missing_columns", "valid")


def validate_point_sample(spark: SparkSession, root: str, files: DataFrame, n: int = 3) -> DataFrame:
    """Per valid-header file: the first record among 1..n with a malformed point."""
    scan = scan_landing(spark, root, files)
    checks = scan.point_sample(n)
    return checks.join(scan.files.select("file_path", "file_id"), on="file_path").select(
        "file_id", "file_path", "valid", "first_bad_record", "bad_column"
    )


def read_trips_csv(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The five trip columns of every record of valid-header files, as strings."""
    return scan_landing(spark, root, files).bound


def parse_points(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Both points of every record of valid-header files as four doubles."""
    return ingest.parse_points(read_trips_csv(spark, root, files))


def clean_text(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Region, datetime and datasource of every record, stripped, empty as NULL."""
    return ingest.clean_text(read_trips_csv(spark, root, files))


def coerce_types(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Stored types of every record: 8-decimal coordinates and a UTC trip time."""
    return ingest.coerce_types(read_trips_csv(spark, root, files))


def split_rejects(spark: SparkSession, root: str, files: DataFrame):
    """Quarantine: write accepted and rejected records of passing files to separate
    tables from one classified pass; returns (accepted, rejected) read back."""
    scan = scan_landing(spark, root, files)
    out_dir = fresh_dir(spark, "split")
    classified_path = f"{out_dir}/classified"
    scan.classified().write.parquet(classified_path)
    accepted, rejected = ingest.split_rejects(spark.read.parquet(classified_path))
    accepted.write.parquet(f"{out_dir}/accepted")
    rejected.write.parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/accepted"), spark.read.parquet(f"{out_dir}/rejected")


def load_metrics(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Per file passing validation: records received, loaded and rejected."""
    scan = scan_landing(spark, root, files)
    passing = scan.passing_files()
    return ingest.load_metrics(scan.classified(), passing).select(
        "file_id", "file_path", "rows_received", "rows_loaded", "rows_rejected"
    )


def reject_reason_summary(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Rejected records per (file, reason) of passing files, with their share of the file."""
    scan = scan_landing(spark, root, files)
    classified = scan.classified()
    _, rejected = ingest.split_rejects(classified)
    metrics = ingest.load_metrics(classified, scan.passing_files())
    return ingest.reject_reason_summary(rejected, metrics)


def rejected_points_by_pattern(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Unreadable points of quarantined records per datasource and kind of fault."""
    _, rejected = ingest.split_rejects(scan_landing(spark, root, files).classified())
    return ingest.rejected_points_by_pattern(rejected)


def stamp_lineage(
    spark: SparkSession, root: str, files: DataFrame, raw: DataFrame, ingestion_id: str, ingested_at
) -> DataFrame:
    """Accepted records of all passing files as raw rows of one ingestion, with ids
    above every id already in ``raw``."""
    work = fresh_dir(spark, "accepted")  # read twice: for the sizes of files and for their trips
    ingest.split_rejects(scan_landing(spark, root, files).classified())[0].write.parquet(work)
    accepted = spark.read.parquet(work)
    base = raw.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return ingest.stamp_lineage(accepted, ingestion_id, ingested_at, base)


def append_landed_trips(
    spark: SparkSession, root: str, files: DataFrame, raw: DataFrame, ingestion_id: str, ingested_at
) -> DataFrame:
    """A new raw table with the trips of ``raw``, then those of all passing files, read back."""
    table = fresh_dir(spark, "raw")
    write_raw(raw, table)
    ingestion = spark.createDataFrame([(ingestion_id,)], "ingestion_id string")
    write_raw(stamp_lineage(spark, root, files, raw, ingestion_id, ingested_at), table, ingestions=ingestion)
    return read_raw(spark, table).select(*RAW_COLUMNS)


def file_validation_report(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """One verdict per landed file: missing_columns, bad_point_sample or valid."""
    scan = scan_landing(spark, root, files)
    checks = scan.point_sample()
    counts = scan.records.where(F.col("record_no") >= 1).groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
    report = scan.audit.join(checks.select("file_path", F.col("valid").alias("sample_ok"), "first_bad_record"),
                             on="file_path", how="left").join(counts, on="file_path", how="left")
    verdict = (
        F.when(~F.col("valid"), F.lit("missing_columns"))
        .when(~F.col("sample_ok"), F.lit("bad_point_sample"))
        .otherwise(F.lit("valid"))
    )
    return report.select(
        "file_id",
        "file_path",
        verdict.alias("verdict"),
        "missing_columns",
        "first_bad_record",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )

