"""Landed trip CSV files: listing, header audit and record reading by header name.

Files are comma separated with double quotes, a doubled quote for a quote, and line breaks
allowed inside quotes; blank lines are skipped, but the first line is always the header.
Spark reads the lines of large files in blocks. Whether a block starts inside quotes follows
from the quotes of all blocks before it, so every line finds its record without any task
reading a whole file. Header names are compared exactly, and each file's own header decides
which cell is which column.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.schemas import REQUIRED_CSV_COLUMNS

# Cells parsed of every record at least; headers with more cells raise it.
DEFAULT_WIDTH = 16

# A line that starts a record and ends inside quotes. A quote inside an unquoted cell is text.
_ENDS_QUOTED = r'(?s)^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+$'

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def _normalised(path: str) -> str:
    """A path without URI scheme and leading slashes, for prefix comparison."""
    return _SCHEME.sub("", path).lstrip("/").rstrip("/")


def relative_path(file_uri: Column, root: str, encoded: bool = True) -> Column:
    """The path of a file below ``root``, from the URI Spark reports for it.

    File metadata has the URI percent-encoded; the binary-file source has it as it is.
    """
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B")) if encoded else file_uri
    without_scheme = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.\-]*:/*", "")
    prefix = _normalised(root) + "/"
    return F.when(without_scheme.startswith(prefix), without_scheme.substr(len(prefix) + 1, 1 << 30))


def list_landing(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """The files below ``root`` as (file_path, length, modified_at), listed by Spark.

    Uses the binary-file source with only metadata columns selected, so no file
    content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        relative_path(F.col("path"), root, encoded=False).alias("file_path"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
    )


def check_present(spark: SparkSession, root: str, files: DataFrame) -> None:
    """Raise an error unless all of these files exist, such as those that no line was read from.

    Spark's readers pass over empty files, so each is looked up by its name.
    """
    for row in files.select("file_path").toLocalIterator():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{row['file_path']}")
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            raise FileNotFoundError(str(path))


def read_lines(spark: SparkSession, root: str, files: DataFrame, modified: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """The lines of the given files (file_path relative to ``root``), with their place.

    ``block`` is where the part of the file begins that a line was read in, and ``row``
    ascends within it. With ``modified``, only files changed within these times are read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    if modified:
        lines = lines.where(F.col("_metadata.file_modification_time").between(*[F.lit(time) for time in modified]))
    lines = lines.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    return lines.join(F.broadcast(files.select("file_path").distinct()), on="file_path", how="left_semi")


def _quoted_before(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Whether each row starts inside quotes, from what the rows of its group before it do.

    ``opens`` and ``stays`` tell whether a row ends inside quotes when it starts outside or
    inside them. Adds ``quoted_0`` and ``quoted_1``: whether the row starts inside quotes if its
    group starts outside or inside them. Rows that end alike either way fix the state; after
    the last such row, only the number of changes counts.
    """
    until = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("opens") & ~F.col("stays")).cast("long")
    counted = rows.withColumn("_turns", F.sum(turns).over(until))
    fixed = F.when(F.col("opens") == F.col("stays"), F.struct(F.col("opens").cast("long").alias("quoted"), F.col("_turns").alias("turns")))
    known = counted.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    changes = F.col("_turns") - turns - F.coalesce("_fixed.turns", F.lit(0))

    def quoted(start: int) -> Column:
        return (changes + F.coalesce("_fixed.quoted", F.lit(start))) % 2 == 1

    return known.withColumns({"quoted_0": quoted(0), "quoted_1": quoted(1)}).drop("_turns", "_fixed")


def lines_with_starts(lines: DataFrame) -> DataFrame:
    """Lines with what is known of their records from their own block alone.

    ``quoted_0`` and ``quoted_1`` as in :func:`_quoted_before`; ``starts_0`` and ``starts_1``
    count the records that start in the block up to and with the line, for both cases.
    """
    has_quote = F.contains("line", F.lit('"'))
    opens = has_quote & F.col("line").rlike(_ENDS_QUOTED)
    stays = ~has_quote | F.concat(F.lit('"'), "line").rlike(_ENDS_QUOTED)
    known = _quoted_before(lines.withColumns({"opens": opens, "stays": stays}), ["file_path", "block"], "row")
    in_block = Window.partitionBy("file_path", "block").orderBy("row")
    header = (F.col("block") == 0) & F.lag("row").over(in_block).isNull()
    known = known.withColumn("filled", header | (F.col("line") != ""))
    until = in_block.rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumns({f"starts_{i}": F.count_if(~F.col(f"quoted_{i}") & F.col("filled")).over(until) for i in (0, 1)})


def block_starts(lines: DataFrame) -> DataFrame:
    """For each block of :func:`lines_with_starts`: whether it starts inside quotes, and the records started before it."""
    def ends_quoted(start: int) -> Column:
        return F.when(F.col(f"quoted_{start}"), F.col("stays")).otherwise(F.col("opens"))

    last = {"opens": ends_quoted(0), "stays": ends_quoted(1), "starts_0": F.col("starts_0"), "starts_1": F.col("starts_1")}
    blocks = lines.groupBy("file_path", "block").agg(*[F.max_by(value, "row").alias(name) for name, value in last.items()])
    blocks = _quoted_before(blocks, ["file_path"], "block").withColumn("quoted", F.col("quoted_0"))  # a file starts outside quotes
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = F.sum(F.when(F.col("quoted"), F.col("starts_1")).otherwise(F.col("starts_0"))).over(earlier)
    return blocks.select("file_path", "block", F.col("quoted").alias("_quoted"), F.coalesce(started, F.lit(0)).alias("_before"))


def records_of_lines(lines: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Whole records (file_path, record_no, record) of the lines of :func:`lines_with_starts`.

    ``record_no`` 0 is the header and 1.. are the records after it. ``blocks`` are the
    :func:`block_starts` of the lines, if they are known already.
    """
    blocks = block_starts(lines) if blocks is None else blocks

    def known(name: str) -> Column:
        return F.when(F.col("_quoted"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    # One short row per block, sent to the lines so that these stay where they are.
    placed = lines.join(F.broadcast(blocks), on=["file_path", "block"]).withColumn("quoted", known("quoted"))
    placed = placed.withColumn("record_no", F.col("_before") + known("starts") - 1)
    unfinished = F.col("quoted") | F.col("opens")
    single = placed.where(~unfinished & F.col("filled")).select("file_path", "record_no", F.col("line").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "line")))  # one record's lines
    several = placed.where(unfinished).groupBy("file_path", "record_no").agg(parts.alias("parts"))
    return single.unionByName(several.select("file_path", "record_no", F.array_join("parts.line", "\n").alias("record")))


def header_width(lines: DataFrame) -> int:
    """How many cells to parse so that no header loses a required column."""
    cells = F.sum(F.size(F.split("line", ",")))  # a quoted header may take several lines
    named = F.max(F.col("line").rlike("|".join(REQUIRED_CSV_COLUMNS)))
    headers = lines.where("block = 0 AND starts_0 = 1").groupBy("file_path").agg(cells.alias("cells"), named.alias("named"))
    return max(DEFAULT_WIDTH, headers.where("named").agg(F.max("cells")).first()[0] or 0)


def parse_records(records: DataFrame, width: int) -> DataFrame:
    """Records as (file_path, record_no, cells): their first ``width`` cells, NULL where missing or empty."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = records.select("file_path", "record_no", F.from_csv("record", schema, {"escape": '"'}).alias("parsed"))
    return parsed.select("file_path", "record_no", F.array(*[F.col(f"parsed.c{i}") for i in range(width)]).alias("cells"))


def header_names(cells: Column) -> Column:
    """Header names of a header row by place: a leading byte-order mark dropped, empty cells as ''."""
    return F.transform(cells, lambda x, i: F.coalesce(F.when(i == 0, F.regexp_replace(x, "^\ufeff", "")).otherwise(x), F.lit("")))


def missing_required(names: Column) -> Column:
    """Required names absent from ``names``, in the required order (all five when NULL)."""
    required = F.array(*[F.lit(c) for c in REQUIRED_CSV_COLUMNS])
    present = F.coalesce(names, F.array().cast("array<string>"))
    return F.filter(required, lambda c: ~F.array_contains(present, c))


def header_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per listed file: its header names, missing required names and validity.

    ``files`` needs a file_path column (other columns are kept). A zero-byte file has
    no header row and lacks all five names.
    """
    headers = records.where(F.col("record_no") == 0).select("file_path", header_names(F.col("cells")).alias("header"))
    audited = files.join(headers, on="file_path", how="left")
    return audited.withColumn("missing_columns", missing_required(F.col("header"))).withColumn(
        "valid", F.size("missing_columns") == 0
    )


def bind_by_header(records: DataFrame, audit: DataFrame) -> DataFrame:
    """The five trip columns of every record of valid-header files, bound by header name.

    When a name repeats in a header, its last cell wins, as for a dictionary reader.
    Values are kept exactly; a missing or empty cell is NULL.
    """
    positions = audit.where(F.col("valid")).select(
        "file_path",
        *[
            (F.size("header") - F.array_position(F.reverse("header"), F.lit(name))).cast("int").alias(f"_pos_{name}")
            for name in REQUIRED_CSV_COLUMNS
        ],
    )
    body = records.where(F.col("record_no") >= 1).join(F.broadcast(positions), on="file_path")  # one short row per file
    return body.select(
        "file_path",
        "record_no",
        *[F.nullif(F.get(F.col("cells"), F.col(f"_pos_{name}")), F.lit("")).alias(name) for name in REQUIRED_CSV_COLUMNS],
    )


def duplicate_landed_files(landed_files: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Landed files whose line sequence repeats an earlier file's (by landed_at, then file_id).

    Files are grouped by an order-sensitive 128-bit fingerprint (two sums of per-line
    64-bit hashes over (line_no, line)) plus the line count, so only per-file
    aggregates shuffle to find groups; each candidate is then compared line by line
    with its group's first file. All zero-byte files share one content.
    """
    lines = landed_lines.dropDuplicates(["file_id", "line_no"])
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64("line", "line_no", F.lit("second")).cast("decimal(38,0)")
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    files = landed_files.join(prints, on="file_id", how="left").select(
        "file_id",
        "file_path",
        "landed_at",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("h1", F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0).cast("decimal(38,0)")).alias("h2"),
    )
    content = ["n_lines", "h1", "h2"]
    firsts = files.groupBy(*content).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    candidates = (
        files.join(firsts, on=content)
        .where(F.col("file_id") != F.col("first.file_id"))
        .select("file_id", "file_path", F.col("first.file_id").alias("first_file_id"))
    )
    # Exact check of every candidate against its group's first file, line by line
    # (same count is part of the fingerprint): any differing line rules it out.
    copy_lines = lines.join(candidates.select("file_id", "first_file_id"), on="file_id")
    first_lines = lines.select(
        F.col("file_id").alias("first_file_id"), "line_no", F.col("line").alias("first_line")
    )
    differing = (
        copy_lines.join(first_lines, on=["first_file_id", "line_no"], how="left")
        .where(F.col("first_line").isNull() | (F.col("line") != F.col("first_line")))
        .select("file_id")
        .distinct()
    )
    return candidates.join(differing, on="file_id", how="left_anti")
