"""Removal of repeated passages: windows of three sentences seen before are taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.work import WorkTables

WINDOW = 3  # pieces
#: Pieces end with line breaks and with the blanks behind a sentence. A full stop after a
#: single letter or digit ends none: it belongs to initials, abbreviations and numbers.
_PIECE_END = (
    r"(?:\n"
    r"|(?:(?<!(?<![\p{L}\p{N}])[\p{L}\p{N}])[.]|[!?…。！？।۔؟])[\"'”’»)\]]*+[ \t]++(?=\S)"
    r"|[。！？][」』”’）]*+(?![。！？\s])(?=.))"
)
_MARKS = r"\n.!?\x{61f}-\x{10ffff}"  # only here can a piece end; one range is quick to test for
_PIECE = rf"(?s)(?=.)(?:[^{_MARKS}]++|(?!{_PIECE_END})[{_MARKS}])*+(?:{_PIECE_END}|\z)"
_SEPARATOR = r"(\n|[ \t]*)\z"


def _trimmed(piece: F.Column) -> F.Column:
    """The piece without white space at its end; trimming more than blanks is slow."""
    blanks = F.rtrim(piece)
    return F.when(blanks.endswith("\n") | blanks.endswith("\t") | blanks.endswith("\r"), F.rtrim(piece, F.lit(" \t\r\n"))).otherwise(blanks)


def _windows(pieces: F.Column) -> F.Column:
    """Two hashes of every run of three pieces."""
    hashes = F.transform(pieces, lambda piece: F.struct(F.xxhash64(_trimmed(piece)).alias("long"), F.hash(_trimmed(piece)).alias("short")))

    def runs(of: F.Column) -> F.Column:
        def run(i: F.Column) -> F.Column:
            members = [F.element_at(of, (i + k).cast("int")) for k in range(WINDOW)]
            return F.struct(F.xxhash64(*[m["long"] for m in members]).alias("window"), F.hash(*[m["short"] for m in members]).alias("check"))

        return F.when(F.size(of) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(of) - WINDOW + 1), run))

    return F.get(F.transform(F.array(hashes), runs), F.lit(0))  # as a lambda's argument, the hashes are made once


def _without(pieces: F.Column, removed: F.Column) -> F.Column:
    """The text of all pieces outside the removed spans.

    Where a span ends a line or the text, so does the piece before it.
    """

    def left(piece: F.Column, i: F.Column) -> F.Column:
        span = F.get(F.filter(removed, lambda s: s["first"] == i + 1), F.lit(0))
        ends_line = piece.endswith("\n") & (span["last"] < F.size(pieces) - 1)
        ended = F.concat(F.regexp_replace(piece, _SEPARATOR, ""), F.regexp_extract(F.get(pieces, span["last"]), _SEPARATOR, 1))
        return F.when(F.exists(removed, lambda s: i.between(s["first"], s["last"])), "").when(span.isNull() | ends_line, piece).otherwise(ended)

    return F.array_join(F.transform(pieces, left), "")


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every sentence that lies in a three-sentence window seen earlier.

    Texts are cut into pieces at line breaks and at the ends of sentences; a line without
    sentence marks is one piece. Pieces are compared without the white space at their end.
    The first occurrence of a window, by id and then by place, stays; of all later ones the
    covered pieces are merged and removed. Where an occurrence overlaps the first one of its
    window, in a run of equal pieces, only the pieces after the first are removed.

    Returns the id, text (the remaining pieces), n_removed (pieces) and removed (their spans as
    first and last place from 0). Texts with fewer than three pieces and null texts stay as
    they are; an empty table gives an empty result. Rows that repeat an id count as copies of one
    document and lose the same pieces; rows with a null id come back unchanged. Other
    columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0))
    # Every text is cut once here, and once more only if it loses something.
    cut = source.where("doc IS NOT NULL AND text IS NOT NULL").select("doc", _windows(pieces).alias("windows"))
    windows = WorkTables(documents.sparkSession, "passages").result(cut.where("windows IS NOT NULL"), "windows")
    windows = windows.select("doc", F.posexplode("windows").alias("at", "w")).select("doc", "at", "w.*")
    firsts = windows.groupBy("window", "check").agg(F.count("*").alias("times"), F.min(F.struct("doc", "at")).alias("first")).where("times > 1").drop("times")
    later = windows.join(firsts, ["window", "check"]).where(F.struct("doc", "at") > F.col("first"))
    begin = F.when(F.col("doc") == F.col("first.doc"), F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    covered = later.select("doc", F.explode(F.sequence(begin, F.col("at") + WINDOW - 1)).alias("piece"))
    joined = source.join(covered.groupBy("doc").agg(F.array_sort(F.collect_set("piece")).alias("places")), "doc", "left")
    # Places without a neighbour before or after them begin and end the spans.
    places = F.col("places")
    firsts_of_runs = F.filter(places, lambda x, i: (i == 0) | (F.get(places, i - 1) != x - 1))
    lasts_of_runs = F.filter(places, lambda x, i: (i == F.size(places) - 1) | (F.get(places, i + 1) != x + 1))
    spans = F.arrays_zip(firsts_of_runs.alias("first"), lasts_of_runs.alias("last"))
    kept = F.get(F.transform(F.array(pieces), lambda x: _without(x, F.col("removed"))), F.lit(0))
    found = joined.withColumn("removed", F.coalesce(spans, F.array().cast("array<struct<first:int,last:int>>")))
    return found.select(
        F.col("doc").alias(id_column),
        F.when(F.size("removed") == 0, F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
        "removed",
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the passages of three sentences or more that came before."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
