"""Exact de-duplication of arriving documents against an immutable snapshot.

A snapshot keeps one row per distinct text: its digest, the largest id and the number
of copies, in buckets by digest. Each bucket has a static binary-fuse filter. Arriving
texts are grouped among themselves first, so that any number of copies is one row; then
the filter of their bucket screens them, and only what passes is looked up in the
bucket, where the texts themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm import fuse_filter
from tripgrid.llm.words import in_parts
from tripgrid.llm.work import WorkTables

_BUCKET_SIZE = 200_000  # distinct texts in a bucket, on average


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 1):
        found = []
        for text in batch.column(1):
            raw = text.as_buffer() if text.is_valid else None
            # bytes.lower changes A-Z only
            found.append(hashlib.sha256(raw.to_pybytes().lower() if raw is not None else b"").digest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc", "digest"])


def text_digests(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The SHA-256 of every text with A-Z lower-cased; a null text counts as empty."""
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("doc", source.schema["doc"].dataType), T.StructField("digest", T.BinaryType())])
    return source.mapInArrow(_digests, schema)


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc").alias("keep"), F.count("*").alias("copies"))


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _build_filter(bucket: pd.DataFrame) -> pd.DataFrame:
    packed = fuse_filter.build(np.unique(_keys(list(bucket["digest"]))))
    return pd.DataFrame({"bucket": bucket["bucket"].iloc[:1], "digest": [packed]})


class Snapshot:
    """The distinct texts of a set of documents, with a filter for each bucket."""

    def __init__(self, work: WorkTables, digests: DataFrame, bucket_size: int = _BUCKET_SIZE):
        groups = work.save(_groups(digests), "snapshot-groups")
        self.buckets = max(1, -(-groups.count() // bucket_size))
        self.groups = groups.withColumn("bucket", _bucket(self.buckets))
        filters = self.groups.select("bucket", "digest").groupBy("bucket").applyInPandas(_build_filter, "bucket int, digest binary")
        self.filters = work.save(filters, "snapshot-filters")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Keep the digests that the filters let pass: all known ones and a few others."""
        known = self.filters.withColumn("is_filter", F.lit(True))
        asked = digests.select(_bucket(self.buckets), "digest", F.lit(False).alias("is_filter"))
        # A bucket's filter comes first in its partition, then the digests stream past it.
        together = known.unionByName(asked).repartition("bucket").sortWithinPartitions("bucket", F.desc("is_filter"))
        return together.mapInArrow(_screen, "digest binary")


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed, packed_bucket = b"", None
    for batch in batches:
        buckets, is_filter = batch.column("bucket").to_numpy(), batch.column("is_filter").to_numpy(zero_copy_only=False)
        values = batch.column("digest").to_pylist()
        cuts = np.flatnonzero(np.append(True, (buckets[1:] != buckets[:-1]) | is_filter[1:] | (is_filter[:-1]))) if len(buckets) else []
        passed: list[bytes] = []
        for begin, end in zip(cuts, np.append(cuts[1:], len(buckets)).astype(int)):
            if is_filter[begin]:
                packed, packed_bucket = values[begin], buckets[begin]
            elif packed_bucket == buckets[begin]:  # else the snapshot has nothing in this bucket
                may = fuse_filter.contains(packed, _keys(values[begin:end]))
                passed += [values[begin + i] for i in np.flatnonzero(may)]
        yield pa.RecordBatch.from_arrays([pa.array(passed, pa.binary())], names=["digest"])


def match_snapshot(snapshot: Snapshot, arrived: DataFrame, texts: DataFrame) -> DataFrame:
    """Find the arrived groups whose text the snapshot holds, comparing the texts.

    ``arrived`` has one row per distinct digest (digest, keep, copies), ``texts`` the doc
    and text of both sides. Returns digest, keep and copies of the matching snapshot rows.
    """
    positives = snapshot.screen(arrived).join(snapshot.groups.drop("bucket"), "digest")
    pairs = positives.join(arrived.select("digest", F.col("keep").alias("arrived_keep")), "digest")
    sides = pairs.select("digest", "keep", "copies", F.explode(F.array("keep", "arrived_keep")).alias("doc"))
    # Ids may repeat, so only texts with the digest in question count.
    normalised = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    read = sides.join(texts, sides["doc"].eqNullSafe(texts["doc"])).select("digest", "keep", "copies", normalised.alias("text"))
    read = read.where(F.sha2("text", 256) == F.lower(F.hex("digest")))
    return read.groupBy("digest", "keep", "copies").agg((F.min("text") == F.max("text")).alias("same")).where("same").drop("same")


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find all documents with equal texts and keep the one with the largest id.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts
    as empty. Half of the documents (by a hash of the id) form the snapshot, the others
    arrive as a new batch. Returns one row per input row: the id, keep_id, group_size,
    kept and text_sha256.

    Rows that repeat an id and text count in group_size and are all kept if their id is
    the largest. Ids are null only if all of a group are. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    with WorkTables(documents.sparkSession, "exact-dedup") as work:
        digests = work.save(text_digests(documents, id_column, text_column).withColumn("stored", F.pmod(F.xxhash64("doc"), F.lit(2)) == 0), "digests")
        snapshot = Snapshot(work, digests.where("stored"))
        arrived = work.save(_groups(digests.where("NOT stored")), "arrived-groups")
        matches = work.save(match_snapshot(snapshot, arrived, source), "matches")

        def merged(groups: DataFrame, others: DataFrame, stored: bool) -> DataFrame:
            other = others.select("digest", F.col("keep").alias("other_keep"), F.col("copies").alias("other_copies"))
            return groups.join(other, "digest", "left").select(
                "digest",
                F.lit(stored).alias("stored"),
                F.greatest("keep", "other_keep").alias("keep_id"),
                (F.col("copies") + F.coalesce("other_copies", F.lit(0))).alias("group_size"),
            )

        matched_arrivals = arrived.join(matches.select("digest"), "digest")
        groups = merged(snapshot.groups, matched_arrivals, True).unionByName(merged(arrived, matches, False))
        found = digests.join(groups, ["digest", "stored"]).select(
            F.col("doc").alias(id_column), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
        )
        return work.result(found)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents; of equal texts the largest id stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
