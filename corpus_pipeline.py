"""A training corpus from raw documents, in five stages.

Each stage gets the documents that the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.exact_dedup import exact_duplicates
from tripgrid.llm.mixing import mix_sources
from tripgrid.llm.packing import pack_documents
from tripgrid.llm.quality import held_out_labels, keep_quality, train_quality
from tripgrid.llm.shingle_join import near_duplicate_components
from tripgrid.llm.work import WorkTables


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at 0.7 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_quality(docs, train_quality(docs, labels, ~held_out_labels()), least=0.7)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id.

    Different texts with one doc_id, or with none, all stay.
    """
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256").distinct()
    lowered = F.translate(F.coalesce("row.text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.struct("*").alias("row")).withColumns({"own_id": F.col("row.doc_id"), "digest": F.sha2(lowered, 256)})
    chosen = rows.join(kept, (rows["digest"] == kept["text_sha256"]) & rows["own_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return chosen.dropDuplicates(["digest", "own_id"]).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows are told apart by numbers of their own, so a doc_id may repeat or be null.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    rows = WorkTables(spark, "numbered").result(numbered)
    groups = near_duplicate_components(rows, "number", "row.text").select("number", "component_id")
    ids = rows.select("number", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number"))
    chosen = groups.join(ids, "number").groupBy("component_id").agg(first.alias("first")).select("first.number")
    return rows.join(chosen, "number", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2 and 3 in turn.

    Rows equal in doc_id, source and text are taken together as often as the mix takes each.
    """
    key = F.sha2(F.to_json(F.struct("row.doc_id", "row.source", "row.text")), 256)
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", key)  # apart from the columns added here
    parts = rows.select("key", F.col("row.source").alias("source"), F.col("row.text").alias("text"))
    copies = mix_sources(parts, weights=[1, 2, 3], id_column="key").groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    mixed = rows.dropDuplicates(["key"]).join(copies, "key")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with WorkTables(spark, "corpus") as work:
        for name, stage in STAGES[:-1]:
            docs = work.save(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return work.result(stage(spark, docs, sf_dir), name)
