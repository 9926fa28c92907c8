"""Stages of the training corpus on odd rows. All texts are made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripgrid.llm.work import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies int, number int, key string"


def _words(start: int, n: int = 60) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


def _rows(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), 7, 8, "k") for i, text, source in rows], SCHEMA)


def _found(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_exact_stage_keeps_every_text_once(spark):
    docs = _rows(spark, [(1, "One text", "a"), (1, "another", "a"), (2, "one TEXT", "a"), (None, "third", "a"), (None, "fourth", "b"), (None, "fourth", "b"), (5, None, "a"), (6, "", "a")])
    kept = corpus_pipeline.exact_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(1, "another"), (2, "one TEXT"), (None, "third"), (None, "fourth"), (6, "")], key=str)


def test_near_stage_keeps_one_of_each_group(spark):
    base = _words(0)
    docs = _rows(spark, [(9, base, "a"), (4, base + " more", "a"), (4, _words(100), "a"), (None, _words(200), "a"), (None, base + " less", "b"), (7, None, "a"), (8, "", "a")])
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(4, base + " more"), (4, _words(100)), (None, _words(200)), (7, None), (8, "")], key=str)


def test_mix_stage_repeats_rows_of_one_id_separately(spark):
    docs = _rows(spark, [(1, _words(0, 10), "a"), (1, _words(50, 10), "a"), (2, _words(90, 10), "b"), (2, _words(90, 10), "b")])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    sizes = {s: sum(len(r["text"].split()) for r in mixed.where(f"source = '{s}'").collect()) for s in "ab"}
    assert abs(sizes["a"] - 40 / 3) <= 10 and abs(sizes["b"] - 80 / 3) <= 10


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup, corpus_pipeline.mix])
def test_stages_take_empty_tables(spark, stage):
    docs = _rows(spark, [(1, "x", "a")]).where("doc_id = 2")
    assert stage(spark, docs, "").count() == 0


def test_python_workers_get_long_texts_in_small_batches(spark):
    docs = spark.range(300, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    WorkTables(spark, "batches")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
