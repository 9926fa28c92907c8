"""Mixing sources to target weights, counted in words.

Every source gets a budget. Whole passes over its documents come first; what remains is
a subset-sum problem over the histogram of document lengths, since documents of equal
length are interchangeable for the budget. Most of it is taken evenly from all lengths,
and a bounded-knapsack dynamic programme hits the rest. Which documents of a length are
taken is then a seeded draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.ranks import rank_within
from tripgrid.llm.words import Words, in_parts, pieces
from tripgrid.llm.work import WorkTables

_EXACT = 1 << 16  # words that the dynamic programme fits
_LENGTHS = 256  # distinct lengths that it chooses from


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 2):
        counts = [Words(part).counts for _, part in pieces(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64))], names=["doc", "source", "size"]
        )


def source_targets(sizes: list[int], weights: list[float], most: int) -> list[float]:
    """Share the sum of all sizes by weight, none above ``most`` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    targets, budget, free = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if budget * weights[i] / total > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = budget * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        budget -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    ``lengths`` are distinct and ascending; the sum taken never exceeds the budget.
    """
    if budget >= (lengths * counts).sum():
        return counts.copy()
    taken = _fit(lengths, counts, budget, budget)
    if (lengths * taken).sum() < budget:  # leave the programme more to choose from
        other = _fit(lengths, counts, budget, max(0, budget - _EXACT))
        taken = max(taken, other, key=lambda x: (lengths * x).sum())
    return taken


def _fit(lengths: np.ndarray, counts: np.ndarray, budget: int, evenly: int) -> np.ndarray:
    """Take ``evenly`` words as an even share of every length, and fit the rest."""
    total = int((lengths * counts).sum())
    taken = np.array([int(c) * evenly // total for c in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= _EXACT:
            break
        more = min(int(counts[i] - taken[i]), (left - _EXACT // 2) // max(int(lengths[i]), 1))
        if more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    # Reachable sums are the bits of one number; a parcel of documents shifts them.
    usable = np.flatnonzero((lengths > 0) & (lengths <= left) & (counts > taken))
    usable = usable[np.unique(np.linspace(0, len(usable) - 1, min(len(usable), _LENGTHS)).astype(int))] if len(usable) else usable
    reachable, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i in usable:
        spare, parcel = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0 and not reachable >> left & 1:
            parcel = min(parcel, spare)
            steps.append((i, parcel, reachable))
            reachable |= (reachable << (parcel * int(lengths[i]))) & mask
            spare, parcel = spare - parcel, parcel * 2
    best = reachable.bit_length() - 1
    for i, parcel, before in reversed(steps):
        if not before >> best & 1:
            taken[i] += parcel
            best -= parcel * int(lengths[i])
    return taken


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("size")
    lengths, counts = histogram["size"].to_numpy(), histogram["documents"].to_numpy()
    source_size, target = int(histogram["source_size"].iloc[0]), histogram["target"].iloc[0]
    passes = int(target // source_size) if source_size else 0
    taken = fit_budget(lengths, counts, round(target - passes * source_size))
    return histogram.assign(passes=passes, extra=taken).drop(columns=["documents"])


def mix_sources(
    documents: DataFrame, weights: list[float], most: int = 3, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """Choose documents, some repeatedly, so that each source gets its share of all words.

    Sources in code-point order, null last, weigh ``weights`` over and over. Returns one
    row per input row: the id, size (its words: runs of characters other than space and
    0x09-0x0D), source_size, target (words the source should give), taken (words that the
    mix takes of the document) and copies (how often it takes it, at most ``most`` times).

    The same table and seed give the same mix. Null texts have no words. Rows that repeat
    an id are separate documents. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("doc"), F.col(source_column).cast("string").alias("source"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc"], T.StructField("source", T.StringType()), T.StructField("size", T.LongType())])
    with WorkTables(documents.sparkSession, "mixing") as work:
        sized = work.save(source.mapInArrow(_sizes, schema), "sizes")
        totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).collect()  # one row per source
        sizes = [row["source_size"] for row in totals]
        targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
        shares = documents.sparkSession.createDataFrame(
            [(row["source"], size, target) for row, size, target in zip(totals, sizes, targets)], "share_source string, source_size long, target double"
        )
        histogram = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
        histogram = histogram.join(shares, F.col("source").eqNullSafe(F.col("share_source"))).drop("share_source")
        plan = histogram.groupBy("source").applyInPandas(_fit_source, "source string, size long, source_size long, target double, passes int, extra long")
        plan = work.save(plan, "plan").withColumnsRenamed({"source": "plan_source", "size": "plan_size"})
        ranked = rank_within(sized, ["source", "size"], ["doc"], seed)
        mixed = ranked.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")))
        copies = F.col("passes") + (F.col("rank") < F.col("extra")).cast("int")
        return work.result(
            mixed.select(F.col("doc").alias(id_column), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
        )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents whose sources weigh 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), weights=[1, 2, 3])
