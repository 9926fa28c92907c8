"""How far the word use of each source lies from the other sources of its language.

Terms are counted per (language, source) group. The terms of a language are dealt into
blocks of 64, and in each block a group keeps one bitmap for every count that occurs
there: the terms that it holds just that often. For two groups, an AND of two bitmaps
and a popcount give the number of terms with that pair of counts at once, which is
multiplied by the difference of the two shares. Terms that a group lacks are the
complement of its other bitmaps. Blocks hold terms of similar frequency, so few
different counts meet in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.ranks import rank_within
from tripgrid.llm.streams import grouped_batches
from tripgrid.llm.words import in_parts, text_bytes
from tripgrid.llm.work import WorkTables

_BLOCK = 64  # terms, one bit each
_CELLS = 1 << 22  # pairs of bitmaps that are combined at once
_TEXTS = 1 << 23  # bytes of text that are counted together

_LETTER = np.zeros(256, bool)  # ASCII letters, and every byte of other characters
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: The same report in SQL for DuckDB, over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
langs AS (SELECT lang, sum(n)::HUGEINT AS total, count(*) AS terms FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (
    SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS total FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n,
           1 + 1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT // (t.total + 5 * l.terms) AS p,
           1 + 1000000000 * (k.n + 5)::HUGEINT // (l.total + 5 * l.terms) AS q
    FROM totals t JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)
),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per group, and a row without a term per group."""
    for batch in in_parts(batches, 2, _TEXTS):
        raw, starts = text_bytes(batch.column(2))
        letter = _LETTER[raw]
        before = np.append(False, letter[:-1])[: len(raw)]
        before[starts[:-1][starts[:-1] < len(raw)]] = False  # a term ends with its text
        first = np.flatnonzero(letter & ~before)
        ends = np.append(np.cumsum(letter)[first] - 1, np.count_nonzero(letter))
        terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[raw[letter]])).dictionary_encode()
        size = max(len(terms.dictionary), 1)
        text = np.searchsorted(starts, first, side="right") - 1

        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        in_text, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        found, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
        groups, documents = np.unique(group, return_counts=True)
        of = np.append(found // size, groups)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": lang.dictionary.take(pa.array(of // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(of % len(source.dictionary))),
                "term": pa.concat_arrays([terms.dictionary.take(pa.array(found % size)), pa.nulls(len(groups), pa.large_string())]).cast(pa.string()),
                "times": np.append(np.bincount(place, times, len(found)), np.zeros(len(groups))).astype(np.int64),
                "documents": np.append(np.bincount(place, minlength=len(found)), documents),
            }
        )


def _differences(share: np.ndarray, bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the differences of shares over the terms of a block, for every two groups.

    ``share`` and ``bits`` have one entry per bitmap; a group's begin at its ``starts``.
    """
    size, total = len(starts), np.zeros((len(starts), len(starts)), np.int64)
    ends = np.append(starts[1:], len(bits))
    begin = 0
    while begin < size:
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _CELLS // len(bits), side="right")))
        rows = slice(starts[begin], ends[end - 1])
        joint = np.bitwise_count(bits[rows, None] & bits[None, :]) * np.abs(share[rows, None] - share[None, :])
        total[begin:end] = np.add.reduceat(np.add.reduceat(joint, starts[begin:end] - starts[begin], axis=0), starts, axis=1)
        begin = end
    return total


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the differences of every two groups over all blocks of a language in this task."""

    def rows(lang: str, groups: list[str], total: np.ndarray) -> pa.RecordBatch:
        n = len(groups)
        names = pa.array(groups, pa.string())
        one, other = (names.take(pa.array(x)) for x in (np.repeat(np.arange(n), n), np.tile(np.arange(n), n)))
        return pa.RecordBatch.from_arrays([pa.array([lang] * n * n, pa.string()), one, other, pa.array(total.ravel())], names=["lang", "source", "item", "value"])

    lang, groups, total = None, [], None
    for batch, bounds in grouped_batches(batches, ["lang", "block"]):
        share, bits = batch.column("share").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
        absent = batch.column("absent").to_numpy(zero_copy_only=False)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            starts = np.flatnonzero(absent[begin:end])  # a group's first row stands for the terms that it lacks
            own = bits[begin:end].copy()
            own[starts] = np.bitwise_or.reduce(own) & ~np.bitwise_or.reduceat(own, starts)
            found = _differences(share[begin:end], own, starts)
            if total is None or batch.column("lang")[begin].as_py() != lang:
                if total is not None:
                    yield rows(lang, groups, total)
                lang, total = batch.column("lang")[begin].as_py(), np.zeros_like(found)
                groups = batch.column("source").take(pa.array(begin + starts)).to_pylist()
            total += found
    if total is not None:
        yield rows(lang, groups, total)


def _share(times: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths, by exact integers."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * (CAST({times} AS DECIMAL(20, 0)) + 5) DIV (CAST({total} AS DECIMAL(20, 0)) + 5 * {terms})")


def source_divergence(
    documents: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least_documents: int = 30, most_terms: int = 50
) -> DataFrame:
    """Compare the word use of every source with the other sources of its language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A
    language keeps the terms that at least ``least_documents`` of its documents hold. A
    term's share of a group is 1 + floor(10**9 * (n + 5) / (N + 5 * V)), where n counts it in
    the group, N counts all kept terms there and V is the number of kept terms.

    Returns lang, source, part, item, value and rank (from 1, largest value first, then
    item by its bytes). In part ``pair`` the item is another source, and the value sums the
    differences of the two shares over all kept terms. In part ``term`` the items are the
    ``most_terms`` terms whose share exceeds that of the whole language most.

    Null texts, languages and sources count as empty ones. A language without kept terms
    has pairs of value 0, a source without another of its language has none. Repeated rows
    count each time; other columns are ignored; an empty table gives an empty result. Long
    texts are counted whole. A task holds one text and a table of all pairs of the sources
    of one language.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to) for name, to in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    with WorkTables(spark, "divergence") as work:
        counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, times long, documents long")
        counted = counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
        of_term = Window.partitionBy("lang", "term")
        counted = counted.withColumns({"in_lang": F.sum("times").over(of_term), "documents": F.sum("documents").over(of_term)})
        counted = work.save(counted.where(F.col("term").isNull() | (F.col("documents") >= least_documents)).drop("documents"), "counts")
        kept = counted.where("term IS NOT NULL")

        totals = counted.groupBy("lang", "source").agg(F.sum("times").alias("total"))
        frequency = F.length(F.bin("in_lang")).alias("frequency")
        terms = rank_within(kept.select("lang", "term", frequency).distinct(), ["lang", "frequency"], ["term"])
        terms = work.save(terms.select("lang", "term", F.concat_ws("-", "frequency", F.expr(f"rank DIV {_BLOCK}")).alias("block"), F.expr(f"CAST(rank % {_BLOCK} AS INT)").alias("bit")), "terms")
        langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang")
        groups = work.save(totals.join(langs, "lang").withColumn("share", _share("0", "total", "terms")), "groups")
        shares = kept.join(groups.drop("share"), ["lang", "source"]).withColumns({"share": _share("times", "total", "terms"), "of_lang": _share("in_lang", "lang_total", "terms")})

        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
        bitmaps = shares.join(terms, ["lang", "term"]).groupBy("lang", "block", "source", "share").agg(F.bit_or(bit).alias("bits"))
        lacking = terms.select("lang", "block").distinct().join(groups, "lang").select("lang", "block", "source", "share", F.lit(0).cast("long").alias("bits"), F.lit(True).alias("absent"))
        dealt = bitmaps.withColumn("absent", F.lit(False)).unionByName(lacking).repartition("lang", "block").sortWithinPartitions("lang", "block", "source", F.desc("absent"))
        apart = dealt.mapInArrow(_compare_groups, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

        others = totals.select("lang", F.col("source").alias("item"))
        pairs = totals.select("lang", "source").join(others, "lang").where("source <> item").join(apart, ["lang", "source", "item"], "left")
        pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        above = shares.where("share > of_lang").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("of_lang")).alias("value"))
        ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms))
        return work.result(ranked)


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word use of all documents compared between the sources of each language."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
