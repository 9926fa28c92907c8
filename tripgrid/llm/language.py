"""Language identification with Bloom filters that answer for all languages at once.

The filters of all languages lie on top of each other: a position holds one bit per
language. Looking an n-gram up at its positions and combining them with AND gives the set
of languages that have it. Counting these sets over a text, less what false positives
would give by chance, tells its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.words import in_parts, mix, pieces, text_bytes

_GRAM = 4  # bytes
_POSITIONS = 1 << 20
_HASHES = 3
_SHARE = 0.2  # a language has an n-gram if it is at least this frequent, against where it is most frequent
_WORD = 62  # languages in one number

# Letters count in lower case; other ASCII characters are gaps between words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _letter in range(ord("a"), ord("z") + 1):
    _FOLD[[_letter, _letter - 32]] = _letter


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the texts as numbers, each text's bounds, and whether it has a letter."""
    raw, starts = text_bytes(column)
    folded = _FOLD[raw].astype(np.uint64)
    grams = np.zeros(max(len(raw) - _GRAM + 1, 0), np.uint64)
    for k in range(_GRAM):
        grams = (grams << np.uint64(8)) | folded[k : k + len(grams)]
    # Windows that reach into the next text do not count, nor do gaps.
    inside = np.ones(len(grams), bool)
    for k in range(1, _GRAM):
        cut = starts[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    inside &= grams != np.uint64(int.from_bytes(b" " * _GRAM))
    letters = np.append(0, np.cumsum((folded > 32) & (folded < 128)))
    has_letter = np.diff(letters[starts]) > 0
    for i in np.flatnonzero(~has_letter & (np.diff(starts) > 0)):
        has_letter[i] = any(c.isalpha() for c in column[int(i)].as_py())
    return grams[inside], np.append(0, np.cumsum(inside))[np.minimum(starts, len(grams))], has_letter


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams)
    return [((hashes >> np.uint64(20 * k)) & np.uint64(_POSITIONS - 1)).astype(np.int64) for k in range(_HASHES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each language over a task's texts."""
    waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)

    for batch in in_parts(batches, 1):
        languages = np.array(batch.column(0).to_pylist(), object)
        for language in set(languages.tolist()):
            for _, part in pieces(batch.column(1).filter(pa.array(languages == language)), 1 << 21):
                parts = waiting.setdefault(language, [])
                parts.append(np.unique(_grams(part)[0], return_counts=True))
                if len(parts) > 8:
                    waiting[language] = [merged(parts)]
    for language, parts in waiting.items():
        grams, counts = merged(parts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for positions in _positions(batch.column(0).to_numpy().view(np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(positions), batch.column(1), batch.column(2)], names=["position", "word", "bits"])


class LanguageFilters:
    """The languages learned, and one array of language bits per 62 of them."""

    def __init__(self, texts: DataFrame):
        """Learn from a table with the columns lang and text, rows with a null lang aside."""
        counts = texts.where("lang IS NOT NULL").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        # At most one row for each language and n-gram from here on, whatever the corpus.
        counts = counts.persist()
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
        self.languages = [row["lang"] for row in totals]
        self.table = np.zeros((-(-len(self.languages) // _WORD) or 1, _POSITIONS), np.uint8 if len(totals) <= 8 else np.uint64)
        if totals:
            known = texts.sparkSession.createDataFrame([(row["lang"], float(row["total"]), i) for i, row in enumerate(totals)], "lang string, total double, i int")
            shares = counts.join(F.broadcast(known), "lang").select("gram", "i", (F.col("n") / F.col("total")).alias("share"))
            peaks = shares.groupBy("gram").agg(F.max("share").alias("peak"), F.collect_list(F.struct("i", "share")).alias("found"))
            members = peaks.select("gram", F.explode(F.filter("found", lambda x: x["share"] >= _SHARE * F.col("peak"))).alias("x"))
            bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col("x.i"), F.lit(_WORD)))
            members = members.select("gram", F.floor(F.col("x.i") / _WORD).cast("int").alias("word"), bits.alias("bits"))
            filled = members.mapInArrow(_set_bits, "position long, word int, bits long").groupBy("word", "position").agg(F.bit_or("bits").alias("bits")).toArrow()
            self.table[filled["word"].to_numpy(), filled["position"].to_numpy()] = filled["bits"].to_numpy().astype(self.table.dtype)
        counts.unpersist()

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the share of n-grams that the language has; and letters."""
        grams, bounds, has_letter = _grams(column)
        total = np.diff(bounds)
        shares = np.zeros((len(total), len(self.languages)))
        places = _positions(grams)
        for word, table in enumerate(self.table):
            sets = table[places[0]] & table[places[1]] & table[places[2]]
            for i in range(word * _WORD, min((word + 1) * _WORD, len(self.languages))):
                bit = table.dtype.type(1 << (i % _WORD))
                by_chance = np.count_nonzero(table & bit) / _POSITIONS
                hits = np.append(0, np.cumsum((sets & bit) != 0))[bounds]
                found = np.diff(hits) / np.maximum(total, 1)
                shares[:, i] = np.maximum(found - by_chance**_HASHES, 0) / (1 - by_chance**_HASHES + 1e-9)
        return shares, has_letter


def _predict(filters: LanguageFilters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*filters.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, part in pieces(batch.column(1), 1 << 20):
                shares, has_letter = filters.scores(part)
                if not filters.languages:
                    has_letter[:] = False
                    shares = np.zeros((len(part), 1))
                best.append(np.where(has_letter, shares.argmax(axis=1), len(names) - 1))
                score.append(np.where(has_letter, np.minimum(shares.max(axis=1), 1.0), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], names=["doc", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Predict every text's language, having learned from the rows where ``learn_from`` holds.

    Returns one row per input row: the id, lang_pred and score (share of the text's
    n-grams known in that language, 0 to 1). A text that is null or has no letter gets
    ``und``, as does every text if there is nothing to learn from. A text too short for an
    n-gram gets the language with the most text. Rows with a null language teach nothing.
    Other columns are ignored.
    """
    texts = documents.where(learn_from).select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return source.mapInArrow(_predict(LanguageFilters(texts)), schema).withColumnRenamed("doc", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of all documents; every fifth, by a hash of its id, is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
