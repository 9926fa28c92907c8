"""A quality classifier: a factorisation machine over words, structure and metadata.

Besides a weight, every feature has a short vector, and each two features of a text
interact by the product of theirs. The sum over all pairs equals half of the squared sum
less the sum of squares, so scoring takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.features import PUNCTUATION, labelled_sample, structure
from tripgrid.llm.words import Words, give_back_memory, in_parts, pieces

_BUCKETS = 1 << 16  # for hashed words
_STEPS = 24  # intervals that a statistic is cut into
_STATISTICS = 9
_FACTORS = 6


class FeatureRows:
    """Sparse features of a batch of texts: indexes and values, with each text's bounds."""

    def __init__(self, texts: pa.Array, metadata: np.ndarray):
        words = Words(texts)
        hashes = words.hashes(strip=PUNCTUATION)
        buckets = (hashes >> np.uint64(48)).astype(np.int64)
        # Roots spread the small values, where most texts differ, over more intervals.
        levels = np.clip(np.sqrt(structure(words, hashes)) * _STEPS, 0, _STEPS - 1).astype(np.int64)
        sizes = np.clip(np.nan_to_num(np.log2(1 + np.maximum(metadata, 0)), nan=-1.0) + 1, 0, _STEPS - 1).astype(np.int64)  # 0: missing
        dense = np.concatenate([levels, sizes], axis=1) + _BUCKETS + np.arange(_STATISTICS + metadata.shape[1]) * _STEPS
        index, value, self.bounds = [], [], [0]
        for row, begin, end in zip(dense, words.bounds[:-1], words.bounds[1:]):
            found = np.unique(buckets[begin:end])
            index += [found, row]
            value += [np.full(len(found), 1 / np.sqrt(max(len(found), 1))), np.ones(len(row))]
            self.bounds.append(self.bounds[-1] + len(found) + len(row))
        self.index = np.concatenate([*index, np.zeros(0, np.int64)])
        self.value = np.concatenate([*value, np.zeros(0)])


class FactorisationMachine:
    """Weights and factor vectors, trained by AdaGrad on the logistic loss."""

    def __init__(self, features: int, seed: int = 0):
        self.bias = 0.0
        # Column 0 holds the weights, the others the factors.
        self.table = np.random.default_rng(seed).normal(0, 0.01, (features, 1 + _FACTORS))
        self.table[:, 0] = 0

    def _sums(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table[index] * value[:, None]
        total = np.add.reduceat(terms, starts, axis=0)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(axis=1), starts)
        return terms, total, self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares)

    def scores(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text; every text has at least one feature."""
        return 1 / (1 + np.exp(-np.clip(self._sums(index, value, bounds[:-1])[2], -30, 30)))

    def fit(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Learn from texts in a seeded random order."""
        random, history, bias_history = np.random.default_rng(1), np.full(self.table.shape, 1e-6), 1e-6
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for rows in np.split(order, range(batch, len(order), batch)):
                sizes = bounds[rows + 1] - bounds[rows]
                ends = np.cumsum(sizes)
                at = np.repeat(bounds[rows] - ends + sizes, sizes) + np.arange(ends[-1])
                terms, total, logits = self._sums(index[at], value[at], ends - sizes)
                error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]
                slope = np.repeat(total, sizes, axis=0) - terms
                slope[:, 0] = 1
                slope *= (value[at] * np.repeat(error, sizes) / len(rows))[:, None]
                touched, place = np.unique(index[at], return_inverse=True)
                gradient = np.stack([np.bincount(place, column, len(touched)) for column in slope.T], axis=1) + decay * self.table[touched]
                history[touched] += gradient**2
                self.table[touched] -= rate * gradient / np.sqrt(history[touched])
                bias_history += error.mean() ** 2
                self.bias -= rate * error.mean() / np.sqrt(bias_history)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of label, text and metadata in, rows of label, indexes and values out."""
    for batch in in_parts(batches, 1):
        for begin, texts in pieces(batch.column(1)):
            rows = FeatureRows(texts, _metadata(batch.slice(begin, len(texts)), 2))
            bounds = pa.array(rows.bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (rows.index, rows.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), *lists], names=["label", "index", "value"])


def _metadata(batch: pa.RecordBatch, first: int) -> np.ndarray:
    columns = [column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns[first:]]
    return np.stack(columns, axis=1) if columns else np.zeros((len(batch), 0))


def _scores(model: FactorisationMachine, batch: pa.RecordBatch) -> np.ndarray:
    """Scores of a batch with a text in its second column and metadata after it."""
    scores = [np.zeros(0)]
    for begin, texts in pieces(batch.column(1)):
        rows = FeatureRows(texts, _metadata(batch.slice(begin, len(texts)), 2))
        scores.append(model.scores(rows.index, rows.value, np.array(rows.bounds)))
    return np.concatenate(scores)


def _add_score(model: FactorisationMachine) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch))], names=["doc", "score"])

    return run


def _keep(model: FactorisationMachine, least: float, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        # The text is taken from the document itself, so it is not sent twice.
        columns = [batch.column(0), batch.column(0).field(text).cast(pa.string()), *batch.columns[1:]]
        return pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(map(with_text, batches), 1):
            yield batch.select([0]).rename_columns(["document"]).filter(pa.array(_scores(model, batch) >= least))

    return run


def _inputs(text_column: str, metadata: tuple[str, ...]) -> list[Column]:
    return [F.col(text_column).cast("string").alias("text"), *[F.col(name).cast("double").alias(f"metadata_{i}") for i, name in enumerate(metadata)]]


def train_quality(
    documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", metadata: tuple[str, ...] = ("n_chars",), most: int = 12_000
) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most about ``most`` rows where ``learn_from`` holds.

    ``metadata`` names numeric columns that count beside the text. Of labels that repeat
    an id one counts. Without any label the model gives every text 0.5.
    """
    source = documents.select(F.col(id_column).alias("doc"), *_inputs(text_column, metadata))
    sample = labelled_sample(source, labels, "quality", learn_from, most)
    rows = sample.select("label", *source.columns[1:]).mapInArrow(_features, "label int, index array<long>, value array<double>").toArrow().combine_chunks()
    model = FactorisationMachine(_BUCKETS + (_STATISTICS + len(metadata)) * _STEPS)
    if len(rows):
        index, value = rows["index"].combine_chunks(), rows["value"].combine_chunks()
        model.fit(index.flatten().to_numpy(), value.flatten().to_numpy(), index.offsets.to_numpy().astype(np.int64) - index.offsets[0].as_py(), rows["label"].to_numpy())
        del index, value
    else:
        model.table[:] = 0
    model.table = model.table.astype(np.float32)
    del rows
    give_back_memory()
    return model


def score_quality(documents: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text_column: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Score every text from 0 to 1: how likely its quality label is 1.

    Returns one row per input row: the id and score. Null texts count as empty and are
    scored by their structure; null metadata is a value of its own. Other columns are
    ignored.
    """
    source = documents.select(F.col(id_column).alias("doc"), *_inputs(text_column, metadata))
    schema = T.StructType([source.schema["doc"], T.StructField("score", T.DoubleType())])
    return source.mapInArrow(_add_score(model), schema).withColumnRenamed("doc", id_column)


def keep_quality(documents: DataFrame, model: FactorisationMachine, least: float, text_column: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more; nothing is shuffled."""
    source = documents.select(F.struct("*").alias("document"), *_inputs(text_column, metadata)[1:])
    return source.mapInArrow(_keep(model, least, text_column), T.StructType([source.schema["document"]])).select("document.*")


def held_out_labels() -> Column:
    """Every fourth document, by a hash of its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of all documents; 0.7 and more counts as good."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = score_quality(documents, train_quality(documents, labels, ~held_out_labels()))
    return found.select("doc_id", held_out_labels().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
