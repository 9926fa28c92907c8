"""A toxicity classifier that does not hold the mention of a group against a text.

Labelled texts that name a group are copied with the group swapped for another, and every
difference between the scores of a text and its copy is penalised in training. What is
left to tell toxic texts apart is how they speak, not whom they mention.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.features import PUNCTUATION, distinct_hashes, labelled_sample, word_and_stem_hashes
from tripgrid.llm.quality import held_out_labels
from tripgrid.llm.words import Words, in_parts, pieces

#: Groups of terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    return Words(pa.array([" ".join(words)])).hashes(strip=PUNCTUATION)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 1):
        for begin, texts in pieces(batch.column(1)):
            sets = distinct_hashes(texts)
            bounds = np.append(0, np.cumsum([len(x) for x in sets]))
            words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), words], names=["label", "words"])


class ToxicWords:
    """Weights of the few words and stems that matter, looked up by their hash."""

    def __init__(self, words: np.ndarray, texts: np.ndarray, labels: np.ndarray, terms: tuple[tuple[str, ...], ...], penalty: float, sparsity: float, least: int):
        """Learn from pairs of word and text number, and a label for each text."""
        self.hashes, self.weights, self.bias = np.zeros(0, np.uint64), np.zeros(0), 0.0
        if not len(labels) or labels.min() == labels.max():
            self.bias = 30.0 * (2 * labels[0] - 1) if len(labels) else 0.0
            return
        hashes, place, counts = np.unique(words, return_inverse=True, return_counts=True)
        # A word that is as frequent in toxic texts as in others gets no weight: leave it out early.
        toxic = np.bincount(place, labels[texts], len(hashes))
        named = dict(zip(hashes.tolist(), (counts / len(labels)).tolist()))
        common = (counts >= least) & (np.abs(toxic - counts * labels.mean()) / len(labels) >= sparsity / 2)
        kept = common[place]
        place, texts, hashes = (np.cumsum(common) - 1)[place[kept]], texts[kept], hashes[common]
        swaps = self._swaps(hashes, named, terms)
        weights = self._fit(place, texts, labels, len(hashes), swaps, penalty, sparsity)
        # Sparsity also shrinks what it keeps: fit the kept words once more without it.
        chosen = np.flatnonzero(weights)
        number = np.full(len(hashes), -1)
        number[chosen] = np.arange(len(chosen))
        used = number[place] >= 0
        swaps = [(changes, share) for changes, share in (({number[i]: sign for i, sign in changes.items() if number[i] >= 0}, share) for changes, share in swaps) if changes]
        self.weights = self._fit(number[place[used]], texts[used], labels, len(chosen), swaps, penalty, 0.0)
        self.hashes = hashes[chosen]

    @staticmethod
    def _swaps(hashes: np.ndarray, named: dict[int, float], terms: tuple[tuple[str, ...], ...]) -> list[tuple[dict[int, int], float]]:
        """What each swap of two terms changes, and the share of texts that it applies to.

        A copy of a text loses the word and stems of one term (1) and gains those of the
        other (-1), so its score differs by the sum of all their weights. ``named`` has the
        share of texts with each word.
        """
        found = []
        for group in terms:
            shares = [named.get(int(h), 0.0) for h in _word_hashes(group)]
            features = [{int(i) for i in np.flatnonzero(np.isin(hashes, x))} for x in word_and_stem_hashes(Words(pa.array([" ".join(group)]))).T]
            for a, share in zip(features, shares):
                changes = [{i: 1 if i in a else -1 for i in a ^ b} for b in features] if share else []
                found += [(x, share) for x in changes if x]
        return found

    def _fit(self, place: np.ndarray, texts: np.ndarray, labels: np.ndarray, size: int, swaps: list[tuple[dict[int, int], float]], penalty: float, sparsity: float, steps: int = 300) -> np.ndarray:
        """Accelerated proximal gradient on the logistic loss with both penalties."""
        weights = ahead = np.zeros(size)
        self.bias = bias_ahead = float(np.log(labels.mean() / (1 - labels.mean())))
        sizes = np.array([len(changes) for changes, _ in swaps], int)
        swap = np.repeat(np.arange(len(swaps)), sizes)
        changed = np.array([i for changes, _ in swaps for i in changes], int)
        sign = np.array([x for changes, _ in swaps for x in changes.values()], float)
        strength = 2 * penalty * np.array([share for _, share in swaps], float)
        # A word's step is as long as the number of texts with it allows.
        frequency = np.bincount(place, minlength=size) / len(labels)
        width = np.bincount(texts, minlength=len(labels)).max(initial=1)
        rate = 1 / (0.25 * frequency * min(width, 50) + np.bincount(changed, (strength * sizes)[swap], size) + 1e-3)
        for step in range(steps):
            logits = bias_ahead + np.bincount(texts, ahead[place], len(labels))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
            gradient = np.bincount(place, error[texts], size)
            if len(swaps):
                change = strength * np.bincount(swap, sign * ahead[changed], len(swaps))
                gradient += np.bincount(changed, sign * change[swap], size)
            moved = ahead - rate * gradient
            new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
            new_bias = bias_ahead - error.sum()
            momentum = step / (step + 3)
            if ((ahead - new) * (new - weights)).sum() > 0:
                momentum = 0.0  # restart when the momentum points uphill
            ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - self.bias)
            weights, self.bias = new, new_bias
        return weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        words = Words(texts)
        logits = np.full(len(texts), self.bias)
        if len(self.hashes) and len(words.starts):
            hashes = word_and_stem_hashes(words)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            row, hit = np.nonzero(self.hashes[at] == hashes)
            text = np.searchsorted(words.bounds, hit, side="right") - 1
            pairs = np.unique(text * len(self.hashes) + at[row, hit])  # a word counts once in a text
            np.add.at(logits, pairs // len(self.hashes), self.weights[pairs % len(self.hashes)])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _score(model: ToxicWords) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            scores = [model.scores(texts) for _, texts in pieces(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc", "score"])

    return run


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    most: int = 10_000,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    penalty: float = 10.0,
    sparsity: float = 2e-3,
    least: int = 5,
) -> DataFrame:
    """Score every text from 0 to 1: how likely its ``labels.toxic`` is 1.

    The model learns from at most about ``most`` labelled rows of those where
    ``learn_from`` holds. ``identity_terms`` are groups of terms that are swapped for each
    other, ``penalty`` weighs the score changes that this makes, ``sparsity`` keeps the
    number of words small, and words in fewer than ``least`` texts are not learned.
    Returns one row per input row: the id and score.

    Null and empty texts get the score of a text without any known word. Without a label
    every score is 0.5. Of labels that repeat an id one counts. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    sample = labelled_sample(source, labels, "toxic", learn_from, most)
    rows = sample.select("label", "text").mapInArrow(_word_sets, "label int, words array<long>").toArrow().combine_chunks()
    words = rows["words"].combine_chunks() if len(rows) else pa.array([], pa.list_(pa.int64()))
    texts = np.repeat(np.arange(len(rows)), np.diff(words.offsets.to_numpy()))
    model = ToxicWords(words.flatten().to_numpy().view(np.uint64), texts, rows["label"].to_numpy(), identity_terms, penalty, sparsity, least)
    schema = T.StructType([source.schema["doc"], T.StructField("score", T.DoubleType())])
    return source.mapInArrow(_score(model), schema).withColumnRenamed("doc", id_column)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of all documents; 0.3 and more counts as toxic."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = score_toxicity(documents, labels, ~held_out_labels())
    return found.select("doc_id", held_out_labels().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
