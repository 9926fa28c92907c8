"""Labelled samples and word features for text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.words import Words
from tripgrid.llm.work import bound_batches

# ASCII characters that do not tell words apart.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn_from: Column, most: int) -> DataFrame:
    """The texts of about ``most`` labelled documents, drawn by a hash of their ids.

    ``documents`` has doc and text, ``labels`` doc_id and the label's column. Only labels
    of 0 or 1 where ``learn_from`` holds are used. The sample is small whatever the size
    of the table, so it is broadcast and the texts are not shuffled.
    """
    bound_batches(documents.sparkSession)
    usable = labels.where(learn_from & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    number = usable.count()
    if number > most:
        usable = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(1_000_000 * most / number))
    usable = usable.dropDuplicates(["doc_id"])
    return documents.join(F.broadcast(usable), documents["doc"] == usable["doc_id"]).drop("doc_id")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def structure(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Statistics of how each text is written, one row per text.

    Shares of upper-case letters, digits, sentence marks, other symbols and line breaks
    among its bytes; mean word length; share of words that repeat the word before or
    two before; distinct words against the square root of all words; and its length.
    """
    raw, starts = words.raw, words.text_starts

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[starts])

    size = np.diff(starts)
    sentence = np.isin(raw, np.frombuffer(b".,;:!?'\"-", np.uint8))
    lengths = np.append(0, np.cumsum(words.ends - words.starts))
    repeats = np.zeros(len(hashes) + 1)
    for back in (1, 2):
        repeats[back:-1] = np.maximum(repeats[back:-1], hashes[back:] == hashes[:-back])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])], float)
    return np.stack(
        [
            _share(count((raw >= 65) & (raw <= 90)), size),
            _share(count((raw >= 48) & (raw <= 57)), size),
            _share(count(sentence), size),
            _share(count(PUNCTUATION[raw] & ~sentence), size),
            _share(count(raw == 10), size),
            _share(np.diff(lengths[words.bounds]), words.counts) / 20,
            _share(np.diff(np.append(0, np.cumsum(repeats[:-1]))[words.bounds]), words.counts),
            distinct / np.maximum(np.sqrt(words.counts), 1) / 100,
            np.log2(1 + size) / 24,
        ],
        axis=1,
    )


STEMS = (4, 5)  # bytes


def word_and_stem_hashes(words: Words) -> np.ndarray:
    """Hashes of every word and its stems, one row each, without case and punctuation.

    A stem is the start of a word, so the forms of a word that differ in their endings
    have it in common.
    """
    stems = [words.hashes(strip=PUNCTUATION, first=length) + np.uint64(length) for length in STEMS]
    return np.stack([words.hashes(strip=PUNCTUATION), *stems])


def distinct_hashes(column: pa.Array) -> list[np.ndarray]:
    """The distinct words and stems of every text as sorted hashes."""
    words = Words(column)
    hashes = word_and_stem_hashes(words)
    return [np.unique(hashes[:, a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
