"""Short fingerprints of documents whose likeness estimates the overlap of their shingles.

One-permutation MinHash: every shingle is hashed once; the hash picks one of 512 bins, and
each bin keeps its smallest value. An empty bin borrows the value of a filled one, chosen by
probing the bins in an order of its own, so that two sets borrow alike as often as they are
alike. Of every value only the lowest four bits are stored. Unrelated values agree in those
once in 16 times, and the estimate is corrected for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.words import Words, in_parts, mix, pieces

_BINS = 512
_BITS = 4  # stored of every value
_PROBES = 8  # after which few filled bins are left to find, and all are compared
_NONE = np.uint64(2**64 - 1)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_ROWS = 4096  # texts whose bins are held at once

_PRIORITY = np.random.default_rng(7).permuted(np.tile(np.arange(_BINS, dtype=np.int16), (_BINS, 1)), axis=1)  # of each bin for every other one
_PROBED = np.argsort(_PRIORITY, axis=1)


def _shingle_hashes(words: Words, width: int) -> np.ndarray:
    """One hash per word: of the word and up to ``width - 1`` words of its text before it."""
    hashes = words.hashes()
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], words.counts)
    total = hashes.copy()
    for back in range(1, width):
        before = np.append(np.zeros(min(back, len(hashes)), np.uint64), hashes[:-back])
        total = mix(total * _NEXT + np.where(place >= back, before, np.uint64(back)))
    return total


def _fill_empty(least: np.ndarray) -> None:
    """Give every empty bin the value of the first filled bin in its order of probing."""
    filled = least != _NONE
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    source = least.copy()
    for probe in range(_PROBES):
        asked = _PROBED[bins, probe]
        hit = filled[rows, asked]
        least[rows[hit], bins[hit]] = source[rows[hit], asked[hit]]
        rows, bins = rows[~hit], bins[~hit]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
    for begin, end in zip(starts, [*starts[1:], len(rows)]):
        own, empty = np.flatnonzero(filled[rows[begin]]), bins[begin:end]
        least[rows[begin], empty] = source[rows[begin], own[_PRIORITY[empty[:, None], own].argmin(axis=1)]]


def _fingerprints(column: pa.Array, width: int) -> list[bytes]:
    """One fingerprint per text; a text without words has an empty one."""
    found: list[bytes] = []
    for _, part in pieces(column):
        words = Words(part)
        hashes = _shingle_hashes(words, width)
        for begin in range(0, len(part), _ROWS):
            counts, bounds = words.counts[begin : begin + _ROWS], words.bounds[begin : begin + _ROWS + 1]
            own = hashes[bounds[0] : bounds[-1]]
            least = np.full((len(counts), _BINS), _NONE)
            np.minimum.at(least.reshape(-1), np.repeat(np.arange(len(counts)) * _BINS, counts) + (own >> np.uint64(55)).astype(np.int64), own << np.uint64(9))
            _fill_empty(least)
            low = (mix(least) & np.uint64(15)).astype(np.uint8)
            packed = low[:, ::2] << np.uint8(_BITS) | low[:, 1::2]
            found += [row.tobytes() if n else b"" for row, n in zip(packed, counts)]
    return found


def with_fingerprints(rows: DataFrame, fingerprints: dict[str, str], width: int = 5) -> DataFrame:
    """Add a fingerprint of every text column: ``fingerprints`` maps new columns to text columns.

    A text's shingles are its words, each with up to ``width - 1`` words before it, so short
    texts can be partly alike, too. Words are runs of characters other than space and
    0x09-0x0D, with A-Z lower-cased. A fingerprint has 256 bytes whatever the length of the
    text. Equal texts have equal fingerprints; null texts and texts without words have an
    empty one. All columns and rows stay; an empty table gives an empty result.
    """
    texts = {name: F.col(text).cast("string").alias(f"text_{i}") for i, (name, text) in enumerate(fingerprints.items())}
    own = rows.select(F.struct(*[rows[c] for c in rows.columns if c not in fingerprints.values()]).alias("row"), *texts.values())
    columns = [c for c in rows.columns if c not in fingerprints.values()]
    schema = T.StructType([*[rows.schema[c] for c in columns], *[T.StructField(name, T.BinaryType()) for name in fingerprints]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            kept = batch.column(0).flatten()
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array(_fingerprints(text, width), pa.binary()) for text in batch.columns[1:]]], names=schema.names)

    return own.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Two empty fingerprints are alike, an empty and a filled one are not; null counts as empty.
    """

    def values(column: pd.Series) -> np.ndarray:
        packed = np.frombuffer(b"".join(x or bytes(_BINS // 2) for x in column), np.uint8).reshape(-1, _BINS // 2)
        return np.stack([packed >> _BITS, packed & 15])

    one, other = one.fillna(b""), other.fillna(b"")
    equal = (values(one) == values(other)).mean(axis=(0, 2))
    by_chance = 2.0**-_BITS
    estimate = np.clip((equal - by_chance) / (1 - by_chance), 0, 1)
    return pd.Series(np.where((one == b"") | (other == b""), ((one == b"") & (other == b"")).astype(float), estimate))
