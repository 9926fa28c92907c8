"""Fingerprints against the exact overlap of shingle sets, on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.llm.fingerprints import _BINS, _NONE, _PROBED, _fill_empty, likeness, with_fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[max(i - 4, 0) : i + 1]) for i in range(len(words))}


def overlap(one, other):
    one, other = shingles(one), shingles(other)
    return len(one & other) / len(one | other) if one | other else 1.0


@pytest.fixture(scope="module")
def pairs():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(5000)]
    found = []
    for size in (1, 2, 8, 60, 600, 20_000):
        for kept in (0.0, 0.5, 0.9, 1.0):
            text = draw.choices(words, k=size)
            cut = int(size * kept)
            found.append((" ".join(text), "  ".join(text[:cut] + draw.choices(words, k=size - cut)).upper()))
    return found


def test_likeness_estimates_the_overlap(spark, pairs):
    rows = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "row long, one string, other string, text_0 string")
    found = with_fingerprints(rows, {"first": "one", "second": "other"}).withColumn("near", likeness("first", "second")).collect()
    assert {r["row"] for r in found} == set(range(len(pairs))) and {r["text_0"] for r in found} == {"x"}
    for r in found:
        exact = overlap(*pairs[r["row"]])
        few = min(len(shingles(text)) for text in pairs[r["row"]])
        assert abs(r["near"] - exact) < 0.09 + 0.5 / few**0.5 * (0 < exact < 1), (r["row"], r["near"], exact)
        assert (r["first"] == r["second"]) == (exact == 1.0)


def test_texts_without_words(spark):
    texts = [None, "", " \t\n", "one", "ONE", "one"]
    found = with_fingerprints(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), {"print": "text"})
    prints = {r["doc_id"]: r["print"] for r in found.collect()}
    assert [prints[i] for i in range(3)] == [b""] * 3 and len({prints[i] for i in range(3, 6)}) == 1 and len(prints[3]) == 256
    near = {r["doc_id"]: (r["to_itself"], r["to_empty"]) for r in found.withColumns({"to_itself": likeness("print", "print"), "to_empty": likeness("print", F.lit(None).cast("binary"))}).collect()}
    assert near == {i: (1.0, float(i < 3)) for i in range(6)}
    assert with_fingerprints(found.limit(0), {"again": "doc_id"}).count() == 0


def test_empty_bins_borrow_by_one_rule():
    """Probing step by step and comparing all filled bins pick the same one."""
    draw = np.random.default_rng(1)
    least = np.full((40, _BINS), _NONE)
    for row, filled in enumerate([0, 1, 2, 3, *draw.integers(4, _BINS, 36)]):
        least[row, draw.choice(_BINS, filled, replace=False)] = draw.integers(0, 2**60, filled)
    before = least.copy()
    _fill_empty(least)
    for row in range(1, 40):
        for bin_ in range(0, _BINS, 37):
            if before[row, bin_] == _NONE:
                first = next(b for b in _PROBED[bin_] if before[row, b] != _NONE)
                assert least[row, bin_] == before[row, first]
            else:
                assert least[row, bin_] == before[row, bin_]
    assert (least[0] == _NONE).all()
