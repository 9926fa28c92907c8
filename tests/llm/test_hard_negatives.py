"""Hard negatives against a comparison of all rows, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.llm import hard_negatives
from tripgrid.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, windows string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    found = []
    rows = sorted(rows)
    whole = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows]
    for anchor, vector, own in whole:
        if is_anchor(anchor):
            scored = sorted((-int(vector @ v), i, label) for i, v, label in whole if i != anchor and len(v) == len(vector))
            for minus, positive, _ in [s for s in scored if s[2] == own][:positives]:
                near = [s for s in scored if s[2] != own and -50 * minus <= -100 * s[0] <= -95 * minus][:negatives]
                found += [(anchor, positive, rank + 1, i, -minus, -score) for rank, (score, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("size", [300, 2])
def test_negatives_equal_all_comparisons(spark, monkeypatch, size):
    if size == 300:  # several blocks, and pieces that can be ruled out
        monkeypatch.setattr(hard_negatives, "_BLOCK", 200)
        monkeypatch.setattr(hard_negatives, "_PIECE", 16)
        monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + draw.standard_normal(8) * draw.choice([0.02, 0.5])).tolist(), int(draw.integers(0, 3))) for i in range(size)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(size // 5)]  # copies of one vector
    rows += [(2000 + i, draw.standard_normal(3).tolist(), i % 2) for i in range(8)] + [(3000, [0.0] * 8, 1), (3001, [3e5] * 8, 1)]
    odd = [(4000, None, 1), (4010, [], 1), (4020, rows[0][1], None), (None, rows[0][1], 1), (4030, [float("nan")] * 8, 1), (4040, [float("inf")] * 8, 1), (4050, [None] * 8, 1)]
    table = spark.createDataFrame([(*row, "x", "y") for row in [*rows, *odd, rows[0]]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, lambda i: i % 10 == 0)


def test_empty_tables_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, "x", "y")], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
