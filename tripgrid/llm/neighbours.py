"""Nearest neighbours by cosine, found by counting collisions of single projections.

Every vector is projected on a few dozen random directions, and each block of vectors
keeps one sorted array per direction. A query opens a window around its own projection
in every array and widens all windows step by step, which is the same as hashing again
with wider buckets but needs no new index. Vectors that fall into enough windows are
verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 16_384  # vectors indexed together
_QUERY_BLOCK = 4_096
_DIRECTIONS = 64
_FIRST_WIDTH = 0.125  # half of a window; unit vectors project to about -1 to 1 times the direction's length
_WIDENING = 1.5
_COLLISIONS = 0.66  # share of windows that a vector must fall into


def _search(k: int, verified: float, seed: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Find each query's ``k`` nearest within a block of vectors.

    Windows widen until at least the share ``verified`` of the block has been verified.
    """

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
            points = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
            centres = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            norms, centre_norms = np.sqrt((points * points).sum(axis=1)), np.sqrt((centres * centres).sum(axis=1))
            directions = np.random.default_rng(seed).standard_normal((points.shape[1], _DIRECTIONS))
            places = (points / norms[:, None]) @ directions
            own = (centres / centre_norms[:, None]) @ directions
            order = np.argsort(places, axis=0).T.copy()
            places = np.sort(places, axis=0).T.copy()
            enough = min(len(ids), int(verified * len(ids)) + 4 * k + 1)
            need = int(_COLLISIONS * _DIRECTIONS)
            widths = _FIRST_WIDTH * _WIDENING ** np.arange(12)
            for q in range(len(asked)):
                low = high = np.array([np.searchsorted(row, x) for row, x in zip(places, own[q])])
                hits = np.zeros(len(ids), np.int64)
                for width in widths:
                    wider = [(np.searchsorted(row, x - width), np.searchsorted(row, x + width, side="right")) for row, x in zip(places, own[q])]
                    new = [part for row, a, b, (c, d) in zip(order, low, high, wider) for part in (row[c:a], row[b:d])]
                    hits += np.bincount(np.concatenate(new), minlength=len(ids))
                    low, high = np.array(wider).T
                    if np.count_nonzero(hits >= need) >= enough:
                        break
                near = np.flatnonzero(hits >= need) if np.count_nonzero(hits >= need) >= enough else np.arange(len(ids))
                near = near[ids[near] != asked[q]]
                # Summed row by row, so equal vectors have equal scores.
                scores = (points[near] * centres[q]).sum(axis=1) / (norms[near] * centre_norms[q])
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), asked[q]), ids[near[best]], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, verified: float = 0.25, seed: int = 0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For every query vector, its ``k`` nearest of ``vectors`` by cosine, itself excepted.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine in double
    precision), nearest first and ties by the smaller id. ``verified`` is the least share
    of all vectors whose cosine is computed: more finds more of the true neighbours.

    Vectors that are null or zero, or that hold a null, infinite or undefined component,
    take no part; vectors are compared with those of the same length only. Rows that
    repeat an id count once, with one of their vectors. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        rows = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where("id IS NOT NULL")
        # A null, infinite or undefined component makes the norm so, too.
        return rows.withColumn("norm", norm).where("norm > 0 AND norm < double('Infinity')").drop("norm").dropDuplicates(["id"])

    vectors, queries = usable(vectors), usable(queries)
    blocks, query_blocks = -(-vectors.count() // _BLOCK) or 1, -(-queries.count() // _QUERY_BLOCK) or 1

    def spread(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.select("id", "vector", F.size("vector").alias("size"), spread(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("id", "vector", F.size("vector").alias("size"), spread(query_blocks).alias("query_block"), every(blocks).alias("block"))
    keys = ["size", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(k, verified, seed), "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("distance"), "vec_id"))), 1, k)  # k rows from each block
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.distance")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one (ids divisible by 50)."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))
