"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Vectors are scored by their integer inner product. Every vector stores its angles to a
few reference directions, and vectors are laid out in pieces with similar angles. By the
triangle inequality, an anchor's own angles bound its angle to all vectors of a piece, and
the norms turn these bounds into bounds on the score. Only pieces whose bounds overlap the
window of scores that is still searched for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.work import WorkTables

_BLOCK = 16_384  # vectors searched by one task
_ANCHORS = 4_096  # anchors searched for together
_PIECE = 1_024  # vectors that share their bounds
_REFERENCES = 16
_SAMPLE = 2_048  # vectors that the reference directions are chosen from
_LONGEST = 2**28  # norm up to which scores times 100 fit a 64-bit integer
_EXACT = 2**53  # doubles below this hold integers exactly
_SLACK = 1e-6  # far above the rounding errors of angles and norms
_LEAST, _MOST = -(2**62), 2**62


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """An array column, all of one length, as rows of a matrix."""
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _reference_directions(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """For every length of vectors in the sample, directions that lie far from each other."""
    found = {}
    for size in {len(v) for v in sample}:
        vectors = np.array([v for v in sample if len(v) == size])
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        chosen, nearest = units[:1], units @ units[0]
        while len(chosen) < _REFERENCES:
            chosen = np.vstack([chosen, units[nearest.argmin()]])
            nearest = np.maximum(nearest, units @ chosen[-1])
        found[size] = chosen
    return found


def _with_angles(references: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the angles of every vector to the reference directions of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, norms = batch.column("size").to_numpy(), batch.column("norm").to_numpy()
            angles = np.zeros((len(batch), _REFERENCES))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = _matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))]))
                # A length outside the sample has one made-up direction, which bounds little.
                chosen = references.get(int(size), np.full((_REFERENCES, size), size**-0.5))
                angles[rows] = np.arccos(np.clip(vectors @ chosen.T / np.maximum(norms[rows], 1)[:, None], -1, 1))
            column = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), _REFERENCES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "angles"])

    return run


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's ``k`` highest scores, ties by the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _search(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For every window of every anchor, its ``k`` best vectors of a block, by label."""

    def search(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {name: [] for name in ("anchor_id", "place", "vec_id", "score")}
        if len(vectors) and len(anchors):
            angles = _matrix(vectors["angles"])
            nearest = angles.argmin(axis=1)
            order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
            vectors, angles = vectors.take(pa.array(order)), angles[order]
            points, norms, ids, labels = _matrix(vectors["vector"]), vectors["norm"].to_numpy(), vectors["id"].to_numpy(), vectors["label"].to_numpy()
            centres, lengths, own, own_labels = _matrix(anchors["vector"]), anchors["norm"].to_numpy(), anchors["id"].to_numpy(), anchors["label"].to_numpy()
            if norms.max() * lengths.max() >= _EXACT:
                points, centres = points.astype(np.int64), centres.astype(np.int64)
            to_anchor = _matrix(anchors["angles"])
            windows = anchors["windows"].combine_chunks()
            counts, first = np.diff(windows.offsets.to_numpy()), windows.offsets.to_numpy()[:-1]
            edges = [windows.values.field(name).to_numpy() for name in ("low", "high")]

            # Bounds on the angle, and so on the score, of every anchor and piece.
            starts = np.arange(0, len(ids), _PIECE)
            least, most = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
            shortest, longest = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
            closest, furthest = np.zeros((len(own), len(starts))), np.full((len(own), len(starts)), np.pi)
            for r in range(_REFERENCES):
                angle = to_anchor[:, r, None]
                closest = np.maximum(closest, np.maximum(least[:, r] - angle, angle - most[:, r]))
                furthest = np.minimum(furthest, np.minimum(angle + most[:, r], 2 * np.pi - angle - least[:, r]))
            nearest_cosine, furthest_cosine = np.cos(closest), np.cos(furthest)
            slack = _SLACK * lengths[:, None] * longest + 1
            upper = lengths[:, None] * np.where(nearest_cosine > 0, longest, shortest) * nearest_cosine + slack
            lower = lengths[:, None] * np.where(furthest_cosine > 0, shortest, longest) * furthest_cosine - slack

            for place in range(counts.max()):
                asked = np.flatnonzero(counts > place)
                low, high = (np.zeros(len(own), np.int64) for _ in edges)
                low[asked], high[asked] = (edge[first[asked] + place] for edge in edges)
                rows, scores, hits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
                for piece in np.argsort(-upper[asked].max(axis=0), kind="stable"):
                    near = asked[(upper[asked, piece] >= low[asked]) & (lower[asked, piece] <= high[asked])]
                    part = slice(starts[piece], starts[piece] + _PIECE)
                    score = (centres[near] @ points[part].T).astype(np.int64)
                    fits = (own_labels[near, None] == labels[part]) == same_label
                    fits &= (own[near, None] != ids[part]) & (score >= low[near, None]) & (score <= high[near, None])
                    if fits.shape[1] > k:
                        enough = np.partition(np.where(fits, score, _LEAST), -k, axis=1)[:, -k]
                        fits &= score >= enough[:, None]
                    row, column = np.nonzero(fits)
                    rows, scores, hits = (np.append(x, y) for x, y in ((rows, near[row]), (scores, score[row, column]), (hits, starts[piece] + column)))
                    keep = _best(rows, scores, ids[hits], k)
                    rows, scores, hits = rows[keep], scores[keep], hits[keep]
                    full = np.flatnonzero(np.bincount(rows, minlength=len(own)) == k)
                    low[full] = scores[np.searchsorted(rows, full, side="right") - 1]  # only better ones count from here on
                for name, values in (("anchor_id", own[rows]), ("place", np.full(len(rows), place)), ("vec_id", ids[hits]), ("score", scores)):
                    found[name].append(values)
        return pa.table({name: pa.array(np.concatenate([*values, np.zeros(0, np.int64)]).astype(np.int64)) for name, values in found.items()})

    return search


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Find the rows of other labels that score just below each positive of an anchor.

    Components are multiplied by ``scale`` and rounded down, and scores are inner products of
    these integers, so they are exact. Anchors are the rows where ``anchor`` holds. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores.
    Its negatives for a positive are the ``negatives`` rows of other labels with the highest
    scores between ``least_percent`` and ``most_percent`` of the positive's. Ties go to the
    smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; where fewer rows qualify there are fewer, down to none.

    Labels are whole numbers. Rows without an id or label take no part, nor do vectors that are null, empty, or hold a
    null, infinite or undefined component, or whose integers have a norm of 2**28 or more.
    Only vectors of the same length are compared. Of rows that repeat an id one counts, the
    least by label and vector. Other columns are ignored; an empty table gives an empty result.

    The reference directions are chosen from at most 2,048 vectors. They decide how many
    vectors are scored, never what is found.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").withColumns({"norm": norm, "size": F.size("vector")}).where(F.col("norm") < _LONGEST)
    with WorkTables(spark, "hard-negatives") as work:
        usable = work.save(usable, "integers")
        sample = usable.where("norm > 0").orderBy(F.xxhash64("id"), "id").limit(_SAMPLE).select("vector")
        references = _reference_directions([row["vector"] for row in sample.collect()])
        schema = usable.schema.simpleString()[len("struct<") : -1] + ",angles:array<double>"
        filed = work.save(usable.mapInArrow(_with_angles(references), schema), "angles")
        chosen = filed.where("anchor")
        blocks, anchor_blocks = -(-filed.count() // _BLOCK) or 1, -(-chosen.count() // _ANCHORS) or 1

        def best(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
            def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
                return rows.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

            keys = ["size", "block", "anchor_block"]
            left = dealt(filed.drop("anchor"), "block", blocks, "anchor_block", anchor_blocks).groupBy(*keys)
            anchors = anchors.toDF(*anchors.columns)  # columns of its own, apart from those of the vectors
            right = dealt(anchors.drop("anchor"), "anchor_block", anchor_blocks, "block", blocks).groupBy(*keys)
            found = left.cogroup(right).applyInArrow(_search(k, same_label), "anchor_id long, place long, vec_id long, score long")
            order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

        everything = F.array(F.struct(F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high")))
        near = work.save(best(chosen.withColumn("windows", everything), positives, True), "positives")
        near = near.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))  # a few rows each
        window = F.expr(f"transform(near, p -> struct((p.score * {least_percent} + 99) DIV 100 AS low, p.score * {most_percent} DIV 100 AS high))")
        anchors = chosen.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id")
        found = best(anchors.withColumn("windows", window).drop("near"), negatives, False).join(near, "anchor_id")
        positive = F.get("near", F.col("place").cast("int"))
        return work.result(found.select("anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
