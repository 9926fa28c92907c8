"""Groups of near-duplicate documents: a Jaccard join over word shingles.

Every shingle of a document is hashed into one of 128 groups, and the group counts
make the document a point. Two points share at most the sum of their smaller
coordinates, so most pairs are ruled out without looking at a shingle. The points
lie in the pages of a tree: a page holds the documents that have one rare shingle in
common, and within a page boxes of points are ruled out together by the maxima of
their coordinates. Documents whose points may be similar form clusters. In a long text
128 counts are all much alike, so a cluster is then cut by counts of more and smaller groups,
four shingles in each on average. Within what is left, the shingle sets themselves decide.

Nothing is approximate: a pair at or above the similarity shares at least one of the
rarest ``n - ceil(similarity * n) + 1`` shingles of either side, whatever the order of
rarity, and the bound never lies below the true overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.components import components
from tripgrid.llm.streams import grouped_batches
from tripgrid.llm.words import in_parts, mix, shingle_sets, text_bytes
from tripgrid.llm.work import WorkTables

_GROUPS = 128  # coordinates of a point
_RARITY_BITS = 20  # shingles fall into 2**20 groups to tell rare ones from frequent ones
_BLOCK = 4096  # groups that one row of the frequency table carries
_FINE = 4  # shingles in a group of the finer counts
_FINE_BYTES = 1 << 22  # of finer counts that one task compares at once
_BOX = 32  # points in a box of a page
_PAGE = 4096  # documents of a page that one task compares at once
_SHINGLES = 1 << 20  # shingles of a cluster that one task compares at once
_SHORT = 1024  # shingles that a text counts for at least
_FILTER_WORDS = 1 << 18  # of 64 bits
_TEXTS = 1 << 22  # bytes of text that clusters are compared in


def _count_groups(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _RARITY_BITS, np.uint32)
        for batch in in_parts(batches, 0):
            for found in shingle_sets(batch.column(0), width):
                counts[(found >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)] += 1
        blocks = counts.reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "counts": [x.tobytes() for x in blocks]})

    return run


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            total[block] = total[block] + values if block in total else values
    yield pa.RecordBatch.from_pydict({"block": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle in each of 2**20 groups, as 20-bit numbers.

    Each task counts all of its texts into a table of fixed size; the tables are
    added up block by block, and the total has the same size whatever the input.
    """
    schema = "block int, counts binary"
    blocks = texts.mapInArrow(_count_groups(width), schema).repartition("block").mapInArrow(_sum_blocks, schema).toArrow()
    counts = np.zeros((1 << _RARITY_BITS) // _BLOCK * _BLOCK, np.int64).reshape(-1, _BLOCK)
    for block, values in zip(blocks.column(0).to_pylist(), blocks.column(1)):
        counts[block] = np.frombuffer(values.as_buffer(), np.int64)
    scale = max(1.0, counts.mean() / 2**16)
    return np.minimum(counts.ravel() / scale, (1 << _RARITY_BITS) - 1).astype(np.uint64)


def _fine_bits(n: int) -> int:
    """Binary digits of the number of groups that a set of this size is counted in."""
    return max(7, int(n // _FINE).bit_length())


def _profile(width: int, percent: int, rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, a 128-bit mark of the set, the point, finer counts and the page keys."""
    low = np.uint64((1 << (64 - _RARITY_BITS)) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            sizes, marks, points, fine, keys, bounds = [], [], [], [], [], [0]
            for found in shingle_sets(batch.column(1), width):
                n = len(found)
                sizes.append(n)
                scrambled = mix(found + np.uint64(n))
                marks.append(np.array([scrambled.sum(dtype=np.uint64), mix(scrambled).sum(dtype=np.uint64)]).tobytes())
                groups = np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=_GROUPS)
                points.append(np.minimum(groups, 255).astype(np.uint8).tobytes())
                bits = _fine_bits(n)
                counts = np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
                fine.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                # A key sorts by the frequency of its group first, so the smallest are the rarest.
                ranked = (rarity[(found >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)] << np.uint64(64 - _RARITY_BITS)) | (found & low)
                take = n + (-percent * n) // 100 + 1 if n else 0
                keys.append((np.partition(ranked, take - 1) if take else ranked)[:take].view(np.int64))
                bounds.append(bounds[-1] + take)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array(points, pa.binary()),
                    pa.array(fine, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)]), pa.int64())),
                ],
                names=["doc", "n", "mark", "point", "fine", "keys"],
            )

    return run


class _Forest:
    """Which of a few members are connected, and the links that made them so."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def connect(self, one: int, others: np.ndarray) -> None:
        for other in others:
            old, new = self.label[other], self.label[one]
            if old != new:
                self.label[self.label == old] = new
                self.links.append((one, int(other)))


def _may_overlap(point: np.ndarray, size: int, points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bound allows the similarity: the summed minima of the coordinates.

    A coordinate of 255 stands for 255 or more; where both have it there is no bound.
    """
    least = np.minimum(point, points)
    allowed = (100 + percent) * least.sum(axis=-1, dtype=np.int64) >= percent * (sizes + size)
    return allowed | (least == 255).any(axis=-1)


def _page_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within every page, link the documents that the bound leaves connected."""

    def search(points: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
        forest = _Forest(len(sizes))
        order = np.argsort(sizes, kind="stable")
        points, sizes = points[order], sizes[order]
        starts = np.arange(0, len(sizes), _BOX)
        tops, smallest = np.maximum.reduceat(points, starts), sizes[starts]
        for i in range(len(sizes) - 1):
            boxes = np.flatnonzero(_may_overlap(points[i], sizes[i], tops, smallest, percent) & (starts + _BOX > i + 1))
            others = (starts[boxes][:, None] + np.arange(_BOX)).ravel()
            others = others[(others > i) & (others < len(sizes))]
            others = others[forest.label[others] != forest.label[i]]
            forest.connect(i, others[_may_overlap(points[i], sizes[i], points[others], sizes[others], percent)])
        return [(int(order[a]), int(order[b])) for a, b in forest.links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in grouped_batches(batches, ["key", "low", "high"]):
            doc = batch.column("doc")
            sizes = batch.column("n").to_numpy()
            points = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.uint8).reshape(-1, _GROUPS)
            first = np.repeat(bounds[:-1], np.diff(bounds))
            near = _may_overlap(points[first], sizes[first], points, sizes, percent)
            whole = np.logical_and.reduceat(near, bounds[:-1])  # all of the page may be similar to its first
            linked = np.repeat(whole, np.diff(bounds)) & (first != np.arange(len(first)))
            a, b = [np.flatnonzero(linked)], [first[linked]]
            for begin, end in zip(bounds[:-1][~whole], bounds[1:][~whole]):
                if end - begin > 2:
                    found = np.array(search(points[begin:end], sizes[begin:end]), np.int64).reshape(-1, 2) + begin
                    a.append(found[:, 0])
                    b.append(found[:, 1])
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(np.concatenate(x))) for x in (a, b)], names=["a", "b"])

    return run


def _fine_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within every cluster, link the documents that the bound by finer counts leaves connected."""

    def search(sizes: np.ndarray, counts: list[np.ndarray]) -> list[tuple[int, int]]:
        forest, order = _Forest(len(sizes)), np.argsort(sizes, kind="stable")
        sizes, counts = sizes[order], [counts[k] for k in order]
        limits = np.searchsorted(sizes, 100 * sizes // percent, side="right")  # sets from here on are too large
        groups = np.array([len(x) for x in counts])
        begin = end = 0
        for i in range(len(sizes) - 1):
            if i == end:  # larger sets may be counted in more groups: add neighbouring ones up
                begin, end = i, int(np.searchsorted(groups, groups[i], side="right"))
                same = [x.reshape(groups[i], -1).sum(axis=1, dtype=np.int64) for x in counts[i : limits[end - 1]]]
                near = np.minimum(np.stack(same), 255).astype(np.uint8)
            others = np.arange(i + 1, limits[i])
            others = others[forest.label[others] != forest.label[i]]
            forest.connect(i, others[_may_overlap(near[i - begin], sizes[i], near[others - begin], sizes[others], percent)])
        return [(int(order[a]), int(order[b])) for a, b in forest.links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in grouped_batches(batches, ["cluster", "low", "high"]):
            sizes, counts = batch.column("n").to_numpy(), [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("fine")]
            links = [(begin + a, begin + b) for begin, end in zip(bounds[:-1], bounds[1:]) for a, b in search(sizes[begin:end], counts[begin:end])]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(pairs[:, k])) for k in (0, 1)], names=["a", "b"])

    return run


def _exact_links(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within every cluster, connect the documents whose shingle sets are similar."""

    def search(sets: list[np.ndarray]) -> list[tuple[int, int]]:
        forest, sizes = _Forest(len(sets)), np.array([len(x) for x in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        for i, found in enumerate(sets):
            if (forest.label == forest.label[i]).all():
                break  # all are connected
            begin, end = np.searchsorted(values, found), np.searchsorted(values, found, side="right")
            length = end - begin
            at = np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())
            shared = np.bincount(owners[at], minlength=len(sets))
            similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
            forest.connect(i, np.flatnonzero(similar & (shared > 0)))
        return forest.links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in grouped_batches(batches, ["cluster", "low", "high"]):
            # Small clusters are handled together, as long as their texts are short.
            parts = text_bytes(batch.column("text"))[1][bounds] // _TEXTS
            for part in np.split(np.arange(len(bounds) - 1), np.flatnonzero(np.diff(parts[:-1])) + 1):
                first, links = bounds[part[0]], []
                sets = list(shingle_sets(batch.column("text").slice(first, bounds[part[-1] + 1] - first), width))
                for begin, end in zip(bounds[part], bounds[part + 1]):
                    links += [(begin + a, begin + b) for a, b in search(sets[begin - first : end - first])]
                pairs = np.array(links, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(pairs[:, k])) for k in (0, 1)], names=["a", "b"])

    return run


def _in_slices(members: DataFrame, key: str, size: str, most: int) -> DataFrame:
    """Deal groups whose ``size`` is over ``most`` out to tasks, one for each pair of slices.

    Every two members of a group meet in at least one task, and no task gets more than
    about ``2 * most`` of the size.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.col(size) / most)).cast("int")
    own = F.pmod(F.xxhash64("doc"), slices).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", size)
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def _only_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most texts that no cluster has, before the others are shuffled.

    The ids of all members set bits in a table of fixed size, which is broadcast. An id
    that is not a member may find its bit set; the join that follows drops it.
    """

    def word(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(_FILTER_WORDS)).cast("int")

    def bit(column: str) -> F.Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(column), F.lit(64)))

    bits = members.groupBy(word("doc").alias("word")).agg(F.bit_or(bit("doc")).alias("bits"))
    marked = texts.join(F.broadcast(bits), word("doc") == F.col("word"))
    return marked.where(F.col("bits").bitwiseAND(bit("doc")) != 0).select(*texts.columns)


def near_duplicate_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Words are runs of characters other than space and 0x09-0x0D, with A-Z lower-cased.
    Two documents are linked when their sets have a Jaccard similarity of at least
    ``percent`` / 100. Returns one row per input row: the id, n_shingles (size of its
    set) and component_id (the smallest id that links reach, its own included).

    A text with fewer than ``width`` words is one shingle. Null texts and texts without
    words have no shingle and link with nothing. Rows that repeat an id count as one
    document, and a row with a null id gets a null component_id. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["doc"].dataType
    pair = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    with WorkTables(spark, "near-duplicates") as work:
        rarity = _rarity(source.select("text"), width)
        schema = T.StructType([T.StructField("doc", id_type), *T._parse_datatype_string("n long, mark binary, point binary, fine binary, keys array<long>").fields])
        profiles = work.save(source.mapInArrow(_profile(width, percent, rarity), schema), "profiles")

        # Equal sets are one document from here on: the one with the smallest id.
        distinct = profiles.where("n > 0 AND doc IS NOT NULL").groupBy("mark").agg(F.min("doc").alias("node"))
        firsts = profiles.join(distinct.select(F.col("node").alias("doc")).distinct(), "doc", "left_semi")
        entries = firsts.select("doc", F.explode("keys").alias("key"))
        pages = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
        shared = entries.join(pages, "key").join(firsts.select("doc", "n", "point"), "doc")
        candidates = _in_slices(shared, "key", "members", _PAGE).mapInArrow(_page_links(percent), pair)
        loose = components(work, candidates, "candidates").select(F.col("node").alias("doc"), F.col("component").alias("cluster"))
        loose = loose.join(firsts.select("doc", "n", "fine"), "doc")
        held = loose.groupBy("cluster").agg(F.sum(F.length("fine")).alias("bytes"))
        finer = _in_slices(loose.join(held, "cluster"), "cluster", "bytes", _FINE_BYTES).mapInArrow(_fine_links(percent), pair)
        clusters = components(work, finer, "clusters")

        lengths = firsts.groupBy(F.col("doc").alias("node")).agg(F.sum("n").alias("n"))
        sizes = clusters.join(lengths, "node").groupBy("component").agg(F.sum(F.greatest("n", F.lit(_SHORT))).alias("shingles"))
        members = clusters.join(sizes, "component").select(F.col("node").alias("doc"), F.col("component").alias("cluster"), "shingles")
        members = work.save(members, "members")
        texts = _only_members(source, members).join(members, "doc")
        links = _in_slices(texts, "cluster", "shingles", _SHINGLES).mapInArrow(_exact_links(width, percent), pair)
        groups = components(work, links, "links")

        found = profiles.select("doc", "n", "mark").join(distinct, "mark", "left").join(groups, "node", "left")
        smallest = F.when(F.col("doc").isNotNull(), F.coalesce("component", F.when(F.col("n") > 0, F.col("node")), "doc"))
        return work.result(found.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), smallest.alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at five words and a similarity of 0.8."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
