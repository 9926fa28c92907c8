"""Packing documents into as few token sequences of a fixed length as possible.

Pieces of equal length are interchangeable, so the packing is planned on the histogram
of lengths, whose size the sequence length bounds. A configuration is a set of lengths
that fits into one sequence; the plan is a linear programme over configurations, solved
by multiplicative weights: lengths that lag behind gain in price, and a knapsack dynamic
programme finds the most valuable configurations at these prices. The fractional plan is
rounded, and what rounding leaves over is placed by best fit. Numbering the pieces of
each length then tells every piece its sequence and place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.ranks import rank_within
from tripgrid.llm.tokens import encoder
from tripgrid.llm.words import in_parts
from tripgrid.llm.work import WorkTables

_SWEEPS = 40  # price updates
_RATE = 4.0  # how strongly a length's price follows its shortfall

Configuration = tuple[int, ...]  # lengths, descending


def _cut(tokenizer: str, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in in_parts(batches, 1):
            rows, piece, start, length, check, tokens = [], [], [], [], [], []
            for row, ids in enumerate(encode(batch.column(1))):
                ids = np.append(ids, 0).astype("<u4")  # id 0 ends a document
                begin, end = 0, len(ids) % capacity or capacity  # only the first piece may be shorter
                while begin < len(ids):
                    rows.append(row)
                    piece.append(0 if not begin else piece[-1] + 1)
                    start.append(begin)
                    length.append(end - begin)
                    check.append(zlib.crc32(ids[begin:end].tobytes()))
                    tokens.append(ids[begin:end] if with_ids else None)
                    begin, end = end, end + capacity
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, check)]]
            names = ["doc", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(tokens, pa.list_(pa.int64()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut those longer than ``capacity``.

    Returns doc, piece, start, length and ids_crc32 (of the ids as little-endian 32-bit
    numbers), and with ``with_ids`` the ids themselves. A null text is the end id alone.
    """
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    schema = T.StructType([source.schema["doc"], *T._parse_datatype_string(fields).fields])
    return source.mapInArrow(_cut(tokenizer, capacity, with_ids), schema)


def _best_configurations(prices: np.ndarray, capacity: int) -> Callable[[int], list[int]]:
    """Solve the knapsack for every capacity; returns a lookup of the best lengths."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1] if room < capacity + 1 else prices
        at = int(values.argmax())
        if values[at] > best[room - 1]:
            best[room], choice[room] = values[at], at + 1
        else:
            best[room] = best[room - 1]
    steps = choice.tolist()

    def lengths(room: int) -> list[int]:
        found = []
        while room > 0:
            if steps[room]:
                found.append(steps[room])
            room -= steps[room] or 1
        return found

    return lengths


def _fractional_plan(counts: np.ndarray, capacity: int) -> Counter[Configuration]:
    """How often to use each configuration so that all lengths are covered."""
    present = np.flatnonzero(counts)[::-1]
    covered, plan = np.zeros(capacity + 1), Counter()
    for sweep in range(1, _SWEEPS + 1):
        wanted = counts * (sweep / _SWEEPS)
        lag = np.divide(wanted - covered, counts, out=np.zeros(capacity + 1), where=counts > 0)
        prices = np.where(counts > 0, np.arange(capacity + 1) * np.exp(np.clip(_RATE * lag, -30, 30)), -1.0)
        lengths = _best_configurations(prices, capacity)
        for length in present.tolist():
            missing = wanted[length] - covered[length]
            if missing > 0:
                configuration = Counter([length, *lengths(capacity - length)])
                times = missing / configuration[length]
                plan[tuple(sorted(configuration.elements(), reverse=True))] += times
                for other, number in configuration.items():
                    covered[other] += times * number
    return plan


def _best_fit(left: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Place pieces, longest first, into the fullest sequence that has room for them.

    Equal sequences are handled together, so the work does not depend on their number.
    """
    open_: dict[int, list[tuple[Configuration, int]]] = {}
    rooms: list[int] = []

    def keep(configuration: Configuration, room: int, times: int) -> None:
        if times:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((configuration, times))

    for length in sorted(left, reverse=True):
        number = left[length]
        while number:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                full, rest = divmod(number, fit)
                keep((length,) * fit, capacity - fit * length, full)
                keep((length,) * rest, capacity - rest * length, int(rest > 0))
                break
            room = rooms[at]
            configuration, times = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            used = min(times, number)
            keep(configuration, room, times - used)
            keep((*configuration, length), room - length, used)
            number -= used
    return Counter({c: sum(t for d, t in group if d == c) for group in open_.values() for c in {c for c, _ in group}})


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each; together they hold every piece.

    ``counts`` has the number of pieces of each length from 0 to ``capacity``.
    """
    left = {int(x): int(counts[x]) for x in np.flatnonzero(counts)}
    plan: Counter[Configuration] = Counter()
    if capacity in left:
        plan[(capacity,)] = left.pop(capacity)
    if left:
        counts = np.array(counts, float)
        counts[capacity] = 0
        fractional = _fractional_plan(counts, capacity)
        # Full and much-used configurations first; a fraction is rounded up while pieces last.
        for configuration, times in sorted(fractional.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
            need = Counter(configuration)
            uses = min(-int(-times // 1), *[left.get(length, 0) // number for length, number in need.items()])
            if uses > 0 and sum(configuration) >= capacity - capacity // 256:
                plan[configuration] += uses
                for length, number in need.items():
                    left[length] -= uses * number
        plan.update(_best_fit({x: n for x, n in left.items() if n}, capacity))
    return sorted(plan.items(), reverse=True)


def _place(plan: list[tuple[Configuration, int]], capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a piece's length and rank into its sequence and offset."""
    rows, used, first_sequence = [], Counter(), 0
    for configuration, times in plan:
        offset = 0
        for length, number in sorted(Counter(configuration).items(), reverse=True):
            rows.append((length, used[length], number, first_sequence, offset))
            used[length] += number * times
            offset += number * length
        first_sequence += times
    lengths, ranks, numbers, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    bounds = np.searchsorted(lengths, np.arange(capacity + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.zeros(len(batch), np.int64)
            for value in np.unique(length):
                own = length == value
                begin, end = bounds[value], bounds[value + 1]
                at[own] = begin + np.searchsorted(ranks[begin:end], rank[own], side="right") - 1
            place = rank - ranks[at]
            found = [sequences[at] + place // numbers[at], offsets[at] + place % numbers[at] * length]
            kept = batch.schema.get_field_index("rank")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], *[pa.array(x, pa.int64()) for x in found]], names=[*batch.schema.names[:kept], "sequence_id", "offset"]
            )

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file in the format of the tokenizers
    library, readable on all executors. Returns one row per piece of a document: the id,
    piece (from 0), start (ids of the document before it), length, ids_crc32, sequence_id
    and offset (its place there; a sequence has no gaps).

    A null or empty text is a single end id. Rows that repeat an id are packed as separate
    documents. Other columns are ignored; an empty table gives an empty result.
    """
    with WorkTables(documents.sparkSession, "packing") as work:
        cut = work.save(token_pieces(documents, tokenizer, capacity, id_column, text_column), "pieces")
        counts = np.zeros(capacity + 1, np.int64)
        for length, number in cut.groupBy("length").count().collect():  # at most one row per length
            counts[length] = number
        ranked = rank_within(cut, ["length"], ["doc", "piece"])
        schema = T.StructType([*cut.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
        return work.result(ranked.mapInArrow(_place(plan_sequences(counts, capacity), capacity), schema).withColumnRenamed("doc", id_column))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
