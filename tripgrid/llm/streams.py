"""Reading sorted partitions group by group, without holding a partition in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(batch), bool)
    new[:1] = True
    for key in keys:
        codes = batch.column(key).dictionary_encode().indices.fill_null(-1).to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def grouped_batches(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches of rows sorted by ``keys`` so that no group spans two of them.

    Yields each batch with the bounds of its groups. Memory holds one batch and one
    group at a time.
    """
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not len(batch):
            continue
        if held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys):
            starts = _group_starts(batch, keys)
            if len(starts) == 1:
                held.append(batch)  # one long group goes on
                continue
            held.append(batch.slice(0, starts[1]))
            batch = batch.slice(starts[1])
        if held:
            done = joined()
            yield done, np.append(_group_starts(done, keys), len(done))
        last = _group_starts(batch, keys)[-1]
        if last:
            yield batch.slice(0, last), np.append(_group_starts(batch, keys)[:-1], last)
        held = [batch.slice(last)]
    if held:
        done = joined()
        yield done, np.append(_group_starts(done, keys), len(done))
