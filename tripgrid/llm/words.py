"""Vectorised word hashing of whole Arrow text columns.

Texts are handled as UTF-8 bytes: words are maximal runs of bytes other than space
and 0x09-0x0D, and only A-Z is lower-cased, so both work byte by byte. No text is
decoded and there is no loop over rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}
_KNOWN = 1 << 20  # powers that a process keeps


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``.

    Those that most texts need are kept. This table never grows: a larger one, made among the
    arrays of a task, would keep the memory around it from going back to the system.
    """
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        out = np.full(max(n, _KNOWN), base, dtype=np.uint64)
        out[0] = 1
        known = np.multiply.accumulate(out)
        if len(known) == _KNOWN:
            _POWERS[int(base)] = known
    return known[:n]


def pieces(column: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``size`` bytes, with their offset.

    Temporary arrays take several times the bytes they are made from; small runs
    keep them in the processor's cache. A single longer text stays whole.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, starts = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + size, side="right")) - 1)
        yield begin, column.slice(begin, end - begin)
        begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's start in them (one more for the end).

    A null row has no bytes.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def give_back_memory() -> None:
    """Return to the system what this process has freed.

    Python workers live on between tasks, and would otherwise keep the most they ever used.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def in_parts(batches: Iterator[pa.RecordBatch], texts: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their text column number ``texts`` has about ``size`` bytes.

    Long texts make batches of a fixed number of rows very large; this bounds what a task
    holds at once by its longest text. After the last batch, freed memory is given back.
    """
    for batch in batches:
        for begin, part in pieces(batch.column(texts), size):
            yield batch.slice(begin, len(part))
    batch = part = None
    give_back_memory()


class Words:
    """The words of a batch of texts: bounds in the bytes, and words per text.

    With ``with_space``, the white space before a word belongs to it, and white space
    at the end of a text is a word of its own.
    """

    def __init__(self, column: pa.Array, with_space: bool = False):
        self.raw, self.text_starts = text_bytes(column)
        inside = np.zeros(len(self.raw) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[self.raw]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = self.text_starts[1:-1]  # a text's end also ends its last word
        cuts = cuts[(cuts > 0) & (cuts < len(self.raw))]
        first[cuts] = inside[1:-1][cuts]
        last[cuts - 1] = inside[1:-1][cuts - 1]
        if with_space:
            first = np.zeros(len(self.raw), bool)
            first[1:] = ~inside[2:-1] & inside[1:-2]
            first[self.text_starts[:-1][np.diff(self.text_starts) > 0]] = True
            last = np.append(first[1:], True)[: len(first)]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, lower: bool = True, strip: np.ndarray | None = None, first: int | None = None) -> np.ndarray:
        """One 64-bit hash per word.

        ``strip`` marks byte values that do not count (such as punctuation), so
        words that differ only in them hash alike. With ``first``, only as many bytes
        from the start of each word count.
        """
        raw = _LOWER[self.raw] if lower else self.raw
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        values = _BYTE_VALUE[raw]
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        if strip is None:
            place = None
            weighted = values * _powers(_BASE, len(raw))
            shift, length = self.starts, ends - self.starts
        else:
            keep = ~strip[raw]
            place = np.cumsum(keep) - keep  # place among the bytes that count
            powers = _powers(_BASE, len(raw))
            weighted = np.where(keep, values * powers[place], np.uint64(0))
            shift = place[self.starts]
            length = np.append(place, place[-1] + keep[-1])[ends] - shift
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(weighted, out=total[1:])
        # Dividing by the power at a word's start makes its hash independent of its place.
        back = _powers(_BASE_INVERSE, int(shift[-1]) + 1)[shift]
        return mix((total[ends] - total[self.starts]) * back + length.astype(np.uint64))


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For every text, its distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words is one shingle, a text without words has none.
    """
    for _, part in pieces(column):
        words = Words(part)
        hashes = words.hashes()
        full = hashes[: max(len(hashes) - width + 1, 0)].copy()
        for k in range(1, width):
            full = mix(full * _BASE + hashes[k : k + len(full)])
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - begin >= width:
                found = np.sort(full[begin : end - width + 1])
                new = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=new[1:])
                yield found[new]
            elif end > begin:
                whole = hashes[begin : begin + 1]
                for k in range(begin + 1, end):
                    whole = mix(whole * _BASE + hashes[k : k + 1])
                yield whole ^ np.uint64(end - begin)
            else:
                yield hashes[:0]
