"""A static binary-fuse filter: about 9 bits a key, and 1 false positive in 256.

Each key has three slots in neighbouring segments; a key is in the set if the bytes in
its slots combine to its fingerprint. Keys that own a slot alone are peeled off in
waves, and slots are filled in the opposite order, so every wave is one array step.
"""

from __future__ import annotations

import math

import numpy as np

from tripgrid.llm.words import mix

_HEADER = 3  # seed, segment length and segment count, as 64-bit numbers


def _slots(hashes: np.ndarray, length: int, count: int) -> np.ndarray:
    start = ((hashes >> np.uint64(32)) * np.uint64(count * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (start + np.uint64(length)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (start + np.uint64(2 * length)) ^ (hashes & mask)
    return np.stack([start, second, third]).astype(np.int64)


def _prints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Pack distinct 64-bit keys into a filter."""
    n = len(keys)
    length = 1 << int(math.log(max(n, 2)) / math.log(3.33) + 2.25)
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    count = max(1, math.ceil(room / length) - 1)
    for seed in range(1, 1000):
        hashes = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        slots = _slots(hashes, length, count)
        size = (count + 2) * length
        users = np.bincount(slots.ravel(), minlength=size)
        # The sum of the keys at a slot is the key itself once only one is left.
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.add.at(owner, row, np.arange(n))
        waves, left = [], n
        while left:
            alone = np.flatnonzero(users == 1)
            if not len(alone):
                break
            peeled, place = np.unique(owner[alone], return_index=True)
            waves.append((peeled, alone[place]))
            gone = slots[:, peeled].ravel()
            np.subtract.at(users, gone, 1)
            np.subtract.at(owner, gone, np.tile(peeled, 3))
            left -= len(peeled)
        if left:
            continue  # some keys share all their slots: another seed
        table, prints = np.zeros(size, np.uint8), _prints(hashes)
        for peeled, own in reversed(waves):
            table[own] = 0
            table[own] = prints[peeled] ^ np.bitwise_xor.reduce(table[slots[:, peeled]], axis=0)
        return np.array([seed, length, count], np.int64).tobytes() + table.tobytes()
    raise ValueError("keys of a filter must be distinct")


def contains(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; keys that are in it always may."""
    seed, length, count = np.frombuffer(packed, np.int64, _HEADER)
    table = np.frombuffer(packed, np.uint8, offset=8 * _HEADER)
    hashes = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    return np.bitwise_xor.reduce(table[_slots(hashes, int(length), int(count))], axis=0) == _prints(hashes)
