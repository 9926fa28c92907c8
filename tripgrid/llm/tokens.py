"""Token ids of whole text columns, by a public byte-level BPE vocabulary.

A token never reaches over the start of white space, so a text falls into units of
white space and the characters after it, and equal units have equal ids. Each worker
process keeps the ids of units that it has met; only new ones are encoded.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa

from tripgrid.llm.words import Words, pieces

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT = 2_000_000  # units that a process remembers
_PART = 1 << 19  # bytes encoded at once
# Latin letters, digits, punctuation and plain white space: there the split is beyond doubt.
_PLAIN = re.compile("[\t\n\r -~\xa1-ɏ]*", re.ASCII)


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins for bytes that byte-level vocabularies are written in."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts into the ids that the tokenizer file gives, adding no special tokens."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        alphabet = _byte_alphabet()
        special = {token["content"] for token in content["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")  # one id each, also within a text
        ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.plain = tiktoken.Encoding("plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.firsts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0  # ids in use

    def _encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units one after the other, and how many each unit has."""
        # Joined, units keep their ids, as each starts with white space and ends without.
        joined = self.plain.encode_to_numpy(b"".join(units).decode(), disallowed_special=())
        ends = np.cumsum(self.token_bytes[joined])
        bounds = np.searchsorted(ends, np.cumsum([len(unit) for unit in units]), side="right") if units else np.zeros(0, np.int64)
        return joined, np.diff(bounds, prepend=0)

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        edge = np.array([unit[0] > 32 or unit[-1] <= 32 for unit in units], bool)  # at the start or end of a text
        order = np.argsort(edge, kind="stable")
        inner = len(units) - int(edge.sum())
        encoded = [self._encode_units([units[i] for i in order[:inner]]), *[self._encode_units([units[i]]) for i in order[inner:]]]
        ids = np.concatenate([x[0] for x in encoded])
        lengths, firsts = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        lengths[order] = np.concatenate([x[1] for x in encoded])
        firsts[order] = np.cumsum(lengths[order]) - lengths[order]
        at = np.searchsorted(self.hashes, hashes)
        self.firsts = np.insert(self.firsts, at, self.used + firsts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def _encode_plain(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        units = Words(column, with_space=True)
        hashes, first, place = np.unique(units.hashes(lower=False), return_index=True, return_inverse=True)
        known = np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + (~known).sum() > _KEPT:
            self._forget()
            known[:] = False
        raw = units.raw.tobytes()
        self._learn(hashes[~known], [raw[a:b] for a, b in zip(units.starts[first[~known]], units.ends[first[~known]])])
        at = np.searchsorted(self.hashes, hashes)[place]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.firsts[at] - ends + lengths, lengths) + np.arange(int(lengths.sum()))]
        return ids, np.append(0, ends)[units.bounds]

    def _is_plain(self, text: str | None) -> bool:
        return not text or (_PLAIN.fullmatch(text) is not None and self.special.search(text) is None)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null text has none."""
        out: list[np.ndarray] = []
        for _, part in pieces(column, _PART):
            ids, bounds = self._encode_plain(part.fill_null("")) if all(map(self._is_plain, part.to_pylist())) else (None, None)
            if ids is not None:
                out += [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                continue
            for text in part.to_pylist():
                if self._is_plain(text):
                    ids, bounds = self._encode_plain(pa.array([text or ""]))
                    out.append(ids)
                else:
                    out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
        return out


@cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, with what it remembers."""
    return Encoder(path)
