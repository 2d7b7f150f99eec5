"""A trigram model in compactly coded trie levels.

The first level holds words, the second the words seen before each of them, the
third the words seen before those pairs. An entry's pointer says where its own
entries begin in the next level. Pointers and word hashes never fall, so both are
split as Elias and Fano do: the low bits are stored as they are, and of the high
bits only where they rise. A search in a level is confined to the stretch between
two pointers of the level above.

Every entry has a smoothed probability, worked out when the trie is built and
stored as 16-bit steps of a logarithm. All arrays lie in one block, which can be
a memory-mapped file.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

_STEP, _LEAST = 1.0 / 2048, -16.0  # of a base-10 logarithm, up to +16


def _coded(values: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((np.log10(values) - _LEAST) / _STEP), 0, 65535).astype(np.uint16)


def _read(codes: np.ndarray) -> np.ndarray:
    return codes * _STEP + _LEAST


def _search(keys: np.ndarray, wanted: np.ndarray, at: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Index of each wanted key within its own sorted stretch [at, last) of ``keys``, or -1."""
    end = last
    while (at < end).any():  # halve all stretches at once
        middle = (at + end) // 2
        above = (at < end) & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
        at, end = np.where(above, middle + 1, at), np.where(above, end, np.where(at < end, middle, end))
    hit = at < last
    hit[hit] = keys[at[hit]] == wanted[hit]
    return np.where(hit, at, -1)


def _pointers(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Low 16 bits of each pointer, and the places where the high bits rise by one."""
    return begins.astype(np.uint16), np.searchsorted(begins >> 16, np.arange(1, (int(begins[-1]) >> 16) + 1)).astype(np.uint32)


def _stretch(pointers: tuple[np.ndarray, np.ndarray], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, rises = pointers
    return tuple(low[k].astype(np.int64) + (np.searchsorted(rises, k, side="right") << 16) for k in (index, index + 1))


class TrigramTrie:
    """Words, the contexts seen before them, and log10 values for each."""

    def __init__(self, bits: int, base: int, arrays: list[np.ndarray]):
        self.bits, self.base, self.arrays = bits, base, arrays
        self.low, self.below, self.word_values, *rest = arrays
        self.to_pairs, (self.pairs, self.pair_values) = tuple(rest[:2]), rest[2:4]
        self.to_triples, (self.triples, self.triple_values) = tuple(rest[4:6]), rest[6:]

    @classmethod
    def build(cls, kinds: np.ndarray, count: np.ndarray, share: np.ndarray, events: tuple[np.ndarray, ...], mix: Callable) -> TrigramTrie:
        """From sorted distinct words ``kinds`` with their counts and shares, and ``events`` (word, one before, two before, n).

        Events are distinct and sorted. ``mix(n3, n2, x)`` adds up the weighted counts of
        a trigram, a pair and a word; with a share as ``x`` it gives the upper part of
        a probability, with 1 the lower part for texts that go on from there.
        """
        word, one, two, n = events
        new_pair = np.r_[True, (word[1:] != word[:-1]) | (one[1:] != one[:-1])][: len(word)]
        first = np.flatnonzero(new_pair)
        together = np.add.reduceat(n, first) if len(first) else n
        parent = np.searchsorted(kinds, word[first])
        pair = np.cumsum(new_pair) - 1
        bits = max(((int(kinds[-1] - kinds[0]) + 1) // len(kinds)).bit_length() - 1, 0) if len(kinds) else 0
        base = int(kinds[0]) if len(kinds) else 0
        high = (kinds - np.uint64(base)) >> np.uint64(bits)
        below = np.searchsorted(high, np.arange((int(high[-1]) if len(kinds) else 0) + 2, dtype=np.uint64)).astype(np.uint32)
        arrays = [
            (kinds - np.uint64(base)) & np.uint64((1 << bits) - 1),
            below,
            np.concatenate([_coded(mix(0, 0, share)), _coded(mix(0, count, 1))]),
            *_pointers(np.searchsorted(parent, np.arange(len(kinds) + 1))),
            one[first],
            np.concatenate([_coded(mix(0, together, share[parent])), _coded(mix(together, count[parent], 1))]),
            *_pointers(np.r_[first, len(word)]),
            two,
            _coded(mix(n, together[pair], share[parent[pair]])),
        ]
        return cls(bits, base, arrays)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Index of each word, or -1."""
        shifted = words - np.uint64(self.base)
        high = shifted >> np.uint64(self.bits)
        inside = (words >= np.uint64(self.base)) & (high < np.uint64(len(self.below) - 1))
        high = np.where(inside, high, np.uint64(0)).astype(np.int64)
        at, end = self.below[high].astype(np.int64), self.below[high + 1].astype(np.int64)
        return _search(self.low, shifted & np.uint64((1 << self.bits) - 1), at, np.where(inside, end, at))

    def look_up(self, words: np.ndarray, one: np.ndarray, two: np.ndarray, unknown: tuple[float, float]) -> tuple[np.ndarray, ...]:
        """Index of each word or -1, and the log10 of the upper part of its probability and of the next word's lower part.

        The longest context that was seen decides; ``unknown`` has both values of words never seen.
        """
        word = self.find(words)
        upper, lower = (np.full(len(words), x) for x in unknown)
        known = np.flatnonzero(word >= 0)
        kinds, pairs = len(self.low), len(self.pairs)
        upper[known], lower[known] = _read(self.word_values[word[known]]), _read(self.word_values[word[known] + kinds])
        pair = _search(self.pairs, one[known], *_stretch(self.to_pairs, word[known]))
        known, pair = known[pair >= 0], pair[pair >= 0]
        upper[known], lower[known] = _read(self.pair_values[pair]), _read(self.pair_values[pair + pairs])
        triple = _search(self.triples, two[known], *_stretch(self.to_triples, pair))
        upper[known[triple >= 0]] = _read(self.triple_values[triple[triple >= 0]])
        return word, upper, lower

    def to_bytes(self) -> bytes:
        """One block: a line that describes the arrays, then the arrays."""
        line = json.dumps({"bits": self.bits, "base": self.base, "arrays": [[a.dtype.str, len(a)] for a in self.arrays]}).encode()
        line += b" " * (7 - len(line) % 8) + b"\n"
        return line + b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in self.arrays)

    @classmethod
    def view(cls, block: np.ndarray) -> TrigramTrie:
        """Read the arrays in place from bytes, such as ``numpy.memmap`` of a file."""
        end = int(np.flatnonzero(block[:4096] == 10)[0]) + 1
        head, at, arrays = json.loads(bytes(block[:end])), end, []
        for kind, n in head["arrays"]:
            size = n * np.dtype(kind).itemsize
            arrays.append(block[at : at + size].view(kind))
            at += size + -size % 8
        return cls(head["bits"], head["base"], arrays)
