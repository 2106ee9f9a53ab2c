"""Minimal perfect hashes: n terms to the numbers 0 to n - 1 without gaps.

Each level is a row of bits. A term's hash picks one bit of the first level; if no
other term picks it, the bit is set and the term is placed. The others try the next
level. A term's number is the count of set bits before its own. Terms that were not
there when the hash was built get some number, too, so the terms are stored beside
it, in the order of their numbers, and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LEVELS = 48


def hashes(terms: list[bytes]) -> np.ndarray:
    """64-bit hashes, the same as Spark's ``xxhash64`` of the terms as strings."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def places(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
    """Which of ``size`` bits each hash picks on a level."""
    mixed = hashed + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers stored terms. ``terms`` has them in the order of their numbers, ``words``
    the bits of all levels, and ``level_words`` how many 64-bit words each level has."""

    def __init__(self, level_words: list[int], words: np.ndarray, terms: pa.Array):
        self.level_words, self.words, self.terms = level_words, words, terms
        bits = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(bits) - bits
        # Terms with equal hashes never part. They come last and are found by name.
        placed = int(bits.sum())
        self.same = {term: placed + k for k, term in enumerate(terms[placed:].to_pylist())}

    @classmethod
    def of(cls, terms: list[bytes]) -> PerfectHash:
        """The hash of different terms."""
        rows, order = [], []
        left, hashed = np.arange(len(terms)), hashes(terms)
        while len(left) and len(rows) < LEVELS:
            size = 64 * -(-len(left) * 3 // 128)
            at = places(hashed[left], len(rows), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            row = np.zeros(size, np.uint8)
            row[at[alone]] = 1
            rows.append(np.packbits(row, bitorder="little").view("<u8"))
            order.append(left[alone][np.argsort(at[alone])])
            left = left[~alone]
        words = np.concatenate([np.empty(0, np.uint64), *rows])
        order = np.concatenate([np.empty(0, np.int64), *order, left]).tolist()
        return cls([len(row) for row in rows], words, pa.array([terms[k] for k in order], pa.binary()))

    def numbers(self, terms: list[bytes], hashed: np.ndarray) -> np.ndarray:
        """Each term's number, -1 if it is none of the stored terms."""
        found = np.full(len(terms), -1, np.int64)
        left, first = np.arange(len(terms)), 0
        for level, words in enumerate(self.level_words):
            at = places(hashed[left], level, 64 * words)
            word, bit = self.words[first + (at >> 6)], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[first + (at >> 6)] + below)[hit]
            left, first = left[~hit], first + words
        known = np.flatnonzero(found >= 0)
        stored = self.terms.take(pa.array(found[known]))
        right = pc.equal(stored, pa.array([terms[k] for k in known], pa.binary())).to_numpy(zero_copy_only=False)
        found[known[~right.astype(bool)]] = -1
        if self.same:
            for k in np.flatnonzero(found < 0):
                found[k] = self.same.get(terms[k], -1)
        return found
