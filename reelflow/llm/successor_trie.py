"""Counts of n-grams in a compact trie with Elias-Fano levels.

An n-gram comes as one 64-bit number: its context above, its last word in the
low ``WORD_BITS``. The first level holds the contexts, the second their
successors. A successor is the number ``context's place << WORD_BITS | word``,
which rises over the whole level, so one Elias-Fano sequence stores the words
and the pointers from every context to its successors. Beside each successor
stands one byte for its count. All arrays are views of one buffer, which may be
a memory-mapped file.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BITS = 24
#: The counts that one byte can stand for: exact while small, then in steps of a tenth.
COUNTS = np.unique(np.concatenate([[0], np.rint(1.1 ** np.arange(272))]))[:256]


def quantise(counts: np.ndarray) -> np.ndarray:
    """The place in ``COUNTS`` of the largest value up to each of ``counts``."""
    return (np.searchsorted(COUNTS, counts, "right") - 1).astype(np.uint8)


@dataclass
class Level:
    """Rising numbers: the low bits as they are, the rest as one bit per number and one per step."""

    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, numbers: np.ndarray, universe: int) -> "Level":
        low_bits = max(0, (universe // max(1, len(numbers))).bit_length() - 1)
        steps = (universe >> low_bits) + 1
        bits = np.zeros(len(numbers) + steps, np.uint8)
        bits[(numbers >> low_bits) + np.arange(len(numbers))] = 1
        size = np.min_scalar_type((1 << low_bits) - 1)
        return cls(low_bits, (numbers & ((1 << low_bits) - 1)).astype(size), np.packbits(bits))

    def __post_init__(self):
        zeros = np.flatnonzero(np.unpackbits(self.high) == 0)
        #: Numbers before each step of the high part.
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros))]).astype(np.int32)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each of ``numbers``, -1 where the level lacks it."""
        places = np.full(len(numbers), -1)
        step, low = numbers >> self.low_bits, (numbers & ((1 << self.low_bits) - 1)).astype(self.low.dtype)
        left, right = self.starts[step], self.starts[step + 1]
        asked = np.flatnonzero(left < right)
        left, right, low = left[asked], right[asked], low[asked]
        while len(asked):
            middle = (left + right) >> 1
            there = self.low[middle]
            places[asked[there == low]] = middle[there == low]
            left, right = np.where(there < low, middle + 1, left), np.where(there > low, middle, right)
            rest = (there != low) & (left < right)
            asked, left, right, low = asked[rest], left[rest], right[rest], low[rest]
        return places


class SuccessorTrie:
    """Counts of the n-grams ``grams`` (distinct, rising, from ``first`` and below ``first + universe``)."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, first: int = 0, universe: int = 1 << 64):
        self.first = first
        contexts, words = self._split(grams)
        new = np.diff(contexts, prepend=-1) != 0
        own = contexts[new]
        self.contexts = Level.build(own, universe >> WORD_BITS)
        self.successors = Level.build((np.cumsum(new) - 1) << WORD_BITS | words, max(1, len(own)) << WORD_BITS)
        self.counts = quantise(counts)

    def _split(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams = grams - np.uint64(self.first)
        return (grams >> np.uint64(WORD_BITS)).astype(np.int64), (grams & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The byte that stands for the count of each of ``grams``, 0 for one that the trie lacks."""
        contexts, words = self._split(grams)
        found = np.zeros(len(grams), np.uint8)
        place = self.contexts.find(contexts)
        known = np.flatnonzero(place >= 0)
        place = self.successors.find(place[known] << WORD_BITS | words[known])
        found[known[place >= 0]] = self.counts[place[place >= 0]]
        return found
