"""A compressed full-text index (FM-index) over sequences of word numbers.

The Burrows-Wheeler transform of the text sits in a wavelet matrix: one bit
vector per bit of the word numbers, with counts every 64 bits.  Backward
search extends a pattern to the left one word at a time; all patterns of a
batch take each step together, as array operations.

Suffixes are sorted by their first ``depth`` words only.  That is enough for
patterns up to that length, and sorts in a fixed number of passes.
"""

from __future__ import annotations

import numpy as np


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the keys, from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])) if len(keys) else 0
    return ranks


def _prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` words; equal prefixes share a rank."""
    ranks, reach = text.astype(np.int64), 1
    while reach < depth:
        step = min(reach, depth - reach)  # the two halves may overlap
        later = np.zeros_like(ranks)
        later[:len(ranks) - step] = ranks[step:] + 1
        ranks = _numbered(ranks * (int(ranks.max(initial=0)) + 2) + later)
        reach += step
    return ranks


class _Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Index of ``text``, an array of word numbers from 0; 0 separates sequences."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        ranks = _prefix_ranks(text, depth)
        self.suffixes = np.argsort(ranks, kind="stable")
        ordered = ranks[self.suffixes]
        self.groups = np.flatnonzero(np.diff(ordered, prepend=-1))  # where each distinct prefix begins
        before = text[self.suffixes - 1]  # the last word precedes the first suffix
        self.levels = max(int(text.max(initial=0)).bit_length(), 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.levels))])
        self.matrix, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (before >> level & 1).astype(bool)
            self.matrix.append(_Bits(bits))
            self.zeros.append(len(bits) - int(bits.sum()))
            before = np.concatenate([before[~bits], before[bits]])
        # Where the places of each word begin after the last level.
        self.begins = self._down(np.arange(1 << self.levels), np.zeros(1 << self.levels, np.int64))

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in zip(reversed(range(self.levels)), self.matrix, self.zeros):
            ones = bits.ones(at)
            at = np.where(words >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with one more word each in front."""
        shift = self.smaller[words] - self.begins[words]
        return self._down(words, low) + shift, self._down(words, high) + shift

    def matches(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of every ``text[start:start + length]``.

        A pattern is given up with the one-place range of its tail as soon as
        no other place matches that.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
        open_ = np.arange(len(starts))
        for place in reversed(range(length)):
            low[open_], high[open_] = self.extend(text[starts[open_] + place], low[open_], high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
