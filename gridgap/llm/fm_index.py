"""A compressed full-text index over words, searched backwards for many patterns at once.

The words are numbered, the text's Burrows-Wheeler transform is kept as a
wavelet matrix of packed bits with running counts, and a pattern is extended
word by word to the left. Each step narrows the interval of text positions that
begin with the pattern. Positions are ordered by their next `depth` words only,
which is all that patterns up to that length need.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, in one step per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(size - 1, 1).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Each symbol's occurrences stand together after the last level.
        self.first = np.zeros(size, np.int64)
        changes = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))[: len(symbols)]
        self.first[symbols[changes]] = changes

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before its position."""
        at = positions
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at - self.first[symbols]


def _classes(left: np.ndarray, step: int) -> np.ndarray:
    """Number the pairs of each position's class and the class `step` further on, in sorted order."""
    right = np.zeros_like(left)
    right[: len(left) - step] = left[step:]
    return np.unique(left * (int(left.max(initial=0)) + 1) + right, return_inverse=True)[1]


class FmIndex:
    """Index of a text of word numbers; SEPARATOR ends every passage and the text itself."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        classes, known = text.astype(np.int64), 1
        while 2 * known < depth:
            classes, known = _classes(classes, known), 2 * known
        order = np.argsort(_classes(classes, depth - known), kind="stable")
        size = int(text.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))[:-1]])
        self.transform = WaveletMatrix(text[order - 1], size)
        # Where the interval of each position's next depth - 1 words begins and ends.
        shorter = _classes(classes, depth - 1 - known)[order] if depth - 1 > known else classes[order]
        begins = np.append(True, shorter[1:] != shorter[:-1])
        at = np.arange(len(text))
        self.shorter_low = np.maximum.accumulate(np.where(begins, at, 0))
        ends = np.append(np.flatnonzero(begins)[1:], len(text))
        self.shorter_high = ends[np.cumsum(begins) - 1]

    def extend(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more word on the left; empty (low = high) where none occurs."""
        both = self.transform.rank(np.concatenate([words, words]), np.concatenate([low, high]))
        base = self.smaller[words]
        return base + both[: len(low)], base + both[len(low) :]

    def windows(self, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Interval start of every window of `depth` words in streamed passages, by the window's text position.

        Passage i ends before text position ends[i] and has counts[i] windows. All
        passages are read from the right at the same time: a match at full depth
        gives up its last word and takes the next one on its left. Positions
        where no window starts hold -1; equal windows share their number.
        """
        found = np.full(len(self.text), -1, np.int64)
        by_count = np.argsort(-counts, kind="stable")
        at, counts = ends[by_count], counts[by_count]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.text), np.int64)
        for _ in range(self.depth):
            at = at - 1
            low, high = self.extend(low, high, self.text[at])
        found[at] = low
        for done in range(1, int(counts.max(initial=0))):
            active = int(np.searchsorted(-counts, -done, side="left"))  # passages with more than `done` windows
            at, low = at[:active] - 1, low[:active]
            low, high = self.extend(self.shorter_low[low], self.shorter_high[low], self.text[at])
            found[at] = low
        return found
