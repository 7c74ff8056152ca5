"""An FM-index over word numbers: suffix order, Burrows-Wheeler transform, wavelet ranks."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Each 0 ends a stretch and sorts by its position, so comparisons end there.
    """
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
    length, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - length] = rank[length:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, np.int64)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        length *= 2


class WaveletRanks:
    """Counts of a number among the first i values of a sequence, for many (number, i) at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, number: np.ndarray, i: np.ndarray) -> np.ndarray:
        low = np.zeros_like(i)
        for bit, before, zeros in self.levels:
            one = (number >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            i = np.where(one, zeros + before[i], i - before[i])
        return i - low


class FMIndex:
    """Finds phrases in a sequence of numbers from 1 on, in which 0 separates stretches.

    The sequence starts and ends with 0.  Positions divisible by ``every`` and
    those after a separator are sampled; others are reached by stepping back.
    """

    def __init__(self, text: np.ndarray, every: int = 8):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, max(1, int(text.max(initial=0)).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max(initial=0)) + 1))])
        self.sampled = (order % every == 0) | (self.last == 0)
        self.place = np.where(self.sampled, order, -1)

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows of suffixes that begin with each phrase (one a line, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((column < lengths) & (low < high))
            number = phrases[on, column]
            known = number < len(self.smaller) - 1
            high[on[~known]] = low[on[~known]]
            on, number = on[known], number[known]
            low[on] = self.smaller[number] + self.ranks.rank(number, low[on])
            high[on] = self.smaller[number] + self.ranks.rank(number, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            number = self.last[rows[on]]
            rows[on] = self.smaller[number] + self.ranks.rank(number, rows[on])
            steps[on] += 1
        return self.place[rows] + steps
