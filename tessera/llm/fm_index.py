"""A small FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds every occurrence of word phrases in ``symbols``.

    0 separates stretches and never matches. Separators sort by their position
    and before all words, so the order of suffixes is total. Every fourth
    position, and the first of each stretch, keeps its suffix position.
    """

    STEP = 4

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate([np.zeros(1, np.int64), symbols.astype(np.int64), np.zeros(1, np.int64)])
        n = len(text)
        gaps = text == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, text + gaps.sum())
        length = 1
        while True:  # sort suffixes by prefixes of doubling length
            after = np.full(n, -1, np.int64)
            after[: n - length] = rank[length:]
            after[gaps] = -1
            order = np.lexsort((after, rank))
            change = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
            rank[order] = np.concatenate([[0], np.cumsum(change)])
            if change.all():
                break
            length *= 2
        self.last = text[order - 1]  # the word before each suffix, in suffix order
        counts = np.bincount(text, minlength=int(text.max()) + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        starts = np.zeros(n, bool)
        starts[1:] = gaps[:-1]
        self.sampled = (order % self.STEP == 0) | starts[order] | gaps[order]
        self.position = order - 1  # read only where sampled; positions count from the first given symbol
        self.levels = []
        rest = self.last.copy()
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each word stands before the given row, by one walk down the wavelet levels."""
        start, end = np.zeros_like(end), end.copy()
        for bit, ones, zeros in self.levels:
            up = ((words >> bit) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence; ``phrases`` is a matrix padded on the right."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        found = []
        for step in range(phrases.shape[1]):
            ended = lengths[which] == step
            found.append((which[ended], low[ended], high[ended]))
            which, low, high = which[~ended], low[~ended], high[~ended]
            word = phrases[which, lengths[which] - step - 1]
            known = word < len(self.before) - 1
            which, low, high, word = which[known], low[known], high[known], word[known]
            low = self.before[word] + self.rank(word, low)
            high = self.before[word] + self.rank(word, high)
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        found.append((which, low, high))
        which, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        size = high - low
        phrase = np.repeat(which, size)
        row = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out = np.zeros(len(row), np.int64)
        open_ = np.arange(len(row))
        steps = 0
        while len(open_):
            here = self.sampled[row]
            out[open_[here]] = self.position[row[here]] + steps
            open_, row = open_[~here], row[~here]
            word = self.last[row]
            row = self.before[word] + self.rank(word, row)
            steps += 1
        return out
