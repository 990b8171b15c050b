"""An FM-index over word numbers, in numpy; every operation works on whole arrays of queries.

Symbol ``OTHER`` stands for a word that no pattern holds and for the end of a text. It never matches,
so each such place counts as a symbol of its own: suffixes are only compared up to the next one, and a
walk back through the text never has to cross one.
"""

from __future__ import annotations

import numpy as np

OTHER = 0


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in ascending order, by prefix doubling over suffixes still tied."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]) | (ordered[1:] == OTHER)])
    sizes = np.diff(np.r_[first, n])
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    step = 1
    while len(tied):
        key = rank[tied] * n + rank[tied + step]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        group = rank[tied]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[new, len(tied)])
        group_start = np.flatnonzero(new_group)[np.cumsum(new_group) - 1]
        rank[tied] = group + np.repeat(new, sizes) - group_start
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Finds word sequences in ``symbols`` (which must end with ``OTHER``)."""

    def __init__(self, symbols: np.ndarray, sample: int = 32) -> None:
        order = suffix_order(symbols)
        last = symbols[order - 1]
        counts = np.bincount(symbols)
        self.before = np.cumsum(counts) - counts
        # Kept suffix positions: every sample-th one, and all that no walk back may pass.
        known = (order % sample == 0) | (last == OTHER)
        self.known, self.known_before = known, np.cumsum(known) - known
        self.places = order[known]
        self.levels = []  # wavelet matrix of the symbols before each suffix: bits, and zeros before each place
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            zeros_before = np.zeros(len(last) + 1, np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, ones, zeros_before))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``place`` entries before the suffixes."""
        start = np.zeros_like(place)
        for bit, _, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and text place of every occurrence; rows are right-aligned, padded with -1 on the left."""
        number = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.known), np.int64)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[number, column]
            used = (symbol >= 0) & (symbol < len(self.before))
            ended = symbol < 0
            low, high, number, symbol = (x[used | ended] for x in (low, high, number, symbol))
            move = symbol >= 0
            low[move] = self.before[symbol[move]] + self._rank(symbol[move], low[move])
            high[move] = self.before[symbol[move]] + self._rank(symbol[move], high[move])
            some = low < high
            low, high, number = low[some], high[some], number[some]
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(number, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of suffixes, walking back to the nearest kept position."""
        out, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            known = self.known[rows]
            out[walking[known]] = self.places[self.known_before[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            symbol, place, start = np.zeros_like(rows), rows, np.zeros_like(rows)
            for bit, ones, zeros in self.levels:
                one = ones[place]
                symbol |= one.astype(np.int64) << bit
                start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
                place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
            rows = self.before[symbol] + place - start
            steps += 1
        return out
