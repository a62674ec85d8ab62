"""A full-text index of word numbers: which places a phrase occurs at (FM-index).

The index holds the Burrows-Wheeler transform of its texts in a wavelet tree.
A phrase is looked up from its last word to its first; each word narrows the
range of suffixes that begin with the words so far.  Places come from suffix
positions that are kept for every few words.
"""

from __future__ import annotations

import numpy as np

# Words from one kept suffix position to the next.
SAMPLE_WORDS = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The places of ``symbols`` in the order of what follows them.

    Every text ends with a 0, the last one too.  Each 0 counts as a symbol of
    its own, lower than those of later texts, so no comparison leaves a text.
    """
    places = np.arange(len(symbols))
    ends = np.minimum.accumulate(np.where(symbols == 0, places, len(symbols))[::-1])[::-1]
    bits = max(1, int(symbols.max()).bit_length())
    known = 63 // bits
    keys = np.zeros(len(symbols), np.int64)
    for ahead in range(known):
        keys = keys << bits | symbols[np.minimum(places + ahead, ends)]
    order = np.argsort(keys)
    last = np.flatnonzero(symbols == 0)
    order[:len(last)] = last
    rank = np.empty(len(symbols), np.int64)
    rows, changed = _groups(keys[order], places)
    rank[order] = rows
    rank[last] = places[:len(last)]
    changed[:len(last) + 1] = True
    # Suffixes that agree in the words compared so far are compared by the
    # ranks of what follows these words, which doubles the words each time.
    rows = _undecided(places, changed)
    while len(rows):
        at = order[rows]
        keys = rank[at] << 32 | rank[np.minimum(at + known, ends[at])]
        sorting = np.argsort(keys)
        at = order[rows] = at[sorting]
        rank[at], changed = _groups(keys[sorting], rows)
        rows = _undecided(rows, changed)
        known *= 2
    return order


def _groups(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, the first row of each one's group of equal keys, and where groups begin."""
    changed = np.r_[True, keys[1:] != keys[:-1]]
    return rows[np.maximum.accumulate(np.where(changed, np.arange(len(keys)), 0))], changed


def _undecided(rows: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """The rows of groups of two or more."""
    return rows[~(changed & np.r_[changed[1:], True])]


class WaveletTree:
    """Counts how often a symbol occurs before a place; all places are handled at once.

    Each level holds one bit of every symbol.  Symbols with a 0 go before those
    with a 1 to the next level, and else keep their order.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the next of each symbol, from its place on, lies at the bottom of the tree."""
        for bit, words, before, zeros in self.levels:
            ones = _ones(words, before, places)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at these places, and where they lie at the bottom of the tree."""
        symbols = np.zeros(len(places), np.int64)
        for bit, words, before, zeros in self.levels:
            ones = _ones(words, before, places)
            one = (words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            places = np.where(one, zeros + ones, places - ones)
            symbols |= one << bit
        return symbols, places


def _ones(words: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bits set before each place."""
    word = places >> 6
    below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
    return before[word] + np.bitwise_count(words[word] & below)


class PhraseIndex:
    """Finds phrases in texts of symbols; every text ends with a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.size, self.tree = len(symbols), WaveletTree(before)
        self.known = int(symbols.max())
        # A symbol's suffixes begin where all lower symbols' end.
        first = np.r_[0, np.cumsum(np.bincount(symbols))]
        every = np.arange(self.known + 1)
        self.shift = first[:-1] - self.tree.follow(every, np.zeros(len(every), np.int64))
        # The first word of each text is kept, so no walk leaves its text.
        places = np.arange(len(symbols))
        starts = np.maximum.accumulate(np.where(np.r_[0, symbols[:-1]] == 0, places, 0))
        self.kept = ((places - starts) % SAMPLE_WORDS == 0)[order]
        self.number = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases, as numbers of phrases and places.

        ``phrases`` has a row for each phrase, filled up with -1 at its start.
        Symbols that no text has are higher than all others.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column]
            high[alive[symbols > self.known]] = 0
            more = (symbols >= 0) & (symbols <= self.known)
            rows, symbols = alive[more], symbols[more]
            low[rows] = self.shift[symbols] + self.tree.follow(symbols, low[rows])
            high[rows] = self.shift[symbols] + self.tree.follow(symbols, high[rows])
            alive = rows[low[rows] < high[rows]]
        times = np.maximum(0, high - low)
        found = np.repeat(np.arange(len(phrases)), times)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        return found, self._places(rows)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes begin: walk back to a kept position and add the steps."""
        places, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            kept = self.kept[rows]
            places[walking[kept]] = self.positions[self.number[rows[kept]]] + steps
            walking, rows, steps = walking[~kept], rows[~kept], steps + 1
            symbols, bottom = self.tree.read(rows)
            rows = self.shift[symbols] + bottom
        return places
