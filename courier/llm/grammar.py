"""Grammar compression of token ids: frequent pairs become new symbols, again and again."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BUCKET_BITS = 20


@dataclass
class Grammar:
    """A compressed run of ids.

    Symbols below ``first`` are ids themselves.  Symbol ``first + i`` stands for
    the two symbols ``rules[i]`` and expands to ``lengths[i]`` ids.
    """

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        table = np.concatenate([np.ones(self.first, dtype=np.int64), self.lengths])
        return table[symbols]

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the run; only the symbols that cover them are expanded."""
        lengths = self.symbol_lengths(self.symbols)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, dtype="<u4")
        low = int(np.searchsorted(ends, start, side="right"))
        high = int(np.searchsorted(ends, stop, side="left")) + 1
        ids = self.symbols[low:high].astype("<u4")
        # A rule's two symbols are always older than the rule, so the newest go first.
        while len(nonterminals := np.flatnonzero(ids >= self.first)):
            sizes = np.ones(len(ids), dtype=np.int64)
            sizes[nonterminals] = 2
            places = np.cumsum(sizes) - sizes
            wider = np.empty(int(sizes.sum()), dtype="<u4")
            wider[places] = ids
            pairs = self.rules[ids[nonterminals] - self.first]
            wider[places[nonterminals]] = pairs[:, 0]
            wider[places[nonterminals] + 1] = pairs[:, 1]
            ids = wider
        skipped = int(ends[low] - lengths[low])
        return ids[start - skipped : stop - skipped]


def _frequent_pairs(symbols: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` pairs that occur ``least`` times or more, the most frequent first.

    Returns the pairs, the positions where one of them starts, and which one it
    is there.  All pairs are counted in a table of buckets; in each full bucket
    one pair speaks for it and is counted exactly, and a pair hidden behind it is
    met in a later round.  When no speaker is frequent, the pairs left in full
    buckets are all counted.
    """
    mixed = symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA77)
    buckets = (mixed >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
    full = np.bincount(buckets, minlength=1 << _BUCKET_BITS) >= least
    places = np.flatnonzero(full[buckets])
    buckets = buckets[places]
    keys = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
    speaker = np.zeros(1 << _BUCKET_BITS, dtype=np.uint64)
    speaker[buckets] = keys
    own = speaker[buckets] == keys
    counts = np.bincount(buckets[own], minlength=1 << _BUCKET_BITS)
    if (counts >= least).any():
        places, buckets = places[own], buckets[own]
    else:
        speaker, buckets, counts = np.unique(keys, return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(counts >= least)
    chosen = chosen[np.argsort(-counts[chosen], kind="stable")][:most]
    rank = np.full(len(speaker), -1, dtype=np.int32)
    rank[chosen] = np.arange(len(chosen))
    which = rank[buckets]
    pairs = np.stack([speaker[chosen] >> np.uint64(32), speaker[chosen] & np.uint64(0xFFFFFFFF)], axis=1)
    return pairs.astype("<u4"), places[which >= 0], which[which >= 0]


def compress(ids: np.ndarray, first: int, at_once: int = 4000, least: int = 6) -> Grammar:
    """Replace neighbouring pairs by new symbols until none occurs ``least`` times.

    All ids lie below ``first``.  Each round counts every pair, gives the
    ``at_once`` most frequent ones new symbols, and replaces their occurrences
    from left to right; of two that overlap, the left one is replaced.
    """
    symbols = np.asarray(ids, dtype="<u4")
    rules, lengths = np.zeros((0, 2), dtype="<u4"), np.zeros(0, dtype=np.int64)
    while len(symbols) > 1:
        pairs, places, which = _frequent_pairs(symbols, least, at_once)
        if not len(pairs):
            break
        # Of neighbouring places every second one can be replaced.
        order = np.arange(len(places))
        opens = np.diff(places, prepend=-2) != 1
        even = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        places, which = places[even], which[even]
        known = np.concatenate([np.ones(first, dtype=np.int64), lengths])
        lengths = np.concatenate([lengths, known[pairs[:, 0]] + known[pairs[:, 1]]])
        symbols = symbols.copy()
        symbols[places] = (first + len(rules) + which).astype("<u4")
        keep = np.ones(len(symbols), dtype=bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, pairs])
    return Grammar(first, rules, lengths, symbols)
