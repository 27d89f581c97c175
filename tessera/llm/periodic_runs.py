"""Stretches of text that repeat the same words over and over, found in a grammar of the text.

A text is first compressed by Re-Pair: the most frequent pair of neighbouring
symbols becomes a new symbol, until no pair occurs twice.  What repeats is then
one rule of the grammar, however often it occurs.  A repeating stretch reaches
across the middle of the smallest rule that holds it, so each rule's middle is
searched once.  What is found there is carried over to every place where the rule
is used, and stretches of one period that belong together are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods below this are tried one by one; longer ones are looked up by this many words.
LOOKUP_WORDS = 6


@dataclass
class Grammar:
    """The symbols left, and the number of the word that each begins with.

    Symbols from ``n_words`` on stand for the pairs in ``rules``, the others for words.
    """

    rules: list[tuple[int, int]]
    rest: np.ndarray
    starts: np.ndarray


def pair_counts(ids: np.ndarray) -> np.ndarray:
    """How often each word number and the next one stand together in the text."""
    _, number, times = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True, return_counts=True)
    return times[number]


def re_pair(ids: np.ndarray, n_words: int, counts: np.ndarray) -> Grammar:
    """The Re-Pair grammar of word numbers below ``n_words``.  Of equally frequent pairs the smallest is replaced first."""
    n, rules = len(ids), []
    symbols = ids.tolist()
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for at in np.flatnonzero(counts > 1).tolist():
        places[symbols[at], symbols[at + 1]].append(at)
    waiting = [(-len(at), pair) for pair, at in places.items()]
    heapify(waiting)
    # Neighbours, where these aren't the next numbers.
    after: dict[int, int] = {}
    before: dict[int, int] = {}
    while waiting:
        claimed, pair = heappop(waiting)
        left, right = pair
        current, end = [], -1
        for at in sorted(places.pop(pair, ())):
            # Places that other rules have changed no longer hold the pair; overlapping ones count once.
            if at >= end and symbols[at] == left and (second := after.get(at, at + 1)) < n and symbols[second] == right:
                current.append(at)
                end = second + 1
        if len(current) < 2:
            continue
        if len(current) < -claimed and waiting and (-len(current), pair) > waiting[0]:
            places[pair] = current
            heappush(waiting, (-len(current), pair))
            continue
        new = n_words + len(rules)
        rules.append(pair)
        touched = set()
        for at in current:
            gone = after.get(at, at + 1)
            follows = after.get(gone, gone + 1)
            symbols[at], symbols[gone], after[at] = new, -1, follows
            if follows < n:
                before[follows] = at
                places[new, symbols[follows]].append(at)
                touched.add((new, symbols[follows]))
            if (previous := before.get(at, at - 1)) >= 0:
                places[symbols[previous], new].append(previous)
                touched.add((symbols[previous], new))
        for pair in touched:
            if len(places[pair]) > 1:
                heappush(waiting, (-len(places[pair]), pair))
    left_over = np.array(symbols, dtype=np.int64) if rules else ids
    starts = np.flatnonzero(left_over >= 0)
    return Grammar(rules, left_over[starts], starts)


class _Search:
    """Finds runs across given positions of one text."""

    def __init__(self, ids: np.ndarray, min_words: int, min_times: int):
        self.ids, self.words, self.min_words, self.min_times = ids, ids.tolist(), min_words, min_times
        self._order: np.ndarray | None = None

    def _repeated(self, at: int, first: int, last: int) -> np.ndarray:
        """Where from ``first`` to ``last`` the ``LOOKUP_WORDS`` words from ``at`` on stand again, by a hash of them."""
        if self._order is None:
            ids = self.ids.astype(np.uint64)
            size = len(ids) - LOOKUP_WORDS + 1
            self._codes = np.zeros(size, dtype=np.uint64)
            for i in range(LOOKUP_WORDS):
                self._codes = self._codes * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + size] + np.uint64(1)
            self._order = np.argsort(self._codes, kind="stable")
            self._sorted = self._codes[self._order]
        code = self._codes[at]
        same = self._order[np.searchsorted(self._sorted, code) : np.searchsorted(self._sorted, code, side="right")]
        return same[np.searchsorted(same, first) : np.searchsorted(same, last, side="right")]

    def _shifts(self, start: int, middle: int, end: int, longest: int) -> Iterator[tuple[int, int]]:
        """Possible periods of runs across ``middle``, with the side that holds at least half of the run.

        What stands on that side next to the middle also stands one period further out.
        """
        size = LOOKUP_WORDS
        for q in range(1, min(size - 1, longest) + 1):
            yield from ((q, -1), (q, 1))
        if longest >= size and middle - size >= start:
            at = middle - size
            other = self._repeated(at, max(start, at - longest), at - size)
            near = other > at - 2 * size
            further = other[~near & (other >= size)]
            if at >= size:
                further = further[self._codes[further - size] == self._codes[at - size]]
            yield from ((at - x, -1) for x in np.concatenate([other[near], further]).tolist())
        if longest >= size and middle + size <= end:
            other = self._repeated(middle, middle + size, min(end - size, middle + longest))
            near = other < middle + 2 * size
            further = other[~near & (other + 2 * size <= len(self.words))]
            if middle + 2 * size <= len(self.words):
                further = further[self._codes[further + size] == self._codes[middle + size]]
            yield from ((x - middle, 1) for x in np.concatenate([other[near], further]).tolist())

    def across(self, start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """Runs (start, end, period) within ``start`` to ``end`` that have words on both sides of ``middle``."""
        words, longest = self.words, (end - start) // self.min_times
        found: list[tuple[int, int, int]] = []
        for q, side in sorted(self._shifts(start, middle, end, longest)):
            if any(q % p == 0 and (middle - a if side < 0 else b - middle) >= q for a, b, p in found):
                continue
            # The words from low to high equal those one period later.
            low = high = middle - q if side < 0 else middle
            if low < start or high + q > end:
                continue
            while high + q < end and words[high] == words[high + q]:
                high += 1
            while low > start and words[low - 1] == words[low - 1 + q]:
                low -= 1
            stop = high + q
            if stop - low >= max(self.min_words, self.min_times * q) and low < middle < stop:
                if not any(q % p == 0 and a <= low and stop <= b for a, b, p in found):
                    found.append((low, stop, q))
        return found


def runs(words: list[int], n_words: int, min_words: int = 6, min_times: int = 4) -> list[tuple[int, int, int]]:
    """Every run (start, end, period), by start and then period.

    A run is a stretch with smallest period ``period`` that no neighbouring word
    extends.  It has at least ``min_words`` words and ``min_times`` periods.
    """
    if len(words) < max(min_words, min_times):
        return []
    ids = np.array(words, dtype=np.int64)
    counts = pair_counts(ids)
    # The pair of words at a run's middle occurs in nearly every one of its periods.
    frequent = counts >= min_times - 1
    if not frequent.any():
        return []
    grammar = re_pair(ids, n_words, counts)
    sizes = [1] * n_words
    for left, right in grammar.rules:
        sizes.append(sizes[left] + sizes[right])
    search = _Search(ids, min_words, min_times)

    found: set[tuple[int, int, int]] = set()
    middles = grammar.starts[1:]
    for middle in middles[frequent[middles - 1]].tolist():
        found.update(search.across(0, middle, len(words)))
    places: dict[int, list[int]] = defaultdict(list)
    ruled = grammar.rest >= n_words
    for symbol, at in zip(grammar.rest[ruled].tolist(), grammar.starts[ruled].tolist()):
        places[symbol].append(at)
    for rule in range(len(grammar.rules) - 1, -1, -1):
        left, right = grammar.rules[rule]
        used = places.pop(n_words + rule)
        start, size = used[0], sizes[n_words + rule]
        if frequent[start + sizes[left] - 1] and size >= min_words:
            for low, stop, q in search.across(start, start + sizes[left], start + size):
                found.update((low - start + at, stop - start + at, q) for at in used)
        if left >= n_words:
            places[left].extend(used)
        if right >= n_words:
            places[right].extend(at + sizes[left] for at in used)
    return _merged(found)


def _merged(found: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs without those that are part of a longer one with the same period."""
    whole: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start, end, period in sorted(found, key=lambda r: (r[2], r[0], -r[1])):
        of_period = whole[period]
        if of_period and start + period <= of_period[-1][1]:
            of_period[-1] = (of_period[-1][0], max(end, of_period[-1][1]))
        else:
            of_period.append((start, end))
    return sorted((start, end, period) for period, ends in whole.items() for start, end in ends)


def _collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words that no run holds after its first period."""
    if not found:
        return b" ".join(words).decode("utf-8")
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, end, period in found:
        edges[start + period] += 1
        edges[end] -= 1
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()]).decode("utf-8")


def repeated_stretches(text: Column, min_words: int = 6, min_times: int = 4) -> Column:
    """A struct column with the ``runs`` of whole texts and the ``collapsed`` text, in which each run is cut to its first period.

    Each run has ``start`` (word number from 0), ``length`` and ``period`` in
    words; runs are in order of start, then period.  Words are split at ASCII
    white space and joined by one space.  Null and wordless texts have no runs
    and collapse to an empty text.
    """

    @F.pandas_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()
                numbers: dict[bytes, int] = defaultdict(count().__next__)
                ids = list(map(numbers.__getitem__, words))
                found = runs(ids, len(numbers), min_words, min_times)
                rows.append(([{"start": a, "length": b - a, "period": q} for a, b, q in found], _collapsed(words, found)))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text)
