"""Periodic runs of words: stretches that repeat the same few words over and over.

Two equal passages of a document that differ in the word before and the word
behind them are a maximal pair. If their distance p is at most a third of
their length, they overlap, and together they are exactly one run of period p
and at least four repeats, which cannot be extended. So the runs are read off
the maximal pairs: the document's suffixes are sorted, the passages they share
form a tree of intervals, and its nodes are joined from the longest passages up.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

REPEATS = 4  # times a run repeats its period, at least
LEAST_WORDS = 6  # words of a run, at least
_SHARED = LEAST_WORDS - 1  # words that the two passages of any such run share, at least
_TOGETHER = 500_000  # words of short documents whose suffixes are sorted in one go


def _first_ranks(symbols: np.ndarray) -> np.ndarray:
    """How many symbols are smaller than each; the end of the text ranks before all."""
    _, which, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    return np.append(np.cumsum(np.r_[0, counts[:-1]])[which], -1).astype(np.int32)


def sorted_suffixes(symbols: np.ndarray, shared: int = _SHARED) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share at least ``shared`` symbols with another one, sorted, and what each shares with the one before.

    Sorts by the first 1, 2, 4, ... symbols; each step looks only at suffixes
    that still tie. Suffixes that share less than ``shared`` symbols with their
    neighbour count as sharing none.
    """
    n = len(symbols)
    ranks = [_first_ranks(symbols)]  # of every suffix by its first 1, 2, 4, ... symbols
    tied = kept = np.arange(n)
    while len(tied):
        last, width = ranks[-1], 1 << (len(ranks) - 1)
        tied = tied[np.bincount(last[tied], minlength=n)[last[tied]] > 1]
        if width <= shared:
            kept = tied
        behind = last[np.minimum(tied + width, n)]
        order = np.lexsort((behind, last[tied]))
        first, second = last[tied][order], behind[order]
        group = np.r_[True, first[1:] != first[:-1]][: len(order)]
        part = group | np.r_[True, second[1:] != second[:-1]][: len(order)]
        # a part of a group ranks by how many suffixes of the group come before it
        at = np.arange(len(order))
        ahead = np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        refined = last.copy()
        refined[tied[order]] = first + ahead
        ranks.append(refined)
    order = kept[np.argsort(ranks[-1][kept])]
    common = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    for level in reversed(range(len(ranks))):
        same = (a < n) & (b < n) & (ranks[level][a] == ranks[level][b])
        step = same.astype(np.int64) << level
        common[1:] += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    return order, np.where(common >= shared, common, 0)


def periodic_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start and period; the period is the smallest.

    Every node of the interval tree lists the places of one shared passage in
    order, each in the class of its left symbol. Where two nodes join, places of
    different classes are maximal pairs. Of those a run makes, the one with its
    smallest period stands side by side in the joined list, as the passage would
    otherwise repeat at a smaller distance still; so neighbours are enough.
    """
    order, common = sorted_suffixes(symbols)
    left = np.r_[-1, symbols[:-1]].tolist()
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], shared: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        reach = shared // (REPEATS - 1)
        for place in few:
            i = bisect(many, place)
            for near in many[max(i - 1, 0) : i + 1]:
                period = abs(place - near)
                if period <= reach and left[place] != left[near] and shared + period >= LEAST_WORDS:
                    run = (min(place, near), shared + period)
                    found[run] = min(found.get(run, period), period)
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    nodes: list[tuple[int, list[int]]] = [(0, [])]  # open intervals: what their suffixes share, and their places
    for place, shared in zip(order.tolist(), [*common[1:].tolist(), 0]):
        node = [place]
        while nodes[-1][0] > shared:
            inner, places = nodes.pop()
            node = join(places, node, inner)
        if not shared:
            continue
        if nodes[-1][0] == shared:
            node = join(nodes.pop()[1], node, shared)
        nodes.append((shared, node))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as words. Equal words of different texts count as different."""
    number = count()
    symbols = [list(map(defaultdict(number.__next__).__getitem__, words)) for words in texts]
    starts = np.cumsum([0, *map(len, texts)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in periodic_runs(np.array(list(chain.from_iterable(symbols)), np.int64)):
        i = int(np.searchsorted(starts, start, "right")) - 1
        runs[i].append((start - int(starts[i]), length, period))
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by a blank, of each run only the first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, kept)).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to the ``keep`` columns (all but the text by default).

    ``runs`` lists every run of a whole text as start (word number from 0),
    length and period in words; ``collapsed`` is the text with each run cut to
    its first period, words joined by one blank. A word is a run of characters
    other than ASCII blanks. A null or blank text has no runs and collapses to
    an empty text. Columns of ``docs`` that already have these names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed") and (keep or c != text)]
    runs_type = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
    shape = docs.select(*keep).schema.add("runs", runs_type).add("collapsed", "string")

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [(t or "").encode("utf-8", "replace").split() for t in frame["_text"]]
            size = np.cumsum([len(w) for w in words]) // _TOGETHER
            runs = list(chain.from_iterable(_runs_of_texts(words[a:b]) for a, b in pairwise([0, *np.flatnonzero(np.diff(size)) + 1, len(words)])))
            named = [[{"start": a, "length": b, "period": c} for a, b, c in found] for found in runs]
            yield frame.drop(columns="_text").assign(runs=named, collapsed=list(map(without_repeats, words, runs)))

    return docs.select(*keep, F.col(text).alias("_text")).mapInPandas(find, shape)
