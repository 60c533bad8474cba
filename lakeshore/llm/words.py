"""Hashes of words and word shingles for many whole texts at once, in numpy.

A word is a run of bytes other than blanks (space, tab to carriage return);
A to Z count as a to z. Equal words have equal 64-bit hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BLOCK = 1 << 18  # bytes hashed at a time; the arrays for them take many times as much memory
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one-to-one, so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per byte (capitals as small letters), and which bytes are blanks."""
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    blank = np.zeros(256, bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    if not marks:
        blank[:128] = [not chr(c).isalnum() for c in range(128)]
    return mix(codes + np.uint64(1)), blank


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    back = np.uint64(pow(_BASE, -1, 1 << 64))
    up, down = np.full(n, _BASE, np.uint64), np.full(n, back, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_block(data: np.ndarray, marks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of one block; a word never crosses blocks."""
    values, blank = _byte_values(marks)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(len(data), _BLOCK).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(texts: Sequence[str | None], marks: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: the hashes of its words in order, and their first and end bytes. Null counts as empty.

    Without ``marks``, ASCII punctuation parts words like a blank.
    """
    pending: list[bytes] = []

    def finish() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data = np.frombuffer(b"\n".join([*pending, b""]), np.uint8)
        bounds = np.cumsum([0, *(len(t) + 1 for t in pending)])
        blank = _byte_values(marks)[1]
        parts, at = [], 0
        while at < len(data):
            stop = min(at + _BLOCK, len(data))
            while stop < len(data) and not blank[data[stop - 1]]:
                stop += 1
            hashes, starts, ends = _hash_block(data[at:stop], marks)
            parts.append((hashes, starts + at, ends + at))
            at = stop
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
        cuts = np.searchsorted(starts, bounds)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield hashes[a:b], starts[a:b] - bounds[i], ends[a:b] - bounds[i]

    size = 0
    for text in texts:
        pending.append((text or "").encode("utf-8", "replace"))
        size += len(pending[-1])
        if size >= _BLOCK:
            yield from finish()
            pending, size = [], 0
    if pending:
        yield from finish()


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, in order; of the whole sequence if it is shorter, and none if it is empty."""
    if not len(words):
        return words
    k = min(k, len(words))
    total = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        total = mix(total + words[i : len(words) - k + 1 + i])
    return total
