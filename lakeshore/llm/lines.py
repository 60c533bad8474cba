"""Removal of blocks of lines that an earlier document already has.

A block is a run of neighbouring lines of a least length in all, so verse, lists
and code count as well as long lines. Each document is cut into the shortest such
runs from and up to each of its lines; every common block is made up of them. A
run goes from all documents but the first that has it, wherever it stands there,
so the work grows with the number of lines, not with pairs of documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.llm.words import mix

LEAST_CHARS = 20  # shorter common blocks are left alone
_BASE = 0x9E3779B97F4A7C15


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal lines, rising in both lists.

    Lines that occur once on both sides are the anchors; equal lines next to
    them are added, and the gaps between them are aligned the same way.
    """
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and in_b.get(line) == 1}
        # longest rising run of the anchors' places in a, in the order of b
        ends: list[int] = []
        tops: list[tuple[int, int, tuple | None]] = []
        for j in range(b0, b1):
            i = where.get(b[j])
            if i is not None:
                at = bisect_left(ends, i)
                chain = (i, j, tops[at - 1] if at else None)
                ends[at : at + 1], tops[at : at + 1] = [i], [chain]
        chain = tops[-1] if tops else None
        if not chain:
            continue
        stop = (a1, b1)
        while chain:
            i, j, chain = chain
            found.append((i, j))
            gaps.append((i + 1, stop[0], j + 1, stop[1]))
            stop = (i, j)
        gaps.append((a0, stop[0], b0, stop[1]))
    return sorted(found)


def shortest_runs(lines: np.ndarray, sizes: np.ndarray, least: int = LEAST_CHARS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and stop of the shortest runs of ``least`` characters or more from each line on and back from each line."""
    count, total = len(lines), np.concatenate([[0], np.cumsum(sizes)])
    stops = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    onward, back = np.flatnonzero(stops <= count), np.flatnonzero(starts >= 0)
    spans = np.unique(np.concatenate([onward * (count + 1) + stops[onward], starts[back] * (count + 1) + back + 1]))
    start, stop = np.divmod(spans, count + 1)
    up, down = (np.cumprod(np.full(count + 1, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lines.view(np.uint64)) * up[:-1])])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64)).view(np.int64), start, stop


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated blocks of lines taken out of the later documents; adds n_lines and n_removed.

    Later means a larger key. The first document with a block always keeps it.
    Texts are compared as they come in. A null text stays null with 0 lines;
    rows with a null key and rows that share a key are not compared with each
    other. Columns named n_lines or n_removed are replaced.
    """
    lines = F.split(text, "\n", -1)
    listed = docs.where(F.col(key).isNotNull() & (F.length(text) >= least)).select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"), F.transform(lines, lambda line: F.length(line)).alias("sizes"),
    )

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shortest_runs(np.asarray(a, np.int64), np.asarray(s, np.int64), least) for a, s in zip(frame["lines"], frame["sizes"])]
            if found:
                run, start, stop = (np.concatenate(x) for x in zip(*found))
                each = frame[["key", "text_hash"]].iloc[np.repeat(np.arange(len(found)), [len(f[0]) for f in found])]
                yield each.assign(run=run, start=start, stop=stop)

    kind = listed.schema["key"].dataType.simpleString()
    spots = staged(listed.mapInPandas(runs, f"key {kind}, text_hash long, run long, start int, stop int"), "lines")
    first = spots.groupBy("run").agg(F.min("key").alias("early"), F.max("key").alias("last")).where("early <> last")

    @F.pandas_udf("array<int>")
    def covered(starts: pd.Series, stops: pd.Series) -> pd.Series:
        def lines_of(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            size = stop.max() + 1
            return np.flatnonzero(np.cumsum(np.bincount(start, minlength=size) - np.bincount(stop, minlength=size)) > 0)

        return pd.Series([lines_of(a, b) for a, b in zip(starts, stops)])

    gone = spots.join(first, "run").where("key <> early").groupBy(F.col("key").alias("late"), "text_hash")
    gone = gone.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    gone = staged(gone.select("late", "text_hash", covered("starts", "stops").alias("_gone")), "lines")

    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    marked = docs.select(*columns, F.xxhash64(text).alias("_text_hash"))
    joined = marked.join(gone, (marked[key] == gone["late"]) & (marked["_text_hash"] == gone["text_hash"]), "left")
    parts = F.split(F.col(text), "\n", -1)
    kept = F.array_join(F.filter(parts, lambda line, at: ~F.array_contains("_gone", at)), "\n")
    new = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)
    return joined.select(
        *[new.alias(c) if c == text else F.col(c) for c in columns],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("n_removed"),
    )
