"""Removal of long byte strings that an earlier document has, by suffix arrays.

Two copies of a string of ``length`` bytes hold the same anchor: the short
substring with the smallest hash in it. Stretches of text around anchors that
occur more than once are dealt out by anchor, so equal strings always meet in a
shard. They travel packed, many in a row. Each shard sorts its suffixes by rank
refinement (the order of the first 2h bytes follows from the ranks for h bytes, at
the place and h further on), finds which have ``length`` bytes in common, and names
the first document of each. It does so for some anchors at a time, so that the time
for a byte does not depend on the size of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.llm.words import mix

LENGTH = 50
_GRAM = 24  # bytes of an anchor, a multiple of 4; long enough to repeat seldom by chance
_FILTER_BITS = 26
_GROUPS = 256
_CHUNK = 1 << 20
_DEALT = 1 << 24  # bytes of texts whose stretches are packed together, about
_SHARD = 500_000  # stretches of a shard, at most about
_SORTED = 1 << 17  # bytes whose suffixes are sorted at a time, about
_PACKED = "shard int, n int, size long, packed binary"


def _joined(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """UTF-8 bytes of whole texts, some at a time: the bytes, the texts' bounds and which rows they are."""
    first, pending, size = 0, [], 0
    for i, text in enumerate(texts):
        pending.append((text or "").encode("utf-8", "replace"))
        size += len(pending[-1])
        if size >= _CHUNK or i == len(texts) - 1:
            yield np.frombuffer(b"".join(pending), np.uint8), np.cumsum([0, *map(len, pending)]), slice(first, i + 1)
            first, pending, size = i + 1, [], 0


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a string of ``length`` bytes within one text: the start, and the hash of its anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    grams = np.zeros(len(data) - _GRAM + 1, np.uint64)
    word = data[: len(data) - 3].astype(np.uint32)
    for i in (1, 2, 3):
        word |= data[i : len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    for i, odd in zip(range(0, _GRAM, 4), mix(np.arange(1, _GRAM, 4, dtype=np.uint64)) | np.uint64(1)):
        grams += word[i : i + len(grams)].astype(np.uint64) * odd
    least = mix(grams)
    window, width = length - _GRAM + 1, 1
    while width < window:  # minimum over the window, doubling its width
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(data) + 1, bool)
    for a, b in zip(bounds, bounds[1:]):
        inside[a : max(a, b - length + 1)] = True
    starts = np.flatnonzero(inside[:n])
    return starts, (mix(least[starts]) >> np.uint64(32)).astype(np.uint32)  # spread again: minima crowd near 0


def _repeated_anchors(rows: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """A bit table of fixed size with the anchors that occur in more than one stretch, and about how many stretches there are."""

    def local(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            once, again = [], []
            for data, bounds, _ in _joined(frame["text"]):
                starts, anchor = _anchors(data, bounds, length)
                fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(anchor)]
                once.append(anchor[fresh])
            found, counts = np.unique(np.concatenate(once), return_counts=True) if once else (np.empty(0, np.uint32), np.empty(0))
            again = found[counts > 1]
            cuts = np.arange(1, _GROUPS, dtype=np.uint64) << np.uint64(24)
            yield pd.DataFrame({
                "part": range(_GROUPS),
                "once": [x.tobytes() for x in np.split(found, np.searchsorted(found, cuts))],
                "again": [x.tobytes() for x in np.split(again, np.searchsorted(again, cuts))],
            })

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        found, counts = np.unique(np.frombuffer(b"".join(group["once"]), np.uint32), return_counts=True)
        repeated = np.concatenate([found[counts > 1], np.frombuffer(b"".join(group["again"]), np.uint32)])
        bits = np.zeros(1 << (_FILTER_BITS - 8), bool)
        bits[(repeated & np.uint32(0xFFFFFF)) >> np.uint32(32 - _FILTER_BITS)] = True
        return pd.DataFrame({"part": [group["part"].iloc[0]], "bits": [np.packbits(bits).tobytes()], "n": [group["once"].map(len).sum() // 4]})

    parts = rows.select("text").mapInPandas(local, "part int, once binary, again binary").groupBy("part").applyInPandas(merge, "part int, bits binary, n long")
    found = parts.toPandas()
    table = dict(zip(found["part"], found["bits"]))
    bits = b"".join(bytes(table.get(i, bytes(1 << (_FILTER_BITS - 11)))) for i in range(_GROUPS))
    return np.frombuffer(bits, np.uint8), int(found["n"].sum())


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes (8 or more); equal strings have equal ranks."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    known, bits = 8, len(data).bit_length()
    while True:
        order = np.argsort(key)
        new = np.zeros(len(key) + length, np.uint64)
        new[order] = np.cumsum(np.r_[False, np.diff(key[order]) != 0])
        if known == length:
            return new[: len(key)]
        # as many ranks side by side as a number holds; the last one may overlap the one before
        reach = min(length, known * (64 // bits))
        key = new[: len(data)]
        for at in [*range(known, reach - known, known), reach - known]:
            key = (key << np.uint64(bits)) | new[at : at + len(data)]
        known = reach


def _pack(shard: np.ndarray, part: np.ndarray, keys: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
    """Stretches as one compressed row for each shard; ``part`` is a number below 256 that depends on the anchor."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0, True])
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        which = order[a:b]
        chosen = [texts[i] for i in which.tolist()]
        raw = b"".join([
            np.diff(keys[which], prepend=0).astype("<i8").tobytes(), starts[which].astype("<i8").tobytes(),
            np.array(list(map(len, chosen)), "<i8").tobytes(), part[which].astype(np.uint8).tobytes(), *chosen,
        ])
        rows.append((shard[order[a]], len(which), len(raw), pa.compress(raw, codec="zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["shard", "n", "size", "packed"])


def _unpack(n: int, size: int, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Keys, starts, parts and texts of one packed row."""
    raw = pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True)
    keys, starts, sizes = np.frombuffer(raw, "<i8", 3 * n).reshape(3, n)
    ends = (25 * n + np.cumsum(sizes)).tolist()
    return np.cumsum(keys), starts, np.frombuffer(raw, np.uint8, n, 24 * n), [raw[a:b] for a, b in zip([25 * n, *ends], ends)]


def _earlier_spans(texts: list[bytes], earliest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (text, start, end) of different texts whose strings of ``length`` bytes are in one with a smaller ``earliest``."""
    sizes = np.array(list(map(len, texts)))
    ranks = _ranks(np.frombuffer(b"".join(texts), np.uint8), length)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    rank = ranks[np.repeat(np.cumsum(sizes) - sizes, counts) + offset].astype(np.int64)
    first = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, rank, earliest[owner])
    hit = first[rank] < earliest[owner]
    owner, offset = owner[hit], offset[hit]
    new = np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)][: len(owner)]
    last = np.r_[new[1:], True][: len(owner)]
    return owner[new], offset[new], offset[last] + length


def _shard_spans(length: int):
    def spans(group: pd.DataFrame) -> pd.DataFrame:
        """Stretches of a shard whose strings of ``length`` bytes have an earlier document, as (key, start, end)."""
        found = [_unpack(*row) for row in group[["n", "size", "packed"]].itertuples(index=False, name=None)]
        keys, starts, parts = (np.concatenate([f[i] for f in found]) for i in range(3))
        codes, texts = pd.factorize(np.array([t for f in found for t in f[3]], object))
        sizes = np.array(list(map(len, texts)))
        earliest = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(earliest, codes, keys)
        part = np.zeros(len(texts), np.uint8)
        part[codes] = parts
        # equal strings have equal anchors, so they are in the same part
        order = np.argsort(part, kind="stable")
        before = np.cumsum(sizes[order]) // _SORTED
        ends = np.flatnonzero(np.r_[np.diff(part[order]) != 0, True]) + 1
        ends = ends[np.r_[np.diff(before[ends - 1]) != 0, True]]
        pieces = []
        for a, b in zip([0, *ends], ends):
            which = order[a:b]
            owner, begin, end = _earlier_spans([texts[i] for i in which.tolist()], earliest[which], length)
            pieces.append((which[owner], begin, end))
        owner, begin, end = (np.concatenate(p) for p in zip(*pieces))
        # an equal stretch in an earlier document covers all of a later one
        later = keys > earliest[codes]
        rows = np.flatnonzero(~later)
        by_owner = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(texts))
        each = counts[codes[rows]]
        at = np.repeat((np.cumsum(counts) - counts)[codes[rows]] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        at, rows = by_owner[at], np.repeat(rows, each)
        return pd.DataFrame({
            "key": np.r_[keys[later], keys[rows]],
            "start": np.r_[starts[later], starts[rows] + begin[at]],
            "end": np.r_[starts[later] + sizes[codes[later]], starts[rows] + end[at]],
        })

    return spans


def dealt_stretches(rows: DataFrame, length: int) -> DataFrame:
    """Stretches of the texts of ``rows`` (key, text) that may hold repeated strings, packed and dealt to shards by anchor."""
    bits, stretches = _repeated_anchors(rows, length)
    table = rows.sparkSession.sparkContext.broadcast(bits)
    shards = max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), stretches // _SHARD)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeated = np.unpackbits(table.value).view(bool)

        def finish() -> pd.DataFrame:
            keys, starts, anchors = (np.concatenate([h[i] for h in held]) for i in range(3))
            place = anchors.astype(np.uint64) * np.uint64(shards)
            shard, part = (place >> np.uint64(32)).astype(np.int32), (place >> np.uint64(24)).astype(np.uint8)
            return _pack(shard, part, keys, starts, [t for h in held for t in h[3]])

        for frame in frames:
            held, size = [], 0
            for data, bounds, rows_held in _joined(frame["text"]):
                starts, anchor = _anchors(data, bounds, length)
                hit = repeated[anchor >> np.uint32(32 - _FILTER_BITS)]
                starts, anchor = starts[hit], anchor[hit]
                if not len(starts):
                    continue
                new = np.r_[True, (np.diff(starts) != 1) | (np.diff(anchor.astype(np.int64)) != 0)]
                first, last = starts[new], starts[np.r_[new[1:], True]] + length
                owner = np.searchsorted(bounds, first, side="right") - 1
                whole = data.tobytes()
                texts = [whole[a:b] for a, b in zip(first.tolist(), last.tolist())]
                held.append((frame["key"].to_numpy()[rows_held][owner], first - bounds[owner], anchor[new], texts))
                size += len(whole)
                if size >= _DEALT:
                    yield finish()
                    held, size = [], 0
            if held:
                yield finish()

    return rows.select("key", "text").mapInPandas(deal, _PACKED)


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts in a document with a smaller key.

    Returns the key, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``. Strings never cross documents and are judged
    on the input. Null counts as an empty text. Rows with a null key stay whole;
    rows that share a key are one document to each other, so they remove nothing
    from one another. The key must be a whole number.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    known = rows.where("key IS NOT NULL")
    spans = dealt_stretches(known, length).groupBy("shard").applyInPandas(_shard_spans(length), "key long, start long, end long")
    spans = staged(spans, "substrings")
    by_key = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for name, body, starts, ends in frame[["key", "text", "starts", "ends"]].itertuples(index=False):
                data = (body or "").encode("utf-8", "replace")
                kept, at, removed, pieces = [], 0, 0, 0
                if starts is not None:
                    starts, ends = np.sort(starts), np.sort(ends)
                    fresh = np.r_[True, starts[1:] > ends[:-1]]
                    for a, b in zip(starts[fresh].tolist(), np.minimum(ends[np.r_[fresh[1:], True]], len(data)).tolist()):
                        if a < b:
                            kept.append(data[at:a])
                            at, removed, pieces = b, removed + b - a, pieces + 1
                out.append((b"".join([*kept, data[at:]]), len(data), removed, pieces))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"]).assign(key=frame["key"].array)

    joined = rows.join(by_key, "key", "left").select("key", "text", "starts", "ends")
    return joined.mapInPandas(cut, "kept binary, n_bytes long, n_removed long, n_spans long, key long").withColumnRenamed("key", key)
