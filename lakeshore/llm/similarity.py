"""Exact Jaccard similarity join of documents on their sets of word shingles.

Two filters on token orders find the candidates, and a pair must pass both:

1. *Several orders at once.* All possible shingles are dealt into blocks, more of
   them than two similar sets can have differences. So some block holds the same
   shingles in both, and the sets then share its leading shingle under every
   order. One join key joins the leading shingles under eight random orders, so
   the orders are intersected before any pair exists. A set needs only as many
   keys as it may have differences, and one more; it keeps those of its fullest blocks.
2. *Rarest first.* Sets with a partner by the first filter are sorted by how many of
   them hold each shingle. Similar sets share one of their first few shingles,
   and few shingles come before it in either. Edited passages are rare and come
   first, so copies with too many edits drop out without being compared.
   Shingles are told apart by 32 bits here: sets that are similar stay so when some
   of their shingles are taken for one, so no pair is lost.

Each set also has a sketch: 256 bits, each telling whether an odd number of its
shingles fall there. Every difference of two sets flips one bit, so sets whose sketches
differ in more bits than similar sets can have differences are never paired.

Documents with equal sets form one class, and only classes are compared. Among
the classes that share a prefix shingle, all are compared with one of them, the
pivot: the one with the fewest rarer shingles, which is the original of its copies
if that is there. Pairs that this already connects need no further look; every other pair
that passes the filters is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakeshore.llm.common import connected, discard, rows_of, staged
from lakeshore.llm.words import mix, shingle_hashes, word_hashes

_ORDERS = 8
_SPARE = 1.2  # blocks for each difference that two similar sets can have
_CHUNK = 1 << 17  # shingles handled at a time
_SLICES = 3  # parts of a large table that are shuffled one after another
_SKETCH = ["s0", "s1", "s2", "s3"]  # columns of 64 bits each
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _size_bands(percent: int) -> np.ndarray:
    """Largest set size of each band, from 0; similar sets are in the same band or in neighbouring ones."""
    ends = [0]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


def _block_keys(sets: list[np.ndarray], percent: int, bands: np.ndarray) -> list[np.ndarray]:
    """Join keys of non-empty sorted sets; any two similar enough have one in common."""
    sizes = np.array(list(map(len, sets)))
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    keys, owners = [], []
    for step in (0, 1):
        band = np.searchsorted(bands, sizes) + step
        largest = bands[band]
        blocks = ((100 - percent) * 2 * largest // (100 + percent) * _SPARE).astype(np.uint64) + np.uint64(1)
        differences = (sizes + np.minimum(largest, sizes * 100 // percent)) * (100 - percent) // (100 + percent)
        block = ((shingles >> np.uint64(32)) * blocks[owner]) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])]))
        whose, held = owner[starts], np.diff(np.append(starts, len(shingles)))
        name = mix(block[starts] + (band[whose].astype(np.uint64) << np.uint64(40)))
        for i in range(_ORDERS):
            name = mix(name + np.minimum.reduceat(shingles * (_SECOND * np.uint64(2 * i + 1)), starts))
        # the fullest blocks first; equal blocks have equal names, so that all sets agree on the order
        order = np.lexsort((name, -held, whose))
        first = np.searchsorted(whose, np.arange(len(sets)))
        kept = order[np.arange(len(order)) - first[whose] <= differences[whose]]
        keys.append(name[kept])
        owners.append(whose[kept])
        # sets with too few filled blocks may differ in each of them; a plain prefix finds their partners
        for i in np.flatnonzero(np.bincount(whose, minlength=len(sets)) <= differences):
            prefix = sets[i][: sizes[i] - _needed(sizes[i], percent) + 1]
            keys.append(mix(prefix + _SECOND))
            owners.append(np.full(len(prefix), i))
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.split(keys[order], np.cumsum(np.bincount(owners, minlength=len(sets)))[:-1])


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any set similar enough to it."""
    return -(-percent * n // 100)


def _class_name(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([shingles.sum(), mix(shingles ^ _SECOND).sum()], np.uint64).tobytes()


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: key, text_hash, n (size of its shingle set), class (equal for equal sets, null if empty) and its join keys."""
    shape = docs.select("key", "text_hash").schema.add("n", "long").add("class", "binary").add("keys", ArrayType(LongType()))
    bands = _size_bands(percent)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finish() -> pd.DataFrame:
            filled = [s for s in sets if len(s)]
            keys = iter(_block_keys(filled, percent, bands) if filled else [])
            rows = frame.iloc[at - len(sets) : at]
            return pd.DataFrame({
                "key": rows["key"], "text_hash": rows["text_hash"], "n": list(map(len, sets)),
                "class": [_class_name(s) if len(s) else None for s in sets],
                "keys": [next(keys).view(np.int64) if len(s) else [] for s in sets],
            })

        for frame in frames:
            sets, held, at = [], 0, 0
            for hashes, _, _ in word_hashes(frame["text"]):
                sets.append(np.unique(shingle_hashes(hashes, words)))
                held, at = held + len(sets[-1]), at + 1
                if held >= _CHUNK:
                    yield finish()
                    sets, held = [], 0
            if sets:
                yield finish()

    return docs.select("key", "text", "text_hash").mapInPandas(sign, shape)


def _in_slices(table: DataFrame, by: str, step: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """``step`` applied to slices of the table, each with all rows of its values of ``by``; the staged results.

    One slice follows the other, and Spark deletes the shuffle files of each before
    the next, so that they take up only a part of the disk space of one large shuffle.
    """
    return [staged(step(table.where(F.pmod(by, F.lit(_SLICES)) == i)), "similarity") for i in range(_SLICES)]


def _with_partners(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks`` (node, block) that share a block with another one."""
    shared = blocks.groupBy("block").agg(F.count("*").alias("held_by")).where("held_by > 1")
    return blocks.join(shared, "block").select("node").distinct()


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """256 bits, as four numbers: whether an odd number of the shingles fall on each."""
    odd = np.bincount((shingles >> np.uint64(24)).astype(np.uint8), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """(node, shingles, n, and the sketch) of rows (node, text)."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 500):
                rows = frame.iloc[i : i + 500]
                sets = [np.unique(shingle_hashes(hashes, words)) for hashes, _, _ in word_hashes(rows["text"])]
                sketches = np.array([_sketch(s) for s in sets]).T
                yield pd.DataFrame({
                    "node": rows["node"], "shingles": [s.view(np.int64) for s in sets], "n": list(map(len, sets)), **dict(zip(_SKETCH, sketches)),
                })

    return texts.select("node", "text").mapInPandas(split, f"node long, shingles array<long>, n int, {', '.join(f'{s} long' for s in _SKETCH)}")


def _rare_prefixes(sets: DataFrame, percent: int) -> list[DataFrame]:
    """The first shingles of each set, rarest first, without those that no other set has: (shingle, node, n, place, and the sketch)."""

    def shingles(some: DataFrame) -> DataFrame:
        return some.select("node", F.explode("shingles").alias("shingle")).withColumn("shingle", F.shiftright("shingle", 32).cast("int"))

    shared = staged(shingles(sets).groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1"), "similarity")
    own = Window.partitionBy("node")

    def first(some: DataFrame) -> DataFrame:
        placed = shingles(some).join(shared, "shingle").select(
            "node", "shingle", F.count("*").over(own).alias("shared"), F.row_number().over(own.orderBy("held_by", "shingle")).alias("number")
        )
        # shingles of one set alone are the rarest, so they take the first places
        place = F.col("n") - F.col("shared") + F.col("number") - 1
        held = placed.join(some.select("node", "n", *_SKETCH), "node").select("shingle", "node", "n", place.alias("place"), *_SKETCH)
        return held.where(F.col("place") * 100 <= F.col("n") * (100 - percent))

    held = _in_slices(sets, "node", first)
    discard(shared)
    return held


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the key, ``n_shingles``, ``component_id``
    (the smallest key reachable over links) and ``text_hash``, Spark's xxhash64 of the text. Null and empty
    texts have 0 shingles and stay alone, under their own key. Repeated rows and
    repeated keys each keep their row. Rows with a null key have no links but to
    rows of equal sets.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = staged(signatures(docs, words, percent).withColumn("row", F.monotonically_increasing_id()), "similarity")
    # the row that stands for a class has its smallest key; null only if all are
    first = F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", F.col("row").alias("node"), F.col("text_hash").alias("hash")))
    classes = signed.where("class IS NOT NULL").groupBy("class").agg(first.alias("first"))
    classes = staged(classes.select("class", "first.node", "first.key", "first.hash"), "similarity")

    one = signed.join(classes.select(F.col("node").alias("row")), "row")
    blocks = staged(one.select(F.col("row").alias("node"), F.explode("keys").alias("block")), "similarity")
    rows = staged(signed.select("key", "n", "class", "text_hash"), "similarity")
    discard(signed)
    involved = _in_slices(blocks, "block", _with_partners)
    discard(blocks)
    texts = rows_of(docs, classes.drop("class").join(reduce(DataFrame.union, involved).distinct(), "node")).where("text_hash = hash")
    sets = staged(_shingle_sets(texts.dropDuplicates(["node"]), words), "similarity")
    discard(*involved)
    prefixes = _rare_prefixes(sets, percent)
    held = reduce(DataFrame.union, prefixes)

    def near(a: str, b: str) -> Column:
        """Whether sizes, places of a shared shingle, and sketches allow the pair to be similar."""
        na, nb, before = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place") + F.col(f"{b}.place")
        flipped = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH)
        return (F.least(na, nb) * 100 >= F.greatest(na, nb) * percent) & (F.greatest(before, flipped) * (100 + percent) <= (na + nb) * (100 - percent))

    shingles = sets.select("node", "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) of classes that are similar enough."""
        both = F.size(F.array_intersect("set_a", "set_b"))
        compared = pairs.distinct().join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
        return staged(compared.where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent).select("a", "b"), "similarity")

    def groups(links: DataFrame) -> DataFrame:
        return connected(links).select("node", F.col("component").alias("root"))

    pivots = staged(held.groupBy("shingle").agg(F.min(F.struct("place", "node", "n", *_SKETCH)).alias("p")).select("shingle", "p.*"), "similarity")
    to_pivot = held.alias("x").join(pivots.alias("y"), "shingle").where(F.col("x.node") != F.col("y.node"))
    links = linked(to_pivot.where(near("x", "y")).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))

    # what shares a shingle with a class outside its own group is compared with it
    held = staged(held.join(groups(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "similarity")
    roots = held.select("shingle", "node", "root").join(pivots.select("shingle", "node"), ["shingle", "node"])
    apart = held.join(roots.select("shingle", F.col("root").alias("pivot_root")), "shingle").where("root <> pivot_root")
    # of two classes that are both apart from the pivot's group, the smaller one asks
    others = (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("x.pivot_root")) | (F.col("x.node") < F.col("y.node")))
    rest = apart.alias("x").join(held.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & others & near("x", "y"))
    links = links.union(linked(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))))
    discard(sets, *prefixes, pivots, held)

    named = classes.join(groups(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    named = staged(named.join(smallest, "root").select("class", "component_id"), "similarity")
    return rows.join(named, "class", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"), "text_hash"
    )


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest key.

    Rows without any word, and rows with a null key, all stay.
    """
    groups = similar_groups(docs, key, text, words, percent).where("n_shingles > 0")
    first = groups.where(F.col(key) == F.col("component_id")).groupBy(F.col(key).alias("_key")).agg(F.min("text_hash").alias("_hash"))
    marked = docs.withColumn("_text_hash", F.xxhash64(text))
    same = (marked[key] == first["_key"]) & (marked["_text_hash"] == first["_hash"])
    grouped = marked.join(first, same).dropDuplicates([key, "_text_hash"]).select(*docs.columns)
    # Spark's pattern for blanks, so that the two parts never overlap
    wordless = F.col(key).isNull() | F.col(text).isNull() | ~F.col(text).rlike("[^\\x20\\x09-\\x0D]")
    return grouped.where(~wordless).union(docs.where(wordless))
