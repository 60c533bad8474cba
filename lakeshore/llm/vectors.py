"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the unit vectors again and again at the median of a random
projection; vectors close to a split go to both sides (spill), so near vectors
seldom part. Vectors of a label that are near each other in a leaf of any tree are
tied into components. Splits may run through a large group, but its parts stay
tied over the trees; as both ends of a link are in one component, the links are
then counted over all pairs of each component. Equal vectors are compared once.
The trees are fitted to a bounded sample; every vector is then put into the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import connected, staged

TREES = 10
SPILL = 0.1  # share of a node's vectors that go to both sides
LEAF_ROWS = 200  # aim for the vectors of the largest label in a leaf
FIT_ROWS = 20_000  # distinct vectors that the splits are fitted to, at most
BLOCK_ROWS, MOST_BLOCK_ROWS = 512, 8192  # a component is compared in blocks of these sizes, each pair of blocks on its own
_BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.array(vectors.tolist(), np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


class Forest:
    """Random-projection trees of equal depth; one direction per level, two bounds per node."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, spill: float = SPILL, seed: int = 7):
        self.depth = depth
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((trees, depth, sample.shape[1]))
        self.bounds = np.zeros((trees, 2, 1 << depth))
        for tree in range(trees):
            nodes = [sample]
            for level in range(depth):
                below = []
                for at, rows in enumerate(nodes):
                    along = rows @ self.directions[tree, level]
                    low, middle, high = np.quantile(along, [0.5 - spill / 2, 0.5, 0.5 + spill / 2])
                    self.bounds[tree, :, (1 << level) + at - 1] = low, high
                    # a side with too few sample rows to judge by goes on with its parent's
                    below += [half if len(half) >= 16 else rows for half in (rows[along < middle], rows[along >= middle])]
                nodes = below

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf): all leaves of all trees that each vector is in."""
        rows, leaves = [], []
        for tree, (directions, (low, high)) in enumerate(zip(self.directions, self.bounds)):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                along = (vectors @ directions[level])[row]
                at = (1 << level) + node - 1
                left, right = along < high[at], along >= low[at]
                left |= ~right
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (tree << self.depth))
        return np.concatenate(rows), np.concatenate(leaves)


def _ties(least: float):
    def tie(group: pd.DataFrame) -> pd.DataFrame:
        """Rows of one leaf that link to others, each with the first row it is connected to."""
        unit, node = _unit(group["vector"]), group["node"].to_numpy()
        root, left = np.arange(len(unit)), np.arange(len(unit))
        while len(left):
            first, front, left = left[0], left[:1], left[1:]
            while len(front) and len(left):
                near = (unit[left] @ unit[front[:_BLOCK]].T >= least).any(axis=1)
                root[left[near]] = first
                front, left = np.concatenate([front[_BLOCK:], left[near]]), left[~near]
        tied = root != np.arange(len(unit))
        return pd.DataFrame({"node": node[tied], "root": node[root[tied]]})

    return tie


def _count_links(least: float):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a component, or within one: per vector, the rows of the others it links to."""
        unit, size, block = _unit(group["vector"]), group["n"].to_numpy(), group["block"].to_numpy()
        low, high = np.flatnonzero(block == group["low"].iloc[0]), np.flatnonzero(block == group["high"].iloc[0])
        within = group["low"].iloc[0] == group["high"].iloc[0]
        links = np.zeros(len(unit), np.int64)
        for a in range(0, len(low), _BLOCK):
            rows = low[a : a + _BLOCK]
            for b in range(0, len(high), _BLOCK):
                others = high[b : b + _BLOCK]
                near = (unit[rows] @ unit[others].T >= least) & (rows[:, None] != others)
                links[rows] += near @ size[others]
                if not within:
                    links[others] += size[rows] @ near
        return pd.DataFrame({"node": group["node"], "links": links})

    return count


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine is ``least`` or more.

    Returns per row: the key, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key reachable, its own included) and ``kept``
    (whether that is its own). Rows with a null label, or a vector that is null,
    empty, zero or not finite throughout, link with nothing, nor do vectors of
    different dimensions.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = staged(rows.withColumn("sound", F.coalesce(F.col("label").isNotNull() & sound, F.lit(False))), "vectors")
    groups = rows.where("sound").groupBy("label", "vector").agg(F.min("key").alias("key"), F.count("*").alias("n"))
    groups = staged(groups.withColumn("node", F.monotonically_increasing_id()), "vectors")

    found = [staged(spark.createDataFrame([], "node long, root long"), "vectors")]
    # vectors of each dimension have a forest of their own
    for width, largest in groups.groupBy(F.size("vector").alias("width"), "label").count().groupBy("width").agg(F.max("count")).collect():
        part = groups.where(F.size("vector") == width)
        sample = part.orderBy(F.xxhash64("vector")).limit(FIT_ROWS).select("vector").toPandas()["vector"]
        depth = max(0, int(np.ceil(np.log2(largest / LEAF_ROWS))))
        forest = spark.sparkContext.broadcast(Forest(_unit(sample), depth))

        def place(frames: Iterator[pd.DataFrame], forest=forest) -> Iterator[pd.DataFrame]:
            for frame in frames:
                row, leaf = forest.value.leaves(_unit(frame["vector"]))
                yield frame.iloc[row].assign(leaf=leaf)

        part = part.select("node", "label", "vector")
        placed = part.mapInPandas(place, part.withColumn("leaf", F.lit(0).cast("long")).schema)
        found.append(staged(placed.groupBy("label", "leaf").applyInPandas(_ties(least), "node long, root long"), "vectors"))

    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    tied = staged(connected(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "top"), "vectors")
    size = F.col("size")
    sizes = tied.groupBy("top").agg(F.count("*").alias("size"))
    blocks = F.greatest(F.least(F.ceil(size / BLOCK_ROWS), F.lit(16)), F.ceil(size / MOST_BLOCK_ROWS)).cast("int")
    members = tied.join(sizes, "top").select("node", "top", blocks.alias("blocks")).join(groups.select("node", "n", "vector"), "node")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "top", "n", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    counts = staged(met.groupBy("top", "low", "high").applyInPandas(_count_links(least), "node long, links long"), "vectors")
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.join(counts, "node", "left").join(tied, "node", "left").withColumn("top", F.coalesce("top", "node"))
    smallest = named.groupBy("top").agg(F.min("key").alias("component_id"))
    named = staged(
        named.join(smallest, "top").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"), "vectors"
    )
    linked = rows.where("sound").join(named, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where("NOT sound").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )
