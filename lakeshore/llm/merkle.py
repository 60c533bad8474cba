"""Merkle manifest of a table: a digest per row, one root for all rows, and a proof for each.

Rows of a group, in order, are the leaves of a tree whose nodes have up to
eight children; the groups' roots, in order, form the tree above them. Blocks
of 4,096 leaves are hashed apart. Their roots then travel upwards in rounds:
blocks at the same place of eight neighbouring subtrees swap the roots they
hold, and each hashes all eight. So every block ends up with the whole way to
the root, and nothing has to be sent down again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.operators.ordering import global_row_number

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS  # leaves hashed in one task at a time


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the values of columns, each with its length in front so that they cannot run together; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position from 0 of each row within its ``tree``, and ``size``, the tree's number of rows."""
    numbered = global_row_number(rows, [F.col("tree"), *map(F.col, order)], "_number")
    trees = numbered.groupBy("tree").agg(F.min("_number").alias("_first"), F.count("*").alias("size"))
    return numbered.join(trees, "tree").withColumn("place", F.col("_number") - F.col("_first")).drop("_number", "_first")


def _climb(nodes: DataFrame) -> DataFrame:
    """Turn each ``node`` into the root of its tree, and add ``path``, the way there.

    Nodes have a ``tree``, a ``place`` in it and the tree's ``size``. The path
    holds, level by level, the joined digests ``before`` and ``after`` the own one.
    """
    held = nodes.withColumn("path", F.array().cast("array<struct<before: string, after: string>>"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    step = 1  # nodes below each of the subtrees that swap their roots in this round
    while step < largest:
        climbs = F.col("size") > step
        at = F.col("place") % step
        # the last subtree may have fewer nodes than its neighbours; each of them then answers several of theirs
        nodes_here = F.least(F.lit(step), F.col("size") - F.col("place") + at)
        partners = F.sequence(at, F.when(climbs, F.lit(step) - 1).otherwise(at), nodes_here)
        group = Window.partitionBy("tree", F.floor(F.col("place") / (step * FANOUT)), "_partner").orderBy("place")
        joined = F.concat_ws("", F.collect_list("node").over(group.rowsBetween(Window.unboundedPreceding, -1))).alias("before")
        behind = F.concat_ws("", F.collect_list("node").over(group.rowsBetween(1, Window.unboundedFollowing))).alias("after")
        met = held.select("*", F.explode(partners).alias("_partner")).withColumn("_met", F.struct(joined, behind)).where(F.col("_partner") == at)
        root = F.sha2(F.concat("_met.before", "node", "_met.after"), 256)
        held = staged(
            met.withColumn("node", F.when(climbs, root).otherwise(F.col("node")))
            .withColumn("path", F.when(climbs, F.concat("path", F.array("_met"))).otherwise(F.col("path")))
            .select(held.columns),
            "merkle-round",
        )
        step *= FANOUT
    return held


def _levels(leaves: list[str], alone: bool) -> list[list[str]]:
    """Digests of a block, level by level. A block that is a tree of its own ends at its root; others have all levels."""
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_root(block: pd.DataFrame) -> pd.DataFrame:
    leaves, (tree, number, size) = block.sort_values("place")["leaf"], block[["tree", "block", "size"]].iloc[0]
    root = _levels(leaves.tolist(), size <= BLOCK)[-1][0]
    return pd.DataFrame({"tree": [tree], "place": [number], "size": [-(-size // BLOCK)], "node": [root]})


def _block_proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Digest of every leaf's proof, and the root that the received digest and the proof lead to."""
    block, top = block.sort_values("place"), above.iloc[0]
    levels = _levels(block["leaf"].tolist(), block["size"].iloc[0] <= BLOCK)
    upper = [(step["before"], step["after"]) for step in top["path"]]
    proofs, folded = [], []
    for i, node in enumerate(block["received"]):
        way = []
        for level in levels[:-1]:
            start = i - i % FANOUT
            way.append(("".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])))
            i //= FANOUT
        for before, after in way + upper:
            node = sha256((before + node + after).encode()).hexdigest()
        proofs.append(sha256("".join(before + after for before, after in way + upper).encode()).hexdigest())
        folded.append(node)
    return block[["key", "leaf"]].assign(subroot=top["subroot"], root=top["root"], proof_sha256=proofs, folded_root=folded)


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """One row per leaf: key, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaves`` has ``tree`` (the group's name, may be null), ``key`` (the order
    within the group), ``leaf`` (the row's digest, see ``row_digest``) and
    ``received`` (the digest of the row as it arrived, to be checked). Other
    columns are ignored. Rows with equal keys are ordered by their digests,
    groups bytewise by name with null first. ``folded_root`` is the root that
    the received digest and the leaf's proof lead to; ``verified`` says whether
    it is the true one. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # never null, and in the same order
    rows = staged(leaves.select(tree.alias("tree"), "key", "leaf", "received"), "merkle-leaves")
    rows = staged(_placed(rows, "key", "leaf").withColumn("block", F.floor(F.col("place") / BLOCK)), "merkle-places")
    roots = rows.groupBy("tree", "block").applyInPandas(_block_root, "tree string, place long, size long, node string")
    blocks = _climb(staged(roots, "merkle-blocks")).select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "path")
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    top = _climb(staged(_placed(groups, "name"), "merkle-groups")).select(F.col("name").alias("tree"), F.col("node").alias("root"), F.col("path").alias("_upper"))
    above = blocks.join(top, "tree").select("tree", "block", "subroot", "root", F.concat("path", "_upper").alias("path"))
    shape = rows.select("key", "leaf").schema
    for name in ("subroot", "root", "proof_sha256", "folded_root"):
        shape = shape.add(name, "string")
    proven = rows.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_block_proofs, shape)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
