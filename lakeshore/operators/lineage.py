"""Catalogue and lineage-graph queries over dataset and edge tables of any size.

Graph walks are frontier loops: each step joins the current frontier to the
edge table (a shuffle join, or a broadcast when adaptive execution measures
the frontier small), removes already-visited nodes with an anti join, and
checkpoints the visited set to the shared folder so the plan does not grow
with the number of steps. The number of steps is the depth of the graph,
not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import dotted
from lakeshore.session import shared_dir


def catalog_view(datasets: DataFrame) -> DataFrame:
    """Qualified name, owner, SLA and whether any column is flagged as personal data."""
    has_pii = F.exists("columns", lambda c: F.coalesce(c["is_pii"], F.lit(False)))
    return datasets.select(
        dotted(F.col("platform"), F.col("database"), F.col("schema"), F.col("name")).alias("qualified_name"),
        "name",
        "platform",
        "owner",
        "freshness_sla_hours",
        F.coalesce(has_pii, F.lit(False)).alias("has_pii"),
    )


def pii_columns(datasets: DataFrame) -> DataFrame:
    """One row per column flagged as personal data."""
    flagged = F.filter("columns", lambda c: F.coalesce(c["is_pii"], F.lit(False)))
    return datasets.select("name", "platform", F.explode(flagged).alias("c")).select(
        F.col("name").alias("dataset"),
        F.col("c.name").alias("column_name"),
        F.col("c.pii_type").alias("pii_type"),
        "platform",
    )


def resolved_edges(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    """Edge rows with each end matched to every (name, platform) of the catalogue by bare name."""
    places = datasets.select("name", "platform").distinct()
    src = places.select(F.col("name").alias("_s"), F.col("platform").alias("source_platform"))
    dst = places.select(F.col("name").alias("_t"), F.col("platform").alias("target_platform"))
    return (
        edges.join(src, edges["source"] == src["_s"], "left")
        .join(dst, F.col("target") == dst["_t"], "left")
        .select(
            "run_id",
            "source",
            "source_platform",
            "target",
            "target_platform",
            "process_name",
            "process_type",
            "records_in",
            "records_out",
            "executed_at",
        )
    )


def graph(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of the lineage edges."""
    return edges.select(F.col("source").alias("src"), F.col("target").alias("dst")).distinct()


def reachable(
    edges: DataFrame, start: str | DataFrame, direction: str = "down", max_steps: int | None = None
) -> DataFrame:
    """Names reachable from ``start`` by one or more edges, with the fewest edges needed.

    ``start`` is one name or a DataFrame whose first column holds several
    (all walked together). ``direction`` is 'down' (descendants) or 'up'
    (ancestors). A start name is a row only when a path leads back to it.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    g = graph(edges)
    if direction == "up":
        g = g.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    g = g.checkpoint(eager=True)
    if isinstance(start, str):
        frontier = spark.createDataFrame([(start,)], "node string")
    else:
        frontier = start.select(F.col(start.columns[0]).alias("node")).distinct()
    visited = spark.createDataFrame([], "dataset string, depth int")
    depth = 0
    while True:
        depth += 1
        if max_steps is not None and depth > max_steps:
            break
        step = (
            frontier.join(g, frontier["node"] == g["src"], "inner")
            .select(F.col("dst").alias("dataset"))
            .distinct()
            .join(visited.select("dataset"), "dataset", "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        visited = visited.unionByName(step.select("dataset", F.lit(depth).alias("depth"))).checkpoint(eager=True)
        frontier = step.select(F.col("dataset").alias("node"))
    return visited


def closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges (semi-naive iteration).

    Each round extends only the pairs found in the previous round, so work per
    round is proportional to the new pairs, and the number of rounds is the
    longest shortest path.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    g = graph(edges).checkpoint(eager=True)
    pairs = g
    delta = g
    while True:
        step = (
            delta.join(g.select(F.col("src").alias("mid"), F.col("dst").alias("next")), delta["dst"] == F.col("mid"))
            .select("src", F.col("next").alias("dst"))
            .distinct()
            .join(pairs, ["src", "dst"], "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        pairs = pairs.unionByName(step).checkpoint(eager=True)
        delta = step
    return pairs


def impact(edges: DataFrame) -> DataFrame:
    """Per name: direct targets, all descendants, and whether it lies on a cycle."""
    g = graph(edges)
    reach = closure(edges)
    nodes = g.select(F.col("src").alias("dataset")).union(g.select(F.col("dst").alias("dataset"))).distinct()
    direct = g.groupBy(F.col("src").alias("dataset")).agg(F.count(F.lit(1)).alias("direct"))
    desc = reach.groupBy(F.col("src").alias("dataset")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.max((F.col("src") == F.col("dst")).cast("int")).alias("_cycle"),
    )
    return (
        nodes.join(direct, "dataset", "left")
        .join(desc, "dataset", "left")
        .select(
            "dataset",
            F.coalesce(F.col("direct"), F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants"),
            F.coalesce(F.col("_cycle") == 1, F.lit(False)).alias("on_cycle"),
        )
    )


def export_entities(datasets: DataFrame) -> DataFrame:
    """One catalogue entity per data set as JSON text (nulls written as JSON null)."""
    keep_nulls = {"ignoreNullFields": "false"}
    comment = F.to_json(
        F.struct(F.col("tags").alias("tags"), F.col("freshness_sla_hours").alias("sla_hours")), keep_nulls
    )
    qualified = dotted(F.col("platform"), F.col("database"), F.col("schema"), F.col("name"))
    attributes = F.struct(
        qualified.alias("qualifiedName"),
        F.col("name").alias("name"),
        F.col("owner").alias("owner"),
        F.col("description").alias("description"),
        comment.alias("comment"),
    )
    entity = F.struct(F.struct(F.lit("hive_table").alias("typeName"), attributes.alias("attributes")).alias("entity"))
    return datasets.select(qualified.alias("qualified_name"), F.to_json(entity, keep_nulls).alias("payload"))


def sla_breaches(datasets: DataFrame, edges: DataFrame, now_lit) -> DataFrame:
    """Data sets whose latest writing run is older than their freshness SLA (or that were never written)."""
    slas = (
        datasets.groupBy("name", "platform")
        .agg(F.min("freshness_sla_hours").alias("freshness_sla_hours"))
        .where(F.col("freshness_sla_hours").isNotNull())
    )
    last = edges.groupBy(F.col("target").alias("name")).agg(F.max("executed_at").alias("last_updated"))
    hours = (F.unix_micros(now_lit) - F.unix_micros(F.col("last_updated"))) / F.lit(3_600_000_000.0)
    return slas.join(last, "name", "left").select(
        "name",
        "platform",
        "freshness_sla_hours",
        "last_updated",
        hours.alias("hours_since"),
        (F.col("last_updated").isNull() | (hours > F.col("freshness_sla_hours"))).alias("breached"),
    )
