"""Catalogue and lineage jobs against reference SQL, plus graph walks on small built graphs."""

import pytest

from lakeshore.operators import lineage


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b) for a, b in pairs], "source string, target string")


def test_walks_on_diamond_and_cycle(spark):
    # a diamond a->b->d, a->c->d and a cycle d->e->d
    edges = _edges(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "d"), ("a", "b")])
    down = {r.dataset: r.depth for r in lineage.reachable(edges, "a", "down").collect()}
    assert down == {"b": 1, "c": 1, "d": 2, "e": 3}
    on_cycle = {r.dataset: r.depth for r in lineage.reachable(edges, "d", "down").collect()}
    assert on_cycle == {"e": 1, "d": 2}
    up = {r.dataset: r.depth for r in lineage.reachable(edges, "d", "up").collect()}
    assert up == {"b": 1, "c": 1, "e": 1, "a": 2, "d": 2}
    impact = {r.dataset: (r.direct, r.descendants, r.on_cycle) for r in lineage.impact(edges).collect()}
    assert impact == {"a": (2, 4, False), "b": (1, 2, False), "c": (1, 2, False), "d": (1, 2, True), "e": (1, 2, True)}
