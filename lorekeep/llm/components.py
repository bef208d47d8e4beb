"""Connected components of a large link table, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The link table never grows, so a node with very
    many neighbours costs no more than its links. Nodes without links are not listed; a link with a
    null end or from a node to itself is ignored.
    """
    edges = keep(_ordered(links.select("a", "b")))
    state = None
    while True:
        edges = keep(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centre = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return centre.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = edges.join(least, "a")
    return _ordered(larger.select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    smaller = edges.join(least, "b").select(F.col("least"), F.col("a").alias("node"))
    own = least.select("least", F.col("b").alias("node"))
    return _ordered(smaller.unionByName(own).select(F.col("least").alias("a"), F.col("node").alias("b")))
