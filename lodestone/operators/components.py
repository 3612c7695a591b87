"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.context import shared_root


def _towards_smallest(pairs: DataFrame, keep: str) -> DataFrame:
    """Link each node's chosen neighbours, and the node, to the smallest among them."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = pairs.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every node in ``edges``.

    ``edges`` has long columns ``a`` and ``b``. Nodes that have only edges to themselves
    are left out. Each round links larger and then smaller neighbours to the smallest one
    and is checkpointed, until nothing changes; a node with very many edges is joined like
    any other, in parts where Spark finds it skewed.
    """
    shared_root(edges.sparkSession)  # makes sure a checkpoint folder is set
    current, before = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(both, "b > a")
        current = _towards_smallest(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "b <> m").checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.col("b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    found = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
