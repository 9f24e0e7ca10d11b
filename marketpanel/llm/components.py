"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketpanel.llm.storage import saved


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links each ``b`` of a node ``a`` to the smallest node that ``a`` knows, itself included."""
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = pairs.join(smallest, "a")
    moved = joined.where("b > a") if larger_only else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out if larger_only else out.unionByName(smallest.withColumnRenamed("least", "b"))


def _state(edges: DataFrame) -> Row:
    """Number and digest of the links; a round that leaves both alone was the last."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (``a``, ``b``).

    Each round hangs the neighbours of a node on their smallest, so chains
    shrink to stars in a number of rounds that grows with the logarithm of
    their length. A round only aggregates and joins; no node's neighbours are
    gathered. Links to oneself and repeated links change nothing. Components
    found before may be given as links, each node to its root, with new ones.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(ordered.where("a != b").distinct(), "component_links")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = _to_smallest(both, larger_only=True).distinct()
        down = far.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
        edges = saved(_to_smallest(down, larger_only=False).where("a != b").distinct(), "component_links")
        state = _state(edges)
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
