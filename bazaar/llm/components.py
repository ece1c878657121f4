"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import cut_lineage


def _to_smallest(links: DataFrame, at: str, other: str) -> DataFrame:
    """Each row with `root`, the smallest of `at` and everything linked to it."""
    least = links.groupBy(at).agg(F.min(other).alias("root")).select(at, F.least(at, "root").alias("root"))
    return links.join(least, at)


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes: (a, b) pairs in, (node, root) out, root the smallest node reachable.

    Alternates two steps that each point neighbours at the smallest node they
    know, so long chains shrink by a constant factor a round. A node's
    neighbours are never gathered in one row; a node with very many links is
    reduced map-side for its minimum, and its join partition can be split.
    Each round is cut with a checkpoint in the shared folder. Nodes without a
    link to another node are not returned.
    """
    edges = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "a", "b").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = _to_smallest(large.filter("a <> b").distinct(), "a", "b")
        edges = cut_lineage(
            small.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
