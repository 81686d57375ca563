"""Connected components of a link table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from attention_curves.session import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the node's smallest neighbour.

    A large-star step moves the neighbours above the node, a small-star step the
    node and its neighbours below it.  Both keep the components.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        moved = (joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: ``node, component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter, links with a null are ignored.  Nodes without a link to another
    node are left out; without links the result is empty.
    """
    edges = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(state).first()[0]) != before and now[0]:
        before = now
        edges = cut_lineage(_star(_star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
