"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import cut_lineage


def _star(pairs: DataFrame, centre: str) -> DataFrame:
    """``pairs`` joined to the lowest neighbour of each row's ``centre`` column."""
    lowest = pairs.groupBy(F.col("node").alias(centre)).agg(F.min("near").alias("lowest"))
    return pairs.join(lowest, centre, "left")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node with an edge and the smallest node of its component: ``node``, ``component``.

    Alternates two steps until every component is a star around its smallest
    node: hang a node's larger neighbours onto its smallest neighbour, then
    its smaller ones.  The number of rows never grows, and it takes about as
    many rounds as the logarithm of the longest path.  A node that many edges
    share only meets joins that Spark can split.  Rows with a null end and
    edges from a node to itself are ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    pairs = cut_lineage(pairs)
    while True:
        # The larger end of each pair moves to the lowest neighbour of the smaller end.
        joined = _star(pairs, "near")
        pairs = joined.select("node", F.coalesce("lowest", "near").alias("near")).distinct()
        # A node's smaller neighbours, and the node itself, move to the lowest of them.
        joined = _star(pairs, "node")
        pairs = cut_lineage(joined.select(F.explode(F.array(
            F.struct("node", F.col("lowest").alias("near")),
            F.struct(F.col("near").alias("node"), F.col("lowest").alias("near")))).alias("p"))
            .select("p.*").filter("node <> near").distinct())
        roots = pairs.select(F.col("near").alias("node")).distinct()
        settled = pairs.join(roots, "node", "left_semi").isEmpty()
        if settled and pairs.groupBy("node").count().filter("count > 1").isEmpty():
            break
    nodes = pairs.select("node", F.col("near").alias("component"))
    return nodes.union(pairs.select("near", "near").distinct())
