"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from quotewright.llm.workspace import Store


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted from the output. The number of iterations is logarithmic in the
    longest path. Adjacency lists are never collected: neighbours are only aggregated and joined.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = store(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()
    )
    while True:
        reversed_edges = edges.select("other", "node").toDF("node", "other")
        nodes = store(
            edges.union(reversed_edges)
            .groupBy("node")
            .agg(
                least("node", F.min("other")).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")
        large_star = store(
            reversed_edges.join(nodes, "node")
            .select("other", "lowest")
            .toDF("node", "other")
            .distinct()
        )
        min_neighbours = store(
            large_star.groupBy("node").agg(F.min("other").alias("lowest"))
        )
        small_star = (
            large_star.join(min_neighbours, "node")
            .filter("other != lowest")
            .select("other", "lowest")
            .union(min_neighbours)
        )
        edges = store(small_star.toDF("node", "other").distinct())
