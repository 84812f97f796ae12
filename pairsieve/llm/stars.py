"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond". Both
steps need only the minimum neighbor of each node. It is aggregated and joined back, so adjacency lists are never
collected, and the root of a very large component is salted like any other hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, least

from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint, materialize_to_parquet


def star_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge list. A root is its component's minimum."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = oriented.filter("node != root")
    while True:
        edges = materialize_to_parquet(edges.distinct(), "links")
        by_center = edges.selectExpr(
            "stack(2, node, root, root, node) AS (center, neighbor)"
        ).groupBy("center")
        node_stats = by_center.agg(
            F.min("neighbor").alias("smallest"), count("*").alias("degree")
        )
        node_stats = Lookup(
            node_stats,
            "degree",
            unsettled=count_if(expr("smallest < center AND degree > 1")),
        )
        if not node_stats.measured["unsettled"]:
            return edges
        edges = _small_star(checkpoint(_large_star(edges, node_stats).distinct()))


def _large_star(edges: DataFrame, node_stats: Lookup) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood, including the node itself."""
    return node_stats.join(edges, "root", "node", load="degree").select(
        "node", least("root", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    node_stats = Lookup(
        edges.groupBy("node").agg(
            F.min("root").alias("smallest"), count("*").alias("degree")
        ),
        "degree",
    )
    joined = node_stats.join(edges, "node", "root", load="degree")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
