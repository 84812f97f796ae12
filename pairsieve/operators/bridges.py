"""Bridge detection: links whose removal would split a cluster, and the sizes of the resulting components.

Small clusters use depth-first search in a single task. Large clusters are never collected into one task. Following
Tarjan and Vishkin, they use an Euler tour of a spanning tree, in which every subtree is an interval. A tree link is a
bridge if no other link leaves its interval, which prefix sums over the tour determine exactly.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, xxhash64

from pairsieve.functions.in_task import find_bridges, spanning_links
from pairsieve.functions.pairs import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    explode_directions,
    ordered_pair,
)
from pairsieve.operators import clustering
from pairsieve.operators.ordering import with_position, with_running_totals
from pairsieve.operators.skew import Lookup, with_size_above
from pairsieve.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)


def weak_links(links: DataFrame) -> DataFrame:
    """Return the ``links`` that are bridges in clusters of three or more entities.

    Pairs must be unique. The input columns are kept, plus ``cluster_id`` and the component size on each side of the
    bridge, ``size_a`` and ``size_b``. The iteration count is logarithmic in the largest cluster's size, for any shape.
    """
    hashed_links = checkpoint(links.withColumn("_spread", xxhash64(*PAIR_COLUMNS)))
    clusters = Lookup(
        clustering.connected_components(hashed_links).filter("cluster_size >= 3")
    )
    clustered_links = clusters.join(hashed_links, "entity_a", "_spread")
    clustered_links = with_size_above(
        clustered_links,
        "cluster_id",
        "_spread",
        "_many_links",
        clustering.LINKS_PER_TASK,
    )
    clustered_links, metrics = checkpoint_with_metrics(
        clustered_links, in_large=F.count("_many_links")
    )

    is_large = col("_many_links").isNotNull()
    small, large = (
        clustered_links.filter(condition).select("cluster_id", *PAIR_COLUMNS)
        for condition in (~is_large, is_large)
    )
    by_cluster = small.repartition("cluster_id").sortWithinPartitions("cluster_id")
    bridges = by_cluster.mapInArrow(
        find_bridges, "parent bigint, child bigint, below bigint"
    )
    if metrics["in_large"]:
        bridges = bridges.union(_bridges_by_euler_tour(large))

    size_a = expr("if(child = entity_a, below, cluster_size - below)")
    bridge_links = clustered_links.join(
        bridges.select(*ordered_pair("parent", "child"), "child", "below"), PAIR_COLUMNS
    )
    sizes = size_a.alias("size_a"), (col("cluster_size") - size_a).alias("size_b")
    return bridge_links.select(*links.columns, "cluster_id", *sizes)


def _bridges_by_euler_tour(links: DataFrame) -> DataFrame:
    """Return ``parent, child`` for each bridge, with the size of the child's subtree as ``below``.

    A non-tree link between tour positions p < q adds +1 and p + q at p, and their negatives at q. Both terms cancel
    for a link inside an interval. If the signs cancel although links leave it, equally many leave on each side, and
    those on the right have larger position sums. So both totals are zero if and only if no link leaves the interval.
    """
    tree = checkpoint(_spanning_forest(links))
    steps = checkpoint(_euler_tour(tree))
    positions = steps.groupBy(col("neighbor_id").alias("entity_id")).agg(
        F.max("place").alias("place")
    )
    non_tree_links = Lookup(positions).attach_to_ends(
        links.join(tree, PAIR_COLUMNS, "left_anti")
    )
    endpoints = non_tree_links.selectExpr(
        "cluster_id",
        "place_a + place_b AS span",
        "stack(2, least(place_a, place_b), 1, greatest(place_a, place_b), -1) AS (place, sign)",
    )
    position_keys = ["cluster_id", "place"]
    deltas = endpoints.groupBy(position_keys).agg(
        F.sum("sign").alias("signs"), expr("sum(sign * span)").alias("spans")
    )
    step_deltas = steps.join(deltas, position_keys, "left").fillna(0)
    prefix_sums = with_running_totals(
        step_deltas, position_keys, all_signs=col("signs"), all_spans=col("spans")
    )

    intervals = prefix_sums.groupBy(ordered_pair(*LINK_COLUMNS)).agg(
        max_by("node_id", "place").alias("parent"),
        max_by("neighbor_id", "place").alias("child"),
        expr("(max(place) - min(place) + 1) div 2").alias("below"),
        expr(
            "min(all_signs) = max(all_signs) AND min(all_spans) = max(all_spans)"
        ).alias("is_closed"),
    )
    return intervals.filter("is_closed").select("parent", "child", "below")


def _spanning_forest(links: DataFrame) -> DataFrame:
    """Build a spanning forest by random-mate contraction: each iteration hooks tails components onto heads neighbors."""
    contracted_links = links.select(*PAIR_COLUMNS, struct("*").alias("link"))
    forest_parts = []
    for seed in count():
        contracted_links = materialize_to_parquet(contracted_links, "forest")
        if contracted_links.count() <= clustering.LINKS_PER_TASK:
            break
        is_tails = xxhash64(lit(seed), "node_id") < 0
        is_heads = xxhash64(lit(seed), "neighbor_id") >= 0
        candidates = contracted_links.select(explode_directions(), "link").filter(
            is_tails & is_heads
        )
        hook = F.min(struct("neighbor_id", "link")).alias("hook")
        hooks = Lookup(candidates.groupBy(col("node_id").alias("entity_id")).agg(hook))
        forest_parts.append(hooks.table.select("hook.link.*"))
        root_a, root_b = (
            coalesce(f"hook_{side}.neighbor_id", f"entity_{side}") for side in "ab"
        )
        joined = hooks.attach_to_ends(contracted_links, "left").filter(root_a != root_b)
        contracted_links = joined.groupBy(ordered_pair(root_a, root_b)).agg(
            F.min("link").alias("link")
        )
    final_links = contracted_links.coalesce(1).mapInArrow(
        spanning_links, contracted_links.schema
    )
    return reduce(DataFrame.union, forest_parts, final_links.select("link.*"))


def _euler_tour(tree: DataFrame) -> DataFrame:
    """Return each tree link in both directions, with ``place``, its distance to the end of its cluster's Euler tour.

    The tour leaves each node by the link that follows the incoming one, and ends at the cluster's smallest entity.
    """
    steps = with_position(
        tree.select("cluster_id", explode_directions()), LINK_COLUMNS, "step"
    )
    nodes = steps.groupBy("node_id").agg(
        F.min("step").alias("first_step"), F.count("*").alias("degree")
    )
    adjacency = Lookup(nodes, "degree").join(steps, "node_id", "step", load="degree")
    next_step_sql = "CASE WHEN step + 1 < first_step + degree THEN step + 1 WHEN node_id != cluster_id THEN first_step END"
    successors = adjacency.selectExpr(
        "neighbor_id AS node_id",
        "node_id AS neighbor_id",
        f"{next_step_sql} AS next_step",
    )
    return steps.join(
        _rank_linked_lists(steps.join(successors, LINK_COLUMNS)), "step"
    ).drop("step")


def _rank_linked_lists(linked_lists: DataFrame) -> DataFrame:
    """Return each ``step`` with ``place``, its position from the end of its list, computed by pointer doubling."""
    pointers = linked_lists.selectExpr("step", "next_step", "1L AS place")
    has_next = col("next_step").isNotNull()
    while True:
        pointers = materialize_to_parquet(pointers, "tour")
        if pointers.filter(has_next).isEmpty():
            return pointers.drop("next_step")
        doubled = pointers.join(
            pointers.toDF("next_step", "landing", "further"), "next_step"
        )
        pointers = pointers.filter(~has_next).union(
            doubled.selectExpr("step", "landing", "place + further")
        )
