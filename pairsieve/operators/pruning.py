"""Pruning strategies that reduce a materialized blocking graph to the edges worth comparing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    nth_value,
    row_number,
    size,
    struct,
    when,
)

from pairsieve.functions.pairs import (
    PAIR_COLUMNS,
    explode_directions,
    explode_endpoints,
    ordered_pair,
)
from pairsieve.functions.weights import (
    SMALL_BLOCK_SIZE,
    TERM_COLUMNS,
    weight_desc_order,
    integer_divide,
)
from pairsieve.operators.blocks import small_blocks
from pairsieve.operators.skew import Lookup, attach_to_ends, first_per_group
from pairsieve.operators.weighting import (
    edges_by_weight,
    edges_within,
    with_exact_weight,
)
from pairsieve.session import checkpoint, checkpoint_with_metrics
from pairsieve.settings import require_choice, require_positive


def orient_edges(edges: DataFrame, neighborhood: str = "full") -> DataFrame:
    """Return directed edges in both directions (``full``), or only from the larger id to the smaller (``lower``)."""
    require_choice("neighborhood", neighborhood)
    passthrough_cols = [name for name in edges.columns if name not in PAIR_COLUMNS]
    if neighborhood == "lower":
        return edges.select(
            col("entity_b").alias("node_id"),
            col("entity_a").alias("neighbor_id"),
            *passthrough_cols,
        )
    return edges.select(explode_directions(), *passthrough_cols)


def top_k_neighbors(directed: DataFrame, k: int = 2) -> DataFrame:
    """Cardinality node pruning: keep each node's top ``k`` edges by weight, breaking ties by smaller neighbor id."""
    require_positive("k", k)
    if "weight_units" in directed.columns:
        return first_per_group(
            directed, ["node_id"], [*weight_desc_order(directed), "neighbor_id"], k
        )
    ranked, metrics = checkpoint_with_metrics(
        _rank_by_double_weight(directed, k), in_doubt=count_if("in_doubt")
    )
    neighbors = ranked.filter("NOT in_doubt").drop("in_doubt", *TERM_COLUMNS)
    if not metrics["in_doubt"]:
        return neighbors
    near_ties = with_exact_weight(ranked.filter("in_doubt").select(directed.columns))
    return neighbors.union(top_k_neighbors(near_ties, k).select(neighbors.columns))


def _rank_by_double_weight(directed: DataFrame, k: int) -> DataFrame:
    """Return each node's top ``k`` edges by floating-point ``weight``. The ranking is exact unless ``in_doubt`` is set.

    A node is flagged ``in_doubt`` if two candidates have different terms but weights within rounding error of each
    other. All of its candidates are then returned. Edges with identical terms tie exactly, so each task emits at most
    ``k`` of them per node, regardless of how many a large block produces.
    """
    rank_window = Window.partitionBy("node_id").orderBy(desc("weight"), "neighbor_id")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bound = col("weight") * (
        1 + (F.max(size("large_terms")).over(node_window) + 4) * 2.0**-50
    )
    terms = struct(*TERM_COLUMNS)
    is_close = (lag("weight").over(rank_window) <= upper_bound) & (
        lag(terms).over(rank_window) != terms
    )
    ranked = first_per_group(
        directed, ["node_id", *TERM_COLUMNS], ["neighbor_id"], k
    ).select(
        *directed.columns,
        row_number().over(rank_window).cast("bigint").alias("rank"),
        (
            upper_bound >= coalesce(nth_value("weight", k).over(node_window), lit(0.0))
        ).alias("contends"),
        is_close.alias("is_close"),
    )
    candidates = ranked.filter("contends").withColumn(
        "in_doubt", count_if("is_close").over(node_window) > 0
    )
    return candidates.filter(col("in_doubt") | (col("rank") <= k)).drop(
        "contends", "is_close"
    )


def retained_pairs(neighbors: DataFrame) -> DataFrame:
    """Return one row per pair retained by either endpoint, with its maximum weight and each retaining endpoint's rank."""
    node_is_a = col("node_id") < col("neighbor_id")
    return (
        neighbors.filter("node_id != neighbor_id")
        .groupBy(*ordered_pair("node_id", "neighbor_id"))
        .agg(
            F.max("weight").alias("weight"),
            F.min(when(node_is_a, col("rank"))).alias("rank_at_a"),
            F.min(when(~node_is_a, col("rank"))).alias("rank_at_b"),
        )
    )


def reciprocal_pairs(neighbors: DataFrame) -> DataFrame:
    """Return the pairs retained by both endpoints."""
    return retained_pairs(neighbors).filter(
        "rank_at_a IS NOT NULL AND rank_at_b IS NOT NULL"
    )


def heaviest_edges(edges: DataFrame, budget: int) -> DataFrame:
    """Cardinality edge pruning: keep the top ``budget`` edges by weight, avoiding the single partition of a limit."""
    return (
        edges_by_weight(edges)
        .filter(col("sort_position") <= budget)
        .drop("sort_position")
    )


def prune_to_budget(assignments: DataFrame, max_block_size: int) -> DataFrame:
    """Keep the top edges within the standard budget: half the assignments in blocks that produce comparisons."""
    blocks = small_blocks(assignments, max_block_size).filter("size(entity_ids) >= 2")
    blocks, metrics = checkpoint_with_metrics(
        blocks, assigned=coalesce(F.sum(size("entity_ids")), lit(0))
    )
    return heaviest_edges(
        edges_within(blocks, max_block_size), metrics["assigned"] // 2
    )


def _ceil_mean_weight_units() -> Column:
    return integer_divide(
        F.sum("weight_units") + count("*") - 1, greatest(count("*"), lit(1))
    )


def mean_weight_pruning(edges: DataFrame) -> DataFrame:
    """Weighted node pruning: keep edges whose weight is at least the mean edge weight of either endpoint."""
    if "weight_rest" in edges.columns:
        raise ValueError(
            f"exact mean weights need a graph of blocks with at most {SMALL_BLOCK_SIZE} members"
        )
    edges = checkpoint(edges.select(*PAIR_COLUMNS, "weight_units", "weight"))
    endpoints = edges.select(explode_endpoints(), "weight_units")
    means = endpoints.groupBy("entity_id").agg(
        _ceil_mean_weight_units().alias("bar"), count("*").alias("degree")
    )
    units = col("weight_units")
    with_means = Lookup(means, "degree").attach_to_ends(edges, load="degree")
    flagged_edges = with_means.select(
        *PAIR_COLUMNS,
        "weight",
        (units >= col("bar_a")).alias("kept_by_a"),
        (units >= col("bar_b")).alias("kept_by_b"),
        (units >= edges.select(_ceil_mean_weight_units()).scalar()).alias(
            "reaches_global_mean"
        ),
    )
    return flagged_edges.filter("kept_by_a OR kept_by_b")


def cross_source_neighbors(
    edges: DataFrame, sources: DataFrame, k: int = 2
) -> DataFrame:
    """Return each entity's top ``k`` neighbors from other sources. Entities with no known source are excluded."""
    cross_source_edges = attach_to_ends(checkpoint(edges), sources).filter(
        "source_name_a != source_name_b"
    )
    node_is_a = col("node_id") < col("neighbor_id")
    neighbor_source = when(node_is_a, col("source_name_b")).otherwise(
        col("source_name_a")
    )
    directed = orient_edges(cross_source_edges).withColumn(
        "neighbor_source", neighbor_source
    )
    return top_k_neighbors(directed.drop("source_name_a", "source_name_b"), k)
