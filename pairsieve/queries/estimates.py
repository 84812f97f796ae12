"""Approximate statistics on the live collection, for choosing settings before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsieve.operators import estimates
from pairsieve.queries import inputs
from pairsieve.sources.tables import read_table


def approx_overlap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the entity count, block count and overlap index of the raw collection in one scan."""
    return estimates.approx_overlap_index(read_table(spark, data_dir, "memberships"))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stop-word blocks (heavy hitters with at least 0.5% of the raw rows) in one scan."""
    return estimates.approx_heavy_blocks(read_table(spark, data_dir, "memberships"))


def approx_collection_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of block size, blocks per entity and edge weight, for tuning thresholds."""
    edges = inputs.wide_graph(spark, data_dir)
    return estimates.approx_collection_quantiles(
        inputs.live_blocks(spark, data_dir), edges
    )


def approx_distinct_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph's edge count under several block size limits and with no limit."""
    return estimates.approx_distinct_comparisons(inputs.live_blocks(spark, data_dir))


def approx_neighborhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's neighbor count before any filtering or pruning."""
    return estimates.approx_neighborhood_sizes(inputs.live_blocks(spark, data_dir))
