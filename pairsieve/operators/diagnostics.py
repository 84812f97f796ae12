"""Diagnostic reports on the comparison cost of a block collection and the effect of each pipeline stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from pairsieve.functions.pairs import explode_endpoints
from pairsieve.functions.weights import block_cardinality
from pairsieve.operators.blocks import (
    block_sizes,
    drop_singleton_blocks,
    with_block_size,
)
from pairsieve.operators.ordering import with_running_totals
from pairsieve.operators.overlap import change_pct, entity_count
from pairsieve.operators.pruning import retained_pairs
from pairsieve.settings import max_block_size_below

UNKNOWN_SOURCE = "unknown"


def _union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas by name, so that one aggregation replaces several plus their joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stage_funnel(
    assignments: DataFrame,
    filtered_postings: DataFrame,
    edges: DataFrame,
    neighbors: DataFrame,
) -> DataFrame:
    """Count the blocks, entities, assignments and comparisons left after each stage; a pair counts as a block of two."""
    collections = {
        "input": assignments,
        "filtered": filtered_postings,
        "preprocessed": drop_singleton_blocks(filtered_postings),
    }
    graphs = {"weighted": edges, "pruned": retained_pairs(neighbors)}
    members = _union_all(
        *(
            df.select(lit(stage).alias("stage"), "entity_id")
            for stage, df in collections.items()
        ),
        *(
            pairs.select(lit(stage).alias("stage"), explode_endpoints())
            for stage, pairs in graphs.items()
        ),
    )
    blocks = _union_all(
        *(
            block_sizes(df).select(lit(stage).alias("stage"), "block_size")
            for stage, df in collections.items()
        ),
        *(
            pairs.select(lit(stage).alias("stage"), lit(2).alias("block_size"))
            for stage, pairs in graphs.items()
        ),
    )
    all_stages = assignments.sparkSession.tvf.explode(
        lit([*collections, *graphs])
    ).toDF("stage")
    size = coalesce("block_size", lit(0))
    stage_stats = (
        _union_all(all_stages, blocks, members.distinct())
        .groupBy("stage")
        .agg(
            count("block_size").alias("block_count"),
            count("entity_id").alias("entity_count"),
            F.sum(size).alias("assignments"),
            F.sum(block_cardinality(size)).alias("comparisons"),
        )
    )
    input_entity_count = assignments.select(count_distinct("entity_id")).scalar()
    return stage_stats.withColumn(
        "overlap_index", try_divide("assignments", input_entity_count)
    )


def filter_bound_sweep(assignments: DataFrame) -> DataFrame:
    """For each distinct block size, report what a filter with that size limit would keep."""
    blocks = block_sizes(assignments).select(
        col("block_size").alias("size_limit"), "block_id"
    )
    comparable = with_block_size(assignments).filter("block_size >= 2")
    entities = comparable.groupBy("entity_id").agg(
        F.min("block_size").alias("size_limit")
    )
    counts_by_size = (
        _union_all(blocks, entities)
        .groupBy("size_limit")
        .agg(
            count("block_id").alias("blocks_of_size"),
            count("entity_id").alias("first_covered"),
        )
    )
    size = col("size_limit")
    block_count = col("blocks_of_size")
    return with_running_totals(
        counts_by_size,
        ["size_limit"],
        kept_blocks=block_count,
        kept_assignments=block_count * size,
        kept_comparisons=block_count * block_cardinality(size),
        covered_entities=col("first_covered"),
    ).drop("first_covered")


def max_block_size_for_budget(
    assignments: DataFrame, comparisons_per_entity: int
) -> int:
    """Return the largest block size limit that keeps the average comparisons per entity within the budget."""
    size = col("block_size")
    budget = comparisons_per_entity * entity_count(assignments).first()[0]
    size_histogram = (
        block_sizes(assignments)
        .filter(size <= max_block_size_below(budget + 1))
        .groupBy(size)
        .count()
    )
    cumulative_costs = with_running_totals(
        size_histogram, [size], comparisons=col("count") * block_cardinality(size)
    )
    return (
        cumulative_costs.filter(col("comparisons") <= budget)
        .agg(F.max(size))
        .first()[0]
        or 1
    )


def uncovered_entities(assignments: DataFrame, max_block_size: int) -> DataFrame:
    """Return the entities with no comparison under the size limit, each with the smallest block that would give it one."""
    size = col("block_size")
    entities = (
        with_block_size(assignments)
        .groupBy("entity_id")
        .agg(
            count("*").alias("block_count"),
            bool_or(size.between(2, max_block_size)).alias("is_covered"),
            F.min(when(size > max_block_size, struct("block_size", "block_id"))).alias(
                "rescue"
            ),
        )
    )
    return entities.filter("NOT is_covered").select(
        "entity_id",
        "block_count",
        col("rescue.block_id").alias("rescue_block_id"),
        col("rescue.block_size").alias("rescue_block_size"),
    )


def entity_comparison_load(edges: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return each entity's edge count, total weight, number of entities that retain it, and retained pair count."""
    is_entity_a = col("entity_id") == col("entity_a")
    is_chosen = (
        when(is_entity_a, col("rank_at_b")).otherwise(col("rank_at_a")).isNotNull()
    )
    retained = retained_pairs(neighbors).select("*", explode_endpoints())
    return (
        _union_all(
            edges.select(explode_endpoints(), "weight"),
            retained.select("entity_id", is_chosen.alias("chosen")),
        )
        .groupBy("entity_id")
        .agg(
            count("weight").alias("edge_count"),
            F.sum("weight").alias("total_weight"),
            count_if("chosen").alias("chosen_by"),
            count("chosen").alias("candidate_count"),
        )
    )


def overlap_by_source(
    assignments: DataFrame, neighbors: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count assignments before and after pruning, grouped by entity source."""
    retained = retained_pairs(neighbors).select(
        explode_endpoints(), lit(True).alias("retained")
    )
    entities = (
        _union_all(assignments, retained)
        .groupBy("entity_id")
        .agg(count("block_id").alias("before"), count("retained").alias("after"))
    )
    return (
        entities.join(sources, "entity_id", "left")
        .groupBy(coalesce("source_name", lit(UNKNOWN_SOURCE)).alias("source_name"))
        .agg(
            count("*").alias("num_entities"),
            F.sum("before").alias("input_assignments"),
            F.sum("after").alias("output_assignments"),
        )
        .withColumn(
            "change_pct",
            change_pct(col("input_assignments"), col("output_assignments")),
        )
    )
