"""Cleaning, counting and filtering a block collection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    sort_array,
)

from pairsieve.functions.weights import (
    SMALL_BLOCK_SIZE,
    block_cardinality,
    integer_divide,
)
from pairsieve.operators.ordering import (
    with_position,
    with_position_in_group,
    with_running_totals,
)
from pairsieve.operators.skew import first_per_group, with_group_size, with_size_above
from pairsieve.settings import require_positive

ASSIGNMENT_COLUMNS = ["block_id", "entity_id"]


def clean_assignments(raw_df: DataFrame) -> DataFrame:
    """Select assignments from raw rows, dropping nulls and duplicates because a block is a set."""
    return (
        raw_df.select(ASSIGNMENT_COLUMNS)
        .filter("block_id IS NOT NULL AND entity_id IS NOT NULL")
        .distinct()
    )


def block_assignments(blocks: DataFrame) -> DataFrame:
    """Explode blocks into assignments, merging rows of the same block and deduplicating its members."""
    return clean_assignments(
        blocks.select("block_id", explode_outer("entity_ids").alias("entity_id"))
    )


def block_sizes(assignments: DataFrame) -> DataFrame:
    """Count the members of each block."""
    return assignments.groupBy("block_id").agg(count("*").alias("block_size"))


def block_cardinalities(assignments: DataFrame) -> DataFrame:
    """Return each block's size and cardinality (the number of comparisons it implies)."""
    return block_sizes(assignments).withColumn(
        "cardinality", block_cardinality(col("block_size"))
    )


def with_block_size(assignments: DataFrame) -> DataFrame:
    """Add ``block_size`` to each assignment."""
    return with_group_size(assignments, "block_id", "entity_id", "block_size")


def attach_cardinality(assignments: DataFrame) -> DataFrame:
    """Build postings by adding the block's size and cardinality to each assignment."""
    return with_block_size(assignments).withColumn(
        "cardinality", block_cardinality(col("block_size"))
    )


def filter_blocks(postings: DataFrame, cardinality_below: int | None) -> DataFrame:
    """Keep the blocks whose cardinality is less than ``cardinality_below``; ``None`` keeps all blocks."""
    return (
        postings
        if cardinality_below is None
        else postings.filter(col("cardinality") < cardinality_below)
    )


def drop_singleton_blocks(postings: DataFrame) -> DataFrame:
    """Keep the blocks that imply at least one comparison."""
    return postings.filter(col("cardinality") >= 1)


def small_blocks(
    assignments: DataFrame, max_size: int, block_key: Sequence[str] = ("block_id",)
) -> DataFrame:
    """Return the blocks with at most ``max_size`` members, each with its members in ascending order.

    ``max_size + 1`` members are enough to detect an oversized block, so no task shuffles more rows than that per block.
    For ``max_size <= 2``, a plain aggregation gives the same result without sorting.
    """
    require_positive("max_size", max_size)
    assignments = assignments.select(*block_key, "entity_id")
    if max_size <= 2:
        min_max_ids = array_distinct(
            array(F.min("entity_id"), F.max("entity_id"))
        ).alias("entity_ids")
        blocks = assignments.groupBy(*block_key).agg(
            count("*").alias("block_size"), min_max_ids
        )
        return blocks.filter(col("block_size") <= max_size).drop("block_size")
    ordered_window = Window.partitionBy(*block_key).orderBy("entity_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        first_per_group(assignments, block_key, ["entity_id"], max_size + 1)
        .withColumn("entity_ids", collect_list("entity_id").over(unbounded_window))
        .filter((col("rank") == 1) & (F.size("entity_ids") <= max_size))
        .select(*block_key, "entity_ids")
    )


def postings_within_size_limit(
    assignments: DataFrame, max_block_size: int | None
) -> DataFrame:
    """Return the postings of blocks with at most ``max_block_size`` members. A small limit avoids a join."""
    if max_block_size is None:
        return attach_cardinality(assignments)
    if max_block_size > SMALL_BLOCK_SIZE:
        return filter_blocks(
            attach_cardinality(assignments), math.comb(max_block_size, 2) + 1
        )
    size = F.size("entity_ids").cast("bigint")
    return small_blocks(assignments, max_block_size).select(
        "block_id",
        explode("entity_ids").alias("entity_id"),
        size.alias("block_size"),
        block_cardinality(size).alias("cardinality"),
    )


def top_blocks_per_entity(postings: DataFrame, n: int = 3) -> DataFrame:
    """Keep each entity's ``n`` smallest blocks, with their ``rank``. Block sizes must be recomputed afterwards."""
    require_positive("n", n)
    return first_per_group(postings, ["entity_id"], ["block_size", "block_id"], n)


def distinct_entities(assignments: DataFrame) -> DataFrame:
    """Return each distinct entity with ``dense_id``, its 1-based position in ascending id order."""
    return with_position(
        assignments.select("entity_id").distinct(), ["entity_id"], "dense_id"
    )


def blocks_by_cardinality(cardinalities: DataFrame) -> DataFrame:
    """Number the blocks by ascending cardinality and add a running total of comparisons."""
    sort_keys = ["cardinality", "block_id"]
    return with_running_totals(
        cardinalities,
        sort_keys,
        sort_position=lit(1),
        running_comparisons=col("cardinality"),
    )


def chunk_block_members(assignments: DataFrame, run_length: int) -> DataFrame:
    """Split each block's sorted members into chunks of at most ``run_length``, numbered by ``run_no`` from 1."""
    require_positive("run_length", run_length)
    sized = with_size_above(
        assignments, "block_id", "entity_id", "long_size", run_length
    )
    is_single_chunk = col("long_size").isNull()
    unsplit = sized.filter(is_single_chunk).select(
        *ASSIGNMENT_COLUMNS, lit(1).alias("run_no")
    )
    ranked = with_position_in_group(
        sized.filter(~is_single_chunk), "block_id", ["entity_id"], "place"
    )
    split = ranked.select(
        *ASSIGNMENT_COLUMNS,
        (integer_divide(col("place") - 1, lit(run_length)) + 1).alias("run_no"),
    )
    members = sort_array(collect_list("entity_id")).alias("entity_ids")
    return unsplit.union(split).groupBy("block_id", "run_no").agg(members)
