"""Nested representations of a block collection: the entity index and enriched blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    inline_outer,
    sort_array,
    struct,
)

from pairsieve.functions.weights import block_cardinality
from pairsieve.operators.blocks import (
    ASSIGNMENT_COLUMNS,
    block_assignments,
    drop_singleton_blocks,
)
from pairsieve.operators.skew import Lookup, hot_keys, salted_join
from pairsieve.session import checkpoint


def entity_index(postings: DataFrame) -> DataFrame:
    """Return each entity with its blocks and their cardinalities, sorted by block id."""
    # Repartition first to skip map-side aggregation, which does not reduce the shuffle size for collect_list.
    return _collect_blocks(postings.repartition("entity_id"))


def _collect_blocks(postings: DataFrame) -> DataFrame:
    blocks = sort_array(collect_list(struct("block_id", "cardinality")))
    return postings.groupBy("entity_id").agg(blocks.alias("blocks"))


def entity_block_ids(assignments: DataFrame) -> DataFrame:
    """Return each entity with its block ids in ascending order."""
    return assignments.groupBy("entity_id").agg(
        sort_array(collect_list("block_id")).alias("block_ids")
    )


def index_postings(index: DataFrame) -> DataFrame:
    """Flatten an entity index into postings, keeping the largest cardinality if an entity lists a block repeatedly."""
    exploded = index.select("entity_id", inline_outer("blocks"))
    return exploded.groupBy("entity_id", "block_id").agg(
        F.max("cardinality").alias("cardinality")
    )


def merged_index(index: DataFrame) -> DataFrame:
    """Merge an entity index into one row per entity. Rows are shuffled once, before their arrays are exploded."""
    return _collect_blocks(index_postings(index.repartition("entity_id")))


def surviving_blocks(index: DataFrame) -> DataFrame:
    """Return each distinct block and cardinality in an index, flagging whether it agrees with the block's member count."""
    postings = index.select("entity_id", inline_outer("blocks")).filter(
        "block_id IS NOT NULL"
    )
    member_counts = postings.groupBy("block_id").agg(
        count_distinct("entity_id").alias("member_count")
    )
    hot_blocks = hot_keys(member_counts, "block_id", "member_count")
    declared = salted_join(
        postings.drop("entity_id").distinct(),
        member_counts,
        "block_id",
        "cardinality",
        hot=hot_blocks,
    )
    return declared.withColumn(
        "is_consistent", col("cardinality") == block_cardinality(col("member_count"))
    )


def enriched_members(index: DataFrame) -> DataFrame:
    """Return one row per block and ``member``, a struct of the entity's full index row. Requires no shuffle."""
    exploded = index.select(
        inline_outer("blocks"), struct("entity_id", "blocks").alias("member")
    )
    return exploded.filter("block_id IS NOT NULL").select("block_id", "member")


def enrich_blocks(index: DataFrame) -> DataFrame:
    """Regroup an entity index by block, embedding each member's full index row."""
    members = enriched_members(index).repartition("block_id")
    return members.groupBy("block_id").agg(
        sort_array(collect_list("member")).alias("members")
    )


def enriched_assignments(enriched_blocks: DataFrame) -> DataFrame:
    """Flatten enriched blocks into assignments, dropping the members' nested block lists."""
    return block_assignments(
        enriched_blocks.select("block_id", col("members.entity_id").alias("entity_ids"))
    )


def block_members(enriched_blocks: DataFrame) -> DataFrame:
    """Convert enriched blocks to plain blocks, one row per block with its entity ids in ascending order."""
    members = sort_array(collect_list("entity_id")).alias("entity_ids")
    return enriched_assignments(enriched_blocks).groupBy("block_id").agg(members)


def enriched_postings(enriched_blocks: DataFrame) -> DataFrame:
    """Flatten enriched blocks into postings, using the declared cardinalities without recomputing them.

    A block's cardinality is the largest value that its own members declare for it. Blocks whose declared
    cardinality is missing or 0 are dropped.
    """
    matching_entries = F.filter(
        "blocks", lambda entry: entry["block_id"] == col("block_id")
    )
    members = enriched_blocks.select("block_id", inline_outer("members"))
    declared = members.select(
        *ASSIGNMENT_COLUMNS, array_max(matching_entries["cardinality"]).alias("stated")
    )
    assignments = checkpoint(
        declared.groupBy(ASSIGNMENT_COLUMNS).agg(F.max("stated").alias("stated"))
    )
    blocks = assignments.groupBy("block_id").agg(
        count("*").alias("block_size"), F.max("stated").alias("cardinality")
    )
    postings = Lookup(blocks, "block_size").join(
        assignments.drop("stated"), "block_id", "entity_id", load="block_size"
    )
    return drop_singleton_blocks(postings)
