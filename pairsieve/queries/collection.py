"""Queries that count, filter and list the blocks and entities of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairsieve.functions import line_formats
from pairsieve.operators import (
    attributes,
    balancing,
    blocks,
    diagnostics,
    index,
    overlap,
    redundancy,
)
from pairsieve.plans import resolution
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import checkpoint, new_scratch_path
from pairsieve.settings import STANDARD
from pairsieve.sources.outputs import write_table

_POSTING_COLUMNS = ["block_id", "entity_id", "cardinality"]
_SELECT_POSTINGS = "SELECT block_id, entity_id, cardinality FROM postings"


def block_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode block files into one row per block and member, merging lines with the same block id."""
    return inputs.archived_blocks(spark, data_dir)


BLOCK_ASSIGNMENTS_SQL = sql.build_statement(sql.PARSED_BLOCKS, "FROM assignments")


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of every live block."""
    return blocks.block_sizes(inputs.live_blocks(spark, data_dir))


BLOCK_SIZES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    "SELECT block_id, count(*) AS block_size FROM assignments GROUP BY 1",
)


def block_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairwise comparisons in every live block."""
    return blocks.block_cardinalities(inputs.live_blocks(spark, data_dir))


BLOCK_CARDINALITIES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(),
    "SELECT DISTINCT block_id, block_size, cardinality FROM postings",
)


def attach_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the block cardinality to every live assignment."""
    return blocks.attach_cardinality(inputs.live_blocks(spark, data_dir)).select(
        _POSTING_COLUMNS
    )


ATTACH_CARDINALITY_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, sql.postings_ctes(), _SELECT_POSTINGS
)


def filter_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live postings that pass the standard block size filter."""
    return blocks.postings_within_size_limit(
        inputs.live_blocks(spark, data_dir), STANDARD.max_block_size
    ).select(_POSTING_COLUMNS)


FILTER_BLOCKS_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, sql.postings_ctes(2), _SELECT_POSTINGS
)


def drop_singleton_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live postings of blocks that produce at least one comparison."""
    return blocks.drop_singleton_blocks(attach_cardinality(spark, data_dir))


DROP_SINGLETON_BLOCKS_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, sql.postings_ctes(), f"{_SELECT_POSTINGS} WHERE block_size > 1"
)


def enrich_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup entity index files by block, including singleton blocks, and list each member's block ids."""
    entities = index.entity_index(
        index.index_postings(inputs.archived_index(spark, data_dir))
    )
    members = index.enriched_members(entities).select("block_id", "member.*")
    return members.select(
        "block_id",
        "entity_id",
        line_formats.format_id_list(col("blocks.block_id")).alias("block_ids"),
    )


ENRICH_BLOCKS_SQL = sql.build_statement(
    sql.INDEX_ITEMS,
    "carried AS (SELECT entity_id, string_agg(block_id, ',' ORDER BY block_id) AS block_ids FROM postings GROUP BY 1)",
    "SELECT block_id, entity_id, block_ids FROM postings JOIN carried USING (entity_id)",
)


def blocks_by_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all blocks by ascending cardinality, with a running total of comparisons."""
    return blocks.blocks_by_cardinality(block_cardinalities(spark, data_dir))


BLOCKS_BY_CARDINALITY_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(),
    """SELECT *, row_number() OVER cheapest AS sort_position,
              (sum(cardinality) OVER cheapest)::BIGINT AS running_comparisons
       FROM (SELECT DISTINCT block_id, block_size, cardinality FROM postings)
       WINDOW cheapest AS (ORDER BY cardinality, block_id)""",
)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense ids from 1 in entity id order, so the largest dense id equals the entity count."""
    return blocks.distinct_entities(inputs.live_blocks(spark, data_dir))


DISTINCT_ENTITIES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    "SELECT DISTINCT entity_id, dense_rank() OVER (ORDER BY entity_id) AS dense_id FROM assignments",
)


def entity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct entities of the live collection."""
    return overlap.entity_count(inputs.live_blocks(spark, data_dir))


ENTITY_COUNT_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, "SELECT count(DISTINCT entity_id) AS num_entities FROM assignments"
)


def input_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean number of assignments per entity in the live collection before filtering."""
    return overlap.input_overlap(inputs.live_blocks(spark, data_dir))


INPUT_OVERLAP_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    """SELECT count(DISTINCT entity_id) AS num_entities, count(*) AS input_assignments,
              input_assignments / nullif(num_entities, 0) AS input_index
       FROM assignments""",
)


def entity_block_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert block files into a sorted list of block ids per entity."""
    entities = index.entity_block_ids(inputs.archived_blocks(spark, data_dir))
    return entities.select(
        "entity_id", *line_formats.id_list_with_count("block_ids", "block_count")
    )


ENTITY_BLOCK_IDS_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    """SELECT entity_id, count(*) AS block_count, string_agg(block_id, ',' ORDER BY block_id) AS block_ids
       FROM assignments GROUP BY entity_id""",
)


def top_blocks_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each entity's three smallest blocks and recompute the block cardinalities."""
    top_blocks = blocks.top_blocks_per_entity(
        blocks.attach_cardinality(inputs.live_blocks(spark, data_dir)), 3
    )
    top_blocks = checkpoint(
        top_blocks.select(
            "entity_id", "block_id", "rank", col("cardinality").alias("old_cardinality")
        )
    )
    return blocks.attach_cardinality(top_blocks).select(
        *top_blocks.columns, col("cardinality").alias("new_cardinality")
    )


TOP_BLOCKS_PER_ENTITY_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.TOP_THREE_BLOCKS,
    sql.postings_ctes(source="staying"),
    """SELECT entity_id, block_id, rank, staying.cardinality AS old_cardinality, postings.cardinality AS new_cardinality
       FROM staying JOIN postings USING (entity_id, block_id)""",
)


def filter_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained comparisons and entity coverage for every possible block size limit."""
    return diagnostics.filter_bound_sweep(inputs.live_blocks(spark, data_dir))


FILTER_BOUND_SWEEP_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(),
    """SELECT size_limit, count(DISTINCT block_id) FILTER (block_size = size_limit) AS blocks_of_size,
              count(DISTINCT block_id) AS kept_blocks, count(*) AS kept_assignments,
              (sum(block_size - 1) // 2)::BIGINT AS kept_comparisons,
              count(DISTINCT entity_id) FILTER (block_size > 1) AS covered_entities
       FROM (SELECT DISTINCT block_size AS size_limit FROM postings) JOIN postings ON block_size <= size_limit
       GROUP BY size_limit""",
)


def uncovered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entities with no comparisons under the standard filter, and the smallest block that would cover each."""
    return diagnostics.uncovered_entities(
        inputs.live_blocks(spark, data_dir), STANDARD.max_block_size
    )


UNCOVERED_ENTITIES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(),
    """SELECT entity_id, count(*) AS block_count,
              first(block_id ORDER BY block_size, block_id) FILTER (block_size > 2) AS rescue_block_id,
              min(block_size) FILTER (block_size > 2) AS rescue_block_size
       FROM postings GROUP BY entity_id HAVING NOT bool_or(block_size = 2)""",
)


def duplicate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with identical members, which are double-counted in edge weights."""
    return redundancy.duplicate_blocks(inputs.live_blocks(spark, data_dir))


DUPLICATE_BLOCKS_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    "listed AS (SELECT block_id, list(entity_id ORDER BY entity_id) AS members FROM assignments GROUP BY block_id)",
    """SELECT block_id, len(members) AS block_size, min(block_id) OVER twins AS first_block_id,
              count(*) OVER twins AS copies
       FROM listed WHERE len(members) > 1 WINDOW twins AS (PARTITION BY members) QUALIFY copies > 1""",
)


def token_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage 1 input from raw records, with one block per token regardless of attribute."""
    return resolution.token_blocking(
        inputs.profiles(spark, data_dir), new_scratch_path(spark, "token_blocks")
    )


TOKEN_BLOCKING_SQL = sql.build_statement(
    sql.TOKENS,
    sql.postings_ctes(source="tokens"),
    """SELECT *, dense_rank() OVER (ORDER BY token) AS block_id
       FROM (SELECT block_id AS token, entity_id, block_size FROM postings WHERE block_size > 1)""",
)


def align_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align source schemas by grouping differently named attributes that have similar values."""
    groups = attributes.attribute_groups(inputs.profiles(spark, data_dir))
    return write_table(groups, new_scratch_path(spark, "attributes"))


def balanced_work_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-balance all comparisons of the unfiltered live blocks across 64 matchers, splitting blocks as needed."""
    return write_table(
        balancing.work_packages(inputs.live_blocks(spark, data_dir)),
        new_scratch_path(spark, "packages"),
    )
