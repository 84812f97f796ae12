"""Streaming jobs that run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsieve.functions.line_formats import id_list_with_count
from pairsieve.plans.metablocking import NEIGHBOR_COLUMNS
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import new_scratch_path
from pairsieve.sources.tables import stream_table
from pairsieve.sources.text_files import stream_lines
from pairsieve.streaming import blocks, collection


def _read_blocks_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.live_blocks(spark, data_dir), stream_table(
        spark, data_dir, "membership_changes"
    )


def stream_block_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run block filtering (stage 1) on incoming block files, retracting blocks that later exceed the size limit."""
    lines = stream_lines(spark, inputs.text_folder(spark, data_dir, "block_lines"))
    return blocks.filter_arriving_blocks(
        lines, new_scratch_path(spark, "stream")
    ).result()


STREAM_BLOCK_FILTERING_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    sql.postings_ctes(2),
    "SELECT block_id, entity_id, cardinality FROM postings",
)


def stream_block_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each block's size and comparison count from a stream of assignments."""
    memberships = stream_table(spark, data_dir, "memberships")
    return blocks.track_cardinalities(
        memberships, new_scratch_path(spark, "stream")
    ).result()


STREAM_BLOCK_CARDINALITIES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(),
    "SELECT DISTINCT block_id, block_size, cardinality, cardinality < 3 AS passes_filter FROM postings",
)


def stream_block_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on blocks that gain more than ten entities in a one-hour window, indicating a faulty or stop-word key."""
    changes = stream_table(spark, data_dir, "membership_changes")
    return blocks.alert_on_floods(changes, new_scratch_path(spark, "stream")).result()


STREAM_BLOCK_FLOODS_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    """SELECT block_id, changed_at::DATE AS change_day, hour(changed_at) AS change_hour,
              count(DISTINCT entity_id) FILTER (change_kind = 'add') AS added_entities,
              count(DISTINCT entity_id) FILTER (change_kind = 'remove') AS removed_entities
       FROM valid_changes GROUP BY ALL HAVING added_entities > 10""",
)


def stream_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the entity-to-blocks index from an out-of-order change stream."""
    job = collection.track_entity_index(
        *_read_blocks_and_changes(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.result().select(
        "entity_id", *id_list_with_count("block_ids", "block_count")
    )


STREAM_ENTITY_INDEX_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    """SELECT entity_id, count(*) AS block_count, string_agg(block_id, ',' ORDER BY block_id) AS block_ids
       FROM changed GROUP BY entity_id""",
)


def stream_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each entity's top two candidates, retracting pairs that no longer qualify."""
    job = collection.track_neighbors(
        *_read_blocks_and_changes(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.result().select(NEIGHBOR_COLUMNS)


STREAM_CANDIDATE_PAIRS_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS, sql.pruning_ctes(2, "changed"), sql.SELECT_NEIGHBORS
)


def stream_overlap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily overlap index of the live block collection, restating past days for late-arriving changes."""
    job = collection.track_overlap_index(
        *_read_blocks_and_changes(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.result()


STREAM_OVERLAP_INDEX_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    """history AS (
        SELECT block_id, entity_id, changed_at, change_id, change_kind FROM valid_changes
        UNION ALL SELECT block_id, entity_id, '-infinity'::TIMESTAMP, 0, 'add' FROM assignments)""",
    """day_ends AS (
        SELECT change_day, block_id, entity_id, arg_max(change_kind, (changed_at, change_id)) = 'add' AS is_member
        FROM (SELECT DISTINCT changed_at::DATE AS change_day FROM valid_changes)
        JOIN history ON changed_at::DATE <= change_day GROUP BY ALL)""",
    """SELECT change_day, count(DISTINCT entity_id) FILTER (is_member) AS num_entities,
              count(*) FILTER (is_member) AS assignments, assignments / nullif(num_entities, 0) AS overlap_index
       FROM day_ends GROUP BY change_day""",
)
