"""Queries that generate candidate pairs from blocks.

Unless stated otherwise, each job uses blocks of two to ten members and keeps the top two neighbors per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.tokens import tokens
from pairsieve.operators import pruning
from pairsieve.operators.blocks import (
    ASSIGNMENT_COLUMNS,
    top_blocks_per_entity,
    with_block_size,
)
from pairsieve.operators.diagnostics import max_block_size_for_budget
from pairsieve.operators.profiles import (
    compare_tokens,
    entity_sources,
    profile_tokens,
    token_assignments,
)
from pairsieve.plans import metablocking
from pairsieve.plans.resolution import combine_blockings
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import checkpoint, new_scratch_path
from pairsieve.settings import STANDARD, UNFILTERED, WIDE
from pairsieve.sources.outputs import write_table
from pairsieve.sources.tables import (
    repartition_small_scan,
    read_table,
    create_session_for_tables,
)

_WIDE_RUN_CTES = (sql.LIVE_BLOCKS, sql.pruning_ctes(10))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 1 to 3 with the standard settings and write the top two duplicate candidates per live entity."""
    neighbors = metablocking.candidate_pairs(
        inputs.live_blocks(spark, data_dir), STANDARD
    )
    return write_table(neighbors, new_scratch_path(spark, "neighbors"))


CANDIDATE_PAIRS_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, sql.pruning_ctes(2), sql.SELECT_NEIGHBORS
)


def candidate_pairs_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 1 to 3 without block filtering, so entities that appear only in large blocks also get candidates."""
    neighbors = metablocking.candidate_pairs(
        inputs.live_blocks(spark, data_dir), UNFILTERED
    )
    return write_table(neighbors, new_scratch_path(spark, "neighbors"))


CANDIDATE_PAIRS_UNFILTERED_SQL = sql.build_statement(
    sql.LIVE_BLOCKS, sql.pruning_ctes(None), sql.SELECT_NEIGHBORS
)


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two neighbors by edge weight for each live entity."""
    return inputs.wide_neighbors(spark, data_dir)


TOP_K_NEIGHBORS_SQL = sql.build_statement(*_WIDE_RUN_CTES, sql.SELECT_NEIGHBORS)


def budgeted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates using the largest block size limit that fits a budget of 20 comparisons per entity."""
    assignments = checkpoint(inputs.live_blocks(spark, data_dir))
    settings = STANDARD.with_max_block_size(
        max_block_size_for_budget(assignments, comparisons_per_entity=20)
    )
    return metablocking.candidate_pairs(assignments, settings)


BUDGETED_CANDIDATES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.postings_ctes(prefix="all_"),
    """postings AS (
        SELECT * FROM all_postings
        QUALIFY sum(block_size - 1) OVER (ORDER BY block_size) // 2
            <= (SELECT 20 * count(DISTINCT entity_id) FROM assignments))""",
    sql.edges(),
    sql.neighbors_ctes(),
    sql.SELECT_NEIGHBORS,
)


def top_blocks_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each entity's three smallest blocks, recompute block sizes, then weight and prune the edges."""
    top_blocks = top_blocks_per_entity(
        with_block_size(inputs.live_blocks(spark, data_dir)), 3
    )
    return metablocking.candidate_pairs(top_blocks.select(ASSIGNMENT_COLUMNS), WIDE)


TOP_BLOCKS_CANDIDATES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.TOP_THREE_BLOCKS,
    sql.pruning_ctes(10, "staying"),
    sql.SELECT_NEIGHBORS,
)


def reciprocal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only pairs in which each entity is among the other's top two neighbors, to favor precision."""
    return pruning.reciprocal_pairs(inputs.wide_neighbors(spark, data_dir))


RECIPROCAL_CANDIDATES_SQL = sql.build_statement(
    *_WIDE_RUN_CTES,
    """SELECT a.node_id AS entity_a, b.node_id AS entity_b, a.weight, a.rank AS rank_at_a, b.rank AS rank_at_b
       FROM neighbors a JOIN neighbors b ON a.node_id = b.neighbor_id AND a.neighbor_id = b.node_id
       WHERE a.node_id < b.node_id""",
)


def top_edges_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the highest-weight edges within a global comparison budget of half the retained assignment count."""
    return pruning.prune_to_budget(
        inputs.live_blocks(spark, data_dir), WIDE.max_block_size
    ).select(*PAIR_COLUMNS, "weight")


TOP_EDGES_OVERALL_SQL = sql.build_statement(
    *_WIDE_RUN_CTES,
    """SELECT entity_a, entity_b, weight FROM edges
       QUALIFY row_number() OVER (ORDER BY exact DESC, entity_a, entity_b)
           <= (SELECT count(*) // 2 FROM postings WHERE block_size > 1)""",
)


def mean_weight_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep edges whose weight is at least the mean edge weight of either endpoint, with no top-k limit."""
    return pruning.mean_weight_pruning(inputs.wide_graph(spark, data_dir))


MEAN_WEIGHT_PRUNING_SQL = sql.build_statement(
    *_WIDE_RUN_CTES,
    "around AS (SELECT node_id, sum(exact) AS total, count(*) AS n FROM directed GROUP BY node_id)",
    """SELECT entity_a, entity_b, weight, exact * a.n >= a.total AS kept_by_a, exact * b.n >= b.total AS kept_by_b,
              exact * (SELECT count(*) FROM edges) >= (SELECT sum(exact) FROM edges) AS reaches_global_mean
       FROM edges JOIN around a ON a.node_id = entity_a JOIN around b ON b.node_id = entity_b
       WHERE kept_by_a OR kept_by_b""",
)


def cross_source_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top two candidates from other sources, for record linkage."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    sources = entity_sources(inputs.profiles(spark, data_dir))
    neighbors = pruning.cross_source_neighbors(
        inputs.wide_graph(spark, data_dir), sources, WIDE.k
    )
    return neighbors.select(*metablocking.NEIGHBOR_COLUMNS, "neighbor_source")


CROSS_SOURCE_CANDIDATES_SQL = sql.build_statement(
    *_WIDE_RUN_CTES,
    sql.SOURCES,
    """SELECT node_id, neighbor_id, weight,
              row_number() OVER (PARTITION BY node_id ORDER BY exact DESC, neighbor_id) AS rank,
              b.source_name AS neighbor_source
       FROM directed JOIN sources a ON a.entity_id = node_id JOIN sources b ON b.entity_id = neighbor_id
       WHERE a.source_name <> b.source_name QUALIFY rank <= 2""",
)


def document_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two duplicate candidates for each document, based on shared rare tokens."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    document_tokens = documents.select(
        col("doc_id").alias("entity_id"), tokens("text").alias("tokens")
    )
    return metablocking.candidate_pairs(token_assignments(document_tokens), WIDE)


DOCUMENT_CANDIDATES_SQL = sql.build_statement(
    """assignments AS (
        SELECT DISTINCT lower(token) AS block_id, doc_id AS entity_id
        FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS token FROM documents))""",
    sql.pruning_ctes(10),
    sql.SELECT_NEIGHBORS,
)


def combined_blocking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates from the union of live and token blocks, to find duplicates that either alone misses."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    token_blocks = token_assignments(profile_tokens(inputs.profiles(spark, data_dir)))
    return metablocking.candidate_pairs(
        combine_blockings(inputs.live_blocks(spark, data_dir), token_blocks), WIDE
    )


COMBINED_BLOCKING_CANDIDATES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.TOKENS,
    "combined AS (FROM tokens UNION ALL SELECT '#' || block_id, entity_id FROM assignments)",
    sql.pruning_ctes(10, "combined"),
    sql.SELECT_NEIGHBORS,
)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each retained pair by token overlap and write the match results."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    pairs = checkpoint(
        pruning.retained_pairs(inputs.wide_neighbors(spark, data_dir)).select(
            *PAIR_COLUMNS, "weight"
        )
    )
    scored_pairs = compare_tokens(
        pairs, profile_tokens(inputs.profiles(spark, data_dir))
    )
    return write_table(scored_pairs, new_scratch_path(spark, "matches"))


MATCH_CANDIDATES_SQL = sql.build_statement(
    *_WIDE_RUN_CTES,
    sql.TOKENS,
    sql.TOKEN_SIMILARITY,
    "SELECT *, similarity >= 0.5 AS is_match FROM compared",
)
