"""Queries on a collection's pairwise comparisons and weighted blocking graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairsieve.functions.line_formats import id_list_with_count
from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.operators import comparisons, pruning, redundancy, weighting
from pairsieve.operators.blocks import attach_cardinality, with_block_size
from pairsieve.operators.index import enriched_assignments, enriched_postings
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources.outputs import write_table

_ARCHIVED_GRAPH_CTES = (sql.PARSED_BLOCKS, sql.postings_ctes(), sql.edges())


def block_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every within-block comparison in the block files, i.e. a matcher's workload without pruning."""
    postings = attach_cardinality(inputs.archived_blocks(spark, data_dir))
    return comparisons.block_comparisons(postings).select(
        "block_id", *PAIR_COLUMNS, "cardinality"
    )


BLOCK_COMPARISONS_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    "SELECT block_id, entity_a, entity_b, cardinality FROM comparisons",
)


def common_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shared block ids and the smallest such id for every pair that shares a block."""
    shared_blocks = comparisons.common_blocks(block_comparisons(spark, data_dir))
    min_block_id = col("block_ids")[0].alias("least_common_block")
    return shared_blocks.select(
        *PAIR_COLUMNS, *id_list_with_count("block_ids", "shared_count"), min_block_id
    )


COMMON_BLOCKS_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    """SELECT entity_a, entity_b, count(*) AS shared_count, string_agg(block_id, ',' ORDER BY block_id) AS block_ids,
              min(block_id) AS least_common_block
       FROM comparisons GROUP BY entity_a, entity_b""",
)


def least_common_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest shared block id for every pair that shares a block."""
    return comparisons.least_common_block(
        with_block_size(inputs.archived_blocks(spark, data_dir))
    )


LEAST_COMMON_BLOCK_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    "SELECT entity_a, entity_b, min(block_id) AS block_id FROM comparisons GROUP BY entity_a, entity_b",
)


def non_redundant_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comparisons in the enriched blocks, keeping each pair only in its least common block."""
    postings = with_block_size(
        enriched_assignments(inputs.archived_enriched_blocks(spark, data_dir))
    )
    return comparisons.non_redundant_comparisons(postings)


NON_REDUNDANT_COMPARISONS_SQL = sql.build_statement(
    sql.ENRICHED_ITEMS,
    sql.postings_ctes(),
    sql.edges(),
    """SELECT entity_a, entity_b, block_id, block_size FROM comparisons
       QUALIFY row_number() OVER (PARTITION BY entity_a, entity_b ORDER BY block_id) = 1""",
)


def pair_block_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down every stage 3 edge weight into the contribution of each shared block."""
    postings = enriched_postings(inputs.archived_enriched_blocks(spark, data_dir))
    return comparisons.pair_block_cardinalities(comparisons.block_comparisons(postings))


PAIR_BLOCK_CARDINALITIES_SQL = sql.build_statement(
    sql.ENRICHED_ITEMS,
    sql.DECLARED_POSTINGS,
    sql.edges(),
    """SELECT entity_a, entity_b, block_id, cardinality, 1 / cardinality AS contribution,
              contribution / sum(1 / cardinality) OVER (PARTITION BY entity_a, entity_b) AS weight_share
       FROM comparisons""",
)


def arcs_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full weighted graph of the unfiltered block files, including exact weights, for reuse in pruning."""
    edges = write_table(
        weighting.arcs_weights(block_comparisons(spark, data_dir)),
        new_scratch_path(spark, "edges"),
    )
    return edges.select(*PAIR_COLUMNS, "weight", "integer_weight")


ARCS_WEIGHTS_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    "SELECT entity_a, entity_b, weight, integer_weight FROM edges",
)


def edges_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges by descending weight, so a matcher processes the most likely duplicates first."""
    edges = weighting.arcs_weights(block_comparisons(spark, data_dir)).drop(
        "shared_count", "integer_weight"
    )
    return weighting.edges_by_weight(edges).select(
        *PAIR_COLUMNS, "weight", "sort_position"
    )


EDGES_BY_WEIGHT_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    """SELECT entity_a, entity_b, weight,
              row_number() OVER (ORDER BY exact DESC, finer DESC, entity_a, entity_b) AS sort_position
       FROM edges""",
)


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both directions of every edge from live blocks of up to ten members."""
    return pruning.orient_edges(inputs.wide_graph(spark, data_dir)).select(
        "node_id", "neighbor_id", "weight"
    )


ORIENT_EDGES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    "SELECT node_id, neighbor_id, weight FROM directed",
)


def edge_weight_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge weights under several block-overlap schemes, with one column per scheme."""
    edges = weighting.edge_weight_schemes(
        inputs.live_blocks(spark, data_dir), WIDE.max_block_size
    )
    return edges.select(
        *PAIR_COLUMNS,
        "weight",
        "shared_count",
        "jaccard",
        "enhanced_count",
        "enhanced_jaccard",
    )


EDGE_WEIGHT_SCHEMES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    """blocked AS (
        SELECT entity_id, count(*) AS blocks,
               ln((SELECT count(DISTINCT block_id) FROM comparisons) / count(*)) AS few_blocks
        FROM postings WHERE block_size > 1 GROUP BY entity_id)""",
    """linked AS (
        SELECT node_id AS entity_id, ln((SELECT count(*) FROM edges) / count(*)) AS few_edges
        FROM directed GROUP BY node_id)""",
    "entities AS (SELECT * FROM blocked JOIN linked USING (entity_id))",
    """SELECT entity_a, entity_b, weight, shared_count, shared_count / (a.blocks + b.blocks - shared_count) AS jaccard,
              shared_count * a.few_blocks * b.few_blocks AS enhanced_count,
              jaccard * a.few_edges * b.few_edges AS enhanced_jaccard
       FROM edges JOIN entities a ON a.entity_id = entity_a JOIN entities b ON b.entity_id = entity_b""",
)


def block_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-redundant and redundant comparisons in each block."""
    return redundancy.block_redundancy(inputs.archived_blocks(spark, data_dir))


BLOCK_REDUNDANCY_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    """SELECT block_id, cardinality, count(*) FILTER (is_own) AS own_comparisons,
              count(*) FILTER (NOT is_own) AS redundant_comparisons
       FROM (SELECT *, block_id = min(block_id) OVER (PARTITION BY entity_a, entity_b) AS is_own FROM comparisons)
       GROUP BY block_id, cardinality""",
)


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs that share at least two blocks and whose block sets have Jaccard similarity >= 0.5."""
    return redundancy.similar_entities(inputs.archived_blocks(spark, data_dir))


SIMILAR_ENTITIES_SQL = sql.build_statement(
    *_ARCHIVED_GRAPH_CTES,
    "entities AS (SELECT entity_id, count(*) AS blocks FROM assignments GROUP BY entity_id)",
    """SELECT entity_a, entity_b, shared_count, shared_count / (a.blocks + b.blocks - shared_count) AS jaccard
       FROM edges JOIN entities a ON a.entity_id = entity_a JOIN entities b ON b.entity_id = entity_b
       WHERE shared_count >= 2 AND jaccard >= 0.5""",
)
