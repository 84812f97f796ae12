"""Jobs that report pipeline diagnostics and evaluate results against labelled pairs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pairsieve.operators import diagnostics, evaluation, labels, overlap
from pairsieve.operators.blocks import postings_within_size_limit
from pairsieve.operators.profiles import entity_sources
from pairsieve.operators.pruning import orient_edges, top_k_neighbors
from pairsieve.operators.weighting import blocking_graph
from pairsieve.plans.metablocking import candidate_pairs
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import checkpoint
from pairsieve.settings import STANDARD, WIDE
from pairsieve.sources.tables import create_session_for_tables

_STANDARD_RUN_CTES = (sql.LIVE_BLOCKS, sql.pruning_ctes(2))
_TRACED_PAIRS_CTES = (
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    sql.postings_ctes(prefix="all_"),
    sql.PAIR_LABELS,
    """together AS (
        SELECT entity_a, entity_b, min(a.block_size) AS smallest_shared_size
        FROM verdicts JOIN all_postings a ON a.entity_id = entity_a
        SEMI JOIN assignments b ON b.entity_id = entity_b AND b.block_id = a.block_id
        GROUP BY ALL)""",
    """traced AS (
        SELECT entity_a, entity_b, verdict, smallest_shared_size, smallest_shared_size IS NOT NULL AS blocked,
               exact IS NOT NULL AS filtered, best_rank IS NOT NULL AS pruned
        FROM verdicts LEFT JOIN together USING (entity_a, entity_b)
        LEFT JOIN edges USING (entity_a, entity_b) LEFT JOIN retained USING (entity_a, entity_b))""",
)


def output_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the assignments per entity after a standard run on the live block collection."""
    assignments = inputs.live_blocks(spark, data_dir)
    return overlap.output_overlap(assignments, candidate_pairs(assignments))


OUTPUT_OVERLAP_SQL = sql.build_statement(
    *_STANDARD_RUN_CTES,
    sql.report_ctes("retained"),
    "SELECT output_assignments, output_index FROM report",
)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks, entities and comparisons remaining after each stage of a standard run."""
    assignments = inputs.live_blocks(spark, data_dir)
    filtered_postings = checkpoint(
        postings_within_size_limit(assignments, STANDARD.max_block_size)
    )
    edges = checkpoint(blocking_graph(filtered_postings, STANDARD.max_block_size))
    return diagnostics.stage_funnel(
        assignments,
        filtered_postings,
        edges,
        top_k_neighbors(orient_edges(edges), STANDARD.k),
    )


STAGE_FUNNEL_SQL = sql.build_statement(
    *_STANDARD_RUN_CTES,
    sql.postings_ctes(prefix="all_"),
    """members AS (
        SELECT 'input' AS stage, [block_id] AS block, entity_id, block_size FROM all_postings
        UNION ALL SELECT 'filtered', [block_id], entity_id, block_size FROM postings
        UNION ALL SELECT 'preprocessed', [block_id], entity_id, block_size FROM postings WHERE block_size > 1
        UNION ALL SELECT 'weighted', [entity_a, entity_b], unnest([entity_a, entity_b]), 2 FROM edges
        UNION ALL SELECT 'pruned', [entity_a, entity_b], unnest([entity_a, entity_b]), 2 FROM retained)""",
    """SELECT stage, count(DISTINCT block) AS block_count, count(DISTINCT entity_id) AS entity_count,
              count(entity_id) AS assignments, coalesce(sum(block_size - 1) // 2, 0)::BIGINT AS comparisons,
              count(entity_id) / nullif((SELECT count(DISTINCT entity_id) FROM all_postings), 0) AS overlap_index
       FROM (SELECT unnest(['input', 'filtered', 'preprocessed', 'weighted', 'pruned']) AS stage)
       LEFT JOIN members USING (stage) GROUP BY stage""",
)


def overlap_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap metrics of a standard run by data source."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    assignments = inputs.live_blocks(spark, data_dir)
    sources = entity_sources(inputs.profiles(spark, data_dir))
    return diagnostics.overlap_by_source(
        assignments, candidate_pairs(assignments), sources
    )


OVERLAP_BY_SOURCE_SQL = sql.build_statement(
    *_STANDARD_RUN_CTES,
    sql.SOURCES,
    """counted AS (
        SELECT entity_id, true AS is_input FROM assignments
        UNION ALL SELECT unnest([entity_a, entity_b]), false FROM retained)""",
    """SELECT coalesce(sources.source_name, 'unknown') AS source_name, count(DISTINCT entity_id) AS num_entities,
              count(*) FILTER (is_input) AS input_assignments, count(*) FILTER (NOT is_input) AS output_assignments,
              (output_assignments - input_assignments) / input_assignments * 100 AS change_pct
       FROM counted LEFT JOIN sources USING (entity_id) GROUP BY 1""",
)


def entity_comparison_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's edges before pruning and candidate pairs after pruning, to identify hub records."""
    edges = inputs.wide_graph(spark, data_dir)
    return diagnostics.entity_comparison_load(
        edges, top_k_neighbors(orient_edges(edges), WIDE.k)
    )


ENTITY_COMPARISON_LOAD_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    """SELECT d.node_id AS entity_id, count(*) AS edge_count, sum(d.weight) AS total_weight,
              count(theirs.rank) AS chosen_by, count(coalesce(theirs.rank, own.rank)) AS candidate_count
       FROM directed d
       LEFT JOIN neighbors own ON own.node_id = d.node_id AND own.neighbor_id = d.neighbor_id
       LEFT JOIN neighbors theirs ON theirs.node_id = d.neighbor_id AND theirs.neighbor_id = d.node_id
       GROUP BY d.node_id""",
)


def neighbor_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate count, overlap change and known duplicates retained for each k from 1 to 10."""
    assignments = inputs.live_blocks(spark, data_dir)
    settings = replace(WIDE, k=10)
    labelled_pairs = inputs.labelled_pairs(spark, data_dir)
    return evaluation.neighbor_limit_sweep(
        candidate_pairs(assignments, settings), labelled_pairs, assignments, settings.k
    )


NEIGHBOR_LIMIT_SWEEP_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10, k=10),
    sql.PAIR_LABELS,
    """swept AS (
        SELECT k, count(best_rank) AS candidate_count, count(*) FILTER (verdict) AS matches_kept,
               (SELECT count(*) FROM assignments) AS assigned
        FROM range(1, 11) limits(k)
        LEFT JOIN (FROM retained LEFT JOIN verdicts USING (entity_a, entity_b)) ON best_rank <= k GROUP BY k)""",
    """SELECT k, candidate_count, (2 * candidate_count - assigned) / nullif(assigned, 0) * 100 AS change_pct,
              matches_kept
       FROM swept""",
)


def _trace_labelled_pairs(
    assignments: DataFrame, labelled_pairs: DataFrame
) -> DataFrame:
    neighbors = candidate_pairs(assignments, WIDE)
    return evaluation.trace_pairs(
        checkpoint(labelled_pairs), assignments, neighbors, WIDE.max_block_size
    )


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pair completeness (recall) and pair quality (precision) after blocking, filtering and pruning."""
    assignments = checkpoint(inputs.live_blocks(spark, data_dir))
    return evaluation.blocking_quality(
        _trace_labelled_pairs(assignments, inputs.labelled_pairs(spark, data_dir))
    )


BLOCKING_QUALITY_SQL = sql.build_statement(
    *_TRACED_PAIRS_CTES,
    """reached AS (
        SELECT 'blocked' AS stage, verdict FROM traced WHERE blocked
        UNION ALL SELECT 'filtered', verdict FROM traced WHERE filtered
        UNION ALL SELECT 'pruned', verdict FROM traced WHERE pruned)""",
    """SELECT stage, count(*) FILTER (verdict) AS matches, count(*) FILTER (NOT verdict) AS non_matches,
              matches / nullif((SELECT count(*) FROM verdicts v WHERE v.verdict), 0) AS pair_completeness,
              matches / nullif(matches + non_matches, 0) AS pair_quality
       FROM (SELECT unnest(['blocked', 'filtered', 'pruned']) AS stage)
       LEFT JOIN reached USING (stage) GROUP BY stage""",
)


def missed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known duplicates missing from the candidate pairs, with the stage that dropped each one."""
    assignments = checkpoint(inputs.live_blocks(spark, data_dir))
    true_matches = inputs.labelled_pairs(spark, data_dir).filter("verdict")
    return evaluation.missed_matches(
        _trace_labelled_pairs(assignments, true_matches), assignments
    )


MISSED_MATCHES_SQL = sql.build_statement(
    *_TRACED_PAIRS_CTES,
    """SELECT entity_a, entity_b,
              CASE WHEN entity_a NOT IN (SELECT entity_id FROM assignments)
                     OR entity_b NOT IN (SELECT entity_id FROM assignments) THEN 'unknown_entity'
                   WHEN NOT blocked THEN 'no_common_block'
                   WHEN NOT filtered THEN 'filtered' ELSE 'pruned' END AS reason,
              smallest_shared_size
       FROM traced WHERE verdict AND NOT pruned""",
)


def weight_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 on the labelled pairs for every possible global weight threshold and flag the best one."""
    return evaluation.weight_threshold_curve(
        inputs.wide_graph(spark, data_dir), inputs.labelled_pairs(spark, data_dir)
    )


WEIGHT_THRESHOLD_CURVE_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    sql.PAIR_LABELS,
    """cuts AS (
        SELECT row_number() OVER heaviest AS cut_no, weight, (sum(count(*)) OVER heaviest)::BIGINT AS kept,
               (sum(count(*) FILTER (verdict)) OVER heaviest)::BIGINT AS matches
        FROM edges JOIN verdicts USING (entity_a, entity_b) GROUP BY exact, weight
        WINDOW heaviest AS (ORDER BY exact DESC))""",
    """SELECT *, row_number() OVER (ORDER BY f1 DESC, cut_no) = 1 AS is_best
       FROM (SELECT *, 2 * matches / (kept + (SELECT count(*) FROM verdicts WHERE verdict)) AS f1 FROM cuts)""",
)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 200 weak, 200 medium and 200 strong edges for manual labelling."""
    return labels.review_sample(inputs.wide_graph(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled as non-matches that are transitively connected by confirmed matches."""
    return labels.label_conflicts(inputs.labelled_pairs(spark, data_dir))


LABEL_CONFLICTS_SQL = sql.build_statement(
    sql.PAIR_LABELS,
    sql.clusters_ctes("verdicts WHERE verdict"),
    """SELECT entity_a, entity_b, a.cluster_id, a.cluster_size
       FROM verdicts JOIN clusters a ON a.entity_id = entity_a JOIN clusters b ON b.entity_id = entity_b
       WHERE NOT verdict AND a.cluster_id = b.cluster_id""",
)
