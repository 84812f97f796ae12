"""Queries that group candidate pairs into clusters of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.weights import weight_at_least
from pairsieve.operators import bridges, evaluation, greedy, merging
from pairsieve.operators.clustering import connected_components, with_singletons
from pairsieve.operators.labels import confirmed_clusters
from pairsieve.operators.profiles import merge_profiles
from pairsieve.operators.pruning import retained_pairs
from pairsieve.plans import resolution
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources.outputs import write_table


def candidate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pruned graph into connected components, which can be matched independently."""
    components = connected_components(
        retained_pairs(inputs.wide_neighbors(spark, data_dir))
    )
    all_components = with_singletons(components, inputs.live_blocks(spark, data_dir))
    return all_components.toDF("entity_id", "component_id", "component_size")


CANDIDATE_COMPONENTS_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    sql.pruning_ctes(10),
    sql.clusters_ctes("retained"),
    f"FROM ({sql.select_all_clusters('assignments')}) components(entity_id, component_id, component_size)",
)


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records end to end: block by token, filter, weight, prune, compare and cluster."""
    return resolution.resolve_entities(
        inputs.profiles(spark, data_dir), new_scratch_path(spark, "resolution")
    )


_RESOLUTION_CTES = (
    sql.TOKENS,
    sql.pruning_ctes(10, "tokens"),
    sql.TOKEN_SIMILARITY,
    sql.clusters_ctes("compared WHERE similarity >= 0.5"),
)
RESOLVE_ENTITIES_SQL = sql.build_statement(
    *_RESOLUTION_CTES, sql.select_all_clusters("entity_profiles")
)


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of ``resolve_entities`` on the labelled pairs."""
    return evaluation.cluster_quality(
        resolve_entities(spark, data_dir), inputs.labelled_pairs(spark, data_dir)
    )


CLUSTER_QUALITY_SQL = sql.build_statement(
    *_RESOLUTION_CTES,
    sql.PAIR_LABELS,
    """placed AS (
        SELECT verdict, coalesce(a.cluster_id = b.cluster_id, false) AS together
        FROM verdicts LEFT JOIN clusters a ON a.entity_id = entity_a LEFT JOIN clusters b ON b.entity_id = entity_b)""",
    """SELECT count(*) FILTER (verdict AND together) AS matches_joined,
              count(*) FILTER (verdict AND NOT together) AS matches_apart,
              count(*) FILTER (NOT verdict AND together) AS non_matches_joined,
              matches_joined / nullif(matches_joined + non_matches_joined, 0) AS pair_precision,
              matches_joined / nullif(matches_joined + matches_apart, 0) AS pair_recall
       FROM placed""",
)


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge confirmed duplicates by majority vote per attribute and write one profile per cluster."""
    clusters = confirmed_clusters(inputs.labelled_pairs(spark, data_dir))
    return write_table(
        merge_profiles(inputs.profiles(spark, data_dir), clusters),
        new_scratch_path(spark, "profiles"),
    )


MERGED_PROFILES_SQL = sql.build_statement(
    sql.PAIR_LABELS,
    sql.clusters_ctes("verdicts WHERE verdict"),
    sql.ATTRIBUTES,
    """votes AS (
        SELECT coalesce(clusters.cluster_id, entity_id) AS cluster_id, attr_name, attr_value,
               count(DISTINCT entity_id) AS support
        FROM attributes LEFT JOIN clusters USING (entity_id)
        WHERE attr_name <> '' AND attr_value <> '' GROUP BY 1, 2, 3)""",
    "FROM votes QUALIFY row_number() OVER (PARTITION BY cluster_id, attr_name ORDER BY support DESC, attr_value) = 1",
)


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match each entity to at most one other entity, in descending order of edge weight."""
    return greedy.one_to_one_matching(inputs.wide_graph(spark, data_dir)).select(
        *PAIR_COLUMNS, "weight"
    )


def center_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run center clustering on edges with weight >= 1, so transitive chains do not merge unrelated entities."""
    strong_edges = inputs.wide_graph(spark, data_dir).filter(weight_at_least(1))
    clusters = greedy.center_clusters(strong_edges, inputs.live_blocks(spark, data_dir))
    return clusters.withColumnRenamed("cluster_id", "center_id")


def merge_and_reweigh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entities linked by edges with weight >= 2, then update blocks and weights, repeating until convergence."""
    return merging.merge_and_reweigh(
        inputs.live_blocks(spark, data_dir), WIDE.max_block_size, min_weight=2
    )


def cluster_weak_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bridges in the graph of edges with weight >= 2, and the two subclusters that each one connects."""
    return bridges.weak_links(
        inputs.wide_graph(spark, data_dir)
        .filter(weight_at_least(2))
        .select(*PAIR_COLUMNS, "weight")
    )
