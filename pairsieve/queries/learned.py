"""Machine learning jobs. Labelled pairs whose smaller id is a multiple of 5 are held out from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.learning.active import select_labels
from pairsieve.learning.blocking_keys import learn_blocking_rules
from pairsieve.learning.classifier import (
    calibrate_weights,
    top_scored_neighbors,
    train_and_score,
)
from pairsieve.learning.features import edge_features, record_features
from pairsieve.learning.mixture import unsupervised_scores
from pairsieve.operators.pruning import retained_pairs
from pairsieve.queries import inputs
from pairsieve.session import new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources.outputs import write_table
from pairsieve.sources.tables import create_session_for_tables


def _edges(
    spark: SparkSession, data_dir: str, labelled_pairs: DataFrame | None = None
) -> DataFrame:
    return edge_features(
        inputs.live_blocks(spark, data_dir), WIDE.max_block_size, labelled_pairs
    )


def _add_match_prediction(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.withColumn("is_match", col("score") >= 0.5)


def learned_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate classifier on block structure features only, save the model and score every edge."""
    edges = _edges(spark, data_dir, inputs.labelled_pairs(spark, data_dir))
    return train_and_score(edges, None, new_scratch_path(spark, "edge_model"))


def learned_node_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each entity's top two neighbors, ranked by model score instead of the fixed edge weight."""
    neighbors = top_scored_neighbors(learned_edge_scores(spark, data_dir), WIDE.k)
    return write_table(
        neighbors.select("node_id", "rank", "neighbor_id", "score"),
        new_scratch_path(spark, "neighbors"),
    )


def learned_record_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a matcher on the record features of labelled pairs and write its prediction for every edge."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    output_dir = new_scratch_path(spark, "matcher")
    edges = inputs.wide_graph(spark, data_dir).join(
        inputs.labelled_pairs(spark, data_dir), PAIR_COLUMNS, "left"
    )
    scored_pairs = train_and_score(
        record_features(edges, inputs.profiles(spark, data_dir)),
        None,
        f"{output_dir}/model",
    )
    return write_table(_add_match_prediction(scored_pairs), f"{output_dir}/matches")


def unsupervised_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the retained pairs as matches or non-matches from record similarity, without labels."""
    spark = create_session_for_tables(spark, data_dir, "memberships", "entity_profiles")
    pairs = retained_pairs(inputs.wide_neighbors(spark, data_dir))
    return _add_match_prediction(
        unsupervised_scores(pairs, inputs.profiles(spark, data_dir))
    )


def weight_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from edge weight to match probability, using all labelled edges."""
    return calibrate_weights(
        inputs.wide_graph(spark, data_dir), inputs.labelled_pairs(spark, data_dir)
    )


def active_label_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the edges to label next by iterative uncertainty sampling with the learned pruning model."""
    return select_labels(
        _edges(spark, data_dir), inputs.labelled_pairs(spark, data_dir)
    )


def learned_blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn blocking rules (attributes and key types) that cover most known duplicates with few comparisons."""
    labelled_pairs = inputs.labelled_pairs(spark, data_dir)
    rules = learn_blocking_rules(
        inputs.profiles(spark, data_dir), labelled_pairs, WIDE.max_block_size
    )
    return rules.withColumn("attr_names", array_join("attr_names", ","))
