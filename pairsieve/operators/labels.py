"""Resolve and audit pair labels, and sample edges for manual review."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, max_by, when, xxhash64

from pairsieve.functions.pairs import PAIR_COLUMNS, ordered_pair
from pairsieve.functions.weights import weight_at_least
from pairsieve.operators.clustering import connected_components
from pairsieve.operators.skew import attach_to_ends, first_per_group
from pairsieve.session import checkpoint


def verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label of each pair as its ``verdict``, excluding self-pairs."""
    valid_labels = labels.filter("left_id != right_id AND is_match IS NOT NULL")
    return valid_labels.groupBy(ordered_pair("left_id", "right_id")).agg(
        max_by("is_match", "label_id").alias("verdict")
    )


def confirmed_clusters(labelled_pairs: DataFrame) -> DataFrame:
    """Return the connected components of the pairs labelled as matches."""
    return connected_components(labelled_pairs.filter("verdict"))


def label_conflicts(labelled_pairs: DataFrame) -> DataFrame:
    """Return the pairs labelled as non-matches whose entities are transitively connected by confirmed matches."""
    labelled_pairs = checkpoint(labelled_pairs)
    non_matches = attach_to_ends(
        labelled_pairs.filter("NOT verdict"), confirmed_clusters(labelled_pairs)
    )
    return non_matches.filter("cluster_id_a = cluster_id_b").select(
        *PAIR_COLUMNS,
        col("cluster_id_a").alias("cluster_id"),
        col("cluster_size_a").alias("cluster_size"),
    )


def review_sample(edges: DataFrame, per_band: int = 200, seed: int = 0) -> DataFrame:
    """Sample edges uniformly from the weak, medium and strong weight bands, hashing each pair for reproducibility."""
    band = (
        when(weight_at_least(1), "strong")
        .when(weight_at_least(Fraction(1, 3)), "medium")
        .otherwise("weak")
    )
    banded_edges = edges.select(*PAIR_COLUMNS, "weight", band.alias("band"))
    sample = first_per_group(
        banded_edges,
        ["band"],
        [xxhash64(lit(seed), *PAIR_COLUMNS), *PAIR_COLUMNS],
        per_band,
    )
    band_sizes = banded_edges.groupBy("band").agg(count("*").alias("band_size"))
    return sample.join(broadcast(band_sizes), "band").select(
        *PAIR_COLUMNS, "weight", "band", "band_size"
    )
