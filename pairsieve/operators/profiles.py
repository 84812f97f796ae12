"""Operations on entity profiles: token blocking, pairwise comparison and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    inline,
    size,
)

from pairsieve.functions.tokens import jaccard, tokens
from pairsieve.operators.blocks import block_sizes
from pairsieve.operators.ordering import with_position
from pairsieve.operators.skew import attach_to_ends, first_per_group

MATCH_THRESHOLD = 0.5


def entity_sources(profiles: DataFrame) -> DataFrame:
    """Return the distinct ``entity_id, source_name`` rows with a non-null source."""
    return (
        profiles.select("entity_id", "source_name")
        .filter("source_name IS NOT NULL")
        .distinct()
    )


def profile_tokens(profiles: DataFrame) -> DataFrame:
    """Tokenize each entity's attribute values into an array of distinct ``tokens``."""
    texts = profiles.select(
        "entity_id", array_join("attrs.attr_value", " ").alias("text")
    ).distinct()
    return texts.select("entity_id", tokens("text").alias("tokens"))


def token_assignments(entity_tokens: DataFrame) -> DataFrame:
    """Assign each entity to one block per token, using the token as the ``block_id``."""
    assignments = entity_tokens.select(
        explode_outer("tokens").alias("block_id"), "entity_id"
    )
    return assignments.filter("block_id IS NOT NULL")


def token_dictionary(assignments: DataFrame) -> DataFrame:
    """Return the tokens shared by at least two entities, with their ``block_size`` and a numeric ``block_id``."""
    shared_tokens = (
        block_sizes(assignments)
        .filter("block_size >= 2")
        .withColumnRenamed("block_id", "token")
    )
    return with_position(shared_tokens, ["token"], "block_id")


def compare_tokens(
    pairs: DataFrame, entity_tokens: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Add the Jaccard ``similarity`` of each pair's tokens, and ``is_match`` for whether it meets the threshold."""
    left, right = (coalesce(name, array()) for name in ("tokens_a", "tokens_b"))
    token_counts = attach_to_ends(pairs, entity_tokens, "left").select(
        *pairs.columns,
        size(array_intersect(left, right)).alias("in_both"),
        size(left).alias("in_a"),
        size(right).alias("in_b"),
    )
    similarity = jaccard(col("in_both"), col("in_a"), col("in_b"))
    return token_counts.select(
        *pairs.columns,
        similarity.alias("similarity"),
        (similarity >= threshold).alias("is_match"),
    )


def merge_profiles(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the most frequent value per cluster and attribute name, breaking ties by the smallest value."""
    attributes = (
        profiles.select("entity_id", inline("attrs"))
        .filter("attr_name != '' AND attr_value != ''")
        .distinct()
    )
    value_counts = (
        attributes.join(clusters, "entity_id", "left")
        .groupBy(
            coalesce("cluster_id", "entity_id").alias("cluster_id"),
            "attr_name",
            "attr_value",
        )
        .agg(count("*").alias("support"))
    )
    return first_per_group(
        value_counts, ["cluster_id", "attr_name"], [desc("support"), "attr_value"], 1
    ).drop("rank")
