"""Instance-based schema matching: use attribute values to find equivalent attributes across sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode_outer, expr, inline, struct

from pairsieve.functions.pairs import PAIR_COLUMNS, ordered_pair
from pairsieve.functions.tokens import tokens
from pairsieve.functions.weights import integer_divide
from pairsieve.operators.blocks import with_block_size
from pairsieve.operators.clustering import connected_components, with_singletons
from pairsieve.operators.comparisons import block_comparisons
from pairsieve.operators.ordering import with_position
from pairsieve.operators.pruning import orient_edges
from pairsieve.operators.skew import Lookup, first_per_group
from pairsieve.session import checkpoint


def attribute_groups(profiles: DataFrame) -> DataFrame:
    """Return one row per source and attribute name, with its group of equivalent attributes.

    Attributes are compared by the Jaccard similarity of the token sets of all their values. An attribute's best match
    in each other source is the most similar attribute that shares a token, with ties broken by name. Mutual best
    matches are linked, and each connected component is a group named after its first attribute. ``best_similarity``
    is the highest similarity among an attribute's matches.

    Attributes are treated as entities and tokens as blocks, so the records are scanned once and the remaining work
    scales with the vocabulary size.
    """
    values = profiles.select("source_name", inline("attrs")).dropna(
        subset=["source_name", "attr_name"]
    )
    attribute = struct("source_name", "attr_name").alias("attribute")
    attr_tokens = checkpoint(
        values.select(
            attribute, explode_outer(tokens("attr_value")).alias("block_id")
        ).distinct()
    )
    token_counts = attr_tokens.groupBy("attribute").agg(
        count("block_id").alias("token_count")
    )
    attributes = Lookup(
        with_position(token_counts, ["attribute"], "entity_id"), "token_count"
    )
    attrs_by_id = Lookup(
        attributes.table.select("entity_id", "attribute.*", "token_count")
    )

    assignments = attributes.join(
        attr_tokens, "attribute", "block_id", load="token_count"
    ).select("block_id", "entity_id")
    best_matches = checkpoint(
        _best_match_per_source(
            block_comparisons(with_block_size(assignments)), attrs_by_id
        )
    )
    mutual_matches = (
        best_matches.groupBy(ordered_pair("node_id", "neighbor_id"))
        .count()
        .filter("count = 2")
    )
    groups = with_singletons(connected_components(mutual_matches), attrs_by_id.table)
    named_groups = attrs_by_id.join(
        groups.withColumnRenamed("entity_id", "node_id"), "cluster_id", "node_id"
    ).selectExpr(
        "node_id",
        "source_name AS group_source",
        "attr_name AS group_attr",
        "cluster_size AS group_size",
    )
    best_scores = best_matches.groupBy("node_id").agg(
        F.max("similarity").alias("best_similarity")
    )
    return attrs_by_id.join(
        named_groups.join(best_scores, "node_id", "left"), "node_id", "node_id"
    ).select(
        "source_name",
        "attr_name",
        "token_count",
        "best_similarity",
        "group_source",
        "group_attr",
        "group_size",
    )


def _best_match_per_source(comparisons: DataFrame, attrs_by_id: Lookup) -> DataFrame:
    """Return each attribute's most similar attribute in every other source."""
    pairs = attrs_by_id.attach_to_ends(
        comparisons.groupBy(PAIR_COLUMNS).count()
    ).filter("source_name_a != source_name_b")
    intersection = col("count")
    union = expr("token_count_a + token_count_b - count")
    other_source = expr("if(node_id < neighbor_id, source_name_b, source_name_a)")
    candidates = orient_edges(pairs).withColumns(
        {"other_source": other_source, "similarity": intersection / union}
    )
    order = [_high_precision_ratio(intersection, union).desc(), "neighbor_id"]
    return first_per_group(candidates, ["node_id", "other_source"], order, 1).select(
        "node_id", "neighbor_id", "similarity"
    )


def _high_precision_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio to 36 decimal places, enough to distinguish any two ratios with denominators below 10^18."""
    scaled = numerator.cast("decimal(19,0)") * 10**18
    scaled_remainder = (scaled % denominator).cast("decimal(19,0)") * 10**18
    return array(
        integer_divide(scaled, denominator),
        integer_divide(scaled_remainder, denominator),
    )
