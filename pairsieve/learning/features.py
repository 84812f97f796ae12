"""Feature extraction for candidate pairs: blocking graph features and record similarity features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    transform,
)

from pairsieve.functions.in_task import compute_record_overlaps
from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.tokens import jaccard, plain_text
from pairsieve.operators.skew import attach_to_ends, hot_ends
from pairsieve.operators.weighting import edge_weight_schemes
from pairsieve.session import checkpoint

# Set representations used to compare records. All are schema-agnostic, since attribute names differ between sources.
RECORD_VIEWS = ("whole_values", "tokens", "numbers", "trigrams")


def _pair_and_label_columns(pairs: DataFrame) -> list[str]:
    return [*PAIR_COLUMNS, "verdict"] if "verdict" in pairs.columns else PAIR_COLUMNS


def edge_features(
    assignments: DataFrame, max_block_size: int, labelled: DataFrame | None = None
) -> DataFrame:
    """Return every edge with its ``weight`` and a ``features`` array that is symmetric in the two endpoints.

    If ``labelled`` pairs are given, each edge also gets a ``verdict`` column, which is null for unlabelled edges.
    """
    weight = col("weight")
    shared_count = col("shared_count")
    features = [
        log(weight),
        log(shared_count),
        col("jaccard"),
        shared_count / least("block_count_a", "block_count_b"),
        log("block_count_a") + log("block_count_b"),
        log("edge_count_a") + log("edge_count_b"),
        weight / least("best_weight_a", "best_weight_b"),
        weight / greatest("best_weight_a", "best_weight_b"),
    ]
    edges = edge_weight_schemes(assignments, max_block_size, labelled)
    return edges.select(
        *_pair_and_label_columns(edges), weight, array(*features).alias("features")
    )


def _build_record_texts(profiles: DataFrame) -> DataFrame:
    """Concatenate each entity's normalized values with ``|``. This encodes all views in a fraction of their size."""
    raw_values = profiles.select(
        "entity_id", coalesce("attrs.attr_value", array()).alias("raw")
    ).distinct()
    return raw_values.select(
        "entity_id", array_join(transform("raw", plain_text), "|").alias("text")
    )


def record_agreement(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each view's intersection size (``shared``) and smaller and larger set sizes (``fewer``, ``more``).

    Only pairs where both entities have a profile are returned. One record of every pair has to be shuffled, so the
    views are built after the join to keep the shuffle small.
    """
    field_names = [
        f"{view}_{suffix}"
        for view in RECORD_VIEWS
        for suffix in ("shared", "fewer", "more")
    ]

    @arrow_udf(", ".join(f"{name} int" for name in field_names))
    def overlaps(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_record_overlaps(left_texts, right_texts)), field_names
        )

    pairs = checkpoint(pairs.select(_pair_and_label_columns(pairs)))
    joined = attach_to_ends(
        pairs,
        checkpoint(_build_record_texts(profiles)),
        hot=checkpoint(hot_ends(pairs)),
    )
    return joined.withColumn("counts", overlaps("text_a", "text_b")).select(
        *pairs.columns, "counts.*"
    )


def record_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``features`` and any ``verdict`` for pairs where both entities have a profile, even an empty one."""
    features = []
    for view in RECORD_VIEWS:
        shared, min_size, max_size = (
            col(f"{view}_{suffix}") for suffix in ("shared", "fewer", "more")
        )
        containment = shared / greatest(min_size, lit(1))
        features += [
            jaccard(shared, min_size, max_size),
            containment,
            log1p(shared),
            log1p(min_size - shared),
        ]
    return record_agreement(pairs, profiles).select(
        *_pair_and_label_columns(pairs), array(*features).alias("features")
    )
