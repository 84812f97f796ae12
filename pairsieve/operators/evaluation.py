"""Evaluate blocking, filtering and pruning against labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.weights import exact_weight_columns, weight_desc_order
from pairsieve.operators.blocks import block_sizes
from pairsieve.operators.comparisons import shared_blocks
from pairsieve.operators.ordering import with_running_totals
from pairsieve.operators.overlap import change_pct
from pairsieve.operators.pruning import retained_pairs
from pairsieve.operators.skew import attach_to_ends, salted_join
from pairsieve.session import checkpoint


def trace_pairs(
    labelled_pairs: DataFrame,
    assignments: DataFrame,
    neighbors: DataFrame,
    max_block_size: int,
) -> DataFrame:
    """Flag the stages that retain each labelled pair: ``blocked``, ``filtered`` and ``pruned`` are true if it is kept.

    ``smallest_shared_size`` is the size of the smallest block containing both entities. Only the labelled pairs
    are looked up, so large blocks are never expanded into pairs.
    """
    pair_blocks = shared_blocks(labelled_pairs.select(PAIR_COLUMNS), assignments)
    pair_block_sizes = salted_join(
        checkpoint(pair_blocks), block_sizes(assignments), "block_id", "entity_a"
    )
    min_sizes = pair_block_sizes.groupBy(PAIR_COLUMNS).agg(
        F.min("block_size").alias("smallest_shared_size")
    )
    retained = retained_pairs(neighbors).select(*PAIR_COLUMNS, lit(True).alias("kept"))
    min_size = col("smallest_shared_size")
    return (
        labelled_pairs.join(min_sizes, PAIR_COLUMNS, "left")
        .join(retained, PAIR_COLUMNS, "left")
        .select(
            *labelled_pairs.columns,
            min_size,
            min_size.isNotNull().alias("blocked"),
            coalesce(min_size <= max_block_size, lit(False)).alias("filtered"),
            col("kept").isNotNull().alias("pruned"),
        )
    )


def blocking_quality(traced_pairs: DataFrame) -> DataFrame:
    """Return the retained matches and non-matches, pair completeness (recall) and pair quality (precision) per stage."""
    verdict = col("verdict")
    stages = [
        struct(
            lit(stage).alias("stage"),
            count_if(col(stage) & verdict).alias("matches"),
            count_if(col(stage) & ~verdict).alias("non_matches"),
        )
        for stage in ("blocked", "filtered", "pruned")
    ]
    counts = traced_pairs.agg(
        array(*stages).alias("stages"), count_if(verdict).alias("true_pairs")
    )
    ratios = {
        "pair_completeness": try_divide("matches", "true_pairs"),
        "pair_quality": try_divide("matches", col("matches") + col("non_matches")),
    }
    return (
        counts.select(inline("stages"), "true_pairs")
        .withColumns(ratios)
        .drop("true_pairs")
    )


def missed_matches(traced_pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the true matches that were not retained, each with the first stage that dropped it."""
    entities = assignments.select("entity_id").distinct().withColumn("known", lit(True))
    reason = (
        when(col("known_a").isNull() | col("known_b").isNull(), "unknown_entity")
        .when(~col("blocked"), "no_common_block")
        .when(~col("filtered"), "filtered")
        .otherwise("pruned")
    )
    missed = checkpoint(traced_pairs.filter("verdict AND NOT pruned"))
    return attach_to_ends(missed, entities, "left").select(
        *PAIR_COLUMNS, reason.alias("reason"), "smallest_shared_size"
    )


def cluster_quality(clusters: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Return pairwise counts, precision and recall in one row. An entity missing from ``clusters`` matches nothing."""
    same_cluster = coalesce(col("cluster_id_a") == col("cluster_id_b"), lit(False))
    verdict = col("verdict")
    counts = attach_to_ends(
        checkpoint(labelled_pairs), clusters.select("entity_id", "cluster_id"), "left"
    ).agg(
        count_if(same_cluster & verdict).alias("matches_joined"),
        count_if(~same_cluster & verdict).alias("matches_apart"),
        count_if(same_cluster & ~verdict).alias("non_matches_joined"),
    )
    true_positives = col("matches_joined")
    return counts.withColumns(
        {
            "pair_precision": try_divide(
                true_positives, true_positives + col("non_matches_joined")
            ),
            "pair_recall": try_divide(
                true_positives, true_positives + col("matches_apart")
            ),
        }
    )


def neighbor_limit_sweep(
    neighbors: DataFrame, labelled_pairs: DataFrame, assignments: DataFrame, max_k: int
) -> DataFrame:
    """Count the candidates and matches retained for each k up to ``max_k``, from one top-``max_k`` ranking per node."""
    candidates = retained_pairs(neighbors).join(labelled_pairs, PAIR_COLUMNS, "left")
    counts_by_rank = candidates.groupBy(
        least("rank_at_a", "rank_at_b").alias("best_rank")
    ).agg(count("*").alias("pairs"), count_if("verdict").alias("matches"))
    counts_by_k = counts_by_rank.select(
        explode(sequence("best_rank", lit(max_k))).alias("k"), "pairs", "matches"
    )
    zero_counts = neighbors.sparkSession.range(1, max_k + 1, numPartitions=1).select(
        "id", lit(0), lit(0)
    )
    input_assignment_count = assignments.select(count("*")).scalar()
    return (
        counts_by_k.union(zero_counts)
        .groupBy("k")
        .agg(
            F.sum("pairs").alias("candidate_count"),
            F.sum("matches").alias("matches_kept"),
        )
        .withColumn(
            "change_pct", change_pct(input_assignment_count, 2 * col("candidate_count"))
        )
        .select("k", "candidate_count", "change_pct", "matches_kept")
    )


def verdicts_by_weight(edges: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Count the ``labelled`` edges and the ``matches`` among them for each distinct exact weight."""
    return (
        edges.join(labelled_pairs, PAIR_COLUMNS)
        .groupBy(exact_weight_columns(edges))
        .agg(
            F.min("weight").alias("weight"),
            count("*").alias("labelled"),
            count_if("verdict").alias("matches"),
        )
    )


def weight_threshold_curve(edges: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Compute the F1 score of every global weight threshold and flag the best. Ties go to the higher threshold."""
    counts_by_weight = verdicts_by_weight(edges, labelled_pairs)
    increments = {"cut_no": lit(1), "kept": col("labelled"), "matches": col("matches")}
    thresholds = with_running_totals(
        counts_by_weight, weight_desc_order(counts_by_weight), **increments
    )
    f1_denominator = col("kept") + labelled_pairs.select(count_if("verdict")).scalar()
    # This quotient has 25 decimal places, enough to distinguish any two ratios of counts below 10^12.
    precise_ratio = col("matches").cast("decimal(13,0)") / f1_denominator.cast(
        "decimal(24,0)"
    )
    curve = checkpoint(
        thresholds.withColumns(
            {"f1": 2 * col("matches") / f1_denominator, "fine_ratio": precise_ratio}
        )
    )
    best_cut_no = curve.select(
        max_by("cut_no", struct("fine_ratio", -col("cut_no")))
    ).scalar()
    return curve.select(
        "cut_no",
        "weight",
        "kept",
        "matches",
        "f1",
        (col("cut_no") == best_cut_no).alias("is_best"),
    )
