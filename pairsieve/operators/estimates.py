"""Approximate statistics for planning a run when exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from pairsieve.functions.weights import block_cardinality
from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS, block_sizes, with_block_size
from pairsieve.operators.comparisons import member_pairs, shared_blocks
from pairsieve.operators.skew import Lookup, hot_keys, salted_join
from pairsieve.session import checkpoint
from pairsieve.sources.tables import create_small_df

# Initial sample size per block size tier, and the maximum number of hash buckets per block used for sampling.
SAMPLED_PAIRS = 20_000
MAX_BUCKETS = 1_000_000


def _complete_rows(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.filter("block_id IS NOT NULL AND entity_id IS NOT NULL")


def approx_overlap_index(raw_rows: DataFrame) -> DataFrame:
    """Estimate distinct counts of the raw rows in one scan, using HyperLogLog sketches (0.4% standard error)."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), 16))

    counts = _complete_rows(raw_rows).agg(
        F.count("*").alias("row_count"),
        approx_distinct("entity_id").alias("num_entities"),
        approx_distinct("block_id").alias("num_blocks"),
        approx_distinct(*ASSIGNMENT_COLUMNS).alias("assignments"),
    )
    return counts.withColumn("input_index", try_divide("assignments", "num_entities"))


def approx_heavy_blocks(raw_rows: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the blocks with at least ``min_share`` of the raw rows in one scan, using a frequent-items sketch.

    The sketch is sized to keep its error below 10% of ``min_share``, so every qualifying block is reported
    and no block below 80% of ``min_share`` is.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    summary = _complete_rows(raw_rows).agg(
        expr(f"approx_top_k(block_id, {top_k}, {max_items_tracked})").alias("heaviest"),
        F.count("*").alias("row_count"),
    )
    blocks = summary.select(
        inline("heaviest").alias("block_id", "estimated_rows"), "row_count"
    )
    shares = blocks.withColumn(
        "row_share", col("estimated_rows") / col("row_count")
    ).drop("row_count")
    return shares.filter(col("row_share") >= 0.9 * min_share)


def approx_collection_quantiles(
    assignments: DataFrame,
    edges: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of block size, blocks per entity and edge weight, with a rank error of at most 0.05%."""

    def compute_quantiles(measure: str, values: DataFrame) -> DataFrame:
        value = col(values.columns[0]).cast("double")
        estimates = percentile_approx(
            value, [percent / 100 for percent in percents], 2000
        )
        summary = values.agg(
            F.count("*").alias("value_count"), estimates.alias("estimates")
        )
        rows = summary.select(
            "*",
            posexplode(lit(list(percents)).cast("array<bigint>")).alias("place", "pct"),
        )
        estimate = get("estimates", "place").alias("estimate")
        return rows.select(
            lit(measure).alias("measure"), "pct", "value_count", estimate
        )

    return (
        compute_quantiles("block_size", block_sizes(assignments).select("block_size"))
        .union(
            compute_quantiles(
                "blocks_per_entity",
                assignments.groupBy("entity_id").count().select("count"),
            )
        )
        .union(compute_quantiles("edge_weight", edges.select("weight")))
    )


def approx_distinct_comparisons(
    assignments: DataFrame,
    size_limits: Sequence[int] = (10, 100, 1000, 10000),
    relative_error: float = 0.004,
) -> DataFrame:
    """Count comparisons and estimate distinct pairs for each block size limit, and for no limit (reported as 0).

    A pair that occurs in m blocks contributes 1/m to each, so the distinct pair count is the comparison count
    times the mean of 1/m. The mean is estimated from a uniform sample of comparisons, stratified by block size tier.
    The sample grows until the standard error is within ``relative_error``; it does not grow with the collection.
    """
    limits = sorted(size_limits)
    tier = sum(((col("block_size") > limit).cast("int") for limit in limits), lit(0))
    assignments = checkpoint(assignments)
    blocks = checkpoint(block_sizes(assignments).withColumn("tier", tier))
    higher_tier_blocks = Lookup(blocks.filter("tier > 0"), "block_size")
    postings = higher_tier_blocks.join(
        assignments, "block_id", "entity_id", "left", load="block_size"
    )
    postings = postings.select(
        *ASSIGNMENT_COLUMNS, coalesce("tier", lit(0)).alias("tier")
    )
    totals_by_tier = dict(
        blocks.groupBy("tier")
        .agg(F.sum(block_cardinality(col("block_size"))))
        .collect()
    )
    comparisons = [
        totals_by_tier.get(tier_index, 0) for tier_index in range(len(limits) + 1)
    ]

    sample_size = SAMPLED_PAIRS
    while True:
        bucket_counts = [max(1, total // sample_size) for total in comparisons]
        strata = _sample_shares(postings, bucket_counts)
        estimates = [
            _combine_strata(strata, tier_index, comparisons)
            for tier_index in range(len(comparisons))
        ]
        if all(
            std_error <= relative_error * distinct_pairs
            for distinct_pairs, std_error in estimates
        ):
            break
        sample_size *= 8

    rows = []
    for tier_index, (limit, (distinct_pairs, _)) in enumerate(
        zip([*limits, 0], estimates)
    ):
        total = sum(comparisons[: tier_index + 1])
        rows.append((limit, total, min(total, round(distinct_pairs))))
    return create_small_df(
        assignments.sparkSession,
        rows,
        "size_limit bigint, comparisons bigint, distinct_pairs bigint",
    )


def _sample_shares(postings: DataFrame, bucket_counts: list[int]) -> list[Row]:
    """Return the mean and variance of 1/m per sampled tier and per maximum tier of the shared blocks counted in m.

    Hashing a block's members into b buckets makes any two of them collide with probability 1/b. The pairs within
    each bucket form the sample, and b is chosen per tier to give the target sample size. When nearly all buckets
    would yield no pair, first sampling a fraction q of the members and using q * q times as many buckets gives
    the same probability with a much smaller shuffle.
    """
    capped_counts = [min(count, MAX_BUCKETS) for count in bucket_counts]
    sample_rate = get(
        lit(
            [
                math.sqrt(capped / count)
                for capped, count in zip(capped_counts, bucket_counts)
            ]
        ),
        "tier",
    )
    sampled = postings.filter(
        pmod(xxhash64("entity_id", "block_id"), lit(2**52)) < sample_rate * 2**52
    )
    grouped = sampled.groupBy(
        "block_id",
        "tier",
        pmod(xxhash64(*ASSIGNMENT_COLUMNS), get(lit(capped_counts), "tier")),
    )
    pairs = member_pairs(grouped.agg(collect_list("entity_id").alias("entity_ids")))
    sample = pairs.withColumnsRenamed({"block_id": "drawn_from", "tier": "drawn_tier"})
    shared_counts = array(
        *(count_if(col("tier") <= max_tier) for max_tier in range(len(bucket_counts)))
    ).alias("sharing")
    pair_block_counts = (
        shared_blocks(checkpoint(sample), postings)
        .groupBy(sample.columns)
        .agg(shared_counts)
    )
    share = 1 / col("m")
    return (
        pair_block_counts.select(
            "drawn_tier", posexplode("sharing").alias("up_to_tier", "m")
        )
        .filter("up_to_tier >= drawn_tier")
        .groupBy("drawn_tier", "up_to_tier")
        .agg(
            F.count("*").alias("drawn"),
            avg(share).alias("mean"),
            var_pop(share).alias("variance"),
        )
        .collect()
    )


def _combine_strata(
    strata: list[Row], max_tier: int, comparisons: list[int]
) -> tuple[float, float]:
    """Return the distinct pair estimate and its standard error for the blocks up to ``max_tier``."""
    distinct_pairs = variance = 0.0
    for stratum in strata:
        if stratum["up_to_tier"] == max_tier:
            total = comparisons[stratum["drawn_tier"]]
            distinct_pairs += total * stratum["mean"]
            variance += (
                total
                * (total - stratum["drawn"])
                * stratum["variance"]
                / stratum["drawn"]
            )
    return distinct_pairs, math.sqrt(variance)


def approx_neighborhood_sizes(assignments: DataFrame) -> DataFrame:
    """Return each entity's exact ``comparisons`` and its estimated number of distinct neighbors across all blocks.

    The true count is bounded below by the entity's largest block, and above by both the sum of its blocks and the
    number of entities. If the bounds are within 8% of each other, their midpoint is the estimate. HyperLogLog
    sketches of the blocks are merged only for the remaining entities.
    """
    postings = checkpoint(with_block_size(assignments))
    neighbors_in_block = col("block_size") - 1
    entities = postings.groupBy("entity_id").agg(
        F.sum(neighbors_in_block).alias("comparisons"),
        F.max(neighbors_in_block).alias("at_least"),
        F.count("*").alias("block_count"),
    )
    max_neighbors = entities.select(F.count("*") - 1).scalar()
    bounds = checkpoint(
        entities.withColumn("at_most", least("comparisons", max_neighbors))
    )
    sketch_estimates = _sketched_neighborhoods(
        bounds.filter("at_most > 1.08 * at_least"), postings
    )
    estimate = F.round(
        coalesce("sketched", (col("at_least") + col("at_most")) / 2)
    ).cast("bigint")
    neighbor_count = least(greatest(estimate, "at_least"), "at_most").alias(
        "neighbor_count"
    )
    return bounds.join(sketch_estimates, "entity_id", "left").select(
        "entity_id", "comparisons", neighbor_count
    )


def _sketched_neighborhoods(entities: DataFrame, postings: DataFrame) -> DataFrame:
    """Merge sketches once per distinct set of major blocks, to avoid copying a large sketch for every member.

    Minor blocks, which together total at most 2% of the entity's largest block, are counted at half their size.
    """
    hot_entities = hot_keys(entities, "entity_id", "block_count")
    neighbors_in_block = col("block_size") - 1
    is_major = neighbors_in_block > 0.02 * col("at_least") / col("block_count")
    entity_postings = checkpoint(
        salted_join(
            postings, entities, "entity_id", "block_id", hot=hot_entities
        ).withColumn("is_major", is_major)
    )
    profiles = entity_postings.groupBy("entity_id").agg(
        bit_xor(when(col("is_major"), xxhash64("block_id"))).alias("signature"),
        F.sum(when(col("is_major"), 0).otherwise(neighbors_in_block)).alias("in_minor"),
    )
    signatures = profiles.groupBy("signature").agg(
        F.min("entity_id").alias("entity_id"), F.count("*").alias("count")
    )
    signature_blocks = salted_join(
        entity_postings.filter("is_major"),
        signatures,
        "entity_id",
        "block_id",
        hot=hot_entities,
    )
    signature_blocks = checkpoint(signature_blocks.select("signature", "block_id"))
    major_blocks = Lookup(signature_blocks.groupBy("block_id").count(), "count")
    members = major_blocks.join(postings, "block_id", "entity_id", "left_semi")
    sketches = members.groupBy("block_id").agg(
        hll_sketch_agg(xxhash64("entity_id"), 13).alias("sketch")
    )
    union_sizes = (
        salted_join(
            signature_blocks,
            sketches,
            "block_id",
            "signature",
            hot=major_blocks.hot("count"),
        )
        .groupBy("signature")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("in_major"))
    )
    joined = salted_join(
        profiles,
        union_sizes,
        "signature",
        "entity_id",
        hot=hot_keys(signatures, "signature"),
    )
    return joined.select(
        "entity_id", (col("in_major") - 1 + col("in_minor") / 2).alias("sketched")
    )
