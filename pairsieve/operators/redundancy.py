"""Detection of redundant comparisons, duplicate blocks and similar entities."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pairsieve.functions.pairs import PAIR_COLUMNS, ordered_pair
from pairsieve.functions.tokens import jaccard
from pairsieve.functions.weights import block_cardinality
from pairsieve.operators.blocks import (
    ASSIGNMENT_COLUMNS,
    block_cardinalities,
    with_block_size,
)
from pairsieve.operators.comparisons import least_common_block, shared_blocks
from pairsieve.operators.skew import (
    first_per_group,
    hot_keys,
    salted_join,
    with_group_size,
)
from pairsieve.session import checkpoint, checkpoint_with_metrics

PAIRED_BLOCK_SIZE = 1000

# Entities in more large blocks than this are not grouped by signature, which bounds the size of collected arrays.
LONGEST_SIGNATURE = 64


def block_redundancy(assignments: DataFrame) -> DataFrame:
    """Count, per block, the comparisons for which it is the least common block and those that are redundant.

    Pairs in blocks of up to ``PAIRED_BLOCK_SIZE`` members are enumerated in tiles. Pairs in larger blocks are
    counted without being materialized.
    """
    is_large = col("block_size") > PAIRED_BLOCK_SIZE
    comparable_postings = with_block_size(assignments).filter("block_size >= 2")
    postings, metrics = checkpoint_with_metrics(
        comparable_postings, large=count_if(is_large)
    )
    small_block_pairs = least_common_block(postings.filter(~is_large))
    if metrics["large"]:
        pair_counts = _pair_counts_with_large_blocks(
            checkpoint(small_block_pairs),
            postings.filter(is_large).select(ASSIGNMENT_COLUMNS),
        )
    else:
        pair_counts = small_block_pairs.select("block_id", lit(1).alias("pairs"))
    block_totals = pair_counts.groupBy("block_id").agg(F.sum("pairs").alias("pairs"))
    non_redundant_count = coalesce("pairs", lit(0))
    count_cols = {
        "own_comparisons": non_redundant_count,
        "redundant_comparisons": col("cardinality") - non_redundant_count,
    }
    blocks = block_cardinalities(postings).join(block_totals, "block_id", "left")
    return blocks.withColumns(count_cols).select("block_id", "cardinality", *count_cols)


def _pair_counts_with_large_blocks(listed: DataFrame, large: DataFrame) -> DataFrame:
    """Count each pair in its first small and first large block, then subtract the double count from the later one."""
    shared_large_blocks = shared_blocks(
        listed.withColumnRenamed("block_id", "first_small"), large
    )
    later_block_id = greatest(first("first_small"), F.min("block_id")).alias("block_id")
    corrections = (
        shared_large_blocks.groupBy(PAIR_COLUMNS)
        .agg(later_block_id)
        .select("block_id", lit(-1))
    )
    return (
        _non_redundant_pairs_by_signature(large)
        .union(listed.select("block_id", lit(1)))
        .union(corrections)
    )


def _non_redundant_pairs_by_signature(large: DataFrame) -> DataFrame:
    """Count non-redundant pairs, collapsing entities with identical large blocks into one representative and a count."""
    capped_postings = first_per_group(
        large, ["entity_id"], ["block_id"], LONGEST_SIGNATURE + 1
    )
    signatures = capped_postings.groupBy("entity_id").agg(
        sort_array(collect_list("block_id")).alias("signature")
    )
    singleton_key = when(size("signature") > LONGEST_SIGNATURE, col("entity_id")).alias(
        "alone"
    )
    groups = checkpoint(
        signatures.groupBy("signature", singleton_key).agg(
            F.min("entity_id").alias("entity_id"), count("*").alias("n")
        )
    )
    within_group_counts = groups.select(
        col("signature")[0].alias("block_id"),
        block_cardinality(col("n")).alias("pairs"),
    )
    members = salted_join(
        large, groups.select("entity_id", "n"), "entity_id", "block_id"
    )
    members = checkpoint(
        members.select("block_id", struct("entity_id", "n").alias("entity_id"))
    )
    cross_group_pairs = least_common_block(with_block_size(members))
    return within_group_counts.union(
        cross_group_pairs.select("block_id", col("entity_a.n") * col("entity_b.n"))
    )


def _member_hash() -> Column:
    return xxhash64("entity_id")


def duplicate_blocks(assignments: DataFrame) -> DataFrame:
    """Return the blocks of two or more members that have exactly the same members as another block.

    Candidates are grouped by size and a hash of their members, without collecting any block. Each is then verified
    member by member against the first block in its group. Hash collisions are regrouped and verified again.
    """
    assignments = checkpoint(assignments)
    fingerprint = struct(
        count("*").alias("size"), bit_xor(_member_hash()).alias("hash")
    )
    blocks = (
        assignments.groupBy("block_id")
        .agg(fingerprint.alias("fingerprint"))
        .filter("fingerprint.size >= 2")
    )
    confirmed_dfs = []
    while True:
        candidates = _verify_duplicate_candidates(blocks, assignments)
        checked, metrics = checkpoint_with_metrics(
            candidates, refuted=count_if(~col("is_equal"))
        )
        confirmed_dfs.append(
            checked.filter("is_equal").select(
                "block_id", "block_size", "first_block_id"
            )
        )
        if not metrics["refuted"]:
            break
        blocks = checked.filter("NOT is_equal").select("block_id", "fingerprint")
    duplicates = with_group_size(
        reduce(DataFrame.union, confirmed_dfs), "first_block_id", "block_id", "copies"
    )
    return duplicates.filter("copies >= 2").select(
        "block_id", "block_size", "first_block_id", "copies"
    )


def _verify_duplicate_candidates(
    blocks: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return blocks that share a fingerprint, with ``is_equal`` set if their members match the group's first block."""
    groups = blocks.groupBy("fingerprint").agg(
        F.min("block_id").alias("first_block_id"), count("*").alias("count")
    )
    groups = groups.filter("count >= 2")
    candidates = salted_join(
        blocks, groups, "fingerprint", "block_id", hot=hot_keys(groups, "fingerprint")
    )
    candidates = checkpoint(
        candidates.withColumn("block_size", col("fingerprint.size"))
    )
    hot = hot_keys(candidates, "block_id", "block_size")
    members = salted_join(
        assignments,
        candidates.filter("block_id != first_block_id"),
        "block_id",
        "entity_id",
        hot=hot,
    )
    unmatched_members = salted_join(
        members.select("first_block_id", *ASSIGNMENT_COLUMNS),
        assignments.withColumnRenamed("block_id", "first_block_id"),
        "first_block_id",
        "block_id",
        "left_anti",
        hot_keys(candidates.filter("block_id = first_block_id"), "block_id"),
        also_on=["entity_id"],
    )
    mismatched_blocks = (
        unmatched_members.select("block_id")
        .distinct()
        .withColumn("is_equal", lit(False))
    )
    return candidates.join(mismatched_blocks, "block_id", "left").fillna(
        {"is_equal": True}
    )


def similar_entities(
    assignments: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_shared: int = 2
) -> DataFrame:
    """Return all entity pairs with block-set Jaccard similarity of at least ``min_jaccard`` and ``min_shared`` common blocks.

    Uses prefix filtering. With each entity's blocks ordered by ascending size, a pair only needs to be found in its
    first shared block, and only if both entities have enough blocks remaining from that point. Large blocks come
    last, so they rarely produce candidates; no qualifying pair is missed.
    """
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_thresholds(overlap: Column, count_a: Column, count_b: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap * (numerator + denominator) >= numerator * (count_a + count_b)
        )

    postings = checkpoint(with_block_size(assignments))
    remaining = col("blocks_left")
    block_count = col("block_count")
    prefix_sizes = _remaining_block_counts(postings).filter(
        (col("block_size") >= 2) & meets_thresholds(remaining, block_count, remaining)
    )
    hot = hot_keys(postings.groupBy("entity_id").count(), "entity_id")
    prefix_postings = checkpoint(
        salted_join(
            postings,
            prefix_sizes,
            "entity_id",
            "block_id",
            hot=hot,
            also_on=["block_size"],
        )
    )
    in_short_prefix = meets_thresholds(remaining, block_count, block_count)
    join_sizes = prefix_postings.groupBy("block_id").agg(
        (count("*").cast("double") * count_if(in_short_prefix)).alias("count")
    )
    endpoint = struct("block_count", "entity_id", "blocks_left")
    joined = salted_join(
        prefix_postings.select("block_id", endpoint.alias("long")),
        prefix_postings.filter(in_short_prefix).select(
            "block_id", endpoint.alias("short")
        ),
        "block_id",
        "long",
        hot=hot_keys(join_sizes, "block_id"),
    )
    max_overlap = least("short.blocks_left", "long.blocks_left")
    may_qualify = meets_thresholds(
        max_overlap, col("short.block_count"), col("long.block_count")
    )
    filtered_pairs = joined.filter("short < long").filter(may_qualify)
    candidates = checkpoint(
        filtered_pairs.select(
            ordered_pair("short.entity_id", "long.entity_id")
        ).distinct()
    )

    counts = [col("shared_count"), col("block_count_a"), col("block_count_b")]
    overlaps = (
        shared_blocks(candidates, postings.select(ASSIGNMENT_COLUMNS))
        .groupBy(*PAIR_COLUMNS, "block_count_a", "block_count_b")
        .agg(count("*").alias("shared_count"))
    )
    return overlaps.filter(meets_thresholds(*counts)).select(
        *PAIR_COLUMNS, "shared_count", jaccard(*counts).alias("jaccard")
    )


def _remaining_block_counts(postings: DataFrame) -> DataFrame:
    """Per entity and block size, return the total ``block_count`` and the number of blocks of at least that size."""
    entity_window = Window.partitionBy("entity_id")
    counts_by_size = postings.groupBy("entity_id", "block_size").count()
    return counts_by_size.select(
        "entity_id",
        "block_size",
        F.sum("count").over(entity_window).alias("block_count"),
        F.sum("count")
        .over(entity_window.orderBy(desc("block_size")))
        .alias("blocks_left"),
    )
