"""Scalability tests: query plan shape and distribution of hot keys across tasks."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from pairsieve import STANDARD, WIDE, candidate_pairs
from pairsieve.operators import ordering, pruning, skew
from pairsieve.operators.blocks import attach_cardinality, with_block_size
from pairsieve.operators.comparisons import block_comparisons, shared_blocks
from pairsieve.operators.weighting import arcs_weights
from pairsieve.queries import candidates, collection, inputs
from pairsieve.sources.tables import repartition_small_scan, create_small_df
from tests.helpers import make_assignments_df, get_query_plan, rows, spark_settings

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def wide_shuffles(spark):
    with spark_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return skewed block assignments in which block 0 holds a third of the rows."""
    return spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id div 2 + 1) AS block_id", "id AS entity_id"
    )


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in rows(df.groupBy(spark_partition_id()).count())]


@pytest.mark.parametrize("settings", [STANDARD, WIDE])
def test_filtered_plan_has_one_scan_and_four_shuffles(spark, empty_dir, settings):
    plan = get_query_plan(
        candidate_pairs(inputs.live_blocks(spark, empty_dir), settings)
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 4
    assert "PushedFilters: [IsNotNull(block_id), IsNotNull(entity_id)]" in plan
    assert re.search(r"WindowGroupLimit \[node_id.*Partial", plan)
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


def test_oversized_blocks_are_truncated_before_shuffle(spark, empty_dir):
    plan = get_query_plan(candidates.document_candidates(spark, empty_dir))
    assert re.search(r"WindowGroupLimit \[block_id.* 11, Partial", plan)


def test_edge_weighting_uses_no_python_udfs(spark, empty_dir):
    edges_df = arcs_weights(
        block_comparisons(attach_cardinality(inputs.live_blocks(spark, empty_dir)))
    )
    assert "Python" not in get_query_plan(edges_df)


def test_only_near_ties_are_compared_in_python(spark, monkeypatch):
    compared_edges = []
    original_with_exact_weight = pruning.with_exact_weight
    monkeypatch.setattr(
        pruning,
        "with_exact_weight",
        lambda df: compared_edges.extend(rows(df)) or original_with_exact_weight(df),
    )
    comparisons = [
        (1, 8, 17),
        (2, 8, 17),
        (2, 8, 10**18),
        (3, 8, 19),
        (1, 9, 19),
        (2, 9, 17),
        (3, 9, 17),
    ]
    edges_df = arcs_weights(
        create_small_df(
            spark, comparisons, "entity_a bigint, entity_b bigint, cardinality bigint"
        )
    )
    neighbors_df = pruning.top_k_neighbors(pruning.orient_edges(edges_df, "lower"), 1)
    assert rows(neighbors_df, "node_id", "neighbor_id") == [(8, 2), (9, 2)]
    assert [edge[:2] for edge in compared_edges] == [(8, 1), (8, 2)]


def test_filtering_avoids_joins_and_enrichment_avoids_grouping_by_block(
    spark, empty_dir
):
    assert "Join" not in get_query_plan(collection.filter_blocks(spark, empty_dir))
    assert "keys=[block_id" not in get_query_plan(
        collection.enrich_blocks(spark, empty_dir)
    )


def test_only_scans_with_few_files_are_repartitioned(spark, tmp_path):
    for num_files in (1, 2 * spark.sparkContext.defaultParallelism):
        spark.range(1000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        plan = get_query_plan(
            repartition_small_scan(spark.read.parquet(f"{tmp_path}/{num_files}"), "id")
        )
        assert ("Exchange" in plan) == (
            num_files < spark.sparkContext.defaultParallelism
        )


def test_hot_block_join_is_distributed_across_tasks(skewed, wide_shuffles, monkeypatch):
    assert max(count_rows_per_partition(with_block_size(skewed))) >= 3000
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 50)
    counts = count_rows_per_partition(with_block_size(skewed))
    assert sum(counts) == 9000 and max(counts) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, low_limits, how):
    lookup_df = spark.range(40).selectExpr("id div 2 AS block_id", "id AS value")
    salted_df = skew.Lookup(lookup_df).join(skewed, "block_id", "entity_id", how)
    assert rows(salted_df) == rows(skewed.join(lookup_df, "block_id", how))


def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, wide_shuffles, low_limits
):
    small_keys, large_keys = (
        skew.KeySet(spark.range(skew.MAX_BROADCAST_ROWS + extra)) for extra in (0, 1)
    )
    assert "SortMergeJoin" not in get_query_plan(
        small_keys.select_from(skewed, "block_id", "entity_id")
    )
    assert "SortMergeJoin" in get_query_plan(
        large_keys.select_from(skewed, "block_id", "entity_id")
    )


def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    for key_expr, is_broadcast in (
        ("id", True),
        ("repeat('x', 600)", False),
        ("struct(sequence(id, 99))", False),
    ):
        assert (
            skew.Lookup(spark.range(2).selectExpr(f"{key_expr} AS key")).is_broadcast
            == is_broadcast
        )


def test_pair_generation_for_one_block_is_distributed_across_tasks(
    spark, wide_shuffles
):
    counts = count_rows_per_partition(
        block_comparisons(with_block_size(make_assignments_df(spark, {1: range(2000)})))
    )
    assert sum(counts) == comb(2000, 2) and max(counts) < sum(counts) / 5


def test_block_lookup_for_hub_entity_is_distributed_across_tasks(
    spark, wide_shuffles, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 50)
    neighbor_ids = range(2, 1500)
    assignments_df = make_assignments_df(
        spark, {0: [0, *neighbor_ids], **{n: [0, 1, n] for n in neighbor_ids}}
    )
    pairs_df = spark.range(1, 1500).selectExpr("0L AS entity_a", "id AS entity_b")
    actual = rows(
        shared_blocks(pairs_df, assignments_df).select(
            "entity_b", "block_id", spark_partition_id()
        )
    )
    assert [row[:2] for row in actual] == sorted(
        row for n in neighbor_ids for row in [(1, n), (n, 0), (n, n)]
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 6


def test_first_per_group_above_window_limit_pushdown_threshold(skewed):
    top_df = skew.first_per_group(
        skewed, ["block_id"], [desc("entity_id")], 1200
    ).filter("block_id = 0")
    assert rows(top_df, "rank", "entity_id") == [
        (rank, 9000 - 3 * rank) for rank in range(1, 1201)
    ]


def test_row_numbers_and_running_totals_span_range_partitions(skewed, wide_shuffles):
    sorted_rows = rows(skewed)
    sort_columns = ["block_id", "entity_id"]
    assert rows(ordering.with_position(skewed, sort_columns, "place")) == [
        (*row, n) for n, row in enumerate(sorted_rows, 1)
    ]
    totals = accumulate(entity for _, entity in sorted_rows)
    result_df = ordering.with_running_totals(
        skewed, sort_columns, total=col("entity_id")
    )
    assert rows(result_df) == [(*row, total) for row, total in zip(sorted_rows, totals)]
    block_offsets = {
        block: i for i, (block, _) in reversed(list(enumerate(sorted_rows)))
    }
    result_df = ordering.with_position_in_group(
        skewed, "block_id", ["entity_id"], "place"
    )
    assert rows(result_df) == [
        (*row, i - block_offsets[row[0]] + 1) for i, row in enumerate(sorted_rows)
    ]
