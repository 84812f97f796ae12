from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings, strategies

from pairsieve.functions.in_task import accept_in_order
from pairsieve.operators import clustering, greedy, merging
from pairsieve.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import make_assignments_df, make_blocks, rows

ASCENDING_CHAIN = [(n, n + 1) for n in range(150)]
STAR = [(n, 1000) for n in range(200, 260)]
RANDOM_GRAPH = sorted(
    {tuple(sorted(random.Random(n).sample(range(300, 380), 2))) for n in range(90)}
)
PAIRS = ASCENDING_CHAIN + STAR + RANDOM_GRAPH


def make_pairs_df(spark, pairs):
    return create_small_df(spark, pairs, "entity_a bigint, entity_b bigint")


def test_connected_components_on_chain_star_and_random_graph(spark, low_limits):
    expected = brute_force.with_cluster_sizes(brute_force.connected_components(PAIRS))
    assert (
        rows(clustering.connected_components(make_pairs_df(spark, PAIRS + PAIRS[:9])))
        == expected
    )


def test_connected_components_on_chain_exceeding_task_limit(spark):
    chain_df = spark.range(120_000).selectExpr(
        "id + 5 AS entity_a", "id + 6 AS entity_b"
    )
    clusters_df = (
        clustering.connected_components(chain_df)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert rows(clusters_df) == [(5, 120_001, 120_001)]


def test_one_to_one_matching_equals_sequential_greedy(spark, low_limits):
    weights = {
        pair: Fraction(1 + (pair in RANDOM_GRAPH) * sum(pair) % 3) for pair in PAIRS
    }
    edges = [(*pair, int(weight), float(weight)) for pair, weight in weights.items()]
    edges = create_small_df(
        spark,
        edges,
        "entity_a bigint, entity_b bigint, weight_units bigint, weight double",
    )
    matched = rows(greedy.one_to_one_matching(edges), "entity_a", "entity_b", "weight")
    assert matched == sorted(brute_force.greedy_matching(weights))


def test_center_clusters_equal_sequential_greedy(spark, low_limits):
    expected = brute_force.with_cluster_sizes(
        brute_force.assign_centers(range(1001), PAIRS)
    )
    assert (
        rows(
            greedy.center_clusters(
                make_pairs_df(spark, PAIRS), spark.range(1001).toDF("entity_id")
            )
        )
        == expected
    )


SMALL_PAIRS = (
    strategies.lists(strategies.integers(0, 9), min_size=2, max_size=2, unique=True)
    .map(sorted)
    .map(tuple)
)


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(SMALL_PAIRS, min_size=1, unique=True),
    strategies.integers(0, 20),
    strategies.booleans(),
)
def test_range_partition_accepts_subset_of_full_scan(edges, start, claims_both):
    edges = edges if claims_both else sorted(edges)
    start %= len(edges)
    claimable = set()
    claimed = set()
    flagged_edges = []
    expected = []
    for a, b in edges:
        flagged_edges.append(
            {
                "entity_a": a,
                "entity_b": b,
                "fresh_a": a not in claimable,
                "fresh_b": b not in claimable,
            }
        )
        endpoints = {a, b} if claims_both else {b}
        claimable |= endpoints
        if claimed.isdisjoint((a, b)):
            claimed |= endpoints
            expected.append(flagged_edges[-1])
    [actual] = accept_in_order(
        iter([pa.RecordBatch.from_pylist(flagged_edges[start:])]), claims_both
    )
    assert all(edge in expected for edge in actual.to_pylist())
    assert start or actual.to_pylist() == expected


def test_merges_cascade(spark):
    pooled_weight_blocks = [[1, 2], [1, 2], [1, 3], [2, 3]]
    blocks_with_oversized = [[1, 2, 3, 7, 8], [7, 8], [7, 8, 20], [7, 8, 21]]
    blocks = make_blocks(*pooled_weight_blocks, *blocks_with_oversized, [30])
    clusters = rows(merging.merge_and_reweigh(make_assignments_df(spark, blocks), 3, 2))
    assert clusters == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (7, 7, 2),
        (8, 7, 2),
        (20, 20, 1),
        (21, 21, 1),
        (30, 30, 1),
    ]
