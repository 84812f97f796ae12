from __future__ import annotations

import random

import pytest

from pairsieve.operators import neighbor_search, skew
from pairsieve.operators.blocks import with_block_size
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_assignments_df,
    make_blocks,
    rows,
    spark_settings,
)


@pytest.mark.parametrize("rows_per_slice", [150, skew.ROWS_PER_SLICE])
def test_only_top_k_candidates_are_weighted(spark, monkeypatch, rows_per_slice):
    pair_counts = []
    original_weights = neighbor_search.arcs_weights
    monkeypatch.setattr(
        neighbor_search,
        "arcs_weights",
        lambda pairs: pair_counts.append(pairs.count()) or original_weights(pairs),
    )
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(3)
    blocks = make_blocks(
        range(300),
        *(rng.sample(range(200, 400), size) for size in [2, 3, 4, 17, 17, 20] * 6),
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            neighbor_search.strongest_neighbors(
                with_block_size(make_assignments_df(spark, blocks))
            )
        )
    edges = brute_force.edges(blocks, 300)
    assert_same_rows(actual, brute_force.neighbors(edges, 2))
    assert 0 < sum(pair_counts) < len(edges) / 10


@pytest.mark.parametrize(
    "limits", [{}, {"ROWS_PER_SLICE": 150, "MAX_BROADCAST_ROWS": 0}]
)
def test_only_top_k_candidates_are_ranked(spark, monkeypatch, limits):
    edge_counts = []
    original_top_k = neighbor_search.top_k_neighbors

    def count_and_rank(directed_edges, k):
        edge_counts.append(directed_edges.count())
        return original_top_k(directed_edges, k)

    for name, value in {
        "top_k_neighbors": count_and_rank,
        "FEW_PAIRS": 0,
        "FEW_PAIRS_PER_POSTING": 0,
    }.items():
        monkeypatch.setattr(neighbor_search, name, value)
    for name, value in limits.items():
        monkeypatch.setattr(skew, name, value)
    rng = random.Random(4)
    blocks = make_blocks(
        range(300),
        *({250, *rng.sample(range(400), size)} for size in [1, 3, 9, 14, 14, 20] * 15),
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            neighbor_search.strongest_neighbors(
                with_block_size(make_assignments_df(spark, blocks))
            )
        )
    assert_same_rows(actual, brute_force.neighbors(brute_force.edges(blocks, 300), 2))
    assert len(actual) <= sum(edge_counts) < 2 * len(actual)
