from __future__ import annotations

import random

import pytest

from pairsieve.functions.weights import SMALL_BLOCK_SIZE
from pairsieve.learning.features import edge_features
from pairsieve.operators import skew
from pairsieve.operators.weighting import edge_weight_schemes
from pairsieve.sources.tables import create_small_df
from tests.helpers import (
    assert_same_rows,
    make_assignments_df,
    make_blocks,
    rows,
    count_shuffled_rows,
)


def test_edges_are_shuffled_once_to_join_stats_of_both_endpoints(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    edges_df = edge_features(
        make_assignments_df(
            spark, make_blocks(*(range(n, n + 10) for n in range(0, 1000, 10)))
        ),
        10,
    )
    assert edges_df.count() == 4500 and count_shuffled_rows(edges_df) <= 4500 + 1000


@pytest.mark.parametrize("rows_per_slice", [12, skew.ROWS_PER_SLICE])
def test_aggregation_by_entity_matches_aggregation_by_pair(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(5)
    blocks_df = make_assignments_df(
        spark,
        make_blocks(*({30, *rng.sample(range(60), size)} for size in [1, 2, 4, 8] * 8)),
    )
    labels = [(a, b, a % 2 == 0) for a in range(0, 70, 3) for b in range(70)]
    labels_df = create_small_df(
        spark, labels, "entity_a bigint, entity_b bigint, verdict boolean"
    )
    by_entity, by_pair = (
        edge_weight_schemes(blocks_df, limit, labels_df)
        for limit in (10, SMALL_BLOCK_SIZE + 1)
    )
    columns = [
        name
        for name in by_pair.columns
        if name not in ("integer_weight", "weight_rest")
    ]
    assert sorted(by_entity.columns) == sorted(columns)
    assert_same_rows(rows(by_entity, *columns), rows(by_pair, *columns))
