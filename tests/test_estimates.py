"""Test the estimators on data large enough to trigger sampling or sketching, but with known exact counts."""

from __future__ import annotations

from math import comb

import pytest

from pairsieve.operators import estimates
from tests.helpers import rows

ENTITY_COUNT = 30_000


@pytest.fixture
def multiples(spark):
    """Blocks 2, 3 and 5 contain the multiples of their id; each group of five consecutive entities is also a block."""
    block_id_expr = "explode(array(2L, 3L, 5L, 10 + id div 5)) AS block_id"
    blocks_df = spark.range(ENTITY_COUNT).selectExpr(block_id_expr, "id AS entity_id")
    return blocks_df.filter("block_id >= 10 OR entity_id % block_id = 0")


def neighbor_count(entity: int) -> int:
    divisors = [divisor for divisor in (2, 3, 5) if entity % divisor == 0]
    consecutive_ids = {entity - entity % 5 + offset for offset in range(5)}
    return (
        len(
            consecutive_ids.union(
                *(range(0, ENTITY_COUNT, divisor) for divisor in divisors)
            )
        )
        - 1
    )


def test_distinct_comparisons_within_two_percent(multiples, monkeypatch):
    monkeypatch.setattr(estimates, "SAMPLED_PAIRS", 500)
    monkeypatch.setattr(estimates, "MAX_BUCKETS", 10_000)
    actual = dict(
        rows(
            estimates.approx_distinct_comparisons(multiples),
            "size_limit",
            "distinct_pairs",
        )
    )
    assert actual[10] == actual[1000] == ENTITY_COUNT // 5 * comb(5, 2)
    assert actual[0] == pytest.approx(
        sum(map(neighbor_count, range(30))) * ENTITY_COUNT / 30 / 2, rel=0.02
    )


def test_neighborhood_sizes_within_five_percent(multiples):
    expected = [neighbor_count(entity) for entity in range(30)]
    actual = rows(
        estimates.approx_neighborhood_sizes(multiples), "entity_id", "neighbor_count"
    )
    assert len(actual) == ENTITY_COUNT
    assert all(
        abs(estimate - expected[entity % 30]) <= 0.05 * expected[entity % 30]
        for entity, estimate in actual
    )


def test_finds_heavy_blocks_when_block_count_exceeds_sketch_capacity(spark):
    block_id_expr = "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 8 THEN -2 WHEN id % 1000 < 341 THEN -3 ELSE id END"
    raw_df = spark.range(300_000).selectExpr(
        f"{block_id_expr} AS block_id", "id AS entity_id"
    )
    actual = dict(
        rows(estimates.approx_heavy_blocks(raw_df), "block_id", "estimated_rows")
    )
    assert actual == pytest.approx({-1: 1500, -3: 99_900}, abs=300)
    [counts] = rows(estimates.approx_overlap_index(raw_df.union(raw_df)))
    assert counts == pytest.approx((600_000, 300_000, 197_703, 300_000, 1.0), rel=0.03)
