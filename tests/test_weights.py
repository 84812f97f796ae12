from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from pairsieve.functions import weights
from pairsieve.functions.in_task import encode_sortable_fraction
from pairsieve.operators.pruning import mean_weight_pruning
from pairsieve.operators.weighting import (
    arcs_weights,
    blocking_graph,
    edges_by_weight,
    fixed_width_sums,
)
from pairsieve.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_assignments_df,
    make_blocks,
    get_query_plan,
    rows,
)

PROPER_FRACTIONS = strategies.fractions(0, 1, max_denominator=10**60).filter(
    lambda value: value < 1
)


@settings(max_examples=500, deadline=None)
@given(PROPER_FRACTIONS, PROPER_FRACTIONS, strategies.integers(0, 90))
def test_fraction_encoding_preserves_order_of_close_values(a, endpoint, digits):
    b = a + (endpoint - a) / 10**digits
    assert (encode_sortable_fraction(a) < encode_sortable_fraction(b)) == (a < b)
    assert (encode_sortable_fraction(a) == encode_sortable_fraction(b)) == (a == b)


def test_edges_sort_by_exact_weight_beyond_double_precision(spark):
    large_cardinality = 10**18 - 1
    edge_cardinalities = [
        [1],
        [3, 3, 3],
        [17] * 17,
        [1, large_cardinality],
        [1, large_cardinality - 1],
        [17],
        [34, 34],
        [18, 306],
        [19, 171, large_cardinality],
        [1],
    ]
    terms = [
        (0, edge, cardinality)
        for edge, cardinalities in enumerate(edge_cardinalities, 1)
        for cardinality in cardinalities
    ]
    edges_df = arcs_weights(
        create_small_df(
            spark, terms, "entity_a bigint, entity_b bigint, cardinality bigint"
        )
    )
    exact_weights = {
        edge: sum(Fraction(1, c) for c in cardinalities)
        for edge, cardinalities in enumerate(edge_cardinalities, 1)
    }
    expected_order = sorted(
        exact_weights, key=lambda edge: (-exact_weights[edge], edge)
    )
    assert_same_rows(
        rows(edges_by_weight(edges_df), "sort_position", "entity_b", "weight"),
        [
            (position, edge, float(exact_weights[edge]))
            for position, edge in enumerate(expected_order, start=1)
        ],
    )


def test_only_pairs_with_mixed_large_cardinalities_need_list_aggregation(spark):
    large_cardinality = 2**62
    fixed_width_cases = [[1, 3], [17], [17, 19], [23, 17, 19, 6], [19] * 500]
    mixed_cases = [
        [17, 19, 23, 29],
        [17] * 500 + [19],
        [large_cardinality, large_cardinality + 1, large_cardinality + 2],
    ]
    terms = [
        (0, edge, cardinality)
        for edge, cardinalities in enumerate(fixed_width_cases + mixed_cases)
        for cardinality in cardinalities
    ]
    comparisons_df = create_small_df(
        spark, terms, "entity_a bigint, entity_b bigint, cardinality bigint"
    )
    sums_df = fixed_width_sums(comparisons_df)
    assert re.findall(r"\w*Aggregate", get_query_plan(sums_df)) == ["HashAggregate"] * 2
    assert rows(sums_df, "entity_b", "is_mixed") == list(
        enumerate([False] * len(fixed_width_cases) + [True] * len(mixed_cases))
    )

    large_term_counts = [
        Counter(
            cardinality
            for cardinality in cardinalities
            if weights.WEIGHT_SCALE % cardinality
        )
        for cardinalities in fixed_width_cases + mixed_cases
    ]
    expected = [
        (edge, sorted(counts.items(), reverse=True))
        for edge, counts in enumerate(large_term_counts)
    ]
    assert rows(arcs_weights(comparisons_df), "entity_b", "large_terms") == expected


def test_block_cardinality_does_not_overflow_for_large_blocks(spark):
    bigint_safe_sizes = [0, 1, 2, 3, 46_342, 2**32 - 1, 2**32]
    overflow_sizes = [10**12 + 1, 10**14]
    narrow_df = create_small_df(spark, zip(bigint_safe_sizes), "n bigint").select(
        weights.block_cardinality(col("n"))
    )
    wide_df = create_small_df(
        spark, zip(bigint_safe_sizes + overflow_sizes), "n bigint"
    ).select(weights.block_cardinality(col("n"), True))
    assert rows(narrow_df) == [(comb(n, 2),) for n in bigint_safe_sizes]
    assert rows(wide_df) == [(comb(n, 2),) for n in bigint_safe_sizes + overflow_sizes]


@pytest.mark.parametrize("max_size", [1, 2, 3, 16, 17, 300])
def test_blocking_graph_matches_brute_force_across_size_limits(spark, max_size):
    blocks = make_blocks(
        *(range(size) for size in (1, 2, 3, 4, 15, 16, 17, 18)), range(301)
    )
    expected = [
        (*pair, float(weight))
        for pair, weight in brute_force.edges(blocks, max_size).items()
    ]
    edges_df = blocking_graph(make_assignments_df(spark, blocks), max_size)
    assert_same_rows(rows(edges_df, "entity_a", "entity_b", "weight"), expected)


def test_rejects_inexact_weight_comparisons(spark):
    with pytest.raises(ValueError, match="multiple"):
        weights.weight_at_least(Fraction(1, 17))
    with pytest.raises(ValueError, match="at most 16"):
        mean_weight_pruning(blocking_graph(make_assignments_df(spark, {}), None))
