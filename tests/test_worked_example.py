"""Tests on a small, hand-checkable block collection, plus cases where settings change the result."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pairsieve import (
    UNFILTERED,
    Settings,
    block_filtering,
    candidate_pairs,
    comparison_preprocessing,
    node_pruning,
)
from pairsieve.operators.blocks import (
    ASSIGNMENT_COLUMNS,
    attach_cardinality,
    block_cardinalities,
    top_blocks_per_entity,
)
from pairsieve.operators.weighting import blocking_graph
from pairsieve.sources.text_files import read_lines
from tests.helpers import assert_same_rows, make_assignments_df, make_blocks, rows

EXAMPLE_BLOCKS = make_blocks(
    [1, 3], [1, 3], [2, 4], [2, 4], [2, 3], [3, 5], [1, 4], [3, 4, 5, 6]
)


def choices(neighbors_df) -> str:
    """Format each node's neighbors in rank order, e.g. ``3:1,2`` for node 3 with neighbors 1 and 2."""
    neighbors_by_node = {}
    for node, _, neighbor in rows(neighbors_df, "node_id", "rank", "neighbor_id"):
        neighbors_by_node.setdefault(node, []).append(str(neighbor))
    return " ".join(
        f"{node}:{','.join(neighbor_ids)}"
        for node, neighbor_ids in neighbors_by_node.items()
    )


def test_staged_pipeline_matches_fused_plan(spark):
    assignments_df = make_assignments_df(spark, {**EXAMPLE_BLOCKS, 9: {6}, 10: {7}})
    staged_df = node_pruning(
        comparison_preprocessing(block_filtering(assignments_df, UNFILTERED))
    )
    assert rows(staged_df) == rows(candidate_pairs(assignments_df, UNFILTERED))


def test_edge_weights_with_real_and_integer_arithmetic(spark):
    assignments_df = make_assignments_df(spark, EXAMPLE_BLOCKS)
    integer_weight_edges = [(1, 3, 2.0), (1, 4, 1.0), (2, 3, 1.0), (2, 4, 2.0)]
    last_block_only_pairs = [(3, 4), (3, 6), (4, 5), (4, 6), (5, 6)]
    for arithmetic, term in (("real", 1 / 6), ("integer", 0.0)):
        edges = rows(
            blocking_graph(assignments_df, None, arithmetic),
            "entity_a",
            "entity_b",
            "weight",
        )
        assert_same_rows(
            edges,
            [
                *integer_weight_edges,
                (3, 5, 1 + term),
                *((*pair, term) for pair in last_block_only_pairs),
            ],
        )


def test_cardinalities_are_recomputed_after_top_blocks_filter(spark):
    filtered_df = top_blocks_per_entity(
        attach_cardinality(make_assignments_df(spark, EXAMPLE_BLOCKS)), 2
    ).select(ASSIGNMENT_COLUMNS)
    assert rows(blocking_graph(filtered_df, 10), "entity_a", "entity_b", "weight") == [
        (1, 3, 2),
        (2, 4, 2),
        (5, 6, 1),
    ]


def test_fractional_weights_summing_to_one_tie_with_unit_weight(spark):
    assignments_df = make_assignments_df(
        spark, make_blocks([2, 9], *([1, 9, 100 + n, 200 + n] for n in range(6)))
    )
    assert (
        choices(
            candidate_pairs(assignments_df, Settings(cardinality_below=7, k=1)).filter(
                "node_id = 9"
            )
        )
        == "9:1"
    )


def test_singleton_blocks_pass_filtering_but_are_dropped_in_preprocessing(spark):
    entity_index_df = block_filtering(
        make_assignments_df(spark, make_blocks([1], [1, 2], [3]))
    )
    assert rows(entity_index_df) == [
        (1, [(1, 0), (2, 1)]),
        (2, [(2, 1)]),
        (3, [(3, 0)]),
    ]
    assert rows(comparison_preprocessing(entity_index_df)) == [
        (2, [(1, [(2, 1)]), (2, [(2, 1)])])
    ]


def test_cardinality_beyond_32_bits(spark):
    single_block_df = spark.range(100_000).selectExpr(
        "1 AS block_id", "id AS entity_id"
    )
    assert rows(block_cardinalities(single_block_df), "cardinality") == [
        (4_999_950_000,)
    ]
