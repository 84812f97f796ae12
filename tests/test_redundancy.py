from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from math import comb

from pyspark.sql.functions import lit

from pairsieve.operators import redundancy
from tests.helpers import assert_same_rows, make_assignments_df, make_blocks, rows


def test_hash_collisions_do_not_produce_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(redundancy, "_member_hash", lambda: lit(0))
    blocks = make_blocks(
        [1, 2], [3, 4], [3, 4], [1, 3], [5], [5], [1, 2, 3], [3, 2, 1], [4, 3]
    )
    duplicates = rows(redundancy.duplicate_blocks(make_assignments_df(spark, blocks)))
    assert duplicates == [
        (2, 2, 2, 3),
        (3, 2, 2, 3),
        (7, 3, 7, 2),
        (8, 3, 7, 2),
        (9, 2, 2, 3),
    ]


def test_block_redundancy_handles_blocks_too_large_to_enumerate_pairs(spark):
    entity_count = 30_000
    large_df = spark.range(entity_count).selectExpr(
        "explode(array(2L, 3L)) AS block_id", "id AS entity_id"
    )
    small_df = make_assignments_df(spark, {1: [0, 1, 6], 4: [0, 1, 3]})
    result_df = redundancy.block_redundancy(
        large_df.filter("entity_id % block_id = 0").union(small_df)
    )
    assert rows(result_df, "block_id", "redundant_comparisons") == [
        (1, 0),
        (2, 1),
        (3, comb(entity_count // 6, 2)),
        (4, 2),
    ]


def test_similar_entities_with_custom_threshold(spark):
    rng = random.Random(3)
    entity_index = {
        entity: set(rng.sample(range(14), rng.randint(1, 8))) for entity in range(60)
    }
    blocks = {
        block: [entity for entity in entity_index if block in entity_index[entity]]
        for block in range(14)
    }
    overlaps = (
        (
            a,
            b,
            len(entity_index[a] & entity_index[b]),
            len(entity_index[a] | entity_index[b]),
        )
        for a, b in combinations(entity_index, 2)
    )
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= 3 and 5 * shared >= 3 * union
    ]
    assert_same_rows(
        rows(
            redundancy.similar_entities(
                make_assignments_df(spark, blocks), Fraction(3, 5), 3
            )
        ),
        expected,
    )


def test_two_stop_word_blocks_produce_no_candidates(spark):
    block_id_expr = "explode(array(-1L, -2L, 2 * id, 2 * id + 1)) AS block_id"
    assert (
        rows(
            redundancy.similar_entities(
                spark.range(30_000).selectExpr(block_id_expr, "id AS entity_id")
            )
        )
        == []
    )
