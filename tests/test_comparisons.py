from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from pairsieve.operators import comparisons
from pairsieve.operators.blocks import with_block_size
from tests.helpers import make_assignments_df, make_blocks, get_query_plan, rows

RNG = random.Random(8)
# Entities 0 and 1 are hubs. They co-occur with each other, and with some other entities, only in their later blocks.
BLOCKS = make_blocks(
    *({n % 2, 100 + n} for n in range(12)),
    *(RNG.sample(range(2, 40), RNG.choice([1, 2, 3, 9, 25])) for _ in range(12)),
    *({0, 1, 200 + n % 3, n} for n in range(9)),
)


@pytest.mark.parametrize("carried", [1, 4, comparisons.CARRIED_BLOCKS])
def test_deduplicates_pairs_and_shuffles_by_pair_only_for_hubs(
    spark, monkeypatch, carried
):
    monkeypatch.setattr(comparisons, "TILE_SIDE", 7)
    monkeypatch.setattr(comparisons, "CARRIED_BLOCKS", carried)
    min_block_by_pair = {
        pair: block
        for block in sorted(BLOCKS, reverse=True)
        for pair in combinations(sorted(BLOCKS[block]), 2)
    }
    comparisons_df = comparisons.non_redundant_comparisons(
        with_block_size(make_assignments_df(spark, BLOCKS))
    )
    assert bool(
        re.search(
            r"Exchange hashpartitioning\(entity_a", get_query_plan(comparisons_df)
        )
    ) == (carried < 20)
    assert rows(comparisons_df) == sorted(
        (*pair, block, len(BLOCKS[block])) for pair, block in min_block_by_pair.items()
    )
