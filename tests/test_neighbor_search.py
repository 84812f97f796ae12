from __future__ import annotations

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import lit

from pairsieve import UNFILTERED, candidate_pairs
from pairsieve.operators import group_search, neighbor_search
from pairsieve.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, make_blocks, rows

LARGE_ENTITY_COUNT = 30_000


def make_overlapping_blocks(
    seed: int, entity_count: int, sizes: list[int]
) -> dict[int, set[int]]:
    rng = random.Random(seed)
    return make_blocks(*(rng.sample(range(entity_count), size) for size in sizes))


def with_hubs(blocks: dict[int, set[int]]) -> dict[int, set[int]]:
    """Add each of the hub entities 0, 150 and 299 to 90% of the blocks."""
    return {
        n: ids | {hub for hub in (0, 150, 299) if (n + hub // 7) % 10}
        for n, ids in blocks.items()
    }


@dataclass
class SearchTrace:
    """Metrics of one search: the row count per level and the largest group that fell back to pairwise comparison."""

    is_bounded: bool
    levels: list[int] = field(default_factory=list)
    largest_paired: int = 0
    has_hubs: bool = False


@dataclass(frozen=True)
class SearchCase:
    blocks: dict[int, set[int]]
    k: int = 2
    neighborhood: str = "full"
    arithmetic: str = "real"
    stated: dict[int, int] | None = None

    def search(self, spark):
        cardinalities = self.stated or {}
        postings = [
            (block, entity, len(ids), cardinalities.get(block))
            for block, ids in self.blocks.items()
            for entity in ids
        ]
        schema = "block_id bigint, entity_id bigint, block_size bigint" + (
            ", cardinality bigint" if cardinalities else ""
        )
        postings = create_small_df(spark, postings, schema)
        return neighbor_search.strongest_neighbors(
            postings, self.k, self.arithmetic, self.neighborhood
        )

    def expected(self) -> list[tuple]:
        weights = brute_force.edges(
            self.blocks, integer=self.arithmetic == "integer", stated=self.stated
        )
        return brute_force.neighbors(weights, self.k, self.neighborhood == "lower")


MIXED_SIZES = [2, 2, 3, 5, 15, 16, 16, 17, 17, 20, 60, 60, 75, 110, 150]
STALE_BLOCKS = make_overlapping_blocks(5, 80, [2, 2, 2, 3, 4, 6, 18, 25, 40, 40, 70])
STALE_CARDINALITIES = dict(
    zip(
        STALE_BLOCKS,
        [1, 17, 10**18 - 1, 1, 34, 34, 1, 17, 10**18 - 2, 10**18 - 1, 2],
        strict=True,
    )
)
CASES = {
    "two neighbors": SearchCase(make_overlapping_blocks(1, 160, MIXED_SIZES)),
    "one smaller neighbor": SearchCase(
        make_overlapping_blocks(2, 160, MIXED_SIZES), 1, "lower"
    ),
    "many neighbors": SearchCase(make_overlapping_blocks(3, 160, MIXED_SIZES), 25),
    "large only": SearchCase(
        make_overlapping_blocks(4, 600, [100, 130, 160, 200, 250, 300])
    ),
    "tangled": SearchCase(make_overlapping_blocks(4, 40, [28] * 14)),
    "tangled beside a stop word": SearchCase(
        {**make_overlapping_blocks(4, 40, [28] * 14), 99: set(range(400))}
    ),
    "copies": SearchCase(make_blocks(*[range(50)] * 30)),
    "hubs": SearchCase(
        with_hubs(make_overlapping_blocks(6, 300, [2, 3, *[17] * 45, 100, 200, 290]))
    ),
    "hubs with smaller neighbors": SearchCase(
        with_hubs(make_overlapping_blocks(7, 300, [*[17] * 45, 250])), 3, "lower"
    ),
    "stale": SearchCase(STALE_BLOCKS, 3, stated=STALE_CARDINALITIES),
    "stale in compatibility mode": SearchCase(
        STALE_BLOCKS, 3, "lower", "integer", STALE_CARDINALITIES
    ),
}
HIGH_OVERLAP_CASE_NAMES = ["tangled", "tangled beside a stop word"]


def search_stop_words(spark):
    """Run the search on blocks 1, 2 and 3, each containing the multiples of its id."""
    assignments_df = spark.range(LARGE_ENTITY_COUNT).selectExpr(
        "explode(array(1L, 2L, 3L)) AS block_id", "id AS entity_id"
    )
    return candidate_pairs(
        assignments_df.filter("entity_id % block_id = 0"), UNFILTERED
    )


@pytest.fixture(scope="module")
def searches(spark):
    """Run all searches concurrently and return futures, keyed by name, of their rows and ``SearchTrace``."""
    thread_state = threading.local()
    after_leaders = group_search._after_leaders
    can_reach = group_search._can_reach
    overdrawn_groups = group_search._SplitBudget.overdrawn_groups
    links_of_hubs = neighbor_search._links_of_hubs

    def record_level_size(members, *args):
        thread_state.course.levels.append(members.count())
        return after_leaders(members, *args)

    def record_largest_paired(budget):
        for groups in overdrawn_groups(budget):
            [thread_state.course.largest_paired] = max(rows(groups, "group_size"))
        return overdrawn_groups(budget)

    def record_hub_lookup(*args):
        thread_state.course.has_hubs = True
        return links_of_hubs(*args)

    def apply_bound_if_enabled(*blocks):
        return can_reach(*blocks) if thread_state.course.is_bounded else lit(True)

    def run(name, search):
        thread_state.course = SearchTrace(is_bounded=not name.startswith("unbounded"))
        return rows(search(spark)), thread_state.course

    search_fns = {name: case.search for name, case in CASES.items()}
    search_fns |= {
        "stop words": search_stop_words,
        **{f"unbounded {name}": search_fns[name] for name in HIGH_OVERLAP_CASE_NAMES},
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(search_fns)
    ) as pool:
        for name, value in {
            "FEW_PAIRS": 0,
            "FEW_PAIRS_PER_POSTING": 0,
            "LISTED_BLOCKS": 32,
        }.items():
            patch.setattr(neighbor_search, name, value)
        patch.setattr(neighbor_search, "_links_of_hubs", record_hub_lookup)
        patch.setattr(group_search, "FEW_SEEKERS", 8)
        patch.setattr(group_search, "_after_leaders", record_level_size)
        patch.setattr(group_search, "_can_reach", apply_bound_if_enabled)
        patch.setattr(
            group_search._SplitBudget, "overdrawn_groups", record_largest_paired
        )
        return {
            name: pool.submit(run, name, search) for name, search in search_fns.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_search_matches_brute_force(searches, name):
    actual, _ = searches[name].result()
    assert_same_rows(actual, CASES[name].expected())


@pytest.mark.parametrize(
    "name",
    [
        "two neighbors",
        "one smaller neighbor",
        "many neighbors",
        "stop words",
        *HIGH_OVERLAP_CASE_NAMES,
    ],
)
def test_large_blocks_are_split_without_pairwise_fallback(searches, name):
    _, trace = searches[name].result()
    assert len(trace.levels) >= 2 and not trace.largest_paired


def test_pruning_bound_reduces_rows_at_deeper_levels(searches):
    (_, bounded), (_, unbounded) = (
        searches[name].result() for name in ("tangled", "unbounded tangled")
    )
    # Without the bound, row counts grow until the split budget is exceeded, which leaves the last level empty.
    *level_sizes, last_level_size = unbounded.levels
    assert (
        len(level_sizes) > 2
        and level_sizes == sorted(level_sizes)
        and not last_level_size
    )
    assert all(
        with_bound < without_bound / 2
        for with_bound, without_bound in zip(bounded.levels[2:], level_sizes[2:])
    )
    assert bounded.levels[2:] == sorted(bounded.levels[2:], reverse=True)


@pytest.mark.parametrize("name", HIGH_OVERLAP_CASE_NAMES)
def test_unbounded_search_falls_back_to_pairwise_except_for_stop_word_block(
    searches, name
):
    actual, trace = searches[f"unbounded {name}"].result()
    assert trace.largest_paired == 28
    assert_same_rows(actual, CASES[name].expected())


def test_identical_blocks_are_not_split(searches):
    assert len(searches["copies"].result()[1].levels) == 1


def test_join_lookup_is_used_only_for_hubs(searches):
    assert [name for name in CASES if searches[name].result()[1].has_hubs] == [
        "hubs",
        "hubs with smaller neighbors",
    ]


def test_stop_word_blocks_with_too_many_pairs_to_enumerate(searches):
    expected = []
    for node in range(LARGE_ENTITY_COUNT):
        divisors = [divisor for divisor in (1, 2, 3) if node % divisor == 0]
        step = 6 if len(divisors) == 3 else divisors[-1]
        weight = float(
            sum(
                Fraction(1, comb(LARGE_ENTITY_COUNT // divisor, 2))
                for divisor in divisors
            )
        )
        top_neighbors = [other for other in (0, step, 2 * step) if other != node]
        expected += [
            (node, top_neighbors[0], weight, 1),
            (node, top_neighbors[1], weight, 2),
        ]
    actual, _ = searches["stop words"].result()
    assert_same_rows(actual, expected)
