from __future__ import annotations

import random
from contextlib import nullcontext

import pytest

from pairsieve.operators import merging, skew
from tests import brute_force
from tests.helpers import (
    make_assignments_df,
    make_blocks,
    rows,
    rows_scanned,
    small_files,
)

UNRELATED_ENTITY_COUNT = 12_000


def make_cascading_blocks(first_id: int, length: int) -> list[set[int]]:
    """Build blocks where two entities merge first, then each later one merges via blocks shared with the prior two."""
    chain_blocks = [
        {first_id + n, first_id + n - offset}
        for n in range(2, length)
        for offset in (1, 2)
    ]
    return [{first_id, first_id + 1}] * 2 + chain_blocks


@pytest.fixture(params=["pages", "files"])
def skipping(spark, monkeypatch, request):
    """Skip data by predicate pushdown, or by file key ranges alone (the fallback for too many keys to push down)."""
    if request.param == "files":
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    with small_files(spark, 100) if request.param == "files" else nullcontext():
        yield


def test_last_iteration_scans_small_fraction_of_memberships_and_edges(
    spark, monkeypatch, skipping
):
    lookups = []

    def spy_on(lookup):
        return lambda *args: lookups.append(lookup(*args)) or lookups[-1]

    monkeypatch.setattr(merging, "ROWS_PER_PAGE", 100)
    for name in ("blocks", "sizes", "members", "weights"):
        monkeypatch.setattr(
            merging._DeltaLog, name, spy_on(getattr(merging._DeltaLog, name))
        )
    unrelated_pairs = [{n, n + 1} for n in range(0, UNRELATED_ENTITY_COUNT, 2)]
    blocks = make_blocks(
        *make_cascading_blocks(-10, 4),
        *unrelated_pairs,
        range(-10, UNRELATED_ENTITY_COUNT + 10),
        *make_cascading_blocks(UNRELATED_ENTITY_COUNT, 4),
    )

    merged_df = merging.merge_and_reweigh(
        make_assignments_df(spark, blocks), 10, 2
    ).filter("cluster_size > 1")
    assert rows(merged_df) == [
        (first_id + n, first_id, 4)
        for first_id in (-10, UNRELATED_ENTITY_COUNT)
        for n in range(4)
    ]
    assert len(lookups) == 1 + 3 * 4
    # The lookup keys are at both ends of the id range, and all are in the stop-word block (half of all memberships).
    assert (
        0 < sum(map(rows_scanned, lookups[-4:])) < 0.05 * sum(map(len, blocks.values()))
    )


@pytest.mark.parametrize("few_changes", [0, merging.FEW_CHANGES])
def test_oversized_blocks_contribute_weight_after_shrinking(
    spark, monkeypatch, few_changes
):
    monkeypatch.setattr(merging, "FEW_CHANGES", few_changes)
    rng = random.Random(few_changes)
    duplicate_blocks = [{100 + n, 101 + n} for n in range(20)] * 2
    noise = [rng.sample(range(40), rng.choice([2, 2, 3, 4])) for _ in range(30)]
    blocks = make_blocks(
        *duplicate_blocks, *[{99, *range(100, 121)}] * 2, *noise, *noise[:4]
    )
    expected = brute_force.with_cluster_sizes(
        brute_force.merge_until_converged(blocks, 10, 2)
    )
    assert (120, 99, 22) in expected
    assert (
        rows(merging.merge_and_reweigh(make_assignments_df(spark, blocks), 10, 2))
        == expected
    )


def test_large_log_part_is_sorted_by_single_key(spark, monkeypatch):
    df_class, sort_calls = type(spark.range(0)), []
    original_sort = df_class.sortWithinPartitions
    monkeypatch.setattr(
        df_class,
        "sortWithinPartitions",
        lambda df, *cols: sort_calls.append(cols) or original_sort(df, *cols),
    )
    members_df = spark.range(50).selectExpr(
        "id div 2 AS block_id", "id AS entity_id", "1 AS amount"
    )
    edges_df = spark.range(0, 50, 2).selectExpr(
        "id AS entity_a", "id + 1 AS entity_b", "1L AS weight_units"
    )
    [part] = merging._DeltaLog(members_df, edges_df)._parts
    assert list(map(len, sort_calls)) == [1]
    for path in spark.read.parquet(part.folder).inputFiles():
        keys = (
            spark.read.parquet(path)
            .selectExpr("kind", f"shiftright({part.key}, 2)")
            .collect()
        )
        assert keys and keys == sorted(keys)
