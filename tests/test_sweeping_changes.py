from __future__ import annotations

import pytest

from pairsieve import WIDE
from pairsieve.operators import changes, skew
from pairsieve.plans import oversized
from pairsieve.plans.upkeep import NeighborStore
from pairsieve.sources.stored_table import StoredTable
from tests import brute_force
from tests.helpers import assert_same_rows, make_assignments_df, make_blocks, rows
from tests.test_oversized import apply, run_and_verify_batch
from tests.test_upkeep import get_latest_valid_changes


@pytest.fixture
def lookups(monkeypatch) -> list:
    """Record calls to `affected_entities` and treat more than 20 changes as a bulk update."""
    calls = []
    original_affected_entities = changes.affected_entities
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(
        changes,
        "affected_entities",
        lambda *args: calls.append(args) or original_affected_entities(*args),
    )
    return calls


def test_bulk_batch_skips_lookup_and_allows_later_incremental_batches(
    spark, tmp_path, monkeypatch, lookups
):
    monkeypatch.setattr(oversized, "LARGE_EXCESS", 20)
    blocks = make_blocks(range(40), [0, 1], [50, 51])
    bulk_adds = [(3, entity_id, "add") for entity_id in range(100, 140)]
    run_and_verify_batch(
        spark,
        tmp_path,
        blocks,
        [*((1, entity_id, "remove") for entity_id in range(11, 40)), *bulk_adds],
        day=1,
    )
    assert not lookups
    witness_table = StoredTable.open(spark, str(tmp_path / "job" / "witnesses"))
    assert rows(witness_table.read()) == [
        (3, entity_id) for entity_id in sorted(blocks[3])
    ]
    run_and_verify_batch(spark, tmp_path, blocks, [(1, 10, "remove")], day=2)
    assert len(lookups) == 1


def test_bulk_refresh_skips_lookup_and_merges_only_differences(
    spark, tmp_path, lookups
):
    blocks = make_blocks(*([n, n + 1] for n in range(0, 60, 2)))
    store = NeighborStore(spark, str(tmp_path), WIDE)
    store.store(make_assignments_df(spark, blocks))
    bulk_changes = [
        (1, 0, "remove"),
        *((block_id, 99, "add") for block_id in range(2, 26)),
    ]
    apply(blocks, bulk_changes)
    first_diff_df, replay_diff_df = (
        store.refresh(
            make_assignments_df(spark, blocks),
            get_latest_valid_changes(spark, bulk_changes),
        )
        for _ in range(2)
    )
    assert not lookups and not rows(replay_diff_df)
    assert {node_id for [node_id] in rows(first_diff_df, "node_id")} == {*range(50), 99}
    assert_same_rows(
        rows(store.table.read()),
        brute_force.neighbors(brute_force.edges(blocks, 10), 2),
    )
