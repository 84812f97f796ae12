from __future__ import annotations

from datetime import datetime

import pytest

from pairsieve import UNFILTERED, WIDE
from pairsieve.operators.changes import affected_entities, latest_changes, valid_changes
from pairsieve.plans.upkeep import (
    BlockStore,
    CandidateStore,
    ClusterStore,
    NeighborStore,
)
from pairsieve.settings import SettingsError
from pairsieve.sources.tables import SCHEMAS, create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, make_assignments_df, make_blocks, rows

BLOCKS_BEFORE = make_blocks(
    [1, 2],
    [1, 2],
    [2, 3],
    [2, 3],
    [4, 5],
    [6],
    range(10, 21),
    range(30, 40),
    [50, 51],
    range(100),
)
MEMBERSHIP_CHANGES = [
    (1, 1, "remove"),
    (6, 6, "remove"),
    (6, 4, "add"),
    (6, 5, "add"),
    (7, 10, "remove"),
    (8, 3, "add"),
]
BLOCKS_AFTER = {
    **BLOCKS_BEFORE,
    1: {2},
    6: {4, 5},
    7: set(range(11, 21)),
    8: {3, *range(30, 40)},
}


def make_change_log(spark, changes, day=1, first_id=0):
    timestamp = datetime(2025, 1, day)
    records = [
        (change_id, *change, timestamp, timestamp)
        for change_id, change in enumerate(changes, first_id)
    ]
    return create_small_df(spark, records, SCHEMAS["membership_changes"])


def get_latest_valid_changes(spark, changes):
    return latest_changes(valid_changes(make_change_log(spark, changes)))


def test_change_log_merge_is_order_independent_and_idempotent(spark, tmp_path):
    store = BlockStore(spark, str(tmp_path))
    store.store(make_assignments_df(spark, {1: [1, 2]}))
    newer_log_df = make_change_log(
        spark,
        [(1, 2, "remove"), (1, 3, "remove"), (1, 3, "add"), (1, 1, "touch")],
        day=2,
    )
    older_log_df = make_change_log(
        spark, [(1, 2, "add"), (1, 3, "remove"), (1, 4, "add")], day=1, first_id=10
    )
    for log_df in (newer_log_df, older_log_df, newer_log_df):
        store.merge(log_df)
    assert rows(store.members()) == [(1, 1, None), (1, 3, 2), (1, 4, 12)]
    assert rows(store.quarantine.read(), "change_id", "change_kind") == [(3, "touch")]


def test_incremental_neighbor_refresh_matches_full_recompute(spark, tmp_path):
    store = NeighborStore(spark, str(tmp_path), WIDE)
    store.store(make_assignments_df(spark, BLOCKS_BEFORE))
    diff_df = store.refresh(
        make_assignments_df(spark, BLOCKS_AFTER),
        get_latest_valid_changes(spark, MEMBERSHIP_CHANGES),
    )
    assert set(rows(diff_df, "merge_action")) == {("insert",), ("update",), ("delete",)}
    assert_same_rows(
        rows(store.table.read()),
        brute_force.neighbors(brute_force.edges(BLOCKS_AFTER, 10), 2),
    )

    versions = set(tmp_path.iterdir())
    assert (
        rows(
            store.refresh(
                make_assignments_df(spark, BLOCKS_AFTER),
                get_latest_valid_changes(spark, MEMBERSHIP_CHANGES),
            )
        )
        == []
    )
    assert set(tmp_path.iterdir()) == versions


def test_change_to_oversized_block_affects_only_changed_entity(spark):
    affected_df = affected_entities(
        make_assignments_df(spark, BLOCKS_BEFORE),
        get_latest_valid_changes(spark, [(10, 50, "add")]),
        10,
    )
    assert rows(affected_df) == [(50,)]


def test_neighbor_store_requires_cardinality_filter(spark, tmp_path):
    with pytest.raises(SettingsError, match="cardinality_below"):
        NeighborStore(spark, str(tmp_path), UNFILTERED)


def test_cluster_refresh_handles_merges_and_splits(spark, tmp_path):
    store = ClusterStore(spark, str(tmp_path), 10, min_weight=2)
    store.store(make_assignments_df(spark, BLOCKS_BEFORE))
    assert rows(
        store.refresh(
            make_assignments_df(spark, BLOCKS_AFTER),
            get_latest_valid_changes(spark, MEMBERSHIP_CHANGES),
        )
    ) == [(2, 1, 2), (3, 1, 2), (5, 5, 4)]
    assert rows(store.table.read().filter("entity_id != cluster_id")) == [
        (3, 2),
        (5, 4),
    ]
    assert (
        rows(
            store.refresh(
                make_assignments_df(spark, BLOCKS_AFTER),
                get_latest_valid_changes(spark, MEMBERSHIP_CHANGES),
            )
        )
        == []
    )

    updated_blocks = {**BLOCKS_AFTER, 11: {0, 4}, 12: {0, 4}}
    additions = [(block, entity, "add") for block in (11, 12) for entity in (0, 4)]
    assert rows(
        store.refresh(
            make_assignments_df(spark, updated_blocks),
            get_latest_valid_changes(spark, additions),
        )
    ) == [(4, 4, 0), (5, 4, 0)]


def make_weighted_pairs(spark, *pairs):
    return create_small_df(
        spark, pairs, "entity_a bigint, entity_b bigint, weight double"
    )


def test_candidate_store_outputs_only_new_pairs_per_run(spark, tmp_path):
    store = CandidateStore(spark, str(tmp_path))
    initial_df = make_weighted_pairs(spark, (1, 2, 1.0), (1, 3, 1.0), (1, 4, 0.0))
    store.store(initial_df)
    store.merge(initial_df, "unchanged first")
    incoming_df = make_weighted_pairs(spark, (1, 2, 1.0), (1, 3, 2.0), (1, 5, 1.0))
    actions = rows(store.merge(incoming_df, "changed"), "entity_b", "merge_action")
    assert actions == [(2, "keep"), (3, "update"), (4, "delete"), (5, "insert")]
    assert set(rows(store.merge(incoming_df, "unchanged later"), "merge_action")) == {
        ("keep",)
    }

    files_before_replay = set(tmp_path.rglob("*"))
    store.merge(initial_df, "unchanged first")
    assert (
        rows(store.merge(incoming_df, "changed"), "entity_b", "merge_action") == actions
    )
    assert set(tmp_path.rglob("*")) == files_before_replay and rows(
        store.pairs.read()
    ) == rows(incoming_df)
    for run_id, expected_new_pairs in {
        "unchanged first": [],
        "changed": [(1, 5, 1.0)],
        "unchanged later": [],
    }.items():
        assert (
            rows(spark.read.parquet(store.new_pairs_path(run_id))) == expected_new_pairs
        )


@pytest.mark.parametrize("merges_first", [False, True])
def test_replay_completes_interrupted_candidate_merge(spark, tmp_path, merges_first):
    store = CandidateStore(spark, str(tmp_path))
    incoming_df = make_weighted_pairs(spark, (1, 5, 1.0))
    store.store(make_weighted_pairs(spark, (1, 2, 1.0)))
    original_merge = store.pairs.merge

    def interrupted_merge(*args):
        if merges_first:
            original_merge(*args)
        raise KeyboardInterrupt

    store.pairs.merge = interrupted_merge
    with pytest.raises(KeyboardInterrupt):
        store.merge(incoming_df, "nightly")
    CandidateStore(spark, str(tmp_path)).merge(incoming_df, "nightly")
    assert (
        rows(store.pairs.read())
        == rows(spark.read.parquet(store.new_pairs_path("nightly")))
        == rows(incoming_df)
    )
