from __future__ import annotations

from datetime import datetime

import pytest

from pairsieve import WIDE
from pairsieve.plans import oversized
from pairsieve.sources.stored_table import StoredTable
from pairsieve.sources.tables import SCHEMAS
from pairsieve.streaming.collection import track_neighbors
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_assignments_df,
    make_blocks,
    rows,
    rows_scanned,
    small_files,
)
from tests.made_up_tables import write_rows
from tests.test_upkeep import get_latest_valid_changes


@pytest.fixture(autouse=True)
def few_witnesses(monkeypatch):
    monkeypatch.setattr(oversized, "LARGE_EXCESS", 20)
    monkeypatch.setattr(oversized, "SPARE_WITNESSES", 5)


def apply(blocks, changes):
    for block_id, entity_id, change_kind in changes:
        (set.add if change_kind == "add" else set.discard)(
            blocks.setdefault(block_id, set()), entity_id
        )


def run_and_verify_batch(spark, base_dir, blocks, changes, day):
    """Restart the stream with one new change file and compare its output with a full recomputation."""
    timestamp = datetime(2025, 1, day)
    change_rows = [
        (1000 * day + i, *change, timestamp, timestamp)
        for i, change in enumerate(changes)
    ]
    write_rows(base_dir / "log" / f"{day}.parquet", "membership_changes", change_rows)
    change_stream = spark.readStream.schema(SCHEMAS["membership_changes"]).parquet(
        str(base_dir / "log")
    )
    neighbors_df = track_neighbors(
        make_assignments_df(spark, blocks), change_stream, str(base_dir / "job"), WIDE
    ).result()
    apply(blocks, changes)
    assert_same_rows(
        rows(neighbors_df), brute_force.neighbors(brute_force.edges(blocks, 10), 2)
    )


def test_batch_touching_stop_word_blocks_scans_small_fraction_of_rows(
    spark, tmp_path, monkeypatch
):
    recorded_reads = []
    original_read_for = StoredTable.read_for

    def spy_read_for(table, keys, column):
        df = original_read_for(table, keys, column)
        recorded_reads.append(keys.select_from(df, column, column))
        return df

    monkeypatch.setattr(StoredTable, "read_for", spy_read_for)
    blocks = make_blocks(*[range(6000)] * 3, *({n, n + 1} for n in range(0, 6000, 2)))
    with small_files(spark, 250):
        run_and_verify_batch(
            spark,
            tmp_path,
            blocks,
            [(1, 40, "remove"), (2, 41, "add"), (24, 42, "add")],
            day=1,
        )
    # The stop-word blocks account for 75% of the memberships.
    assert (
        0
        < sum(map(rows_scanned, recorded_reads))
        < 0.1 * sum(map(len, blocks.values()))
    )


def test_stream_recounts_oversized_block_after_it_shrinks(spark, tmp_path):
    blocks = make_blocks(range(40), [0, 1], [50, 51])
    bulk_adds = [(3, entity_id, "add") for entity_id in range(100, 140)]
    run_and_verify_batch(
        spark,
        tmp_path,
        blocks,
        [*((1, entity_id, "remove") for entity_id in range(11, 40)), *bulk_adds],
        day=1,
    )
    witnesses = rows(
        StoredTable.open(spark, str(tmp_path / "job" / "witnesses")).read()
    )
    assert all(entity_id in blocks[block_id] for block_id, entity_id in witnesses)
    assert sum(block_id == 3 for block_id, _ in witnesses) == 15
    run_and_verify_batch(
        spark,
        tmp_path,
        blocks,
        [(1, 10, "remove"), *((3, n, "remove") for n in range(101, 140))],
        day=2,
    )


def test_witness_removal_and_replacement_is_idempotent(spark, tmp_path, low_limits):
    blocks = make_blocks(range(60), range(22), range(21))
    tracker = oversized.OversizedBlocks(spark, str(tmp_path), 2)
    tracker.store(make_assignments_df(spark, blocks))
    initial_witnesses = rows(tracker.table.read())
    assert [block_id for block_id, _ in initial_witnesses] == [1] * 7 + [2] * 7

    removals = [
        (*witness, "remove")
        for witness in (*initial_witnesses[:5], *initial_witnesses[-4:])
    ]
    apply(blocks, removals)
    changes_df = get_latest_valid_changes(spark, removals)
    assert rows(tracker.despite(changes_df).table) == [(2,)]
    for _ in range(2):
        tracker.update(
            make_assignments_df(spark, blocks), changes_df, tracker.despite(changes_df)
        )
        witnesses = rows(tracker.table.read())
        assert [
            block_id
            for block_id, entity_id in witnesses
            if entity_id in blocks[block_id]
        ] == [1] * 7 + [2] * 3
        assert len(witnesses) == 10
