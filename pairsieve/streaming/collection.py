"""Streaming jobs that apply a change log to a stored collection. Changes may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS
from pairsieve.operators.changes import (
    invalid_changes,
    exceeds_broadcast_limit,
    latest_changes,
    valid_changes,
)
from pairsieve.operators.index import entity_block_ids
from pairsieve.operators.ordering import with_running_totals
from pairsieve.operators.overlap import input_overlap
from pairsieve.operators.skew import KeySet
from pairsieve.plans.oversized import OversizedBlocks
from pairsieve.plans.upkeep import BlockStore, NeighborStore
from pairsieve.session import checkpoint, together
from pairsieve.settings import STANDARD, Settings
from pairsieve.sources.stored_table import StoredTable
from pairsieve.streaming.job import StreamJob, open_or_create_table

_ENTITY_BLOCK_KEY = ["entity_id", "block_id"]


def track_entity_index(
    initial: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain each entity's ``block_ids``. An entity that leaves its last block is deleted.

    The streaming state holds the latest change per block and entity, so an older change that arrives late is ignored.
    """
    table = StoredTable(initial.sparkSession, f"{folder}/index", ["entity_id"])
    if not table.exists():
        table.replace(entity_block_ids(initial))

    def merge_batch(batch: DataFrame) -> None:
        added_ids = collect_list(when(col("is_member"), col("block_id"))).alias(
            "joined"
        )
        removed_ids = collect_list(when(~col("is_member"), col("block_id"))).alias(
            "left"
        )
        entity_changes = checkpoint(
            batch.groupBy("entity_id").agg(added_ids, removed_ids)
        )
        existing = KeySet(entity_changes.select("entity_id")).select_from(
            table.read_for, "entity_id", "entity_id"
        )
        retained_ids = array_except(coalesce("block_ids", array()), "left")
        block_ids = sort_array(array_union(retained_ids, "joined")).alias("block_ids")
        entities = entity_changes.join(existing, "entity_id", "left").select(
            "entity_id", block_ids
        )
        table.merge(entities.filter(size("block_ids") > 0), delete=entity_changes)

    job = StreamJob(table, folder, interval).for_each_batch(
        latest_changes(valid_changes(changes)), merge_batch
    )
    return job.quarantine(invalid_changes(changes))


def track_neighbors(
    initial: DataFrame,
    changes: DataFrame,
    folder: str,
    settings: Settings = STANDARD,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each entity's top neighbors, re-ranking only the entities affected by a batch's changed blocks.

    Memberships are stored twice, sorted by block and by entity, so a small batch scans little of either table. It
    skips stop-word blocks entirely, because stored witnesses prove that they exceed the size limit. A batch over the
    broadcast limit triggers a full refresh, which scans the collection once and re-ranks all entities.
    """
    spark = initial.sparkSession
    blocks = BlockStore(spark, f"{folder}/memberships")
    by_block = StoredTable(spark, f"{folder}/memberships_by_block", ASSIGNMENT_COLUMNS)
    neighbors = NeighborStore(spark, f"{folder}/neighbors", settings)
    witnesses = OversizedBlocks(spark, f"{folder}/witnesses", settings.max_block_size)
    if not blocks.table.exists():
        blocks.store(initial)
    members = blocks.members().select(ASSIGNMENT_COLUMNS)
    initializers = {
        by_block: by_block.replace,
        neighbors.table: neighbors.store,
        witnesses.table: witnesses.store,
    }
    together(
        spark,
        *(
            partial(initialize, members)
            for table, initialize in initializers.items()
            if not table.exists()
        ),
    )

    def merge_batch(batch: DataFrame) -> None:
        applied_changes = blocks.merge(batch)
        added = applied_changes.filter("is_member").select(ASSIGNMENT_COLUMNS)
        removed = applied_changes.filter("NOT is_member")
        if exceeds_broadcast_limit(applied_changes):
            by_block.merge(added, removed)
            updated_members = checkpoint(by_block.read())
            together(
                spark,
                partial(neighbors.refresh_all, updated_members),
                partial(witnesses.store, updated_members),
            )
            return
        oversized, _ = together(
            spark,
            partial(witnesses.despite, applied_changes),
            partial(by_block.merge, added, removed),
        )
        together(
            spark,
            partial(
                neighbors.refresh,
                by_block.read_for,
                applied_changes,
                blocks.assignments_for,
                oversized,
            ),
            partial(witnesses.update, by_block.read_for, applied_changes, oversized),
        )

    return StreamJob(neighbors.table, folder, interval).for_each_batch(
        changes, merge_batch
    )


def track_overlap_index(
    initial: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the end-of-day overlap index for each day with a change, restating past days for late changes.

    The streaming state holds the latest change per block, entity and day. Each batch recomputes the daily deltas
    of the affected entities and adds the difference between the new and old deltas to the daily totals. The
    totals are aggregated from all stored deltas only when the job starts.
    """
    spark = initial.sparkSession
    schema = (
        "change_day date, num_entities bigint, assignments bigint, overlap_index double"
    )
    report = open_or_create_table(spark, f"{folder}/report", ["change_day"], schema)
    history = StoredTable(
        spark, f"{folder}/history", [*_ENTITY_BLOCK_KEY, "change_day"]
    )
    schema = "entity_id bigint, change_day date, blocks_gained bigint, arrived int"
    deltas = open_or_create_table(spark, f"{folder}/daily_gains", ["entity_id"], schema)
    members, baseline = StoredTable(
        spark, f"{folder}/initial", _ENTITY_BLOCK_KEY
    ), StoredTable(spark, f"{folder}/start")
    if not baseline.exists():
        members.replace(initial)
        baseline.replace(input_overlap(members.read()))
    baseline_counts, totals = baseline.read().first(), _aggregate_daily_deltas(
        deltas.read()
    )

    def merge_batch(batch: DataFrame) -> None:
        nonlocal totals
        batch = checkpoint(batch.select(*ASSIGNMENT_COLUMNS, "change_day", "is_member"))
        history.merge(batch)
        affected_ids = KeySet(batch.select("entity_id"))
        affected_initial, affected_history = (
            affected_ids.select_from(t.read_for, "entity_id", "block_id")
            for t in (members, history)
        )
        new_deltas = checkpoint(
            _compute_daily_deltas(affected_initial, affected_history)
        )
        old_deltas = affected_ids.select_from(
            deltas.read_for, "entity_id", "change_day"
        )
        retractions = old_deltas.selectExpr("change_day", "-blocks_gained", "-arrived")
        totals = _aggregate_daily_deltas(
            totals.union(new_deltas.drop("entity_id")).union(retractions)
        )
        deltas.merge(new_deltas)
        report.merge(_build_daily_report(totals, baseline_counts))

    daily_changes = latest_changes(
        valid_changes(changes), col("changed_at").cast("date").alias("change_day")
    )
    return StreamJob(report, folder, interval).for_each_batch(
        daily_changes, merge_batch
    )


def _compute_daily_deltas(initial: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the net change in block count per entity and day.

    ``arrived`` is 1 if the entity entered the collection that day, -1 if it left and 0 otherwise. Partitions of both
    windows hold at most one row per day.
    """
    flagged_history = history.join(
        initial.withColumn("stored", lit(True)), ASSIGNMENT_COLUMNS, "left"
    )
    was_member = lag("is_member").over(
        Window.partitionBy(*ASSIGNMENT_COLUMNS).orderBy("change_day")
    )
    delta = col("is_member").cast("int") - coalesce(
        was_member, "stored", lit(False)
    ).cast("int")
    membership_deltas = flagged_history.withColumn("step", delta)
    daily_deltas = membership_deltas.groupBy("entity_id", "change_day").agg(
        F.sum("step").alias("blocks_gained")
    )
    cumulative_delta = F.sum("blocks_gained").over(
        Window.partitionBy("entity_id").orderBy("change_day")
    )
    blocks_after = coalesce("count", lit(0)) + cumulative_delta
    entity_delta = (blocks_after > 0).cast("int") - (
        blocks_after - col("blocks_gained") > 0
    ).cast("int")
    with_initial_counts = daily_deltas.join(
        initial.groupBy("entity_id").count(), "entity_id", "left"
    )
    return with_initial_counts.select(
        "entity_id", "change_day", "blocks_gained", entity_delta.alias("arrived")
    )


def _aggregate_daily_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("blocks_gained", "arrived"))
    return checkpoint(deltas.groupBy("change_day").agg(*sums))


def _build_daily_report(daily_totals: DataFrame, baseline_counts: Row) -> DataFrame:
    """Add the cumulative deltas to the baseline counts and compute each day's overlap index."""
    totals = with_running_totals(
        daily_totals,
        ["change_day"],
        blocks=col("blocks_gained"),
        arrived=col("arrived"),
    ).select(
        "change_day",
        (col("arrived") + baseline_counts["num_entities"]).alias("num_entities"),
        (col("blocks") + baseline_counts["input_assignments"]).alias("assignments"),
    )
    return totals.withColumn("overlap_index", try_divide("assignments", "num_entities"))
