"""Streaming jobs that compute per-block aggregates.

Each job deduplicates on its full key before counting, so the state of a very large block is distributed across all
partitions and the per-block aggregation state is only a few numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, count_if, explode

from pairsieve.functions import line_formats
from pairsieve.functions.weights import block_cardinality
from pairsieve.operators.blocks import (
    ASSIGNMENT_COLUMNS,
    block_assignments,
    block_cardinalities,
    clean_assignments,
)
from pairsieve.operators.changes import valid_changes
from pairsieve.session import checkpoint
from pairsieve.settings import DEFAULT_CARDINALITY_BOUND
from pairsieve.sources.text_files import parse_well_formed_lines
from pairsieve.streaming.job import StreamJob, open_or_create_table

FLOOD_ENTITY_THRESHOLD = 10


def track_cardinalities(
    rows: DataFrame,
    folder: str,
    cardinality_below: int = DEFAULT_CARDINALITY_BOUND,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each block's size, cardinality and filter result from a stream of raw assignments."""
    blocks = block_cardinalities(clean_assignments(rows))
    blocks = blocks.withColumn("passes_filter", col("cardinality") < cardinality_below)
    table = open_or_create_table(
        rows.sparkSession, f"{folder}/blocks", ["block_id"], blocks.schema.toDDL()
    )
    return StreamJob(table, folder, interval).for_each_batch(blocks, table.merge)


def filter_arriving_blocks(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Run stage 1 on a stream of block lines, maintaining the postings of blocks that pass the standard filter.

    A passing block has at most two members, so its minimum and maximum entity ids cover them all. A block is deleted
    when later lines make it too large. Malformed lines are quarantined with their file name and line number.
    """
    schema = "block_id bigint, entity_id bigint, cardinality bigint"
    table = open_or_create_table(
        lines.sparkSession, f"{folder}/postings", ["block_id"], schema
    )
    assignments = block_assignments(parse_well_formed_lines(lines, line_formats.BLOCKS))
    blocks = assignments.groupBy("block_id").agg(
        array_distinct(array(F.min("entity_id"), F.max("entity_id"))).alias(
            "outermost"
        ),
        block_cardinality(count("*")).alias("cardinality"),
    )

    def merge_batch(updated_blocks: DataFrame) -> None:
        updated_blocks = checkpoint(updated_blocks)
        passes_filter = col("cardinality") < DEFAULT_CARDINALITY_BOUND
        postings = updated_blocks.filter(passes_filter).select(
            "block_id", explode("outermost").alias("entity_id"), "cardinality"
        )
        table.merge(postings, delete=updated_blocks.filter(~passes_filter))

    return (
        StreamJob(table, folder, interval)
        .for_each_batch(blocks, merge_batch)
        .quarantine_lines(lines, line_formats.BLOCKS)
    )


def alert_on_floods(
    changes: DataFrame,
    folder: str,
    more_than: int = FLOOD_ENTITY_THRESHOLD,
    interval: str | None = None,
) -> StreamJob:
    """Maintain a table of blocks whose number of added entities in a clock hour exceeds ``more_than``.

    Late changes are counted in their event-time hour. Counts only increase, so alerts are updated but never deleted.
    """
    day = col("changed_at").cast("date")
    hour = F.hour("changed_at").cast("bigint")
    events = valid_changes(changes).select(
        *ASSIGNMENT_COLUMNS,
        "is_member",
        day.alias("change_day"),
        hour.alias("change_hour"),
    )
    key_columns = ["block_id", "change_day", "change_hour"]
    added = count_if(col("is_member"))
    removed = count_if(~col("is_member"))
    hourly_counts = (
        events.distinct()
        .groupBy(key_columns)
        .agg(added.alias("added_entities"), removed.alias("removed_entities"))
    )
    alerts = hourly_counts.filter(col("added_entities") > more_than)
    table = open_or_create_table(
        changes.sparkSession, f"{folder}/alerts", key_columns, alerts.schema.toDDL()
    )
    return StreamJob(table, folder, interval).for_each_batch(alerts, table.merge)
