"""Membership history (SCD Type 2) of a block collection, for point-in-time queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS
from pairsieve.operators.changes import (
    as_baseline_changes,
    latest_changes,
    valid_changes,
)
from pairsieve.operators.ordering import with_position, with_position_in_group
from pairsieve.session import checkpoint
from pairsieve.sources.outputs import require_complete_output, write_table


def membership_periods(assignments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per block, entity and continuous membership period: ``period_no`` (from 1), ``valid_from, valid_to``.

    ``assignments`` is the initial snapshot, whose periods have a null ``valid_from``; a null ``valid_to`` marks an open
    period. Among valid ``changes`` with the same timestamp the highest id wins, and no-op changes neither open nor close
    a period. Only changed memberships are sorted, using range partitioning so that a frequently changed one causes no skew.
    """
    events = checkpoint(
        latest_changes(valid_changes(changes), col("changed_at").alias("instant")).drop(
            "instant"
        )
    )
    changed_keys = events.select(ASSIGNMENT_COLUMNS).distinct()
    timeline = as_baseline_changes(
        assignments.join(changed_keys, ASSIGNMENT_COLUMNS, "left_semi")
    ).unionByName(events)
    timeline = timeline.select(
        struct(*ASSIGNMENT_COLUMNS).alias("membership"), "changed_at", "is_member"
    )

    numbered = with_position(timeline, ["membership", "changed_at"], "place")
    previous = numbered.selectExpr(
        "membership", "place + 1 AS place", "is_member AS was_member"
    )
    transitions = numbered.join(previous, ["membership", "place"], "left").filter(
        "is_member != coalesce(was_member, false)"
    )
    transitions = with_position_in_group(
        transitions.select(timeline.columns), "membership", ["changed_at"], "flip_no"
    )
    periods = transitions.groupBy(
        "membership", expr("(flip_no + 1) div 2 AS period_no")
    ).agg(
        F.max(when(col("is_member"), col("changed_at"))).alias("valid_from"),
        F.max(when(~col("is_member"), col("changed_at"))).alias("valid_to"),
    )
    periods = periods.select("membership.*", "period_no", "valid_from", "valid_to")
    unchanged = assignments.join(
        changed_keys, ASSIGNMENT_COLUMNS, "left_anti"
    ).selectExpr(*ASSIGNMENT_COLUMNS, "1L AS period_no")
    return periods.unionByName(unchanged, allowMissingColumns=True)


def write_history(assignments: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at ``path`` and return the stored table."""
    return write_table(membership_periods(assignments, changes), path)


def blocks_as_of(spark: SparkSession, path: str, timestamp: datetime) -> DataFrame:
    """Return the assignments as of ``timestamp``, including changes at exactly that time. Naive datetimes are treated as UTC."""
    require_complete_output(spark, path)
    naive_utc = (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    as_of = lit(naive_utc.isoformat()).cast("timestamp_ntz")
    start = col("valid_from")
    end = col("valid_to")
    is_active = (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))
    return spark.read.parquet(path).filter(is_active).select(ASSIGNMENT_COLUMNS)
