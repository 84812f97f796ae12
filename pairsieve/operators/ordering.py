"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and checkpointed to keep the partitioning stable. Each partition computes its local
values and adds the totals of the preceding partitions as an offset. The sort order must have no ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pairsieve.session import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": local_row_number}
        )
    )


def _partition_offsets(
    sorted_df: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each amount's sum over all preceding partitions. Collects one row per partition to the driver."""
    sums = sorted_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    sums_by_partition = {row["_range"]: row for row in sums.collect()}
    offset_cols = {}
    for name in amounts:
        partition_sums = (
            sums_by_partition[i][name] if i in sums_by_partition else 0
            for i in range(max(sums_by_partition, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(partition_sums, initial=0)
        )
        offset_cols[name] = expr(f"array({offsets})[_range]")
    return offset_cols


def with_position(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets = _partition_offsets(sorted_df, {name: lit(1)})
    return sorted_df.withColumn(name, offsets[name] + col("_row")).drop(
        "_range", "_row"
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets = _partition_offsets(sorted_df, amounts)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: offsets[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return sorted_df.withColumns(totals).drop("_range", "_row")


def with_position_in_group(
    df: DataFrame, key: str, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a row number within each group, starting at 1. A group may span any number of partitions."""
    sorted_df = _range_partition_and_sort(df, [key, *order])
    partition_stats = sorted_df.groupBy(key, "_range").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(key).orderBy("_range"))
    offsets = partition_stats.select(
        key, "_range", (running_count - col("_last")).alias("_shift")
    )
    return sorted_df.join(offsets, [key, "_range"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(name)
    )
