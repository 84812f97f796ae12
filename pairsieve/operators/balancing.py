"""Load balancing of a block collection's comparisons across parallel matchers, without materializing the pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from pairsieve.functions.weights import block_cardinality, integer_divide
from pairsieve.operators.ordering import with_position_in_group, with_running_totals
from pairsieve.session import checkpoint_with_metrics
from pairsieve.settings import require_positive


def work_packages(assignments: DataFrame, packages: int = 64) -> DataFrame:
    """Return ``package_no, block_id, first_entity, last_entity, comparisons`` for each block segment.

    A segment holds the block's comparisons whose smaller id lies in its inclusive range. Comparisons are ordered by
    block and smaller id, then split into equal ranges at the nearest member boundary. A package therefore exceeds
    its target size by less than the largest block's size, and only the few split blocks have their members sorted.
    """
    require_positive("packages", packages)
    range_aggs = [
        F.min("entity_id").alias("first_entity"),
        F.max("entity_id").alias("last_entity"),
    ]
    blocks = (
        assignments.groupBy("block_id")
        .agg(*range_aggs, count("*").alias("block_size"))
        .filter("block_size >= 2")
    )
    blocks = blocks.withColumn("comparisons", block_cardinality(col("block_size")))
    blocks, metrics = checkpoint_with_metrics(
        with_running_totals(blocks, ["block_id"], block_end=col("comparisons")),
        total=F.max("block_end"),
    )
    target_size = -(-(metrics["total"] or 1) // packages)

    def get_package_no(remaining_comparisons: Column | int) -> Column:
        return (
            integer_divide(col("block_end") - remaining_comparisons, lit(target_size))
            + 1
        ).alias("package_no")

    is_split = get_package_no(col("comparisons")) != get_package_no(1)
    unsplit_blocks = blocks.filter(~is_split).select(
        get_package_no(col("comparisons")),
        "block_id",
        "first_entity",
        "last_entity",
        "comparisons",
    )
    # There are fewer split blocks than packages, which bounds the size of this broadcast.
    split_blocks = broadcast(
        blocks.filter(is_split).select("block_id", "block_size", "block_end")
    )
    members = assignments.join(split_blocks, "block_id")
    partner_count = col("block_size") - col("place")
    ranked_members = with_position_in_group(
        members, "block_id", ["entity_id"], "place"
    ).filter(partner_count > 0)
    segments = ranked_members.groupBy(
        get_package_no(block_cardinality(partner_count + 1)), "block_id"
    )
    return unsplit_blocks.union(segments.agg(*range_aggs, F.sum(partner_count)))
