"""Detect that stop-word blocks exceed the size limit without scanning them.

Nearly every entity is in such a block, and nearly every batch of changes touches one. These blocks hold a large share
of the collection's rows, and scanning them only confirms that they must be filtered out. Instead, a small sample of each
block's members is stored as *witnesses*. The block is skipped while its remaining witnesses outnumber the size limit.
Once too few remain, it is scanned like any other block and resampled if it is still large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS, block_sizes
from pairsieve.operators.changes import lookup_block_members
from pairsieve.operators.skew import Lookup, Searchable, first_per_group
from pairsieve.session import checkpoint_counted
from pairsieve.sources.stored_table import StoredTable

# Only sample blocks that exceed the limit by about one Parquet page, since skipping fewer rows saves no I/O.
LARGE_EXCESS = 20_000
SPARE_WITNESSES = 100


class OversizedBlocks:
    """Stored member samples of a collection's oversized blocks. Every change batch must be passed to ``update`` at least once."""

    def __init__(self, spark: SparkSession, path: str, max_block_size: int):
        self.table = StoredTable(spark, path, ASSIGNMENT_COLUMNS)
        self.max_block_size = max_block_size

    def store(self, assignments: DataFrame) -> None:
        """Overwrite the table with new samples from ``assignments``."""
        self.table.replace(self._witnesses(assignments))

    def despite(self, resolved_changes: DataFrame) -> Lookup:
        """Return blocks whose unchanged sampled members alone exceed the limit, so they are oversized before and after the changes."""
        unchanged_samples = self.table.read().join(
            resolved_changes, ASSIGNMENT_COLUMNS, "left_anti"
        )
        return Lookup(
            block_sizes(unchanged_samples)
            .filter(col("block_size") > self.max_block_size)
            .select("block_id")
        )

    def update(
        self, after: Searchable, resolved_changes: DataFrame, oversized: Lookup
    ) -> None:
        """Delete sampled members that were removed, and sample large changed blocks that are not already in ``oversized``."""
        upserts = self._witnesses(
            lookup_block_members(resolved_changes, after, oversized)
        ).withColumn("is_member", lit(True))
        deletes = resolved_changes.filter("NOT is_member").join(
            self.table.read(), ASSIGNMENT_COLUMNS, "left_semi"
        )
        sample_changes, count = checkpoint_counted(
            upserts.union(deletes.select(upserts.columns))
        )
        if count:
            self.table.merge(
                sample_changes.filter("is_member").select(ASSIGNMENT_COLUMNS),
                delete=sample_changes.filter("NOT is_member"),
            )

    def _witnesses(self, assignments: DataFrame) -> DataFrame:
        """Sample each large block's members by hash, so that a bulk delete of old or new ids does not remove the whole sample."""
        large_blocks = Lookup(
            block_sizes(assignments).filter(
                col("block_size") >= self.max_block_size + LARGE_EXCESS
            )
        )
        members = large_blocks.select_from(
            assignments.select(ASSIGNMENT_COLUMNS), "block_id", "entity_id"
        )
        hash_order = [xxhash64(*ASSIGNMENT_COLUMNS), "entity_id"]
        sample_size = self.max_block_size + SPARE_WITNESSES
        return first_per_group(members, ["block_id"], hash_order, sample_size).select(
            ASSIGNMENT_COLUMNS
        )
