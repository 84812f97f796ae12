"""Incrementally maintain stored tables as blocks change.

Each job computes the target rows for the changed keys and merges only the difference. Jobs are therefore
idempotent: repeating one, or retrying it after a failure at any point, produces the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from pairsieve.functions.pairs import LINK_COLUMNS, PAIR_COLUMNS
from pairsieve.functions.weights import weight_at_least
from pairsieve.operators import changes as change_log
from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS
from pairsieve.operators.clustering import connected_components
from pairsieve.operators.pruning import top_k_neighbors
from pairsieve.operators.skew import KeySet, Lookup, Searchable
from pairsieve.operators.weighting import blocking_graph
from pairsieve.plans.metablocking import NEIGHBOR_COLUMNS, candidate_pairs
from pairsieve.plans.runs import run_folder
from pairsieve.session import checkpoint, checkpoint_counted, together
from pairsieve.settings import Settings, SettingsError
from pairsieve.sources.outputs import OutputDirectory, write_table
from pairsieve.sources.stored_table import StoredTable


class BlockStore:
    """A stored block collection that accepts out-of-order change logs.

    Each row records the latest change applied to it. A removed member is kept as a tombstone with ``is_member`` false,
    so that an older, late-arriving add cannot restore it. Rows are sorted by entity, so a change to a stop-word block
    reads one entity's few rows rather than the whole block.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, ["entity_id", "block_id"], exported_if="is_member"
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine/changes", ["change_id"]
        )

    def store(self, assignments: DataFrame) -> None:
        """Overwrite the table with ``assignments`` as the new baseline."""
        self.table.replace(change_log.as_baseline_changes(assignments))

    def merge(self, changes: DataFrame) -> DataFrame:
        """Apply raw change rows and quarantine invalid ones. Returns the latest change for each membership in the batch."""
        quarantine_invalid = partial(
            self.quarantine.merge, change_log.invalid_changes(changes).distinct()
        )
        resolved_changes, _ = together(
            self.table.spark,
            partial(self._apply, change_log.valid_changes(changes)),
            quarantine_invalid,
        )
        return resolved_changes

    def members(self) -> DataFrame:
        """Return the current assignments, each with its ``last_change_id``, if any."""
        return (
            self.table.read()
            .filter("is_member")
            .select(*ASSIGNMENT_COLUMNS, col("change_id").alias("last_change_id"))
        )

    def assignments_for(self, keys: Lookup, column: str) -> DataFrame:
        """Return the current assignments among the rows that ``StoredTable.read_for`` reads for ``keys``."""
        return (
            self.table.read_for(keys, column)
            .filter("is_member")
            .select(ASSIGNMENT_COLUMNS)
        )

    def _apply(self, changes: DataFrame) -> DataFrame:
        resolved_changes = checkpoint(change_log.latest_changes(changes))
        existing = KeySet(resolved_changes.select("entity_id")).select_from(
            self.table.read_for, "entity_id", "block_id"
        )
        conflicting = existing.filter("changed_at IS NOT NULL").join(
            resolved_changes, ASSIGNMENT_COLUMNS, "left_semi"
        )
        resolved_changes = checkpoint(
            change_log.latest_changes(resolved_changes.unionByName(conflicting))
        )
        self.table.merge(resolved_changes)
        return resolved_changes


class NeighborStore:
    """A stored neighbors table that is refreshed incrementally, with a full recompute for large change batches."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        if settings.max_block_size is None:
            raise SettingsError(
                "cardinality_below is needed: without a filter any change can reach every entity"
            )
        self.table = StoredTable(spark, path, LINK_COLUMNS)
        self.settings = settings

    def store(self, assignments: DataFrame) -> None:
        """Overwrite the table with the result of a full run on ``assignments``."""
        self.table.replace(candidate_pairs(assignments, self.settings))

    def refresh(
        self,
        updated_assignments: Searchable,
        resolved_changes: DataFrame,
        assignments_by_entity: Searchable | None = None,
        oversized: Lookup | None = None,
    ) -> DataFrame:
        """Update the table to match a full run on ``updated_assignments``. Returns the rows that changed.

        ``assignments_by_entity`` optionally provides the same assignments from a table sorted by entity. ``oversized``
        optionally lists blocks that exceed the size limit both before and after the changes; these are not read.
        If ``updated_assignments`` is a DataFrame and the changes exceed the broadcast limit, this falls back to
        ``refresh_all``, which shuffles fewer rows than finding the affected entities would.
        """
        if isinstance(
            updated_assignments, DataFrame
        ) and change_log.exceeds_broadcast_limit(resolved_changes):
            return self.refresh_all(updated_assignments)
        settings = self.settings
        max_block_size = self.settings.max_block_size
        affected_nodes = KeySet(
            change_log.affected_entities(
                updated_assignments, resolved_changes, max_block_size, oversized
            )
        )
        edges = change_log.edges_for_nodes(
            updated_assignments,
            affected_nodes,
            max_block_size,
            settings.arithmetic,
            settings.neighborhood,
            assignments_by_entity,
            oversized,
        )
        recomputed = top_k_neighbors(edges, settings.k).select(NEIGHBOR_COLUMNS)
        return self._merge_differences(
            recomputed,
            affected_nodes.select_from(self.table.read_for, "node_id", "neighbor_id"),
        )

    def refresh_all(self, assignments: DataFrame) -> DataFrame:
        """Recompute every entity's neighbors, then merge and return only the rows that changed."""
        return self._merge_differences(
            candidate_pairs(assignments, self.settings), self.table.read()
        )

    def _merge_differences(
        self, recomputed: DataFrame, existing: DataFrame
    ) -> DataFrame:
        joined = recomputed.join(
            existing.select(*LINK_COLUMNS, struct("weight", "rank").alias("old")),
            LINK_COLUMNS,
            "full",
        )
        action = (
            when(col("old").isNull(), "insert")
            .when(col("rank").isNull(), "delete")
            .when(col("old") != struct("weight", "rank"), "update")
        )
        compared = joined.select(
            *LINK_COLUMNS, action.alias("merge_action"), "weight", "rank"
        )
        differences, count = checkpoint_counted(
            compared.filter("merge_action IS NOT NULL")
        )
        if count:
            is_delete = col("merge_action") == "delete"
            self.table.merge(
                differences.filter(~is_delete).select(NEIGHBOR_COLUMNS),
                differences.filter(is_delete),
            )
        return differences


class ClusterStore:
    """Stored connected components over edges of at least ``min_weight``. An entity without a row is its own cluster."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_block_size: int,
        min_weight: int | Fraction,
    ):
        self.table = StoredTable(spark, path, ["entity_id"])
        self.max_block_size = max_block_size
        self.min_weight = min_weight

    def store(self, assignments: DataFrame) -> None:
        """Overwrite the table with the clusters computed from ``assignments``."""
        edges = blocking_graph(assignments, self.max_block_size).filter(
            weight_at_least(self.min_weight)
        )
        self.table.replace(
            connected_components(edges).select("entity_id", "cluster_id")
        )

    def refresh(
        self, updated_assignments: DataFrame, resolved_changes: DataFrame
    ) -> DataFrame:
        """Recompute the clusters that the changes could merge or split. Returns the entities whose cluster id changed."""
        affected_ids = KeySet(
            change_log.affected_entities(
                updated_assignments, resolved_changes, self.max_block_size
            )
        )
        stored_cluster_ids = affected_ids.select_from(
            self.table.read_for, "entity_id", "cluster_id"
        ).select("cluster_id")
        # An entity's id can be a cluster id even if the entity has no row, so treat affected ids as cluster ids too.
        affected_clusters = KeySet(stored_cluster_ids.union(affected_ids.table))
        old_clusters = affected_clusters.select_from(
            self.table.read_for, "cluster_id", "entity_id"
        )
        nodes_to_recluster = KeySet(
            affected_ids.table.union(old_clusters.select("entity_id"))
        )
        edges = change_log.edges_for_nodes(
            updated_assignments,
            nodes_to_recluster,
            self.max_block_size,
            neighborhood="lower",
        )
        new_clusters = connected_components(
            edges.filter(weight_at_least(self.min_weight))
            .select(LINK_COLUMNS)
            .toDF(*PAIR_COLUMNS)
        )
        joined = old_clusters.withColumnRenamed("cluster_id", "old_id").join(
            new_clusters, "entity_id", "full"
        )
        compared = joined.select(
            "entity_id",
            coalesce("old_id", "entity_id").alias("old_cluster_id"),
            coalesce("cluster_id", "entity_id").alias("new_cluster_id"),
        )
        reassigned, count = checkpoint_counted(
            compared.filter("old_cluster_id != new_cluster_id")
        )
        if count:
            self.table.merge(
                reassigned.select(
                    "entity_id", col("new_cluster_id").alias("cluster_id")
                )
            )
        return reassigned


class CandidateStore:
    """The candidate pairs already sent to the matcher, plus a plain Parquet table of the pairs added by each run."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.pairs = StoredTable(spark, f"{base_dir}/pairs", PAIR_COLUMNS)

    def store(self, pairs: DataFrame) -> None:
        """Overwrite the stored pairs with ``pairs`` and their weights."""
        self.pairs.replace(pairs.select(*PAIR_COLUMNS, "weight"))

    def new_pairs_path(self, run_id: str) -> str:
        """Return the path where the matcher reads a run's new pairs. Every merged run has this table, even if it is empty."""
        return f"{run_folder(self.folder, run_id)}/new_pairs"

    def merge(self, source_pairs: DataFrame, run_id: str) -> DataFrame:
        """Sync the store to exactly ``source_pairs``. Returns every source or stored pair with its merge action.

        The actions are persisted first, so an interrupted run can be resumed by merging again with the same id.
        Replaying a completed run is a no-op, even after later runs.
        """
        run_dir = run_folder(self.folder, run_id)
        merge_plan = self._written_once(
            f"{run_dir}/actions", lambda: self._actions(source_pairs)
        )

        def filter_by_action(*actions: str) -> DataFrame:
            return merge_plan.filter(col("merge_action").isin(*actions)).select(
                *PAIR_COLUMNS, col("new_weight").alias("weight")
            )

        def apply_merge_plan() -> DataFrame:
            if not filter_by_action("insert", "update", "delete").isEmpty():
                self.pairs.merge(
                    filter_by_action("insert", "update"), filter_by_action("delete")
                )
            return merge_plan.groupBy("merge_action").count()

        # Write the new pairs before merging: if an interrupted run is never resumed, the next run emits them again.
        self._written_once(
            self.new_pairs_path(run_id), lambda: filter_by_action("insert")
        )
        self._written_once(f"{run_dir}/applied", apply_merge_plan)
        return merge_plan

    def _actions(self, source_pairs: DataFrame) -> DataFrame:
        existing = self.pairs.read().withColumnRenamed("weight", "old_weight")
        joined = existing.join(
            source_pairs.select(*PAIR_COLUMNS, col("weight").alias("new_weight")),
            PAIR_COLUMNS,
            "full",
        )
        action = (
            when(col("old_weight").isNull(), "insert")
            .when(col("new_weight").isNull(), "delete")
            .when(col("old_weight") != col("new_weight"), "update")
            .otherwise("keep")
        )
        return joined.withColumn("merge_action", action)

    def _written_once(
        self, path: str, compute_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            self.spark.read.parquet(path)
            if OutputDirectory(self.spark, path).current()
            else write_table(compute_fn(), path)
        )
