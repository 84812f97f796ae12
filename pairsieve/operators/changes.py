"""Validating, deduplicating and applying change logs, and finding the part of the graph they affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, size, struct

from pairsieve.functions.pairs import LINK_COLUMNS, PAIR_COLUMNS
from pairsieve.functions.weights import block_cardinality
from pairsieve.operators import skew
from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS, small_blocks
from pairsieve.operators.pruning import orient_edges, top_k_neighbors
from pairsieve.operators.skew import KeySet, Lookup, Searchable
from pairsieve.operators.weighting import blocking_graph, compute_bounded_weights
from pairsieve.session import checkpoint


def is_valid_change() -> Column:
    """Return a predicate for change log rows that are an add or remove with no required field missing."""
    is_complete = expr(
        "block_id IS NOT NULL AND entity_id IS NOT NULL AND changed_at IS NOT NULL"
    )
    return (
        is_complete
        & col("change_kind").isNotNull()
        & col("change_kind").isin("add", "remove")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with ``is_member`` true for adds and false for removes."""
    is_member = (col("change_kind") == "add").alias("is_member")
    return changes.filter(is_valid_change()).select(
        *ASSIGNMENT_COLUMNS, "changed_at", "change_id", is_member
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the rows that ``valid_changes`` rejects, unmodified."""
    return changes.filter(~is_valid_change())


def latest_changes(changes: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Deduplicate valid changes to the latest per block and entity, breaking ties by highest ``change_id``."""
    latest = F.max(struct("changed_at", "change_id", "is_member")).alias("latest")
    return (
        changes.groupBy(*ASSIGNMENT_COLUMNS, *extra_keys)
        .agg(latest)
        .select("*", "latest.*")
        .drop("latest")
    )


def as_baseline_changes(assignments: DataFrame) -> DataFrame:
    """Convert stored assignments to adds with a null timestamp, so that any real change overrides them."""
    null_value = lit(None)
    return assignments.select(
        *ASSIGNMENT_COLUMNS,
        null_value.cast("timestamp_ntz").alias("changed_at"),
        null_value.cast("bigint").alias("change_id"),
        lit(True).alias("is_member"),
    )


def apply_changes(assignments: DataFrame, decided: DataFrame) -> DataFrame:
    """Apply the deduplicated changes in ``decided`` to the assignments."""
    unchanged = assignments.join(decided, ASSIGNMENT_COLUMNS, "left_anti")
    return unchanged.unionByName(decided.filter("is_member").select(ASSIGNMENT_COLUMNS))


def exceeds_broadcast_limit(decided: DataFrame) -> bool:
    """Return whether there are too many changes to broadcast, in which case each lookup would shuffle all assignments."""
    return decided.count() > skew.MAX_BROADCAST_ROWS


def lookup_block_members(
    query_rows: DataFrame, assignments: Searchable, oversized: Lookup | None = None
) -> DataFrame:
    """Return all ``assignments`` of the blocks in ``query_rows``, excluding blocks known to be ``oversized``."""
    if oversized and oversized.size:
        query_rows = oversized.join(query_rows, "block_id", "entity_id", "left_anti")
    return KeySet(query_rows.select("block_id")).select_from(
        assignments, "block_id", "entity_id"
    )


def affected_entities(
    after: Searchable,
    decided: DataFrame,
    max_block_size: int,
    oversized: Lookup | None = None,
) -> DataFrame:
    """Return the entities whose edges may have changed, given the assignments ``after`` the changes.

    These are the changed entities and the other members of their blocks. A block whose unchanged members alone exceed
    the size limit is filtered out both before and after, so a change to a stop-word block does not propagate.
    """
    changed_block_members = lookup_block_members(decided, after, oversized)
    unchanged_members = small_blocks(
        changed_block_members.join(decided, ASSIGNMENT_COLUMNS, "left_anti"),
        max_block_size,
    )
    return decided.select("entity_id").union(
        unchanged_members.select(explode("entity_ids"))
    )


def edges_for_nodes(
    assignments: Searchable,
    nodes: KeySet,
    max_block_size: int,
    arithmetic: str = "real",
    neighborhood: str = "full",
    by_entity: Searchable | None = None,
    oversized: Lookup | None = None,
) -> DataFrame:
    """Compute the directed edges of ``nodes`` from their own blocks only; ``by_entity`` can speed up the block lookup."""
    node_assignments = nodes.select_from(
        assignments if by_entity is None else by_entity, "entity_id", "block_id"
    )
    edges = blocking_graph(
        lookup_block_members(node_assignments, assignments, oversized),
        max_block_size,
        arithmetic,
    )
    return nodes.select_from(
        orient_edges(edges, neighborhood), "node_id", "neighbor_id"
    )


def new_entity_neighbors(
    stored_assignments: DataFrame, decided: DataFrame, max_block_size: int, k: int = 2
) -> DataFrame:
    """Return the top ``k`` stored neighbors of each entity not yet stored, scored as if it were the only one added."""
    added = checkpoint(decided.filter("is_member").select(ASSIGNMENT_COLUMNS))
    existing_ids = (
        KeySet(added.select("entity_id"))
        .select_from(stored_assignments, "entity_id", "block_id")
        .select("entity_id")
    )
    new_assignments = checkpoint(
        KeySet(existing_ids).join(added, "entity_id", "block_id", "left_anti")
    )
    block_members = lookup_block_members(new_assignments, stored_assignments)
    eligible_blocks = Lookup(
        small_blocks(block_members, max_block_size).filter(
            size("entity_ids") < max_block_size
        )
    )
    comparisons = eligible_blocks.join(new_assignments, "block_id", "entity_id").select(
        col("entity_id").alias("entity_a"),
        explode("entity_ids").alias("entity_b"),
        block_cardinality(size("entity_ids") + 1).alias("cardinality"),
    )
    edges = compute_bounded_weights(comparisons, max_block_size)
    return top_k_neighbors(
        edges.withColumnsRenamed(dict(zip(PAIR_COLUMNS, LINK_COLUMNS))), k
    )
