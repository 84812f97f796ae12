"""Parallel greedy edge selection that gives the same result as a sequential scan in priority order."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from pairsieve.functions.in_task import accept_in_order
from pairsieve.functions.pairs import PAIR_COLUMNS, explode_endpoints
from pairsieve.functions.weights import exact_weight_columns
from pairsieve.operators.clustering import clusters_from_labels, with_singletons
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint, checkpoint_counted, get_shuffle_partitions

# A pass that leaves more than this fraction of the edges pending indicates long dependency chains.
SLOW_PASS_RATIO = 0.75

# Range partitions start small for parallelism and grow with each scan, up to what one task can track in memory.
FIRST_RANGE_EDGES = 25_000
MAX_RANGE_EDGES = 2_000_000


def one_to_one_matching(edges: DataFrame) -> DataFrame:
    """Greedily select edges whose endpoints are both unmatched, by descending weight with ties in pair order."""
    priority = struct(*exact_weight_columns(edges), *_pair_priority_columns())
    return _accept_greedily(edges, priority, claims_both=True)


def center_clusters(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Assign all ``entities`` to star-shaped clusters, so that chains of ``pairs`` cannot merge unrelated entities.

    An entity is a center unless it is paired with a center that has a smaller id, in which case it joins the smallest.
    """
    center_edges = _accept_greedily(
        pairs.select(PAIR_COLUMNS), struct(*_pair_priority_columns()), claims_both=False
    )
    members = center_edges.select(explode_endpoints(), col("entity_a").alias("label"))
    return with_singletons(clusters_from_labels(members.distinct()), entities)


def _pair_priority_columns() -> list[Column]:
    return [bitwise_not(name).alias(name) for name in PAIR_COLUMNS]


def _accept_greedily(
    edges: DataFrame, priority: Column, claims_both: bool
) -> DataFrame:
    """Accept edges by descending ``priority``, skipping any with an endpoint already claimed by an accepted edge.

    An accepted edge claims ``entity_b``, or both endpoints if ``claims_both`` is set. Each pass uses an aggregation
    and a join to accept the edges with no higher-priority claim on either endpoint, then drops the edges of claimed
    entities. If a pass resolves few edges, long dependency chains remain. Later passes then range-partition the edges
    by priority and scan the partitions in parallel, accepting only edges whose outcome is certain. The first partition
    is always fully resolved, so a chain advances by at least one partition per pass.
    """

    def scan_partitions(partitioned_edges: DataFrame) -> DataFrame:
        sorted_edges = partitioned_edges.select(
            *edges.columns, "fresh_a", "fresh_b"
        ).sortWithinPartitions(priority.desc())
        accepted_edges = sorted_edges.mapInArrow(
            partial(accept_in_order, claims_both=claims_both), sorted_edges.schema
        )
        return accepted_edges.select(edges.columns)

    claimed_columns = PAIR_COLUMNS if claims_both else PAIR_COLUMNS[1:]
    pending_edges, pending_count = checkpoint_counted(edges)
    accepted_batches = []
    edges_per_partition = FIRST_RANGE_EDGES
    has_chains = False
    while pending_count > edges_per_partition:
        top_claims = Lookup(
            _top_claim_per_entity(pending_edges, priority, claimed_columns), "degree"
        )
        unclaimed_flags = {
            f"fresh_{side}": coalesce(col(f"first_claim_{side}") <= priority, lit(True))
            for side in "ab"
        }
        flagged = top_claims.attach_to_ends(pending_edges, load="degree").withColumns(
            unclaimed_flags
        )
        if has_chains:
            target_partitions = min(
                math.ceil(pending_count / edges_per_partition),
                get_shuffle_partitions(edges.sparkSession),
            )
            num_partitions = max(
                target_partitions, math.ceil(pending_count / MAX_RANGE_EDGES)
            )
            accepted_batches.append(
                checkpoint(
                    scan_partitions(
                        flagged.repartitionByRange(num_partitions, priority.desc())
                    )
                )
            )
            edges_per_partition = min(4 * edges_per_partition, MAX_RANGE_EDGES)
        else:
            accepted_batches.append(
                checkpoint(flagged.filter("fresh_a AND fresh_b").select(edges.columns))
            )

        claimed_entities = Lookup(
            accepted_batches[-1].select(
                explode(array(*claimed_columns)).alias("entity_id")
            )
        )
        pending_edges, remaining_count = checkpoint_counted(
            claimed_entities.attach_to_ends(pending_edges, "left_anti")
        )
        pending_count, has_chains = (
            remaining_count,
            has_chains or remaining_count > SLOW_PASS_RATIO * pending_count,
        )

    final_batch = pending_edges.withColumns(
        {"fresh_a": lit(True), "fresh_b": lit(True)}
    )
    accepted_batches.append(scan_partitions(final_batch.coalesce(1)))
    return checkpoint(reduce(DataFrame.union, accepted_batches))


def _top_claim_per_entity(
    edges: DataFrame, priority: Column, claimed_columns: list[str]
) -> DataFrame:
    """Return each entity's degree and the highest priority of any edge that could claim it (null if there is none)."""
    endpoints = [
        struct(
            col(name).alias("entity_id"), lit(name in claimed_columns).alias("claims")
        )
        for name in PAIR_COLUMNS
    ]
    return (
        edges.select(inline(array(*endpoints)), priority.alias("priority"))
        .groupBy("entity_id")
        .agg(
            F.max(when(col("claims"), col("priority"))).alias("first_claim"),
            count("*").alias("degree"),
        )
    )
