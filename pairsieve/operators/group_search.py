"""Branch-and-bound search of large blocks for the pairs that can be among an entity's top k.

A *group* is the intersection of one or more blocks; each large block is an initial group. Each member row holds
``shared``, the weight contributed by the group's blocks, and ``open``, the only blocks that can add to that weight
within this group. A member is a *query node* (``seeks``) while the sum of the two can still reach its threshold
``to_reach``, a lower bound on the weight of its k-th neighbor.

1. Query nodes are compared with the group's *leaders*, its k + 1 smallest ids, which raises their thresholds.
2. Ties go to the smaller id, so another member can outrank a leader only through a *discriminating* block
   (``telling``): an open block that at least one leader is not in. Members without one are finished.
3. In groups with few query nodes, a tiled join compares them with the members that share a discriminating block.
4. Larger groups are split by discriminating block. A pair is searched only in the subgroup of the first such block it
   shares, so earlier discriminating blocks are no longer open in that subgroup.

Each split lowers a query node's upper bound and raises its threshold, until the node is pruned from the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pairsieve.functions.pairs import LINK_COLUMNS
from pairsieve.operators.comparisons import bipartite_pairs
from pairsieve.operators.skew import KeySet, Lookup, first_per_group
from pairsieve.session import checkpoint, materialize_to_parquet

# A group with more query nodes than this is considered large and is eligible for splitting.
FEW_SEEKERS = 32

# Bounds are doubles. Relaxing them by this factor, well above their rounding error, avoids pruning a true neighbor.
TOLERANCE_FACTOR = 1 + 1e-6


def total_weight(blocks: Column | str) -> Column:
    """Sum ``1 / cardinality`` over an array of block structs, giving the weight of a pair that shares them all."""
    return aggregate(
        blocks,
        lit(0.0),
        lambda acc, block: acc + 1 / block["cardinality"].cast("double"),
    )


def is_eligible_neighbor(node: Column, neighbor: Column, neighborhood: str) -> Column:
    """Return whether ``neighbor`` counts as a neighbor of ``node`` under the ``neighborhood`` setting."""
    return neighbor < node if neighborhood == "lower" else neighbor != node


def search_groups(
    entities: DataFrame, k: int, neighborhood: str, max_direct_pairs: int
) -> DataFrame:
    """Return candidate links covering each entity's top ``k`` neighbors, among those that share only listed blocks.

    ``entities`` has ``entity_id``, ``blocks`` sorted by descending weight, and ``to_reach``. Once the large groups
    have at most ``max_direct_pairs`` pairs in total, those pairs are compared directly instead of splitting further.
    """
    members = _initial_groups(entities)
    leader_links = []
    groups_to_pair = []
    budget = None
    is_large = col("seekers") > FEW_SEEKERS
    while True:
        scored_members = checkpoint(_after_leaders(members, k, neighborhood))
        leader_links.append(
            scored_members.select("entity_id", explode("tried")).toDF(*LINK_COLUMNS)
        )
        unresolved = scored_members.filter("size(telling) > 0")
        groups = Lookup(
            _groups_with_query_nodes(
                unresolved, F.sum(size("telling")).alias("split_rows")
            ),
            "group_size",
            pairs=F.sum(
                when(is_large, col("seekers").cast("double") * col("group_size"))
            ),
            rows_to_split=F.sum(when(is_large, col("split_rows"))),
        )
        active_members = groups.join(
            unresolved, "group", "entity_id", load="group_size"
        )
        if (groups.measured["pairs"] or 0) <= max_direct_pairs:
            break
        groups_to_pair.append(active_members.filter(~is_large))
        budget = budget or _SplitBudget(
            active_members.filter(is_large), max_direct_pairs
        )
        within_budget = budget.spend(
            active_members.filter(is_large), groups.measured["rows_to_split"]
        )
        members = materialize_to_parquet(
            _split_groups(within_budget, scored_members), "groups"
        )
    groups_to_pair += [active_members, *(budget.overdrawn_groups() if budget else ())]
    return reduce(
        DataFrame.union,
        leader_links,
        _link_query_nodes_to_members(reduce(DataFrame.unionByName, groups_to_pair)),
    )


class _SplitBudget:
    """Limit the cost of splitting, which can exceed direct pairing for heavily overlapping blocks even with tight bounds.

    Large blocks of the same cardinality share a budget of split rows equal to their pair count. Only those that exceed
    it fall back to direct pairing; a stop-word block has a separate budget and continues to be split.
    """

    def __init__(self, large_blocks: DataFrame, free_rows: int):
        self._blocks = large_blocks
        self._free_rows = free_rows
        self._overdrawn = None
        self._entries = large_blocks.filter("seeks").selectExpr(
            "origin", "double(group_size) AS amount"
        )

    def spend(self, large_groups: DataFrame, row_count: int) -> DataFrame:
        """Record the cost of splitting ``large_groups`` into ``row_count`` rows and return the groups within budget."""
        self._entries = self._entries.union(
            large_groups.selectExpr("origin", "-size(telling)")
        )
        self._free_rows -= row_count
        if self._free_rows >= 0:
            return large_groups
        balances = self._entries.groupBy("origin").agg(F.sum("amount").alias("balance"))
        self._overdrawn = KeySet(balances.filter("balance < 0").select("origin"))
        return (
            self._overdrawn.join(large_groups, "origin", "entity_id", "left_anti")
            if self._overdrawn.size
            else large_groups
        )

    def overdrawn_groups(self) -> list[DataFrame]:
        """Return the blocks that exceeded their budget and must be paired directly, if any."""
        is_over_budget = self._overdrawn and self._overdrawn.size
        return (
            [self._overdrawn.select_from(self._blocks, "origin", "entity_id")]
            if is_over_budget
            else []
        )


def _can_reach(open_blocks: Column | str = "open") -> Column:
    return coalesce(
        (col("shared") + total_weight(open_blocks)) * TOLERANCE_FACTOR
        >= col("to_reach"),
        lit(False),
    )


def _initial_groups(entities: DataFrame) -> DataFrame:
    """Create one group per block, with the block's cardinality as ``origin``.

    A pair is searched in its highest-weight shared block, so only lower-weight blocks are open.
    """
    members = entities.select(
        "entity_id", "to_reach", "blocks", posexplode("blocks").alias("place", "block")
    )
    return members.selectExpr(
        "array(block.block_id) AS group",
        "block.cardinality AS origin",
        "entity_id",
        "to_reach",
        "1 / double(block.cardinality) AS shared",
        "slice(blocks, place + 2, size(blocks)) AS open",
    ).withColumn("seeks", _can_reach())


def _groups_with_query_nodes(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    count_aggs = count("*").alias("group_size"), count_if("seeks").alias("seekers")
    return (
        members.groupBy("group")
        .agg(*count_aggs, *extra_aggs)
        .filter("seekers > 0 AND group_size > 1")
    )


def _after_leaders(members: DataFrame, k: int, neighborhood: str) -> DataFrame:
    """Return the remaining members with the leaders compared (``tried``) and their discriminating blocks (``telling``)."""
    leaders = first_per_group(
        members.select("group", "entity_id", "open"), ["group"], ["entity_id"], k + 1
    )
    leaders = leaders.groupBy("group").agg(
        collect_list(struct("entity_id", "open")).alias("leaders")
    )
    common_blocks = aggregate(
        "leaders.open",
        get("leaders.open", 0),
        lambda acc, blocks: array_intersect(acc, blocks),
    )
    group_leaders = _groups_with_query_nodes(members).join(
        leaders.hint("merge"), "group"
    )
    group_leaders = Lookup(
        group_leaders.withColumn("common", common_blocks), "group_size"
    )

    def weight_to_leader(leader: Column) -> Column:
        return col("shared") + total_weight(array_intersect("open", leader["open"]))

    eligible_leaders = F.filter(
        "leaders",
        lambda leader: is_eligible_neighbor(
            col("entity_id"), leader["entity_id"], neighborhood
        ),
    )
    kth_weight = get(
        sort_array(transform("leaders", weight_to_leader), asc=False), k - 1
    )
    discriminating_blocks = when(
        col("group_size") > k + 1, array_except("open", "common")
    ).otherwise(array())
    return (
        group_leaders.join(members, "group", "entity_id", load="group_size")
        .withColumns(
            {
                "leaders": when(col("seeks"), eligible_leaders),
                "telling": discriminating_blocks,
            }
        )
        .filter("seeks OR size(telling) > 0")
        .withColumns(
            {
                "to_reach": greatest("to_reach", kth_weight),
                "tried": col("leaders.entity_id"),
            }
        )
        .withColumn("seeks", expr("seeks AND size(telling) > 0") & _can_reach())
        .drop("leaders", "common", "group_size", "seekers")
    )


def _split_groups(large_groups: DataFrame, scored_members: DataFrame) -> DataFrame:
    """Split groups by discriminating block. Each query node gets its highest threshold across ``scored_members``."""
    thresholds = scored_members.groupBy("entity_id").agg(
        F.max("to_reach").alias("to_reach"), count("*").alias("groups")
    )
    members = Lookup(thresholds, "groups").join(
        large_groups.drop("to_reach"), "entity_id", "group", load="groups"
    )
    subgroups = members.select(
        "*", posexplode("telling").alias("place", "block")
    ).selectExpr(
        "array_append(group, block.block_id) AS group",
        "origin",
        "entity_id",
        "to_reach",
        "shared + 1 / double(block.cardinality) AS shared",
        "array_except(open, slice(telling, 1, place + 1)) AS open",
        "seeks",
    )
    return subgroups.withColumn("seeks", col("seeks") & _can_reach())


def _link_query_nodes_to_members(members: DataFrame) -> DataFrame:
    """Link each query node to the members that share a discriminating block with it and reach its threshold."""
    member_fields = ["entity_id", "open", col("telling.block_id").alias("telling")]
    query_node = when(col("seeks"), struct(*member_fields, "shared", "to_reach"))
    pairs = bipartite_pairs(
        members,
        "group",
        (query_node, "seekers"),
        (struct(*member_fields), "group_size"),
    )
    is_candidate = arrays_overlap("telling", "right.telling") & _can_reach(
        array_intersect("open", "right.open")
    )
    return (
        pairs.select("left.*", "right")
        .filter(is_candidate)
        .select("entity_id", "right.entity_id")
        .toDF(*LINK_COLUMNS)
    )
