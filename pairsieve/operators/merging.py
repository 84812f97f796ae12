"""Iteratively merge high-confidence duplicates and update their blocks until no new duplicates are found."""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.weights import (
    SMALL_BLOCK_SIZE,
    block_units,
    block_cardinality,
    weight_at_least,
)
from pairsieve.operators import clustering
from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS
from pairsieve.operators.comparisons import member_pairs
from pairsieve.operators.skew import Lookup
from pairsieve.operators.weighting import blocking_graph
from pairsieve.session import checkpoint, new_scratch_path, together
from pairsieve.sources.sorted_files import SortedFiles

# Parquet skips data at page granularity, so this is roughly the number of rows read per key lookup.
ROWS_PER_PAGE = 1000
# Batches with fewer changes than this are sorted in a single task.
FEW_CHANGES = 100_000


def merge_and_reweigh(
    assignments: DataFrame, max_block_size: int, min_weight: int | Fraction
) -> DataFrame:
    """Merge entities linked by edges of at least ``min_weight``, treat each group as one entity, and repeat to convergence.

    A merged group inherits the blocks of all its entities, and blocks that contained several of them shrink, so more
    edges can reach the threshold. The collection and its graph are written once, and each iteration appends only its
    deltas. An iteration looks up the merging groups' blocks, the sizes of those blocks, the members of those within
    ``max_block_size``, and the previous weights of pairs whose weight increases. Stop-word blocks are never expanded;
    only their size is read. Returns the final cluster of every entity.
    """
    if max_block_size > SMALL_BLOCK_SIZE:
        raise ValueError(
            f"exact weight changes need blocks with at most {SMALL_BLOCK_SIZE} members"
        )
    members = checkpoint(assignments.select(ASSIGNMENT_COLUMNS))
    delta_log = _DeltaLog(
        members.withColumn("amount", lit(1)), blocking_graph(members, max_block_size)
    )
    heavy = delta_log.weights().filter(weight_at_least(min_weight))
    merges = [Lookup(clustering.connected_components(heavy))]
    while merges[-1].size:
        member_deltas = Lookup(_membership_deltas(delta_log, merges[-1]))
        eligible_blocks = Lookup(
            _eligible_blocks(delta_log, member_deltas, max_block_size), "entries"
        )
        weight_deltas = Lookup(
            _weight_deltas(
                delta_log, eligible_blocks, member_deltas.table, max_block_size
            )
        )
        heavy = _accumulate_weights(weight_deltas, delta_log).filter(
            weight_at_least(min_weight)
        )
        append_deltas = partial(
            delta_log.append,
            member_deltas.table,
            weight_deltas.table,
            is_small=member_deltas.size + weight_deltas.size < FEW_CHANGES,
        )
        components, _ = together(
            members.sparkSession,
            partial(_find_merge_components, heavy, weight_deltas.size),
            append_deltas,
        )
        merges.append(components)
    absorbed = reduce(DataFrame.union, (merge.table for merge in merges)).filter(
        "entity_id != cluster_id"
    )
    clusters = clustering.connected_components(
        absorbed.select("cluster_id", "entity_id").toDF(*PAIR_COLUMNS)
    )
    return clustering.with_singletons(clusters, members)


class _DeltaLog:
    """Append-only log of signed membership and weight deltas, which sum to the current state.

    Each delta is stored once per lookup key. Each part is sorted by kind and key, so a lookup opens only the files
    that contain its keys and, when there are few keys, skips most of their pages.
    """

    _BLOCKS, _SIZES, _MEMBERS, _WEIGHTS = range(4)

    def __init__(self, members: DataFrame, edges: DataFrame):
        self._spark = members.sparkSession
        self._folder = new_scratch_path(self._spark, "ledger")
        self._parts = []
        self.append(members, edges, is_small=False)

    def append(
        self, member_deltas: DataFrame, weight_deltas: DataFrame, is_small: bool
    ) -> None:
        """Write membership deltas (``amount``) and pair weight deltas (``weight_units``) as a new part."""
        member_deltas = member_deltas.coalesce(1) if is_small else member_deltas
        entries_by_kind = {
            self._BLOCKS: member_deltas.filter("amount > 0").select(ASSIGNMENT_COLUMNS),
            self._SIZES: member_deltas.groupBy("block_id")
            .agg(F.sum("amount").alias("amount"))
            .filter("amount != 0"),
            self._MEMBERS: member_deltas.withColumnRenamed("entity_id", "other_id"),
            self._WEIGHTS: weight_deltas.select(*PAIR_COLUMNS, "weight_units").toDF(
                "entity_id", "other_id", "amount"
            ),
        }
        tagged_dfs = (
            df.withColumn("kind", lit(kind)) for kind, df in entries_by_kind.items()
        )
        entries = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        part = SortedFiles(
            self._spark,
            f"{self._folder}/{len(self._parts)}",
            "coalesce(entity_id, block_id)",
        )
        key = expr(part.key)
        if is_small:
            entries = entries.coalesce(1).sortWithinPartitions("kind", key)
        else:
            # Sorting by one number is much faster than by several, so pack the kind and the key's top 62 bits into one.
            packed_sort_key = expr("shiftleft(bigint(kind) - 2, 62)").bitwiseOR(
                shiftright(key, 2) + 2**61
            )
            entries = entries.repartitionByRange(
                "kind", key, "other_id"
            ).sortWithinPartitions(packed_sort_key)
        entries.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            part.folder
        )
        part.record_ranges(section="kind")
        self._parts.append(part)
        self._schema = entries.schema

    def blocks(self, groups: Lookup) -> DataFrame:
        """Return the assignments of ``groups``, which must not have been absorbed earlier and so have never left a block."""
        return groups.select_from(
            self._of_kind(self._BLOCKS, groups, *ASSIGNMENT_COLUMNS),
            "entity_id",
            "block_id",
        )

    def sizes(self, blocks: Lookup) -> DataFrame:
        return blocks.select_from(
            self._of_kind(self._SIZES, blocks, "block_id", "amount"),
            "block_id",
            "amount",
        )

    def members(self, blocks: Lookup) -> DataFrame:
        members = self._of_kind(
            self._MEMBERS, blocks, "block_id", "other_id AS entity_id", "amount"
        )
        return blocks.select_from(members, "block_id", "entity_id")

    def weights(self, entity_a_keys: Lookup | None = None) -> DataFrame:
        columns = (
            "entity_id AS entity_a",
            "other_id AS entity_b",
            "amount AS weight_units",
        )
        deltas = self._of_kind(self._WEIGHTS, entity_a_keys, *columns)
        return (
            entity_a_keys.select_from(deltas, "entity_a", "entity_b")
            if entity_a_keys
            else deltas
        )

    def _of_kind(self, kind: int, keys: Lookup | None, *columns: str) -> DataFrame:
        paths = (path for part in self._parts for path in part.paths_for(keys, kind))
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .filter(f"kind = {kind}")
            .selectExpr(*columns)
        )


def _find_merge_components(heavy: DataFrame, at_most: int) -> Lookup:
    """Return the connected components of the ``heavy`` pairs. ``at_most`` is an upper bound on the number of pairs."""
    fits_one_task = at_most <= clustering.LINKS_PER_TASK
    return Lookup(
        (
            clustering.components_in_one_task
            if fits_one_task
            else clustering.connected_components
        )(heavy)
    )


def _membership_deltas(delta_log: _DeltaLog, components: Lookup) -> DataFrame:
    """Return ``block_id, entity_id, amount``: -1 for each absorbed group, +1 for its cluster if not already in the block."""
    assignments = components.join(delta_log.blocks(components), "entity_id", "block_id")
    states = assignments.selectExpr(
        "block_id",
        "stack(2, entity_id, 1, 0, cluster_id, 0, 1) AS (entity_id, was_in, is_in)",
    )
    return (
        states.groupBy(ASSIGNMENT_COLUMNS)
        .agg((F.max("is_in") - F.max("was_in")).alias("amount"))
        .filter("amount != 0")
    )


def _eligible_blocks(
    delta_log: _DeltaLog, member_deltas: Lookup, max_block_size: int
) -> DataFrame:
    """Return the changed blocks now sized 2 to ``max_block_size``, with their approximate number of log ``entries``."""
    size_deltas = delta_log.sizes(member_deltas).union(
        member_deltas.table.drop("entity_id")
    )
    blocks = size_deltas.groupBy("block_id").agg(
        F.sum("amount").alias("size"), F.sum(F.abs("amount")).alias("entries")
    )
    return blocks.filter(col("size").between(2, max_block_size))


def _weight_deltas(
    delta_log: _DeltaLog,
    eligible_blocks: Lookup,
    member_deltas: DataFrame,
    max_block_size: int,
) -> DataFrame:
    """Return the change in each eligible block's weight contribution to each pair of its groups.

    Blocks only shrink, so weights never decrease. Pairs that involve an absorbed group are never revisited.
    """
    previous = delta_log.members(eligible_blocks).selectExpr(
        *ASSIGNMENT_COLUMNS, "amount AS earlier", "amount"
    )
    history = previous.union(
        eligible_blocks.select_from(member_deltas, *ASSIGNMENT_COLUMNS).selectExpr(
            *ASSIGNMENT_COLUMNS, "0", "amount"
        )
    )
    if not eligible_blocks.has_hot_keys("entries"):
        history = history.repartition("block_id")
    states = history.groupBy(ASSIGNMENT_COLUMNS).agg(
        expr("sum(earlier) > 0 AS was_in"), expr("sum(amount) > 0 AS is_in")
    )
    blocks = states.groupBy("block_id").agg(
        collect_list(when(col("is_in"), struct("entity_id", "was_in"))).alias(
            "entity_ids"
        ),
        count_if("is_in").alias("size"),
        count_if("was_in").alias("earlier_size"),
    )
    current_units, previous_units = (
        block_units(block_cardinality(col(name))) for name in ("size", "earlier_size")
    )
    was_counted = expr(
        f"entity_a.was_in AND entity_b.was_in AND earlier_size <= {max_block_size}"
    )
    delta = current_units - when(was_counted, previous_units).otherwise(0)
    deltas = (
        member_pairs(blocks)
        .select("entity_a.entity_id", "entity_b.entity_id", delta)
        .toDF(*PAIR_COLUMNS, "weight_units")
    )
    return deltas.filter("weight_units > 0")


def _accumulate_weights(weight_deltas: Lookup, delta_log: _DeltaLog) -> DataFrame:
    """Return the updated total weight of each pair in ``weight_deltas``."""
    all_deltas = (
        delta_log.weights(weight_deltas)
        .selectExpr("*", "false AS gains")
        .union(weight_deltas.table.selectExpr("*", "true"))
    )
    totals = all_deltas.groupBy(PAIR_COLUMNS).agg(
        F.sum("weight_units").alias("weight_units"), bool_or("gains").alias("gains")
    )
    return totals.filter("gains")
