"""Generating pairwise comparisons from blocks, and finding the blocks that a pair shares."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pairsieve.functions.in_task import contending_terms
from pairsieve.functions.pairs import PAIR_COLUMNS, explode_endpoints, ordered_pair
from pairsieve.operators.skew import (
    Lookup,
    first_per_group,
    hot_keys,
    salt_sides,
    salted_join,
)
from pairsieve.session import checkpoint, get_shuffle_partitions

TILE_SIDE = 256

# Maximum number of block ids attached to a member when it is shuffled into a tile.
CARRIED_BLOCKS = 64

SLICE_KEYS = ["entity_id", "slice"]


def member_pairs(blocks: DataFrame) -> DataFrame:
    """Generate each block's comparisons without a shuffle. The ``entity_ids`` arrays must be small."""
    paired = blocks.withColumn("entity_a", explode("entity_ids")).withColumn(
        "entity_b", explode("entity_ids")
    )
    return paired.filter("entity_a < entity_b").drop("entity_ids")


def block_comparisons(postings: DataFrame) -> DataFrame:
    """Return one row per block and pair of its members, keeping the block's other columns.

    The result is quadratic in block size, so use this only for jobs that output these pairs. A block's members are
    hashed into buckets of about ``TILE_SIDE``, and each pair of buckets forms a tile. This bounds how much of a
    block a task holds at once, and distributes the pairs of a large block evenly across tasks.
    """
    block_columns = [name for name in postings.columns if name != "entity_id"]
    pairs = _explode_tile_pairs(
        _block_tiles(postings, block_columns, col("entity_id"))
    ).filter("low != high OR left < right")
    return pairs.select(*block_columns, *ordered_pair("left", "right"))


def top_k_candidate_comparisons(
    postings: DataFrame, k: int, lower_only: bool = False
) -> DataFrame:
    """Return all comparisons of each ``entity_a`` with any ``entity_b`` that could be in its top ``k`` by weight.

    Partners are shuffled as arrays, which is far cheaper than one row per pair, and the receiving task prunes those
    that cannot reach the top ``k``. A hot entity's partners are salted into slices, each emitting its own candidates.
    With ``lower_only``, only smaller ids count as partners. The postings are read twice.
    """
    tiles = _block_tiles(
        postings, ["block_id", "block_size", "cardinality"], col("entity_id")
    )
    both_sides_sql = (
        "stack(2, lefts, rights, if(low = high, NULL, rights), lefts) AS (own, ids)"
    )
    partner_lists = tiles.selectExpr("cardinality", both_sides_sql).select(
        "*", explode("own").alias("entity_id")
    )
    entity_loads = postings.groupBy("entity_id").agg(F.sum("block_size").alias("count"))
    salted = salt_partner_lists(
        partner_lists.drop("own"), hot_keys(entity_loads, "entity_id")
    )
    partitioned = salted.repartition(
        get_shuffle_partitions(postings.sparkSession), *SLICE_KEYS
    ).sortWithinPartitions(SLICE_KEYS)
    dtypes = dict(postings.dtypes)
    schema = f"entity_a {dtypes['entity_id']}, entity_b {dtypes['entity_id']}, cardinality {dtypes['cardinality']}"
    return partitioned.mapInArrow(
        partial(contending_terms, k=k, lower_only=lower_only), schema
    )


def salt_partner_lists(partner_lists: DataFrame, hot: DataFrame) -> DataFrame:
    """Add a ``slice`` salt to rows of ``entity_id`` and partner ``ids``, to spread hot entities across tasks.

    A ``hot`` entity's lists are split by partner hash. Its own id stays in each part; empty lists go to every slice.
    """
    num_slices = coalesce("_slices", lit(1))

    def get_slice(partner: Column) -> Column:
        return pmod(xxhash64(partner), num_slices).cast("int")

    is_split = (num_slices > 1) & (size("ids") > 0)
    target_slices = when(
        is_split, array_distinct(transform("ids", get_slice))
    ).otherwise(sequence(lit(0), num_slices - 1))
    ids_in_slice = F.filter(
        "ids",
        lambda partner: (get_slice(partner) == col("slice"))
        | (partner == col("entity_id")),
    )
    return (
        partner_lists.join(broadcast(hot), "entity_id", "left")
        .withColumn("slice", explode(target_slices))
        .withColumn("ids", when(is_split, ids_in_slice).otherwise(col("ids")))
        .drop("_slices")
    )


def _block_tiles(
    postings: DataFrame, block_columns: list[str], member: Column
) -> DataFrame:
    """Return one row per tile: its block, buckets ``low`` and ``high``, and their members ``lefts`` and ``rights``."""
    num_buckets = ceil(col("block_size") / TILE_SIDE)
    tile_members = (
        postings.filter(col("block_size") >= 2)
        .select(
            *block_columns,
            member.alias("member"),
            pmod(xxhash64("entity_id"), num_buckets).alias("strip"),
        )
        .withColumn("facing", explode(sequence(lit(0).cast("bigint"), num_buckets - 1)))
        .withColumns(
            {"low": least("strip", "facing"), "high": greatest("strip", "facing")}
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small only until exploded into pairs.
    return (
        tile_members.repartition(
            get_shuffle_partitions(postings.sparkSession), "block_id", "low", "high"
        )
        .groupBy(*block_columns, "low", "high")
        .agg(
            collect_list(when(col("strip") == col("low"), col("member"))).alias(
                "lefts"
            ),
            collect_list(when(col("strip") == col("high"), col("member"))).alias(
                "rights"
            ),
        )
    )


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )


def bipartite_pairs(
    members: DataFrame, key: str, left: tuple[Column, str], right: tuple[Column, str]
) -> DataFrame:
    """Return the ``left, right`` cross product of the two sides within each ``key``, using tiles of bounded size.

    Each side is a tuple of the member's value (null if it is not on that side) and a column bounding the side's size.
    """

    def assign_tiles(
        value: Column, own_size_col: str, other_size_col: str, is_left: bool
    ) -> DataFrame:
        own_bucket = pmod(xxhash64("entity_id"), ceil(col(own_size_col) / TILE_SIDE))
        other_bucket = explode(
            sequence(lit(0).cast("bigint"), ceil(col(other_size_col) / TILE_SIDE) - 1)
        )
        column_names = (
            ("left", "down", "across") if is_left else ("right", "across", "down")
        )
        return (
            members.filter(value.isNotNull())
            .select(key, value, own_bucket, other_bucket)
            .toDF(key, *column_names)
        )

    tile_members = assign_tiles(*left, right[1], True).unionByName(
        assign_tiles(*right, left[1], False), allowMissingColumns=True
    )
    tile_keys = [key, "down", "across"]
    by_tile = tile_members.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    ).groupBy(tile_keys)
    tiles = by_tile.agg(
        collect_list("left").alias("lefts"), collect_list("right").alias("rights")
    )
    return _explode_tile_pairs(tiles).select("left", "right")


def least_common_block(postings: DataFrame) -> DataFrame:
    """Return each pair with its smallest shared ``block_id``. The postings must include ``block_size``."""
    return non_redundant_comparisons(
        postings.select("block_id", "entity_id", "block_size")
    ).select(*PAIR_COLUMNS, "block_id")


def non_redundant_comparisons(postings: DataFrame) -> DataFrame:
    """Return each pair once, in its least common block and with that block's columns, without shuffling the pairs.

    Each member carries its earlier block ids into its tiles, and a pair is kept only where the two lists are disjoint.
    Only an entity's first ``CARRIED_BLOCKS`` are carried. In its later blocks, the check only rules out sharing a
    carried block, so these pairs alone are grouped by pair to find their least common block.
    """
    block_columns = [name for name in postings.columns if name != "entity_id"]
    postings = checkpoint(postings.filter(col("block_size") >= 2))
    first_blocks = first_per_group(
        postings.select("entity_id", "block_id"),
        ["entity_id"],
        ["block_id"],
        CARRIED_BLOCKS,
    )
    carried_blocks = first_blocks.groupBy("entity_id").agg(
        sort_array(collect_list("block_id")).alias("carried")
    )
    carried_blocks = Lookup(carried_blocks, longest=F.max(size("carried")))

    position = array_position("carried", col("block_id")).cast("int")
    earlier_blocks = when(
        position > 0, F.slice("carried", 1, greatest(position - 1, lit(0)))
    ).otherwise(col("carried"))
    member = struct(
        col("entity_id").alias("id"),
        earlier_blocks.alias("earlier"),
        (position > 0).alias("is_complete"),
    )
    tiles = _block_tiles(
        carried_blocks.join(postings, "entity_id", "block_id"), block_columns, member
    )

    def get_first_occurrences(input_tiles: DataFrame, condition: Column) -> DataFrame:
        is_first = expr(
            "(low != high OR left.id < right.id) AND NOT arrays_overlap(left.earlier, right.earlier)"
        )
        pairs = _explode_tile_pairs(input_tiles).filter(condition & is_first)
        return pairs.select(*ordered_pair("left.id", "right.id"), *block_columns)

    both_complete = expr("left.is_complete AND right.is_complete")
    confirmed_pairs = get_first_occurrences(tiles, both_complete)
    if carried_blocks.measured["longest"] != CARRIED_BLOCKS:
        return confirmed_pairs
    truncated_tiles = tiles.filter(
        "array_contains(lefts.is_complete, false) OR array_contains(rights.is_complete, false)"
    )
    min_block_aggs = (min_by(name, "block_id").alias(name) for name in block_columns)
    return confirmed_pairs.union(
        get_first_occurrences(truncated_tiles, ~both_complete)
        .groupBy(PAIR_COLUMNS)
        .agg(*min_block_aggs)
    )


def common_blocks(comparisons: DataFrame) -> DataFrame:
    """Return each pair with its shared ``block_ids`` in ascending order."""
    return comparisons.groupBy(PAIR_COLUMNS).agg(
        sort_array(collect_list("block_id")).alias("block_ids")
    )


def pair_block_cardinalities(comparisons: DataFrame) -> DataFrame:
    """Break down each edge weight into every shared block's contribution and its fraction of the total."""
    terms = comparisons.select(
        struct(*PAIR_COLUMNS).alias("pair"),
        "block_id",
        "cardinality",
        (1 / col("cardinality")).alias("contribution"),
    )
    weights = terms.groupBy("pair").agg(
        F.sum("contribution").alias("weight"), count("*").alias("count")
    )
    weighted = salted_join(
        terms, weights, "pair", "block_id", hot=hot_keys(weights, "pair")
    )
    weight_share = (col("contribution") / col("weight")).alias("weight_share")
    return weighted.select(
        "pair.*", "block_id", "cardinality", "contribution", weight_share
    )


def shared_blocks(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per given pair and block that contains both its entities, regardless of block size.

    The lookup probes from the endpoint with fewer blocks, so an entity in very many blocks
    costs no more than its partners. Rows have the pair's and the block's columns, plus each endpoint's
    posting count as ``block_count_a`` and ``block_count_b``. Both inputs are read several times.
    """
    entity_rows = postings.select("entity_id", lit(True).alias("is_posting")).union(
        pairs.select(explode_endpoints(), lit(False))
    )
    counts = entity_rows.groupBy("entity_id").agg(
        count_if("is_posting").alias("block_count"),
        count_if(~col("is_posting")).alias("pair_count"),
    )
    entities = Lookup(
        counts.filter("block_count > 0 AND pair_count > 0"), "block_count", "pair_count"
    )
    if entities.is_broadcast:
        postings = entities.join(postings, "entity_id", "block_id", "left_semi")
    probe_from_a = col("block_count_a") <= col("block_count_b")
    probes = entities.attach_to_ends(pairs, load="pair_count").withColumns(
        {
            "entity_id": when(probe_from_a, col("entity_a")).otherwise(col("entity_b")),
            "other_id": when(probe_from_a, col("entity_b")).otherwise(col("entity_a")),
        }
    )

    def skew_aware_join(
        left_df: DataFrame, right_df: DataFrame, keys: list[str], salt_by: str, how: str
    ) -> DataFrame:
        if not entities.has_hot_keys("pair_count"):
            return left_df.join(right_df, keys, how)
        left_df, right_df = (
            side.withColumn("_key", struct(*keys))
            for side in (checkpoint(left_df), right_df)
        )
        return salted_join(left_df, right_df.drop(*keys), "_key", salt_by, how).drop(
            "_key"
        )

    # Either side of this join can be skewed: an entity may be in many pairs or in many blocks.
    salted_postings, probes = salt_sides(
        postings, probes, "entity_id", "block_id", entities.hot("block_count"), "_part"
    )
    candidates = skew_aware_join(
        probes, salted_postings, ["entity_id", "_part"], "other_id", "inner"
    )
    other_postings = postings.select("block_id", col("entity_id").alias("other_id"))
    matched = skew_aware_join(
        candidates, other_postings, ["other_id", "block_id"], "entity_id", "left_semi"
    )
    return matched.drop(
        "entity_id", "other_id", "_part", "pair_count_a", "pair_count_b"
    )
