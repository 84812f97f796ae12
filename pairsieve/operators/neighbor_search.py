"""Exact top-k neighbor search that avoids enumerating the pairs of large blocks.

Each entity is joined with the members of its small blocks, which gives most entities a lower bound on the weight of
their k-th neighbor. Large blocks add little weight, so only a few entities can gain a neighbor from large blocks alone.
Each entity stores an array of its large blocks, and ``group_search`` uses these arrays to find those few neighbors. The
same arrays are then used to compute the full weight of each candidate pair before ranking. Pairs that cannot reach the
top k are dropped in the task that weights them, so they are never shuffled further.

A *hub* is an entity in more than ``LISTED_BLOCKS`` large blocks; its array holds only the largest. In its remaining
blocks it is paired with the members whose results could be affected, and its weights are computed with joins. This
keeps row size bounded for hubs.

When the blocks produce only a few pairs per posting, enumerating each entity's partners is cheaper than searching.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from pairsieve.functions import weights
from pairsieve.functions.in_task import contending_links, contending_units
from pairsieve.functions.pairs import LINK_COLUMNS, PAIR_COLUMNS, explode_endpoints
from pairsieve.operators.comparisons import (
    SLICE_KEYS,
    top_k_candidate_comparisons,
    bipartite_pairs,
    member_pairs,
    shared_blocks,
    salt_partner_lists,
)
from pairsieve.operators.group_search import (
    TOLERANCE_FACTOR,
    is_eligible_neighbor,
    search_groups,
)
from pairsieve.operators.pruning import orient_edges, top_k_neighbors
from pairsieve.operators.skew import (
    Lookup,
    first_per_group,
    hot_keys,
    salt_sides,
    salted_join,
)
from pairsieve.operators.weighting import (
    arcs_weights,
    collect_large_terms,
    sum_whole_units,
)
from pairsieve.session import checkpoint, checkpoint_with_metrics
from pairsieve.settings import require_choice, require_positive

# Pairs are enumerated instead of searched when their count is within either of these limits.
FEW_PAIRS = 2_000_000
FEW_PAIRS_PER_POSTING = 8

LISTED_BLOCKS = 128


def strongest_neighbors(
    postings: DataFrame,
    k: int = 2,
    arithmetic: str = "real",
    neighborhood: str = "full",
) -> DataFrame:
    """Return the top ``k`` neighbors per node, with the same result as weighting every pair in ``postings``.

    ``postings`` must have a ``block_size`` column. If ``cardinality`` is absent, it is derived from ``block_size``.
    """
    require_positive("k", k)
    require_choice("arithmetic", arithmetic)
    require_choice("neighborhood", neighborhood)
    size = col("block_size")
    cardinality = col("cardinality")
    has_cardinality = "cardinality" in postings.columns
    is_small = (size <= weights.SMALL_BLOCK_SIZE) & (
        weights.is_whole_units(cardinality) if has_cardinality else True
    )
    has_one_comparison = cardinality == 1 if has_cardinality else size == 2
    adds_weight = has_one_comparison if arithmetic == "integer" else lit(True)
    postings, metrics = checkpoint_with_metrics(
        postings.filter(size >= 2),
        postings=count("*"),
        pairs=F.sum(when(adds_weight, (size - 1) / 2)),
        large=count_if(adds_weight & ~is_small),
        vast=count_if(size > weights.LARGEST_NARROW_SIZE),
        weightless=count_if(~adds_weight),
    )
    if not has_cardinality:
        postings = postings.withColumn(
            "cardinality", weights.block_cardinality(size, wide=metrics["vast"] > 0)
        )
    weighted_postings = postings.filter(adds_weight)
    if not metrics["large"]:
        directed = orient_edges(_small_block_edges(weighted_postings), neighborhood)
    elif metrics["pairs"] <= max(
        FEW_PAIRS, FEW_PAIRS_PER_POSTING * metrics["postings"]
    ):
        edges = arcs_weights(
            checkpoint(
                top_k_candidate_comparisons(
                    weighted_postings, k, lower_only=neighborhood == "lower"
                )
            )
        )
        directed = edges.select(
            *PAIR_COLUMNS, *weights.TERM_COLUMNS, "weight"
        ).withColumnsRenamed(dict(zip(PAIR_COLUMNS, LINK_COLUMNS)))
    else:
        large = weighted_postings.filter(~is_small).select(
            "block_id", "entity_id", size, cardinality
        )
        directed = _with_large_blocks(
            weighted_postings.filter(is_small), large, k, neighborhood
        )
    neighbors = top_k_neighbors(directed, k)
    if metrics["weightless"]:
        neighbors = _pad_with_zero_weight_neighbors(
            neighbors, postings.filter(~adds_weight), k, neighborhood
        )
    return neighbors.select(*LINK_COLUMNS, "weight", "rank")


def _collect_block_members(postings: DataFrame) -> DataFrame:
    blocks = postings.groupBy(
        "block_id", col("cardinality").cast("bigint").alias("cardinality")
    )
    return blocks.agg(collect_list("entity_id").alias("entity_ids"))


def _small_block_edges(postings: DataFrame) -> DataFrame:
    return sum_whole_units(member_pairs(_collect_block_members(postings)))


def _is_eligible_link(neighborhood: str) -> Column:
    return is_eligible_neighbor(col("node_id"), col("neighbor_id"), neighborhood)


def _pad_with_zero_weight_neighbors(
    neighbors: DataFrame, postings: DataFrame, k: int, neighborhood: str
) -> DataFrame:
    """Fill the remaining top-k ranks with neighbors from zero-weight blocks, smallest ids first."""
    lowest_id_members = checkpoint(
        first_per_group(postings, ["block_id"], ["entity_id"], k + 1)
    )
    candidates = salted_join(
        postings.select("block_id", col("entity_id").alias("node_id")),
        lowest_id_members.select("block_id", col("entity_id").alias("neighbor_id")),
        "block_id",
        "node_id",
        hot=hot_keys(lowest_id_members.filter("rank = 1"), "block_id", "block_size"),
    )
    zero_weight_links = candidates.filter(_is_eligible_link(neighborhood)).select(
        *LINK_COLUMNS, lit(0).alias("weight_units")
    )
    # Zero-weight blocks only occur with integer arithmetic, where weights are whole numbers and the cast is lossless.
    existing_links = neighbors.withColumn(
        "weight_units", col("weight").cast("bigint") * weights.WEIGHT_SCALE
    )
    return top_k_neighbors(
        weights.with_weight(_max_weight_per_link(existing_links, zero_weight_links)), k
    )


def _max_weight_per_link(existing_links: DataFrame, new_links: DataFrame) -> DataFrame:
    links = existing_links.select(*LINK_COLUMNS, "weight_units").unionByName(new_links)
    return links.groupBy(LINK_COLUMNS).agg(F.max("weight_units").alias("weight_units"))


def _with_large_blocks(
    small: DataFrame, large: DataFrame, k: int, neighborhood: str
) -> DataFrame:
    """Return a superset of each node's top ``k`` directed edges. The top ``k`` edges have their full weight."""
    bounds = Lookup(
        _entity_bounds(small, large, k, neighborhood), "large_count", "partners"
    )
    has_hubs = bounds.measured["large_count"] > LISTED_BLOCKS
    small_candidates = checkpoint(
        _small_block_candidates(small, bounds, k, neighborhood)
    )
    entities = Lookup(
        _entity_search_state(bounds.table, small_candidates, large, has_hubs),
        "large_count",
    )

    large_candidates = search_groups(entities.table, k, neighborhood, FEW_PAIRS)
    if has_hubs:
        large_candidates = large_candidates.union(_links_of_hubs(large, entities))
    large_candidates = checkpoint(
        large_candidates.filter(_is_eligible_link(neighborhood)).toDF(*PAIR_COLUMNS)
    )
    partner_counts = bounds.table.select("entity_id", "partners").union(
        large_candidates.select(explode_endpoints(), lit(1))
    )
    hot = checkpoint(
        hot_keys(
            partner_counts.groupBy("entity_id").agg(F.sum("partners").alias("count")),
            "entity_id",
        )
    )
    links = small_candidates.drop("is_kth").union(
        large_candidates.withColumn("small_units", lit(0))
    )
    if has_hubs:
        links, hub_links = _split_hub_links(links, bounds.table)
        link_terms = _large_terms_from_lists(links, entities, hot, k).unionByName(
            _large_terms_from_join(hub_links, large)
        )
    else:
        link_terms = _large_terms_from_lists(links, entities, hot, k)
    return weights.with_weight_from_terms(link_terms).withColumnsRenamed(
        dict(zip(PAIR_COLUMNS, LINK_COLUMNS))
    )


def _entity_bounds(
    small: DataFrame, large: DataFrame, k: int, neighborhood: str
) -> DataFrame:
    """Compute each entity's lower and upper bounds on large-block weight, and a bound on its small-block ``partners``."""
    block_weight = 1 / col("cardinality").cast("double")
    fills_all_ranks = (col("block_size") > k) & lit(neighborhood == "full")
    lower_bound = when(fills_all_ranks, block_weight).alias("sure")
    return (
        large.select("entity_id", block_weight.alias("adds"), lower_bound)
        .unionByName(small.select("entity_id", "block_size"), allowMissingColumns=True)
        .groupBy("entity_id")
        .agg(
            coalesce(F.max("sure"), lit(0.0)).alias("sure"),
            coalesce(F.sum("adds"), lit(0.0)).alias("large_total"),
            count("adds").alias("large_count"),
            coalesce(F.sum("block_size"), lit(0)).alias("partners"),
        )
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    return df.repartition(*SLICE_KEYS).sortWithinPartitions(SLICE_KEYS)


def _small_block_candidates(
    small: DataFrame, bounds: Lookup, k: int, neighborhood: str
) -> DataFrame:
    """Return directed small-block edges that could reach the k-th edge (``is_kth``) once large-block weight is added."""
    partner_lists = _collect_block_members(small).select(
        explode("entity_ids").alias("entity_id"),
        col("entity_ids").alias("ids"),
        weights.block_units(col("cardinality")).alias("units"),
        lit(0.0).alias("allowance"),
    )
    max_large_units = col("large_total") * weights.WEIGHT_SCALE * TOLERANCE_FACTOR
    upper_bounds = bounds.table.filter("partners > 0").select(
        "entity_id", array(), lit(0), max_large_units
    )
    salted_lists = salt_partner_lists(
        partner_lists.union(upper_bounds), bounds.hot("partners")
    )
    id_type = dict(small.dtypes)["entity_id"]
    schema = (
        f"entity_a {id_type}, entity_b {id_type}, small_units bigint, is_kth boolean"
    )
    return _repartition_by_slice(salted_lists).mapInArrow(
        partial(contending_units, k=k, lower_only=neighborhood == "lower"), schema
    )


def _entity_search_state(
    bounds: DataFrame, candidates: DataFrame, large: DataFrame, has_hubs: bool
) -> DataFrame:
    """Build one row per entity that belongs to a large block.

    Each row has the entity's large ``blocks``, their total weight, and ``to_reach``, a lower bound on the weight of
    its k-th neighbor.
    """
    kth_weights = candidates.filter("is_kth").groupBy(
        col("entity_a").alias("entity_id")
    )
    kth_weights = kth_weights.agg(
        (F.max("small_units") / weights.WEIGHT_SCALE).alias("kth_weight")
    )
    listed_postings = large.drop("block_size")
    if has_hubs:
        listed_postings = first_per_group(
            listed_postings,
            ["entity_id"],
            [desc("cardinality"), desc("block_id")],
            LISTED_BLOCKS,
        )
    else:
        listed_postings = listed_postings.repartition("entity_id")
    block_lists = listed_postings.groupBy("entity_id").agg(
        sort_array(collect_list(_block_struct())).alias("blocks")
    )
    search_state = block_lists.join(bounds.hint("merge"), "entity_id").join(
        kth_weights.hint("merge"), "entity_id", "left"
    )
    weight_threshold = greatest("sure", "kth_weight").alias("to_reach")
    return search_state.select(
        "entity_id", weight_threshold, "large_total", "large_count", "blocks"
    )


def _block_struct() -> Column:
    return struct("cardinality", "block_id")


def _links_of_hubs(large: DataFrame, entities: Lookup) -> DataFrame:
    """Generate candidate links for the blocks that were truncated from a hub's array.

    A member ``seeks`` in a block if its upper bound there reaches its weight threshold. Such members are linked to
    the hub, and a hub that meets the condition itself is linked to all members. Hubs list their lowest-weight blocks,
    so if a pair shares any unlisted block, its highest-weight shared block is also unlisted.
    """
    upper_bound = (
        least("large_total", col("large_count") / col("cardinality").cast("double"))
        * TOLERANCE_FACTOR
    )
    members = entities.join(large, "entity_id", "block_id", load="large_count").select(
        "block_id",
        "entity_id",
        "block_size",
        (upper_bound >= col("to_reach")).alias("seeks"),
        (_block_struct() < get("blocks", 0)).alias("is_unlisted"),
    )
    members = checkpoint(members)
    counts = count_if("seeks").alias("seekers"), count_if("is_unlisted").alias("hubs")
    blocks = (
        members.groupBy("block_id", "block_size")
        .agg(*counts)
        .filter("seekers > 0 AND hubs > 0")
    )
    members = Lookup(blocks, "block_size").join(
        members.drop("block_size"), "block_id", "entity_id", load="block_size"
    )

    def build_side(condition: str, count_col: str) -> tuple[Column, str]:
        return when(expr(condition), col("entity_id")), count_col

    from_hubs = bipartite_pairs(
        members,
        "block_id",
        build_side("seeks AND is_unlisted", "hubs"),
        build_side("true", "block_size"),
    )
    to_hubs = bipartite_pairs(
        members,
        "block_id",
        build_side("seeks", "seekers"),
        build_side("is_unlisted", "hubs"),
    )
    return from_hubs.union(to_hubs).toDF(*LINK_COLUMNS)


def _split_hub_links(
    links: DataFrame, bounds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``links`` into those with no hub endpoint and those with at least one."""
    hubs = Lookup(
        bounds.filter(col("large_count") > LISTED_BLOCKS).select(
            "entity_id", "large_count"
        )
    )
    joined = hubs.attach_to_ends(links, "left")
    has_hub = coalesce("large_count_a", "large_count_b").isNotNull()
    return joined.filter(~has_hub).select(links.columns), joined.filter(has_hub).select(
        links.columns
    )


def _large_terms_from_lists(
    links: DataFrame, entities: Lookup, hot: DataFrame, k: int
) -> DataFrame:
    """Return the deduplicated top-k candidate links, with weight terms for the large blocks both endpoints list.

    Each link is joined with its partner's block ids and then partitioned by its source entity, so the source's own
    array is shuffled once per slice rather than once per link.
    """
    links = links.withColumnsRenamed({"entity_a": "entity_id", "entity_b": "partner"})
    block_lists = entities.table.selectExpr(
        "entity_id",
        "entity_id AS partner",
        "blocks.block_id AS block_ids",
        "blocks.cardinality AS cardinalities",
    )
    partner_blocks = block_lists.select("partner", "block_ids")
    if entities.is_broadcast:
        links = links.join(broadcast(partner_blocks), "partner", "left")
    else:
        links = salted_join(links, partner_blocks, "partner", "entity_id", "left", hot)
    links = links.withColumn("block_ids", coalesce("block_ids", array()))
    links, source_blocks = salt_sides(
        links,
        block_lists.withColumn("small_units", lit(0)),
        "entity_id",
        "partner",
        hot,
        "slice",
    )
    dtypes = dict(block_lists.dtypes)
    schema = "entity_a {partner}, entity_b {partner}, small_units bigint, cardinalities {cardinalities}".format(
        **dtypes
    )
    partitioned = _repartition_by_slice(
        source_blocks.unionByName(links, allowMissingColumns=True)
    )
    candidates = partitioned.mapInArrow(
        partial(contending_links, k=k, unit=weights.WEIGHT_SCALE), schema
    )
    return candidates.select(
        *PAIR_COLUMNS,
        "small_units",
        weights.build_large_terms(col("cardinalities")).alias("large_terms"),
    )


def _large_terms_from_join(links: DataFrame, large: DataFrame) -> DataFrame:
    """Deduplicate links and add weight terms for all shared large blocks, with no limit on blocks per entity."""
    links = checkpoint(
        links.groupBy(PAIR_COLUMNS).agg(F.max("small_units").alias("small_units"))
    )
    terms = collect_large_terms(
        shared_blocks(links.select(PAIR_COLUMNS), large.drop("block_size"))
    )
    return links.join(terms, PAIR_COLUMNS, "left").withColumn(
        "large_terms", coalesce("large_terms", array())
    )
