"""Build the blocking graph: one weighted edge for each pair of entities that share a block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    size,
    sort_array,
    try_sum,
    when,
    xxhash64,
)

from pairsieve.functions import weights
from pairsieve.functions.pairs import PAIR_COLUMNS, explode_endpoints
from pairsieve.functions.tokens import jaccard
from pairsieve.operators.blocks import postings_within_size_limit, small_blocks
from pairsieve.operators.comparisons import (
    SLICE_KEYS,
    TILE_SIDE,
    block_comparisons,
    member_pairs,
    salt_partner_lists,
)
from pairsieve.operators.ordering import with_position
from pairsieve.operators.skew import KeySet, Lookup, hot_keys
from pairsieve.session import checkpoint, checkpoint_counted, checkpoint_with_metrics
from pairsieve.settings import require_choice


def sum_whole_units(comparisons: DataFrame, arithmetic: str = "real") -> DataFrame:
    """Aggregate comparisons into edges when every block contributes a whole number of weight units, as small blocks do."""
    units = F.sum(weights.block_units(col("cardinality"), arithmetic)).alias(
        "weight_units"
    )
    return weights.with_weight(
        comparisons.groupBy(PAIR_COLUMNS).agg(units, F.count("*").alias("shared_count"))
    )


def arcs_weights(comparisons: DataFrame, arithmetic: str = "real") -> DataFrame:
    """Compute ARCS edge weights, the sum of 1/cardinality over shared blocks, for blocks of any size.

    ``shared_count`` is the number of shared blocks. Real arithmetic also returns ``integer_weight``, the weight under
    integer arithmetic, and the terms from which ``with_exact_weight`` derives an exact sort order.

    Pairs are aggregated with a fixed-width buffer. A pair's large cardinalities can be recovered from their count, sum,
    min and max if they are all equal or there are at most three. The rare remaining pairs collect a list in a second
    pass, which recomputes the comparisons but shuffles only the rows of those pairs.
    """
    require_choice("arithmetic", arithmetic)
    if arithmetic == "integer":
        return sum_whole_units(comparisons, arithmetic)
    sums, metrics = checkpoint_with_metrics(
        fixed_width_sums(comparisons), mixed=count_if("is_mixed")
    )
    base_columns = [*PAIR_COLUMNS, "small_units", "shared_count", "integer_weight"]
    edges = sums.filter("NOT is_mixed").select(
        *base_columns, _terms_from_sums().alias("large_terms")
    )
    if metrics["mixed"]:
        mixed_pairs = sums.filter("is_mixed").select(base_columns)
        pair_hash = xxhash64(*PAIR_COLUMNS).alias("pair")
        large_comparisons = comparisons.filter(
            ~weights.is_whole_units(col("cardinality"))
        ).select(*PAIR_COLUMNS, "cardinality", pair_hash)
        terms = collect_large_terms(
            KeySet(mixed_pairs.select(pair_hash)).join(
                large_comparisons, "pair", "cardinality", "left_semi"
            )
        )
        edges = edges.union(checkpoint(mixed_pairs.join(terms, PAIR_COLUMNS)))
    return weights.with_weight_from_terms(edges)


def fixed_width_sums(comparisons: DataFrame) -> DataFrame:
    """Sum each pair's small-block weight units and compute summary statistics of its large cardinalities.

    ``is_mixed`` flags pairs whose large cardinalities cannot be recovered from those statistics.
    """
    cardinality = col("cardinality")
    is_whole = weights.is_whole_units(cardinality)
    large_cardinality = when(~is_whole, cardinality)
    sums = comparisons.groupBy(PAIR_COLUMNS).agg(
        F.sum(when(is_whole, weights.block_units(cardinality)).otherwise(0)).alias(
            "small_units"
        ),
        F.count("*").alias("shared_count"),
        count_if(cardinality == 1).alias("integer_weight"),
        F.count(large_cardinality).alias("large_count"),
        F.min(large_cardinality).alias("least"),
        F.max(large_cardinality).alias("greatest"),
        try_sum(large_cardinality).alias("total"),
    )
    return sums.withColumn(
        "is_mixed",
        expr("NOT least <=> greatest AND (large_count > 3 OR total IS NULL)"),
    )


def _terms_from_sums() -> Column:
    count, least, greatest, total = map(
        col, ("large_count", "least", "greatest", "total")
    )
    first, middle, last = (
        weights.format_large_term(cardinality, lit(1))
        for cardinality in (greatest, total - greatest - least, least)
    )
    return (
        when(least == greatest, array(weights.format_large_term(least, count)))
        .when(count == 2, array(first, last))
        .when(count == 3, array(first, middle, last))
        .otherwise(array())
    )


def collect_large_terms(comparisons: DataFrame) -> DataFrame:
    """Collect each pair's ``large_terms``, pre-aggregated by cardinality to keep the list short even for two hub entities."""
    cardinality_counts = comparisons.groupBy(*PAIR_COLUMNS, "cardinality").count()
    terms = collect_list(weights.format_large_term(col("cardinality"), col("count")))
    return cardinality_counts.groupBy(PAIR_COLUMNS).agg(
        sort_array(terms, asc=False).alias("large_terms")
    )


def with_exact_weight(edges: DataFrame) -> DataFrame:
    """Replace the weight term columns, if present, with columns that sort the weights exactly.

    Only distinct lists of large terms are sent to Python, not the edges. The edges are read twice, so they should be
    materialized, as the output of ``arcs_weights`` is.
    """
    if "large_terms" not in edges.columns:
        return edges
    term_lists = edges.groupBy("large_terms").agg(F.count("*").alias("list_uses"))
    term_sums = Lookup(
        term_lists.withColumn("exact", weights.sum_large_terms(col("large_terms"))),
        "list_uses",
    )
    exact_columns = {
        "weight_units": col("small_units") + col("exact.whole"),
        "weight_rest": col("exact.rest"),
    }
    joined = term_sums.join(edges, "large_terms", edges.columns[1], load="list_uses")
    return joined.withColumns(exact_columns).drop(
        *weights.TERM_COLUMNS, "list_uses", "exact"
    )


def edges_within(
    blocks: DataFrame, max_block_size: int, arithmetic: str = "real"
) -> DataFrame:
    """Build weighted edges from blocks that are already collected into member arrays and within the size limit."""
    comparisons = member_pairs(
        blocks.withColumn("cardinality", weights.block_cardinality(size("entity_ids")))
    )
    return compute_bounded_weights(comparisons, max_block_size, arithmetic)


def compute_bounded_weights(
    comparisons: DataFrame, max_block_size: int, arithmetic: str = "real"
) -> DataFrame:
    """Compute ARCS weights with the cheapest exact method that the block size limit allows."""
    weight_fn = (
        sum_whole_units if max_block_size <= weights.SMALL_BLOCK_SIZE else arcs_weights
    )
    return with_exact_weight(weight_fn(comparisons, arithmetic))


def blocking_graph(
    assignments: DataFrame, max_block_size: int | None, arithmetic: str = "real"
) -> DataFrame:
    """Return the ARCS-weighted edges of the blocks within the size limit, with their ``shared_count``."""
    require_choice("arithmetic", arithmetic)
    if max_block_size is None or max_block_size > TILE_SIDE:
        comparisons = block_comparisons(
            postings_within_size_limit(assignments, max_block_size)
        )
        return with_exact_weight(arcs_weights(comparisons, arithmetic))
    return edges_within(
        small_blocks(assignments, max_block_size), max_block_size, arithmetic
    )


def edges_by_weight(edges: DataFrame) -> DataFrame:
    """Add each edge's ``sort_position`` by descending weight, breaking ties by pair."""
    edges = with_exact_weight(edges)
    return with_position(
        edges, [*weights.weight_desc_order(edges), *PAIR_COLUMNS], "sort_position"
    )


def edge_weight_schemes(
    assignments: DataFrame, max_block_size: int, labelled_pairs: DataFrame | None = None
) -> DataFrame:
    """Return the blocking graph with other weighting schemes in addition to ARCS.

    ``jaccard`` is the Jaccard similarity of the endpoints' block sets. ``enhanced_count`` discounts ``shared_count``
    for endpoints in many blocks, and ``enhanced_jaccard`` discounts ``jaccard`` for endpoints with many edges.
    The result includes each endpoint's ``block_count``, ``edge_count`` and ``best_weight``. If ``labelled_pairs``
    (one row per pair) is given, its columns are attached where the edges are aggregated.
    """
    blocks, total_blocks = checkpoint_counted(
        small_blocks(assignments, max_block_size).filter("size(entity_ids) >= 2")
    )
    if max_block_size <= weights.SMALL_BLOCK_SIZE:
        edges, total_edges = _aggregate_edges_by_entity(blocks, labelled_pairs)
    else:
        edges, total_edges = _aggregate_edges_by_pair(
            blocks, max_block_size, labelled_pairs
        )
    shared_count = col("shared_count")
    similarity = jaccard(shared_count, col("block_count_a"), col("block_count_b"))
    block_idf = log(total_blocks / col("block_count_a")) * log(
        total_blocks / col("block_count_b")
    )
    edge_idf = log(total_edges / col("edge_count_a")) * log(
        total_edges / col("edge_count_b")
    )
    schemes = {
        "jaccard": similarity,
        "enhanced_count": shared_count * block_idf,
        "enhanced_jaccard": similarity * edge_idf,
    }
    return edges.withColumns(schemes)


def _aggregate_edges_by_entity(
    blocks: DataFrame, labelled_pairs: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return the edges of small blocks with statistics for both endpoints, and the edge count.

    Each edge is built in the partition that computes the statistics of its lower-id endpoint, so it is shuffled only
    once, to join those of the other endpoint.
    """
    partner_lists = blocks.select(
        explode("entity_ids").alias("entity_id"),
        col("entity_ids").alias("ids"),
        weights.block_units(weights.block_cardinality(size("entity_ids"))).alias(
            "units"
        ),
    )
    partner_counts = partner_lists.groupBy("entity_id").agg(
        F.sum(size("ids")).alias("count")
    )
    hot_entities, hot_count = checkpoint_counted(hot_keys(partner_counts, "entity_id"))
    is_edge = col("entity_id") != col("entity_b")
    slice_aggs = {
        "block_count": F.max("shared_count"),
        "edge_count": count_if(is_edge),
        "best_weight": F.max(when(is_edge, col("weight_units") / weights.WEIGHT_SCALE)),
    }
    links = _aggregate_links_by_slice(
        partner_lists,
        hot_entities if hot_count else hot_entities.limit(0),
        labelled_pairs,
    )
    links = links.withColumns(
        {
            f"{name}_a": agg.over(Window.partitionBy(SLICE_KEYS))
            for name, agg in slice_aggs.items()
        }
    )
    links, metrics = checkpoint_with_metrics(
        links.filter("entity_id <= entity_b").drop("slice"), edges=count_if(is_edge)
    )

    # In each slice, an entity has a self-link that counts its blocks. A hot entity's statistics span all its slices.
    entity_aggs = F.max("block_count_a"), F.sum("edge_count_a"), F.max("best_weight_a")
    entity_stats = (
        links.filter(~is_edge)
        .groupBy("entity_id")
        .agg(*entity_aggs)
        .toDF("entity_id", *slice_aggs)
    )
    stats_lookup = Lookup(entity_stats, "edge_count")
    edges = links.filter(is_edge)
    if hot_count:
        hot_stats = checkpoint(
            stats_lookup.table.join(broadcast(hot_entities), "entity_id", "left_semi")
        )
        merged_stats = {f"{name}_a": coalesce(name, f"{name}_a") for name in slice_aggs}
        edges = (
            edges.join(broadcast(hot_stats), "entity_id", "left")
            .withColumns(merged_stats)
            .drop(*slice_aggs)
        )
    edges = stats_lookup.join(
        edges.withColumnRenamed("entity_id", "entity_a"),
        "entity_b",
        "entity_a",
        load="edge_count",
    )
    return (
        weights.with_weight(
            edges.withColumnsRenamed({name: f"{name}_b" for name in slice_aggs})
        ),
        metrics["edges"],
    )


def _aggregate_links_by_slice(
    partner_lists: DataFrame, hot_entities: DataFrame, labelled_pairs: DataFrame | None
) -> DataFrame:
    """Sum ``units`` per entity, slice and partner (``entity_b``). Labels are unioned in as partner lists with null units."""
    label_columns = (
        []
        if labelled_pairs is None
        else [name for name in labelled_pairs.columns if name not in PAIR_COLUMNS]
    )
    if label_columns:
        labels = labelled_pairs.select(
            col("entity_a").alias("entity_id"),
            array("entity_b").alias("ids"),
            *label_columns,
        )
        partner_lists = partner_lists.unionByName(labels, allowMissingColumns=True)
    exploded = (
        salt_partner_lists(partner_lists, hot_entities)
        .repartition(*SLICE_KEYS)
        .withColumn("entity_b", explode_outer("ids"))
    )
    links = exploded.groupBy(*SLICE_KEYS, "entity_b").agg(
        F.sum("units").alias("weight_units"),
        F.count("units").alias("shared_count"),
        *(F.first(name, ignorenulls=True).alias(name) for name in label_columns),
    )
    return links.filter("shared_count > 0")


def _aggregate_edges_by_pair(
    blocks: DataFrame, max_block_size: int, labelled_pairs: DataFrame | None
) -> tuple[DataFrame, int]:
    """Like ``_aggregate_edges_by_entity``, but for blocks that may contribute fractional weight units."""
    edges = edges_within(blocks, max_block_size)
    edges, total_edges = checkpoint_counted(
        edges
        if labelled_pairs is None
        else edges.join(labelled_pairs, PAIR_COLUMNS, "left")
    )
    memberships = blocks.select(explode("entity_ids").alias("entity_id"), "block_id")
    entity_stats = (
        edges.select(explode_endpoints(), "weight")
        .unionByName(memberships, allowMissingColumns=True)
        .groupBy("entity_id")
        .agg(
            F.count("block_id").alias("block_count"),
            F.count("weight").alias("edge_count"),
            F.max("weight").alias("best_weight"),
        )
    )
    return (
        Lookup(entity_stats, "edge_count").attach_to_ends(edges, load="edge_count"),
        total_edges,
    )
