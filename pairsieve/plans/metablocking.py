"""Stages 1 to 3 as DataFrame transformations, separate or fused. Stage 4 is ``operators.overlap.overlap_report``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairsieve.functions.weights import SMALL_BLOCK_SIZE
from pairsieve.operators.blocks import postings_within_size_limit, with_block_size
from pairsieve.operators.index import enrich_blocks, enriched_postings, entity_index
from pairsieve.operators.neighbor_search import strongest_neighbors
from pairsieve.operators.pruning import orient_edges, top_k_neighbors
from pairsieve.operators.weighting import blocking_graph
from pairsieve.settings import STANDARD, Settings

NEIGHBOR_COLUMNS = ["node_id", "neighbor_id", "weight", "rank"]


def block_filtering(assignments: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Stage 1: build the entity index of the blocks that pass the size filter. Entities left without blocks are dropped."""
    return entity_index(
        postings_within_size_limit(assignments, settings.max_block_size)
    )


def comparison_preprocessing(index: DataFrame) -> DataFrame:
    """Stage 2: build enriched blocks from an entity index, dropping blocks that produce no comparisons."""
    filtered_index = index.withColumn(
        "blocks", F.filter("blocks", lambda block: block["cardinality"] >= 1)
    )
    return enrich_blocks(filtered_index)


def node_pruning(
    enriched_blocks: DataFrame, settings: Settings = STANDARD
) -> DataFrame:
    """Stage 3: return each entity's top-k neighbors by weight. Supports blocks of any size."""
    return strongest_neighbors(
        enriched_postings(enriched_blocks),
        settings.k,
        settings.arithmetic,
        settings.neighborhood,
    )


def candidate_pairs(assignments: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Return the same neighbors as stages 1 to 3, without building the nested intermediate results.

    With a small block size limit, this is a single lazy plan with three shuffles: by block, by pair and by node.
    """
    max_block_size = settings.max_block_size
    if max_block_size is not None and max_block_size <= SMALL_BLOCK_SIZE:
        edges = blocking_graph(assignments, max_block_size, settings.arithmetic)
        return top_k_neighbors(
            orient_edges(edges, settings.neighborhood), settings.k
        ).select(NEIGHBOR_COLUMNS)
    postings = with_block_size(assignments)
    if max_block_size is not None:
        postings = postings.filter(col("block_size") <= max_block_size)
    return strongest_neighbors(
        postings, settings.k, settings.arithmetic, settings.neighborhood
    )
