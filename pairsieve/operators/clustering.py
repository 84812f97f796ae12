"""Clustering of entity pairs into connected components. A cluster's id is its smallest entity id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pairsieve.functions.in_task import label_components
from pairsieve.functions.pairs import PAIR_COLUMNS, explode_directions, ordered_pair
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint, checkpoint_counted

LINKS_PER_TASK = 50_000
CLUSTER_COLUMNS = ["entity_id", "cluster_id", "cluster_size"]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``entity_id, cluster_id, cluster_size`` for every entity that appears in a pair.

    Each iteration contracts the graph by labeling every node with the id that has the smallest hash among itself and
    its neighbors. This removes a constant fraction of the nodes regardless of shape or ids, so even a long chain takes
    logarithmically many iterations. A single task finishes the job once at most ``LINKS_PER_TASK`` links remain.
    """
    links, link_count = checkpoint_counted(pairs.select(PAIR_COLUMNS))
    contractions = []
    while link_count > LINKS_PER_TASK:
        label_lookup = Lookup(_choose_labels(links, seed=len(contractions)), "degree")
        contractions.append(label_lookup.table)
        cross_label_links = label_lookup.attach_to_ends(links, load="degree").filter(
            "label_a != label_b"
        )
        links, link_count = checkpoint_counted(
            cross_label_links.select(ordered_pair("label_a", "label_b")).distinct()
        )

    components = checkpoint(components_in_one_task(links))
    if not contractions:
        return components
    labels = components.select("entity_id", col("cluster_id").alias("label"))
    for contraction in reversed(contractions):
        labels = _compose_labels(contraction, labels)
    return clusters_from_labels(labels)


def components_in_one_task(pairs: DataFrame) -> DataFrame:
    """Lazily compute ``connected_components`` in a single task. The input must have at most ``LINKS_PER_TASK`` pairs."""
    schema = ", ".join(f"{name} bigint" for name in CLUSTER_COLUMNS)
    return pairs.select(PAIR_COLUMNS).coalesce(1).mapInArrow(label_components, schema)


def _choose_labels(links: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``label`` for this iteration and its ``degree``."""
    node_hash, neighbor_hash = (
        xxhash64(lit(seed), name) for name in ("node_id", "neighbor_id")
    )
    label = min_by(
        when(node_hash <= neighbor_hash, col("node_id")).otherwise(col("neighbor_id")),
        least(node_hash, neighbor_hash),
    )
    nodes = links.select(explode_directions()).groupBy(
        col("node_id").alias("entity_id")
    )
    return nodes.agg(label.alias("label"), count("*").alias("degree"))


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Compose two ``entity_id, label`` mappings. Labels with no entry in ``next_labels`` are left unchanged."""
    joined = Lookup(next_labels.toDF("label", "next_label")).join(
        labels, "label", "entity_id", "left"
    )
    return joined.select("entity_id", coalesce("next_label", "label").alias("label"))


def clusters_from_labels(labels: DataFrame) -> DataFrame:
    """Group entities with the same ``label`` into clusters."""
    labels = checkpoint(labels)
    clusters = labels.groupBy("label").agg(
        F.min("entity_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = Lookup(clusters, "cluster_size").join(
        labels, "label", "entity_id", load="cluster_size"
    )
    return clustered.select(CLUSTER_COLUMNS)


def with_singletons(clusters: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per distinct ``entity_id`` in ``entities``; unclustered entities become singleton clusters."""
    joined = entities.select("entity_id").distinct().join(clusters, "entity_id", "left")
    return joined.select(
        "entity_id",
        coalesce("cluster_id", "entity_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
