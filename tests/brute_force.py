"""Brute-force reference implementations in plain Python, using exact fractions and ignoring performance."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from math import comb
from pathlib import Path

import pyarrow.parquet as pq

Blocks = Mapping[int, set[int]]
Pair = tuple[int, int]


def load_blocks(data_dir: Path | str) -> dict[int, set[int]]:
    blocks = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/memberships.parquet").drop_null().to_pylist():
        blocks[row["block_id"]].add(row["entity_id"])
    return blocks


def load_pair_labels(data_dir: Path | str) -> dict[Pair, bool]:
    labels = (
        pq.read_table(f"{data_dir}/match_labels.parquet")
        .drop_null()
        .sort_by("label_id")
        .to_pylist()
    )
    labeled_pairs = (
        (tuple(sorted((row["left_id"], row["right_id"]))), row["is_match"])
        for row in labels
    )
    return {(a, b): is_match for (a, b), is_match in labeled_pairs if a != b}


def entities(blocks: Blocks) -> set[int]:
    return set().union(*blocks.values())


def edges(
    blocks: Blocks,
    max_size: int | None = None,
    integer: bool = False,
    stated: Mapping[int, int] | None = None,
) -> dict[Pair, Fraction]:
    weights = defaultdict(Fraction)
    for block_id, members in blocks.items():
        if max_size is None or len(members) <= max_size:
            cardinality = stated[block_id] if stated else comb(len(members), 2)
            for pair in combinations(sorted(members), 2):
                weights[pair] += (
                    1 // cardinality if integer else Fraction(1, cardinality)
                )
    return dict(weights)


def neighbors(
    weights: Mapping[Pair, Fraction], k: int, lower: bool = False
) -> list[tuple]:
    adjacency = defaultdict(list)
    for (a, b), weight in weights.items():
        adjacency[b].append((-weight, a))
        if not lower:
            adjacency[a].append((-weight, b))
    return [
        (node, neighbor, float(-weight), rank)
        for node, candidates in adjacency.items()
        for rank, (weight, neighbor) in enumerate(sorted(candidates)[:k], start=1)
    ]


def connected_components(pairs: Iterable[Pair]) -> dict[int, int]:
    """Map each entity in ``pairs`` to the smallest id in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in pairs:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {entity: min(component) for entity, component in components.items()}


def bridges(pairs: Iterable[Pair]) -> list[tuple]:
    """Return each bridge edge with its cluster id and the size of each endpoint's component once it is removed."""
    pairs, results = sorted(pairs), []
    cluster_of = connected_components(pairs)
    for a, b in pairs:
        component_of = connected_components(
            [
                (a, a),
                (b, b),
                *(
                    p
                    for p in pairs
                    if cluster_of[p[0]] == cluster_of[a] and p != (a, b)
                ),
            ]
        )
        if component_of[a] != component_of[b]:
            sizes = Counter(component_of.values())
            results.append(
                (a, b, cluster_of[a], sizes[component_of[a]], sizes[component_of[b]])
            )
    return results


def with_cluster_sizes(cluster_of: Mapping[int, int]) -> list[tuple]:
    sizes = Counter(cluster_of.values())
    return sorted(
        (entity, cluster, sizes[cluster]) for entity, cluster in cluster_of.items()
    )


def greedy_matching(weights: Mapping[Pair, Fraction]) -> list[tuple]:
    matched, accepted = set(), []
    for pair in sorted(weights, key=lambda pair: (-weights[pair], pair)):
        if matched.isdisjoint(pair):
            matched.update(pair)
            accepted.append((*pair, float(weights[pair])))
    return accepted


def assign_centers(entity_ids: Iterable[int], pairs: Iterable[Pair]) -> dict[int, int]:
    pairs, centers, center_of = set(pairs), [], {}
    for entity in sorted(entity_ids):
        center_of[entity] = next(
            (center for center in centers if (center, entity) in pairs), entity
        )
        if center_of[entity] == entity:
            centers.append(entity)
    return center_of


def merge_until_converged(
    blocks: Blocks, max_size: int, min_weight: int
) -> dict[int, int]:
    cluster_of = {entity: entity for entity in entities(blocks)}
    while True:
        cluster_blocks = {
            block_id: {cluster_of[entity] for entity in members}
            for block_id, members in blocks.items()
        }
        merges = connected_components(
            pair
            for pair, weight in edges(cluster_blocks, max_size).items()
            if weight >= min_weight
        )
        if not merges:
            return cluster_of
        cluster_of = {
            entity: merges.get(cluster, cluster)
            for entity, cluster in cluster_of.items()
        }


def fit_isotonic(match_counts: list[int], label_counts: list[int]) -> list[float]:
    """Fit a weighted isotonic regression using the max-min formula."""
    indices = range(len(match_counts))
    mean = {
        (i, j): Fraction(sum(match_counts[i : j + 1]), sum(label_counts[i : j + 1]))
        for i in indices
        for j in indices[i:]
    }
    return [
        float(max(min(mean[i, j] for j in indices[idx:]) for i in indices[: idx + 1]))
        for idx in indices
    ]
