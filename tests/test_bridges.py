from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from pairsieve.functions.in_task import find_bridges
from pairsieve.operators import clustering
from pairsieve.operators.bridges import weak_links
from pairsieve.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import rows, to_tuples

NODES = strategies.integers(-5, 9)


def as_pairs(links):
    return sorted({(min(link), max(link)) for link in links if link[0] != link[1]})


def find_bridges_locally(pairs):
    cluster_by_entity = brute_force.connected_components(pairs)
    links = sorted((cluster_by_entity[a], a, b) for a, b in pairs)
    batches = pa.table(
        list(map(list, zip(*links))), ["cluster_id", "entity_a", "entity_b"]
    ).to_batches(3)
    return [row for batch in find_bridges(batches) for row in to_tuples(batch)]


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(strategies.tuples(NODES, NODES), max_size=20)
    .map(as_pairs)
    .filter(bool)
)
def test_find_bridges_matches_brute_force(pairs):
    expected = {
        (a, b): (size_a, size_b)
        for a, b, _, size_a, size_b in brute_force.bridges(pairs)
    }
    actual = find_bridges_locally(pairs)
    assert as_pairs(row[:2] for row in actual) == sorted(expected)
    for parent, child, subtree_size in actual:
        assert (
            subtree_size
            == expected[min(parent, child), max(parent, child)][parent < child]
        )


@pytest.mark.parametrize("links_per_task", [30, clustering.LINKS_PER_TASK])
def test_euler_tour_finds_same_bridges_in_large_clusters(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(clustering, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(2)
    chain = rng.sample(range(-50, 50), 32)
    tree = [(100 + n, 100 + rng.randrange(n)) for n in range(1, 30)]
    cycle_edges = [
        (chain[3], chain[9]),
        (chain[8], chain[14]),
        *(rng.sample(range(100, 130), 2) for _ in range(4)),
    ]
    small_clusters = [
        (200, 201),
        (210, 211),
        (211, 212),
        (220, 221),
        (221, 222),
        (220, 222),
        (222, 2**63 - 1),
    ]
    pairs = as_pairs([*pairwise(chain), *tree, *cycle_edges, *small_clusters])
    links_df = create_small_df(
        spark,
        [(*pair, 2.5) for pair in pairs],
        "entity_a bigint, entity_b bigint, weight double",
    )
    expected = [
        (a, b, 2.5, *rest)
        for a, b, *rest in brute_force.bridges(pairs)
        if sum(rest[1:]) >= 3
    ]
    assert rows(weak_links(links_df)) == expected
