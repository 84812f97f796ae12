from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pairsieve.llm import neighbors
from pairsieve.llm.neighbors import PartitionIndex
from pairsieve.llm.routing import balanced_partition
from pairsieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, rows
from tests.llm.made_up import with_colliding_columns


def make_embeddings_df(spark, vectors):
    return with_colliding_columns(
        create_small_df(spark, vectors, "vec_id bigint, embedding array<float>")
    )


def make_clustered_vectors(count, dim=12):
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((16, dim))
    return (
        centers[np.arange(count) % 16] + 0.35 * rng.standard_normal((count, dim))
    ).astype(np.float32)


def nearest_by_brute_force(vectors, query, k=5):
    vectors = vectors.astype(float)
    cosines = (
        (vectors * vectors[query]).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[query])
    )
    top_k = [
        int(neighbor)
        for neighbor in np.argsort(-cosines, kind="stable")
        if neighbor != query
    ][:k]
    return [
        (query, rank, neighbor, float(cosines[neighbor]))
        for rank, neighbor in enumerate(top_k, start=1)
    ]


def test_partitions_are_balanced_with_low_edge_cut():
    vectors = make_clustered_vectors(801)
    graph = np.array(
        [
            [row[2] for row in nearest_by_brute_force(vectors, node, 10)]
            for node in range(801)
        ]
    )
    partitions = balanced_partition(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partitions)) == {100, 101}
    assert (partitions[graph] != partitions[:, None]).mean() < 0.1


def test_reaches_target_recall_with_few_probes_despite_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "TILE_ROWS", 200)
    monkeypatch.setattr(neighbors, "TILE_QUERIES", 60)
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PartitionIndex(df, sample_size=600, calibration=200)
    assert index.recall >= 0.97 and index.probes <= index.partitions / 4

    actual = rows(index.search(df.filter("vec_id % 5 = 0")))
    expected = [
        row
        for query in range(0, 1500, 5)
        for row in nearest_by_brute_force(vectors, query)
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {(query, neighbor): score for query, _, neighbor, score in expected}
    hits = [
        (score, scores[query, neighbor])
        for query, _, neighbor, score in actual
        if (query, neighbor) in scores
    ]
    assert len(hits) >= 0.9 * len(expected)
    assert all(score == pytest.approx(exact, abs=1e-14) for score, exact in hits)
    assert [neighbor for query, _, neighbor, _ in actual if query == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_ignores_invalid_rows(spark):
    valid = [[1.0, 0.0], [3e38, 3e38], [1e-44, 1e-44], [-1.0, 0.0]]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = make_embeddings_df(
        spark, [*enumerate(valid + invalid), (0, valid[0]), (None, valid[0])]
    )
    vectors = np.array(valid, np.float32)
    actual = rows(PartitionIndex(df).search(df), "query_id", "vec_id", "score")
    assert_same_rows(
        actual,
        [
            (q, neighbor, s)
            for n in range(4)
            for q, _, neighbor, s in nearest_by_brute_force(vectors, n)
        ],
    )


@pytest.mark.parametrize("tile_rows", [50, neighbors.TILE_ROWS])
def test_only_compares_vectors_of_same_dimension(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(neighbors, "TILE_ROWS", tile_rows)
    groups = {
        0: make_clustered_vectors(120, 8),
        1000: make_clustered_vectors(81, 4),
        2000: make_clustered_vectors(3, 2),
    }
    df = make_embeddings_df(
        spark,
        [
            row
            for offset, vectors in groups.items()
            for row in enumerate(vectors.tolist(), offset)
        ],
    )
    expected = [
        (offset + query, rank, offset + neighbor)
        for offset, vectors in groups.items()
        for query in range(len(vectors))
        for _, rank, neighbor, _ in nearest_by_brute_force(vectors, query)
    ]
    actual = rows(
        PartitionIndex(df, target_recall=1).search(df), "query_id", "rank", "vec_id"
    )
    assert actual == expected


def test_empty_table(spark):
    df = make_embeddings_df(spark, [])
    assert PartitionIndex(df).search(df).isEmpty()


def test_duplicate_vectors_are_not_scored_pairwise(monkeypatch):
    pair_counts, cosines = [], neighbors._cosines
    monkeypatch.setattr(
        neighbors,
        "_cosines",
        lambda left, right: pair_counts.append(len(left)) or cosines(left, right),
    )
    ids = np.random.default_rng(0).permutation(1000)
    tile = pa.table(
        {
            "vec_id": ids,
            "embedding": [[1.0, float(n % 2)] for n in ids],
            "partition": ids * 0,
        }
    )
    actual = neighbors._top_k_in_tile(tile, tile, 3)
    expected = [
        [neighbor for neighbor in range(n % 2, 8, 2) if neighbor != n][:3] for n in ids
    ]
    assert actual["vec_id"].to_numpy().reshape(-1, 3).tolist() == expected
    assert sum(pair_counts) <= 4 * len(ids)
