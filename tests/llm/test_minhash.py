from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from pairsieve.llm import minhash, queries
from pairsieve.llm.minhash import drop_minhash_duplicates, minhash_groups
from pairsieve.llm.shingles import MinHash
from pairsieve.llm.stars import star_components
from pairsieve.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    split_words,
)

BIGRAM_MINHASH = MinHash(shingle_words=2)


def get_shingles(text, length):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    } - {()}


def expected_groups(docs, length=2):
    """Return (doc ID, shingle count, component ID, component size) per row, using all-pairs Jaccard similarity."""
    sets = [get_shingles(text, length) for _, text, *_ in docs]
    pairs = (
        (a, b) for a, b in combinations(range(len(docs)), 2) if sets[a] and sets[b]
    )
    components = brute_force.connected_components(
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    )
    labels = [components.get(row, row) for row in range(len(docs))]
    ids = {
        label: [doc[0] for doc, doc_label in zip(docs, labels) if doc_label == label]
        for label in labels
    }
    min_ids = {
        label: min((id_ for id_ in members if id_ is not None), default=None)
        for label, members in ids.items()
    }
    return sort_rows(
        (doc[0], len(shingles), min_ids[label], len(ids[label]))
        for doc, shingles, label in zip(docs, sets, labels)
    )


def apply_random_edits(words, seed, edit_count):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"w{rng.random()}"
    return words


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(
        data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    result_df = queries.minhash_components(spark, str(data_root / "sf0.001"))
    bigint_columns = [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert result_df.dtypes[:4] == [*bigint_columns, ("kept", "boolean")]
    expected = expected_groups([tuple(doc.values()) for doc in docs])
    assert rows(result_df) == [
        (id_, size, min_id, id_ == min_id, count)
        for id_, size, min_id, count in expected
    ]
    assert max(row[3] for row in expected) > 1


def test_groups_clusters_chains_and_pairs_at_threshold(spark, monkeypatch, low_limits):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 8)
    base = [f"b{n}" for n in range(100)]
    chain = [[f"c{n}" for n in range(100)]]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 4))
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 8) for seed in range(80)),
        *chain,
    ]
    texts += [
        list("ABCDEF"),
        list("abcde"),
        list("mnopq"),
        list("mnop"),
        ["one"],
        ["ONE"],
        list("xyx"),
        list("yxy"),
    ]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    expected = expected_groups(docs)
    assert rows(minhash_groups(documents(spark, docs), BIGRAM_MINHASH)) == expected
    assert {1, 2, 26} <= {row[3] for row in expected}


def test_large_cluster_has_bounded_tile_rows_per_document(spark, monkeypatch):
    tile_sizes, map_tiles = [], minhash.map_tiles

    def map_tiles_spy(tiled_df, *args):
        tile_sizes.extend(Counter(rows(tiled_df, "tile")).values())
        return map_tiles(tiled_df, *args)

    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 32)
    monkeypatch.setattr(minhash, "map_tiles", map_tiles_spy)
    base = [f"b{n}" for n in range(80)]
    cluster_df = documents(
        spark, [(n, " ".join(apply_random_edits(base, n, 1))) for n in range(1500)]
    )
    assert set(
        rows(
            minhash_groups(cluster_df, BIGRAM_MINHASH), "component_id", "component_size"
        )
    ) == {(0, 1500)}
    # A tile holds two blocks, and hash partitioning makes block sizes only approximate.
    assert max(tile_sizes) <= 4 * 32 and sum(tile_sizes) <= 6 * 1500


def test_edge_case_documents(odd_docs, no_docs):
    expected = expected_groups(EDGE_CASE_DOCUMENTS, 5)
    assert rows(minhash_groups(odd_docs)) == expected
    deduplicated = drop_minhash_duplicates(odd_docs).collect()
    assert_colliding_columns_preserved(deduplicated, odd_docs)
    assert len(deduplicated) == round(sum(1 / row[3] for row in expected))
    assert minhash_groups(no_docs).isEmpty()


def test_signature_agreement_approximates_jaccard_similarity():
    agreements = []
    for seed in range(200):
        words = [f"{seed}x{n}" for n in range(101)]
        a, b = (
            np.frombuffer(BIGRAM_MINHASH.sketch(" ".join(subset).encode())[2], np.uint8)
            for subset in (words[10:], words[:-10])
        )
        agreements.append((a == b).reshape(BIGRAM_MINHASH.bands, -1))
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.01)
    assert np.mean(np.all(agreements, axis=2)) == pytest.approx(
        0.8**BIGRAM_MINHASH.band_minima, abs=0.02
    )
    assert (
        np.sum(agreements, axis=(1, 2)).min()
        >= BIGRAM_MINHASH._least_agreement
        > 0.6 * 288
    )


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(strategies.text("abC", min_size=1, max_size=12), min_size=1),
    strategies.integers(1, 9),
)
def test_tile_edges_match_brute_force_for_any_step_size(texts, columns_per_step):
    docs = list(enumerate(map(" ".join, texts)))
    tile = pa.table(
        {"node": [id_ for id_, _ in docs], "text": [text.encode() for _, text in docs]}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("pairsieve.llm.shingles.COLUMNS_PER_STEP", columns_per_step)
        edges = BIGRAM_MINHASH.confirmed_stars(tile)
    assert list(zip(*edges.values())) == [
        (id_, min_id) for id_, _, min_id, _ in expected_groups(docs) if id_ != min_id
    ]


def test_similarity_threshold_is_exact_for_long_texts():
    words = [b"w%d" % n for n in range(200_001)]
    texts = words, words[:160_001], words[-160_000:]
    edges = BIGRAM_MINHASH.confirmed_stars(
        pa.table({"node": [1, 2, 3], "text": list(map(b" ".join, texts))})
    )
    assert list(zip(*edges.values())) == [(2, 1)]


def test_sketch_ignores_case_and_whitespace():
    text = generate_text(1, 50)
    assert BIGRAM_MINHASH.sketch(text.encode()) == BIGRAM_MINHASH.sketch(
        f" {text.upper()} ".replace(" ", "\t ").encode()
    )


def test_star_components_handles_chains_hubs_and_cycles(spark):
    chain = random.Random(1).sample(range(-300, 300), 400)
    edges = [
        *pairwise(chain),
        *((1000, 1000 + n) for n in range(-50, 50)),
        (7000, 7001),
        (7001, 7000),
    ]
    expected = [
        (node, root)
        for node, root in brute_force.connected_components(edges).items()
        if node != root
    ]
    assert rows(
        star_components(create_small_df(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "wrong",
    [{"shingle_words": 0}, {"min_percent": 0}, {"min_percent": 101}, {"bands": 0}],
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match="must be"):
        MinHash(**wrong)
