from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from pairsieve.llm import simhash
from pairsieve.sources.tables import create_small_df
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)


def fingerprint_by_brute_force(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def components_by_brute_force(fingerprints, max_distance=3):
    return connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def test_near_duplicate_groups_match_brute_force(spark):
    words = split_words(generate_text(9, 200))
    edited_rows = [
        (100 + n, " ".join([*words[:n], "EDIT", *words[n + 1 :]]))
        for n in range(0, 200, 5)
    ]
    input_rows = [*EDGE_CASE_DOCUMENTS, *edited_rows]
    fingerprints = [
        (doc_id, fingerprint_by_brute_force(text)) for doc_id, text, *_ in input_rows
    ]
    components = components_by_brute_force({value for _, value in fingerprints})
    assert max(map(len, components.values())) > 5

    expected = []
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        ]
        expected.append(
            (
                doc_id,
                value,
                min((id_ for id_ in ids if id_ is not None), default=None),
                len(ids),
            )
        )
    assert rows(
        simhash.near_duplicate_groups(
            with_colliding_columns(documents(spark, input_rows))
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "limit, joined_bucket, task_bucket",
    [(3, 32, 4096), (3, 3, 40), (1, 3, 40), (4, 32, 4096)],
)
def test_spanning_links_match_brute_force_components(
    spark, monkeypatch, limit, joined_bucket, task_bucket
):
    monkeypatch.setattr(simhash, "JOINED_BUCKET", joined_bucket)
    monkeypatch.setattr(simhash, "TASK_BUCKET", task_bucket)
    rng = random.Random(limit)

    def flip_bits(value, count, positions=range(64)):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(positions, count))
        )

    isolated = [to_signed_int64(rng.getrandbits(64)) for _ in range(150)]
    cluster = [
        flip_bits(isolated[0], rng.randint(1, 7), range(0, 64, 2)) for _ in range(150)
    ]
    neighbors = [
        flip_bits(
            flip_bits(value, 1, range(1, 64, 2)), rng.randint(0, 3), range(0, 64, 2)
        )
        for value in cluster
    ]
    fingerprints = {
        0,
        -1,
        *isolated,
        *(flip_bits(value, 1 + n % 5) for n, value in enumerate(isolated)),
        *cluster,
        *neighbors[:60],
    }

    edges = rows(
        simhash.find_spanning_links(
            create_small_df(spark, zip(fingerprints), "fingerprint bigint"), limit
        )
    )
    assert all(1 <= hamming_distance(*edge) <= limit for edge in edges)
    assert connected_components(fingerprints, edges) == components_by_brute_force(
        fingerprints, limit
    )


def test_dense_bucket_yields_spanning_tree_instead_of_all_pairs():
    members = [sum(1 << bit for bit in bits) for bits in combinations(range(20), 2)]
    assert (
        len(simhash._spanning_forest(members, wildcard=0, max_distance=3))
        == len(members) - 1
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, low_limits):
    result = simhash.drop_near_duplicates(odd_docs).collect()
    assert_colliding_columns_preserved(result, odd_docs)
    expected_indices = [0, 2, 4, 7, 9, 11, 12, 13, 14, 15]
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(
        EDGE_CASE_DOCUMENTS[i][:2] for i in expected_indices
    )


def test_empty_table(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
