from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from pairsieve.llm import mixing
from pairsieve.llm.mixing import Mixture, unpack_documents
from pairsieve.llm.schedule import Schedule, allocate_capped_targets, permute_indexes
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    split_words,
)


def targets_by_redistribution(weights, caps, total):
    capped = set()
    while True:
        remaining = total - sum(caps[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            caps[n] if n in capped else Fraction(remaining * weight, uncapped_weight)
            for n, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                source for source, target in enumerate(targets) if target > caps[source]
            }
        ):
            return targets
        capped |= over_cap


def test_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 7, 50, 2000]) for _ in range(rng.randint(1, 8))]
        args = (
            rng.choices([5, 2, 1], k=len(sizes)),
            [3 * size for size in sizes],
            sum(sizes),
        )
        assert allocate_capped_targets(*args) == targets_by_redistribution(*args)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 65, 1000])
def test_permutations_are_bijective_and_depend_on_key(size):
    first, second = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or first != second != sorted(second)


def test_shards_sample_randomly_and_meet_total_quotas():
    sizes = [100_003, 5000, 0, 7]
    quotas = [60_001, 14_321, 0, 21]
    schedule = Schedule(sizes, quotas, block_words=10, shard_blocks=100, seed=3)
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shard_count))
    ).to_pandas()
    assert slots.groupby("source_no").block_words.sum().to_dict() == {
        0: 60_001,
        1: 14_321,
        3: 21,
    }
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert sorted(slots.shard * 100 + slots.slot) == list(range(len(slots)))
    second_source_counts = slots[slots.source_no == 1].groupby("shard").size()[:-1]
    assert 17 < second_source_counts.mean() < 21 and 2 < second_source_counts.std() < 8


def test_edge_case_documents_meet_targets_regardless_of_partitioning(odd_docs):
    mixture = Mixture(odd_docs, (5, 2, 1), block_words=16, shard_blocks=50)
    usage = mixture.usage().collect()
    doc_sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(row[:3] for row in usage) == sort_rows(doc_sizes)

    sources = ["Zines", "books", "web", "ünïcode", None]
    sizes = [
        sum(size for _, doc_source, size in doc_sizes if doc_source == source)
        for source in sources
    ]
    weights = [weight for weight, _ in zip(cycle((5, 2, 1)), sources)]
    for source, size, target in zip(
        sources,
        sizes,
        targets_by_redistribution(weights, [3 * n for n in sizes], sum(sizes)),
    ):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)
    assert all(0 <= row.taken <= 3 * row.size for row in usage)

    mixed = mixture.documents().collect()
    assert_colliding_columns_preserved(mixed, odd_docs)
    assert sum(len(split_words(row.text)) for row in mixed) == sum(
        row.taken for row in usage
    )
    assert [row.text for row in mixed if row.doc_id == 7] == [
        EDGE_CASE_DOCUMENTS[12][1]
    ] * 3

    repartitioned = Mixture(
        odd_docs.repartition(3), (5, 2, 1), block_words=16, shard_blocks=50
    )
    assert rows(repartitioned.usage()) == sort_rows(map(tuple, usage))


def test_blocks_and_documents_contain_sampled_words(spark, low_limits):
    docs = [
        (n, " ".join(f"{n}:{position}" for position in range(n * 7 % 45)), "abc"[n % 3])
        for n in range(60)
    ]
    mixture = Mixture(
        documents(spark, docs), {"a": 4, "b": 1}, block_words=8, shard_blocks=20
    )
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in split_words(block.text))
    assert word_counts == Counter(
        word for row in mixture.documents().collect() for word in split_words(row.text)
    )
    sampled_counts = {
        row.doc_id: row.taken for row in mixture.usage().collect() if row.taken
    }
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert max(word_counts.values()) == 3 and {block.source for block in blocks} == {
        "a",
        "b",
    }
    assert all(block.n_words == len(split_words(block.text)) <= 8 for block in blocks)
    assert sum(block.n_words < 8 for block in blocks) <= 4
    assert sorted(block.shard * 20 + block.slot for block in blocks) == list(
        range(len(blocks))
    )


def test_does_not_merge_non_adjacent_spans(spark):
    docs_df = documents(spark, [(n, " ".join(map(str, range(200)))) for n in range(3)])
    mixture = Mixture(docs_df, [1], share=0.5, block_words=8, shard_blocks=10)
    spans = {
        (row.doc_id, *map(int, split_words(row.text)))
        for row in mixture.documents().collect()
    }
    assert len(spans) > 6 and all(
        words == list(range(words[0], words[-1] + 1)) for _, *words in spans
    )
    assert not {(doc_id, words[0]) for doc_id, *words in spans} & {
        (row[0], row[-1] + 1) for row in spans
    }

    packed_df = mixture.packed_blocks()
    blocks = packed_df.collect()
    for shard in range(4):
        assert [block.slot for block in blocks if block.shard == shard] == list(
            range(8 if shard == 3 else 10)
        )
    pieces = [piece for block in blocks for piece in block.pieces]
    for piece in pieces:
        assert split_words(piece.document.text) == [
            str(piece.first_word + n) for n in range(piece.n_words)
        ]
        assert piece.document.n_chars == len(piece.document.text) and not piece.is_whole
    assert unpack_documents(packed_df).collect() == [piece.document for piece in pieces]


def test_counts_words_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(mixing, "row_udf", None)
    assert rows(
        Mixture(documents(spark, [(1, "a\x0bb\xa0c ")]), [1]).usage(), "size", "taken"
    ) == [(2, 2)]


def test_empty_table(no_docs):
    mixture = Mixture(no_docs, (5, 2, 1))
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()
