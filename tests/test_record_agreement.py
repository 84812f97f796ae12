from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from pairsieve.functions.in_task import compute_record_overlaps
from pairsieve.learning.features import record_agreement
from pairsieve.sources.tables import SCHEMAS, create_small_df
from tests.helpers import get_query_plan, rows


def plain_overlaps(left: str, right: str) -> list[int]:
    counts = []
    for pattern in ("[^|]+", "[a-z0-9]+", "[0-9]+", "(?=([a-z0-9]{3}))"):
        left_tokens, right_tokens = (
            set(re.findall(pattern, text)) for text in (left, right)
        )
        counts += [
            len(left_tokens & right_tokens),
            *sorted([len(left_tokens), len(right_tokens)]),
        ]
    return counts


@pytest.mark.parametrize(
    "lengths", [[], [0], [0, 1, 2, 3, 9, 40] * 50, [5, 600_000, 30, 30]]
)
def test_overlaps_match_set_based_reference(lengths):
    rng = random.Random(1)
    left_texts, right_texts = (
        ["".join(rng.choices("aaz09 |", k=length)) for length in lengths]
        for _ in range(2)
    )
    actual = compute_record_overlaps(
        pa.array(left_texts, pa.string()), pa.array(right_texts, pa.string())
    )
    assert actual.T.tolist() == list(map(plain_overlaps, left_texts, right_texts))


def test_records_are_compared_as_strings(spark):
    # Synthetic test records.
    values_by_entity = {
        1: ["Acme-Mills 12", None, "Ely"],
        2: ["ELY", "acme 12b"],
        3: [],
    }
    profiles = [
        (entity_id, "s", [{"attr_value": value} for value in values])
        for entity_id, values in values_by_entity.items()
    ]
    pairs_df = create_small_df(
        spark, [(1, 2), (1, 3), (1, 4)], "entity_a bigint, entity_b bigint"
    )
    result_df = record_agreement(
        pairs_df, create_small_df(spark, profiles * 2, SCHEMAS["entity_profiles"])
    )
    assert re.search(r"overlaps\(text_a#\d+, text_b", get_query_plan(result_df))
    assert rows(result_df) == [
        (1, 2, 1, 2, 2, 2, 3, 4, 1, 1, 1, 3, 4, 6),
        (1, 3, 0, 0, 2, 0, 0, 4, 0, 0, 1, 0, 0, 6),
    ]
