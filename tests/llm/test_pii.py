"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsieve.llm import queries
from pairsieve.llm.mentions import mentions_in, find_validated_spans, redacted
from pairsieve.llm.pii import BootstrapConfig, find_identifiers, redact_identifiers
from pairsieve.sources.tables import create_small_df
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = (
        2 * digit if index % 2 else digit
        for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"@.+-  (a_1٣\n", "b.c", "x@y.z", "0255", "256", "1.2.", "10.0.0.1"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555 010", "0199"]


def spans_by_brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bootstrap_by_brute_force(texts, config):
    """Return the kind and confidence of each known value, rescoring every pattern from scratch in each iteration."""
    mentions = [mention for text in texts for mention in mentions_in(text)]
    known = {
        mention["value"]: (mention["kind"], 1.0)
        for mention in mentions
        if mention["is_seed"]
    }
    graph = defaultdict(lambda: defaultdict(set))
    for mention in mentions:
        for pattern in mention["patterns"]:
            graph[pattern][mention["value"]].add(mention["kind"])
    while True:
        proposals = defaultdict(list)
        for values, kind in product(graph.values(), REFERENCE_RULES):
            candidates = [value for value, kinds in values.items() if kind in kinds]
            support_scores = [
                known[value][1]
                for value in candidates
                if value in known and known[value][0] == kind
            ]
            unknown = [value for value in candidates if value not in known]
            support = sum(support_scores)
            conflicts = len(values) - len(support_scores) - len(unknown)
            confidence = support / (
                support + conflicts + config.unknown_weight * len(unknown) + 1
            )
            if (
                len(support_scores) >= config.min_support
                and confidence >= config.min_confidence
            ):
                for value in unknown:
                    proposals[value].append((confidence, kind))
        if not proposals:
            return known
        known |= {
            value: max(scored_kinds)[::-1] for value, scored_kinds in proposals.items()
        }


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None, derandomize=True)
def test_rules_match_reference_regexes_and_redaction_removes_all_matches(text):
    assert find_validated_spans(text) == spans_by_brute_force(text)
    assert not spans_by_brute_force(redacted(text, mentions_in(text)))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "@", "a@", "a.", "+1(", "a:", "a at ", "a dot "]
)
def test_long_runs_take_linear_time(unit):
    start_time = time.process_time()
    mentions_in(f"@ 1 :: {unit * 100_000}")
    assert time.process_time() - start_time < 10


def test_patterns_discover_unseen_identifiers_iteratively(spark, low_limits):
    texts = [f"Please ring me on +44 20 7946 00{n:02} today." for n in range(30)]
    texts += [f"Please ring me on 020 7946 01{n:02} today." for n in range(20)]
    texts += [f"Hotline: 020 7946 01{n:02}" for n in range(20)]
    texts += [f"Send mail to user{n}@example.org now." for n in range(8)]
    texts += ["One seed says +44 20 7946 0000 often."] * 10
    expected = {
        "Or ring me on (020) 7946-0999.": [("phone", "(020) 7946-0999")],
        "Send mail to kim [at] example [dot] org please.": [
            ("email", "kim [at] example [dot] org")
        ],
        "Hotline: 555-0199": [("phone", "555-0199")],
        "Order 2024-0001-77 has shipped.": [],
        "One seed says 123 456 789 often.": [],
    }
    docs = documents(spark, enumerate([*texts, *expected]))

    def collect_identifiers(config):
        spans = dict(find_identifiers(docs, config).select("text", "spans").collect())
        return {
            text: [(span.kind, text[span.start : span.end]) for span in spans[text]]
            for text in expected
        }

    assert collect_identifiers(BootstrapConfig()) == expected
    assert collect_identifiers(BootstrapConfig(turns=1)) == expected | {
        "Hotline: 555-0199": []
    }


def test_bootstrap_runs_until_convergence(spark):
    headings = ["Hotline", "Mobile", "Office", "Fax", "Pager", "Desk"]
    groups = [[f"+44 20 7946 00{n:02}" for n in range(20)]]
    groups += [
        [f"020 7946 0{step + 1}{n:02}" for n in range(20)]
        for step in range(len(headings))
    ]
    # Each heading shares one group of numbers with the previous heading, so each needs a separate iteration.
    texts = [
        f"{word}: {number}"
        for step, word in enumerate(headings)
        for number in groups[step] + groups[step + 1]
    ]
    result = find_identifiers(
        documents(spark, enumerate([*texts, "Order: 2024-0001-77"]))
    ).collect()
    assert [row.text for row in result if not row.spans] == ["Order: 2024-0001-77"]


def test_spans_and_confidences_match_brute_force(spark):
    rng = random.Random(3)
    config = BootstrapConfig(min_confidence=0.61, min_support=3)
    values = [f"+44 20 7946 00{n:02}" for n in range(12)] + [
        f"020 7946 01{n:02}" for n in range(30)
    ]
    values += [f"user{n} [at] example [dot] org" for n in range(9)] + [
        f"user{n}@example.org" for n in range(12)
    ]
    # Each heading samples from a window of values that overlaps the next heading's, plus one random value as noise.
    texts = [
        f"{heading}: {value}"
        for step, heading in enumerate(
            ["Hotline", "Mobile", "Office", "Fax", "Pager", "Desk", "Contact", "Mail"]
        )
        for value in [
            *rng.sample(values[6 * step : 6 * step + 21], 15),
            rng.choice(values),
        ]
    ]
    known = bootstrap_by_brute_force(texts, config)
    assert len({confidence for _, confidence in known.values()}) > 3
    expected = [
        (
            doc_id,
            mention["kind"],
            mention["start"],
            mention["end"],
            mention["is_seed"],
            round(confidence, 6),
        )
        for doc_id, text in enumerate(texts)
        for mention in mentions_in(text)
        for kind, confidence in [known.get(mention["value"], (None, None))]
        if kind == mention["kind"]
    ]
    spans_df = find_identifiers(documents(spark, enumerate(texts)), config).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert [
        (*span, round(confidence, 6)) for *span, confidence in rows(spans_df)
    ] == sort_rows(expected)


def test_seed_list_bootstraps_patterns_without_rule_matches(spark):
    numbers = [f"020 7946 01{n:02}" for n in range(8)]
    invalid_seeds = [
        ("phone", None),
        (None, "2024-0001-77"),
        ("order", "2024-0001-77"),
        ("card", "KIM@example.org"),
    ]
    seeds_df = create_small_df(
        spark,
        [("phone", number) for number in numbers * 2] + invalid_seeds,
        "kind string, value string",
    )
    expected = {
        f"Hotline: {number}": "Hotline: [PHONE]" for number in [*numbers, "555-0199"]
    }
    expected["Order 2024-0001-77 went to kim@example.org"] = (
        "Order 2024-0001-77 went to [EMAIL]"
    )
    result = redact_identifiers(documents(spark, enumerate(expected)), listed=seeds_df)
    assert rows(result, "doc_id", "text") == list(enumerate(expected.values()))


def test_span_digests_for_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        spans = spans_by_brute_force(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert rows(queries.personal_data_spans(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_redaction_preserves_other_text_and_columns(odd_docs, no_docs):
    result = redact_identifiers(odd_docs).collect()
    assert_colliding_columns_preserved(result, odd_docs)
    expected = [
        (
            doc_id,
            text
            and text.replace("kim@example.org", "[EMAIL]").replace(
                "+1 (555) 010-0199", "[PHONE]"
            ),
        )
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(expected)
    assert all(row.n_chars == len(row.text) for row in result if row.text)
    assert redact_identifiers(no_docs).isEmpty()
