from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import col, split

from pairsieve.llm import divergence, queries
from pairsieve.llm.divergence import audit_sources
from pairsieve.llm.terms import (
    _generate_term_lists,
    build_vocabulary_term_lists,
    tokenized,
)
from pairsieve.sources.tables import create_small_df
from tests.helpers import assert_matches_sql, rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, generate_text, with_colliding_columns

SCHEMA = "lang string, source string, text string"


def expected_audit(docs, min_documents, top_terms):
    """Compute the expected audit rows using a dense term distribution for each (lang, source) group."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    expected = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline = compute_distribution(sum(sources.values(), Counter()), vocab)
        distributions = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum(abs(p[term] - q[term]) for term in vocab)
                for other, q in distributions.items()
                if other != source
            }
            terms = {
                term: p[term] - baseline[term]
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            }
            for part, values, limit in ("pair", pairs, None), (
                "term",
                terms,
                top_terms,
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                expected += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(expected)


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.source_divergence(spark, data_dir).toArrow()
    assert set(result["part"].to_pylist()) == {"pair", "term"}
    assert_matches_sql(result, data_dir, queries.SOURCE_DIVERGENCE_SQL)


def test_edge_case_documents_across_multiple_tiles(spark, monkeypatch, low_limits):
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "TILE_TERMS", 16)
    monkeypatch.setattr(divergence, "PENDING_ENTRIES", 50)
    docs = [("en", f"s{n % 9}", generate_text(n, 30)) for n in range(40)]
    docs += [
        (lang, source, text)
        for _, text, source in EDGE_CASE_DOCUMENTS
        for lang in (None, "")
    ]
    docs += [
        ("tied", source, "Éa éA\0b_c\x7fz\N{GRINNING FACE} z￿") for source in "aab"
    ]
    docs += [("tied", "c", "x y")] * 2 + [
        ("tied", "mute", "12 34"),
        ("tied", "￿", None),
        ("tied", "😀", ""),
    ]
    docs += [("rare", "a", "p"), ("rare", "b", "q"), ("lone", "a", "r")]
    audit_df = audit_sources(
        with_colliding_columns(create_small_df(spark, docs, SCHEMA)),
        min_documents=2,
        top_terms=7,
    )
    assert rows(audit_df) == expected_audit(docs, 2, 7)


@pytest.mark.parametrize("pending_terms", [40, 10**6])
def test_term_lists_cap_document_frequency_at_min_df(spark, monkeypatch, pending_terms):
    monkeypatch.setattr("pairsieve.llm.terms.PENDING_TERMS", pending_terms)
    texts = [*(generate_text(n, 30).encode() for n in range(50)), b"", b"12"]
    table = pa.table({"lang_no": [0, 1] * 26, "group_no": [0] * 52, "text": texts})
    task_outputs = (
        tokenized(table.slice(offset, 20).to_batches(7), pools=5)
        for offset in (0, 20, 40)
    )
    tokenized_df = spark.createDataFrame(
        pa.concat_tables(map(pa.Table.from_batches, task_outputs))
    )
    vectorizer = CountVectorizer(minDF=3, inputCol="terms", outputCol="vector")
    for lang_no in 0, 1:
        lang_df = tokenized_df.filter(col("lang_no") == lang_no)
        docs_df = lang_df.filter("text != ''").select(split("text", " ").alias("terms"))
        term_lists_df = build_vocabulary_term_lists(lang_df, 3)
        doc_freqs = Counter(
            term for [terms] in docs_df.collect() for term in set(terms)
        )
        list_freqs = Counter(
            term for [terms] in term_lists_df.collect() for term in set(terms)
        )
        assert (
            list_freqs
            == {term: min(count, 3) for term, count in doc_freqs.items()}
            != doc_freqs
        )
        assert sorted(vectorizer.fit(term_lists_df).vocabulary) == sorted(
            vectorizer.fit(docs_df).vocabulary
        )


def test_pool_exceeding_task_buffer_yields_same_vocabulary(monkeypatch):
    monkeypatch.setattr("pairsieve.llm.terms.PENDING_TERMS", 100)
    texts = [generate_text(n, 30).encode() for n in range(60)] + [b""]
    table = pa.table({"lang_no": [0] * 61, "group_no": [0] * 61, "text": texts})
    tokens = pa.Table.from_batches(tokenized(table.to_batches(7), pools=1))
    term_lists = pa.Table.from_batches(
        _generate_term_lists(tokens.filter(tokens["pool"].is_valid()).to_batches(1), 3)
    )
    list_freqs = Counter(
        term for terms in term_lists["terms"].to_pylist() for term in set(terms)
    )
    doc_freqs = Counter(
        term
        for text in texts
        for term in set(re.findall("[a-z]+", text.decode().lower()))
    )
    assert max(list_freqs.values()) > 3
    assert {term: min(count, 3) for term, count in list_freqs.items()} == {
        t: min(n, 3) for t, n in doc_freqs.items()
    }


def test_keeps_term_whose_document_frequency_exceeds_32_bits():
    batch = pa.record_batch(
        {"held": ["the rare"], "holders": [struct.pack("<2I", 2**31, 1)]}
    )
    term_lists = pa.Table.from_batches(_generate_term_lists([batch, batch], 3))
    assert Counter(
        term for terms in term_lists["terms"].to_pylist() for term in terms
    ) == {"the": 3, "rare": 2}


def test_empty_vocabulary_and_empty_table(spark, no_docs):
    docs = [("en", "a", "word"), ("en", "b", "word")]
    assert (
        rows(audit_sources(create_small_df(spark, docs, SCHEMA)))
        == expected_audit(docs, 30, 50)
        != []
    )
    assert audit_sources(no_docs).isEmpty()


def test_scaled_frequency_is_exact_when_product_exceeds_bigint(spark):
    count = 10**15 + 1
    total = 3 * 10**15 + 8
    vocab_size = 2
    counts_df = create_small_df(
        spark, [(count, total, vocab_size)], "count bigint, total bigint, terms bigint"
    )
    assert rows(counts_df.select(divergence._scaled_frequency(col("count")))) == [
        (1 + 10**9 * (count + 5) // (total + 10),)
    ]


def test_oversized_vocabulary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_VOCABULARY", 2)
    with pytest.raises(ValueError, match="raise min_documents"):
        audit_sources(
            create_small_df(spark, [("en", "a", "x y z")], SCHEMA), min_documents=1
        )
