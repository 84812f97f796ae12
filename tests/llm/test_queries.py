"""Check the results and schemas of ``queries`` against Python reference implementations on the smallest dataset."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from pairsieve.llm import bpe, quality, queries
from pairsieve.llm.schedule import Schedule
from tests.helpers import rows
from tests.llm.made_up import split_words
from tests.llm.test_bpe import encode_with_reference
from tests.llm.test_mixing import targets_by_redistribution
from tests.llm.test_neighbors import nearest_by_brute_force
from tests.llm.test_quality import METRIC_COLUMNS, metrics_by_brute_force
from tests.llm.test_simhash import (
    components_by_brute_force,
    fingerprint_by_brute_force,
    to_signed_int64,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def collect_leading_columns(df, schema: str) -> list[tuple]:
    """Assert that the leading columns of ``df`` match ``schema``, then collect those columns."""
    columns = [tuple(column.split()) for column in schema.split(", ")]
    assert df.dtypes[: len(columns)] == columns
    return rows(df, *dict(columns))


def spark_hash(*values: bytes | str | int) -> int:
    """Reproduce Spark's xxhash64, which seeds the hash of each value with the previous hash."""
    seed = 42
    for value in values:
        data = (
            value.to_bytes(8, "little", signed=True)
            if isinstance(value, int)
            else value
        )
        seed = xxhash.xxh64_intdigest(
            data.encode() if isinstance(data, str) else data, seed
        )
    return to_signed_int64(seed)


def test_shard_placements(spark, folder, docs):
    def sort_key(doc):
        return (
            spark_hash(bytes(4), doc["text"]) >> 24,
            spark_hash(bytes(4), doc["doc_id"]) % 2**24,
        )

    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    placements = sorted(
        collect_leading_columns(queries.shard_placements(spark, folder), schema),
        key=lambda row: row[4:6],
    )
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sorted(docs, key=sort_key)}
    assert [row[:4] for row in placements] == [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]

    counts = [sum(row[4] == shard for row in placements) for shard in range(8)]
    assert [row[4:] for row in placements] == [
        (shard, slot, None) for shard in range(8) for slot in range(counts[shard])
    ]
    offsets = np.cumsum([0, *(row[1] for row in placements)])
    for shard, boundary in enumerate(accumulate(counts), start=1):
        deviations = abs(offsets - shard * offsets[-1] / 8)
        assert deviations[boundary] <= max(
            deviations.min(), 0.001 * offsets[-1] / 8, max(np.diff(offsets)) / 2
        )


def test_source_mix(spark, folder, docs):
    def sort_key(doc):
        return spark_hash(
            bytes(4), doc["doc_id"], spark_hash(doc["text"]), doc["source"]
        )

    streams = {source: [] for source in sorted({doc["source"] for doc in docs})}
    for doc in sorted(docs, key=sort_key):
        streams[doc["source"]] += [doc["doc_id"]] * len(split_words(doc["text"]))
    sizes = [len(stream) for stream in streams.values()]
    targets = targets_by_redistribution(
        [w for w, _ in zip(cycle((5, 2, 1)), sizes)], [3 * n for n in sizes], sum(sizes)
    )
    schedule = Schedule(sizes, list(map(round, targets)), 1024, 1024, 0)
    sampled_words = Counter()
    for slot in pa.Table.from_batches(
        map(schedule.slots, range(schedule.shard_count))
    ).to_pylist():
        sampled_words.update(
            list(streams.values())[slot["source_no"]][1024 * slot["block"] :][
                : slot["block_words"]
            ]
        )

    source_stats = dict(zip(streams, zip(sizes, map(float, targets))))
    expected = [
        (
            d["doc_id"],
            len(split_words(d["text"])),
            *source_stats[d["source"]],
            sampled_words[d["doc_id"]],
        )
        for d in docs
    ]
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    assert (
        collect_leading_columns(queries.source_mix(spark, folder), schema) == expected
    )


def test_quality_verdicts(spark, folder, docs):
    def fails_any_rule(line):
        n_separators = len(re.findall(quality.MENU_SEPARATOR, line, re.ASCII))
        is_short = len(line) <= 200
        return (
            n_separators >= 2
            and len(line) <= 30 * (n_separators + 1)
            or is_short
            and re.fullmatch(
                rf"(?i)\W*(?:{'|'.join(quality.NAVIGATION_LABELS)})\W*", line
            )
            or is_short
            and re.search(rf"(?i)\b(?:{'|'.join(quality.BOILERPLATE_PHRASES)})\b", line)
            or not re.search(quality.SENTENCE_END, line[-80:])
            or len("".join(re.findall(quality.NOISE, line))) > 0.1 * len(line)
        )

    def build_expected_row(doc_id, text):
        lines = text.split("\n")
        metrics = metrics_by_brute_force(doc_id, text)
        valid_lines = [
            line
            for n, line in enumerate(lines)
            if not split_words(line) or not (line in lines[:n] or fails_any_rule(line))
        ]
        return *metrics, not metrics[-1] and 2 * len("\n".join(valid_lines)) >= len(
            text
        )

    bigint_fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS[:-1])
    actual = collect_leading_columns(
        queries.quality_verdicts(spark, folder),
        f"{bigint_fields}, base_failed boolean, kept boolean",
    )
    assert actual == [build_expected_row(doc["doc_id"], doc["text"]) for doc in docs]
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_simhash_components(spark, folder, docs):
    fingerprints = {
        doc["doc_id"]: fingerprint_by_brute_force(doc["text"]) for doc in docs
    }
    components = components_by_brute_force(set(fingerprints.values()))
    component_ids = {
        value: min(
            other_id for other_id in fingerprints if fingerprints[other_id] in members
        )
        for value, members in components.items()
    }
    actual = collect_leading_columns(
        queries.simhash_components(spark, folder),
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert actual == [
        (doc_id, f"{value % 2**64:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    ]


def test_token_digests(spark, folder, docs):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )

    def compute_digests(text):
        ids = encode_with_reference(reference_tokenizer, text)
        decoded = reference_tokenizer.decode(
            np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False
        )
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert collect_leading_columns(queries.token_digests(spark, folder), schema) == [
        (d["doc_id"], *compute_digests(d["text"])) for d in docs
    ]


def test_url_verdicts(spark, folder):
    rules = dict.fromkeys(["org/", "com/fr/"], "allow")
    rules |= dict.fromkeys(["example.org/es/", "example.org/en/1", "com/de/"], "block")

    def match_url(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule
            for rule in rules
            if re.match(rf"([^/]*\.)?{re.escape(rule)}", host.lower() + path)
        ]
        return host.lower(), path, max(matching_rules, key=len, default=None)

    pages = pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist()
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    actual = collect_leading_columns(queries.url_verdicts(spark, folder), schema)
    assert [row[:4] for row in actual] == [
        (page["page_id"], *match_url(page["url"])) for page in pages
    ]
    assert all(
        verdict == rules.get(rule, verdict) in ("allow", "block")
        for *_, rule, verdict in actual
    )


def test_nearest_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert table["vec_id"].to_pylist() == list(range(len(vectors)))
    expected = [
        row
        for query_id in range(0, len(vectors), 50)
        for row in nearest_by_brute_force(vectors, query_id)
    ]
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    actual = collect_leading_columns(
        queries.nearest_embeddings(spark, data_dir), schema
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {
        (query_id, vec_id): pytest.approx(score, abs=1e-14)
        for query_id, _, vec_id, score in expected
    }
    assert sum(
        scores.get((query_id, vec_id)) == score for query_id, _, vec_id, score in actual
    ) >= 0.9 * len(expected)
