"""Queries that run each corpus operator on a full table in a data directory, as functions of ``(spark, data_dir)``.

Results are compact summaries: one row per input row with the operator's decisions, and hashes instead of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from pairsieve.llm.bpe import Vocabulary, decode_tokens, encode_documents
from pairsieve.llm.divergence import audit_sources
from pairsieve.llm.mentions import PII_KINDS
from pairsieve.llm.minhash import minhash_groups
from pairsieve.llm.mixing import Mixture
from pairsieve.llm.neighbors import PartitionIndex
from pairsieve.llm.pii import find_identifiers
from pairsieve.llm.quality import LINE_RULES, assess_documents
from pairsieve.llm.rows import sanitize_text
from pairsieve.llm.sharding import shard_documents
from pairsieve.llm.shingles import MinHash
from pairsieve.llm.simhash import near_duplicate_groups
from pairsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from pairsieve.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from pairsieve.sources.tables import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
QUERY_STRIDE = 50
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, repartitioning small inputs so that all cores are used."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-matched PII span counts and hash, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(items, ",")

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return find_identifiers(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_seed_spans, PII_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("bigint").alias("n_discovered"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter (``held_out``) is excluded from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate nearest neighbors for every 50th embedding, with the index's measured recall and cost."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = PartitionIndex(embeddings, k=5)
    metrics = {
        "measured_recall": index.recall,
        "probes": index.probes,
        "partitions": index.partitions,
    }
    neighbors = index.search(embeddings.filter(col("vec_id") % QUERY_STRIDE == 0))
    return neighbors.withColumns({name: lit(value) for name, value in metrics.items()})


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to models trained on them."""
    classified = classify_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_chance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mixture. Source weights cycle through 5, 2, 1."""
    usage = Mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def with_token_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add SHA-256 hashes of ``token_ids`` and of the decoded text."""
    decoded = decode_tokens("token_ids", vocabulary)
    return encoded.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2(decoded, 256)}
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary()
    encoded = encode_documents(read_documents(spark, data_dir), vocabulary)
    return with_token_digests(encoded, vocabulary).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    failure_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assess_documents(docs).select(
        "doc_id", *metric_cols, "lost_share", *failure_cols
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight byte-balanced shards, with a checksum of the sharded text."""
    return shard_documents(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, return each source's distance to every other source and its 50 most overrepresented terms."""
    return audit_sources(
        read_documents(spark, data_dir), min_documents=30, top_terms=50
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(counts.n, 0) AS own,
           1 + 1000000000::HUGEINT * (own + 5) // sum(own + 5) OVER (PARTITION BY lang, source) AS share,
           1 + 1000000000::HUGEINT * (kept.n + 5) // sum(kept.n + 5) OVER (PARTITION BY lang, source) AS usual
    FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.share - b.share)) AS distance
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
pairs AS (SELECT lang, a.source, b.source AS item FROM groups a JOIN groups b USING (lang) WHERE a.source <> b.source),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL SELECT lang, source, 'term', term, (share - usual)::BIGINT FROM shares WHERE own > 0 AND share > usual)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component (2-word shingle similarity >= 0.8) and whether it is kept."""
    groups = minhash_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=2, min_percent=80)
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_kept, "component_size"
    )
