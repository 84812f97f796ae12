"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Null text is treated as empty, long text is not truncated, ids
may be null or duplicated, and empty input produces empty output. See each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsieve.llm.bpe import Vocabulary, encode_documents
from pairsieve.llm.mixing import Mixture, unpack_documents
from pairsieve.llm.pii import redact_identifiers
from pairsieve.llm.quality import clean_documents
from pairsieve.llm.queries import SOURCE_WEIGHTS, with_token_digests
from pairsieve.llm.simhash import drop_near_duplicates
from pairsieve.session import new_scratch_path
from pairsieve.sources.outputs import OutputDirectory, write_table
from pairsieve.sources.tables import repartition_small_scan, hash_file_listing

PACKED_BLOCKS = "packed_blocks"


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one copy of identical rows."""
    return drop_near_duplicates(
        repartition_small_scan(docs, "doc_id"), shingle_words=3, max_distance=3
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped."""
    return redact_identifiers(repartition_small_scan(docs, "doc_id"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, blocks_path: str | None = None
) -> DataFrame:
    """Mix sources with cycling weights 5, 2, 1 and write the packed blocks, with shard and slot, to ``blocks_path``.

    Returns the blocks' segments in sampling order. Each segment is a contiguous span of one document, so a document may
    appear up to three times, in parts, or not at all. The stored blocks record each segment's position in its document.
    """
    blocks = Mixture(
        repartition_small_scan(docs, "doc_id"), SOURCE_WEIGHTS
    ).packed_blocks()
    return unpack_documents(
        write_table(blocks, blocks_path or new_scratch_path(spark, PACKED_BLOCKS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for each row, with hashes of the token ids and of the decoded text."""
    vocabulary = Vocabulary()
    return with_token_digests(
        encode_documents(repartition_small_scan(docs, "doc_id"), vocabulary), vocabulary
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_copies),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a directory named after it under ``output`` (by default a new directory in
    ``spark.checkpoint.dir``), which the next stage reads. Packed blocks are written alongside, to ``PACKED_BLOCKS``.
    Stages that already completed on the same input files are skipped, so repeating the call resumes an interrupted run.
    """
    output = output or new_scratch_path(spark, "corpus")
    input_path = f"{sf_dir}/documents.parquet"
    extra_args = {mix_sources: [f"{output}/{PACKED_BLOCKS}"]}
    for name, stage in STAGES:
        target = OutputDirectory(
            spark, f"{output}/{name}", label=hash_file_listing(spark, input_path)
        )
        existing = target.current()
        if not existing or existing.label != target.label:
            write_table(
                stage(
                    spark,
                    spark.read.parquet(input_path),
                    sf_dir,
                    *extra_args.get(stage, ()),
                ),
                target,
            )
        input_path = target.path
    return spark.read.parquet(input_path)
