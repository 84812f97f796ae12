"""All documents and personal data in these tests are synthetic."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    extra_rows = [
        (20, generate_text(20, 3000), "web"),
        (21, f"{generate_text(20, 3000)} Edited.", "news"),
        (22, f"{generate_text(22, 40)}\nAll rights reserved.", "news"),
        (23, "BUY!!! NOW!!! " * 30, "news"),
    ]
    docs = with_colliding_columns(documents(spark, [*EDGE_CASE_DOCUMENTS, *extra_rows]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for output in stage_outputs:
        assert_colliding_columns_preserved(output, docs)

    cleaned, deduplicated, redacted, mixed = stage_outputs
    assert {row.doc_id for row in cleaned} == {
        None,
        -(2**63),
        1,
        2,
        7,
        20,
        21,
        22,
    } and len(cleaned) == 12
    assert {row.doc_id for row in deduplicated} == {
        None,
        -(2**63),
        1,
        7,
        20,
        22,
    } and len(deduplicated) == len(redacted) == 8
    assert not any(
        removed in row.text
        for row in mixed
        for removed in ("kim@", "010-0199", "rights reserved")
    )
    assert sum(len(split_words(row.text)) for row in mixed) == sum(
        len(split_words(row.text)) for row in redacted
    )
    assert sum(row.doc_id == 22 for row in mixed) == 3
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == sort_rows(digests)

    blocks = (
        spark.read.parquet(f"{tmp_path}/out/{corpus_pipeline.PACKED_BLOCKS}")
        .orderBy("shard", "slot")
        .collect()
    )
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    assert all(
        block.n_words == sum(piece.n_words for piece in block.pieces) <= 1024
        for block in blocks
    )
    assert [piece.document for block in blocks for piece in block.pieces] == mixed


def test_resumes_after_failure_and_restarts_on_new_input(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise OSError("power cut")
            return docs

        return name, apply

    def run_pipeline():
        return rows(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    documents(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(OSError, match="power cut"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [(1,)] and started_stages == [
        "first",
        "second",
        "second",
    ]
    documents(spark, [(2, "b")]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run_pipeline() == [(1,), (2,)]


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
