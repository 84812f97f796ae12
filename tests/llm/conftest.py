from __future__ import annotations

import pytest

from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd_corpus") / "documents.parquet")
    with_colliding_columns(documents(spark, EDGE_CASE_DOCUMENTS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_colliding_columns(documents(spark, []))


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")
