"""Verify that larger inputs increase the number of tasks rather than the size of each task."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from pairsieve import session
from tests.helpers import rows, spark_settings

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def couples_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("couples")
    memberships_df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id div 2 AS block_id", "id AS entity_id"
    )
    memberships_df.write.option("parquet.block.size", 4096).parquet(
        f"{data_dir}/memberships.parquet"
    )
    return str(data_dir)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 16_000)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in rows(df.groupBy(spark_partition_id()).count())]


def test_sized_session_inherits_caller_conf_without_modifying_it(spark):
    caller_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.myapp.a": "b",
    }
    with spark_settings(spark, caller_conf):
        conf_before = spark.conf.getAll
        sized_session = session.create_sized_session(
            spark, 100 * session.BYTES_PER_TASK
        )
        assert spark.conf.getAll == conf_before
    assert [sized_session.conf.get(key) for key in caller_conf] == [
        str(2**20),
        "Asia/Tokyo",
        "b",
    ]
    assert (
        session.get_shuffle_partitions(sized_session)
        == 100 * session.PARTITIONS_PER_SPLIT
    )
    assert session.create_sized_session(spark, session.BYTES_PER_TASK) is spark


@pytest.fixture(scope="module")
def few_blocks_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset with ten blocks and many profiles and changes, and return its directory."""
    data_dir = tmp_path_factory.mktemp("few_blocks")
    small_df = spark.range(20, numPartitions=1)
    large_df = spark.range(ROW_COUNT, numPartitions=1)
    attrs_expr = "array(named_struct('attr_name', 'name', 'attr_value', concat('firm ', id div 2))) AS attrs"
    timestamp_exprs = (
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' AS {name}"
        for name in ("changed_at", "received_at")
    )
    change_exprs = "id % 10 AS block_id", "id + 20 AS entity_id", "'add' AS change_kind"
    tables = {
        "memberships": small_df.selectExpr("id div 2 AS block_id", "id AS entity_id"),
        "entity_profiles": large_df.selectExpr(
            "id AS entity_id", "concat('source ', id % 2) AS source_name", attrs_expr
        ),
        "membership_changes": large_df.selectExpr(
            "id AS change_id", *change_exprs, *timestamp_exprs
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
