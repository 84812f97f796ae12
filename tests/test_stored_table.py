from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pairsieve.operators.skew import KeySet
from pairsieve.sources import stored_table
from pairsieve.sources.stored_table import StoredTable
from pairsieve.sources.tables import create_small_df
from tests.helpers import rows, rows_scanned, spark_settings


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), ["id"])
    table.replace(values(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    return table


def values(spark, *records):
    return create_small_df(spark, records, "id bigint, value string")


def test_merge_upserts_and_deletes_all_rows_for_key(spark, table):
    previous_df = table.read()
    table.merge(
        values(spark, (1, "e"), (4, "f")), delete=values(spark, (1, None), (2, None))
    )
    assert rows(table.read()) == [(1, "e"), (3, "d"), (4, "f")]
    table.merge(values(spark, (2, "g"), (2, "h")), delete=values(spark, (4, None)))
    assert rows(StoredTable(spark, table.path, ["id"]).read()) == [
        (1, "e"),
        (2, "g"),
        (2, "h"),
        (3, "d"),
    ]
    assert rows(previous_df) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]


def list_versions(table) -> list[str]:
    return [path.name.lstrip("v0") for path in sorted(Path(table.path).iterdir())]


def test_compaction_of_small_merges_preserves_deletes(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDED_AT_ONCE", 2)
    table.merge(values(spark, (1, "e"), (4, "f")), delete=values(spark, (3, None)))
    previous_df = table.read()
    table.merge(values(spark), delete=values(spark, (2, None), (4, None)))
    StoredTable(spark, table.path, ["id"]).merge(values(spark, (3, "g")))
    assert list_versions(table) == [
        "1-snapshot",
        "2-merge",
        "3-merge",
        "4-fold-from-2",
        "5-merge",
        "6-fold-from-2",
    ]
    assert {name.split("/")[-2] for name in table.read().inputFiles()} == {
        "v000001-snapshot",
        "v000006-fold-from-2",
    }
    assert rows(table.read()) == [(1, "e"), (3, "g")]
    assert rows(previous_df) == [(1, "e"), (2, "c"), (4, "f")]


def test_snapshot_is_written_when_merges_reach_size_ratio(spark, table, monkeypatch):
    def make_random_df(start, stop, seed):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "id", f"sha2(string(id * {seed}), 256) AS value"
        )

    monkeypatch.setattr(stored_table, "FOLDED_AT_ONCE", 2)
    monkeypatch.setattr(stored_table, "TINY_BYTES", 0)
    table.replace(make_random_df(0, 2000, 1))
    for start, stop in (0, 400), (400, 420), (420, 600):
        table.merge(make_random_df(start, stop, 7))
    assert list_versions(table) == [
        "2-snapshot",
        "3-merge",
        "4-merge",
        "5-merge",
        "6-snapshot",
    ]
    assert rows(table.read()) == rows(
        make_random_df(0, 600, 7).union(make_random_df(600, 2000, 1))
    )


def test_compaction_bounds_merge_count_and_write_amplification():
    rng = random.Random(0)
    sizes = []
    merged_bytes = 0
    rewritten_bytes = 0
    for _ in range(20_000):
        sizes.insert(0, round(10 ** rng.uniform(0, 3)))
        merged_bytes += sizes[0]
        while (
            count := stored_table.count_merges_to_compact(sizes)
        ) >= stored_table.FOLDED_AT_ONCE:
            sizes[:count] = [sum(sizes[:count])]
            rewritten_bytes += sizes[0]
        assert len(sizes) <= 3 + math.log2(merged_bytes)
    assert rewritten_bytes <= merged_bytes * math.log2(20_000)


def test_writer_expires_own_compacted_merges_after_retention_period(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDED_AT_ONCE", 2)
    table.merge(values(spark, (1, "e")))
    StoredTable(spark, table.path, ["id"], keep_folded_seconds=0).merge(
        values(spark, (2, "f"))
    )
    assert list_versions(table) == ["1-snapshot", "2-merge", "4-fold-from-2"]
    assert rows(table.read()) == [(1, "e"), (2, "f"), (3, "d")]


@pytest.mark.parametrize("write", [StoredTable.merge, StoredTable.replace])
def test_failed_write_leaves_table_readable_and_can_be_retried(spark, table, write):
    rows_before = rows(table.read())
    new_df = spark.range(4, numPartitions=4).withColumn("value", lit("z"))
    with pytest.raises(Exception, match="disk full"):
        write(
            table,
            new_df.withColumn(
                "value", when(col("id") == 3, raise_error("disk full")).otherwise("y")
            ),
        )
    assert rows(table.read()) == rows_before
    write(table, new_df)
    assert rows(table.read()) == rows(new_df)


def test_writer_expires_only_own_versions(spark, table):
    second_writer = StoredTable(spark, table.path, ["id"], keep_snapshots=2)
    for value in "xyz":
        second_writer.replace(values(spark, (1, value)))
        second_writer.merge(values(spark, (2, value)))
    assert [int(path.name[1:7]) for path in sorted(Path(table.path).iterdir())] == [
        1,
        4,
        5,
        6,
        7,
    ]
    assert rows(table.read()) == [(1, "z"), (2, "z")]


def test_small_key_lookup_uses_data_skipping(spark, table):
    with spark_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "10"},
    ):
        table.replace(
            spark.range(1000).selectExpr("id * 37 % 1000 AS id", "'a' AS value")
        )
        table.merge(values(spark, (501, "b")))
        table.merge(values(spark, (7, "c")))
    sparse_keys = [*range(6), 500, 501, *range(994, 1000)]
    matched_df = KeySet(
        create_small_df(spark, zip(sparse_keys), "id bigint")
    ).select_from(table.read(), "id", "value")
    assert rows(matched_df) == [
        (key, "b" if key == 501 else "a") for key in sparse_keys
    ]
    assert rows_scanned(matched_df) < 450
    assert (
        rows_scanned(
            KeySet(spark.range(500, 502)).select_from(table.read(), "id", "value")
        )
        < 300
    )
