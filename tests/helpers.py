"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pairsieve.functions import weights
from pairsieve.operators import (
    clustering,
    comparisons,
    greedy,
    group_search,
    neighbor_search,
    redundancy,
    skew,
)
from pairsieve.sources import sorted_files
from pairsieve.sources.tables import SCHEMAS, create_small_df
from pairsieve.sources.text_files import read_lines

LOW_LIMITS = {
    weights: {"LARGEST_NARROW_SIZE": 50},
    skew: {"ROWS_PER_SLICE": 10, "MAX_BROADCAST_ROWS": 5},
    comparisons: {"TILE_SIDE": 7, "CARRIED_BLOCKS": 4},
    clustering: {"LINKS_PER_TASK": 20},
    greedy: {"FIRST_RANGE_EDGES": 10},
    group_search: {"FEW_SEEKERS": 2},
    neighbor_search: {"FEW_PAIRS": 0, "FEW_PAIRS_PER_POSTING": 0, "LISTED_BLOCKS": 3},
    redundancy: {"PAIRED_BLOCK_SIZE": 6, "LONGEST_SIGNATURE": 2},
}


@contextmanager
def lowered_limits() -> Iterator[None]:
    """Lower the size thresholds so that a few dozen rows exercise the code paths for large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        for module, limits in LOW_LIMITS.items():
            for name, value in limits.items():
                patch.setattr(module, name, value)
        yield


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_files(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Limit output files to ``row_count`` rows and enable file pruning regardless of the file count."""
    with pytest.MonkeyPatch.context() as patch, spark_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": row_count}
    ):
        patch.setattr(sorted_files, "FEW_FILES", 0)
        yield


def make_blocks(*members: Iterable[int]) -> dict[int, set[int]]:
    """Map sequential block IDs, starting at 1, to the given sets of entity IDs."""
    return {
        block_id: set(entities) for block_id, entities in enumerate(members, start=1)
    }


def make_assignments_df(
    spark: SparkSession, blocks: Mapping[int, Iterable[int]]
) -> DataFrame:
    pairs = [
        (block_id, entity) for block_id, members in blocks.items() for entity in members
    ]
    return create_small_df(spark, pairs, SCHEMAS["memberships"])


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in frame.select(*(columns or ["*"])).collect())


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def rows_scanned(frame: DataFrame) -> int:
    """Execute ``frame`` and return the number of rows its scans read, before filtering."""
    with spark_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        frame = frame.select("*")
        frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def count_shuffled_rows(frame: DataFrame) -> int:
    """Execute ``frame`` and count the shuffled rows, with automatic broadcast joins disabled to mimic large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(frame.sparkSession, settings):
        frame = frame.select("*")
        frame.collect()

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(frame._jdf.queryExecution().executedPlan())


def read_sorted_lines(spark: SparkSession, path: Path | str) -> list[str]:
    return sorted(row.line_text for row in read_lines(spark, str(path)).collect())


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows, comparing float values last because they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-11)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: Path | str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(to_tuples(result), to_tuples(expected))
