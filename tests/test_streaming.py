"""Verify that streaming jobs produce exact results with out-of-order input, a failure and a micro-batch replay."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pairsieve.functions.line_formats import id_list_with_count
from pairsieve.queries import inputs
from pairsieve.sources.outputs import write_table
from pairsieve.sources.tables import stream_table
from pairsieve.sources.text_files import stream_lines
from pairsieve.streaming import blocks, collection
from pairsieve.streaming.job import StreamJob
from tests import expected
from tests.helpers import assert_same_rows, rows, spark_settings, to_tuples
from tests.made_up_tables import FIRST_CHANGE_TIME, write_rows
from tests.plain_tables import InMemoryTables

# Job name -> (input table, job function, whether it bootstraps from the stored blocks, expected result function).
STREAMING_JOBS = {
    "cardinalities": (
        "memberships",
        blocks.track_cardinalities,
        False,
        expected.stream_block_cardinalities,
    ),
    "filtering": (
        "block_lines",
        blocks.filter_arriving_blocks,
        False,
        expected.stream_block_filtering,
    ),
    "floods": (
        "membership_changes",
        blocks.alert_on_floods,
        False,
        expected.stream_block_floods,
    ),
    "index": (
        "membership_changes",
        collection.track_entity_index,
        True,
        expected.stream_entity_index,
    ),
    "neighbors": (
        "membership_changes",
        collection.track_neighbors,
        True,
        expected.stream_candidate_pairs,
    ),
    "overlap": (
        "membership_changes",
        collection.track_overlap_index,
        True,
        expected.stream_overlap_index,
    ),
}


def fail_each_job_once_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Fail each job's second micro-batch after its writes complete, so that Spark replays it on restart."""
    original_for_each_batch = StreamJob.for_each_batch
    batch_calls = []

    def for_each_batch_with_failure(job, stream, handler):
        def handle_then_fail(batch):
            handler(batch)
            batch_calls.append(job.folder)
            if batch_calls.count(job.folder) == 2:
                raise OSError("power cut")

        return original_for_each_batch(job, stream, handle_then_fail)

    patch.setattr(StreamJob, "for_each_batch", for_each_batch_with_failure)


def run_with_a_stop(spark, data_dir: str, folder: Path, name: str):
    table_name, start_job, needs_blocks, _ = STREAMING_JOBS[name]
    input_rows = to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))
    random.Random(1).shuffle(input_rows)

    def write_input_and_run(*parts: int):
        for part in parts:
            write_rows(
                folder / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                input_rows[part::3],
            )
        bootstrap_args = [inputs.live_blocks(spark, data_dir)] if needs_blocks else []
        stream = stream_table(spark, str(folder), table_name, bytes_per_batch=1)
        return start_job(*bootstrap_args, stream, str(folder / "job")).result()

    with pytest.raises(StreamingQueryException, match="power cut"):
        write_input_and_run(0, 1)
    return write_input_and_run(2)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, Path]:
    return {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}


@pytest.fixture(scope="module")
def results(spark, awkward_dir, folders):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        fail_each_job_once_before_commit(patch)
        return {
            name: pool.submit(run_with_a_stop, spark, awkward_dir, folders[name], name)
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_final_table_matches_expected(results, awkward_dir, name):
    result_df = results[name].result()
    if name == "index":
        result_df = result_df.select(
            "entity_id", *id_list_with_count("block_ids", "block_count")
        )
    assert_same_rows(
        rows(result_df), STREAMING_JOBS[name][3](InMemoryTables(awkward_dir))
    )


@pytest.mark.parametrize(
    ("name", "id_column", "rejected"),
    [("filtering", "line_id", 11), ("index", "change_id", 7)],
)
def test_each_rejected_row_is_quarantined_once(
    spark, results, folders, awkward_dir, name, id_column, rejected
):
    results[name].result()
    quarantined_ids = rows(
        spark.read.parquet(f"{folders[name]}/job/quarantine"), id_column
    )
    input_ids = rows(
        spark.read.parquet(f"{awkward_dir}/{STREAMING_JOBS[name][0]}.parquet"),
        id_column,
    )
    assert len(set(quarantined_ids)) == rejected
    assert quarantined_ids == [row for row in input_ids if row in quarantined_ids]


def test_streaming_filter_retracts_block_that_exceeds_size_limit(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = blocks.filter_arriving_blocks(
        stream_lines(spark, str(input_dir)), str(tmp_path / "job"), interval="0 seconds"
    )

    def ingest_file(name: str, text: str) -> list[tuple]:
        (tmp_path / name).write_text(text)
        (input_dir / name).hardlink_to(tmp_path / name)
        job.queries[0].processAllAvailable()
        return rows(job.table.read())

    try:
        assert ingest_file("a.txt", "1 1,2\n2 5\n") == [(1, 1, 1), (1, 2, 1), (2, 5, 0)]
        assert ingest_file("b.txt", "1 3\n2 5,4\n") == [(2, 4, 1), (2, 5, 1)]
    finally:
        job.stop()


def test_malformed_lines_are_quarantined_once_with_line_numbers_after_replay(
    spark, tmp_path, monkeypatch
):
    def write_input_and_run(
        name: str, line_count: int, *bad_line_numbers: int
    ) -> list[tuple]:
        # The malformed lines are synthetic test data.
        lines = (
            f"bad {n}" if n in bad_line_numbers else f"{n} {n},7" if n % 9 else ""
            for n in range(1, line_count + 1)
        )
        (input_dir / name).write_text("\n".join(lines))
        expected_rows.extend(
            (n, f"file:{input_dir}/{name}", f"bad {n}") for n in bad_line_numbers
        )
        with spark_settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "1500",
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            blocks.filter_arriving_blocks(
                stream_lines(spark, str(input_dir)), str(tmp_path / "job")
            ).result()
        quarantined_rows = rows(
            spark.read.parquet(str(quarantine_dir)), "line_id", "file_name", "line_text"
        )
        return [
            (n, file_name.replace("///", "/"), text)
            for n, file_name, text in quarantined_rows
        ]

    def write_then_fail(rejected_df, output_path):
        write_table(rejected_df, output_path)
        raise OSError("power cut")

    input_dir = tmp_path / "inbox"
    quarantine_dir = tmp_path / "job" / "quarantine" / "blocks"
    expected_rows = []
    input_dir.mkdir()
    assert write_input_and_run("clean.txt", 20) == []
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr("pairsieve.streaming.job.write_table", write_then_fail)
        write_input_and_run("long.txt", 600, 1, 170, 171, 400, 600)
    assert write_input_and_run("also clean.txt", 5) == sorted(expected_rows)
    assert sorted(path.name for path in quarantine_dir.glob("batch=*")) == [
        "batch=0",
        "batch=1",
    ]


def test_single_row_batches_do_not_rewrite_snapshot(spark, tmp_path):
    for n in range(20):
        change = (
            n,
            n % 7,
            n % 10,
            ("add", "remove")[n % 3 == 0],
            FIRST_CHANGE_TIME,
            FIRST_CHANGE_TIME,
        )
        write_rows(
            tmp_path / "membership_changes.parquet" / f"{n}.parquet",
            "membership_changes",
            [change],
        )
    write_rows(
        tmp_path / "memberships.parquet",
        "memberships",
        [(n % 7, n % 100) for n in range(300)],
    )
    change_stream = stream_table(
        spark, str(tmp_path), "membership_changes", bytes_per_batch=1
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        job = collection.track_entity_index(
            inputs.live_blocks(spark, str(tmp_path)),
            change_stream,
            str(tmp_path / "job"),
        )
        index_df = job.result()

    is_member = {(n % 100, n % 7): True for n in range(300)} | {
        (n % 10, n % 7): n % 3 > 0 for n in range(20)
    }
    assert rows(index_df.selectExpr("entity_id", "explode(block_ids)")) == sorted(
        filter(is_member.get, is_member)
    )
    version_counts = Counter(
        path.name.split("-")[1] for path in (tmp_path / "job" / "index").iterdir()
    )
    assert (version_counts["snapshot"], version_counts["merge"]) == (1, 20)
    assert len({name.split("/")[-2] for name in index_df.inputFiles()}) <= 4
