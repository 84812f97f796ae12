from __future__ import annotations

import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from pairsieve.sources import folders
from pairsieve.sources.outputs import (
    FINISHED_MARKER,
    OutputDirectory,
    get_sidecar_dir,
    write_table,
)
from pairsieve.sources.text_files import read_lines
from tests.helpers import rows


def test_parquet_reader_sees_only_latest_write(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    write_table(spark.range(5, 7), path)
    assert (
        rows(spark.read.parquet(path))
        == rows(spark.read.parquet(f"{path}/*"))
        == [(5,), (6,)]
    )
    assert rows(spark.read.parquet(f"{get_sidecar_dir(path)}/v000001")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_write_is_not_visible(spark, tmp_path):
    path = tmp_path / "table"
    failing_df = spark.range(4, numPartitions=4).filter(
        assert_true(col("id") < 3, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        write_table(failing_df, str(path))
    assert not path.exists()
    write_table(spark.range(1), str(path))
    with pytest.raises(Exception, match="disk full"):
        write_table(failing_df, str(path))
    assert rows(spark.read.parquet(str(path))) == [(0,)]


def test_retry_recovers_from_interruption_between_renames(spark, tmp_path):
    path = str(tmp_path / "table")
    original_move = OutputDirectory._move

    def interrupt_final_move(output, src, dst):
        if dst == path:
            raise KeyboardInterrupt
        original_move(output, src, dst)

    write_table(spark.range(1), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(OutputDirectory, "_move", interrupt_final_move)
        write_table(spark.range(2), path)
    assert OutputDirectory(spark, path).current() is None
    assert rows(write_table(spark.range(2), path)) == [(0,), (1,)]


class FakeDataFrameWriter:
    """Writes two part files and a _SUCCESS marker without running a Spark job."""

    def __init__(self, content: str):
        self.files = {f"part-{n}-{content}": content for n in range(2)}

    def save(self, path: str) -> None:
        Path(path).mkdir(parents=True)
        for name, content in {**self.files, "_SUCCESS": ""}.items():
            Path(path, name).write_text(content)


def make_object_store_rename(remaining_ops: int):
    """Return a function that simulates a non-atomic object store rename.

    It copies files one at a time, markers first, then deletes the originals. It raises ConnectionError
    once `remaining_ops` copy and delete operations have completed.
    """

    def consume_op() -> None:
        nonlocal remaining_ops
        remaining_ops -= 1
        if remaining_ops < 0:
            raise ConnectionError

    def rename(_, src: str, dst: str) -> None:
        files = sorted(Path(src).iterdir()) if Path(src).is_dir() else [Path(src)]
        for file in files:
            consume_op()
            target = Path(dst) / file.relative_to(src)
            target.parent.mkdir(exist_ok=True)
            shutil.copy(file, target)
        for file in reversed(files):
            consume_op()
            file.unlink()
        if Path(src).is_dir():
            Path(src).rmdir()

    return rename


def test_partial_output_never_appears_complete_with_non_atomic_rename(spark, tmp_path):
    old_writer, new_writer, retry_writer = map(
        FakeDataFrameWriter, ("old", "new", "mended")
    )
    partial_output_count = 0

    def read_part_files(path: Path) -> dict[str, str]:
        return {file.name: file.read_text() for file in path.glob("part-*")}

    for max_ops in count():
        path = tmp_path / str(max_ops)
        output = OutputDirectory(spark, str(path))
        output.publish(old_writer)
        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(folders, "rename", make_object_store_rename(max_ops))
                output.publish(new_writer)
            break
        except ConnectionError:
            if output.current() or (path / "_SUCCESS").exists():
                assert read_part_files(path) in (old_writer.files, new_writer.files)
            elif read_part_files(path):
                partial_output_count += len(read_part_files(path)) == 1
                with pytest.raises(OSError, match="stopped midway"):
                    read_lines(spark, str(path))
        output.publish(retry_writer)
        assert (
            read_part_files(path) == retry_writer.files
            and (path / FINISHED_MARKER).exists()
            and not output.is_changing()
        )
    assert read_part_files(path) == new_writer.files and partial_output_count == 2


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="no earlier output"):
        write_table(spark.range(1), str(tmp_path / target))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]


def test_partitioned_read_ignores_overwritten_versions(spark, tmp_path):
    for day, start in (1, 0), (2, 5), (1, 8):
        write_table(spark.range(start, start + 1), f"{tmp_path}/day={day}")
    assert rows(spark.read.parquet(str(tmp_path))) == [(5, 2), (8, 1)]
