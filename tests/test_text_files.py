"""Tests for reading and writing the text formats. All malformed lines are synthetic test data."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException, PySparkException

from pairsieve.functions import line_formats
from pairsieve.plans import exchange, file_stages
from pairsieve.plans.file_stages import quarantine_folder
from pairsieve.sources import screening, text_files
from pairsieve.sources.screening import MalformedLineHandler, MalformedLineError
from pairsieve.sources.tables import SCHEMAS, create_small_df
from tests.helpers import make_assignments_df, read_sorted_lines, rows, spark_settings

FORMATS = {
    "blocks": (text_files.read_blocks, text_files.write_blocks),
    "index": (text_files.read_entity_index, text_files.write_entity_index),
    "enriched": (text_files.read_enriched_blocks, text_files.write_enriched_blocks),
    "neighbors": (text_files.read_neighbors, text_files.write_neighbors),
}
MANY_IDS = range(20_000)
VALID_LINES = {
    "blocks": [
        "0 999999999999999999",
        "40 12,7,305",
        "1 " + ",".join(map(str, MANY_IDS)),
    ],
    "index": [
        "(12,(40,3)#(9,0))",
        "(1," + "#".join(f"({n},1)" for n in MANY_IDS) + ")",
    ],
    "enriched": [
        "(9,(12,(40,3)#(9,1))||(88,(9,1)))",
        "(1," + "||".join(f"({n},(1,5))" for n in MANY_IDS) + ")",
    ],
    "neighbors": [
        "((12,(88,8.5E-4)),(7,1.0E10)))",
        "((3,(3,0.0)))",
        "((1," + ",".join(f"({n},0.5))" for n in MANY_IDS) + ")",
    ],
}
MALFORMED_LINES = {
    "blocks": [
        "7",
        "7 ",
        "7 a,b",
        "7  1",
        "7\t1",
        "7 1,",
        "7 -1",
        "7 1 2",
        "7 1234567890123456789",
    ],
    "index": ["(1,)", "(1,(2,3)", "(1,(2,3)) ", "(1,(2,3)#)", "(1,(2,3))(1,(2,3))"],
    "enriched": ["(9,(12,(9,1))|(88,(9,1)))", "(9,(12,(9,1))||)", "(12,(9,1))"],
    "neighbors": [
        "((1,(2,1.0))",
        "((1,(2,1)))",
        "((1,(2,1.0E100)))",
        "((1,(2,1.0e3)))",
        "((1,(2,1.0),(3,1.0)))",
    ],
}


@pytest.mark.parametrize("kind", FORMATS)
def test_valid_lines_round_trip_and_malformed_lines_are_quarantined(
    spark, tmp_path, kind
):
    read, write = FORMATS[kind]
    input_path = tmp_path / "in.txt"
    input_path.write_bytes(
        "\r\n".join(["", *MALFORMED_LINES[kind], "  ", *VALID_LINES[kind]]).encode()
    )
    with MalformedLineHandler(str(tmp_path / "bad")) as handler:
        write(
            read(spark, str(input_path), handler).repartition(3), str(tmp_path / "out")
        )
    assert read_sorted_lines(spark, tmp_path / "out") == sorted(VALID_LINES[kind])
    [quarantine_dir] = (tmp_path / "bad").glob("[!_]*")
    assert rows(spark.read.parquet(str(quarantine_dir))) == [
        (n, f"file:{input_path}", line)
        for n, line in enumerate(MALFORMED_LINES[kind], 2)
    ]


def test_strict_read_error_includes_file_and_line(spark, tmp_path):
    (tmp_path / "in.txt").write_text("1 1,2\n\n7 a,b\n")
    with pytest.raises(
        PySparkException, match="malformed block line in .*in.txt after byte 0: 7 a,b"
    ):
        text_files.read_blocks(spark, str(tmp_path)).count()


def make_block_file_text(line_count: int, *bad_line_numbers: int) -> str:
    return "\n".join(
        f"bad {n}" if n in bad_line_numbers else f"{n} {n},7" if n % 9 else ""
        for n in range(1, line_count + 1)
    )


def get_bytes_read(spark) -> int:
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.fixture
def small_splits(spark):
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


def test_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(screening, "REJECTED_LINES_PER_TASK", 2)
    file_specs = {
        "long.txt": (600, 1, 170, 171, 400, 600),
        "clean.txt": (50,),
        "short.txt": (5, 4),
        "zipped.gz": (900, 899),
    }
    (tmp_path / "in").mkdir()
    for name, spec in file_specs.items():
        content = make_block_file_text(*spec).encode()
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    file_stages.filter_stage(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        (n, f"file:{tmp_path}/in/{name}", f"bad {n}")
        for name, (_, *bad_line_numbers) in file_specs.items()
        for n in bad_line_numbers
    ]
    assert rows(
        spark.read.parquet(f"{quarantine_folder(f'{tmp_path}/out')}/blocks")
    ) == sorted(expected)


def test_strict_stage_error_includes_line_number(spark, tmp_path, small_splits):
    (tmp_path / "my blocks.txt").write_text(make_block_file_text(600, 487))
    with pytest.raises(
        MalformedLineError,
        match="malformed block line in .*blocks.txt, line 487: bad 487",
    ):
        file_stages.filter_stage(
            spark, f"{tmp_path}/my blocks.txt", f"{tmp_path}/out", strict=True
        )


def test_only_files_with_malformed_lines_are_read_twice(spark, tmp_path):
    valid_contents = {
        "blocks": f"1 2,3{' ' * 1000}\n" * 500,
        "neighbors": f"((2,(3,0.{'5' * 1000})))\n" * 500,
    }
    for name, content in valid_contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "clean.txt").write_text(content)
    for last_line, expected_rejected in ("x", [(2, "x")]), ("4 5", []):
        (tmp_path / "blocks" / "other.txt").write_text(f"1 2\n{last_line}")
        bytes_before = get_bytes_read(spark)
        file_stages.report_stage(
            spark, f"{tmp_path}/blocks", f"{tmp_path}/neighbors", f"{tmp_path}/out"
        )
        assert (
            1
            <= (get_bytes_read(spark) - bytes_before)
            / len("".join(valid_contents.values()))
            < 1.1
        )
        quarantined_df = spark.read.parquet(
            f"{quarantine_folder(f'{tmp_path}/out')}/blocks"
        )
        assert rows(quarantined_df, "line_id", "line_text") == expected_rejected


@pytest.mark.parametrize("is_read", [False, True])
def test_lines_are_quarantined_when_result_is_empty_or_never_evaluated(
    spark, tmp_path, is_read
):
    (tmp_path / "in.txt").write_text("x\n")
    with MalformedLineHandler(f"{tmp_path}/bad") as handler:
        blocks_df = text_files.read_blocks(
            spark, f"{tmp_path}/in.txt", handler
        ).distinct()
        assert not is_read or blocks_df.collect() == []
    assert rows(
        spark.read.parquet(f"{tmp_path}/bad/blocks"), "line_id", "line_text"
    ) == [(1, "x")]


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_files.read_blocks(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "report", [(10**18 - 1, 2.5e-17, 4, 0.5, -12.5), (0, None, 0, None, None)]
)
def test_report_round_trips(spark, tmp_path, report):
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in text_files.REPORT_FIELD_TYPES.items()
    )
    text_files.write_report(create_small_df(spark, [report], schema), str(tmp_path))
    assert len(read_sorted_lines(spark, tmp_path)) == 5
    assert rows(text_files.read_report(spark, str(tmp_path))) == [report]


def test_rejected_file_is_recorded_and_fails_strict_parsing(spark, tmp_path):
    line_rows = [
        (1, "good", "1 7,007"),
        (2, "good", None),
        (3, "bad", "2 1"),
        (4, "bad", "2 1\n"),
    ]
    lines_df = create_small_df(spark, line_rows, SCHEMAS["block_lines"])
    validation_df = exchange.validate_block_lines(lines_df, str(tmp_path))
    assert rows(validation_df) == [
        ("bad", 2, 0, 1, 4, 0, False),
        ("good", 2, 1, 0, None, 1, True),
    ]
    assert rows(spark.read.parquet(str(tmp_path))) == [line_rows[3]]
    assert (
        text_files.parse_lines(
            lines_df.filter("file_name = 'good'"), line_formats.BLOCKS
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad, line 4"):
        text_files.parse_lines(
            lines_df.filter("file_name = 'bad'"), line_formats.BLOCKS
        ).count()


def test_load_block_lines_is_idempotent(spark, tmp_path):
    lines_df = create_small_df(
        spark,
        [(5, "a", "1 2,3"), (4, "b", "01 3"), (6, "b", "1 9,x")],
        SCHEMAS["block_lines"],
    )
    for _ in range(2):
        exchange.load_block_lines(lines_df, str(tmp_path))
        assert rows(spark.read.parquet(str(tmp_path))) == [(1, 2, 5), (1, 3, 4)]
        assert rows(
            spark.read.parquet(f"{quarantine_folder(str(tmp_path))}/blocks")
        ) == [(6, "b", "1 9,x")]


def test_export_splits_large_blocks_and_overwrites_previous_files(spark, tmp_path):
    exchange.export_blocks(make_assignments_df(spark, {9: [1]}), str(tmp_path))
    exchange.export_blocks(
        make_assignments_df(spark, {1: range(7, 14), 2: range(3), 3: range(6)}),
        str(tmp_path),
        3,
    )
    assert read_sorted_lines(spark, tmp_path) == [
        "1 10,11,12",
        "1 13",
        "1 7,8,9",
        "2 0,1,2",
        "3 0,1,2",
        "3 3,4,5",
    ]
