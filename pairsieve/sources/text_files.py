"""Readers and writers for the text files exchanged between pipeline stages.

Readers skip blank lines. A ``MalformedLineHandler`` can quarantine malformed lines; without one, a read fails on the
first malformed line and reports it. Read and write errors always propagate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from pairsieve.functions import line_formats
from pairsieve.functions.line_formats import LineFormat
from pairsieve.sources.outputs import (
    OutputDirectory,
    as_output,
    require_complete_output,
)
from pairsieve.sources.screening import MalformedLineHandler
from pairsieve.sources.tables import BYTES_PER_BATCH

# The five fields of a report file, in line order, with their data types.
REPORT_FIELD_TYPES = {
    "num_entities": "bigint",
    "input_index": "double",
    "output_assignments": "bigint",
    "output_index": "double",
    "change_pct": "double",
}


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
    return lines.toDF("file_name", "split_start", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``file_name``, ``split_start`` (the split's byte offset) and ``line_text``."""
    require_complete_output(spark, path)
    return _with_file_metadata(spark.read.text(path))


def stream_lines(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files as they arrive in a directory."""
    return _with_file_metadata(
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).text(input_dir)
    )


def parse_well_formed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the well-formed lines with their parsed columns appended."""
    line = col("line_text")
    return lines.filter(line_format.is_well_formed(line)).select(
        "*", *line_format.parse(line)
    )


def parse_lines(
    lines: DataFrame,
    line_format: LineFormat,
    screen: MalformedLineHandler | None = None,
) -> DataFrame:
    """Like ``parse_well_formed_lines``, but ``screen`` handles malformed lines. By default they fail the read."""
    return (
        (screen or MalformedLineHandler())
        .passed(lines, line_format)
        .select("*", *line_format.parse(col("line_text")))
    )


def read_blocks(
    spark: SparkSession, path: str, screen: MalformedLineHandler | None = None
) -> DataFrame:
    """Read block files as ``block_id, entity_ids``, one row per line."""
    return parse_lines(read_lines(spark, path), line_formats.BLOCKS, screen).select(
        "block_id", "entity_ids"
    )


def read_entity_index(
    spark: SparkSession, path: str, screen: MalformedLineHandler | None = None
) -> DataFrame:
    """Read entity index files as ``entity_id, blocks``, one row per line."""
    return parse_lines(
        read_lines(spark, path), line_formats.ENTITY_INDEX, screen
    ).select("entity_id", "blocks")


def read_enriched_blocks(
    spark: SparkSession, path: str, screen: MalformedLineHandler | None = None
) -> DataFrame:
    """Read enriched block files as ``block_id, members``, one row per line."""
    return parse_lines(
        read_lines(spark, path), line_formats.ENRICHED_BLOCKS, screen
    ).select("block_id", "members")


def parse_neighbors(
    lines: DataFrame, screen: MalformedLineHandler | None = None
) -> DataFrame:
    """Parse neighbor lines into one row per neighbor, ranked by position in the line. Input columns are preserved."""
    parsed_df = parse_lines(lines, line_formats.NEIGHBORS, screen)
    exploded_df = parsed_df.select(
        *lines.columns, "node_id", posexplode_outer("choices").alias("place", "choice")
    )
    return exploded_df.select(
        *lines.columns,
        "node_id",
        "choice.*",
        (col("place") + 1).cast("bigint").alias("rank"),
    )


def read_neighbors(
    spark: SparkSession, path: str, screen: MalformedLineHandler | None = None
) -> DataFrame:
    """Read neighbor files as ``node_id, neighbor_id, weight, rank``."""
    return parse_neighbors(read_lines(spark, path), screen).select(
        "node_id", "neighbor_id", "weight", "rank"
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file as a single typed row."""
    lines = split("value", "\r?\n")
    columns = []
    for position, (name, data_type) in enumerate(REPORT_FIELD_TYPES.items()):
        raw_value = nullif(lines[position], lit("NaN"))
        columns.append(
            (raw_value.cast("decimal(20,0)") if data_type == "bigint" else raw_value)
            .cast(data_type)
            .alias(name)
        )
    return spark.read.text(path, wholetext=True).select(columns)


def _write_lines(lines: DataFrame, target: str | OutputDirectory) -> str:
    output = as_output(lines.sparkSession, target)
    output.publish(lines.toDF("value").write.format("text"))
    return output.path


def write_blocks(blocks: DataFrame, target: str | OutputDirectory) -> None:
    """Write one block line per row."""
    _write_lines(
        blocks.select(
            line_formats.format_block_line(col("block_id"), col("entity_ids"))
        ),
        target,
    )


def write_entity_index(index: DataFrame, target: str | OutputDirectory) -> None:
    """Write one entity index line per row."""
    _write_lines(
        index.select(line_formats.format_index_line(col("entity_id"), col("blocks"))),
        target,
    )


def write_enriched_blocks(enriched: DataFrame, target: str | OutputDirectory) -> None:
    """Write one enriched block line per row."""
    _write_lines(
        enriched.select(
            line_formats.format_enriched_line(col("block_id"), col("members"))
        ),
        target,
    )


def write_neighbors(neighbors: DataFrame, target: str | OutputDirectory) -> None:
    """Write one line per node, with its top-ranked neighbor first."""
    ranked_neighbors = sort_array(collect_list(struct("rank", "neighbor_id", "weight")))
    nodes_df = neighbors.groupBy("node_id").agg(ranked_neighbors.alias("choices"))
    _write_lines(
        nodes_df.select(
            line_formats.format_neighbor_line(col("node_id"), col("choices"))
        ),
        target,
    )


def write_report(report: DataFrame, target: str | OutputDirectory) -> None:
    """Write the report as five lines of one decimal number each. Null ratios are written as NaN."""
    formatted_values = [
        coalesce(
            concat(
                col(name).cast("string"), lit(".0" if data_type == "bigint" else "")
            ),
            lit("NaN"),
        )
        for name, data_type in REPORT_FIELD_TYPES.items()
    ]
    _write_lines(report.select(concat_ws("\n", *formatted_values)), target)


def unpack_lines(lines: DataFrame, target: str | OutputDirectory) -> str:
    """Write a table of archived lines, one row per line, back to text files and return the output directory.

    A text reader would interpret a line break or byte order mark inside a value as file structure. These are
    written as the Unicode replacement character, so that such a value remains a single malformed line.
    """
    sanitized_text = regexp_replace(
        "line_text", "[\r\n\N{BYTE ORDER MARK}]", "\N{REPLACEMENT CHARACTER}"
    )
    return _write_lines(lines.select(sanitized_text), target)
