"""Load text files into tables, validate them, and export tables as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode_outer,
    size,
    when,
)

from pairsieve.functions import line_formats
from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.operators.blocks import ASSIGNMENT_COLUMNS, chunk_block_members
from pairsieve.operators.index import block_members, index_postings
from pairsieve.operators.ordering import with_position
from pairsieve.operators.pruning import retained_pairs
from pairsieve.plans.file_stages import screened
from pairsieve.session import checkpoint
from pairsieve.sources import text_files
from pairsieve.sources.outputs import OutputDirectory, write_table
from pairsieve.sources.screening import find_malformed_lines

MEMBERS_PER_LINE = 1000


def load_block_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Load numbered block lines into a deduplicated assignments table, recording the first line each row appears on."""
    with screened(lines.sparkSession, table_path) as (line_handler, output):
        blocks = text_files.parse_lines(lines, line_formats.BLOCKS, line_handler)
        assignments = blocks.select(
            "line_id", "block_id", explode_outer("entity_ids").alias("entity_id")
        )
        return write_table(
            assignments.groupBy(ASSIGNMENT_COLUMNS).agg(
                F.min("line_id").alias("first_line_id")
            ),
            output,
        )


def validate_block_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed lines and return one validation result per block file. Any malformed line rejects its file."""
    write_table(find_malformed_lines(lines, line_formats.BLOCKS), quarantine_path)
    line = col("line_text")
    _, members = line_formats.BLOCKS.parse(line)
    issue_type = (
        when(line_formats.is_blank(line), "blank")
        .when(~line_formats.BLOCKS.is_well_formed(line), "malformed")
        .when(size(array_distinct(members)) < size(members), "repeats")
    )
    file_stats = (
        lines.select("file_name", "line_id", issue_type.alias("kind"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(col("kind") == "blank").alias("blank_lines"),
            count_if(col("kind") == "malformed").alias("malformed_lines"),
            F.min(when(col("kind") == "malformed", col("line_id"))).alias(
                "first_malformed_line_id"
            ),
            count_if(col("kind") == "repeats").alias("repeated_member_lines"),
        )
    )
    return file_stats.withColumn("accepted", col("malformed_lines") == 0)


def load_entity_index(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Load entity index files into a postings table."""
    with screened(spark, table_path) as (line_handler, output):
        return write_table(
            index_postings(
                text_files.read_entity_index(spark, input_path, line_handler)
            ),
            output,
        )


def load_neighbor_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Load numbered neighbor lines into a table with one row per listed neighbor, without deduplicating or reordering."""
    with screened(lines.sparkSession, table_path) as (line_handler, output):
        neighbors = text_files.parse_neighbors(lines, line_handler)
        return write_table(
            neighbors.select("line_id", "rank", "node_id", "neighbor_id", "weight"),
            output,
        )


def export_block_members(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Convert enriched block files back to plain block files that stage 1 can read."""
    with screened(spark, output_path) as (line_handler, output):
        text_files.write_blocks(
            block_members(
                text_files.read_enriched_blocks(spark, input_path, line_handler)
            ),
            output,
        )


def export_blocks(
    assignments: DataFrame, output_path: str, members_per_line: int = MEMBERS_PER_LINE
) -> DataFrame:
    """Write a block collection as block files, splitting large blocks across lines. Returns one row per line."""
    chunks = checkpoint(chunk_block_members(assignments, members_per_line))
    text_files.write_blocks(chunks, output_path)
    return chunks


def export_pruned_blocks(neighbors: DataFrame, output: str | OutputDirectory) -> None:
    """Write every retained pair as a two-member block, numbered from 1 in pair order."""
    numbered_pairs = with_position(
        retained_pairs(neighbors).select(PAIR_COLUMNS), PAIR_COLUMNS, "block_id"
    )
    text_files.write_blocks(
        numbered_pairs.withColumn("entity_ids", array(*PAIR_COLUMNS)), output
    )
