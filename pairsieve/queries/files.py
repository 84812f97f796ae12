"""Queries that read, validate, load and write the text file formats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, inline, inline_outer, size

from pairsieve.functions import line_formats
from pairsieve.operators import index
from pairsieve.plans import exchange, metablocking
from pairsieve.plans.file_stages import screened
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources import text_files
from pairsieve.sources.outputs import write_table
from pairsieve.sources.tables import read_table


def _read_block_output(spark: SparkSession, path: str) -> DataFrame:
    lines = text_files.parse_lines(
        text_files.read_lines(spark, path), line_formats.BLOCKS
    )
    return lines.withColumnRenamed("line_text", "block_line")


def _explode_member_blocks(enriched_blocks: DataFrame) -> DataFrame:
    members = enriched_blocks.select("block_id", inline_outer("members"))
    return members.select(
        "block_id",
        "entity_id",
        inline("blocks").alias("listed_block_id", "cardinality"),
    )


def _load_archive(
    spark: SparkSession,
    data_dir: str,
    archive_table: str,
    reader: Callable[..., DataFrame],
) -> DataFrame:
    input_dir = inputs.text_folder(spark, data_dir, archive_table)
    with screened(spark, new_scratch_path(spark, "parsed")) as (validator, output):
        return write_table(reader(spark, input_dir, validator), output)


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read block files into one row per member on each well-formed line, keeping duplicates."""
    blocks = _load_archive(spark, data_dir, "block_lines", text_files.read_blocks)
    return blocks.select("block_id", explode_outer("entity_ids").alias("entity_id"))


READ_BLOCKS_SQL = sql.build_statement(
    sql.PARSED_BLOCKS, "SELECT block_id, entity_id FROM named_members"
)


def read_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read entity index files into one row per block entry on each well-formed line, keeping duplicates."""
    lines = _load_archive(spark, data_dir, "index_lines", text_files.read_entity_index)
    return lines.select("entity_id", inline_outer("blocks"))


READ_ENTITY_INDEX_SQL = sql.build_statement(sql.INDEX_ITEMS, "FROM items")


def read_enriched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read enriched block files into one row per entry in each member's block list."""
    return _explode_member_blocks(
        _load_archive(
            spark, data_dir, "enriched_lines", text_files.read_enriched_blocks
        )
    )


READ_ENRICHED_BLOCKS_SQL = sql.build_statement(sql.ENRICHED_ITEMS, "FROM items")


def read_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read neighbor files into one row per neighbor, ranked by its position on the line."""
    return _load_archive(spark, data_dir, "neighbor_lines", text_files.read_neighbors)


READ_NEIGHBORS_SQL = sql.build_statement(
    sql.PARSED_NEIGHBORS, "SELECT node_id, neighbor_id, weight, rank FROM choices"
)


def write_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived blocks of up to ten members as entity index files and read the entries back."""
    output_path = new_scratch_path(spark, "entity_index")
    entities = metablocking.block_filtering(
        inputs.archived_blocks(spark, data_dir), WIDE
    )
    text_files.write_entity_index(entities, output_path)
    return text_files.read_entity_index(spark, output_path).select(
        "entity_id", inline_outer("blocks")
    )


WRITE_ENTITY_INDEX_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    sql.postings_ctes(10),
    "SELECT entity_id, block_id, cardinality FROM postings",
)


def write_enriched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the archived enriched block files and read the entries back."""
    output_path = new_scratch_path(spark, "enriched_blocks")
    text_files.write_enriched_blocks(
        inputs.archived_enriched_blocks(spark, data_dir), output_path
    )
    return _explode_member_blocks(text_files.read_enriched_blocks(spark, output_path))


WRITE_ENRICHED_BLOCKS_SQL = READ_ENRICHED_BLOCKS_SQL


def write_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write neighbor files computed from archived blocks of up to ten members and read them back."""
    output_path = new_scratch_path(spark, "neighbors")
    text_files.write_neighbors(
        metablocking.candidate_pairs(inputs.archived_blocks(spark, data_dir), WIDE),
        output_path,
    )
    return text_files.read_neighbors(spark, output_path)


WRITE_NEIGHBORS_SQL = sql.build_statement(
    sql.PARSED_BLOCKS, sql.pruning_ctes(10), sql.SELECT_NEIGHBORS
)


def load_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw block files into a deduplicated assignments table that records each row's first source line."""
    return exchange.load_block_lines(
        read_table(spark, data_dir, "block_lines"),
        new_scratch_path(spark, "assignments"),
    )


LOAD_BLOCK_FILES_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    "SELECT block_id, entity_id, min(line_id) AS first_line_id FROM named_members GROUP BY ALL",
)


def validate_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every block file before a run, rejecting any file that contains a malformed line."""
    lines = read_table(spark, data_dir, "block_lines")
    return exchange.validate_block_lines(lines, new_scratch_path(spark, "quarantine"))


VALIDATE_BLOCK_FILES_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    "good AS (SELECT line_id, count(*) > count(DISTINCT entity_id) AS repeats FROM named_members GROUP BY line_id)",
    """judged AS (
        SELECT *, regexp_full_match(coalesce(line_text, ''), ' *') AS blank, repeats IS NULL AND NOT blank AS malformed
        FROM block_lines LEFT JOIN good USING (line_id))""",
    """SELECT file_name, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
              count(*) FILTER (malformed) AS malformed_lines,
              min(line_id) FILTER (malformed) AS first_malformed_line_id,
              count(*) FILTER (repeats) AS repeated_member_lines, NOT bool_or(malformed) AS accepted
       FROM judged GROUP BY file_name""",
)


def load_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load entity index files into a postings table with one row per entity and block."""
    input_dir = inputs.text_folder(spark, data_dir, "index_lines")
    return exchange.load_entity_index(
        spark, input_dir, new_scratch_path(spark, "postings")
    )


LOAD_ENTITY_INDEX_SQL = sql.build_statement(sql.INDEX_ITEMS, "FROM postings")


def surviving_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct blocks from entity index files and flag cardinalities inconsistent with the member count."""
    return index.surviving_blocks(inputs.archived_index(spark, data_dir))


SURVIVING_BLOCKS_SQL = sql.build_statement(
    sql.INDEX_ITEMS,
    "members AS (SELECT block_id, count(DISTINCT entity_id) AS member_count FROM items GROUP BY block_id)",
    """SELECT DISTINCT block_id, cardinality, member_count,
              cardinality = member_count * (member_count - 1) // 2 AS is_consistent
       FROM items JOIN members USING (block_id)""",
)


def block_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert enriched block files to plain block files that can be used as stage 1 input."""
    output_path = new_scratch_path(spark, "blocks")
    exchange.export_block_members(
        spark, inputs.text_folder(spark, data_dir, "enriched_lines"), output_path
    )
    member_count = size("entity_ids").cast("bigint").alias("member_count")
    return _read_block_output(spark, output_path).select(
        "block_id", member_count, "block_line"
    )


BLOCK_MEMBERS_SQL = sql.build_statement(
    sql.ENRICHED_ITEMS,
    """SELECT block_id, count(*) AS member_count,
              block_id || ' ' || string_agg(entity_id, ',' ORDER BY entity_id) AS block_line
       FROM assignments GROUP BY block_id""",
)


def load_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load neighbor files into a typed table with one row per line and neighbor."""
    lines = read_table(spark, data_dir, "neighbor_lines")
    return exchange.load_neighbor_lines(lines, new_scratch_path(spark, "neighbors"))


LOAD_NEIGHBORS_SQL = sql.build_statement(sql.PARSED_NEIGHBORS, "FROM choices")


def export_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live collection as block files with at most 1,000 members per line."""
    chunks = exchange.export_blocks(
        inputs.live_blocks(spark, data_dir), new_scratch_path(spark, "blocks")
    )
    line = line_formats.format_block_line(col("block_id"), col("entity_ids"))
    return chunks.select("block_id", "run_no", line.alias("block_line"))


EXPORT_BLOCK_FILES_SQL = sql.build_statement(
    sql.LIVE_BLOCKS,
    """placed AS (
        SELECT *, (row_number() OVER (PARTITION BY block_id ORDER BY entity_id) + 999) // 1000 AS run_no
        FROM assignments)""",
    """SELECT block_id, run_no, block_id || ' ' || string_agg(entity_id, ',' ORDER BY entity_id) AS block_line
       FROM placed GROUP BY block_id, run_no""",
)


def export_pruned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert neighbor files to block files with one two-member block per retained pair."""
    input_dir = inputs.text_folder(spark, data_dir, "neighbor_lines")
    with screened(spark, new_scratch_path(spark, "blocks")) as (validator, output):
        exchange.export_pruned_blocks(
            text_files.read_neighbors(spark, input_dir, validator), output
        )
    exported_blocks = _read_block_output(spark, output.path)
    return exported_blocks.selectExpr(
        "entity_ids[0] AS entity_a",
        "entity_ids[1] AS entity_b",
        "block_id",
        "block_line",
    )


EXPORT_PRUNED_BLOCKS_SQL = sql.build_statement(
    sql.PARSED_NEIGHBORS,
    """SELECT entity_a, entity_b, row_number() OVER (ORDER BY entity_a, entity_b) AS block_id,
              block_id || ' ' || entity_a || ',' || entity_b AS block_line
       FROM chosen_pairs""",
)
