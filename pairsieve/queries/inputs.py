"""Shared job inputs, loaded from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsieve.functions import line_formats
from pairsieve.operators.blocks import block_assignments, clean_assignments
from pairsieve.operators.changes import latest_changes, valid_changes
from pairsieve.operators.labels import verdicts
from pairsieve.operators.weighting import blocking_graph
from pairsieve.plans.metablocking import candidate_pairs
from pairsieve.session import new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources.tables import (
    repartition_small_scan,
    read_table,
    create_session_for_tables,
)
from pairsieve.sources.text_files import unpack_lines, parse_well_formed_lines


def live_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live collection's assignments. All downstream work is split into tasks of bounded size."""
    return clean_assignments(
        read_table(
            create_session_for_tables(spark, data_dir, "memberships"),
            data_dir,
            "memberships",
        )
    )


def archived_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments parsed from the well-formed lines of the archived block files."""
    return block_assignments(
        parse_well_formed_lines(
            read_table(spark, data_dir, "block_lines"), line_formats.BLOCKS
        )
    )


def archived_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the archived entity index files."""
    return parse_well_formed_lines(
        read_table(spark, data_dir, "index_lines"), line_formats.ENTITY_INDEX
    )


def archived_enriched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the archived enriched block files."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "enriched_lines"), "line_id"
    )
    return parse_well_formed_lines(lines, line_formats.ENRICHED_BLOCKS)


def text_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the lines of an archive table as text files in a scratch directory and return its path."""
    return unpack_lines(
        read_table(spark, data_dir, table), new_scratch_path(spark, table)
    )


def wide_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking graph edges for live blocks of up to ten members."""
    return blocking_graph(live_blocks(spark, data_dir), WIDE.max_block_size)


def wide_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top two neighbors by edge weight in ``wide_graph``."""
    return candidate_pairs(live_blocks(spark, data_dir), WIDE)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        create_session_for_tables(spark, data_dir, "entity_profiles"),
        data_dir,
        "entity_profiles",
    )


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts(read_table(spark, data_dir, "match_labels"))


def latest_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    spark = create_session_for_tables(spark, data_dir, "membership_changes")
    return latest_changes(
        valid_changes(read_table(spark, data_dir, "membership_changes"))
    )
