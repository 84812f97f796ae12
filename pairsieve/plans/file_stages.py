"""The four stages as jobs that read and write text files.

An input path is a file, a directory, a glob or an earlier stage's output. Malformed input lines are quarantined in a
table in the output's sidecar directory, with their file and line number. With ``strict``, the first malformed line
fails the stage instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pairsieve.operators.blocks import block_assignments
from pairsieve.operators.index import merged_index
from pairsieve.operators.overlap import overlap_report
from pairsieve.plans import metablocking
from pairsieve.settings import STANDARD, Settings
from pairsieve.sources import text_files
from pairsieve.sources.outputs import OutputDirectory, as_output, get_sidecar_dir
from pairsieve.sources.screening import MalformedLineHandler


def quarantine_folder(output_path: str) -> str:
    """Return the quarantine directory for ``output_path``, which holds one table of rejected lines per format."""
    return f"{get_sidecar_dir(output_path)}/quarantine"


@contextmanager
def screened(
    spark: SparkSession, target: str | OutputDirectory, strict: bool = False
) -> Iterator[tuple[MalformedLineHandler, OutputDirectory]]:
    """Yield a job's malformed-line handler and its output, which is committed only after the quarantine is written."""
    output = as_output(spark, target)
    with MalformedLineHandler(
        None if strict else quarantine_folder(output.path)
    ) as line_handler:
        yield line_handler, line_handler.before_finishing(output)


def filter_stage(
    spark: SparkSession,
    input_path: str,
    output: str | OutputDirectory,
    settings: Settings = STANDARD,
    strict: bool = False,
) -> None:
    """Stage 1: convert block files to entity index files. ``settings.cardinality_below=None`` disables filtering."""
    with screened(spark, output, strict) as (line_handler, output):
        assignments = block_assignments(
            text_files.read_blocks(spark, input_path, line_handler)
        )
        text_files.write_entity_index(
            metablocking.block_filtering(assignments, settings), output
        )


def preprocess_stage(
    spark: SparkSession,
    input_path: str,
    output: str | OutputDirectory,
    strict: bool = False,
) -> None:
    """Stage 2: convert entity index files to enriched block files. Lines for the same entity are merged first."""
    with screened(spark, output, strict) as (line_handler, output):
        index = merged_index(
            text_files.read_entity_index(spark, input_path, line_handler)
        )
        text_files.write_enriched_blocks(
            metablocking.comparison_preprocessing(index), output
        )


def prune_stage(
    spark: SparkSession,
    input_path: str,
    output: str | OutputDirectory,
    settings: Settings = STANDARD,
    strict: bool = False,
) -> None:
    """Stage 3: convert enriched block files to neighbor files with the top ``settings.k`` neighbors per node."""
    with screened(spark, output, strict) as (line_handler, output):
        enriched_blocks = text_files.read_enriched_blocks(
            spark, input_path, line_handler
        )
        text_files.write_neighbors(
            metablocking.node_pruning(enriched_blocks, settings), output
        )


def report_stage(
    spark: SparkSession,
    blocks_path: str,
    neighbors_path: str,
    output: str | OutputDirectory,
    settings: Settings = STANDARD,
    strict: bool = False,
) -> None:
    """Stage 4: write the five-line overlap report from block files and neighbor files."""
    with screened(spark, output, strict) as (line_handler, output):
        assignments = block_assignments(
            text_files.read_blocks(spark, blocks_path, line_handler)
        )
        neighbors = text_files.read_neighbors(spark, neighbors_path, line_handler)
        text_files.write_report(
            overlap_report(assignments, neighbors, settings.denominator), output
        )
