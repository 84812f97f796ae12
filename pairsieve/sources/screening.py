"""Malformed line handling: count bad lines during the scan, then quarantine them or report their location.

Lines come either from text files, as ``file_name, split_start, line_text``, or from a table that archives such files
and has a ``line_id``. For text files, the ``line_id`` of a rejected line is its 1-based line number.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    format_string,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
)

from pairsieve.functions.line_formats import LineFormat, is_blank
from pairsieve.session import get_shuffle_partitions
from pairsieve.sources.outputs import OutputDirectory, write_table

# File names are hashed into this many buckets to bound the size of the metric that tracks files with malformed lines.
FILE_BUCKETS = 2**16
REJECTED_LINES_PER_TASK = 1_000_000

_MALFORMED_ERROR_PATTERN = re.compile(
    r"malformed ([a-z ]+) line in (\S+) after byte ([0-9]+)"
)


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


@dataclass(frozen=True)
class _TrackedInput:
    lines: DataFrame
    line_format: LineFormat
    watched: DataFrame | None = None
    observation: Observation | None = None


class MalformedLineHandler:
    """Context manager that handles malformed input lines for the job in its ``with`` block.

    With a ``quarantine`` directory, the job sees only well-formed lines. Its first action, which must read the whole
    input, counts the malformed ones as an observed metric, so clean input is scanned only once. Only files with
    malformed lines are rescanned, and those lines overwrite the quarantine table for their format.

    Without one, the job fails fast with a ``MalformedLineError`` that gives the file, line number and text.
    """

    def __init__(self, quarantine: str | None = None):
        self.quarantine = quarantine
        self._inputs: list[_TrackedInput] = []

    def __enter__(self) -> MalformedLineHandler:
        return self

    def __exit__(
        self, _exc_type: type | None, error: BaseException | None, _traceback: object
    ) -> None:
        if error is None:
            self.settle()
        elif error_match := _MALFORMED_ERROR_PATTERN.search(str(error)):
            self._name_the_line(*error_match.groups(), error)

    def passed(self, lines: DataFrame, line_format: LineFormat) -> DataFrame:
        """Track ``lines`` as an input and return only the well-formed ones."""
        if self.quarantine is None:
            self._inputs.append(_TrackedInput(lines, line_format))
            return lines.filter(_well_formed_or_raise(lines, line_format))
        line = col("line_text")
        observation = Observation()
        malformed_bucket = when(
            ~col("_is_well_formed") & ~is_blank(line), _file_bucket()
        )
        flagged_df = lines.withColumn(
            "_is_well_formed", line_format.is_well_formed(line)
        )
        metrics = count("_dirty").alias("malformed"), collect_set("_dirty").alias(
            "buckets"
        )
        observed_df = flagged_df.withColumn("_dirty", malformed_bucket).observe(
            observation, *metrics
        )
        self._inputs.append(_TrackedInput(lines, line_format, observed_df, observation))
        return observed_df.filter("_is_well_formed").select(lines.columns)

    def before_finishing(self, output: OutputDirectory) -> OutputDirectory:
        """Return a copy of ``output`` that writes the quarantine tables before it commits."""

        def audit(version_path: str) -> None:
            self.settle()
            if output.audit:
                output.audit(version_path)

        return replace(output, audit=audit)

    def settle(self) -> None:
        """Write the quarantine tables for all inputs tracked so far."""
        tables: dict[str, DataFrame] = {}
        while self.quarantine and self._inputs:
            source = self._inputs.pop()
            rejected_df = _get_rejected_lines(source)
            path = f"{self.quarantine}/{source.line_format.table_name}"
            tables[path] = (
                tables[path].unionByName(rejected_df) if path in tables else rejected_df
            )
        for path, rejected_df in tables.items():
            write_table(rejected_df, path)

    def _name_the_line(
        self, format_name: str, file_name: str, split_start: str, error: BaseException
    ) -> None:
        up_to_failed_split = (col("file_name") == file_name) & (
            col("split_start") <= int(split_start)
        )
        for source in self._inputs:
            if (
                source.line_format.name == format_name
                and "split_start" in source.lines.columns
            ):
                if (
                    first := find_malformed_lines(
                        source.lines.filter(up_to_failed_split), source.line_format
                    )
                    .orderBy("line_id")
                    .first()
                ):
                    location = f"{file_name}, line {first.line_id}"
                    raise MalformedLineError(
                        f"malformed {format_name} line in {location}: {first.line_text}"
                    ) from error


def malformed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the lines that are neither well-formed nor blank, unmodified."""
    return lines.filter(line_format.is_malformed(col("line_text")))


def find_malformed_lines(
    lines: DataFrame, line_format: LineFormat, num_slices: int = 1
) -> DataFrame:
    """Return ``line_id, file_name, line_text`` for each malformed line.

    A task can only number lines within its own file split, so each split also emits its line count, and a running sum
    over the file gives absolute line numbers. To limit skew, a file's malformed lines are salted across ``num_slices``
    window partitions, and the counts are replicated to each of them.
    """
    if "line_id" in lines.columns:
        return malformed_lines(lines, line_format).select(
            "line_id", "file_name", "line_text"
        )
    count_marker = lit(None)
    line = struct("row", "line_text")
    entries = when(
        line_format.is_malformed(col("line_text")), array(count_marker, line)
    )
    entries_df = lines.withColumn("row", monotonically_increasing_id()).withColumn(
        "line", explode_outer(entries)
    )
    entries_df = entries_df.groupBy("file_name", "split_start", "line").agg(
        count("*").alias("count"), F.max("row").alias("row")
    )

    is_count_row = col("line").isNull()
    all_slices = expr(f"sequence(0, {num_slices - 1})")
    split_slice = array(pmod(F.hash("split_start"), lit(num_slices)))
    salted_df = entries_df.withColumn(
        "slice", explode(when(is_count_row, all_slices).otherwise(split_slice))
    )
    file_window = Window.partitionBy("file_name", "slice").orderBy(
        "split_start", "line.row"
    )
    split_end_line = F.sum(when(is_count_row, col("count"))).over(file_window)
    last_row_id = last(when(is_count_row, col("row")), ignorenulls=True).over(
        file_window
    )
    numbered_df = salted_df.withColumn(
        "line_id", split_end_line - (last_row_id - col("row"))
    )
    return numbered_df.filter(~is_count_row).select(
        "line_id", "file_name", "line.line_text"
    )


def _file_bucket() -> Column:
    return pmod(F.hash("file_name"), lit(FILE_BUCKETS))


def _well_formed_or_raise(lines: DataFrame, line_format: LineFormat) -> Column:
    line = col("line_text")
    position_label, position_col = (
        (", line ", "line_id")
        if "line_id" in lines.columns
        else (" after byte ", "split_start")
    )
    message = format_string(
        f"malformed {line_format.name} line in %s{position_label}%s: %s",
        "file_name",
        position_col,
        line,
    )
    return (
        when(line_format.is_well_formed(line), True)
        .when(is_blank(line), False)
        .otherwise(raise_error(message))
    )


def _get_rejected_lines(source: _TrackedInput) -> DataFrame:
    """Return an input's rejected lines by rescanning the files in which the job observed any."""
    # This reads no data. If no action has run yet, it completes the observation without a value, so get never blocks.
    source.watched.limit(0).collect()
    num_partitions = get_shuffle_partitions(source.lines.sparkSession)
    try:
        metrics = source.observation.get
    except Py4JJavaError:
        return find_malformed_lines(source.lines, source.line_format, num_partitions)
    in_affected_file = array_contains(
        expr(f"array({', '.join(map(str, metrics['buckets']))})"), _file_bucket()
    )
    num_slices = min(
        math.ceil(metrics["malformed"] / REJECTED_LINES_PER_TASK), num_partitions
    )
    return find_malformed_lines(
        source.lines.filter(in_affected_file if num_slices else lit(False)),
        source.line_format,
        num_slices or 1,
    )
