"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsieve.session import create_sized_session
from pairsieve.sources import folders

_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "memberships": "block_id bigint, entity_id bigint",
    "membership_changes": (
        "change_id bigint, block_id bigint, entity_id bigint, change_kind string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "block_lines": _LINES_SCHEMA,
    "index_lines": _LINES_SCHEMA,
    "enriched_lines": _LINES_SCHEMA,
    "neighbor_lines": _LINES_SCHEMA,
    "entity_profiles": "entity_id bigint, source_name string, attrs array<struct<attr_name:string,attr_value:string>>",
    "match_labels": "label_id bigint, left_id bigint, right_id bigint, is_match boolean",
    "run_settings": "run_name string, line_no bigint, prop_name string, prop_value string",
    "documents": "doc_id bigint, text string",
}

# Maximum input size per micro-batch, which limits batches while a stream works through a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a single Parquet file or a directory of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_session_for_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> SparkSession:
    """Call ``create_sized_session`` with the tables' total size. DataFrames read through the session also run in it."""
    paths = (f"{data_dir}/{name}.parquet" for name in names)
    return create_sized_session(
        spark,
        sum(
            folders.get_total_bytes(spark, path)
            for path in paths
            if folders.exists(spark, path)
        ),
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table ``name`` as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source accepts a directory or a glob but not a single file, so write the name as a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def hash_file_listing(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of every file under ``path``, without reading file contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return f"{(files_df.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0] or 0) % 2**64:016x}"


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. It is built through Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    One split per core is not enough: in a file with a single row group, all splits but one are empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_parallelism = (
        df.rdd.getNumPartitions() > 2 * num_cores or len(df.inputFiles()) >= num_cores
    )
    return df if has_enough_parallelism else df.repartition(num_cores, partition_col)
