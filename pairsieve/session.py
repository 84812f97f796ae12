"""Spark session setup and helpers for the shared checkpoint and scratch directory."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Iterative jobs plan many short queries; these settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Only ASCII text is lowercased, so skip loading the ICU case mappings.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Ids are highly compressible, so a task needs about 20x its input size in memory to hash or sort them.
BYTES_PER_TASK = 16 * 2**20
# The generated pairs are several times larger than the input blocks. AQE coalesces any small partitions.
PARTITIONS_PER_SPLIT = 3

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``, overridden by ``config``. Results do not depend on them."""
    builder = SparkSession.builder.appName("pairsieve").config(
        map={**SESSION_SETTINGS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session based on ``spark`` that scales task count, rather than task size, with the input.

    Scan and shuffle partitions target ``BYTES_PER_TASK``, unless ``spark`` already uses a smaller size. Repartitioning
    would do the same, but would lose the partial aggregations and limits that keep a hot key from overloading a
    single task. ``spark`` is not modified.
    """
    if input_bytes <= BYTES_PER_TASK:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not spark.sparkContext.getConf().contains(
            name
        ):
            session.conf.set(name, value)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in _TASK_SIZE_SETTINGS:
        session.conf.set(
            name,
            min(
                parse_bytes(spark.conf.get(name, None) or str(BYTES_PER_TASK)),
                BYTES_PER_TASK,
            ),
        )
    num_partitions = PARTITIONS_PER_SPLIT * math.ceil(input_bytes / BYTES_PER_TASK)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(num_partitions, get_shuffle_partitions(spark)),
    )
    return session


def run_concurrently(
    spark: SparkSession, work: Callable, arguments: Iterable[tuple], at_once: int
) -> list:
    """Call ``work`` with each argument tuple on up to ``at_once`` threads and return the results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), *args)
            for args in arguments
        ]
    return [future.result() for future in futures]


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results. All steps finish before this returns or raises."""
    return run_concurrently(spark, lambda step: step(), zip(steps), len(steps) or 1)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pairsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/pairsieve/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate aggregates over them in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same job."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows_stored=count("*"))
    return checkpointed_df, metrics["rows_stored"]


def materialize_to_parquet(
    rows: DataFrame, purpose: str, **options: str | int
) -> DataFrame:
    """Write ``rows`` as Parquet to the shared directory and read them back.

    Iterative self-joins need this once per iteration. A checkpoint preserves the optimizer's size estimate, which each
    self-join squares until query planning takes longer than execution. Reading from Parquet uses the actual size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
