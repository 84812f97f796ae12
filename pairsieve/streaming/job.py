"""Start and manage the streaming queries that maintain a table.

Spark replays a micro-batch if the query stopped before committing it. Every handler in this package only merges
final values by key, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairsieve.functions.line_formats import LineFormat
from pairsieve.session import checkpoint_counted, get_shuffle_partitions
from pairsieve.sources.outputs import OutputDirectory, write_table
from pairsieve.sources.screening import malformed_lines, find_malformed_lines
from pairsieve.sources.stored_table import StoredTable
from pairsieve.sources.tables import create_small_df

# There is no watermark, so state never expires and must be stored on disk instead of on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies the session config when it starts."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """A table and the streaming queries that maintain it, with all their files under one folder.

    Restarting a job on the same folder resumes it from its checkpoints. Without an ``interval`` it processes the
    available data and terminates; with one, such as ``"1 minute"``, it runs until it is stopped.
    """

    def __init__(self, table: StoredTable, folder: str, interval: str | None = None):
        self.table = table
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamJob:
        """Call ``handler`` with the rows of ``stream`` that each micro-batch adds or updates."""
        return self._start(
            stream.writeStream.outputMode("update").foreachBatch(
                lambda batch, _: handler(batch)
            ),
            "table",
        )

    def quarantine(self, rejected: DataFrame) -> StreamJob:
        """Append a stream of rejected rows to the ``quarantine`` Parquet folder with exactly-once semantics."""
        writer = rejected.writeStream.format("parquet").option(
            "path", f"{self.folder}/quarantine"
        )
        return self._start(writer, "quarantine")

    def quarantine_lines(self, lines: DataFrame, line_format: LineFormat) -> StreamJob:
        """Quarantine each malformed line in the ``lines`` stream exactly once, as ``line_id, file_name, line_text``.

        Archived lines already have ids and are written to ``quarantine``. Lines from text files are numbered in the
        batch that ingests the file and written to their format's table in that folder, partitioned by ``batch``.
        """
        if "line_id" in lines.columns:
            return self.quarantine(malformed_lines(lines, line_format))

        def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
            output = OutputDirectory(
                batch.sparkSession,
                f"{self.folder}/quarantine/{line_format.table_name}/batch={batch_id}",
            )
            if output.current():
                return
            rejected, count = checkpoint_counted(
                find_malformed_lines(
                    batch, line_format, get_shuffle_partitions(batch.sparkSession)
                )
            )
            # Write the first batch even if it has no malformed lines, so that the table is always readable.
            if count or not batch_id:
                write_table(rejected, output)

        return self._start(
            lines.writeStream.foreachBatch(quarantine_batch), "quarantine"
        )

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its table. Raises if a query failed."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> StreamJob:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/progress/{name}"
        ).trigger(**self._trigger)
        with _QUERY_START_LOCK, _apply_state_defaults(self.table.spark):
            self.queries.append(writer.start())
        return self


def open_or_create_table(
    spark: SparkSession, path: str, key_columns: list[str], schema: str
) -> StoredTable:
    """Return the table at ``path``, creating an empty one if it does not exist."""
    table = StoredTable(spark, path, key_columns)
    if not table.exists():
        table.replace(create_small_df(spark, [], schema))
    return table
