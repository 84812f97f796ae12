"""What the corpus operators share: texts, row keys, samples and a way to run Python on each row.

An operator first packs the caller's columns into one struct. Its working columns then cannot clash with them,
whatever they are called.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pairsieve.operators.skew import Lookup, first_per_group
from pairsieve.session import get_shuffle_partitions

# Results are far larger as Python objects than in Arrow, so only this many rows' results are held at once.
ROWS_PER_CONVERSION = 128

# A batch of texts and its results are held several times over, outside the heap. Spark's own limit is made for numbers.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20


def sanitize_text(name: str = "text") -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def document_key(*more: Column) -> Column:
    """What tells documents apart even where ids repeat or are null. Only repeated rows share it."""
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
        *more,
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``rows`` as the struct ``row``, beside the given working columns."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """The columns in ``row`` and then the given ones. A given column replaces one of the same name in its place."""
    own = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(own | {name: value.alias(name) for name, value in columns.items()}).values()
    )


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack documents with a new text. Where it differs, ``n_chars`` follows it, if there is such a column."""
    if "n_chars" not in rows.schema["row"].dataType.names:
        return unpack_rows(rows, text=text)
    rows = rows.select("row", text.alias("text"))
    unchanged = col("text").eqNullSafe(col("row.text"))
    n_chars = when(unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_rows(rows, text=col("text"), n_chars=n_chars)


def deduplicate_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One of the packed ``rows`` per ``key``. ``keys`` is a slim table with the same keys equally often.

    Only rows whose key repeats are compared, and the first in text order stays.
    """
    repeated = Lookup(keys.groupBy("key").count().where("count > 1"), "count")
    if not repeated.size:
        return rows
    single, several = (
        repeated.join(rows, "key", "key", how, load="count")
        for how in ("left_anti", "left_semi")
    )
    return single.unionByName(
        first_per_group(several, ["key"], [col("row").cast("string")], 1).drop("rank")
    )


def bounded_sample(
    rows: DataFrame, row_count: int, bound: int, draw: Column
) -> DataFrame:
    """At most ``bound`` of ``row_count`` rows, chosen by the hash ``draw``. Only about twice as many are sorted."""
    return (
        rows.where(pmod(draw, lit(max(row_count, 1))) < 2 * bound)
        .orderBy(draw)
        .limit(bound)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Make the session send Python at most ``BATCH_BYTES`` at a time, unless it sets a limit of its own."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def row_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """An Arrow-batched UDF that calls ``function`` with the values of each row."""

    def each_row(*columns: list) -> list:
        return list(map(function, *columns))

    each_row.__name__ = getattr(function, "func", function).__name__
    return list_udf(each_row, return_type)


def list_udf(function: Callable[..., list], return_type: str) -> Callable[..., Column]:
    """An Arrow-batched UDF that calls ``function`` with a list per column, for some rows at a time."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for first in range(0, len(columns[0]), ROWS_PER_CONVERSION):
            values = (
                column.slice(first, ROWS_PER_CONVERSION).to_pylist()
                for column in columns
            )
            parts.append(pa.array(function(*values), arrow_type))
        return pa.concat_arrays(parts)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def map_tiles(
    rows: DataFrame, function: Callable[[pa.Table], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """Call ``function`` with the rows of each ``tile``, a number. Tiles must be bounded, and may be tiny and many."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished, last = [], None
        for batch in filter(len, batches):
            tiles, results = batch["tile"].to_numpy(), []
            for first, stop in pairwise(
                [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(tiles)]
            ):
                if unfinished and tiles[first] != last:
                    results.append(function(pa.Table.from_batches(unfinished)))
                    unfinished = []
                unfinished.append(batch.slice(first, stop - first))
                last = tiles[first]
            if results:
                yield pa.record_batch(
                    {
                        name: np.concatenate([one[name] for one in results])
                        for name in results[0]
                    }
                )
        if unfinished:
            yield pa.record_batch(function(pa.Table.from_batches(unfinished)))

    # A stated partition count keeps Spark from merging partitions that are small only until they are paired.
    tiled = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return tiled.mapInArrow(apply, schema)
