"""File pruning for id lookups in sorted Parquet directories, without opening any data file.

Predicate pushdown skips pages, but a pushed filter can list only a few ids, and each file still costs a task to read
its footer. Directories with many files therefore store min/max ids per file, so a lookup passes Spark only the files
that it needs.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pairsieve.functions.in_task import rank_against_bounds
from pairsieve.operators.skew import Lookup
from pairsieve.sources import folders

KEY_RANGES_FILE = "_RANGES"

# Up to this many files, opening all of them is cheaper than pruning.
FEW_FILES = 32


class SortedFiles:
    """An immutable Parquet directory that is searched by ``key``, a SQL expression that evaluates to an id.

    Ranges recorded for a different key are ignored. Like Spark's file listing, the ranges cost one row of driver
    memory per file.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark = spark
        self.folder = folder
        self.key = key
        self._ranges_path = f"{folder}/{KEY_RANGES_FILE}/{zlib.crc32(key.encode()):08x}"

    def record_ranges(self, section: str = "0") -> None:
        """Record the min and max key for each file and ``section`` of the sort order."""
        if (
            sum(
                name.endswith(".parquet")
                for name in folders.list_names(self.spark, self.folder)
            )
            <= FEW_FILES
        ):
            return
        ids_df = self.spark.read.parquet(self.folder).selectExpr(
            "_metadata.file_name", section, self.key
        )
        by_file = (
            ids_df.toDF("name", "section", "id").dropna().groupBy("name", "section")
        )
        by_file.agg(
            F.min("id").alias("least"), F.max("id").alias("greatest")
        ).write.parquet(self._ranges_path)

    def paths_for(self, keys: Lookup | None, section: int = 0) -> list[str]:
        """Return the files whose range contains any of ``keys``, or the whole directory without ranges or ids."""
        if keys is None or not keys.has_ids or self._ranges is None:
            return [self.folder]
        ranges = self._ranges.filter(pc.field("section") == section)
        is_needed = _ranges_contain_keys(ranges["least"], ranges["greatest"], keys)
        return [
            f"{self.folder}/{name}"
            for name in ranges["name"].filter(pa.array(is_needed)).to_pylist()
        ]

    @cached_property
    def _ranges(self) -> pa.Table | None:
        path = self._ranges_path
        return (
            self.spark.read.parquet(path).toArrow()
            if folders.exists(self.spark, path)
            else None
        )


def _ranges_contain_keys(
    min_ids: pa.ChunkedArray, max_ids: pa.ChunkedArray, keys: Lookup
) -> np.ndarray:
    """Return a boolean mask of the ranges that contain at least one of ``keys``.

    If there are too many keys to collect, the executors first reduce them to their distinct ranks among the range
    bounds, at most four per range.
    """
    ids = keys.ids
    if ids is None:
        bounds = np.union1d(min_ids, max_ids)

        @arrow_udf("bigint")
        def rank_ids(batch_ids: pa.Array) -> pa.Array:
            return rank_against_bounds(bounds, batch_ids)

        key = keys.table.columns[0]
        ids = (
            keys.table.select(key)
            .dropna()
            .select(rank_ids(key))
            .distinct()
            .toArrow()[0]
        )
        min_ids = rank_against_bounds(bounds, min_ids)
        max_ids = rank_against_bounds(bounds, max_ids)
    ids = np.sort(np.array(ids, np.int64))
    return ids.searchsorted(min_ids, "left") < ids.searchsorted(max_ids, "right")
