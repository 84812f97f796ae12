"""Skew-resistant joins and top-n-per-group selection.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here one side is
nearly always an aggregate, such as block sizes or entity degrees, so hot keys are salted explicitly.
Salts are deterministic hashes of the data, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from pairsieve.functions.pairs import explode_endpoints
from pairsieve.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

ROWS_PER_SLICE = 50_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_LISTED_KEYS = 1000
MAX_KEY_RANGES = 64

# A DataFrame, or a reader that takes a lookup and a column name and returns at least the rows matching its keys.
Searchable = DataFrame | Callable[["Lookup", str], DataFrame]


def hot_keys(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets for each.

    The result has at most ``MAX_HOT_KEYS`` rows, so it can be broadcast. Any other key is joined unsalted, and has
    less than ``1 / MAX_HOT_KEYS`` of all rows or at most ``ROWS_PER_SLICE`` rows.
    """
    num_buckets = least(
        ceil(col(count_col) / ROWS_PER_SLICE),
        lit(4 * get_shuffle_partitions(counts.sparkSession)),
    )
    top_keys = (
        counts.filter(col(count_col) > ROWS_PER_SLICE)
        .orderBy(desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    return top_keys.select(key, num_buckets.cast("int").alias("_slices"))


def salt_sides(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    salt_by: str,
    hot: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both join sides: hot-key rows are hashed into buckets on one and replicated on the other."""
    hot = broadcast(hot.toDF(key, "_slices"))
    num_buckets = coalesce("_slices", lit(1))
    skewed_df = skewed_df.join(hot, key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), num_buckets).cast("int")
    )
    replicated_df = replicated_df.join(hot, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return skewed_df.drop("_slices"), replicated_df.drop("_slices")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to spread them across tasks.

    Hot-key rows in ``lookup_df`` are replicated, so it must have few rows per key. Pass ``hot`` if the key counts are
    already available; otherwise they are computed from ``df``.
    """
    if hot is None:
        hot = hot_keys(df.groupBy(key).count(), key)
    df, lookup_df = salt_sides(df, lookup_df, key, salt_by, hot, "_salt")
    return df.join(lookup_df, [key, *also_on, "_salt"], how).drop("_salt")


def with_group_size(df: DataFrame, key: str, salt_by: str, name: str) -> DataFrame:
    """Add the number of rows that share each row's key."""
    # Filter nulls up front: the optimizer would infer this filter for only some branches, preventing shuffle reuse.
    df = df.filter(col(key).isNotNull())
    sizes = df.groupBy(key).agg(count("*").alias(name))
    return salted_join(df, sizes, key, salt_by, hot=hot_keys(sizes, key, name))


def hot_ends(pairs: DataFrame) -> DataFrame:
    """Return the ``hot_keys`` among the endpoints of ``pairs``."""
    return hot_keys(
        pairs.select(explode_endpoints()).groupBy("entity_id").count(), "entity_id"
    )


def _add_endpoint_suffix(df: DataFrame, end: str) -> DataFrame:
    return df.toDF(
        *(
            f"entity_{end}" if name == "entity_id" else f"{name}_{end}"
            for name in df.columns
        )
    )


def attach_to_ends(
    pairs: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a table keyed by ``entity_id`` to both endpoints of each pair, as ``<column>_a`` and ``<column>_b``."""
    if hot is None:
        hot = hot_ends(pairs)
    for end, other_end in ("ab", "ba"):
        pairs = salted_join(
            pairs,
            _add_endpoint_suffix(lookup_df, end),
            f"entity_{end}",
            f"entity_{other_end}",
            how,
            hot,
        )
    return pairs


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: eight bytes per field or element, plus the length of string and binary data."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(0),
        )
    slot_bytes = lit(8).cast("bigint")
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes


class Lookup:
    """A checkpointed lookup table, keyed by its first column, that chooses a join strategy based on its size.

    Within ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES`` it is broadcast, so the other side is not shuffled.
    Otherwise the join is salted. ``load_cols`` name columns that hold another table's row count per key; passing the
    matching one as a join's ``load`` avoids recounting those rows. ``measured`` holds the maximum of each load
    column, and any additional ``aggregates`` over the table.
    """

    def __init__(self, table: DataFrame, *load_cols: str, **aggregates: Column):
        self._key = table.columns[0]
        self.has_ids = table.schema[0].dataType == LongType()
        aggregates |= {load: coalesce(F.max(load), lit(0)) for load in load_cols}
        aggregates["bytes_stored"] = coalesce(
            F.sum(_estimate_size_bytes(struct(*table.columns), table.schema)), lit(0)
        )
        if self.has_ids:
            # This only matches rows in the first partition, which usually holds all of a small table.
            table = table.withColumn(
                "_is_early", monotonically_increasing_id() < MAX_LISTED_KEYS
            )
            aggregates["early_keys"] = collect_list(
                when(col("_is_early"), col(self._key))
            )
        checkpointed, self.measured = checkpoint_with_metrics(
            table, rows_stored=count("*"), **aggregates
        )
        self.table, self.size = (
            checkpointed.drop("_is_early"),
            self.measured["rows_stored"],
        )
        self.is_broadcast = (
            self.size <= MAX_BROADCAST_ROWS
            and self.measured["bytes_stored"] <= MAX_BROADCAST_BYTES
        )

    def has_hot_keys(self, load: str) -> bool:
        return self.measured[load] > ROWS_PER_SLICE

    def hot(self, load: str) -> DataFrame:
        """Return the ``hot_keys`` for a load column. If there are none, ``limit(0)`` lets the optimizer prune the plan."""
        hot = hot_keys(self.table, self._key, load)
        return hot if self.has_hot_keys(load) else hot.limit(0)

    def join(
        self,
        df: DataFrame,
        key: str,
        salt_by: str,
        how: str = "inner",
        load: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``key``, using a broadcast join or ``salted_join``."""
        lookup_df = self.table.withColumnRenamed(self._key, key)
        if self.is_broadcast:
            return df.join(broadcast(lookup_df), key, how)
        return salted_join(
            df, lookup_df, key, salt_by, how, self.hot(load) if load else None
        )

    def attach_to_ends(
        self, pairs: DataFrame, how: str = "inner", load: str | None = None
    ) -> DataFrame:
        """Join the lookup table to both endpoints of each pair, like the module-level ``attach_to_ends``."""
        if not self.is_broadcast:
            return attach_to_ends(
                pairs, self.table, how, self.hot(load) if load else None
            )
        for end in "ab":
            pairs = pairs.join(
                broadcast(_add_endpoint_suffix(self.table, end)), f"entity_{end}", how
            )
        return pairs

    def select_from(self, source: Searchable, key: str, salt_by: str) -> DataFrame:
        """Return rows whose ``key`` is in the table. Small id sets become a predicate, so scans can skip sorted files."""
        source = source if isinstance(source, DataFrame) else source(self, key)
        if not self.is_broadcast:
            return salted_join(
                source,
                self.table.select(self._key).distinct().toDF(key),
                key,
                salt_by,
                "left_semi",
            )
        if self.has_ids and self.size <= MAX_LISTED_KEYS:
            return source.filter(_build_in_predicate(key, self.ids))
        return self.join(source, key, salt_by, "left_semi")

    @cached_property
    def ids(self) -> list[int] | None:
        """The sorted distinct keys, or ``None`` if they are not ``bigint`` ids or the table is too large to broadcast."""
        if not (self.has_ids and self.is_broadcast):
            return None
        keys = self.measured["early_keys"]
        if len(keys) < self.size:
            keys = (
                self.table.select(self._key)
                .dropna()
                .toArrow()[0]
                .unique()
                .to_numpy()
                .tolist()
            )
        return sorted(set(keys))


class KeySet(Lookup):
    """The distinct values of a one-column DataFrame, for filtering much larger tables."""

    def __init__(self, keys: DataFrame):
        super().__init__(keys.distinct())


def _build_in_predicate(key: str, ids: Sequence[int]) -> str:
    """Build a SQL predicate that matches ``ids``, which must be sorted in ascending order.

    For a long IN list, Parquet predicate pushdown checks only the minimum and maximum against file and page
    statistics. The ids are therefore also expressed as ranges, split at the widest gaps between them.
    """
    if not ids:
        return "false"
    split_points = heapq.nlargest(
        MAX_KEY_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
    )
    ranges = (
        (ids[start], ids[stop - 1])
        for start, stop in pairwise([0, *sorted(split_points), len(ids)])
    )
    range_predicate = " OR ".join(
        f"{key} = {a}L" if a == b else f"{key} >= {a}L AND {key} <= {b}L"
        for a, b in ranges
    )
    in_list = ", ".join(f"{value}L" for value in ids)
    return (
        range_predicate
        if len(ids) <= MAX_KEY_RANGES
        else f"{key} IN ({in_list}) AND ({range_predicate})"
    )


def with_size_above(
    df: DataFrame, key: str, salt_by: str, name: str, threshold: int
) -> DataFrame:
    """Like ``with_group_size``, but the size is null for groups of at most ``threshold`` rows.

    The larger groups are usually few enough to broadcast, in which case ``df`` is checkpointed but not shuffled.
    """
    df = checkpoint(df)
    sizes = df.groupBy(key).agg(count("*").alias(name)).filter(col(name) > threshold)
    return Lookup(sizes, name).join(df, key, salt_by, "left", load=name)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, but only up to ``windowGroupLimitThreshold``. For a
    larger ``n``, each group is salted and reduced per bucket first.
    """

    def take_top_n(
        source_df: DataFrame, partition_cols: Sequence[str | Column]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return source_df.withColumn("rank", rank).filter(col("rank") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, [*keys, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))]
        )
    return take_top_n(df, keys).withColumn("rank", col("rank").cast("bigint"))
