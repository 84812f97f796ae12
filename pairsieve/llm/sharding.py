"""Split documents into byte-balanced shards using histogram sort.

The sort needs splitters: keys at given quantiles of the total bytes. Sampling would only estimate them, so each pass
instead computes an exact byte histogram between probe keys, using a narrow DataFrame of keys and sizes, and adds probes
to intervals where a splitter is still too far from its target. The full documents are then shuffled once.

Each shard is split into several range partitions, so a low shard count does not limit parallelism. The histogram also
gives the row offset of each splitter, which lets every partition number its rows independently.

A splitter cannot divide rows with the same key. If a key is too skewed to meet a target, only its rows are numbered
and salted across the unused keys that follow it, which preserves the sort order. The splitters are then recomputed.
"""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from pairsieve.functions.weights import integer_divide
from pairsieve.llm.rows import document_key, pack_rows, sanitize_text, unpack_rows
from pairsieve.operators.ordering import with_position
from pairsieve.session import checkpoint, checkpoint_with_metrics
from pairsieve.sources.tables import create_small_df

MIN_RANGES = 32
RANGE_BYTES = 2**30
RANGE_TOLERANCE = 0.1
PROBES_PER_INTERVAL = 32
ID_BITS = 24


class _SkewedKey(NamedTuple):
    """A key that straddles a target boundary, with its row count and the distance (``room``) to the next used key."""

    key: int
    rows: int
    room: int


def shuffle_key(seed: int = 0) -> Column:
    """Build a pseudorandom sort key. Identical texts sort together, and an id hash in the low bits lets them split."""
    id_mask = 2**ID_BITS - 1
    text_hash, id_hash = (
        xxhash64(lit(seed), value) for value in (sanitize_text(), col("doc_id"))
    )
    return text_hash.bitwiseAND(~id_mask).bitwiseOR(id_hash.bitwiseAND(id_mask))


def shard_documents(
    docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Sort ``docs`` by a bigint ``key`` (default: ``shuffle_key``) into shards of nearly equal size.

    Adds ``size`` (UTF-8 byte length of the text plus 1), ``shard`` (zero-based) and ``slot`` (contiguous zero-based
    position within the shard), replacing any columns with those names. A boundary deviates from its target by at
    most ``tolerance`` times the shard size, or half the largest document. Identical texts, equal keys and duplicate
    rows are split only when needed to meet this bound. A key's salt bucket count is limited by the distance to the
    next key, so consecutive keys are never split, and a boundary may then deviate by half a bucket.

    A null text has size 1 and a null key is treated as 0. Ties are broken by id and text, so the result does not
    depend on input order. Long texts are never split. Other columns pass through unchanged, regardless of their names.
    Shards may be empty if there are very few documents, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    key = coalesce((shuffle_key() if key is None else key).cast("bigint"), lit(0))
    rows = pack_rows(
        docs,
        key=key,
        size=octet_length(sanitize_text()).cast("bigint") + 1,
        tie=document_key(),
    )
    sizes, metrics = checkpoint_with_metrics(
        rows.select("key", "size"), total=F.sum("size"), largest=F.max("size")
    )

    total = metrics["total"] or 0
    ranges_per_shard = math.ceil(max(MIN_RANGES, total / RANGE_BYTES) / shards)
    targets = (
        np.arange(1, shards * ranges_per_shard) / ranges_per_shard * total / shards
    )
    max_error = min(tolerance, RANGE_TOLERANCE / ranges_per_shard) * total / shards
    splitters, offsets, skewed = _find_splitters(
        sizes, targets if total else targets[:0], max_error, metrics["largest"]
    )
    if skewed:
        rows = _salt_skewed_keys(rows, skewed)
        sizes = checkpoint(rows.select("key", "size"))
        splitters, offsets, _ = _find_splitters(
            sizes, targets, max_error, metrics["largest"]
        )
    first_slots = (
        offsets
        - offsets[np.arange(len(offsets)) // ranges_per_shard * ranges_per_shard]
    )

    @arrow_udf("range int, first_slot bigint")
    def assign_range(keys: pa.Array) -> pa.Array:
        ranges = np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32)
        return pa.StructArray.from_arrays(
            [ranges, first_slots[ranges]], ["range", "first_slot"]
        )

    assigned = rows.withColumn("place", assign_range("key")).select(
        *rows.columns, "place.*"
    )
    row_num = row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
    numbered = assigned.repartitionById(shards * ranges_per_shard, "range").withColumn(
        "slot", col("first_slot") + row_num - 1
    )
    shard = integer_divide(col("range"), lit(ranges_per_shard)).cast("int")
    return unpack_rows(numbered, size=col("size"), shard=shard, slot=col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _salt_skewed_keys(rows: DataFrame, skewed_keys: list[_SkewedKey]) -> DataFrame:
    """Salt each skewed key with its rows' sort positions, scaled to fit the gap before the next used key."""
    offsets = accumulate((skewed.rows for skewed in skewed_keys), initial=0)
    salt_specs = [
        (skewed.key, offset, -(-skewed.rows // skewed.room))
        for skewed, offset in zip(skewed_keys, offsets)
    ]
    keys = broadcast(
        create_small_df(
            rows.sparkSession,
            salt_specs,
            "key bigint, earlier bigint, rows_per_key bigint",
        )
    )
    # Row ids only break ties between duplicate rows, which are interchangeable. Checkpoint to keep the ids stable.
    skewed_rows = checkpoint(
        rows.join(keys, "key").withColumn("row_no", monotonically_increasing_id())
    )
    numbered = with_position(skewed_rows, ["key", "tie", "row_no"], "position")
    salted = numbered.withColumn(
        "key", expr("key + (position - earlier - 1) DIV rows_per_key")
    )
    return rows.join(keys, "key", "left_anti").unionByName(salted.select(rows.columns))


def _find_splitters(
    sizes: DataFrame, targets: np.ndarray, max_error: float, max_doc_size: int
) -> tuple[np.ndarray, np.ndarray, list[_SkewedKey]]:
    """Return the start key of each range except the first, the row offset of each range, and the skewed keys.

    At most one skewed key is reported per target. Trailing empty ranges are omitted.
    """
    (splitters, offsets), skewed_keys = np.zeros((2, len(targets)), np.int64), set()
    pending = np.arange(len(targets))
    probes = _evenly_spaced_probes(-(2**63), 2**63 - 1)
    row_count = 0
    while len(pending):
        min_keys, max_keys, byte_counts, row_counts = _histogram(sizes, probes)
        cum_bytes, cum_rows = (
            np.append(0, counts.cumsum()) for counts in (byte_counts, row_counts)
        )
        row_count, target = cum_rows[-1], targets[pending]
        target_bin = np.searchsorted(cum_bytes[1:-1], target, "right")
        nearest = target_bin + (
            cum_bytes[target_bin + 1] - target < target - cum_bytes[target_bin]
        )
        splitters[pending], offsets[pending] = (
            min_keys.take(nearest, mode="clip"),
            cum_rows[nearest],
        )

        is_small_group = (min_keys >> ID_BITS == max_keys >> ID_BITS) & (
            byte_counts <= max_doc_size
        )
        exceeds_tolerance = (
            abs(cum_bytes[nearest] - target) > max_error
        ) & ~is_small_group[target_bin]
        needs_refinement = exceeds_tolerance & (min_keys < max_keys)[target_bin]
        for idx in target_bin[exceeds_tolerance & ~needs_refinement]:
            key, next_key = [*min_keys[idx : idx + 2].tolist(), 2**63][:2]
            if next_key - key > 1:
                skewed_keys.add(_SkewedKey(key, int(row_counts[idx]), next_key - key))
        pending, split_bins = pending[needs_refinement], np.unique(
            target_bin[needs_refinement]
        )
        new_probes = (
            _evenly_spaced_probes(int(min_keys[idx]), int(max_keys[idx]))
            for idx in split_bins
        )
        probes = np.unique(
            np.concatenate(
                [
                    min_keys[split_bins],
                    min_keys.take(split_bins + 1, mode="clip"),
                    *new_probes,
                ]
            )
        )
    has_rows = offsets < row_count
    return (
        np.sort(splitters[has_rows]),
        np.append(0, np.sort(offsets[has_rows])),
        sorted(skewed_keys),
    )


def _evenly_spaced_probes(min_key: int, max_key: int) -> np.ndarray:
    """Return evenly spaced probe keys in ``(min_key, max_key]``."""
    steps = range(PROBES_PER_INTERVAL, 0, -1)
    return np.array(
        [max_key - (max_key - min_key) * step // (len(steps) + 1) for step in steps],
        np.int64,
    )


def _histogram(sizes: DataFrame, probes: np.ndarray) -> list[np.ndarray]:
    """Return the min key, max key, byte count and row count of each non-empty interval between probes, in key order."""

    @arrow_udf("bigint")
    def assign_interval(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(probes, keys.to_numpy(), "right"))

    aggregations = [F.min("key"), F.max("key"), F.sum("size"), count("*")]
    intervals = (
        sizes.withColumn("interval", assign_interval("key"))
        .groupBy("interval")
        .agg(*aggregations)
    )
    return [
        column.to_numpy()
        for column in intervals.toArrow().sort_by("interval").columns[1:]
    ]
