"""SimHash near-duplicate detection using deletion-variant signatures.

For a maximum Hamming distance d, fingerprints are split into d // 2 + 1 segments, so a similar pair has a segment
that differs in at most one bit. Each fingerprint is indexed under every full segment and every variant of it with
one wildcard bit. Similar fingerprints then share a signature: an equi-join finds the candidates and a bit count
verifies them. Two 32-bit segments are far more selective than the four 16-bit ones that exact matching would need.

The join runs on distinct fingerprints, so exact duplicates never enter it. Large clusters of near duplicates turn a
few signatures into hot keys. Those buckets are split until each fits in a task, and emit a spanning forest instead
of all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from pairsieve.functions.pairs import ordered_pair
from pairsieve.llm.rows import (
    document_key,
    deduplicate_by_key,
    pack_rows,
    row_udf,
    sanitize_text,
    unpack_rows,
)
from pairsieve.operators.clustering import connected_components
from pairsieve.operators.skew import KeySet, Lookup, hot_keys, salted_join
from pairsieve.session import checkpoint

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 7

# A segment value shared by more distinct fingerprints than this is a hot key. This bounds the join fan-out per row.
JOINED_BUCKET = 32
# Maximum number of fingerprints compared pairwise in one UDF call.
TASK_BUCKET = 4096


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. No link is missed. Null texts and texts without words get fingerprint 0
    and are linked like any other. Long texts are not truncated. Duplicate input rows each produce an output row. Null
    ids are skipped when choosing ``component_id``, which is null only if all ids in the component are. Other columns
    are ignored, and empty input returns no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving the columns of ``docs``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row content.
    """
    duplicates = checkpoint(
        _assign_components(docs, shingle_words, max_distance).filter(
            "component_size > 1"
        )
    )
    is_canonical = col("key") == col("first")
    dropped_keys = KeySet(duplicates.filter(~is_canonical).select("key"))
    canonical_rows = dropped_keys.join(
        pack_rows(docs, key=document_key()), "key", "key", "left_anti"
    )
    return unpack_rows(
        deduplicate_by_key(canonical_rows, duplicates.filter(is_canonical))
    )


def fingerprint_of(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bitwise majority of the XXH64 hashes of its shingles, as a signed integer.

    Only A-Z is lowercased. A text with fewer than ``shingle_words`` words becomes a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_spanning_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Find enough pairs of distinct ``fingerprint`` values within ``max_distance`` to span each connected component."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}, got {max_distance}"
        )
    segments = fingerprints.select(
        "fingerprint",
        explode(_bigint_array(_partition_bits(0, max_distance // 2 + 1))).alias(
            "segment"
        ),
    )
    buckets = segments.groupBy(
        "segment", col("fingerprint").bitwiseAND(col("segment")).alias("fingerprint")
    )
    hot_signatures = KeySet(
        _explode_variants(
            buckets.count().filter(col("count") > JOINED_BUCKET), max_distance
        ).select("signature")
    )

    index = _explode_variants(segments, max_distance)
    if not hot_signatures.size:
        return _joined_links(index, max_distance).distinct()
    joined = _joined_links(
        hot_signatures.join(index, "signature", "fingerprint", "left_anti"),
        max_distance,
    )
    forests = _oversized_bucket_links(
        hot_signatures.select_from(index, "signature", "fingerprint"), max_distance
    )
    return reduce(DataFrame.union, forests, joined).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the canonical key (``first``) and size of its component."""
    fingerprint = row_udf(
        partial(fingerprint_of, shingle_words=shingle_words), "bigint"
    )(sanitize_text().cast("binary"))
    rows = checkpoint(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    fingerprint_counts = checkpoint(rows.groupBy("fingerprint").count())
    components = connected_components(
        find_spanning_links(fingerprint_counts, max_distance)
    )

    labels = components.select(col("entity_id").alias("fingerprint"), "cluster_id")
    rows = salted_join(
        rows,
        labels,
        "fingerprint",
        "key",
        "left",
        hot_keys(fingerprint_counts, "fingerprint"),
    )
    rows = checkpoint(
        rows.select(
            "key", "fingerprint", coalesce("cluster_id", "fingerprint").alias("label")
        )
    )
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    groups = rows.groupBy("label").agg(
        canonical_key.alias("first"), count("*").alias("component_size")
    )
    return salted_join(
        rows, groups, "label", "key", hot=hot_keys(groups, "label", "component_size")
    )


def _partition_bits(mask: int, hands: int) -> list[int]:
    """Split the bits outside ``mask`` round-robin into ``hands`` groups, and return each group ORed with ``mask``."""
    free_bits = _single_bit_masks(~mask)
    return [mask | sum(free_bits[group::hands]) for group in range(hands)]


def _single_bit_masks(mask: int) -> list[int]:
    """Return each set bit of ``mask`` as a signed 64-bit integer."""
    return [
        bit
        for bit in (
            *(1 << shift for shift in range(FINGERPRINT_BITS - 1)),
            -1 << FINGERPRINT_BITS - 1,
        )
        if mask & bit
    ]


def _bigint_array(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _explode_variants(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per variant, with its ``wildcard`` bit (0 if none) and the ``mask`` of bits that must match."""
    wildcards = coalesce(
        *(
            when(
                col("segment") == segment,
                _bigint_array([0, *_single_bit_masks(segment)]),
            )
            for segment in _partition_bits(0, max_distance // 2 + 1)
        )
    )
    variants = segments.withColumn("wildcard", explode(wildcards))
    return _add_signatures(
        variants.withColumn("mask", col("segment").bitwiseXOR(col("wildcard")))
    )


def _add_signatures(variants: DataFrame) -> DataFrame:
    signature = struct(
        col("fingerprint").bitwiseAND(col("mask")).alias("bits"), "mask", "wildcard"
    )
    return variants.select(
        signature.alias("signature"), "fingerprint", "mask", "wildcard"
    )


def _joined_links(index: DataFrame, max_distance: int) -> DataFrame:
    """Join rows whose wildcard bit is clear to rows where it is set, so a pair matches once per segment."""
    bit_clear = index.filter("fingerprint & wildcard = 0").selectExpr(
        "fingerprint AS a", "mask AS mask_a"
    )
    bit_set = index.filter("fingerprint & wildcard = wildcard").selectExpr(
        "fingerprint AS b", "mask AS mask_b"
    )
    candidates = bit_clear.join(
        bit_set, expr("a & mask_a = b & mask_b AND mask_a = mask_b")
    )
    return candidates.filter(expr("bit_count(a ^ b)").between(1, max_distance)).select(
        ordered_pair("a", "b")
    )


def _oversized_bucket_links(index: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Yield the spanning forests of the buckets, one DataFrame per level of splitting.

    The unmasked bits of an oversized bucket are partitioned into d + 1 groups. By the pigeonhole principle, similar
    fingerprints match on at least one group, so they share one of the sub-buckets.
    """
    forest_udf = row_udf(
        partial(_spanning_forest, max_distance=max_distance),
        "array<struct<a:bigint,b:bigint>>",
    )
    split_mask_udf = row_udf(
        partial(_partition_bits, hands=max_distance + 1), "array<bigint>"
    )
    while True:
        index = checkpoint(index)
        # If all members have the same value at the wildcard bit, other buckets already cover every pair in this one.
        is_needed = expr(
            "(bit_or(fingerprint) ^ bit_and(fingerprint)) & max(wildcard) = max(wildcard)"
        )
        buckets = index.groupBy("signature").agg(
            count("*").alias("members"), is_needed.alias("is_needed")
        )
        oversized = Lookup(buckets.filter(col("members") > TASK_BUCKET), "members")

        small_bucket_rows = oversized.join(
            index, "signature", "fingerprint", "left_anti", load="members"
        )
        grouped = small_bucket_rows.groupBy("signature").agg(
            sort_array(collect_list("fingerprint")).alias("members")
        )
        yield grouped.select(
            inline(forest_udf("members", "signature.wildcard"))
        ).select(ordered_pair("a", "b"))
        if not oversized.size:
            return
        splits = Lookup(
            oversized.table.filter("is_needed").withColumn(
                "masks", split_mask_udf("signature.mask")
            ),
            "members",
        )
        index = splits.join(index, "signature", "fingerprint", load="members")
        index = _add_signatures(index.withColumn("mask", explode("masks"))).distinct()


def _spanning_forest(
    members: list[int], wildcard: int, max_distance: int
) -> list[tuple[int, int]]:
    """Build a spanning forest over the pairs that are within ``max_distance`` and differ in the wildcard bit."""
    unvisited = np.array(members, np.int64)
    stack = []
    edges = []
    while len(unvisited):
        if not stack:
            stack = unvisited[:1].tolist()
            unvisited = unvisited[1:]
        member = stack.pop()
        diff_bits = unvisited ^ member
        is_neighbor = (np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance) & (
            diff_bits & wildcard == wildcard
        )
        neighbors, unvisited = unvisited[is_neighbor].tolist(), unvisited[~is_neighbor]
        edges += [(member, neighbor) for neighbor in neighbors]
        stack += neighbors
    return edges
