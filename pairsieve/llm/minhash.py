"""MinHash near-duplicate detection: LSH banding, signature checks, exact verification and connected components.

Exact duplicates are first collapsed into one node. Nodes whose signatures match on a whole band share a bucket. The
pairs in a bucket are never materialized. Instead, nodes are partitioned into blocks of bounded size, so that a cluster
of similar texts mostly shares a block. Signatures are compared in tiles to find the blocks that hold a candidate match
for each node. Only then are texts shuffled, once per such block, and each tile of texts returns star edges
(``node, root``) instead of all matching pairs.

Rounds that compare only within blocks have linear cost and connect most of a cluster regardless of its size. A final
exhaustive round compares all nodes that share a bucket but are not yet connected, so no edge is missed.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from pairsieve.llm.rows import (
    document_key,
    map_tiles,
    deduplicate_by_key,
    pack_rows,
    row_udf,
    sanitize_text,
    unpack_rows,
)
from pairsieve.llm.shingles import MinHash
from pairsieve.llm.stars import star_components
from pairsieve.operators.skew import KeySet, Lookup
from pairsieve.session import checkpoint

# Target number of texts per block or tile side, and target bytes of text per block.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 * 2**20

# Within-block rounds continue while each leaves at most this fraction of the components in oversized buckets.
ROUND_PROGRESS_RATIO = 0.75


def minhash_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and every edge is verified on the full shingle sets.
    A text that is null or has no words has no shingles and matches nothing. Long texts are sketched and compared in
    full, using memory proportional to their length. Duplicate rows each produce an output row. Null ids are skipped
    when choosing ``component_id``, which is null only if all ids in the component are. Other columns are ignored, and
    empty input returns no rows.
    """
    components = _assign_components(docs, minhash)
    return components.select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_minhash_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per ``minhash_groups`` component, preserving all columns of ``docs`` regardless of name.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content.
    """
    duplicates = checkpoint(
        _assign_components(docs, minhash).filter("component_size > 1")
    )
    keys_to_drop = KeySet(duplicates.filter("key != first").select("key"))
    retained = keys_to_drop.join(
        pack_rows(docs, key=document_key()), "key", "key", "left_anti"
    )
    return unpack_rows(deduplicate_by_key(retained, duplicates.filter("key = first")))


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its component's smallest key (``first``) and size."""
    text = sanitize_text().cast("binary")
    sketch = row_udf(
        minhash.sketch, "n_shingles bigint, digest binary, signature binary"
    )(text)
    sketches = docs.select(
        document_key().alias("key"),
        octet_length(text).alias("bytes"),
        sketch.alias("sketch"),
    )
    sketches = checkpoint(
        sketches.select(
            "key", "bytes", "sketch.*", monotonically_increasing_id().alias("row_no")
        )
    )

    by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "signature")
    nodes = by_digest.agg(
        _min_document_key().alias("key"),
        F.max("bytes").alias("bytes"),
        F.count("*").alias("copies"),
    )
    nodes = checkpoint(nodes.withColumn("node", monotonically_increasing_id()))
    texts = deduplicate_by_key(
        pack_rows(docs.select("doc_id", "text"), key=document_key()), sketches
    )
    labelled = _with_component_labels(
        nodes.drop("signature"), _find_connected_components(nodes, texts, minhash)
    )

    components = labelled.groupBy("label").agg(
        _min_document_key().alias("first"), F.sum("copies").alias("component_size")
    )
    component_lookup = Lookup(components.filter("component_size > 1"), "component_size")
    assignments = component_lookup.join(
        labelled, "label", "node", load="component_size"
    )
    assignments = Lookup(
        assignments.select("digest", "copies", "first", "component_size"), "copies"
    )
    singleton_defaults = {
        "first": coalesce("first", "key"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return assignments.join(
        sketches.drop("signature"), "digest", "row_no", "left"
    ).withColumns(singleton_defaults)


def _min_document_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").select(
        *df.columns, coalesce("root", "node").alias("label")
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node, root`` for the connected components of all verified edges between nodes that share a bucket."""
    members = _find_shared_buckets(nodes, minhash)
    components = nodes.limit(0).selectExpr("node", "node AS root")
    prev_remaining = math.inf
    is_oversized = col("outsiders") > BLOCK_TEXTS
    for round_no in count():
        labelled = _with_component_labels(members, components)
        buckets = Lookup(
            _find_unresolved_buckets(labelled, round_no),
            "size",
            crowd=F.sum(when(is_oversized, col("components"))),
        )
        if not buckets.size:
            break
        remaining = buckets.measured["crowd"] or 0
        is_final_round = (
            round_no > 0 and not 0 < remaining <= ROUND_PROGRESS_RATIO * prev_remaining
        )
        unsettled = buckets.join(labelled, "bucket", "node", load="size")
        if is_final_round:
            tiles = _build_exhaustive_tiles(unsettled, nodes, round_no)
        else:
            blocks = _assign_blocks(
                unsettled.filter(is_oversized) if round_no else unsettled,
                nodes,
                round_no,
            )
            tiles = blocks.selectExpr(
                "*", "block AS tile", "true AS asks", "true AS answers"
            )
        components = star_components(
            components.union(_verify_candidates(tiles, nodes, texts, minhash))
        )
        prev_remaining = remaining
        if is_final_round:
            break
    return components


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket, node`` for each signature band shared with at least one other node."""
    band_starts = sequence(
        lit(1), lit(minhash.bands * minhash.band_minima), lit(minhash.band_minima)
    )
    band = substring("signature", "start", lit(minhash.band_minima))
    members = nodes.withColumn("start", explode(band_starts)).select(
        xxhash64("start", band).alias("bucket"), "node"
    )
    shared_buckets = Lookup(
        members.groupBy("bucket").count().filter("count > 1"), "count"
    )
    return checkpoint(
        shared_buckets.join(members, "bucket", "node", "left_semi", load="count")
    )


def _find_unresolved_buckets(labelled: DataFrame, round_no: int) -> DataFrame:
    """Return the buckets that span multiple ``components``, with their ``size``.

    ``main`` is the bucket's largest component, ``outsiders`` counts the nodes outside it, and ``leader`` is the
    minimum node hash for this round.
    """
    component_stats = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("size"),
        F.min(xxhash64(lit(round_no), "node")).alias("leader"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        max_by("label", "size").alias("main"),
        F.min("leader").alias("leader"),
    )
    return buckets.filter("outsiders > 0")


def _assign_blocks(unsettled: DataFrame, nodes: DataFrame, round_no: int) -> DataFrame:
    """Partition nodes into blocks, returning ``node, label, signature, block``.

    Nodes with the same minimum ``leader`` are likely to be similar, so they are co-located.
    """
    node_leaders = unsettled.groupBy("node").agg(
        F.min("label").alias("label"), F.min("leader").alias("leader")
    )
    node_leaders = checkpoint(
        node_leaders.join(nodes.select("node", "bytes", "signature"), "node")
    )
    block_count = ceil(
        F.sum(greatest("bytes", lit(BLOCK_BYTES // BLOCK_TEXTS))) / BLOCK_BYTES
    )
    clusters = node_leaders.groupBy("leader").agg(
        block_count.alias("blocks"), F.count("*").alias("size")
    )
    with_block_counts = Lookup(clusters.filter("blocks > 1"), "size").join(
        node_leaders, "leader", "node", "left", load="size"
    )
    salt = pmod(xxhash64("node", lit(round_no)), coalesce("blocks", lit(1)))
    return with_block_counts.select(
        "node", "label", "signature", xxhash64("leader", salt).alias("block")
    )


def _build_exhaustive_tiles(
    unsettled: DataFrame, nodes: DataFrame, round_no: int
) -> DataFrame:
    """Build tiles that cover every pair of nodes sharing a bucket but not a component.

    Buckets with the same leader overlap heavily, so they are merged. In a large merged bucket, nodes outside the main
    component get separate blocks. The main component is then compared with only those few blocks, rather than with
    each of its own blocks that happens to contain such a node.
    """
    merged = checkpoint(
        unsettled.select(col("leader").alias("bucket"), "node", "label").distinct()
    )
    members = Lookup(_find_unresolved_buckets(merged, round_no), "size").join(
        merged, "bucket", "node", load="size"
    )
    needs_separate_block = (col("label") != col("main")) & (col("size") > BLOCK_TEXTS)
    rekeyed = members.withColumn(
        "leader", col("leader").bitwiseXOR(needs_separate_block.cast("bigint"))
    )
    return _build_bucket_tiles(members).join(
        _assign_blocks(rekeyed, nodes, round_no), "node"
    )


def _build_bucket_tiles(unsettled: DataFrame) -> DataFrame:
    """Split each bucket into a grid of tiles, with nodes outside the main component as rows and all nodes as columns.

    The main component is never compared with itself.
    """
    num_rows, num_cols = (
        ceil(col(name) / BLOCK_TEXTS) for name in ("outsiders", "size")
    )
    node_row = when(col("label") != col("main"), pmod(xxhash64("node"), num_rows))
    node_col = pmod(xxhash64("node"), num_cols)
    is_query = col("down").eqNullSafe(node_row)
    tile_cols = when(is_query, sequence(lit(0).cast("bigint"), num_cols - 1)).otherwise(
        array(node_col)
    )
    replicated = unsettled.withColumn(
        "down", explode(sequence(lit(0).cast("bigint"), num_rows - 1))
    )
    return replicated.withColumn("across", explode(tile_cols)).select(
        "node",
        xxhash64("bucket", "down", "across").alias("tile"),
        is_query.alias("asks"),
        (col("across") == node_col).alias("answers"),
    )


def _verify_candidates(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare signatures within each tile, then co-locate the candidates' texts and verify on full shingle sets."""
    candidates = map_tiles(
        tiles, minhash.agreeing_blocks, "node bigint, block bigint, other_block bigint"
    )
    block_pair_key = xxhash64(
        least("block", "other_block"), greatest("block", "other_block")
    )
    node_tiles = candidates.select("node", block_pair_key.alias("tile")).distinct()
    tile_lookup = Lookup(node_tiles.join(nodes, "node").select("key", "node", "tile"))
    tile_texts = tile_lookup.join(texts, "key", "key").select(
        "tile", "node", sanitize_text("row.text").cast("binary").alias("text")
    )
    return map_tiles(
        tile_texts if tile_lookup.size else tile_texts.limit(0),
        minhash.confirmed_stars,
        "node bigint, root bigint",
    )
