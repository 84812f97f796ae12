"""Mix sources to target weights using fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order, and the resulting stream is split into numbered blocks.
A ``Schedule`` samples how many blocks each output shard takes from each source, and maps the shard's slots to block
numbers through a per-source permutation. Slots and blocks are then joined on the block number.

Planning uses only document sizes. Sorting and numbering are range-partitioned, so a source that dominates the corpus
does not cause skew, and document text is shuffled only when the requested output needs it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pairsieve.functions.weights import integer_divide
from pairsieve.llm.quality import WORD
from pairsieve.llm.rows import (
    document_key,
    deduplicate_by_key,
    pack_rows,
    row_udf,
    sanitize_text,
    unpack_with_text,
)
from pairsieve.llm.schedule import SLOT_SCHEMA, Schedule, allocate_capped_targets
from pairsieve.operators.ordering import with_running_totals
from pairsieve.operators.skew import salted_join
from pairsieve.session import checkpoint, get_shuffle_partitions
from pairsieve.sources.tables import create_small_df

# Sources are part of the mixture's configuration, and one row per source is collected and broadcast.
# Exceeding this limit raises an error.
MAX_SOURCES = 200_000


class Mixture:
    """A weighted mixture of the documents in ``docs``, grouped by ``source``. Sizes are measured in words.

    weights       a mapping of source to weight (0 for unlisted sources), or a sequence of weights cycled over the
                  sources in code point order, nulls last
    share         output size as a multiple of the total input size
    max_epochs    maximum times a document is sampled; a source's shortfall is redistributed to the others by weight
    block_words   words per block; only a source's final block and its last sampled block can be shorter
    shard_blocks  blocks per output shard, except for the last shard
    seed          random seed; the result depends on the seed and content, not on row order or partitioning

    Every source contributes exactly its target, rounded to a whole word. Null is treated as a regular source. Null and
    blank texts have size 0 and are never sampled, and very long texts span multiple blocks. Duplicate rows count as
    separate documents, ids may be null or duplicated, other columns may have any name, and empty input produces an
    empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 1024,
        shard_blocks: int = 1024,
        seed: int = 0,
    ):
        if min(max_epochs, block_words, shard_blocks) < 1 or min(share, seed) < 0:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be positive, share and seed not negative"
            )
        self._spark = docs.sparkSession
        self._block_words = block_words
        self._docs = pack_rows(
            docs, key=document_key(col("source").cast("string").alias("source"))
        )
        word_count = regexp_count(sanitize_text("row.text"), lit(WORD)).cast("bigint")
        # Row numbers only distinguish duplicate rows, which are interchangeable. The checkpoint keeps them stable.
        row_no = monotonically_increasing_id()
        sizes_df = checkpoint(
            self._docs.select("key", word_count.alias("size"), row_no.alias("row_no"))
        )

        names, source_sizes = _collect_source_sizes(sizes_df)
        caps = [max_epochs * size for size in source_sizes]
        targets = allocate_capped_targets(
            _resolve_weights(names, weights), caps, share * sum(source_sizes)
        )
        self._schedule = Schedule(
            source_sizes, list(map(round, targets)), block_words, shard_blocks, seed
        )
        sources_df = create_small_df(
            self._spark,
            zip(
                names,
                range(len(names)),
                source_sizes,
                accumulate(source_sizes, initial=0),
                map(float, targets),
            ),
            "source string, source_no bigint, source_size bigint, source_start bigint, target double",
        )

        sizes_df = sizes_df.join(
            broadcast(sources_df), col("key.source").eqNullSafe(col("source"))
        )
        sort_keys = ["source_no", xxhash64(lit(seed), "key"), "key", "row_no"]
        offsets_df = with_running_totals(sizes_df, sort_keys, end=col("size"))
        self._layout = checkpoint(
            offsets_df.withColumn("start", expr("end - size - source_start"))
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, taken`` for each input row.

        ``taken`` is the number of words sampled from the row, summed over all epochs.
        """
        taken_df = self._pieces().groupBy("row_no").agg(F.sum("words").alias("taken"))
        usage_df = self._layout.join(taken_df, "row_no", "left").fillna({"taken": 0})
        return usage_df.select(
            "key.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the columns of ``docs`` and the original id.

        If only some of a document's blocks are sampled, each contiguous span becomes a separate row.
        """
        firsts = col("pieces.first_word")
        stops = col("pieces.stop_word")
        span_bounds = array_except(firsts, stops), array_except(stops, firsts)
        spans_df = self._with_documents("epoch").select(
            "row", explode_outer(_slice_texts(*span_bounds)).alias("text")
        )
        return unpack_with_text(spans_df, coalesce("text", "row.text"))

    def packed_blocks(self) -> DataFrame:
        """Return the mixture as ``shard, slot, source, n_words, pieces``, each shard in one partition in slot order.

        A piece is a contiguous span of one document. It holds the zero-based ``first_word``, ``n_words``, an
        ``is_whole`` flag, and a ``document`` struct with the columns of ``docs`` and only the span's text.
        """
        text_slices = _slice_texts(col("pieces.first_word"), col("pieces.stop_word"))
        sliced_df = self._with_documents().withColumn("cut", text_slices)
        zipped = arrays_zip("pieces", coalesce("cut", array()).alias("cut"))
        pieces_df = sliced_df.select("key", "row", inline_outer(zipped)).select(
            "key.source", "row", "pieces.*", "cut"
        )
        document = col("row").withField("text", coalesce("cut", "row.text"))
        if "n_chars" in pieces_df.schema["row"].dataType.names:
            document = document.withField(
                "n_chars", coalesce(length("cut"), "row.n_chars")
            )
        n_words = (col("stop_word") - col("first_word")).alias("n_words")
        piece = struct(
            "offset",
            "first_word",
            n_words,
            isnull("cut").alias("is_whole"),
            document.alias("document"),
        )
        sorted_pieces = array_sort(
            collect_list("piece"),
            lambda a, b: signum(a["offset"] - b["offset"]).cast("int"),
        )
        slots_df = pieces_df.select(
            "shard", "slot", "source", piece.alias("piece")
        ).repartition("shard")
        blocks_df = slots_df.groupBy("shard", "slot", "source").agg(
            F.sum("piece.n_words"), sorted_pieces
        )
        return blocks_df.toDF(
            "shard", "slot", "source", "n_words", "pieces"
        ).sortWithinPartitions("shard", "slot")

    def blocks(self) -> DataFrame:
        """Return the mixture as ``shard, slot, source, n_words, text``, with newlines between a block's documents."""
        return (
            self.packed_blocks()
            .withColumn("text", array_join("pieces.document.text", "\n"))
            .drop("pieces")
        )

    def _pieces(self) -> DataFrame:
        """Map slots to document spans: ``words`` words from ``first_word``, placed at ``offset`` in the block."""
        shard_count = self._schedule.shard_count
        block_size = lit(self._block_words)
        shards_df = self._spark.range(
            shard_count,
            numPartitions=max(min(shard_count, get_shuffle_partitions(self._spark)), 1),
        )
        slots_df = shards_df.mapInArrow(self._schedule.slots_of_shards, SLOT_SCHEMA)

        start = col("start")
        end = col("start") + col("size")
        block_ids = sequence(
            integer_divide(start, block_size), integer_divide(end - 1, block_size)
        )
        doc_blocks_df = self._layout.filter("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * block_size
        first = greatest(start, block_start)
        stop = least(end, block_start + col("block_words"))
        # Force a sort-merge join: Spark estimates the slot count from the shard count and would broadcast the slots.
        pieces_df = doc_blocks_df.join(
            slots_df.hint("merge"), ["source_no", "block"]
        ).filter(first < stop)
        return pieces_df.withColumns(
            {
                "first_word": first - start,
                "words": stop - first,
                "offset": first - block_start,
            }
        )

    def _with_documents(self, *extra_group_cols: str) -> DataFrame:
        """Join each sampled document's packed ``row`` to the array of its ``pieces``."""
        piece = struct(
            "first_word",
            expr("first_word + words AS stop_word"),
            "shard",
            "slot",
            "offset",
        )
        sampled = self._pieces().groupBy("row_no", "key", "size", *extra_group_cols)
        sampled = checkpoint(
            sampled.agg(sort_array(collect_list(piece)).alias("pieces"))
        )
        return salted_join(
            sampled, deduplicate_by_key(self._docs, self._layout), "key", "row_no"
        )


def unpack_documents(packed_blocks: DataFrame) -> DataFrame:
    """Explode the pieces of ``Mixture.packed_blocks`` into document rows, preserving block order."""
    return packed_blocks.select(inline("pieces.document"))


def _collect_source_sizes(sizes_df: DataFrame) -> tuple[list[str | None], list[int]]:
    source_totals = (
        sizes_df.groupBy("key.source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in source_totals], [size for _, size in source_totals]


def _resolve_weights(
    names: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> list[float]:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        return [weights.get(name, 0) for name in names]
    return list(islice(cycle(weights), len(names)))


def _slice_texts(firsts: Column, stops: Column) -> Column:
    """Slice a row's text into the word ranges ``[first, stop)``.

    Returns null if the whole text is used, in which case the text is never sent to the Python worker.
    """
    is_partial = (array_max(firsts) > 0) | (array_min(stops) < col("size"))
    return row_udf(_slice_words, "array<string>")(
        when(is_partial, sanitize_text("row.text")).cast("binary"), firsts, stops
    )


def _word_start_offsets(text: bytes) -> np.ndarray:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    return np.flatnonzero(is_space[:-1] > is_space[1:])


def _slice_words(
    text: bytes | None, firsts: list[int], stops: list[int]
) -> list[bytes] | None:
    """Slice by word range, keeping trailing whitespace so that adjacent slices concatenate to the original text."""
    if text is None:
        return None
    boundaries = np.concatenate([[0], _word_start_offsets(text)[1:], [len(text)]])
    return [
        text[boundaries[first] : boundaries[stop]] for first, stop in zip(firsts, stops)
    ]
