"""Term-distribution divergence between the sources of each language, and each source's most distinctive terms.

One ``CountVectorizer`` is fitted per language, keeping every term that meets the minimum document frequency. The sparse
document vectors are summed per source, like ``Summarizer.sum`` but in integers and without densifying them. Sources are
then compared pairwise on the terms they use; all other terms have the smoothed baseline on both sides and are handled
in bulk. The comparison is tiled by source and term, so no task holds a whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    split,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from pairsieve.functions.weights import integer_divide
from pairsieve.llm.rows import limit_arrow_batch_size, sanitize_text
from pairsieve.llm.terms import TOKENIZED_SCHEMA, build_vocabulary_term_lists, tokenized
from pairsieve.operators.skew import Lookup, first_per_group, with_group_size
from pairsieve.session import (
    checkpoint,
    new_scratch_path,
    get_shuffle_partitions,
    run_concurrently,
)
from pairsieve.sources.tables import create_small_df

# Relative frequencies are fixed-point integers at this scale, computed after adding ``SMOOTHING`` to every count.
SCALE = 10**9
SMOOTHING = 5
_MAX_BIGINT_SAFE_COUNT = (2**63 - 1) // SCALE - SMOOTHING

# Passed as ``vocabSize`` so that only ``minDF`` limits the vocabulary.
MAX_INT32 = 2**31 - 1
# A vectorizer is fitted per language and its vocabulary is broadcast. Exceeding a limit raises; nothing is truncated.
MAX_LANGUAGES = 10_000
MAX_VOCABULARY = 50_000_000
MAX_CONCURRENT_LANGUAGES = 4

TILE_SOURCES = 64
TILE_TERMS = 8192

# A task aggregates and flushes its buffered vector entries once their number exceeds this threshold.
PENDING_ENTRIES = 2_000_000
TERMS_PER_PARTIAL_SUM = 256

_COUNTS_SCHEMA = "group_no bigint, term int, count bigint"
_VOCABULARY_SCHEMA = "lang_no int, term int, item string"


def audit_sources(
    docs: DataFrame, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` rows for each ``(lang, source)`` group in ``docs``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms that appear in at least ``min_documents`` of its documents. In a group, or a whole language, with N
    occurrences of those terms, each term has the scaled frequency
    1 + floor(SCALE * (count + SMOOTHING) / (N + SMOOTHING * V)). All arithmetic is exact. ``part`` is one of:

    pair  one row per other source in the language, with the L1 distance between frequencies over the vocabulary
    term  the group's ``top_terms`` observed terms whose frequency most exceeds the language's, with the difference

    Rows are ranked by descending value, then by item in UTF-8 order. A null text, language or source is treated as an
    empty string. Long texts are not truncated and duplicate rows are counted each time. A group with no vocabulary
    terms still gets its pair rows. Other columns are ignored, and empty input returns no rows.
    """
    if min(min_documents, top_terms) < 1:
        raise ValueError("min_documents and top_terms must be positive")
    group_key = struct(
        sanitize_text("lang").alias("lang"), sanitize_text("source").alias("source")
    )
    docs = docs.select(group_key.alias("group"), sanitize_text().alias("text"))
    groups, language_count = _assign_group_ids(docs, min_documents)
    counts, vocabulary = _term_counts(docs, groups, language_count, min_documents)

    vocab_sizes = vocabulary.groupBy("lang_no").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("group_no").agg(F.sum("count").alias("total"))
    groups = groups.table.join(broadcast(vocab_sizes), "lang_no", "left").join(
        totals, "group_no", "left"
    )
    count_cols = ["terms", "total"]
    groups = Lookup(
        groups.select("group_no", "lang_no", "group.*", *count_cols).fillna(
            0, count_cols
        ),
        "terms",
    )
    freqs = groups.join(counts, "group_no", "term", load="terms").withColumn(
        "share", _scaled_frequency(col("count"))
    )

    pairs = _pairwise_distances(freqs, groups.table).withColumn("part", lit("pair"))
    terms = _top_distinctive_terms(freqs, vocabulary, groups, top_terms).withColumn(
        "part", lit("term")
    )
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", col("rank").cast("int")
    )


def _scaled_frequency(count: Column) -> Column:
    """Return the smoothed fixed-point frequency. Decimals are slow, so they are used only if bigint would overflow."""
    smoothed = count + SMOOTHING
    denominator = greatest(col("total") + SMOOTHING * col("terms"), lit(1))
    bigint_freq, decimal_freq = (
        integer_divide(smoothed.cast(dtype) * SCALE, denominator)
        for dtype in ("bigint", "decimal(19,0)")
    )
    return 1 + when(count <= _MAX_BIGINT_SAFE_COUNT, bigint_freq).otherwise(
        decimal_freq
    )


def _assign_group_ids(docs: DataFrame, min_documents: int) -> tuple[Lookup, int]:
    """Assign each ``group`` a ``group_no``, and a ``lang_no`` if its language has at least ``min_documents`` rows."""
    groups = checkpoint(
        docs.groupBy("group")
        .count()
        .withColumn("group_no", monotonically_increasing_id())
    )
    languages = groups.groupBy("group.lang").agg(F.sum("count").alias("documents"))
    languages = (
        languages.filter(col("documents") >= min_documents)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"an audit takes at most {MAX_LANGUAGES} languages")
    lang_ids = create_small_df(
        docs.sparkSession,
        enumerate(lang for lang, _ in languages),
        "lang_no int, lang string",
    )
    groups_with_ids = groups.join(
        broadcast(lang_ids), col("group.lang") == col("lang"), "left"
    )
    return Lookup(groups_with_ids.drop("lang"), "count"), len(languages)


def _term_counts(
    docs: DataFrame, groups: Lookup, language_count: int, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-group term counts (``_COUNTS_SCHEMA``) and the vocabulary (``_VOCABULARY_SCHEMA``).

    The tokenized texts are first written partitioned by language, so each vectorizer scans only its own partition
    regardless of the number of languages.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "terms")
    limit_arrow_batch_size(spark)
    eligible_docs = groups.join(docs, "group", "text", load="count").filter(
        "lang_no IS NOT NULL"
    )
    texts = eligible_docs.select("lang_no", "group_no", col("text").cast("binary"))
    tokens = texts.mapInArrow(
        partial(tokenized, pools=get_shuffle_partitions(spark)),
        f"lang_no int, {TOKENIZED_SCHEMA}",
    )
    tokens.write.option("parquet.enable.dictionary", False).partitionBy(
        "lang_no"
    ).parquet(scratch_path)

    def vectorize(lang_no: int) -> tuple[DataFrame, DataFrame]:
        lang_docs = spark.read.schema(TOKENIZED_SCHEMA).parquet(
            f"{scratch_path}/lang_no={lang_no}"
        )
        vectorizer = CountVectorizer(minDF=min_documents, vocabSize=MAX_INT32)
        model = (
            vectorizer.setInputCol("terms")
            .setOutputCol("vector")
            .fit(build_vocabulary_term_lists(lang_docs, min_documents))
        )
        terms = model.vocabulary
        if len(terms) > MAX_VOCABULARY:
            raise ValueError(
                f"a language keeps more than {MAX_VOCABULARY} terms; raise min_documents"
            )
        lang_vocab = spark.createDataFrame(
            pa.table(
                {"term": np.arange(len(terms)), "item": pa.array(terms, pa.string())}
            )
        )
        vectors = model.transform(
            lang_docs.filter("group_no IS NOT NULL").withColumn(
                "terms", split("text", " ")
            )
        )
        return _sum_sparse_vectors(vectors), lang_vocab.select(lit(lang_no), "*")

    results = run_concurrently(
        spark, vectorize, zip(range(language_count)), MAX_CONCURRENT_LANGUAGES
    )
    empty_dfs = create_small_df(spark, [], _COUNTS_SCHEMA), create_small_df(
        spark, [], _VOCABULARY_SCHEMA
    )
    counts, vocabulary = (
        checkpoint(reduce(DataFrame.union, dfs)) for dfs in zip(empty_dfs, *results)
    )
    return counts, vocabulary


def _sum_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Sum ``vector`` per group into one row per term. Map-side aggregation spreads a skewed group across tasks."""
    sparse = vectors.select("group_no", unwrap_udt("vector").alias("vector"))
    partials = sparse.mapInArrow(
        _partial_sums,
        "group_no bigint, part int, entries array<struct<term:int,count:bigint>>",
    )
    entries = partials.repartition("group_no", "part").select(
        "group_no", "part", inline_outer("entries")
    )
    return (
        entries.groupBy("group_no", "part", "term")
        .agg(F.sum("count").alias("count"))
        .drop("part")
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        terms = batch["vector"].field("indices")
        counts = batch["vector"].field("values")
        groups = batch["group_no"].take(terms.value_parent_indices())
        pending.append(
            pa.table(
                {
                    "group_no": groups,
                    "term": terms.flatten(),
                    "n": counts.flatten().cast(pa.int64()),
                }
            )
        )
        if sum(map(len, pending)) > PENDING_ENTRIES:
            yield _sum_entries(pending)
            pending = []
    if sum(map(len, pending)):
        yield _sum_entries(pending)


def _sum_entries(entries: list[pa.Table]) -> pa.RecordBatch:
    sums = (
        pa.concat_tables(entries)
        .group_by(["group_no", "term"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    groups, terms, counts = (
        sums[name].to_numpy() for name in ("group_no", "term", "n_sum")
    )
    parts = terms // TERMS_PER_PARTIAL_SUM
    order = np.lexsort((parts, groups))
    starts = np.flatnonzero(
        np.append(True, np.diff(groups[order]) | np.diff(parts[order]))
    )
    structs = pa.StructArray.from_arrays(
        [terms[order], counts[order]], ["term", "count"]
    )
    entry_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), structs
    )
    return pa.record_batch(
        {
            "group_no": groups[order[starts]],
            "part": parts[order[starts]],
            "entries": entry_lists,
        }
    )


def _top_distinctive_terms(
    freqs: DataFrame, vocabulary: DataFrame, groups: Lookup, top_terms: int
) -> DataFrame:
    term_cols = ["lang_no", "term"]
    lang_counts = freqs.groupBy(term_cols).agg(F.sum("count").alias("count"))
    lang_totals = groups.table.groupBy("lang_no", "terms").agg(
        F.sum("total").alias("total")
    )
    lang_freqs = lang_counts.join(broadcast(lang_totals), "lang_no").select(
        *term_cols, _scaled_frequency(col("count")).alias("usual")
    )
    term_lookup = Lookup(
        lang_freqs.join(vocabulary, term_cols).select(_term_key(), "usual", "item")
    )
    joined = term_lookup.join(
        freqs.select(_term_key(), "group_no", "share"), "key", "group_no"
    )
    overrepresented = joined.filter("share > usual").selectExpr(
        "group_no", "item", "share - usual AS value"
    )
    ranked = first_per_group(
        overrepresented, ["group_no"], [desc("value"), "item"], top_terms
    )
    return groups.join(ranked, "group_no", "rank").select(
        "lang", "source", "item", "value", "rank"
    )


def _term_key() -> Column:
    return (
        shiftleft(col("lang_no").cast("bigint"), 32).bitwiseOR(col("term")).alias("key")
    )


def _pairwise_distances(freqs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute and rank the L1 distances between the sources of each language.

    A tile covers two hash buckets of sources (``strip``) and one range of terms (``stripe``). The partial distances
    are then summed over the term ranges.
    """
    entry = struct((col("term") % TILE_TERMS).alias("term"), "share")
    stripe = integer_divide(col("term"), lit(TILE_TERMS)).alias("stripe")
    stripe_entries = freqs.groupBy("group_no", stripe).agg(
        collect_list(entry).alias("entries")
    )

    def explode_chunk_ids(size_col: str, chunk_size: int) -> Column:
        return expr(
            f"explode(sequence(0L, greatest({size_col} - 1, 0) div {chunk_size}))"
        )

    striped = with_group_size(groups, "lang", "source", "sources").withColumn(
        "stripe", explode_chunk_ids("terms", TILE_TERMS)
    )
    replicated = striped.join(stripe_entries, ["group_no", "stripe"], "left").select(
        "lang",
        "source",
        "stripe",
        least(col("terms") - col("stripe") * TILE_TERMS, lit(TILE_TERMS)).alias(
            "width"
        ),
        _scaled_frequency(lit(0)).alias("baseline"),
        coalesce("entries", array()).alias("entries"),
        pmod(xxhash64("source"), ceil(col("sources") / TILE_SOURCES)).alias("strip"),
        explode_chunk_ids("sources", TILE_SOURCES).alias("facing"),
    )
    tile_cols = ["lang", "stripe", "low", "high"]
    tiles = replicated.withColumns(
        {"low": least("strip", "facing"), "high": greatest("strip", "facing")}
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(groups.sparkSession), *tile_cols
    ).groupBy(tile_cols)
    tile_distances = tiles.applyInArrow(
        _compute_tile_distances, "lang string, one string, other string, value bigint"
    )
    distances = tile_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs = distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    return symmetric_pairs.withColumn("rank", row_number().over(rank_window))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute each source's L1 distance to the baselines of later sources, then correct for the terms they use."""
    tile = tile.sort_by([("strip", "ascending"), ("source", "ascending")])
    entries = tile["entries"].combine_chunks()
    terms, freqs = (field.to_numpy() for field in entries.flatten().flatten())
    offsets = entries.offsets.to_numpy()
    baselines = tile["baseline"].to_numpy()
    strips = tile["strip"].to_numpy()
    width, low, high = (tile[name][0].as_py() for name in ("width", "low", "high"))
    entry_baselines = np.repeat(baselines, np.diff(offsets))
    results = [np.zeros((3, 0), np.int64)]
    for left_idx in np.flatnonzero(strips == low):
        right_start = max(left_idx + 1, np.searchsorted(strips, high))
        left = slice(offsets[left_idx], offsets[left_idx + 1])
        right = slice(offsets[right_start], None)
        baseline_distances = np.abs(freqs[left] - baselines[right_start:, None]).sum(
            axis=1
        )
        baseline_distances += (width - len(freqs[left])) * np.abs(
            baselines[left_idx] - baselines[right_start:]
        )

        left_dense = np.full(width, baselines[left_idx])
        left_dense[terms[left]] = freqs[left]
        left_freqs = left_dense[terms[right]]
        corrections = np.abs(freqs[right] - left_freqs) - np.abs(
            entry_baselines[right] - left_freqs
        )
        correction_sums = np.diff(
            np.append(0, corrections.cumsum())[
                offsets[right_start:] - offsets[right_start]
            ]
        )
        results.append(
            np.stack(
                [
                    np.full(len(correction_sums), left_idx),
                    np.arange(right_start, len(tile)),
                    baseline_distances + correction_sums,
                ]
            )
        )
    left_rows, right_rows, distances = np.concatenate(results, axis=1)
    sources = tile["source"]
    columns = {
        "lang": tile["lang"].take(left_rows),
        "one": sources.take(left_rows),
        "other": sources.take(right_rows),
    }
    return pa.table(columns | {"value": distances})
