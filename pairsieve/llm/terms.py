"""Tokenization and document frequency pre-aggregation for fitting a ``CountVectorizer``.

The vectorizer's own fit creates an object per term occurrence and shuffles each term once per task, yet it only needs
to know whether a term occurs in at least ``minDF`` documents. Document frequencies are therefore counted during
tokenization and hash-partitioned by term into packed rows. The vectorizer then sees every term in at most ``minDF``
lists and selects the same vocabulary. This also keeps its 32-bit counts from overflowing, however many documents a
language has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pairsieve.session import get_shuffle_partitions

# A task merges and flushes its buffered term counts once it has more than this many.
PENDING_TERMS = 2_000_000
TERMS_PER_LIST = 256

# A row is either a document, or terms (`held`) of one hash bucket (`pool`) with their document frequencies (`holders`).
TOKENIZED_SCHEMA = (
    "group_no bigint, text string, pool bigint, held string, holders binary"
)

_STORAGE_SCHEMA = pa.schema(
    {
        "lang_no": "int32",
        "group_no": "int64",
        "text": "string",
        "pool": "int64",
        "held": "string",
        "holders": "binary",
    }
)
_DOC_FREQ_DTYPE = np.dtype("<u4")
# Lowercases A-Z and replaces every non-letter ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# Distinct terms and their document frequencies.
TermCounts = tuple[pa.Array, np.ndarray]


def tokenized(
    batches: Iterator[pa.RecordBatch], pools: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``lang_no, group_no`` and binary ``text`` into ``TOKENIZED_SCHEMA`` rows with space-separated terms."""
    buffers = defaultdict(list)
    for batch in batches:
        for lang_no in batch["lang_no"].unique().to_pylist():
            docs = batch.filter(pc.equal(batch["lang_no"], lang_no))
            normalized = [
                text.translate(_NORMALIZATION_TABLE).strip()
                for text in docs["text"].to_pylist()
            ]
            terms = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
            buffers[lang_no].append(_count_document_frequencies(terms))
            yield _to_storage_batch(
                lang_no,
                len(docs),
                group_no=docs["group_no"],
                text=pc.binary_join(terms, " "),
            )
        if sum(map(_term_count, buffers.values())) > PENDING_TERMS:
            yield from (
                _partition_term_counts(lang_no, counts, pools)
                for lang_no, counts in buffers.items()
            )
            buffers.clear()
    yield from (
        _partition_term_counts(lang_no, counts, pools)
        for lang_no, counts in buffers.items()
    )


def build_vocabulary_term_lists(
    tokenized_df: DataFrame, min_doc_freq: int
) -> DataFrame:
    """Build the vectorizer's input lists of ``terms`` from the ``tokenized`` rows of one language.

    A term appears in as many lists as its document frequency, or in at least ``min_doc_freq`` if it is more frequent.
    """
    counts = tokenized_df.filter("pool IS NOT NULL").repartition(
        get_shuffle_partitions(tokenized_df.sparkSession), "pool"
    )
    return counts.select("held", "holders").mapInArrow(
        partial(_generate_term_lists, enough=min_doc_freq), "terms array<string>"
    )


def _to_storage_batch(
    lang_no: int, row_count: int, **columns: pa.Array
) -> pa.RecordBatch:
    columns["lang_no"] = pa.repeat(pa.scalar(lang_no, pa.int32()), row_count)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(row_count, field.type))
            for field in _STORAGE_SCHEMA
        ],
        _STORAGE_SCHEMA,
    )


def _count_document_frequencies(documents: pa.ListArray) -> TermCounts:
    encoded = documents.flatten().dictionary_encode()
    term_doc_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32
        | documents.value_parent_indices().to_numpy()
    )
    return encoded.dictionary, np.bincount(
        term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] >> 32
    )


def _term_count(counted: list[TermCounts]) -> int:
    return sum(len(terms) for terms, _ in counted)


def _merge_term_counts(counted: list[TermCounts]) -> TermCounts:
    """Sum document frequencies per term, saturating at the ``_DOC_FREQ_DTYPE`` maximum, which exceeds any ``minDF``."""
    terms, doc_freqs = zip(*counted)
    encoded = pa.concat_arrays(terms).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(doc_freqs))
    return encoded.dictionary, np.minimum(sums, np.iinfo(_DOC_FREQ_DTYPE).max).astype(
        _DOC_FREQ_DTYPE
    )


def _partition_term_counts(
    lang_no: int, counted: list[TermCounts], pools: int
) -> pa.RecordBatch:
    terms, doc_freqs = _merge_term_counts(counted)
    hashes = map(
        xxhash.xxh32_intdigest, terms.view(pa.binary()).to_numpy(zero_copy_only=False)
    )
    bucket_ids = np.fromiter(hashes, np.int64) % pools
    order = np.argsort(bucket_ids)
    buckets, offsets = np.unique(bucket_ids[order], return_index=True)
    term_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(order)).astype(np.int32), terms.take(order)
    )
    packed_freqs = pa.array(
        [chunk.tobytes() for chunk in np.split(doc_freqs[order], offsets[1:])],
        pa.binary(),
    )
    return _to_storage_batch(
        lang_no,
        len(buckets),
        pool=pa.array(buckets),
        held=pc.binary_join(term_lists, " "),
        holders=packed_freqs,
    )


def _generate_term_lists(
    batches: Iterator[pa.RecordBatch], enough: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        doc_freqs = np.frombuffer(
            b"".join(batch["holders"].to_pylist()), _DOC_FREQ_DTYPE
        )
        buffer.append((pc.split_pattern(batch["held"], " ").flatten(), doc_freqs))
        if _term_count(buffer) > PENDING_TERMS:
            yield from _expand_terms_by_frequency(*_merge_term_counts(buffer), enough)
            buffer = []
    if buffer:
        yield from _expand_terms_by_frequency(*_merge_term_counts(buffer), enough)


def _expand_terms_by_frequency(
    terms: pa.Array, doc_freqs: np.ndarray, enough: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of terms, emit lists of those with document frequency >= 1, >= 2, and so on up to ``enough``.

    Empty strings are skipped.
    """
    doc_freqs = np.minimum(doc_freqs, enough) * pc.not_equal(terms, "").to_numpy(
        zero_copy_only=False
    )
    for start in range(0, len(terms), TERMS_PER_LIST):
        chunk_freqs = doc_freqs[start : start + TERMS_PER_LIST]
        list_idx, term_idx = np.nonzero(
            chunk_freqs > np.arange(chunk_freqs.max())[:, None]
        )
        offsets = np.append(0, np.bincount(list_idx).cumsum()).astype(np.int32)
        yield pa.record_batch(
            {"terms": pa.ListArray.from_arrays(offsets, terms.take(start + term_idx))}
        )
