"""Byte-level BPE encoding and decoding, with divide-and-conquer encoding for long texts.

A long text is recursively split at its midpoint, regardless of token boundaries, and Spark encodes the leaf chunks in
parallel. Tokens near a split may be wrong, so the chunks are merged bottom-up: a window around each boundary is
re-encoded, and doubled in size until its outer tokens exactly match the existing tokens on both sides.

The result is identical to encoding the whole text at once. A token sequence is a valid BPE encoding if and only if
every adjacent pair is, and word and special token boundaries depend only on a few surrounding characters. Once both
sides match over a longer span than that, every adjacent pair comes from an encoding that had enough context.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from pairsieve.llm.rows import row_udf, sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 32 * 2**10
INITIAL_WINDOW_SIZE = 64

# Pre-tokenization pattern that a byte-level tokenizer applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters outside the ranges that all Unicode versions in use classify identically: Latin, Greek, Cyrillic,
# punctuation, currency signs, kana, common Han and Hangul, and emoji.
_UNSAFE_CHARACTERS = re.compile(
    r"[^\x00-\u052f\u1e00-\u1eff\u2000-\u206f\u20a0-\u20cf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
    r"\U0001f300-\U0001faff]"
)


class Vocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` file, read once and serialized with the tasks.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. Token ids are packed as
    little-endian unsigned 32-bit integers and can be read with ``numpy.frombuffer(ids, ID_TYPE)``. Special token
    strings in the input are encoded as those tokens; no special tokens are added.
    """

    def __init__(self, path: str | Path | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        spec = json.loads(self._definition)
        if not _is_standard_byte_level_bpe(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE that splits at white space and leaves the text as it is"
            )
        self._first_window = max(
            [
                INITIAL_WINDOW_SIZE,
                *(4 * len(token["content"]) for token in spec["added_tokens"]),
            ]
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._token_bytes = _build_token_bytes_table(spec)
        self._quick: tiktoken.Encoding | None = None
        self._tokenizer: Tokenizer | None = None

    def encode(self, text: str) -> bytes:
        """Encode a text to packed token ids without chunking.

        Uses tiktoken, which applies the same merges several times faster. Falls back to ``tokenizers`` for texts the
        two might pre-tokenize differently, and for texts so long that one word could take tiktoken quadratic time.
        """
        if len(text) <= CHUNK_BYTES and (
            text.isascii() or not _UNSAFE_CHARACTERS.search(text)
        ):
            self._quick = self._quick or self._load_quick()
            return (
                self._quick.encode_to_numpy(text, allowed_special="all")
                .astype(ID_TYPE)
                .tobytes()
            )
        self._tokenizer = self._tokenizer or self._load_tokenizer()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def decode(self, ids: bytes | None) -> str | None:
        """Decode packed token ids. Unknown ids are skipped, and invalid UTF-8 becomes replacement characters."""
        return (
            None
            if ids is None
            else self._spell(np.frombuffer(ids, ID_TYPE)).decode(errors="replace")
        )

    def concatenate(self, chunks: Sequence[bytes]) -> bytes:
        """Merge the token ids of consecutive chunks into the encoding of the whole text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left, right = (
            np.frombuffer(self.concatenate(half), ID_TYPE)
            for half in (chunks[:middle], chunks[middle:])
        )
        window_size = self._first_window
        while (merged := self._splice(left, right, window_size)) is None:
            window_size *= 2
        return merged.tobytes()

    def _splice(
        self, left: np.ndarray, right: np.ndarray, window_size: int
    ) -> np.ndarray | None:
        """Re-encode ``window_size`` tokens on each side of a boundary. Return None if either outer half changes."""
        start = max(len(left) - window_size, 0)
        stop = min(window_size, len(right))
        while start > 0 and _is_continuation_byte(
            self._spell(left[start : start + 1]), 0
        ):
            start -= 1
        while stop < len(right) and _is_continuation_byte(
            self._spell(right[stop : stop + 1]), 0
        ):
            stop += 1
        text = self._spell(np.concatenate([left[start:], right[:stop]])).decode()
        window = np.frombuffer(self.encode(text), ID_TYPE)
        margin = window_size // 2
        left_matches = start == 0 or np.array_equal(
            window[:margin], left[start : start + margin]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-margin:], right[stop - margin : stop]
        )
        return (
            np.concatenate([left[:start], window, right[stop:]])
            if left_matches and right_matches
            else None
        )

    def _spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self._token_bytes.take(ids, mode="clip").tolist())

    def _load_quick(self) -> tiktoken.Encoding:
        special_ids = set(self._special_ids.values())
        ranks = {
            token: id_
            for id_, token in enumerate(self._token_bytes)
            if token and id_ not in special_ids
        }
        return tiktoken.Encoding(
            "file",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special_ids,
        )

    def _load_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for every row of ``docs``, identical to encoding each text whole.

    Texts of up to ``leaf_bytes`` are encoded map-side; only longer ones are shuffled. A null text is treated as empty
    and has no tokens. Null and duplicate ids are preserved, and duplicate rows produce duplicate results. Other
    columns are ignored; empty input returns no rows.
    """
    if leaf_bytes < 8:
        raise ValueError(f"a leaf must hold at least 8 bytes, got {leaf_bytes}")
    encode_udf = row_udf(vocabulary.encode, "binary")
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = octet_length("text") > leaf_bytes
    short_docs = texts.filter(~is_long).select(
        "doc_id", encode_udf("text").alias("token_ids")
    )

    split_udf = row_udf(
        partial(_split_into_chunks, leaf_bytes=leaf_bytes), "array<string>"
    )
    chunked_docs = texts.filter(is_long).select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        split_udf(col("text").cast("binary")).alias("leaves"),
    )
    # This shuffle distributes each text's chunks across the cluster and deduplicates the chunks of duplicate rows.
    chunks = chunked_docs.select(
        "doc_id", "digest", posexplode_outer("leaves").alias("place", "leaf")
    )
    chunks = (
        chunks.groupBy(*chunks.columns)
        .agg(count("*").alias("copies"))
        .withColumn("ids", encode_udf("leaf"))
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    chunked_docs = chunks.groupBy("doc_id", "digest", "copies").agg(
        ordered_ids.alias("leaves")
    )
    chunked_docs = chunked_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    long_docs = chunked_docs.select(
        "doc_id", row_udf(vocabulary.concatenate, "binary")("leaves")
    )

    n_tokens = (length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    return short_docs.union(long_docs).select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids"
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of packed token ids to text, including special tokens. Nulls are preserved."""
    return row_udf(vocabulary.decode, "string")(token_ids)


def _split_into_chunks(text: bytes, leaf_bytes: int) -> list[str]:
    if len(text) <= leaf_bytes:
        return [text.decode()]
    middle = len(text) // 2
    while _is_continuation_byte(text, middle):
        middle += 1
    return _split_into_chunks(text[:middle], leaf_bytes) + _split_into_chunks(
        text[middle:], leaf_bytes
    )


def _is_continuation_byte(utf8: bytes, index: int) -> bool:
    return utf8[index] & 0xC0 == 0x80


def _is_standard_byte_level_bpe(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        model.get("type") == "BPE"
        and not (
            model.get("dropout") or model.get("ignore_merges") or spec["normalizer"]
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
        and _ids_match_merge_order(model)
    )


def _ids_match_merge_order(model: dict) -> bool:
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return all(prev_id < next_id for prev_id, next_id in pairwise(ids))


def _build_token_bytes_table(spec: dict) -> np.ndarray:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    # Byte-level vocabularies store visible Latin-1 bytes as is and map the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    bytes_by_id = {
        id_: token.translate(to_latin1).encode("latin-1")
        for token, id_ in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return np.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)], object
    )
