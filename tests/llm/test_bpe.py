from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairsieve.llm import bpe
from pairsieve.llm.queries import with_token_digests
from tests.helpers import sort_rows, rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *" \n\t'sa0!=é漢\x1c\x85\xa0\N{GRINNING FACE}",
    " the",
    "'ll",
    "ab",
    "\r\n",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_VOCABULARY))


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def test_chunked_encoding_matches_full_text_encoding(library):
    vocabulary = bpe.Vocabulary()
    rng = random.Random(0)
    for _ in range(150):
        repeats = rng.choices([1, 1, 1, 1, 2, 3, 17, 700], k=rng.randint(1, 40))
        text = "".join(rng.choice(TEXT_FRAGMENTS) * count for count in repeats)
        chunks = bpe._split_into_chunks(
            text.encode(), max(len(text) // rng.randint(1, 6), 8)
        )
        ids = vocabulary.concatenate([vocabulary.encode(chunk) for chunk in chunks])
        assert ids == encode_with_reference(library, text), ascii(text)
        assert vocabulary.decode(ids) == text


def test_unicode_pretokenization_matches_reference_tokenizer(library):
    vocabulary = bpe.Vocabulary()
    characters = [*map(chr, range(0xD800)), *map(chr, range(0x1F000, 0x1FC00))]
    safe_chars = [
        character
        for character in characters
        if not bpe._UNSAFE_CHARACTERS.search(character)
    ]
    for batch in [
        characters[::50],
        *(
            safe_chars[start : start + 2000]
            for start in range(0, len(safe_chars), 2000)
        ),
    ]:
        text = "".join(f"\n\n{character}'s" for character in batch)
        assert vocabulary.encode(text) == encode_with_reference(library, text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(library):
    ids = [*random.Random(1).choices(range(300), k=3000), *range(50_260)]
    assert bpe.Vocabulary().decode(np.array(ids, "<u4").tobytes()) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("leaf_bytes", [150, bpe.CHUNK_BYTES])
def test_edge_case_documents_round_trip(odd_docs, library, leaf_bytes):
    vocabulary, expected = bpe.Vocabulary(), []
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids = encode_with_reference(library, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids) // 4, ids, *digests))
    encoded_df = bpe.encode_documents(odd_docs, vocabulary, leaf_bytes)
    assert rows(with_token_digests(encoded_df, vocabulary)) == sort_rows(expected)


def test_empty_table(no_docs):
    assert bpe.encode_documents(no_docs, bpe.Vocabulary()).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")
