"""Synthetic test documents. All text and personal data in them is fictitious."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairsieve.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "rank",
    "kept",
    "spans",
    "score",
    "shard",
    "slot",
    "start",
    "label",
    "range",
    "fingerprint",
    "clean_text",
    "pieces",
    "taken",
    "host",
    "turns",
    "partition",
    "_salt",
    "_slices",
    "a.b",
    "c d",
)

_SYLLABLES = ("ba", "ren", "to", "mi", "sal", "u", "ke", "dor", "ni", "fa", "lem", "o")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, word_count: int) -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


# Each row is (doc_id, text, source).
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 60), "web"),
    (1, generate_text(1, 60), "web"),
    (1, generate_text(2, 45), "books"),
    (2, generate_text(1, 60), None),
    (3, None, "web"),
    (4, "", "books"),
    (5, " \t\r\n\x0b\x0c ", None),
    (None, generate_text(3, 50), "Zines"),
    (None, None, None),
    (None, generate_text(4, 30), "web"),
    (None, generate_text(4, 30), "web"),
    (
        6,
        "Éé\N{NO-BREAK SPACE}İ ß \N{GRINNING FACE} 漢字\0 <|endoftext|> it's",
        "ünïcode",
    ),
    (
        7,
        f"\N{GRINNING FACE} Write to kim@example.org or call +1 (555) 010-0199. {generate_text(5, 40)}",
        "web",
    ),
    (8, "two words", "web"),
    (-(2**63), generate_text(6, 30_000), "books"),
    (2**63 - 1, "x" * 70_001, "web"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (id_, text, "en", (*source, "web")[0], None if text is None else len(text))
        for id_, text, *source in rows
    ]
    return create_small_df(spark, records, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``COLLIDING_COLUMNS``, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list, input_df: DataFrame) -> None:
    """Assert that the collected rows have the columns of ``input_df`` and the colliding columns are unchanged."""
    assert rows and all(list(row.asDict()) == input_df.columns for row in rows)
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
