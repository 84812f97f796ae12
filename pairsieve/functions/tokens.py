"""Column expressions for tokenization and set similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    try_divide,
)


def plain_text(text: str | Column) -> Column:
    """Normalize ``text`` to lowercase ASCII alphanumeric tokens separated by single spaces.

    Other characters are removed before lowercasing, because a few of them lowercase to ASCII letters.
    """
    return lower(trim(regexp_replace(coalesce(text, lit("")), "[^A-Za-z0-9]+", " ")))


def words(plain: str | Column) -> Column:
    """Split a ``plain_text`` value into words, preserving order."""
    return array_remove(split(plain, " "), "")


def tokens(text: str | Column) -> Column:
    """Return the distinct lowercase ASCII alphanumeric tokens in ``text``, or an empty array if it is null."""
    raw_tokens = array_distinct(
        regexp_extract_all(coalesce(text, lit("")), lit("[A-Za-z0-9]+"), 0)
    )
    return array_distinct(transform(raw_tokens, lower))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two sets, or 0 if both are empty."""
    return coalesce(
        try_divide(intersection_size, size_a + size_b - intersection_size), lit(0.0)
    )
