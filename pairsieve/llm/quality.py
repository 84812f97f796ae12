"""Line-level quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are built-in, row-level expressions, so a corpus is cleaned in a single scan with no shuffle or
Python UDF. The cost per text is O(n log n) in its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pairsieve.llm.rows import pack_rows, sanitize_text, unpack_rows, unpack_with_text

# On the JVM this matches a run of any characters except ASCII whitespace.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
# Symbols, horizontal rules and repeated punctuation. A single !, ? or hyphen is ordinary punctuation.
NOISE = r"[#*$%&|<>=_~^!?-](?:[#*$%&|<>=_~^!?-]+|(?<![!?-]))"
SENTENCE_END = r"[.!?…。！？।؟]|[:;]\s*$"
MENU_SEPARATOR = r"[|›•·]|\s[>»/]\s"

# Labels that mark a line as navigation when they make up the entire line.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to (?:main )?content",
)

# Common phrases in legal notices, cookie banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "(?:cookie|privacy) policy",
    "enable javascript",
    "licen[sc]ed under",
    "lorem ipsum",
    r"released under .{0,40}licen[sc]e",
    "subscribe to our newsletter",
    "terms of (?:use|service)",
    "(?:site|we) uses? cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Lengths are in characters.

    min_words           minimum number of words in a document
    window_words        size of the word n-grams used to detect repetition
    max_repeat_percent  maximum percentage of a document's words that are in repeated n-grams
    max_lost_share      maximum fraction of a document's characters removed by the line rules
    max_noise_share     maximum fraction of a line made up of symbols, horizontal rules and runs of ! or ?
    sentence_end_reach  a sentence must end within this distance of the line's end, allowing a trailing tag or address
    menu_item_length    maximum average item length for a line with two or more separators to count as a menu
    notice_length       maximum length of a line that can be flagged by a boilerplate phrase
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    max_noise_share: float = 0.1
    sentence_end_reach: int = 80
    menu_item_length: int = 30
    notice_length: int = 200


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the following quality columns to ``docs``, replacing existing columns of the same name:

    n_words, word_chars   number of words, and total code points in those words
    n_symbols             number of characters in ``#*$%&|<>``
    n_dup_lines           number of non-blank lines that duplicate an earlier line
    n_repeat_words        number of words in n-grams that occur more than once, including the first occurrence
    n_<rule>_lines        number of lines failing each of ``LINE_RULES``; only a line's first failure counts
    clean_text            text with failing and duplicate lines removed; blank lines are preserved
    lost_share            fraction of characters removed by cleaning
    base_failed           whether the document has too few words or too many repeated words
    kept                  whether the document passes both the base check and the limit on removed text

    Null text is treated as empty: all counts are 0 and it fails the minimum word count. Rows are evaluated
    independently, so duplicates get identical results and other columns may hold anything. Empty input returns no rows.
    """
    metrics_df = _compute_quality_metrics(docs, rules)
    return unpack_rows(
        metrics_df, **{name: col(name) for name in metrics_df.columns[1:]}
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_documents``, with cleaned text and the columns of ``docs``."""
    return unpack_with_text(
        _compute_quality_metrics(docs, rules).filter("kept"), col("clean_text")
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes. Blank lines always pass."""
    return when(
        line.rlike(WORD),
        _let(F.length(line), lambda length: _apply_line_rules(line, length, rules)),
    )


def _apply_line_rules(line: Column, length: Column, rules: QualityRules) -> Column:
    separator_count = regexp_count(line, lit(MENU_SEPARATOR))
    is_short = length <= rules.notice_length
    is_menu = (separator_count >= 2) & (
        length <= rules.menu_item_length * (separator_count.cast("bigint") + 1)
    )
    is_nav_label = is_short & line.rlike(
        rf"(?iU)^\W*(?:{'|'.join(NAVIGATION_LABELS)})\W*$"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
    )
    is_unterminated = ~line.endswith(".") & ~F.right(
        line, lit(rules.sentence_end_reach)
    ).rlike(SENTENCE_END)
    noise_length = octet_length(line) - octet_length(regexp_replace(line, NOISE, ""))
    has_bad_punctuation = is_unterminated | (
        noise_length > rules.max_noise_share * length
    )
    return (
        when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    word_stats = _let(
        regexp_extract_all(text, lit(WORD), 0), lambda words: _word_stats(words, rules)
    )
    line_stats = _let(split(text, "\n"), lambda lines: _line_stats(lines, rules))
    # Single-row generators block predicate pushdown, so downstream filters do not recompute the stats.
    metrics_df = pack_rows(docs, text=sanitize_text())
    for stats in (word_stats, line_stats):
        metrics_df = metrics_df.select("*", inline(array(stats)))

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    derived_cols = {
        "n_symbols": regexp_count(text, lit(SYMBOL)).cast("bigint"),
        "lost_share": coalesce(
            1 - try_divide(F.length("clean_text"), F.length(text)), lit(0.0)
        ),
        "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
    }
    passes_checks = ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    return (
        metrics_df.withColumns(derived_cols)
        .withColumn("kept", passes_checks)
        .drop("text")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Inside a lambda it would be evaluated per element."""
    return transform(array(value), body)[0]


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")


def _word_stats(words: Column, rules: QualityRules) -> Column:
    window_size = rules.window_words
    window_hashes = _window_hashes(words, window_size)
    n_repeat_words = when(
        size(words) > window_size,
        _let(window_hashes, lambda hashes: _count_repeated_words(hashes, window_size)),
    ).otherwise(0)
    return struct(
        _array_size(words).alias("n_words"),
        F.length(array_join(words, "")).cast("bigint").alias("word_chars"),
        n_repeat_words.cast("bigint").alias("n_repeat_words"),
    )


def _window_hashes(words: Column, window_size: int) -> Column:
    """Compute a 64-bit hash per sliding window. Shorter windows are hashed in pairs, so 8 words take 3 steps."""

    def extend_windows(hashes: Column, step: int) -> Column:
        return _let(
            hashes,
            lambda arr: zip_with(
                arr, F.slice(arr, step + 1, size(arr)), _combine_hashes
            ),
        )

    hashes, current_size = words, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes, current_size = extend_windows(hashes, step), current_size + step
    return F.slice(hashes, 1, size(words) - window_size + 1)


def _combine_hashes(left: Column, right: Column) -> Column:
    return xxhash64(left, right)


def _count_repeated_words(window_hashes: Column, window_size: int) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes equal windows adjacent. Each repeated window counts only the words before the next repeated window,
    so overlaps are not counted twice.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return item["window"].isin(
                get(sorted_windows, idx - 1)["window"],
                get(sorted_windows, idx + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, idx: least(get(starts, idx + 1) - start, lit(window_size)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        window_hashes,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(window_hashes)) < size(window_hashes)
    return when(
        has_duplicates,
        _let(
            _let(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _line_stats(lines: Column, rules: QualityRules) -> Column:
    def count_duplicates(non_blank_lines: Column) -> Column:
        return _array_size(non_blank_lines) - _array_size(
            array_distinct(non_blank_lines)
        )

    def build_stats(failures: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return _array_size(
                F.filter(failures, lambda failure: failure == rule)
            ).alias(f"n_{rule}_lines")

        valid_lines = F.filter(lines, lambda _, idx: get(failures, idx).isNull())
        return struct(
            _let(
                F.filter(lines, lambda line: line.rlike(WORD)), count_duplicates
            ).alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
            array_join(_deduplicate_lines(valid_lines), "\n").alias("clean_text"),
        )

    return _let(
        transform(lines, lambda line: first_failed_rule(line, rules)), build_stats
    )


def _deduplicate_lines(lines: Column) -> Column:
    """Remove duplicate lines. Blank lines separate paragraphs, so they are tagged with their index to keep them all."""
    tagged_lines = transform(
        lines,
        lambda line, idx: when(line.rlike(WORD), line).otherwise(
            concat_ws("\n", line, idx)
        ),
    )
    return transform(
        array_distinct(tagged_lines), lambda line: substring_index(line, "\n", 1)
    )
