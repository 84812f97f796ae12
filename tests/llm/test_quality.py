from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from pairsieve.llm import queries
from pairsieve.llm.quality import assess_documents, clean_documents, first_failed_rule
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def metrics_by_brute_force(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a\n", "b ", "#\t", "\n"]
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, [9, 2, 4, 1, 1], k=n)))
        for n in range(120)
    ]
    input_rows = [*EDGE_CASE_DOCUMENTS, *random_rows, (99, generate_text(7, 5000) * 3)]
    assessed_df = assess_documents(with_colliding_columns(documents(spark, input_rows)))
    assert rows(assessed_df, *METRIC_COLUMNS) == sort_rows(
        metrics_by_brute_force(*row) for row in input_rows
    )


def test_each_line_rule(spark):
    expected = {
        "A plain sentence.": None,
        "It ends with an address. kim@example.org": None,
        "The steps are:": None,
        " \t": None,
        f"{generate_text(1, 30)} Nobody reads a privacy policy. {generate_text(2, 30)}": None,
        "Home | News | About us.": "navigation",
        "Shop > Shoes > Boots": "navigation",
        "» Back to top": "navigation",
        "© 2020 Example. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "cheap shoes best price buy now": "punctuation",
        "WOW!!! BUY!!! NOW!!!": "punctuation",
        "so### many$$$ signs%%%.": "punctuation",
    }
    assert (
        dict(
            documents(spark, enumerate(expected))
            .select("text", first_failed_rule(col("text")))
            .collect()
        )
        == expected
    )


def test_drops_failed_lines_and_rejects_documents_that_lose_most_text(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    menu = " | ".join(split_words(generate_text(3, 60)))
    cleaned = f"Share this.\n{first}\n\n{second}\n"
    input_rows = [
        (1, f"Home\n{cleaned}\nShare this.\nAll rights reserved."),
        (2, f"{menu}\n{first}"),
        (3, first),
    ]
    result = rows(
        clean_documents(documents(spark, input_rows)), "doc_id", "text", "n_chars"
    )
    assert result == [(1, cleaned, len(cleaned)), (3, first, len(first))]


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    result = clean_documents(odd_docs).collect()
    assert_colliding_columns_preserved(result, odd_docs)
    assert Counter(row.text for row in result) == Counter(
        t for _, t, _ in EDGE_CASE_DOCUMENTS if len(split_words(t)) >= 20
    )
    assert clean_documents(no_docs).isEmpty()


def test_plan_has_no_shuffle_or_python_udf(odd_docs):
    plan = clean_documents(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_verdicts_agree_with_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled_df = (
        queries.quality_verdicts(spark, data_dir)
        .where("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    retention_rate = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] >= 0.97 and retention_rate[0] <= 0.05
