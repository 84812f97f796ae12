"""Rule-based URL filtering that falls back to a likelihood ratio of character language models.

The URLs that the rules allow or block are the training data for two variable-order Markov models, one per verdict.
Witten-Bell smoothing interpolates contexts of every length up to a limit, weighting each by how often it was
observed. A URL's score is the difference between its per-character log-likelihoods under the two models. A held-out
split of the examples calibrates the score into the probability that the URL would be blocked.

The models are count tables built from all distinct URLs. They are never pruned, and are joined to the URLs' n-grams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from pairsieve.llm.rows import pack_rows, sanitize_text, unpack_rows
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = VERDICTS = ("allow", "block")
START, END = "\x02", "\x03"
# Base probability of a character that does not occur in the training data.
UNSEEN_CHAR_PROBABILITY = 1 / 256
# One in CALIBRATION_FOLDS examples is held out for calibration, with scores rounded to BINS_PER_NAT bins per nat.
CALIBRATION_FOLDS = 4
BINS_PER_NAT = 200

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict must be one of {VERDICTS}, got {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_context: int = 5,
    block_above: float = 0.5,
) -> DataFrame:
    """Add these columns to ``pages`` (``page_id``, ``url``), replacing existing columns with the same names:

    host, path    the text after the first ``://`` up to ``?`` or ``#``, split at the first ``/``; A-Z is
                  lowercased in the host
    rule          the name of the longest matching rule, with ties going to the first; null if none matches
    score         the per-character log-likelihood under the block model minus that under the allow model
    block_chance  the calibrated probability that a URL with this score is blocked
    verdict       the matching rule's verdict; without one, block if ``block_chance`` exceeds ``block_above``, else allow

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Unless the rules produce
    examples of both verdicts, no model is trained: scores are null and only rules block. Duplicate URLs count as one
    example and get equal results, other columns may be of any type, and empty input returns no rows.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url = _ascii_lower(sanitize_text("url"))
    host = _ascii_lower(host)
    rule = _longest_matching_rule(rules, host, path)
    url_key = unhex(md5(url))
    rows = pack_rows(
        pages,
        page_id=col("page_id"),
        url=url,
        url_key=url_key,
        host=host,
        path=path,
        rule=rule,
    )
    urls = rows.groupBy("url_key", "url").agg(F.max("rule.verdict").alias("label"))
    scored = Lookup(_predict_block_probabilities(urls, max_context)).join(
        rows, "url_key", "page_id", "left"
    )

    model_verdict = when(col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    return unpack_rows(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        score=col("score"),
        block_chance=col("block_chance"),
        verdict=coalesce("rule.verdict", model_verdict),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name:string,verdict:string>"),
    )


def _predict_block_probabilities(urls: DataFrame, max_context: int) -> DataFrame:
    """Return ``url_key, score, block_chance`` for distinct URLs, training on those that have a ``label``."""
    is_held_out = pmod(xxhash64("url_key"), lit(CALIBRATION_FOLDS)) == 0
    urls, class_counts = checkpoint_with_metrics(
        urls.withColumn("teaches", when(~is_held_out, col("label"))),
        **{verdict: count_if(col("teaches") == verdict) for verdict in VERDICTS},
    )
    padded = concat(lit(START * max_context), "url", lit(END))
    ngram = explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)
    )
    ngrams = urls.filter(lit(all(class_counts.values()))).select(
        "url_key", "label", "teaches", ngram.alias("gram")
    )

    ratios = Lookup(_log_likelihood_ratios(ngrams, max_context), "uses")
    ratios_by_url = ratios.join(ngrams, "gram", "url_key", load="uses").groupBy(
        "url_key", "label", "teaches"
    )
    # Sum as decimals so that the result does not depend on row order.
    mean_log_ratio = F.sum(col("log_ratio").cast("decimal(8,5)")).cast(
        "double"
    ) / F.count("*")
    scores = checkpoint(ratios_by_url.agg(mean_log_ratio.alias("score")))

    slope, intercept = _fit_platt_scaling(
        scores.filter("label IS NOT NULL AND teaches IS NULL")
    )
    block_probability = 1 / (1 + exp(-slope * col("score") - intercept))
    return scores.select("url_key", "score", block_probability.alias("block_chance"))


def _log_likelihood_ratios(ngrams: DataFrame, max_context: int) -> DataFrame:
    """Return each distinct n-gram's count (``uses``) and the block/allow log-likelihood ratio of its last character."""
    train_counts = [
        count_if(col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    ngram_counts = checkpoint(
        ngrams.groupBy("gram").agg(F.count("*").alias("uses"), *train_counts)
    )
    suffixes = ngram_counts.withColumn(
        "order", explode(sequence(lit(0), lit(max_context)))
    )
    suffixes = suffixes.withColumn("tail", right("gram", col("order") + 1))

    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    suffix_counts = Lookup(
        suffixes.filter(col(ALLOW) + col(BLOCK) > 0).groupBy("tail").agg(*verdict_sums)
    )
    context = left("tail", length("tail") - 1).alias("context")
    context_stats = suffix_counts.table.groupBy(context).agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    )
    suffixes = suffix_counts.join(
        suffixes.drop(*VERDICTS).select("*", context), "tail", "gram", "left"
    )
    suffixes = Lookup(context_stats).join(suffixes, "context", "gram")

    def smoothed_probability(verdict: str) -> Column:
        """Apply Witten-Bell smoothing: a context reserves one count of backoff mass per distinct next character."""
        count = coalesce(verdict, lit(0))
        total = col(f"{verdict}_total")
        n_types = col(f"{verdict}_kinds")
        interpolated = lit(UNSEEN_CHAR_PROBABILITY)
        for order in range(max_context + 1):
            discounted, backoff = (
                F.max(when(col("order") == order, try_divide(n, total + n_types)))
                for n in (count, n_types)
            )
            interpolated = (
                coalesce(discounted, lit(0.0))
                + coalesce(backoff, lit(1.0)) * interpolated
            )
        return interpolated

    return suffixes.groupBy("gram", "uses").agg(
        log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)).alias(
            "log_ratio"
        )
    )


def _fit_platt_scaling(held_out: DataFrame) -> tuple[float, float]:
    """Fit a logistic curve to a histogram of all held-out scores, and return its slope and intercept.

    The fit starts at slope 1 and intercept 0, and weak L2 regularization keeps it near there when examples are few.
    """
    histogram = held_out.groupBy(
        F.round(col("score") * BINS_PER_NAT), col("label") == BLOCK
    ).count()
    bins, is_blocked, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    num_blocked = counts @ is_blocked
    num_allowed = counts @ (1 - is_blocked)
    prior = np.array([1.0, 0.0])
    if not num_blocked or not num_allowed:
        return tuple(prior.tolist())
    targets = np.where(
        is_blocked, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )
    inputs = np.stack([bins / BINS_PER_NAT, np.ones_like(bins)], axis=1)
    reg_param = 0.01
    # Precondition with a global upper bound on the Hessian of the logistic loss, so steps can never overshoot.
    preconditioner = np.linalg.inv(
        inputs.T * counts @ inputs / 4 + reg_param * np.eye(2)
    )
    params = prior.copy()
    for _ in range(2000):
        probabilities = (1 + np.tanh(inputs @ params / 2)) / 2
        params -= preconditioner @ (
            inputs.T @ (counts * (probabilities - targets))
            + reg_param * (params - prior)
        )
    return tuple(params.tolist())
