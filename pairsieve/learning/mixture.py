"""Unsupervised match probabilities from a Fellegi-Sunter model fitted by expectation maximisation (EM)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, floor, get, lit, try_divide

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.learning.features import RECORD_VIEWS, record_agreement
from pairsieve.session import checkpoint

# Level 0 means the view is empty for at least one record. Levels 1 to 6 range from disjoint to fully contained.
AGREEMENT_LEVELS = 7
EM_ITERATIONS = 200
_PRIOR_COUNT = 0.5


def _agreement_level(view: str) -> Column:
    scaled_containment = try_divide(
        (AGREEMENT_LEVELS - 2) * col(f"{view}_shared"), col(f"{view}_fewer")
    )
    return coalesce(floor(scaled_containment) + 1, lit(0)).cast("int").alias(view)


def unsupervised_scores(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a match ``score`` for each pair where both entities have a profile.

    Scores are based on the distribution of agreement patterns over all pairs. Spark aggregates the pairs into counts
    per pattern. There are at most 7^4 patterns, so the model is fitted on the driver and applied as an expression.
    """
    levels = checkpoint(
        record_agreement(pairs, profiles).select(
            *PAIR_COLUMNS, *map(_agreement_level, RECORD_VIEWS)
        )
    )
    pattern_counts = levels.groupBy(*RECORD_VIEWS).count()
    patterns = np.array(pattern_counts.collect(), dtype=np.int64).reshape(
        -1, len(pattern_counts.columns)
    )
    prior, match_weights = _fit_log_odds(patterns[:, :-1], patterns[:, -1])
    terms = (
        get(lit(level_weights.tolist()), view)
        for view, level_weights in zip(RECORD_VIEWS, match_weights)
    )
    log_odds = sum(terms, lit(prior))
    return levels.select(*PAIR_COLUMNS, (1 / (1 + exp(-log_odds))).alias("score"))


def _fit_log_odds(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the match weight (log-likelihood ratio) per view and level."""
    view_indices = np.arange(patterns.shape[1])
    prior = 0.0
    match_weights = np.tile(
        [0.0, *np.linspace(-2, 3, AGREEMENT_LEVELS - 1)], (len(view_indices), 1)
    )

    def log_frequencies(weights: np.ndarray) -> np.ndarray:
        smoothed = (
            np.array(
                [
                    np.bincount(levels, weights, AGREEMENT_LEVELS)
                    for levels in patterns.T
                ]
            )
            + _PRIOR_COUNT
        )
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    for _ in range(EM_ITERATIONS):
        matches = counts / (
            1 + np.exp(-prior - match_weights[view_indices, patterns].sum(axis=1))
        )
        non_matches = counts - matches
        prior = float(
            np.log((matches.sum() + _PRIOR_COUNT) / (non_matches.sum() + _PRIOR_COUNT))
        )
        match_weights = log_frequencies(matches) - log_frequencies(non_matches)
    return prior, match_weights
