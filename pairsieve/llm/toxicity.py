"""Toxicity scoring for texts restored by a noisy channel model (see ``deobfuscation``).

The classifier is a logistic regression over word and stem features (cues). Weights are non-negative, so harmless text
cannot offset abuse, and a long text is scored by its most toxic passage. Following Wang and Manning's NBSVM, each
feature is scaled by the log of its lift in toxic texts, which helps when labels are scarce.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, log, xxhash64

from pairsieve.llm.deobfuscation import (
    Deobfuscator,
    count_character_ngrams,
    mask_non_letters,
)
from pairsieve.llm.rows import (
    bounded_sample,
    list_udf,
    pack_rows,
    row_udf,
    sanitize_text,
    unpack_rows,
)
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint_counted, checkpoint_with_metrics

STEM_LENGTHS = (4, 5, 6, 7)
PASSAGE_WORDS = 500

# Feature selection thresholds: number of toxic examples, and lift (rate in toxic examples / rate in clean examples).
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 3.0

WEIGHT_DECAY = 0.03
TRAINING_STEPS = 300


class ToxicityModel:
    """Linear model in which a passage's log-odds are ``bias + sum(feature weights) / sqrt(word count)``."""

    def __init__(
        self, deobfuscator: Deobfuscator, cue_weights: Mapping[str, float], bias: float
    ):
        self.deobfuscator = deobfuscator
        self.cue_weights = cue_weights
        self.bias = bias
        self._finder = ahocorasick.Automaton()
        for feature, weight in cue_weights.items():
            self._finder.add_word(f" {feature}", (weight, not feature.endswith(" ")))
        self._finder.make_automaton()

    def score(self, restored_text: str) -> float:
        """Return the highest toxicity probability of any ``PASSAGE_WORDS``-word window, or of the text if shorter."""
        text, word_starts = mask_non_letters(restored_text)
        matches = self._finder.iter(text) if self.cue_weights else ()
        hits = [
            (end, weight)
            for end, (weight, is_stem) in matches
            if not (is_stem and text[end + 1] == " ")
        ]
        if not hits:
            return float(_sigmoid(self.bias))
        ends, weights = zip(*hits)
        prefix_sums = np.bincount(
            np.searchsorted(word_starts, ends), weights, len(word_starts) + 1
        ).cumsum()
        window = min(len(word_starts), PASSAGE_WORDS)
        return float(
            _sigmoid(
                self.bias
                + (prefix_sums[window:] - prefix_sums[:-window]).max()
                / math.sqrt(window)
            )
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is trained on at most ``max_examples`` distinct labelled texts, sampled by hash, using every feature
    that meets ``MIN_TOXIC_TEXTS`` and ``MIN_LIFT``; only the examples' feature counts are collected to the driver.
    Labels other than 0 and 1 are ignored, and a text with both labels counts as toxic. If either class is missing, all
    texts get the same score.
    """
    deobfuscator = Deobfuscator(count_character_ngrams(docs))
    examples = _sample_labelled_texts(docs, labels, max_examples)
    examples = examples.withColumn(
        "text", list_udf(deobfuscator.restore_all, "string")("text")
    )
    examples, class_counts = checkpoint_with_metrics(examples, **_label_counts())
    log_lifts = _select_toxic_features(
        examples, class_counts["toxic"], class_counts["clean"]
    )
    feature_ids = {feature: i for i, feature in enumerate(log_lifts)}

    def vectorize(text: str) -> list[tuple[int, float]]:
        counts, word_count = _extract_features(text)
        scale = math.sqrt(min(word_count, PASSAGE_WORDS)) / (word_count or 1)
        return sorted(
            (feature_ids[name], counts[name] * scale * log_lifts[name])
            for name in counts
            if name in feature_ids
        )

    features = row_udf(vectorize, "array<struct<cue:int,value:float>>")("text").alias(
        "features"
    )
    table = (
        examples.select("text_hash", "is_toxic", features)
        .toArrow()
        .sort_by("text_hash")
    )
    weights, bias = _fit_weights(
        table["features"].combine_chunks(),
        table["is_toxic"].to_numpy(),
        len(feature_ids),
    )
    feature_weights = {
        name: weight * log_lifts[name]
        for name, weight in zip(log_lifts, weights.tolist())
        if weight
    }
    return ToxicityModel(deobfuscator, feature_weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored_text`` and a ``score`` from 0 to 1 to every row, replacing existing columns with these names.

    The score depends only on the text, which is never truncated. Ties between equal-cost decodings are broken
    deterministically. A null text is treated as empty and gets the lowest score, duplicate rows get equal scores, and
    empty input returns no rows. Requires no shuffle.
    """
    rows = pack_rows(
        docs,
        restored=list_udf(model.deobfuscator.restore_all, "string")(sanitize_text()),
    )
    return unpack_rows(
        rows,
        restored_text=col("restored"),
        score=row_udf(model.score, "double")("restored"),
    )


def _extract_features(text: str) -> tuple[Counter[str], int]:
    """Return a text's feature counts and word count. Features are words with a trailing space, and shorter stems."""
    words = mask_non_letters(text)[0].split()
    counts = Counter([f"{word} " for word in words])
    for length in STEM_LENGTHS:
        counts.update([word[:length] for word in words if length < len(word)])
    return counts, len(words)


def _label_counts() -> dict[str, Column]:
    return {"toxic": count_if("is_toxic"), "clean": count_if(~col("is_toxic"))}


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text_hash, text, is_toxic`` examples. Sampling uses only the keys, before any text is shuffled."""
    label = col("toxic").try_cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label == 1).alias("is_toxic"))
    )
    texts = docs.select(
        "doc_id",
        xxhash64(sanitize_text()).alias("text_hash"),
        sanitize_text().alias("text"),
    )
    labelled_keys = Lookup(doc_labels).join(texts.drop("text"), "doc_id", "text_hash")
    text_labels = labelled_keys.groupBy("text_hash").agg(
        F.max("is_toxic").alias("is_toxic")
    )
    sampled = Lookup(
        bounded_sample(*checkpoint_counted(text_labels), max_examples, col("text_hash"))
    )
    return sampled.join(texts, "text_hash", "doc_id").drop("doc_id").distinct()


def _select_toxic_features(
    examples: DataFrame, toxic_count: int, clean_count: int
) -> dict[str, float]:
    """Return the log lift of every feature that indicates toxicity, in alphabetical order of the features."""
    if not toxic_count or not clean_count:
        return {}

    def get_distinct_features(text: str) -> list[str]:
        return list(_extract_features(text)[0])

    exploded = examples.select(
        "is_toxic",
        explode_outer(row_udf(get_distinct_features, "array<string>")("text")).alias(
            "cue"
        ),
    )
    counts = exploded.groupBy("cue").agg(
        *(count.alias(name) for name, count in _label_counts().items())
    )
    toxic, clean = col("toxic"), col("clean") + 1
    lift = (toxic / toxic_count) / (clean / clean_count)
    selected = counts.filter(
        col("cue").isNotNull() & (toxic >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT)
    )
    return dict(sorted(selected.select("cue", log(lift)).collect()))


def _fit_weights(
    features: pa.ListArray, is_toxic: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression by projected gradient descent with momentum and curvature-scaled steps."""
    row_idx = pc.list_parent_indices(features).to_numpy()
    feature_idx, values = (field.to_numpy() for field in features.flatten().flatten())
    curvature_factors = values * np.bincount(row_idx, values, len(is_toxic))[row_idx]
    weights, velocity = np.zeros((2, num_features))
    bias = math.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9))
    for _ in range(TRAINING_STEPS if num_features else 0):
        probabilities = _sigmoid(
            bias + np.bincount(row_idx, weights[feature_idx] * values, len(is_toxic))
        )
        errors = probabilities - is_toxic
        # The absolute error is an upper bound on the curvature, and the floor keeps steps small where the loss is flat.
        curvature = np.abs(errors) + 0.01
        gradient = (
            np.bincount(feature_idx, errors[row_idx] * values, num_features)
            + WEIGHT_DECAY * weights
        )
        step = gradient / (
            np.bincount(
                feature_idx, curvature[row_idx] * curvature_factors, num_features
            )
            + WEIGHT_DECAY
        )
        velocity = np.maximum(0.9 * velocity - step, -weights)
        weights += velocity
        bias -= errors.sum() / curvature.sum()
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
