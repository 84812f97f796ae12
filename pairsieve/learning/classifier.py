"""Learn match probabilities from labelled pairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    IsotonicRegression,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, desc, lit, size

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.weights import exact_weight_columns
from pairsieve.operators.evaluation import verdicts_by_weight
from pairsieve.operators.ordering import with_position
from pairsieve.operators.pruning import orient_edges
from pairsieve.operators.skew import first_per_group
from pairsieve.session import checkpoint_counted
from pairsieve.settings import require_positive
from pairsieve.sources.outputs import OutputDirectory


def is_held_out() -> Column:
    """Check whether a pair is in the held-out set, which is excluded from training and used for evaluation."""
    return col("entity_a") % 5 == 0


@dataclass(frozen=True)
class PairClassifier:
    """Logistic regression on each pair's ``features`` array.

    The model is fitted with iteratively reweighted least squares (IRLS), which needs a few passes over the
    training data, whereas gradient methods need dozens.
    """

    model: GeneralizedLinearRegressionModel

    @classmethod
    def train(
        cls, pairs: DataFrame, labelled: DataFrame | None = None
    ) -> PairClassifier:
        """Train on the labelled ``pairs`` that are not held out. If there are none, the model always scores 0.5.

        If ``labelled`` is omitted, labels come from the ``verdict`` column of ``pairs``, and features are computed
        here only for rows that have a label.
        """
        labelled_pairs = (
            pairs.filter("verdict IS NOT NULL")
            if labelled is None
            else pairs.join(labelled, PAIR_COLUMNS)
        )
        training = labelled_pairs.filter(~is_held_out())
        examples, count = checkpoint_counted(training.select("features", "verdict"))
        if not count:
            n_features = coalesce(F.max(size("features")), lit(1))
            examples = pairs.agg(
                array_repeat(lit(0.0), n_features).alias("features"),
                lit(0.5).alias("verdict"),
            )
        return cls.fit(examples)

    @classmethod
    def fit(cls, examples: DataFrame) -> PairClassifier:
        """Fit on ``features`` and ``verdict``. The input must be non-empty and is scanned once per iteration."""
        regression = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="vector",
            predictionCol="score",
            regParam=1e-3,
            maxIter=15,
            tol=1e-4,
        )
        label = col("verdict").cast("double").alias("label")
        vectors = examples.select(array_to_vector("features").alias("vector"), label)
        return cls(regression.fit(vectors))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's match probability as ``score``."""
        return self.model.transform(
            pairs.withColumn("vector", array_to_vector("features"))
        ).drop("vector")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing model."""
        OutputDirectory(spark, path).publish(self.model.write())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairClassifier:
        """Load the model most recently saved at ``path``."""
        return cls(GeneralizedLinearRegressionModel.read().session(spark).load(path))


def train_and_score(
    pairs: DataFrame, labelled: DataFrame | None, model_path: str
) -> DataFrame:
    """Train on the labelled ``pairs``, save the model, and add ``held_out`` and ``score`` columns to all pairs."""
    classifier = PairClassifier.train(pairs, labelled)
    classifier.save(pairs.sparkSession, model_path)
    return classifier.score(pairs.withColumn("held_out", is_held_out())).drop(
        "features", "verdict"
    )


def top_scored_neighbors(scored: DataFrame, k: int = 2) -> DataFrame:
    """Keep each node's top ``k`` neighbors by ``score`` instead of weight, breaking ties by smaller neighbor id."""
    require_positive("k", k)
    directed = orient_edges(scored.select(*PAIR_COLUMNS, "score"))
    return first_per_group(directed, ["node_id"], [desc("score"), "neighbor_id"], k)


def calibrate_weights(edges: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fit a non-decreasing match ``probability`` to each distinct labelled edge weight using isotonic regression."""
    label_counts = verdicts_by_weight(edges, labelled)
    label_counts = with_position(
        label_counts, exact_weight_columns(label_counts), "weight_no"
    ).withColumns(
        {
            "features": col("weight_no").cast("double"),
            "label": col("matches") / col("labelled"),
        }
    )
    model = IsotonicRegression(weightCol="labelled", predictionCol="probability").fit(
        label_counts
    )
    return model.transform(label_counts).select(
        "weight_no", "weight", "labelled", "matches", "probability"
    )
