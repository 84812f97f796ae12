from __future__ import annotations

from pyspark.sql.functions import lit

from pairsieve.learning import classifier
from pairsieve.learning.features import edge_features
from pairsieve.operators import skew
from tests.helpers import make_assignments_df, make_blocks, count_shuffled_rows


def test_training_does_not_shuffle_unlabelled_edges(spark, monkeypatch):
    shuffled_counts = []
    original_checkpoint = classifier.checkpoint_counted
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        classifier,
        "checkpoint_counted",
        lambda df: shuffled_counts.append(count_shuffled_rows(df))
        or original_checkpoint(df),
    )
    assignments_df = make_assignments_df(
        spark, make_blocks(*(range(n, n + 10) for n in range(0, 1000, 10)))
    )
    labels_df = (
        spark.range(1, 5)
        .selectExpr("id AS entity_a", "id + 1 AS entity_b")
        .withColumn("verdict", lit(True))
    )
    edges_df = edge_features(assignments_df, 10, labels_df)
    classifier.PairClassifier.train(edges_df)
    # Only the 1000 entities and the four labelled edges are shuffled, once per edge endpoint.
    assert edges_df.count() == 4500 and 0 < sum(shuffled_counts) <= 2 * (1000 + 4)
