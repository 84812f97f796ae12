"""Active learning: use uncertainty sampling to select edges to label within a budget."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.learning.classifier import PairClassifier, is_held_out
from pairsieve.session import checkpoint, checkpoint_counted
from pairsieve.settings import require_positive


def select_most_uncertain(scored: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` pairs with scores closest to 0.5, breaking ties by a hash of the pair."""
    return scored.orderBy(F.abs(col("score") - 0.5), xxhash64(*PAIR_COLUMNS)).limit(
        count
    )


def select_labels(
    edges: DataFrame, labels: DataFrame, cycles: int = 3, batch_size: int = 200
) -> DataFrame:
    """Repeatedly select a batch of ``edges`` to label and retrain on all labels collected so far.

    ``labels`` simulates a human annotator: a label is revealed only after its edge is selected.
    The first batch is random. After the last cycle, one more batch is selected from the unlabelled
    edges; it has a null ``verdict`` and should be labelled next.

    Each row includes the ``score`` from the model that selected it, and ``held_out_error``, that model's mean
    squared error on the held-out labels.
    """
    require_positive("cycles", cycles)
    require_positive("batch_size", batch_size)
    edges = checkpoint(
        edges.select(*PAIR_COLUMNS, "features").join(labels, PAIR_COLUMNS, "left")
    )
    labelled = checkpoint(edges.filter("verdict IS NOT NULL"))
    pool = labelled.filter(~is_held_out())
    held_out = labelled.filter(is_held_out())
    classifier, batches = None, []

    def score(pairs: DataFrame) -> DataFrame:
        return (
            classifier.score(pairs)
            if classifier
            else pairs.withColumn("score", lit(0.5))
        )

    def select_batch(candidates: DataFrame) -> DataFrame:
        mse = (
            score(held_out)
            .select(avg((col("score") - col("verdict").cast("double")) ** 2))
            .scalar()
        )
        batch = select_most_uncertain(score(candidates), batch_size)
        return batch.withColumns(
            {"cycle": lit(len(batches) + 1).cast("bigint"), "held_out_error": mse}
        )

    for _ in range(cycles):
        batch, count = checkpoint_counted(select_batch(pool))
        if not count:
            break
        batches.append(batch)
        pool = pool.join(
            broadcast(batch.select(PAIR_COLUMNS)), PAIR_COLUMNS, "left_anti"
        )
        classifier = PairClassifier.fit(reduce(DataFrame.unionByName, batches))
    batches.append(select_batch(edges.filter("verdict IS NULL")))
    return reduce(DataFrame.unionByName, batches).select(
        "cycle", *PAIR_COLUMNS, "score", "verdict", "held_out_error"
    )
