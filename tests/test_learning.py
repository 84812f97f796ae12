"""Evaluate the models on labels not used in training."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql.functions import col, split

from pairsieve.learning.blocking_keys import block_by_rules
from pairsieve.learning.classifier import PairClassifier, is_held_out, train_and_score
from pairsieve.operators.weighting import blocking_graph
from pairsieve.queries import inputs, learned
from tests import brute_force
from tests.helpers import assert_same_rows, rows

JOBS = [
    learned.learned_blocking_keys,
    learned.active_label_selection,
    learned.learned_edge_scores,
    learned.learned_node_pruning,
    learned.learned_record_matcher,
    learned.unsupervised_match_scores,
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def verdicts(data_dir):
    return brute_force.load_pair_labels(data_dir)


@pytest.fixture(scope="module")
def held_out_matches(verdicts):
    return {
        pair for pair, is_match in verdicts.items() if is_match and pair[0] % 5 == 0
    }


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return dict(
            zip(JOBS, pool.map(lambda job: job(spark, data_dir).toArrow(), JOBS))
        )


def join_labels(result, verdicts) -> pd.DataFrame:
    pairs = result.to_pandas()
    pairs["verdict"] = [
        verdicts.get(pair) for pair in zip(pairs.entity_a, pairs.entity_b)
    ]
    return pairs.dropna().astype({"verdict": bool})


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def balanced_accuracy(pairs: pd.DataFrame) -> float:
    return (pairs.is_match == pairs.verdict).groupby(pairs.verdict).mean().mean()


def test_edge_scores_outperform_baseline_weight(results, verdicts):
    edges = join_labels(results[learned.learned_edge_scores], verdicts)
    holdout = edges[edges.held_out]
    base_rate = edges[~edges.held_out].verdict.mean()
    assert (
        area_under_curve(holdout.score, holdout.verdict)
        > area_under_curve(holdout.weight, holdout.verdict) + 0.05
    )
    assert ((holdout.score - holdout.verdict) ** 2).mean() <= 0.65 * (
        (base_rate - holdout.verdict) ** 2
    ).mean()


def test_learned_pruning_recall_is_at_least_baseline(
    results, data_dir, held_out_matches
):
    retained_edges = results[learned.learned_node_pruning].to_pandas()
    by_score = {
        tuple(sorted(pair))
        for pair in zip(retained_edges.node_id, retained_edges.neighbor_id)
    }
    weights = brute_force.edges(brute_force.load_blocks(data_dir), 10)
    by_weight = {tuple(sorted(row[:2])) for row in brute_force.neighbors(weights, 2)}
    assert len(by_score & held_out_matches) >= len(by_weight & held_out_matches)


def test_record_matcher_is_accurate(results, verdicts):
    assert (
        balanced_accuracy(
            join_labels(results[learned.learned_record_matcher], verdicts).query(
                "held_out"
            )
        )
        >= 0.9
    )


def test_unsupervised_scores_are_accurate(results, verdicts):
    assert (
        balanced_accuracy(
            join_labels(results[learned.unsupervised_match_scores], verdicts)
        )
        >= 0.85
    )


def test_active_learning_selects_uncertain_edges_and_reduces_error(results):
    selected = results[learned.active_label_selection].to_pandas()
    errors = selected.groupby("cycle").held_out_error.first()
    assert selected.groupby("cycle").size().tolist() == [200] * 4
    assert (selected.score - 0.5).abs().max() < 0.25
    assert errors[4] < errors[2] < errors[1]


def test_learned_blocking_keys_align_sources_and_achieve_reported_recall(
    spark, results, data_dir, held_out_matches
):
    steps = results[learned.learned_blocking_keys]
    assert "label,name,title" in steps["attr_names"].to_pylist()
    rules_df = spark.createDataFrame(steps).withColumn(
        "attr_names", split("attr_names", ",")
    )
    blocks_df = block_by_rules(inputs.profiles(spark, data_dir), rules_df)
    edges = rows(blocking_graph(blocks_df, 10), "entity_a", "entity_b", "shared_count")
    last_step = steps.sort_by("step").to_pylist()[-1]
    recall = len({edge[:2] for edge in edges} & held_out_matches) / len(
        held_out_matches
    )
    assert recall == last_step["held_out_recall"] >= 0.85
    assert sum(edge[2] for edge in edges) == last_step["total_comparisons"]


@pytest.fixture
def examples(spark):
    return spark.range(60).selectExpr(
        "id AS entity_a",
        "id + 1 AS entity_b",
        "array(id / 10, 1D) AS features",
        "id + 9 * (id % 3) > 40 AS verdict",
    )


def test_saved_model_reproduces_scores_and_ignores_held_out_labels(
    spark, examples, tmp_path
):
    pairs_df = examples.drop("verdict")
    labels_df = examples.drop("features")
    scores = rows(
        train_and_score(pairs_df, labels_df, str(tmp_path)), "entity_a", "score"
    )
    assert scores[0][1] < 0.1 and scores[-1][1] > 0.9
    assert (
        rows(
            PairClassifier.load(spark, str(tmp_path)).score(pairs_df),
            "entity_a",
            "score",
        )
        == scores
    )
    flipped_df = labels_df.withColumn("verdict", col("verdict") != is_held_out())
    assert_same_rows(
        rows(
            PairClassifier.train(pairs_df, flipped_df).score(pairs_df),
            "entity_a",
            "score",
        ),
        scores,
    )


@pytest.mark.parametrize(
    ("known", "score"), [("false", 0.5), ("verdict", 1.0), ("entity_a = 1", 0.0)]
)
def test_training_with_single_class_or_no_labels(examples, known, score):
    pairs_df = examples.drop("verdict")
    classifier = PairClassifier.train(pairs_df, examples.drop("features").where(known))
    assert [
        row[0] for row in rows(classifier.score(pairs_df), "score")
    ] == pytest.approx([score] * 60, abs=0.01)
