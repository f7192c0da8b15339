"""Tests for the co-trained quality classifiers on held-out labels."""

import numpy as np
import pytest

from lockstep.llm.corpus import SCHEMAS, read_table
from lockstep.llm.logistic import calibrate, sigmoid
from lockstep.llm.quality import TrainingConfig, co_train, score_quality
from tests.llm.texts import collect_by_id, make_documents_df


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(true_logits)).astype(int)
    overconfident_logits = 5 * true_logits + 3
    noise_logits = rng.normal(0, 2, 20_000)
    assert calibrate(
        labels, overconfident_logits, noise_logits
    ).coefficients == pytest.approx([-0.6, 0.2, 0], abs=0.05)


def test_co_training_learns_feature_seen_only_in_unlabelled_data(spark):
    # All junk has metadata feature 1. Labelled junk has content feature 1; unlabelled junk has content feature 2.
    labelled = [
        ([junk], [junk], i, i % 5 == 0, junk, 0)
        for i in range(600)
        for junk in [int(i % 3 == 0)]
    ]
    unlabelled = [
        ([2 * (i % 2)], [i % 2], i, None, None, None) for i in range(600, 1200)
    ]
    schema = "content array<int>, metadata array<int>, doc_id long, held_out boolean, junk int, toxic int"
    views_df = spark.createDataFrame(labelled + unlabelled, schema)
    (unlabelled_junk,) = views_df.filter("doc_id = 601").toArrow().to_batches()
    baseline, co_trained = (
        co_train(views_df, {"content": 3, "metadata": 2}, TrainingConfig(exchanges=n))
        for n in (0, 2)
    )
    assert list(co_trained) == ["junk"]
    assert (
        baseline["junk"].chances(unlabelled_junk)[0]
        < 0.7
        < 0.95
        < co_trained["junk"].chances(unlabelled_junk)[0]
    )


def test_co_training_round_that_increases_loss_is_rolled_back(spark):
    # Content feature 1 marks all labelled junk. Unlabelled rows pair it with metadata feature 0, which implies clean.
    templates = [([0], [0], 0)] * 6 + [([0], [1], 0)] * 2 + [([1], [1], 1)]
    labelled = [
        (*templates[i % 9][:2], i, i % 5 < 3, templates[i % 9][2], 0)
        for i in range(900)
    ]
    unlabelled = [([1], [0], i, None, None, None) for i in range(900, 1500)]
    schema = "content array<int>, metadata array<int>, doc_id long, held_out boolean, junk int, toxic int"
    views_df = spark.createDataFrame(labelled + unlabelled, schema)
    baseline, co_trained = (
        co_train(views_df, {"content": 2, "metadata": 2}, TrainingConfig(exchanges=n))
        for n in (0, 1)
    )
    assert co_trained["junk"].loss == baseline["junk"].loss


def reference_logits(
    features: np.ndarray, train_idx: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit an elastic net to the training rows by proximal gradient descent and return logits for all documents."""
    design = np.column_stack([np.ones(len(features)), features])
    x_train = design[train_idx]
    penalty_mask = np.arange(design.shape[1]) > 0
    weights = np.zeros(design.shape[1])
    step_size = 1 / (np.linalg.norm(x_train, 2) ** 2 / 4 + 0.3)
    for _ in range(20_000):
        weights -= step_size * (
            x_train.T @ (sigmoid(x_train @ weights) - labels)
            + 0.3 * penalty_mask * weights
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * 0.1 * penalty_mask, 0
        )
    return design @ weights


def reference_co_training(
    views: list[np.ndarray], labels: np.ndarray, train_idx, val_idx, unlabelled_idx
) -> np.ndarray:
    """Return junk probabilities after one round on all confident pseudo-labels, or the baseline's if loss does not improve."""

    def fit(
        train_sets: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[float, np.ndarray, list[np.ndarray]]:
        raw_logits = [
            reference_logits(view, *train_set)
            for view, train_set in zip(views, train_sets)
        ]
        calibrated = [
            calibrate(labels[val_idx], logits[val_idx])(logits) for logits in raw_logits
        ]
        combined_probs = sigmoid(
            calibrate(labels[val_idx], *(logits[val_idx] for logits in calibrated))(
                *calibrated
            )
        )
        return (
            -np.log(
                np.where(labels, combined_probs, 1 - combined_probs)[val_idx]
            ).sum(),
            combined_probs,
            list(map(sigmoid, calibrated)),
        )

    def add_pseudo_labels(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        confident_idx = unlabelled_idx[
            np.abs(probs[unlabelled_idx] - 0.5) >= TrainingConfig.confidence - 0.5
        ]
        return (
            np.r_[train_idx, confident_idx],
            np.r_[labels[train_idx], probs[confident_idx] > 0.5],
        )

    baseline = fit([(train_idx, labels[train_idx])] * 2)
    co_trained = fit([add_pseudo_labels(probs) for probs in reversed(baseline[2])])
    return co_trained[1] if co_trained[0] < baseline[0] else baseline[1]


def test_scores_match_in_memory_reference(spark):
    rng = np.random.default_rng(1)
    junk = (rng.random(1200) < 0.4).astype(int)
    content, metadata = (
        rng.random((1200, 2)) < np.where(junk, 0.93, 0.05)[:, None] for _ in range(2)
    )
    train_idx, val_idx, unlabelled_idx = np.split(np.arange(1200), [60, 700])
    labels = [
        (i in val_idx, int(junk[i]), 0) if i < unlabelled_idx[0] else (None,) * 3
        for i in range(1200)
    ]
    rows = [
        (
            *(np.flatnonzero(view[i]).tolist() for view in (content, metadata)),
            i,
            *labels[i],
        )
        for i in range(1200)
    ]
    schema = "content array<int>, metadata array<int>, doc_id long, held_out boolean, junk int, toxic int"
    views_df = spark.createDataFrame(rows, schema)
    model = co_train(
        views_df, {"content": 2, "metadata": 2}, TrainingConfig(exchanges=1)
    )["junk"]
    (batch,) = views_df.toArrow().sort_by("doc_id").combine_chunks().to_batches()
    expected = reference_co_training(
        [content, metadata], junk, train_idx, val_idx, unlabelled_idx
    )
    assert model.chances(batch)[2] == pytest.approx(expected, abs=0.01)


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, medium):
    labels_df = read_table(spark, medium, "labels")
    scores_df = score_quality(
        read_table(spark, medium, "documents"), labels_df.filter("doc_id % 4 != 0")
    )
    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    held_out_df = scores_df.join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    ).selectExpr(kind_expr, "int(keep) AS keep")
    keep_rates = collect_by_id(held_out_df.groupBy("kind").avg("keep"), "avg(keep)")
    assert (
        keep_rates["junk"] < 0.03
        and keep_rates["clean"] > 0.99
        and keep_rates["toxic"] < 0.05
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (0, 1, 0), (1, None, None), (None, 0, 1), (99, 0, 1)]]
)
def test_keeps_all_documents_without_junk_or_toxic_examples(spark, labels):
    # Without positive examples both probabilities are 0, and a score equal to the threshold is kept.
    labels_df = spark.createDataFrame(labels, SCHEMAS["labels"])
    scores_df = score_quality(
        make_documents_df(spark, ["a b", None, ""]), labels_df, threshold=0.0
    )
    assert collect_by_id(
        scores_df, "keep", "quality_score", "toxic_score"
    ) == dict.fromkeys(range(3), (True, 1.0, 0.0))
