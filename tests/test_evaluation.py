"""Tests for model evaluation metrics against brute-force reference calculations."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators.evaluation import (
    approximate_roc_auc,
    select_best_models,
    classification_report,
    confusion_metrics,
)
from holdfast.queries.evaluation import ROC_AUC_SQL, roc_auc_approx
from tests.builders import collect_by_key
from tests.by_hand import roc_auc
from tests.compare import run_sql


def make_score_sets(num_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    labels = (rng.random(num_rows) < 0.3).astype(int)
    base_scores = 1 / (1 + np.exp(-(labels + rng.normal(size=num_rows))))
    probabilities = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "one hot score": np.where(rng.random(num_rows) < 0.35, 0.5, base_scores),
        "crowded": 0.5 + base_scores * 1e-9,
        "constant": np.full(num_rows, 0.5),
    }
    score_sets = [
        pd.DataFrame({"model_name": name, "label": labels, "probability": p})
        for name, p in probabilities.items()
    ]
    return pd.concat(score_sets)


def test_roc_auc_is_exact_across_partitions(spark, many_partitions):
    scores = make_score_sets(1500)
    report = collect_by_key(
        classification_report(spark.createDataFrame(scores), ["model_name"]),
        "model_name",
    )
    for name, group in scores.groupby("model_name"):
        assert report[name].roc_auc == pytest.approx(
            roc_auc(group.label, group.probability), abs=1e-14
        )
    assert report["smooth"].roc_auc == report["crowded"].roc_auc


def test_approximate_roc_auc_is_within_error_bound(spark):
    scores = spark.createDataFrame(make_score_sets(60_000))
    exact = collect_by_key(classification_report(scores, ["model_name"]), "model_name")
    for row in approximate_roc_auc(scores, ["model_name"]).collect():
        assert row.roc_auc == pytest.approx(exact[row.model_name].roc_auc, abs=0.0012)


def test_approximate_roc_auc_handles_small_and_single_class_runs(spark, odd_data):
    estimates = collect_by_key(roc_auc_approx(spark, odd_data), "run_id", "model_name")
    exact = run_sql(ROC_AUC_SQL, odd_data).to_pylist()
    assert len(estimates) == len(exact)
    for row in exact:
        assert estimates[row["run_id"], row["model_name"]].asDict() == pytest.approx(
            row, abs=0.0012
        )


def test_metrics_and_best_models_match_known_confusion_matrices(spark):
    matrices = {
        "logistic": (756, 279, 82, 292),
        "forest": (777, 258, 84, 290),
        "boosted": (791, 244, 100, 274),
    }
    label_score_pairs = [(0, 0.5), (0, 0.9), (1, 0.5), (1, 0.9)]
    rows = [
        (name, *pair)
        for name, counts in matrices.items()
        for pair, count in zip(label_score_pairs, counts)
        for _ in range(count)
    ]
    scores = spark.createDataFrame(
        pd.DataFrame(rows, columns=["model_name", "label", "probability"])
    )
    report = confusion_metrics(scores, ["model_name"])

    logistic_metrics = collect_by_key(report, "model_name")["logistic"]
    assert logistic_metrics[1:] == pytest.approx(
        (756, 279, 82, 292, 1048 / 1409, 292 / 571, 292 / 374, 584 / 945)
    )
    best_models = {
        row.metric: row.model_name
        for row in select_best_models(report, [], ["recall", "f1"]).collect()
    }
    assert best_models == {"recall": "logistic", "f1": "forest"}
