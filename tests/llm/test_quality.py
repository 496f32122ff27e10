"""Test the co-trained quality classifier, including its accuracy on held-out labels."""

import numpy as np
import pytest

from holdfast.llm import quality
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.quality import CoTrainingSettings, drop_low_quality, score_quality
from holdfast.llm.queries import read
from holdfast.session import create_literal_df
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    make_edge_case_documents,
    make_text,
    tokenize,
)


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 6))
    counts = rng.integers(1, 5, 200)
    targets = rng.random(200)
    weights = fit_logistic(features, targets, 0.5, counts)
    assert (
        np.abs(
            counts * (sigmoid(features @ weights) - targets) @ features + 0.5 * weights
        ).max()
        < 0.1
    )


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, medium_data):
    labels_df = read(spark, medium_data, "labels")
    scored_df = score_quality(
        read(spark, medium_data, "documents"), labels_df.where("doc_id % 3 > 0")
    )
    holdout = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((holdout.quality_score >= 0.5) == (holdout.quality == 1)).mean() >= 0.96
    assert ((holdout.quality_score - holdout.quality) ** 2).mean() < 0.03
    assert (
        holdout.kept == ((holdout.quality_score >= 0.5) & (holdout.toxic_score < 0.5))
    ).all()
    assert holdout.query("quality == 1 and toxic == 0").kept.mean() >= 0.96


@pytest.mark.parametrize("toxic_label", ["toxic", "noise", None])
def test_single_toxic_word_rejects_high_quality_text_of_any_length(spark, toxic_label):
    # Every fifth text contains one placeholder insult. The last ten texts are long, and the last hundred are unlabelled.
    insults = ["numbskull", "nitwit", "dolt"]
    texts = [make_text(i, 20_000 if i >= 590 else 20 + i % 200) for i in range(600)]
    rows = [
        (i, f"{text} {insults[i % 3]}" if i % 5 == 0 else text)
        for i, text in enumerate(texts)
    ]
    columns = (
        "id AS doc_id",
        "1 AS quality",
        "int(id % 5 = 0) AS toxic",
        "pmod(hash(id), 2) AS noise",
    )
    labels_df = spark.range(500).selectExpr(*columns)
    settings = CoTrainingSettings(toxic_label=toxic_label, exchanges=1)
    retained_ids = {
        row["doc_id"]
        for row in collect_and_check_passthrough(
            drop_low_quality(make_documents(spark, rows), labels_df, settings)
        )
    }
    assert retained_ids == {i for i in range(600) if i % 5 or toxic_label != "toxic"}


def test_co_training_exchanges_pseudo_labels_and_scores_edge_cases(
    spark, monkeypatch, as_at_scale
):
    # Synthetic low-quality text: every word is followed by symbols.
    rows = [
        (i, make_text(i, 40).replace(" ", "$$$ | "), "spam") for i in range(0, 200, 2)
    ]
    rows += [(i, make_text(i, 40), "library") for i in range(1, 200, 2)]
    labelled = [(i, i % 2) for i in range(120)] + [
        (0, 1),
        (3, 1),
        (120, None),
        (121, 7),
        (None, 1),
        (999, 0),
    ]
    fit_calls, original_fit = [], quality._fit
    monkeypatch.setattr(
        quality,
        "_fit",
        lambda *args: fit_calls.append((len(args[0]), dict(args[1])))
        or original_fit(*args),
    )
    settings = CoTrainingSettings(
        max_labelled=100, exchanges=2, pseudo_labels=20, confidence=0.8
    )
    labels_df = create_literal_df(spark, labelled, "doc_id long, quality int")

    scored = collect_and_check_passthrough(
        score_quality(
            make_documents(spark, rows + make_edge_case_documents(1000)),
            labels_df,
            settings,
        )
    )
    assert len(scored) == len(rows + make_edge_case_documents(1000))
    assert all(
        row["kept"] == (row["source"] == "library") for row in scored if row["source"]
    )
    assert all(
        0 <= row["quality_score"] <= bool(tokenize(row["text"])) for row in scored
    )
    assert all(n_labelled <= 100 for n_labelled, _ in fit_calls)
    for view in ("text", "metadata"):
        first_count, second_count, third_count = (
            len(pseudo_labels[view]) for _, pseudo_labels in fit_calls
        )
        assert first_count == 0 < second_count < third_count


@pytest.mark.parametrize("labelled", [[], [(0, 1), (1, 1), (2, 0)]])
def test_keeps_all_documents_when_training_labels_are_insufficient(spark, labelled):
    docs = make_documents(spark, [(i, make_text(i, 9)) for i in range(4)])
    scored = collect_and_check_passthrough(
        score_quality(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
    )
    assert [(row["quality_score"], row["kept"]) for row in scored] == [(None, True)] * 4
