"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses the text and another uses the page metadata. In each round, both score every
unlabelled document, and a sample of each one's confident predictions becomes pseudo-labels for the
other. Their calibrated scores are then blended with weights fitted on held-out labels.

Toxic text can still be well written. If the labels include toxicity, a toxicity model is trained in
the same way on the same views, and a document must pass both checks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from holdfast.llm.frames import join_as_struct, with_temp_column, materialize
from holdfast.llm.logistic import fit_logistic, log_loss, sigmoid
from holdfast.llm.quality_views import (
    VIEWS,
    ViewClassifier,
    document_views,
    smooth_labels,
)

_COMBINED = "combined"
_SCORE_NAMES = (*VIEWS, _COMBINED)
_SCORES_TYPE = f"struct<{', '.join(f'{name}: double' for name in _SCORE_NAMES)}>"
_HOLDOUT_INTERVAL = 4
# A model fitted to pure noise reaches this log-likelihood ratio about once in a thousand runs.
_MIN_LOG_LIKELIHOOD_RATIO = np.log(1000)


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings.

    Training uses at most ``max_labelled`` labelled documents, plus about ``pseudo_labels`` per view and round.
    """

    label: str = "quality"
    # The toxicity label column. If it is None or missing from the labels, only quality is used.
    toxic_label: str | None = "toxic"
    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 8000
    exchanges: int = 3
    pseudo_labels: int = 500
    # Minimum calibrated probability for a pseudo-label, and its sample weight relative to a true label.
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    # A document is kept if its quality score is >= ``threshold`` and its toxicity score is < ``toxic_threshold``.
    threshold: float = 0.5
    toxic_threshold: float = 0.5


@dataclass(frozen=True)
class CoTrainedModel:
    """The calibrated classifier of each view, and the intercept and weights that combine their log-odds.

    ``evidence`` is the model's log-likelihood ratio against the base rate on the held-out labels.
    """

    classifiers: dict[str, ViewClassifier]
    blend: np.ndarray
    evidence: float

    def opinions(self, views: pa.StructArray) -> pa.StructArray:
        """Return the text, metadata and combined probabilities of label 1. Texts without words score 0."""
        logits = _log_odds(self.classifiers, views)
        has_words = views.field("has_words").to_numpy(zero_copy_only=False)
        probabilities = (
            sigmoid(np.vstack([logits[1:], self.blend @ logits])) * has_words
        )
        return pa.StructArray.from_arrays(list(probabilities), _SCORE_NAMES)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and one or two binary label columns), and score every document.

    Adds ``quality_score``, its components ``text_score`` and ``metadata_score``, ``toxic_score``
    and ``kept``. Texts without words, including nulls, score 0. Null metadata is treated as its own
    category. Labels that are null, neither 0 nor 1, or conflicting for an id are ignored. No model is
    trained for a column with fewer than two documents of either class: its scores are null and
    reject nothing. The same applies to a toxicity model that does not clearly beat chance on held-out
    labels. Duplicate rows count once in training and get the same scores.
    """
    scored_df, scores_col, output_columns = _score_documents(docs, labels, settings)
    return scored_df.withColumns(output_columns).drop(scores_col)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as ``kept``."""
    scored_df, scores_col, output_columns = _score_documents(docs, labels, settings)
    return scored_df.filter(output_columns["kept"]).drop(scores_col)


def _score_documents(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> tuple[DataFrame, str, dict[str, Column]]:
    """Return the documents with a temporary scores column, its name, and the output columns derived from it."""
    models = co_train(docs, labels, settings)
    views = document_views(settings.metadata_columns)
    scored_df, scores_col = with_temp_column(
        docs, _predict_scores(models, views) if models else lit(None)
    )

    def get_score(target: str, score_name: str = _COMBINED) -> Column:
        return (
            col(scores_col)[target][score_name]
            if target in models
            else lit(None).cast("double")
        )

    is_rejected = (get_score("quality") < settings.threshold) | (
        get_score("toxic") >= settings.toxic_threshold
    )
    output_columns = {f"{view}_score": get_score("quality", view) for view in VIEWS}
    output_columns |= {
        "quality_score": get_score("quality"),
        "toxic_score": get_score("toxic"),
        "kept": ~is_rejected.eqNullSafe(True),
    }
    return scored_df, scores_col, output_columns


def _predict_scores(models: dict[str, CoTrainedModel], views: Column) -> Column:
    """Return a struct column with each model's predicted probabilities."""

    def score(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [model.opinions(column) for model in models.values()], list(models)
        )

    return arrow_udf(score, ", ".join(f"{target} {_SCORES_TYPE}" for target in models))(
        views
    )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> dict[str, CoTrainedModel]:
    """Train the ``quality`` and ``toxic`` models, omitting any that the labels cannot support.

    The texts are read once; co-training rounds scan only the materialized views.
    """
    targets = {"quality": settings.label}
    if settings.toxic_label in labels.columns:
        targets["toxic"] = settings.toxic_label
    by_id = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    unanimous_labels_df = by_id.agg(
        *(
            _unanimous_label(col(column)).alias(target)
            for target, column in targets.items()
        )
    )
    features_df = docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("key"),
        document_views(settings.metadata_columns).alias("views"),
    )
    joined_df, labels_col = join_as_struct(
        features_df, materialize(unanimous_labels_df, "labels"), doc_id=col("doc_id")
    )
    feature_table = materialize(
        joined_df.select(
            "key", "views", *(f"{labels_col}.{target}" for target in targets)
        ),
        "document-views",
    )
    examples_df = feature_table.rows.filter("views.has_words")
    models = {
        target: _run_co_training(
            examples_df.select("key", col(target).alias("label"), "views"), settings
        )
        for target in targets
    }
    if models.get("toxic") and models["toxic"].evidence < _MIN_LOG_LIKELIHOOD_RATIO:
        del models["toxic"]
    return {target: model for target, model in models.items() if model}


def _unanimous_label(label: Column) -> Column:
    """Aggregate a group to its label if all its valid (0 or 1) labels agree, otherwise to null."""
    mean = avg(when(label.isin(0, 1), label))
    return when(mean.isin(0, 1), mean)


def _run_co_training(
    examples_df: DataFrame, settings: CoTrainingSettings
) -> CoTrainedModel | None:
    """Co-train on the ``key``, ``label`` and ``views`` columns. Unlabelled rows have a null label."""
    labelled = _sample_labeled(
        examples_df.filter("label IS NOT NULL"), settings.max_labelled
    )
    class_indices = [
        np.flatnonzero(labelled["label"].to_numpy() == value) for value in (0, 1)
    ]
    if min(map(len, class_indices)) < 2:
        return None
    holdout_idx = np.concatenate(
        [indices[::_HOLDOUT_INTERVAL] for indices in class_indices]
    )
    held_out = labelled.take(holdout_idx)
    training = labelled.take(np.setdiff1d(np.arange(len(labelled)), holdout_idx))
    quotas = [
        max(1, settings.pseudo_labels * len(indices) // len(labelled))
        for indices in class_indices
    ]

    pseudo_labelled = {view: training.slice(0, 0) for view in VIEWS}
    model = _fit(training, pseudo_labelled, held_out, settings)
    for round_idx in range(settings.exchanges):
        candidates = _sample_pseudo_labels(
            examples_df.filter("label IS NULL"),
            model,
            quotas,
            round_idx,
            settings.confidence,
        )
        for view, existing in pseudo_labelled.items():
            new_examples = candidates.filter(
                (pc.field("teacher") != view)
                & ~pc.field("key").isin(existing["key"].combine_chunks())
            )
            pseudo_labelled[view] = pa.concat_tables(
                [
                    existing,
                    new_examples.select(existing.column_names).cast(existing.schema),
                ]
            )
        model = _fit(training, pseudo_labelled, held_out, settings)
    return model


def _hash_to_uniform(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def _sample_labeled(labelled_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` labelled documents, sampled and ordered by hash."""
    sampled_df = labelled_df.filter(
        _hash_to_uniform("key") * labelled_df.select("key").distinct().count() < limit
    )
    return (
        sampled_df.groupBy("key", "label")
        .agg(F.min("views").alias("views"))
        .orderBy("key")
        .limit(limit)
        .toArrow()
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    model: CoTrainedModel,
    quotas: list[int],
    seed: int,
    confidence: float,
) -> pa.Table:
    """Score all unlabelled documents, and sample about ``quotas[label]`` confident predictions per view and class."""
    scored_df, scores_col = with_temp_column(
        unlabelled_df, _predict_scores({"label": model}, col("views"))
    )
    view_scores_df = scored_df.select(
        "key", *(col(scores_col)["label"][view].alias(view) for view in VIEWS)
    )
    confident_df = view_scores_df.unpivot(
        "key", list(VIEWS), "teacher", "score"
    ).filter(f"greatest(score, 1 - score) >= {confidence}")
    predictions_df = materialize(
        confident_df.selectExpr("key", "teacher", "round(score) AS label"),
        "confident-labels",
    ).rows
    counts_df = broadcast(predictions_df.groupBy("teacher", "label").count())
    quota = lit(quotas)[col("label").cast("int")]
    is_sampled = _hash_to_uniform("key", "teacher", lit(seed)) * col("count") < quota
    sampled_df = predictions_df.join(counts_df, ["teacher", "label"]).filter(is_sampled)
    pseudo_labels = materialize(
        sampled_df.select("key", "teacher", "label").distinct(), "pseudo-labels"
    )
    grouped_examples = (
        unlabelled_df.drop("label")
        .join(pseudo_labels.lookup, "key")
        .groupBy("key", "teacher", "label")
    )
    return grouped_examples.agg(F.min("views").alias("views")).toArrow().sort_by("key")


def _fit(
    training: pa.Table,
    lessons: dict[str, pa.Table],
    held_out: pa.Table,
    settings: CoTrainingSettings,
) -> CoTrainedModel:
    """Fit each view's classifier on the true labels and its pseudo-labels (``lessons``), then calibrate and blend."""
    holdout_views = held_out["views"].combine_chunks()
    holdout_labels = held_out["label"].to_numpy()
    classifiers = {}
    for view in VIEWS:
        examples = pa.concat_tables([training, lessons[view]])
        sample_weights = np.repeat(
            [1.0, settings.pseudo_weight], [len(training), len(lessons[view])]
        )
        view_features = examples["views"].combine_chunks().field(view)
        classifier = ViewClassifier.fit(
            view_features, examples["label"].to_numpy(), sample_weights
        )
        classifiers[view] = classifier.calibrated(
            holdout_views.field(view), holdout_labels
        )
    logits = _log_odds(classifiers, holdout_views)
    blend = fit_logistic(logits.T, smooth_labels(holdout_labels), 1.0)
    base_rate_logit = np.log(holdout_labels.mean() / (1 - holdout_labels.mean()))
    return CoTrainedModel(
        classifiers,
        blend,
        log_loss(base_rate_logit, holdout_labels)
        - log_loss(blend @ logits, holdout_labels),
    )


def _log_odds(
    classifiers: dict[str, ViewClassifier], views: pa.StructArray
) -> np.ndarray:
    """Return a matrix with an intercept row of ones, followed by one row of log-odds per view."""
    return np.vstack(
        [
            np.ones(len(views)),
            *(classifiers[view].log_odds(views.field(view)) for view in VIEWS),
        ]
    )
