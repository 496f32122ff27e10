"""Personal data (PII) detection and redaction using weak supervision.

Patterns extract candidate spans. Regex, gazetteer and context labelers vote for a span, against it,
or abstain. Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's reliability
from their agreement, and its posteriors train the logistic classifier that makes the final prediction.

All features are discrete, so both fits need only the count of each feature combination. The counts
are aggregated over the whole corpus into a table of bounded size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    expr,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from holdfast.llm.frames import join_as_struct, materialize
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.personal_data_kinds import IMPERSONAL_CUES, KINDS, PersonalDataKind
from holdfast.llm.text import digest, text_bytes, with_text

AGAINST, ABSTAIN, FOR = range(3)
LABELERS = ("check", "layout", "gazetteer", "cue", "boundary")
# The classifier also uses span features that no labeler covers. Every feature takes the values 0 to 2.
FEATURES = (*LABELERS, "length", "digits", "closing")
_CONTEXT_CHARS = 32
# Prior on labeler accuracy. Its strength is a fixed pseudo-count plus a fraction of the votes cast,
# so that it has the same regularising effect at any corpus size.
_BELIEF = 0.85
_BELIEF_VOTES = 20
_BELIEF_SHARE = 0.1
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Fitted parameters for one kind of personal data.

    ``reliability[labeler]`` is the probability that a vote is correct, and ``weights[feature, value]``
    are the classifier's coefficients.
    """

    reliability: np.ndarray
    weights: np.ndarray


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``personal_data``: the spans that are ``certain`` by rule or have a probability of at least ``threshold``.

    Offsets are in code points, end exclusive. Spans are ordered by kind and then by start, and spans
    of different kinds may overlap. Null and empty texts give an empty list. Duplicate texts count
    once in training and get the same spans.
    """
    annotated_df, spans_col = _with_spans(docs, threshold)
    return annotated_df.withColumn(
        "personal_data", coalesce(col(spans_col)["spans"], array().cast(_SPANS_TYPE))
    ).drop(spans_col)


def redact_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``<email>``.

    All rows and columns are preserved. Overlapping spans merge into one placeholder, named after the
    first. Texts without spans, including nulls, are unchanged.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substr("text", acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"], concat(gap, lit("<"), span["kind"], lit(">"))
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr("text", acc["end"] + 1))

    annotated_df, spans_col = _with_spans(docs, threshold)
    spans = sort_array(
        expr(
            f"transform({spans_col}.spans, span -> struct(span.start, span.end, span.kind))"
        )
    )
    initial_acc = expr("named_struct('text', '', 'end', 0L)")
    return with_text(
        annotated_df,
        coalesce(
            aggregate(spans, initial_acc, redact_span, append_remaining_text), "text"
        ),
    ).drop(spans_col)


def _with_spans(docs: DataFrame, threshold: float) -> tuple[DataFrame, str]:
    """Join the detected ``spans`` to every document that has any."""
    candidates_df = materialize(find_candidate_spans(docs), "candidate-spans").rows
    scored_df = candidates_df.withColumn(
        "probability", _probability(fit_span_models(candidates_df))
    )
    detected_df = scored_df.filter(col("certain") | (col("probability") >= threshold))
    span = struct(
        "kind_no",
        struct("kind", "start", "end", "certain", "probability").alias("span"),
    )
    spans_df = detected_df.groupBy("digest").agg(
        sort_array(collect_list(span))["span"].alias("spans")
    )
    inside_certain_sql = "exists(spans, other -> other.certain AND other.start <= one.start AND one.end <= other.end)"
    deduplicated_df = spans_df.selectExpr(
        "digest",
        f"filter(spans, one -> one.certain OR NOT {inside_certain_sql}) AS spans",
    )
    return join_as_struct(
        docs, materialize(deduplicated_df, "personal-data"), digest=digest(text_bytes())
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return the plausible spans of each distinct text, with their offsets, labeler votes and other features."""
    value = col("value")
    before = col("before")
    after = col("after")
    digit_count = length(regexp_replace(value, "[^0-9]", ""))
    has_adjacent_alnum = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]")
    features = {
        "check": _dispatch_by_kind(
            lambda kind: _vote(expr(kind.valid), ~expr(kind.valid).cast("boolean"))
        ),
        "layout": _dispatch_by_kind(
            lambda kind: _vote(_matches(value, kind.layout), lit(False))
        ),
        "gazetteer": _dispatch_by_kind(
            lambda kind: _vote(
                _matches(value, kind.listed), _matches(value, kind.impersonal)
            )
        ),
        "cue": _dispatch_by_kind(
            lambda kind: _vote(
                _has_preceding_cue(kind.cues), _has_preceding_cue(IMPERSONAL_CUES)
            )
        ),
        "boundary": _vote(lit(False), has_adjacent_alnum),
        "length": least(floor(length(value) / 16), lit(2)),
        "digits": (digit_count > 0).cast("int")
        + (2 * digit_count > length(value)).cast("int"),
        "closing": after.rlike(r"^\S").cast("int")
        + after.rlike(r"^[^\s.,;:!?\"')]").cast("int"),
    }
    plausible_df = _extract_pattern_matches(docs).filter(
        _dispatch_by_kind(lambda kind: expr(kind.plausible))
    )
    is_certain = _dispatch_by_kind(lambda kind: expr(kind.certain)).alias("certain")
    feature_columns = (
        feature.cast("int").alias(name) for name, feature in features.items()
    )
    kind = lit(list(KINDS))[col("kind_no")].alias("kind")
    return plausible_df.select(
        "digest", "kind_no", kind, "start", "end", is_certain, *feature_columns
    )


def _extract_pattern_matches(docs: DataFrame) -> DataFrame:
    """Extract each kind's leftmost non-overlapping matches. Offsets are a running sum of match and gap lengths."""
    texts_df = docs.select("text", col("text").rlike("[0-9]").alias("has_digit"))
    matches_by_kind = array(
        [
            when(expr(kind.precheck), regexp_extract_all("text", lit(kind.pattern), 0))
            for kind in KINDS.values()
        ]
    )
    matched_df = texts_df.select(
        "text", posexplode(matches_by_kind).alias("kind_no", "matches")
    ).filter("size(matches) > 0")
    gaps = transform(
        _dispatch_by_kind(lambda kind: split("text", kind.pattern)),
        lambda gap: struct(
            length(gap).alias("size"),
            left(gap, lit(1)).alias("head"),
            right(gap, lit(_CONTEXT_CHARS)).alias("tail"),
        ),
    )
    distinct_df = matched_df.select(
        digest(text_bytes()).alias("digest"), "kind_no", "matches", gaps.alias("gaps")
    ).distinct()
    candidate_sql = "struct(at, value, gaps[at].size AS gap, gaps[at].tail AS before, gaps[at + 1].head AS after)"
    exploded_df = distinct_df.selectExpr(
        "digest",
        "kind_no",
        f"inline(transform(matches, (value, at) -> {candidate_sql}))",
    )
    exploded_df = exploded_df.toDF(
        "digest", "kind_no", "at", "value", "gap", "before", "after"
    )
    cumulative_window = (
        Window.partitionBy("digest", "kind_no")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = exploded_df.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    return spans_df.withColumn("start", col("end") - length("value"))


def _dispatch_by_kind(build_expr) -> Column:
    """Evaluate, for each row, the expression that ``build_expr`` returns for its :class:`PersonalDataKind`."""
    return coalesce(
        *(
            when(col("kind_no") == idx, build_expr(kind))
            for idx, kind in enumerate(KINDS.values())
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return (
        when(is_negative, AGAINST)
        .when(is_positive.cast("boolean"), FOR)
        .otherwise(ABSTAIN)
    )


def _matches(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else lit(False)


def _has_preceding_cue(cues: str | None) -> Column:
    """Check whether a cue word precedes the span, with at most two words in between."""
    return _matches(
        col("before"),
        cues
        and rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z",
    )


def fit_span_models(candidates_df: DataFrame) -> dict[str, SpanModel]:
    """Estimate labeler reliabilities and then fit a classifier for every kind that has candidates."""
    rows = sorted(candidates_df.groupBy("kind", *FEATURES).count().collect())
    models = {}
    for kind in {row.kind for row in rows}:
        table = np.array([row[1:] for row in rows if row.kind == kind])
        one_hot = np.eye(3)[table[:, :-1]]
        counts = table[:, -1].astype(float)
        reliability, posterior = estimate_reliability(table[:, : len(LABELERS)], counts)
        weights = fit_logistic(
            one_hot.reshape(len(table), -1), posterior, 0.01, counts, iterations=500
        )
        models[kind] = SpanModel(reliability, weights.reshape(len(FEATURES), 3))
    return models


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and the probability of personal data for each row of ``votes[pattern, labeler]``.

    Abstentions carry no evidence, since labelers cover different subsets of a kind. A span with no
    positive votes is treated as non-personal.
    """
    vote_counts = counts @ (votes != ABSTAIN)
    prior_strength = _BELIEF_VOTES + _BELIEF_SHARE * vote_counts
    reliability = np.full(votes.shape[1], _BELIEF)
    for _ in range(1000):
        posterior = sigmoid((votes - ABSTAIN) @ np.log(reliability / (1 - reliability)))
        expected_correct = (counts * posterior) @ (votes == FOR) + (
            counts * (1 - posterior)
        ) @ (votes == AGAINST)
        previous = reliability
        reliability = np.maximum(
            (expected_correct + prior_strength * _BELIEF)
            / (vote_counts + prior_strength),
            0.5,
        )
        if np.abs(reliability - previous).max() < 1e-8:
            break
    return reliability, posterior * (votes == FOR).any(axis=1)


def _probability(models: dict[str, SpanModel]) -> Column:
    def log_odds(model: SpanModel) -> Column:
        return sum(
            lit(coefficients)[col(name)]
            for name, coefficients in zip(FEATURES, model.weights.tolist())
        )

    cases = (
        when(col("kind") == kind, log_odds(model))
        for kind, model in sorted(models.items())
    )
    return 1 / (1 + exp(-coalesce(*cases, lit(0.0))))
