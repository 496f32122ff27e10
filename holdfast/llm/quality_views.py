"""The two feature views used for co-training, and the single-view classifier.

Each view consists of hashed sparse features (``tags``) and dense features (``measures``). The text
view covers content and style. The metadata view covers provenance and page layout, but not the words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    offsets,
    parent_indices,
    find_runs,
    segment_sums,
    to_binary,
)
from holdfast.llm.logistic import fit_logistic
from holdfast.llm.text import (
    TextBuffer,
    normalize_word_bytes,
    iter_text_batches,
    text_bytes,
)

VIEWS = ("text", "metadata")
# A tag is a 32-bit hash. Unless it is a cue, its top bits select a weight shared with other tags (feature hashing).
_SHARED_BITS = 15
# Maximum cues per classifier, and the feature value of a present cue. The large value reduces its regularization.
_MAX_CUES, _CUE_VALUE = 4096, 10.0
# Character classes. All other ASCII characters are symbols, and non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) * (byte < 128),
    )
    for byte in range(256)
)


def document_views(metadata_columns: Sequence[str]) -> Column:
    """Return a struct column of ``has_words`` and both views, each with binary ``tags`` and ``measures``."""
    view_type = "struct<tags: binary, measures: binary>"

    def extract_features(text_array: pa.Array, metadata_tags: pa.Array) -> pa.Array:
        texts, batches = text_array.to_pylist(), []
        for rows in iter_text_batches(texts):
            raw = TextBuffer(texts[rows])
            normalized = TextBuffer(
                [normalize_word_bytes(text) for text in texts[rows]]
            )
            starts, ends = normalized.tokens()
            word_hashes = normalized.hashes(starts, ends)
            counts = normalized.count(starts)
            text_view = _build_view(
                *_distinct_hash_buckets(word_hashes, counts, 32),
                [
                    _char_class_bigram_features(raw),
                    *_repetition_features(word_hashes, counts),
                ],
            )
            tags_and_counts = metadata_tags[rows].flatten().to_numpy(), np.full(
                len(counts), len(metadata_columns)
            )
            metadata_view = _build_view(*tags_and_counts, _layout_features(raw, counts))
            batches.append(
                pa.StructArray.from_arrays(
                    [pa.array(counts > 0), text_view, metadata_view],
                    ["has_words", *VIEWS],
                )
            )
        return pa.concat_arrays(batches)

    metadata_tags = array(*(F.hash(lit(name), name) for name in metadata_columns))
    features_udf = arrow_udf(
        extract_features, f"has_words boolean, text {view_type}, metadata {view_type}"
    )
    return features_udf(text_bytes(), metadata_tags.cast("array<int>"))


def _build_view(
    tags: np.ndarray, tag_counts: np.ndarray, dense_features: list[np.ndarray]
) -> pa.Array:
    matrix = np.column_stack(dense_features).astype(np.float16)
    columns = to_binary(tags.astype(np.uint32), tag_counts), to_binary(
        matrix, np.ones(len(matrix), int)
    )
    return pa.StructArray.from_arrays(columns, ["tags", "measures"])


def _distinct_hash_buckets(
    hashes: np.ndarray, counts: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the top ``bits`` of each text's hashes, and their count per text."""
    sorted_keys = np.sort(
        parent_indices(counts) << bits | (hashes >> 64 - bits).view(np.int64)
    )
    distinct = sorted_keys[find_runs(sorted_keys)[0]]
    return distinct & (2**bits - 1), np.bincount(
        distinct >> bits, minlength=len(counts)
    )


def _char_class_bigram_features(texts: TextBuffer) -> np.ndarray:
    """Return the square root of each character-class bigram's relative frequency in each text."""
    classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    n_classes = len(_CHAR_CLASSES) + 1
    bigrams = classes[:-1] * n_classes + classes[1:]
    counts = [
        np.bincount(bigrams[start : end - 1], minlength=n_classes**2)
        for start, end in pairwise(texts.bounds)
    ]
    return np.sqrt(np.array(counts) / np.maximum(texts.sizes, 1)[:, None])


def _repetition_features(
    word_hashes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return each text's fractions of consecutive duplicate words and of duplicate word trigrams."""
    text_starts = offsets(counts)[:-1][counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    trigrams = (
        word_hashes
        + lag(word_hashes + lag(word_hashes) * GOLDEN_RATIO_64) * GOLDEN_RATIO_64
    )
    repeat_counts = (
        segment_sums(word_hashes == lag(word_hashes), counts),
        counts - _distinct_hash_buckets(trigrams, counts, 48)[1],
    )
    return [n_repeats / np.maximum(counts, 1) for n_repeats in repeat_counts]


def _layout_features(texts: TextBuffer, word_counts: np.ndarray) -> list[np.ndarray]:
    """Return page, line and word size features, and the fractions of short lines and duplicate line lengths."""
    ends = texts.line_ends()
    n_lines = texts.count(ends)
    line_lengths = np.diff(ends, prepend=-1)
    n_bytes = texts.sizes + 1
    n_words = word_counts + 1
    max_line_length = np.maximum.reduceat(line_lengths, offsets(n_lines)[:-1])
    duplicate_length_ratio = (
        1
        - _distinct_hash_buckets(line_lengths.astype(np.uint64) << 32, n_lines, 32)[1]
        / n_lines
    )
    log_sizes = np.log([n_bytes, n_lines, n_bytes / n_lines, n_bytes / n_words])
    return [
        *log_sizes,
        max_line_length / n_bytes,
        segment_sums(line_lengths < 30, n_lines) / n_lines,
        duplicate_length_ratio,
    ]


@dataclass(frozen=True)
class _DesignMatrix:
    """Dense columns followed by ``width`` sparse columns in COO format. Supports ``@`` with a vector on either side."""

    dense: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int
    __array_ufunc__ = None

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.row, sparse_weights[self.column] * self.value, len(self.dense)
        )

    def __rmatmul__(self, errors: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.column, errors[self.row] * self.value, self.width
        )
        return np.concatenate([errors @ self.dense, sparse_product])


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on the hashed tags and on linear splines of the dense features, with three ``knots``.

    Regular tags are length-normalized, so they contribute less in longer documents. The ``cues`` are tags
    that predict a class on their own, such as insults; each has its own weight and is not normalized.
    """

    center: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    cues: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls, view: pa.StructArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "ViewClassifier":
        """Fit a classifier to examples weighted by ``sample_weights``."""
        features = _measures(view)
        center = features.mean(axis=0)
        spread = features.std(axis=0) + 0.05
        knots = np.quantile((features - center) / spread, [0.05, 0.5, 0.95], axis=0)
        unfitted = cls(center, spread, knots, _select_minority_class_tags(view, labels))
        return replace(
            unfitted,
            weights=fit_logistic(
                unfitted._design(view), labels, 1.0, sample_weights, iterations=60
            ),
        )

    def calibrated(self, view: pa.StructArray, labels: np.ndarray) -> "ViewClassifier":
        """Return a copy whose log-odds are calibrated on held-out examples using Platt scaling."""
        design = np.column_stack([np.ones(len(labels)), self.log_odds(view)])
        intercept, slope = fit_logistic(design, smooth_labels(labels), 0.01)
        weights = slope * self.weights
        weights[0] += intercept
        return replace(self, weights=weights)

    def log_odds(self, view: pa.StructArray) -> np.ndarray:
        """Return the predicted log-odds for each document."""
        return self._design(view) @ self.weights

    def _design(self, view: pa.StructArray) -> _DesignMatrix:
        standardized = (_measures(view) - self.center) / self.spread
        hinge_features = (np.maximum(standardized - knot, 0) for knot in self.knots)
        dense = np.column_stack([np.ones(len(view)), standardized, *hinge_features])
        tags, counts = from_binary(view.field("tags"), np.uint32)
        column = (tags >> 32 - _SHARED_BITS).astype(np.intp)
        value = np.repeat(np.maximum(counts, 1).astype(np.float32) ** -0.5, counts)
        bucket_has_cue = np.zeros(2**_SHARED_BITS, bool)
        bucket_has_cue[self.cues >> 32 - _SHARED_BITS] = True
        cue_idx = np.flatnonzero(bucket_has_cue[column])
        cue_idx = cue_idx[np.isin(tags[cue_idx], self.cues)]
        column[cue_idx], value[cue_idx] = (
            2**_SHARED_BITS + np.searchsorted(self.cues, tags[cue_idx]),
            _CUE_VALUE,
        )
        return _DesignMatrix(
            dense,
            parent_indices(counts),
            column,
            value,
            2**_SHARED_BITS + len(self.cues),
        )


def _select_minority_class_tags(view: pa.StructArray, labels: np.ndarray) -> np.ndarray:
    """Return the sorted tags that occur mostly in the minority class, beyond chance after multiple-testing correction."""
    tags, counts = from_binary(view.field("tags"), np.uint32)
    in_minority = np.repeat(labels == (labels.mean() < 0.5), counts)
    candidates, hits = np.unique(tags[in_minority], return_counts=True)
    candidates = candidates[hits > 1]
    hits = hits[hits > 1]
    sorted_tags = np.sort(tags)
    doc_freq = np.searchsorted(sorted_tags, candidates, "right") - np.searchsorted(
        sorted_tags, candidates
    )
    prior = (in_minority.sum() + 1) / (len(tags) + 2)
    misses = doc_freq - hits
    log_likelihood_ratio = hits * np.log(hits / doc_freq / prior) + misses * np.log(
        np.maximum(misses, 1) / doc_freq / (1 - prior)
    )
    significant = np.flatnonzero(
        (hits > np.maximum(3 * misses, prior * doc_freq))
        & (log_likelihood_ratio > np.log(len(hits) + 1))
    )
    return np.sort(
        candidates[
            significant[
                np.argsort(-log_likelihood_ratio[significant], kind="stable")[
                    :_MAX_CUES
                ]
            ]
        ]
    )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfident calibration on small or separable samples."""
    positives = labels.sum()
    return np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )


def _measures(view: pa.StructArray) -> np.ndarray:
    return (
        from_binary(view.field("measures"), np.float16)[0]
        .reshape(len(view), -1)
        .astype(float)
    )
