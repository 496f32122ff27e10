"""Imputation, categorical encoding and scaling of features into model inputs.

Training and scoring share one :class:`Preparation`, so a record gets the same inputs regardless of
when or in which batch it is processed. The inputs are the measures, the flags, and a dummy variable
for every category value except the first, which is the reference level. Categorical columns may
contain free text, so the vocabulary stays in a DataFrame and the dummies are stored in sparse form.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import lookup
from holdfast.models.inputs import ModelInput
from holdfast.operators.encoding import MISSING_LABEL, Vocabulary, one_hot_encode
from holdfast.operators.imputation import medians
from holdfast.operators.profiling import compute_moments
from holdfast.operators.projection import new_step, with_columns_batched
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    FLAGS,
    MEASURES,
    NUMERIC_FEATURES,
    TEXT_ATTRIBUTES,
)
from holdfast.session import run_concurrently, create_literal_df

Encoding = Literal["onehot", "label"]
_INPUTS_SCHEMA = "term_no bigint, feature string, category string, center double, spread double, fill_value double"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: medians, post-imputation means and scales, and the vocabulary and modes.

    ``tenure_group`` is never imputed. ``tenure_labels`` is used for label encoding and lists the
    observed groups in code point order, including the missing-value label if there were nulls.
    """

    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    commonest: dict[str, str]
    tenure_labels: list[str]
    vocabulary: Vocabulary = field(compare=False)

    @classmethod
    def fit(cls, features: DataFrame) -> "Preparation":
        """Fit on ``features``. Raise ``UnusableDataError`` if there are no rows or a column has no values."""
        fill_values, moments, (vocabulary, category_stats) = run_concurrently(
            features.sparkSession,
            lambda: medians(features, MEASURES),
            lambda: compute_moments(features, MEASURES),
            lambda: _fit_categories(features),
        )
        row_count = moments["tenure"].present + moments["tenure"].missing
        if not row_count:
            raise UnusableDataError("There are no labelled customers to fit on")
        all_null_cols = [name for name in MEASURES if fill_values[name] is None] + [
            name for name in CATEGORICAL_FEATURES if name not in category_stats
        ]
        if all_null_cols:
            raise UnusableDataError(
                f"No value to fill the gaps with in {', '.join(all_null_cols)}"
            )
        imputed_moments = {
            name: moments[name].filled_with(fill_values[name]) for name in MEASURES
        }
        tenure_stats = category_stats["tenure_group"]
        return cls(
            medians=fill_values,
            means={name: stats.mean for name, stats in imputed_moments.items()},
            scales={name: stats.scale for name, stats in imputed_moments.items()},
            commonest={
                name: category_stats[name].commonest for name in TEXT_ATTRIBUTES
            },
            tenure_labels=sorted(
                tenure_stats.occurring
                + [MISSING_LABEL] * (tenure_stats.present < row_count)
            ),
            vocabulary=vocabulary,
        )

    @property
    def width(self) -> int:
        """The number of model inputs, excluding the ID and label."""
        return len(NUMERIC_FEATURES) + self.vocabulary.width

    def input_table(self) -> DataFrame:
        """Return one row per input with a 1-based ``term_no``. Dummy variables also have a ``customers`` count."""
        numeric_rows = [
            (term_no, inp.feature, None, inp.center, inp.spread, inp.fill_value, None)
            for term_no, inp in enumerate(self._number_inputs(), start=1)
        ]
        dummy_offset = lookup("column_name", self.vocabulary.first_dummies)
        is_mode = (
            col("value")
            .eqNullSafe(lookup("column_name", self.commonest))
            .cast("double")
        )
        dummies_df = self.vocabulary.table.filter("position > 0").select(
            dummy_offset + col("position") + len(NUMERIC_FEATURES),
            "column_name",
            "value",
            lit(0.0),
            lit(1.0),
            is_mode,
            "customers",
        )
        return create_literal_df(
            dummies_df.sparkSession, numeric_rows, f"{_INPUTS_SCHEMA}, customers bigint"
        ).union(dummies_df)

    def encode(self, features: DataFrame) -> DataFrame:
        """Add the sparse encoding: numeric inputs in ``numbers`` and 0-based indices of active dummies in ``ones``."""
        numeric_sql = ", ".join(inp.sql() for inp in self._number_inputs())
        encoded_df = one_hot_encode(
            self._with_filled_texts(features), self.vocabulary
        ).drop("width")
        return new_step(encoded_df).selectExpr("*", f"array({numeric_sql}) AS numbers")

    def design_table(
        self,
        features: DataFrame,
        passthrough_cols: Sequence[str],
        encoding: Encoding = "onehot",
        scaled: bool = True,
    ) -> DataFrame:
        """Build the one-hot or label-encoded design matrix: ``passthrough_cols`` plus one column per input.

        Values unseen during fitting get all-zero dummies or the code -1. The dummies of a
        high-cardinality column, such as free text, are stored as a single ``<column>_position``
        column holding the 1-based index of the active dummy.
        """
        indexed_df = self._with_positions(features, scaled)
        if encoding == "label":
            label_codes = {label: code for code, label in enumerate(self.tenure_labels)}
            tenure_code = lookup(
                f"coalesce(tenure_group, '{MISSING_LABEL}')", label_codes, -1
            )
            encoded_df = indexed_df.withColumn("tenure_group_position", tenure_code)
            return encoded_df.selectExpr(
                *passthrough_cols,
                *NUMERIC_FEATURES,
                *(f"{name}_position AS {name}" for name in CATEGORICAL_FEATURES),
            )
        if encoding != "onehot":
            raise ValueError(f"Unknown encoding: {encoding}")
        dummy_exprs, encoded_cols = {}, []
        for name, offset in self.vocabulary.first_dummies.items():
            values = self.vocabulary.inline.get(name)
            feature_dummies = {
                _dummy_column_name(
                    name, value, offset + index
                ): f"int({name}_position = {index + 1})"
                for index, value in enumerate(values[1:] if values else ())
            }
            dummy_exprs |= feature_dummies
            encoded_cols += feature_dummies if values else [f"{name}_position"]
        return with_columns_batched(indexed_df, dummy_exprs).selectExpr(
            *passthrough_cols, *NUMERIC_FEATURES, *encoded_cols
        )

    def named_inputs(
        self, features: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols``, the measures and flags, and the sorted names of the active ``dummies``."""
        dummy_names_sql = ", ".join(
            f"IF({name}_position > 0, concat('{name}_', {name}), '')"
            for name in sorted(CATEGORICAL_FEATURES)
        )
        indexed_df = new_step(self._with_positions(features, scaled=True))
        return indexed_df.selectExpr(
            *passthrough_cols,
            *NUMERIC_FEATURES,
            f"array_remove(array({dummy_names_sql}), '') AS dummies",
        )

    def _number_inputs(self) -> list[ModelInput]:
        fitted_stats = self.means, self.scales, self.medians
        measure_inputs = (
            ModelInput(name, None, *(stats[name] for stats in fitted_stats))
            for name in MEASURES
        )
        return [*measure_inputs, *map(ModelInput, FLAGS)]

    def _with_filled_texts(self, features: DataFrame) -> DataFrame:
        return new_step(features).fillna(self.commonest)

    def _with_positions(self, features: DataFrame, scaled: bool) -> DataFrame:
        measure_inputs = self._number_inputs()[: len(MEASURES)]
        imputed_df = features.withColumns(
            {
                inp.feature: expr(inp.sql() if scaled else inp.raw_sql())
                for inp in measure_inputs
            }
        )
        return self.vocabulary.with_positions(self._with_filled_texts(imputed_df))


def _fit_categories(features: DataFrame) -> tuple[Vocabulary, dict[str, Row]]:
    """Fit the vocabulary and compute summary statistics for each categorical column that has values."""
    vocabulary = Vocabulary.fit(features)
    stats_df = vocabulary.table.groupBy("column_name").agg(
        expr("min_by(value, struct(-customers, position)) AS commonest"),
        expr("sum(customers) AS present"),
        expr(
            "collect_list(IF(column_name = 'tenure_group' AND customers > 0, value, NULL)) AS occurring"
        ),
    )
    return vocabulary, {row.column_name: row for row in stats_df.collect()}


def _dummy_column_name(feature: str, value: str, index: int) -> str:
    """Build a sanitized column name. The index suffix keeps names unique after truncation and lowercasing."""
    return (
        "_".join([feature, *re.findall("[a-z0-9]+", value.lower())])[:56].rstrip("_")
        + f"_{index}"
    )
