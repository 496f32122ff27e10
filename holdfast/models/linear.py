"""Logistic regression churn model, stored as a table of terms and scored with a SQL expression.

A high-cardinality categorical feature, such as free text, has one term per value. Those terms stay
in a DataFrame and are looked up with a join.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import array_literal, literal, sql_literals
from holdfast.models.inputs import ModelInput
from holdfast.operators.encoding import MAX_INLINE_VALUES
from holdfast.operators.joins import lookup_join
from holdfast.operators.projection import new_step
from holdfast.operators.ranking import with_global_row_number
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    LOGISTIC,
    MODEL_TERMS_SCHEMA,
    NUMERIC_FEATURES,
)
from holdfast.session import collect_at_most, materialize, create_literal_df

INTERCEPT = "intercept"
# CASE WHEN is faster than a constant array lookup, but its generated code grows with every value.
MAX_CASES = 16


@dataclass(frozen=True)
class Term:
    """A model input and its weight."""

    number: int
    input: ModelInput
    weight: float

    @property
    def slope(self) -> float:
        """The change in log-odds per unit of the raw value."""
        return self.weight / self.input.spread

    def log_odds(self, raw_value: float) -> float:
        """Return the contribution of a raw value to the log-odds of churn."""
        return self.weight * self.input.standardize(raw_value)


@dataclass(frozen=True)
class LinearChurnModel:
    """An intercept, low-cardinality terms in input order, and an optional DataFrame of high-cardinality terms."""

    intercept: Term
    terms: Sequence[Term]
    long_terms: DataFrame | None = None
    kind = LOGISTIC

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "LinearChurnModel":
        """Build the model from a terms table of any size."""
        rows, high_cardinality_df = collect_at_most(terms_df, MAX_INLINE_VALUES), None
        if rows is None:
            terms_df = materialize(terms_df, "terms")
            high_cardinality_counts = (
                terms_df.groupBy("feature")
                .count()
                .filter(col("count") > MAX_INLINE_VALUES)
                .collect()
            )
            is_high_cardinality = col("feature").isin(
                [row.feature for row in high_cardinality_counts]
            )
            rows, high_cardinality_df = terms_df.filter(
                ~is_high_cardinality
            ).collect(), (
                terms_df.filter(is_high_cardinality)
                if high_cardinality_counts
                else None
            )
        terms = [
            Term(
                row.term_no,
                ModelInput(
                    row.feature, row.category, row.center, row.spread, row.fill_value
                ),
                row.weight,
            )
            for row in sorted(rows, key=lambda row: row.term_no)
        ]
        intercepts = [term for term in terms if term.input.feature == INTERCEPT]
        if len(intercepts) != 1:
            raise UnusableDataError(
                f"A churn model needs exactly one intercept, not {len(intercepts)}"
            )
        return cls(
            intercepts[0],
            [term for term in terms if term.input.feature != INTERCEPT],
            high_cardinality_df,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to the terms table read by :meth:`from_table`."""
        rows = [
            (
                term.number,
                inp.feature,
                inp.category,
                term.weight,
                inp.center,
                inp.spread,
                inp.fill_value,
            )
            for term in (self.intercept, *self.terms)
            for inp in [term.input]
        ]
        inline_terms_df = create_literal_df(spark, rows, MODEL_TERMS_SCHEMA).coalesce(1)
        return (
            inline_terms_df
            if self.long_terms is None
            else inline_terms_df.unionByName(self.long_terms)
        )

    @property
    def inputs(self) -> list[ModelInput]:
        """The inputs of ``terms``, in order."""
        return [term.input for term in self.terms]

    def score(self, features: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column."""
        log_odds_exprs = [self._log_odds_sql()]
        slope_cols = []
        for feature, offset, null_contribution in self._long_features():
            log_odds_exprs.append(literal(offset))
            if feature in CATEGORICAL_FEATURES:
                grouped_terms = self.long_terms.filter(
                    col("feature") == feature
                ).groupBy(col("category").alias(feature))
                slope_cols.append(f"{feature}_slope")
                features = lookup_join(
                    features,
                    grouped_terms.agg(expr(f"sum(weight / spread) {slope_cols[-1]}")),
                    feature,
                    "left",
                )
                log_odds_exprs.append(
                    f"IF({feature} IS NULL, {literal(null_contribution)}, coalesce({slope_cols[-1]}, 0D))"
                )
        scored_df = new_step(features).withColumn(
            "probability", expr(f"1 / (1 + exp(-({' + '.join(log_odds_exprs)})))")
        )
        return scored_df.drop(*slope_cols)

    def input_rows(self, features: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Pair each record with every non-intercept term, returning ``passthrough_cols``, term columns and ``input``."""
        terms_df = self.to_table(features.sparkSession).filter(
            col("feature") != INTERCEPT
        )
        terms_df = with_global_row_number(terms_df, "slot", "term_no")
        numeric_cases, categorical_cases = (
            " ".join(f"WHEN '{name}' THEN {name}" for name in names)
            for names in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        raw_value_sql = f"""CASE WHEN feature IN ({sql_literals(NUMERIC_FEATURES)}) THEN CASE feature {numeric_cases} END
                       WHEN feature NOT IN ({sql_literals(CATEGORICAL_FEATURES)}) THEN 0D
                       WHEN text IS NOT NULL THEN double(text <=> category) END"""
        exploded_df = features.selectExpr(
            *passthrough_cols,
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            f"explode(sequence(1L, {terms_df.count()})) AS slot",
        )
        joined_df = lookup_join(exploded_df, terms_df, "slot").selectExpr(
            "*", f"CASE feature {categorical_cases} END AS text"
        )
        return joined_df.selectExpr(
            *passthrough_cols,
            "term_no",
            "feature",
            "category",
            "weight",
            f"(coalesce({raw_value_sql}, fill_value) - center) / spread input",
        )

    def _long_features(self) -> list[tuple[str, float, float]]:
        """Return each high-cardinality feature with its constant log-odds offset and its contribution when null."""
        if self.long_terms is None:
            return []
        agg_exprs = expr("sum(-weight * center / spread)"), expr(
            "sum(weight * fill_value / spread)"
        )
        return sorted(self.long_terms.groupBy("feature").agg(*agg_exprs).collect())

    def _log_odds_sql(self) -> str:
        """Build SQL for the weighted sum, with centering and scaling folded into the constants."""
        offset = self.intercept.log_odds(1.0) + sum(
            term.log_odds(0.0) for term in self.terms
        )
        log_odds_exprs = []
        categorical_terms = defaultdict(list)
        for term in self.terms:
            if term.input.feature in CATEGORICAL_FEATURES:
                categorical_terms[term.input.feature].append(term)
            else:
                log_odds_exprs.append(f"{literal(term.slope)} * {term.input.raw_sql()}")
        log_odds_exprs += [
            _category_sql(feature, terms)
            for feature, terms in categorical_terms.items()
        ]
        return " + ".join([literal(offset), *log_odds_exprs])


def _category_sql(feature: str, terms: Sequence[Term]) -> str:
    """Build a single SQL lookup for the log-odds contribution of all of a feature's dummy variables."""
    slopes = defaultdict(float)
    for term in terms:
        slopes[term.input.category] += term.slope
    null_contribution = literal(
        sum(term.slope * term.input.fill_value for term in terms)
    )
    if len(slopes) <= MAX_CASES:
        cases = " ".join(
            f"WHEN {feature} = {literal(value)} THEN {literal(slope)}"
            for value, slope in slopes.items()
        )
        return (
            f"CASE WHEN {feature} IS NULL THEN {null_contribution} {cases} ELSE 0D END"
        )
    position_sql = f"int(array_position({array_literal(slopes, 'string')}, {feature}))"
    return f"coalesce({array_literal([0.0, *slopes.values()], 'double')}[{position_sql}], {null_contribution})"
