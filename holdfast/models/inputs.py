"""SQL expressions that compute churn model inputs from feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from holdfast.functions.expressions import array_literal, literal
from holdfast.operators.projection import (
    EXPRESSIONS_PER_PROJECTION,
    chunk_array_elements,
    with_long_array,
)
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class ModelInput:
    """An imputed, standardized model input: a numeric feature or a dummy variable for ``category``."""

    feature: str
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0
    fill_value: float = 0.0

    @property
    def name(self) -> str:
        """The feature name, suffixed with the category for a dummy variable."""
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )

    def standardize(self, raw_value: float) -> float:
        """Center and scale a raw value."""
        return (raw_value - self.center) / self.spread

    def raw_sql(self) -> str:
        """Return SQL for the imputed, unscaled value. Features no longer in the schema evaluate to 0."""
        fill_sql = literal(self.fill_value)
        if self.feature in NUMERIC_FEATURES:
            return f"coalesce(double({self.feature}), {fill_sql})"
        if self.feature not in CATEGORICAL_FEATURES:
            return "0D"
        indicator_sql = f"double({self.feature} <=> {literal(self.category)})"
        if self.category is not None and self.fill_value == 0:
            return indicator_sql
        return f"IF({self.feature} IS NULL, {fill_sql}, {indicator_sql})"

    def sql(self) -> str:
        """Return SQL for the imputed, standardized value, which is never null."""
        if (self.center, self.spread) == (0, 1):
            return self.raw_sql()
        return f"({self.raw_sql()} - {literal(self.center)}) / {literal(self.spread)}"


def with_inputs(features: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Add an ``inputs`` array column containing the model inputs in the given order."""
    array_exprs, pending_exprs = [], []
    for feature, group in groupby(inputs, key=lambda inp: inp.feature):
        group = list(group)
        if (
            feature in CATEGORICAL_FEATURES
            and len({inp.category for inp in group})
            == len(group)
            > EXPRESSIONS_PER_PROJECTION
        ):
            array_exprs += [
                *chunk_array_elements(pending_exprs),
                _many_dummies_sql(feature, group),
            ]
            pending_exprs = []
        else:
            pending_exprs += [inp.sql() for inp in group]
    return with_long_array(
        features, "inputs", array_exprs + chunk_array_elements(pending_exprs)
    )


def _many_dummies_sql(feature: str, dummies: Sequence[ModelInput]) -> str:
    """Encode many dummies as a constant array with one element replaced, keeping the generated code size fixed."""
    position_sql = f"int(array_position({array_literal([dummy.category for dummy in dummies], 'string')}, {feature}))"
    imputed_sql = array_literal(
        [dummy.standardize(dummy.fill_value) for dummy in dummies], "double"
    )
    inactive_sql, active_sql = (
        array_literal([dummy.standardize(raw_value) for dummy in dummies], "double")
        for raw_value in (0.0, 1.0)
    )
    return f"""CASE WHEN {feature} IS NULL THEN {imputed_sql}
                    WHEN {position_sql} = 0 THEN {inactive_sql}
                    ELSE concat(slice({inactive_sql}, 1, {position_sql} - 1), slice({active_sql}, {position_sql}, 1),
                                slice({inactive_sql}, {position_sql} + 1, {len(dummies)})) END"""
