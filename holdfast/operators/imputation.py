"""Missing value imputation: zero for ``total_charges``, the median for other numeric columns, the mode for text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import literal
from holdfast.operators.profiling import compute_quality_metrics, value_counts
from holdfast.operators.quantiles import SortedColumns
from holdfast.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from holdfast.session import run_concurrently


@dataclass(frozen=True)
class Imputation:
    """A column's fill value and its null count (``gaps``) at fit time."""

    value: float | str | None
    gaps: int


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for an all-null column."""
    return {
        column: median
        for column, (median,) in SortedColumns(df, columns).quantiles([0.5]).items()
    }


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each string column (the smallest value if tied), or None for an all-null column."""
    counts = value_counts(df, columns).filter("value IS NOT NULL")
    modes = counts.groupBy("column_name").agg(
        expr("min_by(value, struct(-customers, value))")
    )
    return dict.fromkeys(columns) | dict(modes.collect())


def fit_imputations(customers: DataFrame) -> dict[str, Imputation]:
    """Compute each attribute's fill value. All-null numeric columns stay null; all-null string columns are an error."""
    median_values, mode_values, quality = run_concurrently(
        customers.sparkSession,
        lambda: medians(
            customers, [name for name in NUMERIC_ATTRIBUTES if name != "total_charges"]
        ),
        lambda: compute_modes(customers, TEXT_ATTRIBUTES),
        lambda: compute_quality_metrics(customers),
    )
    all_null_cols = [name for name, value in mode_values.items() if value is None]
    if all_null_cols and quality["rows"]:
        raise UnusableDataError(
            f"No value to fill the gaps with in {', '.join(all_null_cols)}"
        )
    fill_values = {**median_values, **mode_values, "total_charges": 0.0}
    return {
        name: Imputation(fill_values[name], quality["missing_values"][name])
        for name in ATTRIBUTES
    }


def impute_missing(
    customers: DataFrame, imputations: Mapping[str, Imputation]
) -> DataFrame:
    """Replace nulls with the fitted values. Numeric columns are cast to double because a median may be fractional."""
    return customers.withColumns(
        {
            name: expr(
                f"coalesce({name if name in TEXT_ATTRIBUTES else f'double({name})'}, {literal(fill.value)})"
            )
            for name, fill in imputations.items()
        }
    )
