"""Standardize numeric features using the mean and population standard deviation.

Spark ML's ``StandardScaler`` uses the sample standard deviation and cannot skip nulls per column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import literal
from holdfast.operators.profiling import compute_moments
from holdfast.schema import MEASURES
from holdfast.session import collect_at_most, create_literal_df

SCALER_SCHEMA = "measure string, present bigint, mean double, scale double"


def fit_scaler(features: DataFrame) -> DataFrame:
    """Return one row per measure with the mean and scale of its non-missing values."""
    rows = [
        (name, stats.present, stats.mean, stats.scale)
        for name, stats in compute_moments(features, MEASURES).items()
    ]
    return create_literal_df(features.sparkSession, rows, SCALER_SCHEMA)


def standardize(features: DataFrame, scaler: DataFrame) -> DataFrame:
    """Replace each measure with its z-score, using the fitted mean and scale. Nulls are preserved."""
    stats_by_measure = {
        row.measure: row for row in collect_at_most(scaler, len(MEASURES)) or []
    }
    if set(stats_by_measure) != set(MEASURES):
        raise UnusableDataError(
            f"A scaler needs exactly one row for each of {', '.join(MEASURES)}"
        )
    return features.withColumns(
        {
            name: expr(f"(double({name}) - {literal(row.mean)}) / {literal(row.scale)}")
            for name, row in stats_by_measure.items()
        }
    )
