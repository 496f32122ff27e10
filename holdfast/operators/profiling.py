"""Column profiling statistics, each computed for all columns in a single scan."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from holdfast.functions.expressions import literal_at_index
from holdfast.operators.quantiles import SortedColumns
from holdfast.schema import CUSTOMER_COLUMNS, MEASURES
from holdfast.session import run_concurrently, create_literal_df

# Accuracy passed to percentile_approx; the relative rank error is at most 1/10,000.
SKETCH_ACCURACY = 10000


def unpivot_columns(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_no`` and ``value``, keeping ``id_cols``."""
    return df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, value)", *id_cols
    )


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the column name. Call after aggregating to keep strings out of the grouping key."""
    return df.select(
        literal_at_index("column_no", columns, "string").alias(output_col), "*"
    ).drop("column_no")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``customers`` per ``column_name`` and ``value``, including nulls."""
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("customers"))
    )
    return restore_column_names(counts, columns)


def missing_values(customers: DataFrame) -> DataFrame:
    """Count the nulls in each customer column, plus an ``all`` row with the total across columns."""
    counts = customers.selectExpr(
        "count(*) AS total",
        *(f"count(*) - count({name}) AS {name}" for name in CUSTOMER_COLUMNS),
    )
    rows = [f"'{name}', total, {name}" for name in CUSTOMER_COLUMNS]
    rows.append(
        f"'all', total * {len(CUSTOMER_COLUMNS)}, {' + '.join(CUSTOMER_COLUMNS)}"
    )
    profile = counts.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, cells, missing)"
    )
    return profile.withColumn("percent", expr("try_divide(100 * missing, cells)"))


def compute_quality_metrics(customers: DataFrame) -> dict:
    """Compute data quality metrics for a load: row count, null counts per column and churn distribution."""
    total, churned, retained, *non_null_counts = customers.selectExpr(
        "count(*)",
        "count_if(churn = 'Yes')",
        "count_if(churn = 'No')",
        *(f"count({name})" for name in CUSTOMER_COLUMNS),
    ).first()
    outcome_counts = {
        "churned": churned,
        "retained": retained,
        "unlabelled": total - churned - retained,
    }
    return {
        "rows": total,
        "missing_values": {
            name: total - count
            for name, count in zip(CUSTOMER_COLUMNS, non_null_counts)
        },
        "churn_distribution": {
            outcome: {
                "customers": count,
                "percent": 100 * count / total if total else None,
            }
            for outcome, count in outcome_counts.items()
        },
    }


@dataclass(frozen=True)
class Moments:
    """Counts, mean, population variance and range of a column; the statistics are None for an all-null column."""

    present: int
    missing: int
    mean: float | None
    variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def scale(self) -> float | None:
        """The population standard deviation, or 1 for a zero-variance column to avoid division by zero."""
        if not self.present:
            return None
        return 1.0 if self.minimum == self.maximum else math.sqrt(self.variance) or 1.0

    @property
    def sample_stddev(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return (
            math.sqrt(self.variance * self.present / (self.present - 1))
            if self.present > 1
            else None
        )

    def filled_with(self, fill_value: float) -> "Moments":
        """Return the moments after imputing nulls with a value in the column's range, without rescanning."""
        total = self.present + self.missing
        null_fraction = self.missing / total
        delta = fill_value - self.mean
        variance = (1 - null_fraction) * (self.variance + null_fraction * delta * delta)
        return Moments(
            total,
            0,
            self.mean + null_fraction * delta,
            variance,
            self.minimum,
            self.maximum,
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the :class:`Moments` of each numeric column."""
    stats_row = df.selectExpr(
        *(
            f"struct(count({c}), count(*) - count({c}), avg({c}), var_pop({c}), double(min({c})), double(max({c})))"
            for c in columns
        )
    ).first()
    return {column: Moments(*values) for column, values in zip(columns, stats_row)}


def describe_measures(features: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, range and exact quartiles for each measure."""
    moments, quartiles = run_concurrently(
        features.sparkSession,
        lambda: compute_moments(features, MEASURES),
        lambda: SortedColumns(features, MEASURES).quantiles([0.25, 0.5, 0.75]),
    )
    return create_literal_df(
        features.sparkSession,
        [
            (
                name,
                stats.present,
                stats.missing,
                stats.mean,
                stats.sample_stddev,
                stats.minimum,
                *quartiles[name],
                stats.maximum,
            )
            for name, stats in moments.items()
        ],
        "measure string, present bigint, missing bigint, mean double, stddev double, "
        "minimum double, p25 double, median double, p75 double, maximum double",
    )


def approximate_medians(
    features: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute exact counts and an approximate median for each column in a single scan."""
    summary_structs = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS present, count(*) - count({name}) AS missing,
                   percentile_approx(double({name}), 0.5, {SKETCH_ACCURACY}) AS median)"""
        for name in columns
    )
    return features.selectExpr(f"array({summary_structs}) AS summaries").selectExpr(
        "inline(summaries)"
    )
