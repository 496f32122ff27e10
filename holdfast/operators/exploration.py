"""Aggregations for the exploratory charts that relate churn to each feature."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.functions.expressions import literal, lookup
from holdfast.functions.numbers import safe_corr
from holdfast.operators.cleaning import get_labeled_customers
from holdfast.operators.profiling import (
    unpivot_columns,
    compute_moments,
    restore_column_names,
)
from holdfast.schema import CATEGORICAL_FEATURES, FLAGS, MEASURES
from holdfast.session import create_literal_df

TENURE_BINS = 36
# Number of grid points per density curve, and how many bandwidths the grid extends beyond the data.
DENSITY_POINTS = 200
DENSITY_MARGIN = 3


def churn_chart_counts(customers: DataFrame) -> DataFrame:
    """Count customers per raw churn value: overall, by contract and by tenure bin, with 0 for empty bins."""
    churn_filter = "FILTER (WHERE churn IS NOT NULL)"
    total, low, high = customers.selectExpr(
        "count(*)", f"min(tenure) {churn_filter}", f"max(tenure) {churn_filter}"
    ).first()
    low, span = (low, max(high - low, 1)) if low is not None else (0, 1)
    tenure_bin = f"least({TENURE_BINS} * (bigint(tenure) - {literal(low)}) DIV {span}, {TENURE_BINS - 1})"
    stack_args = f"'churn', 'all', 'contract', contract, 'tenure', IF(tenure IS NULL, NULL, string({tenure_bin}))"
    counts = (
        customers.filter("churn IS NOT NULL")
        .selectExpr(f"stack(3, {stack_args}) AS (chart, occupied)", "churn")
        .filter("occupied IS NOT NULL")
        .groupBy("chart", "occupied", "churn")
        .count()
    )
    buckets = f"IF(chart = 'tenure', CAST(sequence(0, {TENURE_BINS - 1}) AS array<string>), array(occupied))"
    return (
        counts.withColumn("bucket", expr(f"explode({buckets})"))
        .groupBy("chart", "bucket", "churn")
        .agg(expr("sum(IF(bucket = occupied, count, 0)) AS customers"))
        .withColumn("percent", expr(f"try_divide(100 * customers, {total})"))
    )


def charge_density(customers: DataFrame) -> DataFrame:
    """Compute a Gaussian KDE of monthly charges for churned and retained customers, using Scott's rule.

    The kernel is evaluated once per distinct charge, not once per customer.
    """
    charges = get_labeled_customers(customers).filter("monthly_charges IS NOT NULL")
    outcomes = ("Yes", "No")
    by_outcome = charges.selectExpr(
        *(f"IF(churn = '{name}', monthly_charges, NULL) AS {name}" for name in outcomes)
    )
    moments = {
        name: stats
        for name, stats in compute_moments(by_outcome, outcomes).items()
        if stats.minimum != stats.maximum
    }
    if not moments:
        return create_literal_df(
            customers.sparkSession,
            [],
            "churn string, point int, x double, density double",
        )

    bandwidth = {
        name: stats.sample_stddev * stats.present ** (-1 / 5)
        for name, stats in moments.items()
    }
    grid_min = {
        name: stats.minimum - DENSITY_MARGIN * bandwidth[name]
        for name, stats in moments.items()
    }
    grid_max = {
        name: stats.maximum + DENSITY_MARGIN * bandwidth[name]
        for name, stats in moments.items()
    }
    kde_params = {
        "bandwidth": bandwidth,
        "first_x": grid_min,
        "step": {
            name: (grid_max[name] - grid_min[name]) / (DENSITY_POINTS - 1)
            for name in moments
        },
        "height": {
            name: 1 / (stats.present * bandwidth[name] * math.sqrt(math.tau))
            for name, stats in moments.items()
        },
    }
    return (
        charges.filter(col("churn").isin(*moments))
        .groupBy("churn", "monthly_charges")
        .count()
        .withColumns(
            {name: lookup("churn", values) for name, values in kde_params.items()}
        )
        .selectExpr("*", f"explode(sequence(0, {DENSITY_POINTS - 1})) AS point")
        .selectExpr("*", "first_x + point * step AS x")
        .selectExpr("*", "(x - monthly_charges) / bandwidth AS distance")
        .groupBy("churn", "point", "x")
        .agg(expr("sum(count * height * exp(-0.5D * distance * distance)) AS density"))
    )


def churn_by_category(features: DataFrame) -> DataFrame:
    """Compute the churn rate for each value of each categorical feature, and its lift over the overall rate."""
    labeled = get_labeled_customers(features)
    overall_rate = labeled.selectExpr("avg(label)").first()[0]
    counts = (
        unpivot_columns(labeled, CATEGORICAL_FEATURES, "label")
        .groupBy("column_no", "value")
        .agg(expr("count(*) AS customers"), expr("sum(label) AS churners"))
    )
    return restore_column_names(counts, CATEGORICAL_FEATURES).selectExpr(
        "*",
        "churners / customers AS churn_rate",
        f"try_divide(churners / customers, {literal(overall_rate)}) AS lift",
    )


def correlations_with_churn(features: DataFrame) -> DataFrame:
    """Compute each measure's and flag's mean per class, and its Pearson correlation with churn where both vary."""
    columns = (*MEASURES, *FLAGS)
    # A null placeholder row keeps each feature in the result even if there are no labeled customers.
    placeholders = features.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "double(NULL)", "int(NULL)"
    )
    unpivoted = (
        unpivot_columns(get_labeled_customers(features), columns, "label")
        .filter("value IS NOT NULL")
        .union(placeholders)
    )
    stats = unpivoted.groupBy("column_no").agg(
        expr("count(value) AS customers"),
        expr("avg(IF(label = 1, value, NULL)) AS mean_churned"),
        expr("avg(IF(label = 0, value, NULL)) AS mean_retained"),
        safe_corr("value", "label").alias("correlation"),
    )
    return restore_column_names(stats, columns, "feature")
