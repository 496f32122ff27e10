"""Exploratory analysis and profiling jobs for a customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.exploration import (
    charge_density,
    churn_by_category,
    churn_chart_counts,
    correlations_with_churn,
)
from holdfast.operators.features import with_features
from holdfast.operators.profiling import describe_measures, missing_values
from holdfast.session import run_concurrently
from holdfast.sources.reports import collect_report_rows, write_report
from holdfast.sources.tables import read_customers, save_table

PREVIEW_ROWS = 5


def explore(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """Generate the exploration report: class balance, and churn by contract, tenure and monthly charge.

    Writes ``charts`` and ``charge_density``. ``report.json`` contains the table's shape, its first rows
    by id and the number of missing or unparseable total charges.
    """
    customers_df = read_customers(spark, customers)
    charts, _, (row_count, valid_charges_count), preview = run_concurrently(
        spark,
        lambda: save_table(churn_chart_counts(customers_df), f"{output}/charts"),
        lambda: save_table(charge_density(customers_df), f"{output}/charge_density"),
        customers_df.selectExpr("count(*)", "count(total_charges)").first,
        lambda: collect_report_rows(
            customers_df.orderBy(*customers_df.columns).limit(PREVIEW_ROWS)
        ),
    )
    write_report(
        spark,
        output,
        rows=row_count,
        columns=len(customers_df.columns),
        unreadable_total_charges=row_count - valid_charges_count,
        preview=preview,
    )
    return charts


def profile_features(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """Profile a customer table's missing values, feature statistics and strongest churn indicators.

    Writes ``missing_values``, ``measures``, ``churn_by_category`` and ``correlations``, and returns ``correlations``.
    """
    customers_df = read_customers(spark, customers)
    features = with_features(customers_df)
    *_, correlations = run_concurrently(
        spark,
        lambda: save_table(missing_values(customers_df), f"{output}/missing_values"),
        lambda: save_table(describe_measures(features), f"{output}/measures"),
        lambda: save_table(churn_by_category(features), f"{output}/churn_by_category"),
        lambda: save_table(correlations_with_churn(features), f"{output}/correlations"),
    )
    return correlations
