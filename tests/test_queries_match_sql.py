"""Tests that queries expressible in SQL match DuckDB results on a mix of typical and edge-case rows."""

import pytest

from holdfast.queries import (
    evaluation,
    preparation,
)
from tests.compare import assert_same_rows, run_sql


def test_run_reports_match_sql_and_have_one_timestamp_per_run(spark, odd_data):
    reports = evaluation.write_training_reports(spark, odd_data)
    assert_same_rows(
        reports.drop("created_at"), run_sql(evaluation.RUN_REPORT_FIGURES_SQL, odd_data)
    )
    timestamps = reports.toPandas().groupby("run_id").created_at
    assert (timestamps.nunique() == 1).all() and (
        timestamps.count() == timestamps.size()
    ).all()


def test_label_encoded_data_matches_sql_and_preserves_split_assignments(
    spark, odd_data
):
    encoded_df = preparation.prepare_label_encoded_data(spark, odd_data)
    assert_same_rows(
        encoded_df.drop("side"), run_sql(preparation.LABEL_ENCODED_INPUTS_SQL, odd_data)
    )
    assert_same_rows(
        encoded_df.select("customer_id", "label", "side"),
        preparation.stratified_split(spark, odd_data),
    )
