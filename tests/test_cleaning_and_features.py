"""Tests for numeric parsing, feature engineering and imputation against hand-computed values."""

import math

import pytest

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import literal
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.features import with_features
from holdfast.operators.imputation import Imputation, impute_missing, fit_imputations
from holdfast.operators.profiling import missing_values
from holdfast.operators.validation import filter_rejected_records, filter_valid_records
from holdfast.schema import BILLING_EXPORT_SCHEMA, REQUESTS_SCHEMA
from holdfast.sources.tables import read_table
from tests.builders import (
    append_parquet_file,
    collect_by_key,
    make_customer,
    make_request,
    table,
)
from tests.compare import assert_same_rows
from tests.odd_rows import EDGE_CASE_TEXTS


def make_cleaned_customers(spark, *row_overrides):
    rows = [
        make_customer(str(index), **overrides)
        for index, overrides in enumerate(row_overrides)
    ]
    return clean_customers(table(spark, rows, BILLING_EXPORT_SCHEMA))


def test_only_decimal_strings_parse_as_numbers(spark):
    valid_cases = {
        "-1.5": -1.5,
        ".75": 0.75,
        "980.": 980.0,
        " 1.25e3 ": 1250.0,
        "+7": 7.0,
        "1e-999": 0.0,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        "",
        " ",
        "1,204.50",
        "410.0d",
        "1_000",
        "nan",
        "Infinity",
        "1e999",
        "0x1F",
        "5\n",
        "\t5",
        "٣",
        ".",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    rows = make_cleaned_customers(
        spark, *({"total_charges": text} for text in expected)
    ).collect()
    assert [row.total_charges for row in rows] == list(expected.values())


def test_sql_literals_round_trip(spark):
    values = [*EDGE_CASE_TEXTS, "'; --", -0.1, 1e-300, 1 / 3, math.inf, -(2**40), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_tenure_group_upper_bounds_are_inclusive(spark):
    expected_groups = {
        -1: None,
        0: "0-6m",
        6: "0-6m",
        7: "6-12m",
        24: "12-24m",
        25: "24-48m",
        72: "48-72m",
        73: None,
        None: None,
    }
    rows = with_features(
        make_cleaned_customers(
            spark, *({"tenure": months} for months in expected_groups)
        )
    ).collect()
    assert {row.tenure: row.tenure_group for row in rows} == expected_groups
    assert [row.tenure for row in rows if row.is_long_term] == [25, 72, 73]


def test_ratios_fall_back_to_monthly_charge_without_positive_tenure(spark):
    rows = with_features(
        make_cleaned_customers(
            spark,
            {"tenure": 7, "monthly_charges": 70.0, "total_charges": "497"},
            {"tenure": 25, "monthly_charges": 100.0, "total_charges": "abc"},
            {"tenure": 0, "monthly_charges": 20.0},
            {"tenure": None, "monthly_charges": 30.0},
            {"tenure": 2, "monthly_charges": math.nan, "total_charges": "8"},
        )
    ).collect()
    ratios = [(row.avg_monthly_charge, row.charge_tenure_ratio) for row in rows]
    assert ratios == [(71, 10), (0, 4), (20, 20), (30, 30), (4, None)]


def test_imputation_uses_median_or_mode_and_is_idempotent(spark):
    customers = make_cleaned_customers(
        spark,
        {"tenure": 1, "gender": "b", "senior_citizen": None, "churn": None},
        {"tenure": 4, "gender": "B", "senior_citizen": None},
        {"tenure": None, "gender": None, "senior_citizen": None, "total_charges": " "},
    )
    imputations = fit_imputations(customers)
    assert imputations["tenure"] == Imputation(2.5, 1)
    assert imputations["gender"] == Imputation("B", 1)
    assert imputations["total_charges"] == Imputation(0, 1)
    assert imputations["senior_citizen"] == Imputation(None, 3)
    imputed_df = impute_missing(customers, imputations)
    assert collect_by_key(imputed_df, "customer_id")["0"].churn is None
    assert_same_rows(
        impute_missing(imputed_df, fit_imputations(imputed_df)), imputed_df
    )


def test_fit_imputations_raises_on_all_null_string_column(spark):
    with pytest.raises(UnusableDataError, match="partner"):
        fit_imputations(make_cleaned_customers(spark, {"partner": None}))


def test_missing_value_profile_covers_all_columns_of_empty_table(spark):
    profile = missing_values(make_cleaned_customers(spark)).collect()
    assert len(profile) == 22
    assert {(row.cells, row.missing, row.percent) for row in profile} == {(0, 0, None)}


def test_nan_is_rejected_even_when_absent_from_parquet_statistics(spark, tmp_path):
    path = append_parquet_file(
        [make_request(1), make_request(2, total_charges=math.nan)],
        REQUESTS_SCHEMA,
        tmp_path / "requests",
    )
    requests = read_table(spark, path, REQUESTS_SCHEMA)
    assert filter_rejected_records(requests).select(
        "request_id", "failed_fields"
    ).collect() == [(2, ["total_charges"])]
    assert [row.request_id for row in filter_valid_records(requests).collect()] == [1]
