"""Edge-case tests for lifetime value (LTV), segmentation and campaign priority lists."""

import pytest

from holdfast.errors import UnusableDataError
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.lifetime_value import (
    segment_cuts,
    segment_summary,
    value_histogram,
    with_lifetime_value,
    with_segments,
)
from holdfast.operators.retention import build_priority_list, risk_value_cells
from holdfast.schema import BILLING_EXPORT_SCHEMA
from tests.builders import make_customer, table


def make_ltv_customers(spark, *accounts):
    rows = [
        make_customer(
            str(index), tenure=tenure, monthly_charges=charge, contract=contract
        )
        for index, (tenure, charge, contract) in enumerate(accounts)
    ]
    return with_lifetime_value(
        clean_customers(table(spark, rows, BILLING_EXPORT_SCHEMA))
    )


def make_customers_from_amounts(spark, *amounts):
    return make_ltv_customers(spark, *((100, amount / 100, None) for amount in amounts))


def test_ltv_and_segments_match_hand_computed_values(spark):
    expected = {
        (0, 20.0, "Month-to-month"): (0, 18, 360, 360, "Low Value"),
        (6, 50.0, "Month-to-month"): (300, 12, 600, 900, "Medium Value"),
        (7, 70.0, "One year"): (490, 29, 2030, 2520, "Medium Value"),
        (24, 100.0, "Two year"): (2400, 36, 3600, 6000, "High Value"),
        (25, 100.0, "Two year"): (2500, 35, 3500, 6000, "High Value"),
        (72, 10.0, "Month-to-month"): (720, 0, 0, 720, "Low Value"),
        (73, 10.0, None): (730, 0, 0, 730, "Medium Value"),
        (None, 30.0, "Month-to-month"): (None, None, None, None, None),
        (-1, 30.0, "Weekly"): (-30, 25, 750, 720, "Low Value"),
    }
    customers = make_ltv_customers(spark, *expected)
    assert segment_cuts(customers) == (720, 4608)
    columns = (
        "historical_ltv",
        "remaining_tenure",
        "predicted_ltv",
        "total_ltv",
        "ltv_segment",
    )
    assert with_segments(customers).select(*columns).collect() == list(
        expected.values()
    )


def test_segment_cuts_raises_on_equal_percentiles(spark):
    with pytest.raises(UnusableDataError, match="both 50.0"):
        segment_cuts(make_customers_from_amounts(spark, 1, *[50] * 8, 99))


def test_segment_summary_includes_empty_segments(spark):
    customers = make_customers_from_amounts(spark, 1, 1, 9, 9, 9)
    summary = segment_summary(customers, segment_cuts(customers)).collect()
    assert summary == [
        ("Low Value", 2, 1, 1, 0),
        ("Medium Value", 3, 9, 9, 0),
        ("High Value", 0, None, None, None),
    ]


def test_amount_on_bin_edge_falls_in_upper_bin(spark):
    histogram = (
        value_histogram(make_customers_from_amounts(spark, 0.1, 0.2, 0.3, 0.4, 0.5))
        .groupBy("bin")
        .sum("customers")
    )
    assert dict(histogram.collect()) == {0: 1, 1: 1, 2: 1, 3: 2}


def test_priority_list_breaks_ties_by_customer_id(spark, many_partitions):
    scored_df = spark.range(1001).selectExpr(
        "format_string('c-%04d', id) AS customer_id",
        "0.5D AS probability",
        "IF(id = 900, 9D, double(id % 2)) AS total_ltv",
    )
    priority_list = (
        build_priority_list(scored_df)
        .orderBy("priority")
        .select("priority", "customer_id")
        .collect()
    )
    assert priority_list == list(
        enumerate(["c-0900", *(f"c-{index:04}" for index in range(1, 20, 2))], start=1)
    )


def test_reports_handle_empty_input(spark):
    empty_df = make_customers_from_amounts(spark).selectExpr("*", "0.5D AS probability")
    assert value_histogram(empty_df).count() == 0
    assert build_priority_list(empty_df).count() == 0
    assert [
        cell[2:] for cell in risk_value_cells(with_segments(empty_df)).collect()
    ] == [(0, 0, 0)] * 9
