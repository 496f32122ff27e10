"""Tests for exact quantiles, global row numbering and train/test splits against in-memory sorting."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from holdfast.errors import UnusableDataError
from holdfast.operators import quantiles, splitting
from holdfast.operators.quantiles import SortedColumns
from holdfast.operators.ranking import with_global_row_number
from holdfast.operators.splitting import (
    validate_split,
    allocate_train_sizes,
    with_sides,
)
from holdfast.queries import data_folder
from holdfast.queries.exploration import fill_medians_approx
from holdfast.queries.preparation import stratified_split
from holdfast.queries.valuation import ltv_segments_approx

FRACTIONS = [0, 0.2, 0.25, 0.5, 0.8, 1]


@pytest.mark.parametrize("cells_per_scan", [quantiles.CELLS_PER_SCAN, 200])
def test_quantiles_are_exact_for_any_distribution(spark, monkeypatch, cells_per_scan):
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", cells_per_scan)
    rng, num_rows = np.random.default_rng(3), 3000
    columns = {
        "both_signs": rng.normal(size=num_rows),
        "heavy_tail": rng.choice([-1, 1], num_rows)
        * 10 ** rng.uniform(-300, 300, num_rows),
        "one_hot_value": np.where(
            rng.random(num_rows) < 0.4, 0.0, rng.normal(size=num_rows).round(2)
        ),
        "crowded": 1 + rng.integers(0, 5000, num_rows) * np.finfo(float).eps,
        "constant": np.full(num_rows, 0.1),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "empty", lit(None).cast("double")
    )
    actual = SortedColumns(df, df.columns).quantiles(FRACTIONS)
    assert actual.pop("empty") == [None] * len(FRACTIONS)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(values, FRACTIONS),
            rtol=3e-16 if name == "crowded" else 1e-11,
        )


def test_global_row_number_follows_sort_order_across_partitions(spark, many_partitions):
    df = spark.range(2000).selectExpr("id", "IF(id % 3 = 0, 0, hash(id)) AS value")
    result = with_global_row_number(df, "place", desc("value"), "id").collect()
    assert [
        row.place for row in sorted(result, key=lambda row: (-row.value, row.id))
    ] == list(range(1, 2001))


@given(st.lists(st.integers(0, 10**13), min_size=1, max_size=2))
def test_train_sizes_are_proportional_and_sum_to_target(strata):
    train_sizes = allocate_train_sizes(strata)
    total = sum(strata)
    assert sum(train_sizes) == total - (total + 4) // 5
    assert all(
        abs(size * total - stratum * sum(train_sizes)) <= total
        for size, stratum in zip(train_sizes, strata)
    )


def test_train_size_remainder_goes_to_retained_class_on_tie():
    assert allocate_train_sizes([2, 2]) == [2, 1]
    assert allocate_train_sizes([5174, 1869]) == [4139, 1495]


def make_labelled_customers(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "concat('c-', id) AS customer_id", "int(id % 4 = 0) AS label", "id"
    )


def get_holdout_ids(customers, **options):
    return {
        row.id
        for row in with_sides(customers, **options).where("side = 'test'").collect()
    }


def test_split_depends_only_on_ids_and_seed(spark):
    customers = make_labelled_customers(spark, 2001)
    holdout_ids = get_holdout_ids(customers, stratified=True)
    assert (
        len(holdout_ids) == 401
        and sum(row_id % 4 == 0 for row_id in holdout_ids) == 100
    )
    assert 160 < sum(row_id < 1000 for row_id in holdout_ids) < 240
    assert (
        get_holdout_ids(customers.orderBy(desc("id")).repartition(3), stratified=True)
        == holdout_ids
    )
    assert len(get_holdout_ids(customers, stratified=True, seed=7) & holdout_ids) < 120


def test_split_sizes_stay_exact_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(splitting, "DRAW_BITS", 3)
    assert (
        len(get_holdout_ids(make_labelled_customers(spark, 1003), stratified=False))
        == 201
    )


def test_single_customer_is_assigned_to_holdout(spark):
    assert get_holdout_ids(make_labelled_customers(spark, 1), stratified=True) == {0}


def test_validate_split_rejects_overlapping_or_missing_assignments(spark):
    customers = make_labelled_customers(spark, 3)
    assignments = spark.sql(
        "SELECT * FROM VALUES ('c-0', 'train'), ('c-0', 'test'), ('c-1', 'test') AS t(customer_id, side)"
    )
    with pytest.raises(UnusableDataError, match="2 customers"):
        validate_split(customers, assignments)


def test_saved_split_contains_exactly_the_labelled_customers(spark, odd_data):
    churn = (
        pd.read_parquet(data_folder.path(odd_data, "subscribers"))
        .set_index("customer_id")
        .churn
    )
    split = (
        stratified_split(spark, odd_data)
        .toPandas()
        .set_index("customer_id", verify_integrity=True)
    )
    assert split.label.to_dict() == churn.map({"Yes": 1, "No": 0}).dropna().to_dict()
    assert (split.side == "test").sum() == math.ceil(len(split) / 5)


def assert_near_rank(values: pd.Series, estimate: float, fraction: float):
    assert (values <= estimate).sum() >= (fraction - 0.001) * len(values) - 1
    assert (values < estimate).sum() <= (fraction + 0.001) * len(values) + 1


def test_approximate_medians_are_within_rank_tolerance(spark, medium_data):
    features = data_folder.load_subscriber_features(spark, medium_data).toPandas()
    medians = fill_medians_approx(spark, medium_data).collect()
    assert len(medians) == 7
    for row in medians:
        values = features[row.measure].dropna()
        assert (row.present, row.missing) == (len(values), len(features) - len(values))
        assert_near_rank(values, row.median, 0.5)


def test_approximate_segments_use_thresholds_within_rank_tolerance(spark, odd_data):
    segments = ltv_segments_approx(spark, odd_data).toPandas()
    (low_threshold,), (high_threshold,) = (
        segments.low_cut.unique(),
        segments.high_cut.unique(),
    )
    assert_near_rank(segments.total_ltv, low_threshold, 0.2)
    assert_near_rank(segments.total_ltv, high_threshold, 0.8)
    expected = pd.cut(
        segments.total_ltv,
        [-np.inf, low_threshold, high_threshold, np.inf],
        labels=["Low Value", "Medium Value", "High Value"],
    )
    assert (segments.ltv_segment == expected).all()
