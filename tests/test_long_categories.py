"""Tests for feature preparation with a high-cardinality, free-text categorical column."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from holdfast.plans.preparation import prepare
from holdfast.queries.data_folder import churn_model, path
from holdfast.schema import NUMERIC_FEATURES
from tests import by_hand


@pytest.fixture(scope="module")
def noted_data(medium_data, tmp_path_factory) -> str:
    """Return a data directory in which 6,300 customers have a unique synthetic ``payment_method`` value."""
    data_dir = tmp_path_factory.mktemp("noted")
    customers = pq.read_table(path(medium_data, "subscribers"))
    payment_methods = [
        f"note {index}" if index % 10 else original
        for index, original in enumerate(customers["payment_method"].to_pylist())
    ]
    updated_customers = customers.set_column(
        customers.column_names.index("payment_method"),
        "payment_method",
        pa.array(payment_methods),
    )
    pq.write_table(updated_customers, path(str(data_dir), "subscribers"))
    return str(data_dir)


@pytest.fixture(scope="module")
def by_pandas(noted_data) -> tuple[pd.DataFrame, pd.Series]:
    features, labels = by_hand.model_inputs(noted_data)
    assert len(features.columns) > 6000
    return features, labels


def test_one_hot_and_label_encoding_cover_every_category(
    spark, noted_data, by_pandas, output
):
    dummies = by_pandas[0].drop(columns=list(NUMERIC_FEATURES))
    prepared = prepare(spark, path(noted_data, "subscribers"), output)
    named_inputs = (
        prepared.preparation.named_inputs(prepared.customers, ["customer_id"])
        .toPandas()
        .set_index("customer_id")
    )
    expected_names = [sorted(dummies.columns[row == 1]) for row in dummies.to_numpy()]
    assert list(map(list, named_inputs.dummies[dummies.index])) == expected_names

    payment_dummies = dummies.filter(like="payment_method_")
    expected_codes = payment_dummies @ np.arange(1, len(payment_dummies.columns) + 1)
    stored_pdf = pd.read_parquet(f"{output}/sets").set_index("customer_id")
    encoded_pdf = (
        prepared.preparation.design_table(prepared.customers, ["customer_id"], "label")
        .toPandas()
        .set_index("customer_id")
    )
    assert (
        stored_pdf.payment_method_position[expected_codes.index] == expected_codes
    ).all()
    assert (encoded_pdf.payment_method[expected_codes.index] == expected_codes).all()
