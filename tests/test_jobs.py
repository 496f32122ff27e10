"""Tests for batch job outputs: quarantine tables, reports, overwrites and resumable refreshes."""

from pathlib import Path

import pandas as pd
import pytest

from holdfast.errors import MissingInputError, UnusableDataError
from holdfast.plans import exploration, ingestion, retention, valuation
from holdfast.queries.data_folder import path
from holdfast.queries.retention import REFRESHED_MATRIX_SQL
from holdfast.schema import (
    BILLING_EXPORT_SCHEMA,
    MODEL_TERMS_SCHEMA,
    REQUESTS_SCHEMA,
    UPDATES_SCHEMA,
)
from holdfast.sources.reports import read_report
from holdfast.sources.tables import read_customers
from tests.builders import (
    CSV_HEADER,
    append_parquet_file,
    collect_by_key,
    make_csv_line,
    make_customer,
    update,
)
from tests.compare import assert_same_rows, run_sql


def test_ingest_files_quarantines_malformed_lines_writes_report_and_is_idempotent(
    spark, tmp_path, output
):
    export_path = tmp_path / "export.csv"
    # The third line is intentionally truncated.
    export_path.write_text(
        "\n".join(
            [
                CSV_HEADER,
                make_csv_line("a", churn="Yes"),
                'b,"Fem',
                "",
                make_csv_line("c", total_charges=" "),
            ]
        )
    )
    for _ in range(2):
        load_result = ingestion.ingest_files(spark, str(export_path), output)

    assert {row.line_no: row.customer_id for row in load_result.rows.collect()} == {
        1: "a",
        4: "c",
    }
    (malformed,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert malformed.file_id.endswith("export.csv") and malformed[1:] == (
        2,
        'b,"Fem',
        "broken quoting",
    )
    report = read_report(spark, output)
    assert (
        report["stored_rows"],
        report["malformed_lines"],
        report["missing_values"]["total_charges"],
    ) == (2, 1, 1)
    assert report["churn_distribution"]["churned"] == {"customers": 1, "percent": 50}
    assert (
        collect_by_key(read_customers(spark, f"{output}/customers"), "customer_id")[
            "a"
        ].total_charges
        == 553.5
    )


def test_late_arriving_updates_do_not_overwrite_newer_records(spark, tmp_path, output):
    customers_path = append_parquet_file(
        [make_customer("a"), make_customer("b")],
        BILLING_EXPORT_SCHEMA,
        tmp_path / "customers",
    )
    newer_path = append_parquet_file(
        [update(2, "a", day=5, gender=None), update(3, None, day=1)],
        UPDATES_SCHEMA,
        tmp_path / "newer",
    )
    older_path = append_parquet_file(
        [update(9, "a", day=4), update(4, "c", day=1), update(3, None, day=1)],
        UPDATES_SCHEMA,
        tmp_path / "older",
    )
    for updates_path in (newer_path, older_path):
        merged = collect_by_key(
            ingestion.merge_updates(spark, customers_path, updates_path, output),
            "customer_id",
        )

    assert {key: (row.update_id, row.gender) for key, row in merged.items()} == {
        "a": (2, None),
        "b": (None, "Male"),
        "c": (4, "Male"),
    }
    report = read_report(spark, output)
    assert (report["stored_rows"], report["updates_without_customer"]) == (3, 1)


def test_exploration_and_valuation_write_reports(spark, small_data, output):
    customers_path = path(small_data, "subscribers")
    exploration.explore(spark, customers_path, f"{output}/explore")
    profile = read_report(spark, f"{output}/explore")
    assert (profile["rows"], profile["columns"], len(profile["preview"])) == (
        *pd.read_parquet(customers_path).shape,
        5,
    )
    assert len(pd.read_parquet(f"{output}/explore/charge_density")) == 400

    ltv_pdf = valuation.value_customers(
        spark, customers_path, f"{output}/value", approximate=True
    ).toPandas()
    report = read_report(spark, f"{output}/value")
    segment_sizes = ltv_pdf.ltv_segment.value_counts().to_dict()
    assert report["averages"]["total_ltv"] == pytest.approx(ltv_pdf.total_ltv.mean())
    assert {
        segment["ltv_segment"]: segment["customers"] for segment in report["segments"]
    } == segment_sizes
    assert (
        pd.read_parquet(f"{output}/value/histogram")
        .groupby("ltv_segment")
        .customers.sum()
        .to_dict()
        == segment_sizes
    )


def stop(*_):
    raise InterruptedError


def test_interrupted_refresh_publishes_nothing_and_resumes_from_checkpoint(
    spark, small_data, output, monkeypatch
):
    input_paths = [
        path(small_data, name)
        for name in ("subscribers", "subscriber_updates", "churn_model")
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "risk_value_cells", stop)
        retention.refresh_dashboard(spark, *input_paths, output)
    with pytest.raises(MissingInputError):
        retention.read_published_matrix(spark, output)

    monkeypatch.setattr(retention, "CustomerStore", stop)
    monkeypatch.setattr(retention, "risk_and_value", stop)
    matrix = retention.refresh_dashboard(spark, *input_paths, output)
    assert_same_rows(matrix.drop("ltv_sum"), run_sql(REFRESHED_MATRIX_SQL, small_data))


def test_new_updates_trigger_new_refresh(spark, small_data, tmp_path, output):
    customers_path = append_parquet_file(
        [make_customer("a", tenure=40), make_customer("b", tenure=50)],
        BILLING_EXPORT_SCHEMA,
        tmp_path / "customers",
    )
    customer_counts = []
    for change in (update(1, "c", day=1), update(2, "a", day=2, churn="Yes")):
        updates_path = append_parquet_file(
            [change], UPDATES_SCHEMA, tmp_path / "updates"
        )
        matrix = retention.refresh_dashboard(
            spark, customers_path, updates_path, path(small_data, "churn_model"), output
        )
        customer_counts.append(sum(cell.customers for cell in matrix.collect()))
    assert customer_counts == [3, 2]


def write_constant_model(log_odds: float, model_dir: Path) -> str:
    term = {
        "term_no": 0,
        "feature": "intercept",
        "weight": log_odds,
        "center": 0.0,
        "spread": 1.0,
        "fill_value": 1.0,
    }
    return append_parquet_file([term], MODEL_TERMS_SCHEMA, model_dir)


def test_refresh_reflects_model_rollback_and_new_base_table(spark, tmp_path, output):
    base_path = append_parquet_file(
        [make_customer("a", tenure=40), make_customer("b", tenure=50)],
        BILLING_EXPORT_SCHEMA,
        tmp_path / "first",
    )
    new_base_path = append_parquet_file(
        [
            make_customer(customer_id, tenure=40 + ord(customer_id))
            for customer_id in "adef"
        ],
        BILLING_EXPORT_SCHEMA,
        tmp_path / "second",
    )
    updates_path = append_parquet_file(
        [update(1, "c", day=1), update(2, "a", day=1, churn="Yes")],
        UPDATES_SCHEMA,
        tmp_path / "updates",
    )
    empty_updates_path = append_parquet_file([], UPDATES_SCHEMA, tmp_path / "none")
    low_risk_model = write_constant_model(-3.0, tmp_path / "calm")
    high_risk_model = write_constant_model(3.0, tmp_path / "alarmed")

    def refresh_and_count_by_risk(*input_paths):
        matrix = retention.refresh_dashboard(spark, *input_paths, output)
        return dict(
            matrix.where("customers > 0")
            .groupBy("risk_level")
            .sum("customers")
            .collect()
        )

    assert refresh_and_count_by_risk(base_path, updates_path, low_risk_model) == {
        "Low Risk": 2
    }
    assert refresh_and_count_by_risk(base_path, updates_path, high_risk_model) == {
        "High Risk": 2
    }
    assert refresh_and_count_by_risk(base_path, updates_path, low_risk_model) == {
        "Low Risk": 2
    }
    assert refresh_and_count_by_risk(
        new_base_path, empty_updates_path, low_risk_model
    ) == {"Low Risk": 4}


def test_scoring_and_valuation_require_only_id_tenure_and_charges(
    spark, tmp_path, output
):
    rows = [
        {"customer_id": str(tenure), "tenure": tenure, "monthly_charges": 10.0}
        for tenure in (6, 40, 50)
    ]
    minimal_table_path = append_parquet_file(
        rows,
        "customer_id string, tenure int, monthly_charges double",
        tmp_path / "bare",
    )
    term = {
        "term_no": 1,
        "feature": "contract",
        "category": "?",
        "weight": 5,
        "center": 0,
        "spread": 1,
    }
    append_parquet_file(
        [term | {"fill_value": 1}], MODEL_TERMS_SCHEMA, tmp_path / "model"
    )
    assert sorted(
        retention.score_base(
            spark,
            minimal_table_path,
            write_constant_model(0.0, tmp_path / "model"),
            output,
        ).collect()
    ) == [
        ("40", 0, 0, 0.5, "Medium Risk", 400, "Medium Value"),
        ("50", 0, 0, 0.5, "Medium Risk", 500, "High Value"),
        ("6", 0, 0, 0.5, "Medium Risk", 360, "Low Value"),
    ]
    valuation.value_customers(spark, minimal_table_path, output, amount="tenure")
    assert [
        segment["avg_ltv"] for segment in read_report(spark, output)["segments"]
    ] == [6, 40, 50]
    with pytest.raises(UnusableDataError, match="No numeric column margin"):
        valuation.value_customers(spark, minimal_table_path, output, amount="margin")
    with pytest.raises(
        UnusableDataError, match="lacks the customer columns monthly_charges$"
    ):
        valuation.value_customers(
            spark,
            append_parquet_file(
                rows, "customer_id string, tenure int", tmp_path / "free"
            ),
            output,
        )
