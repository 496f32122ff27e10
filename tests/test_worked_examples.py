"""Test queries on small synthetic inputs against hand-calculated results."""

import math

import pytest

from holdfast.functions.risk import churn_response_columns
from holdfast.queries import evaluation, exploration, ingestion, preparation, serving
from holdfast.schema import (
    BATCHES_SCHEMA,
    BILLING_EXPORT_SCHEMA,
    CHURN_HOLDOUT_SCHEMA,
    CUSTOMER_COLUMNS,
    FILE_LINES_SCHEMA,
    LTV_HOLDOUT_SCHEMA,
    MODEL_NODES_SCHEMA,
    MODEL_TERMS_SCHEMA,
    REQUESTS_SCHEMA,
)
from holdfast.session import create_literal_df
from tests.builders import (
    START_TIME,
    append_parquet_file,
    collect_by_key,
    make_customer,
    make_record,
    make_request,
)

SCHEMAS = {
    "subscribers": BILLING_EXPORT_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "batch_requests": BATCHES_SCHEMA,
    "extract_lines": FILE_LINES_SCHEMA,
    "churn_holdout": CHURN_HOLDOUT_SCHEMA,
    "ltv_holdout": LTV_HOLDOUT_SCHEMA,
    "churn_model": MODEL_TERMS_SCHEMA,
    "ltv_model": MODEL_NODES_SCHEMA,
}
# The odds of churn are even at a tenure of 9 and halve with every month. A two-year contract divides them by 4.
# A missing tenure is imputed as 8.
MODEL_ROWS = [
    (0, "intercept", None, 0.0, 0.0, 1.0, 1.0),
    (3, "contract", "Two year", -math.log(4), 0.0, 1.0, 0.0),
    (1, "tenure", None, -2 * math.log(2), 9.0, 2.0, 8.0),
    (2, "retired_feature", None, 0.0, 3.0, 2.0, 7.0),
]
# Each increase of 100 in the average charge above 61.5 multiplies the odds by 10.
AVERAGE_CHARGE_TERM = (4, "avg_monthly_charge", None, math.log(10), 61.5, 100.0, 161.5)
SCORES = [
    (1, 0.7),
    (1, 0.5),
    (0, 0.5),
    (0, 0.4),
    (1, 0.95),
    (2, 0.9),
    (1, 1.5),
    (0, math.nan),
    (None, 0.1),
]
HOLDOUT = [(1, "logistic", str(i), *score) for i, score in enumerate(SCORES)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, whose rows are dicts or tuples."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
            records = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            ]
            append_parquet_file(records, SCHEMAS[name], tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def make_csv_file_lines(*contents: str) -> list[tuple]:
    return [
        (file_id, *line)
        for file_id, text in enumerate(contents)
        for line in enumerate(text.split("\n"))
    ]


def test_risk_levels_and_predictions_use_unrounded_probability(spark):
    expected = {
        0.39999: (0, 0.4, "Low Risk"),
        0.4: (0, 0.4, "Medium Risk"),
        0.5: (0, 0.5, "Medium Risk"),
        0.50001: (1, 0.5, "Medium Risk"),
        0.69999: (1, 0.7, "Medium Risk"),
        0.7: (1, 0.7, "High Risk"),
    }
    scores_df = create_literal_df(
        spark, [(probability,) for probability in expected], "probability double"
    )
    assert scores_df.select(*churn_response_columns()).collect() == list(
        expected.values()
    )


def test_batch_summaries(run):
    customer_lists = [
        [make_record(tenure=7), make_record(tenure=9), make_record(tenure=8)],
        [make_record(tenure=9), make_record(tenure=10)],
        [],
        [None],
    ]
    batches = [
        {"batch_id": i, "received_at": START_TIME, "customers": records}
        for i, records in enumerate(customer_lists)
    ]
    assert sorted(
        run(
            serving.score_churn_batches, batch_requests=batches, churn_model=MODEL_ROWS
        ).collect()
    ) == [
        (
            0,
            "scored",
            [
                (1, 0.8, "High Risk"),
                (0, 0.5, "Medium Risk"),
                (1, 0.6667, "Medium Risk"),
            ],
            3,
            2,
            0.6556,
        ),
        (1, "scored", [(0, 0.5, "Medium Risk"), (0, 0.3333, "Low Risk")], 2, 0, 0.4167),
        (2, "scored", [], 0, 0, None),
        (3, "rejected", None, None, None, None),
    ]


def test_file_scoring_imputes_nulls_and_defaults_missing_columns_to_zero(run):
    lines = make_csv_file_lines(
        "tenure,total_charges,contract\n9,553.5,Two year\n,5,",
        "tenure\n9",
        "monthly_charges\n61.5",
    )
    scores_df = run(
        serving.score_customer_files,
        extract_lines=lines,
        churn_model=[*MODEL_ROWS, AVERAGE_CHARGE_TERM],
    )
    # The odds are 1/4; 2 * 10 from both imputed values; 10 ** -0.615 from an average charge of 0; and 2 ** 9.
    assert [row[3:] for row in sorted(scores_df.collect())] == [
        (0, 0.2, "Low Risk"),
        (1, 0.9524, "High Risk"),
        (0, 0.1953, "Low Risk"),
        (1, 0.9981, "High Risk"),
    ]


def test_file_audit(run):
    lines = make_csv_file_lines(
        ' tenure ,churn,Notes\n3,Yes,x\n\n1.5,No\nNA\n1,2,3,4\n"cut\n3,yes,', "churn"
    )
    first, second = sorted(
        run(ingestion.audit_customer_files, extract_lines=lines).collect()
    )
    assert first == (
        0,
        3,
        sorted(set(CUSTOMER_COLUMNS) - {"tenure", "churn"}),
        ["Notes"],
        4,
        1,
        2,
        3,
        1,
        1,
    )
    assert second == (
        1,
        1,
        sorted(set(CUSTOMER_COLUMNS) - {"churn"}),
        [],
        0,
        0,
        0,
        0,
        0,
        0,
    )


def test_churn_backtest(run):
    outcomes = [
        (6, "Yes"),
        (7, "Yes"),
        (8, "No"),
        (9, "Yes"),
        (9, "No"),
        (None, "Yes"),
        (7, "Pending"),
    ]
    customers = [
        make_customer(str(i), tenure=tenure, churn=churn)
        for i, (tenure, churn) in enumerate(outcomes)
    ]
    slices = collect_by_key(
        run(
            evaluation.backtest_saved_churn_model,
            subscribers=customers,
            churn_model=MODEL_ROWS,
        ),
        "slice",
    )
    assert {name: row[1:] for name, row in slices.items()} == {
        "all": (1, 1, 1, 3, 0.75, 0.75, 6 / 8),
        "0-6m": (0, 0, 0, 1, 1, 1, None),
        "6-12m": (1, 1, 1, 1, 0.5, 0.5, 2.5 / 4),
        "other": (0, 0, 0, 1, 1, 1, None),
    }


def test_ltv_backtest(run):
    stump = [
        (0, 1, "tenure", 9.0, 0.0),
        (0, 2, "leaf", 0.0, 300.0),
        (0, 3, "leaf", 0.0, 580.0),
    ]
    overrides = [
        {"tenure": 9},
        {"tenure": 50},
        {"tenure": 1, "contract": None},
        {"tenure": None},
    ]
    customers = [
        make_customer(str(i), monthly_charges=10.0, **override)
        for i, override in enumerate(overrides)
    ]
    slices = collect_by_key(
        run(
            evaluation.backtest_saved_ltv_model, subscribers=customers, ltv_model=stump
        ),
        "slice",
    )
    # The actual lifetime values are 360, 500 and 240, so the errors are -60, 80 and 60.
    assert slices.pop("all")[1:] == pytest.approx(
        (3, 80 / 3, 200 / 3, math.sqrt(13600 / 3), 1 - 13600 / (101600 / 3))
    )
    assert slices.pop("One year")[1:] == pytest.approx(
        (2, 10, 70, math.sqrt(5000), 1 - 5000 / 4900)
    )
    assert slices == {"other": ("other", 1, 60, 60, 60, None)}


def test_regression_metrics(run):
    runs = [
        [(1.0, 2.0), (5.0, 2.0), (math.inf, 1.0)],
        [(4.0, 4.0)] * 2,
        [(4.0, 4.0), (4.0, 6.0)],
        [(1.0, 3.0)],
    ]
    holdout = [
        (run_id, str(i), *pair)
        for run_id, pairs in enumerate(runs)
        for i, pair in enumerate(pairs)
    ]
    assert sorted(
        run(evaluation.regression_metrics, ltv_holdout=holdout).collect()
    ) == [
        (0, 2, 2, math.sqrt(5), 1 - 10 / 8),
        (1, 2, 0, 0, 1),
        (2, 2, 1, math.sqrt(2), 0),
        (3, 1, 2, 2, None),
    ]


def test_score_equal_to_threshold_is_predicted_negative(run):
    rows = collect_by_key(
        run(evaluation.threshold_tradeoff, churn_holdout=HOLDOUT), "threshold_pct"
    )
    assert sorted(rows) == list(range(5, 100, 5))
    assert {
        threshold_pct: rows[threshold_pct][3:] for threshold_pct in (35, 40, 50, 70, 95)
    } == {
        35: (3, 2, 0, 0.6, 1),
        40: (3, 1, 0, 0.75, 1),
        50: (2, 0, 1, 1, 2 / 3),
        70: (1, 0, 2, 1, 1 / 3),
        95: (0, 0, 3, 0, 0),
    }


def test_score_on_boundary_gets_higher_risk_level(run):
    rows = collect_by_key(
        run(evaluation.risk_level_outcomes, churn_holdout=HOLDOUT), "risk_level"
    )
    assert rows["High Risk"][3:] == pytest.approx((2, 2, 1, 0.825))
    assert rows["Medium Risk"][3:] == pytest.approx((3, 1, 1 / 3, 1.4 / 3))
    assert rows["Low Risk"][3:] == (0, 0, None, None)


def test_one_hot_encoding_indices(run):
    customers = [
        make_customer("a"),
        make_customer("b", gender="Female", contract="Two year"),
        make_customer("c", gender="male"),
    ]
    requests = [
        make_request(1),
        make_request(2, gender="male", contract="Two year", tenure=72),
    ]
    requests.append(make_request(3, gender="?", tenure=73))
    encoded_df = run(
        preparation.one_hot_encode_requests,
        subscribers=customers,
        score_requests=[*requests, make_request(1)],
    )
    # The dummy variables are Male, male, Two year and four tenure groups.
    assert sorted(encoded_df.collect()) == [
        (1, 7, [0, 3]),
        (2, 7, [1, 2, 6]),
        (3, 7, []),
    ]


def test_aligns_request_features_to_model(run):
    requests = [
        make_request(1, tenure=12, contract="Two year"),
        make_request(2, contract="two year"),
        make_request(3, tenure=-1),
    ]
    aligned_df = run(
        serving.align_requests_to_model, score_requests=requests, churn_model=MODEL_ROWS
    )
    assert sorted(aligned_df.collect()) == [(1, [1.5, -1.5, 1]), (2, [0, -1.5, 0])]


def test_rejections_by_caller(run):
    multi_error_request = make_request(1, tenure=-1, total_charges=math.nan)
    requests = [
        multi_error_request,
        multi_error_request,
        make_request(2, tenure=None),
        make_request(3),
        make_request(4),
    ]
    requests.append(make_request(5, caller=None, gender=None))
    assert set(
        run(serving.rejections_by_caller, score_requests=requests).collect()
    ) == {
        ("crm", "tenure", 2, 4, 2, 0.5),
        ("crm", "total_charges", 1, 4, 2, 0.25),
        (None, "gender", 1, 1, 1, 1),
    }


def test_unseen_request_categories(run):
    customers = [
        make_customer("a"),
        make_customer("b", gender="Female", churn="Pending"),
    ]
    early_request = make_request(
        1, gender="Female", received_at=START_TIME.replace(month=1)
    )
    requests = [
        early_request,
        early_request,
        make_request(2, gender="Female", partner="", tenure=73),
        make_request(3, gender="?", tenure=-1),
    ]
    unseen_df = run(
        serving.unseen_request_categories,
        subscribers=customers,
        score_requests=requests,
    )
    assert sorted(
        unseen_df.selectExpr(
            "column_name", "value", "requests", "month(first_seen)"
        ).collect()
    ) == [
        ("gender", "Female", 2, 1),
        ("partner", "", 1, 2),
        ("tenure_group", "over 72", 1, 2),
    ]


def test_correlations(run):
    outcomes = [(1, "Yes"), (3, "Yes"), (3, "No"), (5, "No"), (None, "No"), (70, None)]
    customers = [
        make_customer(str(i), tenure=tenure, churn=churn)
        for i, (tenure, churn) in enumerate(outcomes)
    ]
    rows = collect_by_key(
        run(exploration.churn_correlations, subscribers=customers), "feature"
    )
    assert len(rows) == 11
    assert rows["tenure"][1:] == pytest.approx((4, 2, 4, -math.sqrt(0.5)))
    assert rows["monthly_charges"][1:] == (5, 61.5, 61.5, None)


def test_charge_density(run):
    charges = [
        (10.0, "Yes"),
        (12.0, "Yes"),
        (math.nan, "Yes"),
        (5.0, "No"),
        (5.0, "No"),
    ]
    customers = [
        make_customer(str(i), monthly_charges=charge, churn=churn)
        for i, (charge, churn) in enumerate(charges)
    ]
    rows = sorted(
        run(exploration.charge_density_by_churn, subscribers=customers).collect()
    )
    bandwidth = 2**0.3
    endpoint_density = (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(math.tau)
    )
    assert len(rows) == 200
    assert rows[0] == pytest.approx(("Yes", 0, 10 - 3 * bandwidth, endpoint_density))
    assert rows[199] == pytest.approx(
        ("Yes", 199, 12 + 3 * bandwidth, endpoint_density)
    )
