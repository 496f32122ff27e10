"""Tests for the CLI, including the jobs that no query exercises."""

import pandas as pd
import pytest

from holdfast.cli import JOBS, main
from holdfast.queries.data_folder import path
from holdfast.sources.reports import read_report

CUSTOMERS_AND_MODEL = {"customers": "subscribers", "model": "churn_model"}
LINES_FORMAT_ARGS = ["--source-format", "lines"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "tables", "written"),
    [
        (["audit-files", *LINES_FORMAT_ARGS], {"source": "extract_lines"}, ["audit"]),
        (
            ["value-files", *LINES_FORMAT_ARGS, "--loose-headers"],
            {"source": "extract_lines"},
            ["values"],
        ),
        (
            ["profile-features"],
            {"customers": "subscribers"},
            ["missing_values", "measures", "correlations"],
        ),
        (
            ["review-thresholds"],
            {"holdout": "churn_holdout"},
            ["thresholds", "risk_levels"],
        ),
        (["backtest-churn-model"], CUSTOMERS_AND_MODEL, ["backtest"]),
        (
            ["backtest-ltv-model"],
            {"customers": "subscribers", "model": "ltv_model"},
            ["backtest"],
        ),
        (["explain"], CUSTOMERS_AND_MODEL, ["contributions", "importance"]),
        (["list-reasons"], CUSTOMERS_AND_MODEL, ["reasons"]),
        (
            ["rescore-updates"],
            CUSTOMERS_AND_MODEL | {"updates": "subscriber_updates"},
            ["risk_changes"],
        ),
        (
            ["monitor-requests"],
            {"customers": "subscribers", "requests": "score_requests"},
            ["unseen_values"],
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_jobs_write_output_tables(spark, small_data, output, command, tables, written):
    input_args = [
        f"--{option}={path(small_data, table)}" for option, table in tables.items()
    ]
    assert main([*command, *input_args, "--output", output]) == 0
    assert all(len(pd.read_parquet(f"{output}/{name}")) for name in written)


def test_review_split_summarizes_saved_split(spark, small_data, output):
    customer_args = ["--customers", path(small_data, "subscribers")]
    assert (
        main(["split", *customer_args, "--output", output, "--test-share", "0.5"]) == 0
    )
    assert (
        main(
            [
                "review-split",
                *customer_args,
                "--sides",
                f"{output}/sides",
                "--output",
                output,
            ]
        )
        == 0
    )
    split_sizes = pd.read_parquet(f"{output}/side_summary").set_index("side").customers
    assert split_sizes["test"] - split_sizes["train"] in (0, 1)


def test_cli_options_override_settings(spark, small_data, output):
    customers_path = path(small_data, "subscribers")
    assert (
        main(
            [
                "refit-logistic",
                "--customers",
                customers_path,
                "--output",
                output,
                "--logistic-iterations",
                "2",
            ]
        )
        == 0
    )
    report = read_report(spark, output)
    assert (report["iterations"], report["converged"]) == (2, False)


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, output, capsys):
    assert (
        main(["explore", "--customers", str(tmp_path / "nowhere"), "--output", output])
        == 1
    )
    assert (
        capsys.readouterr()
        .err.strip()
        .endswith(f"Input not found: {tmp_path / 'nowhere'}")
    )
