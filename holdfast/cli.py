"""Command-line interface. Each job is a subcommand generated from its function's signature and docstring."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from holdfast.errors import HoldfastError
from holdfast.plans import (
    bootstrap,
    evaluation,
    explanation,
    exploration,
    ingestion,
    preparation,
    retention,
    serving,
    training,
    valuation,
)
from holdfast.session import build_session
from holdfast.streaming import answers, customers, risk

JOBS = (
    ingestion.audit_files,
    ingestion.ingest_files,
    ingestion.load_export,
    ingestion.merge_updates,
    exploration.explore,
    exploration.profile_features,
    preparation.prepare,
    preparation.prepare_updates,
    preparation.impute,
    preparation.split,
    preparation.review_split,
    preparation.fit_scaler,
    preparation.scale_updates,
    preparation.fit_vocabulary,
    preparation.encode_requests,
    training.train_churn,
    training.refit_logistic,
    training.train_ltv,
    bootstrap.train_and_answer,
    evaluation.report_runs,
    evaluation.review_thresholds,
    evaluation.backtest_churn_model,
    evaluation.backtest_ltv_model,
    explanation.explain,
    explanation.explain_new_logistic,
    explanation.list_reasons,
    valuation.value_customers,
    valuation.value_files,
    serving.score_requests,
    serving.score_batches,
    serving.score_files,
    serving.predict_ltv,
    serving.answer_calls,
    serving.extract_records,
    serving.screen_requests,
    serving.monitor_requests,
    retention.score_base,
    retention.rescore_updates,
    retention.plan_campaign,
    retention.refresh_dashboard,
    customers.stream_files,
    customers.stream_updates,
    answers.stream_churn_answers,
    answers.stream_ltv_answers,
    answers.stream_batch_answers,
    answers.stream_call_answers,
    risk.stream_latest_risk,
    risk.stream_daily_risk,
    risk.stream_alerts,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session(f"holdfast {job.__name__}")
        result = job(
            spark,
            **{
                parameter.name: _resolve_argument(parameter, options)
                for parameter in _get_job_parameters(job)
            },
        )
    except HoldfastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        "holdfast", description="Churn risk and lifetime value jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_cli_option(subparser, field.name, field.type, field.default)
            else:
                _add_cli_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_cli_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is typing.Literal:
        kwargs = {"choices": typing.get_args(annotation)}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {
            "nargs": "+",
            "choices": typing.get_args(typing.get_args(annotation)[0]) or None,
        }
    else:
        kwargs = {"type": (typing.get_args(annotation) or [annotation])[0]}
    if default is inspect.Parameter.empty:
        parser.add_argument(f"--{_to_kebab_case(name)}", required=True, **kwargs)
    else:
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.annotation):
        return parameter.annotation(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(parameter.annotation)
            }
        )
    return options[parameter.name]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
