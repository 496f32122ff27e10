"""Streaming inference jobs that process each request exactly once, even if it is redelivered.

Every job appends to ``answers`` and ``quarantine`` under ``output``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.ltv import LtvFormula, with_value_features
from holdfast.models.store import load_churn_model, load_ltv_model
from holdfast.operators.answering import (
    answer_batches,
    answer_calls,
    churn_answers,
    model_and_formula_values,
    with_probability,
)
from holdfast.operators.api_calls import parse_calls, refused_calls, with_outsized_calls
from holdfast.operators.validation import (
    failed_fields,
    is_valid,
    filter_rejected_batches,
)
from holdfast.schema import API_CALLS_SCHEMA, BATCHES_SCHEMA, REQUESTS_SCHEMA
from holdfast.session import persisted
from holdfast.sources.reports import collect_report_rows, write_report
from holdfast.streaming.runtime import (
    CATCH_UP_TRIGGER,
    IncrementalTable,
    TriggerConfig,
    read_file_stream,
    first_deliveries,
    start,
)


def stream_churn_answers(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Validate and score churn requests as they arrive.

    ``log/N/report.json`` records the request count, predicted churners and mean probability of micro-batch N.
    """
    churn_model = load_churn_model(spark, model)
    requests_df = read_file_stream(spark, requests, REQUESTS_SCHEMA, pace).withColumn(
        "rejected", _quarantine_payload()
    )
    scored_df = with_probability(requests_df, churn_model).select(
        "request_id", "customer_id", "probability", "rejected"
    )

    def process_micro_batch(increment: DataFrame, micro_batch_id: int) -> None:
        with persisted(increment):
            responses_df = churn_answers(increment)
            _write_micro_batch(
                responses_df,
                _extract_rejected_records(increment),
                output,
                micro_batch_id,
            )
            (metrics,) = collect_report_rows(
                responses_df.selectExpr(
                    "count(*) AS requests",
                    "count(churn_prediction) AS scored",
                    "count_if(churn_prediction = 1) AS predicted_churners",
                    "avg(churn_probability) AS avg_churn_probability",
                )
            )
        write_report(
            spark, f"{output}/log/{micro_batch_id}", increment=micro_batch_id, **metrics
        )

    return start(
        first_deliveries(scored_df, "request_id"), process_micro_batch, output, pace
    )


def read_churn_answers(spark: SparkSession, output: str) -> DataFrame:
    """The churn answers given so far."""
    return IncrementalTable(spark, f"{output}/answers").read(
        "request_id bigint, customer_id string, status string, "
        "churn_prediction int, churn_probability double, risk_level string"
    )


def stream_ltv_answers(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Score valid requests as they arrive with both the model's total LTV and the formula's future LTV."""
    ltv_model = load_ltv_model(spark, model)
    requests_df = read_file_stream(spark, requests, REQUESTS_SCHEMA, pace).withColumn(
        "rejected", _quarantine_payload()
    )
    feature_columns = list(dict.fromkeys([*ltv_model.features, *LtvFormula.features]))
    features_df = with_value_features(requests_df, feature_columns).select(
        "request_id", "customer_id", *feature_columns, "rejected"
    )

    def process_micro_batch(increment: DataFrame, micro_batch_id: int) -> None:
        with persisted(increment):
            responses_df = model_and_formula_values(
                increment.filter("rejected IS NULL"), ltv_model
            )
            _write_micro_batch(
                responses_df,
                _extract_rejected_records(increment),
                output,
                micro_batch_id,
            )

    return start(
        first_deliveries(features_df, "request_id"), process_micro_batch, output, pace
    )


def read_ltv_answers(spark: SparkSession, output: str) -> DataFrame:
    """The value answers given so far."""
    return IncrementalTable(spark, f"{output}/answers").read(
        "request_id bigint, customer_id string, "
        "model_ltv double, model_band string, formula_ltv double, formula_band string"
    )


def stream_batch_answers(
    spark: SparkSession,
    batches: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Score and summarize each batch request (a list of customers) as it arrives."""
    churn_model = load_churn_model(spark, model)

    def process_micro_batch(increment: DataFrame, micro_batch_id: int) -> None:
        with persisted(increment):
            summaries_df = answer_batches(increment, churn_model).drop("predictions")
            _write_micro_batch(
                summaries_df, filter_rejected_batches(increment), output, micro_batch_id
            )

    return start(
        first_deliveries(
            read_file_stream(spark, batches, BATCHES_SCHEMA, pace), "batch_id"
        ),
        process_micro_batch,
        output,
        pace,
    )


def read_batch_answers(spark: SparkSession, output: str) -> DataFrame:
    """The list summaries given so far."""
    return IncrementalTable(spark, f"{output}/answers").read(
        "batch_id bigint, status string, total_customers bigint, high_risk_count bigint, avg_churn_probability double"
    )


def stream_call_answers(
    spark: SparkSession,
    calls: str,
    churn_model: str,
    ltv_model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Parse, validate, route and score raw JSON API calls as they arrive."""
    models = load_churn_model(spark, churn_model), load_ltv_model(spark, ltv_model)

    def process_micro_batch(increment: DataFrame, micro_batch_id: int) -> None:
        with persisted(parse_calls(increment)) as first_pass_df:
            # count() scans every partition, populating the cache and updating the streaming state in a single pass.
            parsed_df = (
                with_outsized_calls(first_pass_df)
                if first_pass_df.count()
                else first_pass_df
            )
            _write_micro_batch(
                answer_calls(parsed_df, *models),
                refused_calls(parsed_df),
                output,
                micro_batch_id,
            )

    return start(
        first_deliveries(
            read_file_stream(spark, calls, API_CALLS_SCHEMA, pace), "call_id"
        ),
        process_micro_batch,
        output,
        pace,
    )


def read_call_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the API call responses written so far."""
    schema = "call_id bigint, record_no int, status int, score double, band string"
    return IncrementalTable(spark, f"{output}/answers").read(schema)


def _quarantine_payload() -> Column:
    """Return the raw record as a struct if it is invalid, else null to avoid shuffling valid records' attributes."""
    return when(~is_valid(), struct("*"))


def _extract_rejected_records(increment: DataFrame) -> DataFrame:
    return (
        increment.filter("rejected IS NOT NULL")
        .select("rejected.*")
        .withColumn("failed_fields", failed_fields())
    )


def _write_micro_batch(
    responses_df: DataFrame, quarantine_df: DataFrame, output: str, micro_batch_id: int
) -> None:
    """Write both tables sequentially, so the first write populates the cache and streaming state is updated once."""
    IncrementalTable(responses_df.sparkSession, f"{output}/answers").append(
        responses_df, micro_batch_id
    )
    IncrementalTable(responses_df.sparkSession, f"{output}/quarantine").append(
        quarantine_df, micro_batch_id
    )
