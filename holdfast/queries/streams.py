"""Queries that run a streaming job over all available input and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.queries.serving import BATCH_PREDICTIONS_SQL
from holdfast.session import new_scratch_dir
from holdfast.streaming import answers, customers, risk


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream for churn. The result matches the batch job."""
    output_dir = _run_until_caught_up(
        spark, answers.stream_churn_answers, data_dir, "score_requests", "churn_model"
    )
    return answers.read_churn_answers(spark, output_dir)


def stream_predict_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-predicted total LTV and formula-based future LTV for each valid streamed request."""
    output_dir = _run_until_caught_up(
        spark, answers.stream_ltv_answers, data_dir, "score_requests", "ltv_model"
    )
    return answers.read_ltv_answers(spark, output_dir)


COMBINED_LTV_PREDICTIONS_SQL = f"""
    SELECT request_id, customer_id, round(v, 2) AS model_ltv, {sql.value_band("v")} AS model_band,
           round(future, 2) AS formula_ltv, {sql.value_band("future")} AS formula_band
    FROM (SELECT *, monthly_charges * greatest(36 - tenure, 0) AS future
          FROM {sql.with_ltv_estimate(sql.VALID_REQUESTS, "request_id")})"""


def stream_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per streamed batch request."""
    output_dir = _run_until_caught_up(
        spark, answers.stream_batch_answers, data_dir, "batch_requests", "churn_model"
    )
    return answers.read_batch_answers(spark, output_dir)


BATCH_SUMMARIES_SQL = f"SELECT * EXCLUDE (predictions) FROM ({BATCH_PREDICTIONS_SQL})"


def stream_answer_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to the stream of raw JSON API calls. The result matches the batch job."""
    output_dir = _run_until_caught_up(
        spark,
        answers.stream_call_answers,
        data_dir,
        "api_calls",
        "churn_model",
        "ltv_model",
    )
    return answers.read_call_answers(spark, output_dir)


def stream_ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of CSV files into a table. The result matches the batch load."""
    output_dir = _run_until_caught_up(
        spark, customers.stream_files, data_dir, "extract_lines", source_format="lines"
    )
    return customers.read_loaded_customers(spark, output_dir, "lines")


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the customer table. The result matches the batch merge."""
    output_dir = _run_until_caught_up(
        spark, customers.stream_updates, data_dir, "subscribers", "subscriber_updates"
    )
    return customers.read_current_customers(spark, output_dir)


def stream_latest_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest churn risk from the request stream."""
    output_dir = _run_until_caught_up(
        spark, risk.stream_latest_risk, data_dir, "score_requests", "churn_model"
    )
    return risk.read_latest_risk(spark, output_dir)


LATEST_RISK_SQL = f"""
    SELECT customer_id, request_id, coalesce(sent_at, received_at) AS as_of,
           count(*) OVER (PARTITION BY customer_id) AS requests,
           round(p, 4) AS churn_probability, {sql.risk_level()} AS risk_level
    FROM {sql.SCORED_REQUESTS} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, request_id DESC) = 1"""


def stream_daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into daily volume, rejection counts and churn risk."""
    output_dir = _run_until_caught_up(
        spark, risk.stream_daily_risk, data_dir, "score_requests", "churn_model"
    )
    return risk.read_daily_risk(spark, output_dir)


DAILY_RISK_SQL = f"""
    SELECT make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS day,
           count(*) - count(p) AS rejected, count(p) AS scored, count(*) FILTER (p > 0.5) AS predicted_churners,
           count(*) FILTER (p >= 0.7) AS high_risk, count(*) FILTER (p >= 0.4 AND p < 0.7) AS medium_risk,
           count(*) FILTER (p < 0.4) AS low_risk, avg(round(p, 4)) AS avg_churn_probability
    FROM {sql.REQUESTS} LEFT JOIN (SELECT request_id, p FROM {sql.SCORED_REQUESTS}) USING (request_id) GROUP BY ALL"""


def stream_retention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each high-risk streamed request for an active medium- or high-value customer."""
    output_dir = _run_until_caught_up(
        spark,
        risk.stream_alerts,
        data_dir,
        "score_requests",
        "subscribers",
        "churn_model",
    )
    return risk.read_alerts(spark, output_dir)


RETENTION_ALERTS_SQL = f"""
    SELECT request_id, customer_id, round(p, 4) AS churn_probability, total_ltv, p * total_ltv AS value_at_risk
    FROM {sql.SCORED_REQUESTS} JOIN {sql.with_ltv_segment(sql.SUBSCRIBERS)} USING (customer_id)
    WHERE p >= 0.7 AND churn IS DISTINCT FROM 'Yes' AND total_ltv > p20"""


def _run_until_caught_up(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    data_dir: str,
    *tables: str,
    **options: str,
) -> str:
    """Run a streaming job over all available data in ``tables`` and return its output directory."""
    output_dir = new_scratch_dir(spark, job.__name__)
    job(
        spark, *(path(data_dir, table) for table in tables), output_dir, **options
    ).awaitTermination()
    return output_dir
