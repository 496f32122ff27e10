"""Streaming churn risk aggregations and alerts over the request stream.

No watermark is set, so late requests are never dropped and duplicates are removed however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.expressions import evaluate_once, literal
from holdfast.functions.risk import (
    HIGH_RISK,
    HIGH_RISK_THRESHOLD,
    LOW_RISK,
    MEDIUM_RISK,
    PROBABILITY_SCALE,
    churn_response_columns,
    to_fixed_point,
    round_probability,
)
from holdfast.models.store import load_churn_model
from holdfast.operators.answering import with_probability
from holdfast.operators.features import with_features
from holdfast.operators.joins import prepare_lookup_join
from holdfast.operators.retention import VALUE_AT_RISK, select_retention_candidates
from holdfast.operators.validation import filter_valid_records
from holdfast.schema import REQUESTS_SCHEMA
from holdfast.session import materialize, persisted
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.tables import read_customers
from holdfast.streaming.runtime import (
    CATCH_UP_TRIGGER,
    IncrementalTable,
    TriggerConfig,
    read_file_stream,
    first_deliveries,
    start,
)

_REQUEST_TIME = "coalesce(sent_at, received_at)"
_SECONDS_PER_DAY = 86400


def stream_latest_risk(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Upsert each customer's request count and the churn risk of their latest valid request into ``latest_risk``.

    Map-side partial aggregation prevents skew from hot keys, such as a shared account with many requests.
    """
    latest_expr = expr("max(struct(as_of, request_id, probability)) AS latest")
    latest_risk_df = (
        _score_customer_requests(spark, requests, model, pace)
        .selectExpr(
            "request_id", "customer_id", f"{_REQUEST_TIME} AS as_of", "probability"
        )
        .transform(first_deliveries, "request_id")
        .groupBy("customer_id")
        .agg(latest_expr, expr("count(*) AS requests"))
        .select(
            "customer_id",
            "latest.request_id",
            "latest.as_of",
            "requests",
            *churn_response_columns("latest.probability"),
        )
    )
    table = _latest_risk_table(spark, output)
    return start(
        latest_risk_df, lambda updates_df, _: table.merge(updates_df), output, pace
    )


def read_latest_risk(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest churn risk for each customer."""
    return _latest_risk_table(spark, output).read()


def stream_daily_risk(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Aggregate volume, rejections and churn risk per UTC day into ``daily_risk``, updating it for late requests."""
    churn_model = load_churn_model(spark, model)
    day_expr = f"date_from_unix_date(int(floor(unix_seconds({_REQUEST_TIME}) / {_SECONDS_PER_DAY}))) AS day"
    fixed_point_mean = try_divide(
        F.sum(to_fixed_point(col("churn_probability"))), count("churn_probability")
    )
    daily_risk_df = (
        with_probability(
            read_file_stream(spark, requests, REQUESTS_SCHEMA, pace), churn_model
        )
        .selectExpr("request_id", day_expr, "probability")
        .transform(first_deliveries, "request_id")
        .select("day", *churn_response_columns())
        .groupBy("day")
        .agg(
            expr("count_if(risk_level IS NULL) AS rejected"),
            expr("count(risk_level) AS scored"),
            expr("count_if(churn_prediction = 1) AS predicted_churners"),
            expr(f"count_if(risk_level = '{HIGH_RISK}') AS high_risk"),
            expr(f"count_if(risk_level = '{MEDIUM_RISK}') AS medium_risk"),
            expr(f"count_if(risk_level = '{LOW_RISK}') AS low_risk"),
            (fixed_point_mean / PROBABILITY_SCALE).alias("avg_churn_probability"),
        )
    )
    table = _daily_risk_table(spark, output)
    return start(
        daily_risk_df, lambda updates_df, _: table.merge(updates_df), output, pace
    )


def read_daily_risk(spark: SparkSession, output: str) -> DataFrame:
    """Read the current risk metrics for each day."""
    return _daily_risk_table(spark, output).read()


def stream_alerts(
    spark: SparkSession,
    requests: str,
    customers: str,
    model: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Append to ``alerts`` whenever a request shows high churn risk for a retention candidate.

    Retention candidates are computed from ``customers`` once, when the stream starts.
    """
    high_risk_df = (
        _score_customer_requests(spark, requests, model, pace)
        .select(
            "request_id",
            "customer_id",
            evaluate_once(col("probability")).alias("probability"),
        )
        .filter(f"probability >= {literal(HIGH_RISK_THRESHOLD)}")
        .transform(first_deliveries, "request_id")
    )
    candidates_df = materialize(
        select_retention_candidates(read_customers(spark, customers)), "worth-retaining"
    )
    join_candidates = prepare_lookup_join(candidates_df, "customer_id")
    alerts_table = IncrementalTable(spark, f"{output}/alerts")

    def write_alerts(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        with persisted(micro_batch_df):
            alerts_df = join_candidates(micro_batch_df).select(
                "request_id",
                "customer_id",
                round_probability().alias("churn_probability"),
                "total_ltv",
                expr(f"{VALUE_AT_RISK} AS value_at_risk"),
            )
            alerts_table.append(alerts_df, micro_batch_id)

    return start(high_risk_df, write_alerts, output, pace)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written so far."""
    return IncrementalTable(spark, f"{output}/alerts").read(
        "request_id bigint, customer_id string, churn_probability double, total_ltv double, value_at_risk double"
    )


def _latest_risk_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ``latest_risk`` merge table. The request count only increases, so it serves as the row version."""
    schema = """customer_id string, request_id bigint, as_of timestamp, requests bigint,
                churn_probability double, risk_level string"""
    return MergeTable(
        spark, f"{output}/latest_risk", schema, "customer_id", ["requests"]
    )


def _daily_risk_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ``daily_risk`` merge table. The counts only increase, so they serve as the row version."""
    schema = """day date, rejected bigint, scored bigint, predicted_churners bigint,
                high_risk bigint, medium_risk bigint, low_risk bigint, avg_churn_probability double"""
    return MergeTable(
        spark, f"{output}/daily_risk", schema, "day", ["scored", "rejected"]
    )


def _score_customer_requests(
    spark: SparkSession, requests: str, model: str, pace: TriggerConfig
) -> DataFrame:
    """Return the stream of valid requests that have a customer ID, scored with their churn probability."""
    churn_model = load_churn_model(spark, model)
    valid_df = filter_valid_records(
        read_file_stream(spark, requests, REQUESTS_SCHEMA, pace)
    ).filter("customer_id IS NOT NULL")
    return churn_model.score(with_features(valid_df))
