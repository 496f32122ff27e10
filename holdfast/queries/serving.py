"""Scoring and input validation for single requests, batches, raw API calls and files."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.answering import align_requests
from holdfast.operators.cleaning import get_labeled_customers
from holdfast.operators.encoding import Vocabulary, unseen_values
from holdfast.operators.validation import count_failures_by_caller, filter_valid_records
from holdfast.plans import serving
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.schema import ATTRIBUTES, RECORD_TYPES, TEXT_ATTRIBUTES
from holdfast.session import new_scratch_dir


def score_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved churn model."""
    requests_path = path(data_dir, "score_requests")
    model_path = path(data_dir, "churn_model")
    return serving.score_requests(
        spark, requests_path, model_path, new_scratch_dir(spark, "score-requests")
    )


CHURN_PREDICTIONS_SQL = f"""
    SELECT request_id, customer_id, CASE WHEN p IS NULL THEN 'rejected' ELSE 'scored' END AS status, {sql.CHURN_PREDICTION_COLUMNS}
    FROM {sql.REQUESTS} LEFT JOIN (SELECT request_id, p FROM {sql.SCORED_REQUESTS}) USING (request_id)"""


def score_churn_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved churn model's predictions and a summary for each batch request."""
    batches_path = path(data_dir, "batch_requests")
    model_path = path(data_dir, "churn_model")
    return serving.score_batches(
        spark, batches_path, model_path, new_scratch_dir(spark, "score-batches")
    )


BATCH_PREDICTIONS_SQL = f"""
    WITH lists AS (SELECT DISTINCT ON (batch_id) batch_id, customers FROM batch_requests),
    entries AS (
        SELECT batch_id, generate_subscripts(customers, 1) AS place, unnest(customers, recursive := true) FROM lists),
    accepted AS (
        SELECT batch_id FROM lists WHERE customers IS NOT NULL
        EXCEPT SELECT batch_id FROM entries WHERE len({sql.FAILED_FIELDS}) > 0),
    answers AS (
        SELECT batch_id, place, {sql.CHURN_PREDICTION_COLUMNS}
        FROM {sql.with_churn_probability("(SELECT * FROM entries SEMI JOIN accepted USING (batch_id))", "batch_id, place")}),
    summaries AS (
        SELECT batch_id, 'scored' AS status,
               coalesce(list(struct_pack(churn_prediction, churn_probability, risk_level) ORDER BY place)
                        FILTER (place IS NOT NULL), []) AS predictions,
               count(place) AS total_customers, count(*) FILTER (churn_prediction = 1) AS high_risk_count,
               floor(avg(round(churn_probability * 10000)) + 0.5) / 10000 AS avg_churn_probability
        FROM accepted LEFT JOIN answers USING (batch_id) GROUP BY batch_id)
    SELECT * REPLACE (coalesce(status, 'rejected') AS status)
    FROM (SELECT batch_id FROM lists) LEFT JOIN summaries USING (batch_id)"""


def _ltv_predictions_sql(estimates_sql: str, ltv_kind: str) -> str:
    return f"""
        SELECT request_id, customer_id, CASE WHEN v IS NULL THEN 'rejected' ELSE 'scored' END AS status,
               round(v, 2) AS predicted_ltv, {sql.value_band()} AS ltv_band,
               CASE WHEN v IS NOT NULL THEN '{ltv_kind}' END AS ltv_kind
        FROM {sql.REQUESTS} LEFT JOIN (SELECT request_id, v FROM {estimates_sql}) USING (request_id)"""


def predict_ltv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lifetime value for each request with the saved LTV model."""
    requests_path = path(data_dir, "score_requests")
    model_path = path(data_dir, "ltv_model")
    return serving.predict_ltv(
        spark, requests_path, model_path, new_scratch_dir(spark, "predict-ltv")
    )


MODEL_LTV_PREDICTIONS_SQL = _ltv_predictions_sql(
    sql.with_ltv_estimate(sql.VALID_REQUESTS, "request_id"), "total"
)


def predict_ltv_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the LTV prediction job without a saved model so that it falls back to the formula."""
    output_dir = new_scratch_dir(spark, "formula-ltv")
    return serving.predict_ltv(
        spark, path(data_dir, "score_requests"), f"{output_dir}/model", output_dir
    )


FORMULA_LTV_PREDICTIONS_SQL = _ltv_predictions_sql(
    f"(SELECT request_id, monthly_charges * greatest(36 - tenure, 0) AS v FROM {sql.VALID_REQUESTS})",
    "future",
)


def score_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record in the raw CSV files with the saved churn model."""
    lines_path = path(data_dir, "extract_lines")
    model_path = path(data_dir, "churn_model")
    return serving.score_files(
        spark,
        lines_path,
        model_path,
        new_scratch_dir(spark, "score-files"),
        source_format="lines",
    )


_FEATURE_MISSING_FROM_FILE = f"""NOT list_has_all(names, CASE
    WHEN feature IN {ATTRIBUTES} THEN [feature]
    WHEN feature = 'has_premium_support' THEN ['online_security', 'tech_support']
    WHEN feature = 'has_streaming' THEN ['streaming_tv', 'streaming_movies']
    ELSE [] END)"""
FILE_SCORES_SQL = f"""
    SELECT file_id, line_no, customer_id, {sql.CHURN_PREDICTION_COLUMNS}
    FROM {sql.with_churn_probability(sql.FILE_RECORDS, "file_id, line_no", _FEATURE_MISSING_FROM_FILE)}"""


def _json_field_sql(name: str) -> str:
    last_value_sql = (
        f"arg_max_null(field.value, field.id) FILTER (field.key = '{name}')"
    )
    text_sql = f"json_extract_string({last_value_sql}, '$')"
    if RECORD_TYPES[name] == "string":
        return f"CASE WHEN json_type({last_value_sql}) = 'VARCHAR' THEN {text_sql} END AS {name}"
    return f"{sql.parse_int(text_sql) if RECORD_TYPES[name] == 'int' else sql.parse_double(text_sql)} AS {name}"


_PARSED_CALLS = f"""
    calls AS (
        SELECT DISTINCT call_id, endpoint, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS body
        FROM api_calls),
    lists AS (
        SELECT call_id, endpoint, json_array(body) AS records FROM calls WHERE endpoint IN ('churn', 'ltv')
        UNION ALL
        SELECT call_id, endpoint, arg_max_null(member.value, member.id) AS records FROM calls, json_each(body) member
        WHERE endpoint = 'batch' AND member.key = 'customers' GROUP BY ALL HAVING json_type(records) = 'ARRAY'),
    entries AS (
        SELECT call_id, endpoint, generate_subscripts(json_extract(records, '$[*]'), 1)::INTEGER AS record_no,
               unnest(json_extract(records, '$[*]')) AS entry
        FROM lists),
    typed AS (
        SELECT call_id, record_no, endpoint, {", ".join(map(_json_field_sql, RECORD_TYPES))}
        FROM entries LEFT JOIN json_each(entry) field ON true GROUP BY call_id, record_no, endpoint),
    accepted AS (SELECT call_id FROM lists EXCEPT SELECT call_id FROM typed WHERE len({sql.FAILED_FIELDS}) > 0),
    records AS (SELECT * FROM typed SEMI JOIN accepted USING (call_id))"""


def parse_api_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON bodies of valid API calls into typed customer records."""
    return serving.extract_records(
        spark, path(data_dir, "api_calls"), new_scratch_dir(spark, "parse-calls")
    )


CALL_RECORDS_SQL = f"WITH {_PARSED_CALLS} SELECT * FROM records"


def answer_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status, score and band for each raw API call, using its endpoint's model."""
    input_paths = (
        path(data_dir, table) for table in ("api_calls", "churn_model", "ltv_model")
    )
    return serving.answer_calls(
        spark, *input_paths, new_scratch_dir(spark, "answer-calls")
    ).drop("model_name")


API_RESPONSES_SQL = f"""
    WITH {_PARSED_CALLS},
    answers AS (
        SELECT call_id, record_no, round(p, 4) AS score, {sql.risk_level()} AS band
        FROM {sql.with_churn_probability("(SELECT * FROM records WHERE endpoint != 'ltv')", "call_id, record_no")}
        UNION ALL
        SELECT call_id, record_no, round(v, 2), {sql.value_band()}
        FROM {sql.with_ltv_estimate("(SELECT * FROM records WHERE endpoint = 'ltv')", "call_id, record_no")})
    SELECT call_id, coalesce(record_no, 0) AS record_no,
           CASE WHEN call_id IN (SELECT call_id FROM accepted) THEN 200
                WHEN endpoint IN ('churn', 'ltv', 'batch') THEN 422 ELSE 404 END AS status, score, band
    FROM calls LEFT JOIN answers USING (call_id)"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected requests separately, and return each request's validation result and failed fields."""
    return serving.screen_requests(
        spark, path(data_dir, "score_requests"), new_scratch_dir(spark, "screen")
    )


REQUEST_VALIDATION_SQL = f"SELECT request_id, len(failed_fields) = 0 AS is_valid, failed_fields FROM {sql.REQUESTS}"


def rejections_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by calling system and field."""
    return count_failures_by_caller(data_folder.load_requests(spark, data_dir))


CALLER_REJECTIONS_SQL = f"""
    SELECT caller, field, count(*) AS failures, caller_requests, caller_rejected,
           count(*) / caller_requests AS failure_rate
    FROM (SELECT caller, unnest(failed_fields) AS field, count(*) OVER (PARTITION BY caller) AS caller_requests,
                 count(*) FILTER (len(failed_fields) > 0) OVER (PARTITION BY caller) AS caller_rejected
          FROM {sql.REQUESTS})
    GROUP BY caller, field, caller_requests, caller_rejected"""


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in valid requests that do not appear in the labeled customer data."""
    vocabulary = Vocabulary.fit(
        get_labeled_customers(data_folder.load_subscriber_features(spark, data_dir))
    )
    return unseen_values(
        filter_valid_records(data_folder.load_requests(spark, data_dir)), vocabulary
    )


UNSEEN_VALUES_SQL = f"""
    SELECT column_name, value, count(*) AS requests, min(received_at) AS first_seen
    FROM (SELECT column_name, value, received_at FROM {sql.unpivot(sql.VALID_REQUESTS, TEXT_ATTRIBUTES)}
          ANTI JOIN {sql.unpivot(sql.LABELLED, TEXT_ATTRIBUTES)} USING (column_name, value)
          UNION ALL
          SELECT 'tenure_group', 'over 72', received_at FROM {sql.VALID_REQUESTS} WHERE tenure > 72)
    GROUP BY ALL"""


def align_requests_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request into the feature vector expected by the saved churn model."""
    return align_requests(
        data_folder.load_requests(spark, data_dir),
        data_folder.churn_model(spark, data_dir),
    )


ALIGNED_REQUESTS_SQL = f"""
    SELECT request_id, list(input ORDER BY term_no) AS inputs
    FROM {sql.model_inputs(sql.with_features(sql.VALID_REQUESTS), "request_id")} WHERE feature != 'intercept' GROUP BY ALL"""
