"""Queries combining churn risk and lifetime value (LTV) for retention dashboards and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import clean_customers
from holdfast.operators.lifetime_value import HAS_LTV_INPUTS
from holdfast.operators.retention import risk_value_cells
from holdfast.operators.scoring import risk_changes, score_customers
from holdfast.plans import retention
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.schema import UPDATES_SCHEMA
from holdfast.session import new_scratch_dir
from holdfast.sources.tables import read_table

_RETAINABLE_FILTER = "churn IS DISTINCT FROM 'Yes' AND tenure IS NOT NULL AND monthly_charges IS NOT NULL"


def _matrix_sql(customers_sql: str) -> str:
    return f"""(
        SELECT risk_level, ltv_segment, count(p) AS customers, coalesce(sum(total_ltv), 0) AS ltv_sum,
               coalesce(sum(p * total_ltv), 0) AS value_at_risk
        FROM (SELECT *, unnest(['Low Value', 'Medium Value', 'High Value']) AS ltv_segment
              FROM (SELECT unnest(['High Risk', 'Medium Risk', 'Low Risk']) AS risk_level))
        LEFT JOIN (SELECT *, {sql.risk_level()} AS risk_level
                   FROM {sql.with_churn_probability(sql.with_ltv_segment(customers_sql), "customer_id")})
        USING (risk_level, ltv_segment) GROUP BY ALL)"""


def score_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's churn risk and LTV segment and return the saved rows."""
    customers_path = path(data_dir, "subscribers")
    model_path = path(data_dir, "churn_model")
    return retention.score_base(
        spark, customers_path, model_path, new_scratch_dir(spark, "score-base")
    ).drop("total_services")


SCORED_CUSTOMERS_SQL = f"""
    SELECT customer_id, {sql.CHURN_PREDICTION_COLUMNS}, total_ltv, ltv_segment
    FROM {sql.with_churn_probability(sql.with_ltv_segment(sql.SUBSCRIBERS), "customer_id")}"""


def rescore_updated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each updated customer's churn risk before and after their latest update."""
    updates = clean_customers(
        read_table(spark, path(data_dir, "subscriber_updates"), UPDATES_SCHEMA)
    )
    return risk_changes(
        data_folder.load_subscribers(spark, data_dir),
        updates,
        data_folder.churn_model(spark, data_dir),
    )


RISK_CHANGES_SQL = f"""
    SELECT customer_id, update_id,
           round(earlier.p, 4) AS old_probability, {sql.risk_level("earlier.p")} AS old_risk_level,
           round(later.p, 4) AS new_probability, {sql.risk_level("later.p")} AS new_risk_level
    FROM {sql.with_churn_probability(sql.LATEST_UPDATES, "customer_id")} later
    LEFT JOIN {sql.with_churn_probability(sql.SUBSCRIBERS, "customer_id")} earlier USING (customer_id)"""


def risk_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, total LTV and value at risk by risk level and LTV segment."""
    customers = data_folder.load_subscribers(spark, data_dir).filter(HAS_LTV_INPUTS)
    return risk_value_cells(
        score_customers(customers, data_folder.churn_model(spark, data_dir))
    )


RISK_VALUE_MATRIX_SQL = f"SELECT * FROM {_matrix_sql(sql.LTV_ELIGIBLE)}"


def retention_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 1% of active customers by value at risk and return the saved rows."""
    customers_path = path(data_dir, "subscribers")
    model_path = path(data_dir, "churn_model")
    return retention.plan_campaign(
        spark, customers_path, model_path, new_scratch_dir(spark, "campaign")
    )


PRIORITY_LIST_SQL = f"""
    SELECT customer_id, row_number() OVER (ORDER BY p * total_ltv DESC, customer_id) AS priority,
           p AS probability, total_ltv, p * total_ltv AS value_at_risk
    FROM {sql.with_churn_probability(sql.with_total_ltv(sql.SUBSCRIBERS), "customer_id")} WHERE {_RETAINABLE_FILTER}
    QUALIFY priority <= (count(*) OVER () + 99) // 100"""


def refresh_retention_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, recompute churn risk and LTV for active customers, and return the published risk/value matrix."""
    input_paths = (
        path(data_dir, table)
        for table in ("subscribers", "subscriber_updates", "churn_model")
    )
    return retention.refresh_dashboard(
        spark, *input_paths, new_scratch_dir(spark, "dashboard")
    ).drop("ltv_sum")


REFRESHED_MATRIX_SQL = f"""
    SELECT * EXCLUDE (ltv_sum) FROM {_matrix_sql(f"(SELECT * FROM {sql.MERGED_CUSTOMERS} WHERE {_RETAINABLE_FILTER})")}"""
