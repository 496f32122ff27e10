"""Queries for formula-based customer lifetime value (LTV) and LTV segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.operators import lifetime_value
from holdfast.operators.lifetime_value import HAS_LTV_INPUTS, with_lifetime_value
from holdfast.plans.valuation import value_customers
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.session import new_scratch_dir


def _ltv_amounts_sql(customers: str, expected_tenure: str) -> str:
    return f"""(
        SELECT *, round(monthly_charges * tenure, 2) AS historical_ltv,
               round(monthly_charges * remaining_tenure, 2) AS predicted_ltv,
               round(monthly_charges * tenure + monthly_charges * remaining_tenure, 2) AS summed_ltv
        FROM (SELECT *, {expected_tenure} AS expected_total_tenure,
                     CASE WHEN tenure IS NOT NULL THEN greatest({expected_tenure} - tenure::BIGINT, 0) END AS remaining_tenure
              FROM {customers}))"""


def value_and_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each customer's historical, future and total LTV and LTV segment."""
    return value_customers(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "value")
    )


CUSTOMER_LTV_SQL = f"""
    SELECT customer_id, historical_ltv, expected_total_tenure, remaining_tenure, predicted_ltv, total_ltv, ltv_segment
    FROM {_ltv_amounts_sql(sql.with_ltv_segment(sql.SUBSCRIBERS), sql.EXPECTED_TENURE)}"""


def segment_on_chosen_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by future LTV instead of total LTV."""
    output_dir = new_scratch_dir(spark, "future-value")
    ltv_df = value_customers(
        spark, path(data_dir, "subscribers"), output_dir, amount="predicted_ltv"
    )
    return ltv_df.select("customer_id", "predicted_ltv", "ltv_segment")


FUTURE_LTV_SEGMENTS_SQL = f"""
    SELECT customer_id, predicted_ltv,
           CASE WHEN predicted_ltv <= round(quantile_cont(predicted_ltv, 0.2) OVER (), 6) THEN 'Low Value'
                WHEN predicted_ltv <= round(quantile_cont(predicted_ltv, 0.8) OVER (), 6) THEN 'Medium Value'
                WHEN predicted_ltv IS NOT NULL THEN 'High Value' END AS ltv_segment
    FROM {_ltv_amounts_sql(sql.SUBSCRIBERS, sql.EXPECTED_TENURE)}"""


def ltv_from_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LTV directly from the CSV files, including those without a contract column."""
    return lifetime_value.file_lifetime_values(
        data_folder.load_customer_files(spark, data_dir).records()
    )


FILE_LTV_SQL = f"""
    SELECT file_id, line_no, customer_id, expected_total_tenure, historical_ltv, predicted_ltv, summed_ltv AS total_ltv
    FROM {_ltv_amounts_sql(sql.FILE_RECORDS, f"CASE WHEN 'contract' IN names THEN {sql.EXPECTED_TENURE} ELSE 36 END")}"""


def ltv_averages_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average LTV and expected versus observed tenure per contract type."""
    return lifetime_value.averages_by_contract(
        data_folder.load_subscribers(spark, data_dir)
    )


LTV_AVERAGES_SQL = f"""
    SELECT contract_type, CASE WHEN contract_type != 'all' THEN max(expected) END AS expected_tenure,
           count(*) AS customers, avg(tenure) AS avg_tenure, avg(monthly_charges * tenure) AS avg_historical_ltv,
           avg(monthly_charges * greatest(expected - tenure::BIGINT, 0)) AS avg_predicted_ltv,
           avg(monthly_charges * greatest(expected, tenure)) AS avg_total_ltv
    FROM (SELECT *, {sql.EXPECTED_TENURE} AS expected, unnest(['all', {sql.CONTRACT_TYPE}]) AS contract_type
          FROM {sql.LTV_ELIGIBLE})
    GROUP BY contract_type"""


def ltv_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean LTV, upper bound and churn rate of each LTV segment."""
    ltv_df = with_lifetime_value(data_folder.load_subscribers(spark, data_dir))
    return lifetime_value.segment_summary(ltv_df, lifetime_value.segment_cuts(ltv_df))


SEGMENT_SUMMARY_SQL = f"""
    WITH customers AS {sql.with_ltv_segment(sql.LTV_ELIGIBLE)}
    SELECT ltv_segment, count(total_ltv) AS customers, avg(total_ltv) AS avg_ltv,
           CASE ltv_segment WHEN 'Low Value' THEN (SELECT max(p20) FROM customers)
                            WHEN 'Medium Value' THEN (SELECT max(p80) FROM customers) END AS upper_bound,
           avg(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS churn_rate
    FROM (SELECT unnest(['Low Value', 'Medium Value', 'High Value']) AS ltv_segment)
    LEFT JOIN customers USING (ltv_segment) GROUP BY ltv_segment"""


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per total LTV bin and segment, deriving the number of bins from the data."""
    return lifetime_value.value_histogram(
        with_lifetime_value(data_folder.load_subscribers(spark, data_dir))
    )


LTV_HISTOGRAM_SQL = f"""
    WITH spread AS (
        SELECT total_ltv, ltv_segment, min(total_ltv) OVER () AS low, max(total_ltv) OVER () AS high,
               count(*) OVER () AS n,
               round(quantile_cont(total_ltv, 0.75) OVER () - quantile_cont(total_ltv, 0.25) OVER (), 6) AS iqr
        FROM {sql.with_ltv_segment(sql.LTV_ELIGIBLE)}),
    sized AS (
        SELECT *, greatest(ceil(log2(n) + 1), ceil((high - low) * cbrt(n) / nullif(2 * iqr, 0)))::BIGINT AS k
        FROM spread),
    binned AS (
        SELECT *, least(k - 1, above_low * k // round(100 * (high - low))::HUGEINT)::BIGINT AS bin
        FROM (SELECT *, round(100 * (total_ltv - low))::HUGEINT AS above_low FROM sized))
    SELECT bin, ltv_segment, low + (high - low) * bin / k AS bin_low, low + (high - low) * (bin + 1) / k AS bin_high,
           count(*) AS customers
    FROM binned GROUP BY ALL"""


def ltv_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by approximate LTV percentiles and include the thresholds used."""
    ltv_df = with_lifetime_value(
        data_folder.load_subscribers(spark, data_dir).filter(HAS_LTV_INPUTS)
    )
    thresholds = lifetime_value.approximate_segment_cuts(ltv_df)
    threshold_cols = [
        lit(value).cast("double").alias(name)
        for name, value in zip(("low_cut", "high_cut"), thresholds)
    ]
    return lifetime_value.with_segments(ltv_df, thresholds).select(
        "customer_id", "total_ltv", *threshold_cols, "ltv_segment"
    )
