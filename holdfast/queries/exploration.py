"""Customer table profiling and exploratory analysis of how features relate to churn."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.exploration import (
    charge_density,
    churn_by_category,
    correlations_with_churn,
)
from holdfast.operators.profiling import (
    approximate_medians,
    describe_measures,
    missing_values,
)
from holdfast.plans.exploration import explore
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.schema import CATEGORICAL_FEATURES, CUSTOMER_COLUMNS, FLAGS, MEASURES
from holdfast.session import new_scratch_dir


def explore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return its chart data for churn overall, by contract and by tenure."""
    return explore(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "explore")
    )


CHURN_CHARTS_SQL = """
    WITH answered AS (SELECT churn, contract, tenure::BIGINT AS tenure FROM subscribers WHERE churn IS NOT NULL),
    binned AS (
        SELECT churn, least(35, 36 * (tenure - min(tenure) OVER ())
                                // greatest(max(tenure) OVER () - min(tenure) OVER (), 1)) AS bin
        FROM answered WHERE tenure IS NOT NULL),
    counts AS (
        SELECT 'churn' AS chart, 'all' AS bucket, churn, count(*) AS customers FROM answered GROUP BY churn
        UNION ALL
        SELECT 'contract', contract, churn, count(*) FROM answered WHERE contract IS NOT NULL GROUP BY contract, churn
        UNION ALL
        SELECT 'tenure', grid.bin::VARCHAR, grid.churn, count(binned.bin)
        FROM (SELECT churn, unnest(range(36)) AS bin FROM (SELECT DISTINCT churn FROM binned)) grid
        LEFT JOIN binned USING (churn, bin) GROUP BY grid.bin, grid.churn)
    SELECT *, 100 * customers / (SELECT count(*) FROM subscribers) AS "percent" FROM counts"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the customer export, per column and in total."""
    return missing_values(data_folder.load_subscribers(spark, data_dir))


MISSING_VALUES_SQL = f"""
    SELECT coalesce(column_name, 'all') AS column_name, count(*) AS cells, count(*) - count(value) AS missing,
           100 * (count(*) - count(value)) / count(*) AS "percent"
    FROM {sql.unpivot(sql.SUBSCRIBERS, CUSTOMER_COLUMNS)} GROUP BY ROLLUP (column_name)"""


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the raw and derived numeric features."""
    return describe_measures(data_folder.load_subscriber_features(spark, data_dir))


MEASURE_SUMMARY_SQL = f"""
    SELECT column_name AS measure, count(value) AS present, count(*) - count(value) AS missing, avg(value) AS mean,
           stddev_samp(value) AS stddev, min(value) AS minimum, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS maximum
    FROM {sql.unpivot(sql.with_features(sql.SUBSCRIBERS), MEASURES, "DOUBLE")} GROUP BY column_name"""


def fill_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for numeric imputation in a single scan."""
    return approximate_medians(data_folder.load_subscriber_features(spark, data_dir))


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift for each value of each categorical feature."""
    return churn_by_category(data_folder.load_subscriber_features(spark, data_dir))


CHURN_BY_CATEGORY_SQL = f"""
    SELECT column_name, value, count(*) AS customers, sum(label)::BIGINT AS churners, avg(label) AS churn_rate,
           avg(label) / nullif((SELECT avg(label) FROM {sql.LABELLED}), 0) AS lift
    FROM {sql.unpivot(sql.with_features(sql.LABELLED), CATEGORICAL_FEATURES)} GROUP BY column_name, value"""


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each numeric feature and binary flag with churn."""
    return correlations_with_churn(
        data_folder.load_subscriber_features(spark, data_dir)
    )


CHURN_CORRELATIONS_SQL = f"""
    SELECT column_name AS feature, count(value) AS customers, avg(value) FILTER (label = 1) AS mean_churned,
           avg(value) FILTER (label = 0) AS mean_retained, nullif(corr(value, label), 'nan') AS correlation
    FROM {sql.unpivot(sql.with_features(sql.LABELLED), (*MEASURES, *FLAGS), "DOUBLE")} GROUP BY column_name"""


def charge_density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of monthly charges for churned and retained customers."""
    return charge_density(data_folder.load_subscribers(spark, data_dir))


CHARGE_DENSITY_SQL = f"""
    WITH charges AS (SELECT churn, monthly_charges AS charge FROM {sql.LABELLED} WHERE monthly_charges IS NOT NULL),
    classes AS (
        SELECT churn, min(charge) AS low, max(charge) AS high, stddev_samp(charge) * pow(count(*), -0.2) AS h
        FROM charges GROUP BY churn HAVING low < high),
    grid AS (
        SELECT churn, h, point::INTEGER AS point, low - 3 * h + point * (high - low + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200)) AS point FROM classes))
    SELECT churn, point, x, avg(exp(-0.5 * pow((x - charge) / h, 2)) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN charges USING (churn) GROUP BY ALL"""
