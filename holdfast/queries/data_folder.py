"""Loaders for the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.ensemble import ChurnModel
from holdfast.models.store import load_churn_model
from holdfast.operators.customer_files import CustomerFiles
from holdfast.operators.evaluation import filter_valid_scores
from holdfast.operators.features import with_features
from holdfast.schema import CHURN_HOLDOUT_SCHEMA, FILE_LINES_SCHEMA, REQUESTS_SCHEMA
from holdfast.sources.tables import read_customers, read_table


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the billing export."""
    return read_customers(spark, path(data_dir, "subscribers"))


def load_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned billing export and add derived features."""
    return with_features(load_subscribers(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring requests, including duplicates."""
    return read_table(spark, path(data_dir, "score_requests"), REQUESTS_SCHEMA)


def load_customer_files(spark: SparkSession, data_dir: str) -> CustomerFiles:
    """Load the raw lines of the customer CSV files."""
    return CustomerFiles(
        read_table(spark, path(data_dir, "extract_lines"), FILE_LINES_SCHEMA)
    )


def load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid holdout scores from previous training runs."""
    return filter_valid_scores(
        read_table(spark, path(data_dir, "churn_holdout"), CHURN_HOLDOUT_SCHEMA)
    )


def churn_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    """Load the churn model used for serving."""
    return load_churn_model(spark, path(data_dir, "churn_model"))
