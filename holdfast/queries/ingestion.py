"""Loading, auditing and merging customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.plans import ingestion
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.session import new_scratch_dir


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files into one typed table and return the saved rows."""
    output_dir = new_scratch_dir(spark, "ingest")
    return ingestion.ingest_files(
        spark, path(data_dir, "extract_lines"), output_dir, source_format="lines"
    ).rows


INGESTED_FILES_SQL = (
    f"SELECT file_id, line_no, {sql.CUSTOMER_COLUMN_LIST} FROM {sql.FILE_RECORDS}"
)


def ingest_with_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage by loading the export into a nonexistent sink, and return the fallback CSV rows."""
    output_dir = new_scratch_dir(spark, "fallback")
    result = ingestion.load_export(
        spark, path(data_dir, "subscribers"), output_dir, "offline:/warehouse/customers"
    )
    return result.rows.withColumn("sink", lit(result.sink))


CSV_FALLBACK_SQL = f"""
    SELECT {", ".join(f"CASE WHEN {name}::VARCHAR != '' THEN {name} END AS {name}" for name in CUSTOMER_COLUMNS)},
           'csv' AS sink
    FROM {sql.SUBSCRIBERS}"""


def upsert_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer export, upsert later updates into it, and return the saved table."""
    customers_path = path(data_dir, "subscribers")
    updates_path = path(data_dir, "subscriber_updates")
    return ingestion.merge_updates(
        spark, customers_path, updates_path, new_scratch_dir(spark, "merge")
    ).drop("exported_at")


MERGED_CUSTOMERS_SQL = f"SELECT * FROM {sql.MERGED_CUSTOMERS}"


def audit_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema mismatches, row counts and data quality metrics for each raw CSV file."""
    return data_folder.load_customer_files(spark, data_dir).audit()


FILE_AUDIT_SQL = f"""
    SELECT file_id, len(names)::INTEGER AS header_columns,
           list_sort(list_filter({list(CUSTOMER_COLUMNS)}, lambda name: name NOT IN names)) AS absent_columns,
           list_sort(list_filter(names, lambda name: name NOT IN {CUSTOMER_COLUMNS})) AS unknown_columns,
           count(*) FILTER (kind = 'record') AS records,
           count(*) FILTER (kind = 'empty') AS empty_lines,
           count(*) FILTER (kind = 'malformed') AS malformed_lines,
           coalesce(sum({" + ".join(f"('{name}' IN names AND {name} IS NULL)::INTEGER" for name in CUSTOMER_COLUMNS)})
                    FILTER (kind = 'record'), 0)::BIGINT AS missing_values,
           count(*) FILTER (kind = 'record' AND churn = 'Yes') AS churned,
           count(*) FILTER (kind = 'record' AND churn = 'No') AS retained
    FROM {sql.FILE_LINES} GROUP BY file_id, names"""
