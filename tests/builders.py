"""Test data builders with overridable defaults. All customer data is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import CUSTOMER_COLUMNS

START_TIME = datetime(2025, 2, 1, tzinfo=UTC)
CSV_HEADER = ",".join(CUSTOMER_COLUMNS)


def make_record(**overrides) -> dict:
    """Build a valid request payload."""
    return {
        "customer_id": "TST-000001",
        "gender": "Male",
        "senior_citizen": 0,
        "partner": "No",
        "dependents": "No",
        "tenure": 9,
        "phone_service": "Yes",
        "multiple_lines": "Yes",
        "internet_service": "DSL",
        "online_security": "No",
        "online_backup": "No",
        "device_protection": "Yes",
        "tech_support": "No",
        "streaming_tv": "No",
        "streaming_movies": "Yes",
        "contract": "One year",
        "paperless_billing": "No",
        "payment_method": "Mailed check",
        "monthly_charges": 61.5,
        "total_charges": 553.5,
    } | overrides


def make_customer(customer_id: str | None, **overrides) -> dict:
    """Build a billing export row."""
    return (
        make_record(customer_id=customer_id, total_charges="553.5", churn="No")
        | overrides
    )


def update(update_id: int, customer_id: str | None, day: int, **overrides) -> dict:
    """Build a customer update exported ``day`` days after ``START_TIME``."""
    timestamps = {
        "exported_at": START_TIME + timedelta(days=day),
        "received_at": START_TIME + timedelta(days=40),
    }
    return (
        {"update_id": update_id} | timestamps | make_customer(customer_id, **overrides)
    )


def make_request(request_id: int, **overrides) -> dict:
    """Build a valid request."""
    return (
        {
            "request_id": request_id,
            "caller": "crm",
            "sent_at": START_TIME,
            "received_at": START_TIME,
        }
        | make_record()
        | overrides
    )


def make_csv_line(customer_id: str, columns=CUSTOMER_COLUMNS, **overrides) -> str:
    """Build a CSV line for a customer, without quoting or escaping."""
    fields = make_customer(customer_id, **overrides)
    return ",".join(str(fields[name]) for name in columns)


def table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def append_parquet_file(rows: list[dict], schema: str, directory: Path) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schema))
    )
    pq.write_table(
        arrow_table, directory / f"part-{len(list(directory.iterdir()))}.parquet"
    )
    return str(directory)


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by ``key_columns``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
