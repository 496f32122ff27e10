"""Reading and writing Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from holdfast.errors import UnusableDataError
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.merging import UPDATE_ORDER
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_TYPES, to_ddl
from holdfast.sources import files
from holdfast.sources.merge_table import MergeTable

STORED_CUSTOMERS_SCHEMA = (
    f"{to_ddl(CUSTOMER_TYPES)}, update_id bigint, exported_at timestamp"
)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema, raising an error if the path does not exist."""
    return spark.read.schema(schema).parquet(files.require_exists(spark, path))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_customer_merge_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the merge target for customer updates. Each row records the update it came from."""
    return MergeTable(spark, path, STORED_CUSTOMERS_SCHEMA, "customer_id", UPDATE_ORDER)


def read_customers(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = CUSTOMER_COLUMNS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read and clean the customer columns of a billing export, an ingested table or a merge table.

    Missing columns that are not in ``required_columns`` are filled with nulls, and an ``in_header`` struct is
    then added to flag which columns the source has. Any ``extra_columns`` in the source pass through unchanged.
    """
    merge_table = get_customer_merge_table(spark, files.require_exists(spark, path))
    customers_df = (
        merge_table.read() if merge_table.exists() else spark.read.parquet(path)
    )
    source_columns = set(customers_df.columns)
    if missing_columns := sorted(set(required_columns) - source_columns):
        raise UnusableDataError(
            f"{path} lacks the customer columns {', '.join(missing_columns)}"
        )
    select_exprs = [
        name if name in source_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in CUSTOMER_TYPES.items()
    ]
    select_exprs += [
        f"`{name}`"
        for name in sorted(
            source_columns.intersection(extra_columns) - set(CUSTOMER_COLUMNS)
        )
    ]
    if not source_columns.issuperset(CUSTOMER_COLUMNS):
        select_exprs.append(
            f"struct({', '.join(f'{name in source_columns} AS {name}' for name in CUSTOMER_COLUMNS)}) AS in_header"
        )
    return clean_customers(customers_df.selectExpr(*select_exprs))


def require_numeric_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``UnusableDataError`` if any of the columns is missing or not numeric."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if invalid_columns := [name for name in columns if name not in numeric_columns]:
        raise UnusableDataError(
            f"No numeric column {', '.join(invalid_columns)}; choose from {', '.join(numeric_columns)}"
        )
