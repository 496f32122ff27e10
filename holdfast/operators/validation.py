"""Validate customer records in scoring requests. Any string is accepted; only nulls and invalid numbers fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from holdfast.schema import ATTRIBUTES

# Spark orders NaN above infinity, so the upper bound excludes both. Wrapping the column in abs() prevents
# predicate pushdown to Parquet's row group statistics, which do not account for NaN.
_AMOUNT_CONSTRAINT = "{0} >= 0 AND abs({0}) < double('inf')"
_FIELD_CONSTRAINTS = {
    "senior_citizen": "{0} IN (0, 1)",
    "tenure": "{0} >= 0",
    "monthly_charges": _AMOUNT_CONSTRAINT,
    "total_charges": _AMOUNT_CONSTRAINT,
}


def is_valid() -> Column:
    """Return a boolean column that is true when all attributes are valid. It is never null."""
    return expr(_is_valid_sql())


def failed_fields() -> Column:
    """Return an array of the attribute names that fail validation, in column order."""
    return expr(_failed_fields_sql())


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass validation and can be scored."""
    return records.filter(is_valid())


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with all their columns plus ``failed_fields``."""
    return (
        records.filter(~is_valid())
        .distinct()
        .withColumn("failed_fields", failed_fields())
    )


def filter_rejected_batches(batches: DataFrame) -> DataFrame:
    """Return entire batches whose ``customers`` array is null or has an invalid record, deduplicated by ``batch_id``.

    ``failures`` contains the 1-based position and the failed fields of each invalid record.
    """
    result_sql = f"struct(index + 1 AS position, {_failed_fields_sql('record.')} AS failed_fields)"
    failures_sql = f"filter(transform(customers, (record, index) -> {result_sql}), entry -> size(entry.failed_fields) > 0)"
    rejected = batches.filter(
        f"forall(customers, record -> {_is_valid_sql('record.')}) IS NOT TRUE"
    )
    return rejected.dropDuplicates(["batch_id"]).withColumn(
        "failures", expr(failures_sql)
    )


def count_failures_by_caller(requests: DataFrame) -> DataFrame:
    """Count validation failures by caller and field, including each caller's request and rejection totals."""
    validation_results = requests.select(
        "request_id", "caller", failed_fields().alias("failed_fields")
    ).distinct()
    failure_counts_sql = ", ".join(
        f"'{name}', count_if(array_contains(failed_fields, '{name}'))"
        for name in ATTRIBUTES
    )
    caller_stats = validation_results.groupBy("caller").agg(
        expr(f"map({failure_counts_sql}) AS failures"),
        expr("count(*) AS caller_requests"),
        expr("count_if(size(failed_fields) > 0) AS caller_rejected"),
    )
    return (
        caller_stats.selectExpr(
            "caller",
            "explode(failures) AS (field, failures)",
            "caller_requests",
            "caller_rejected",
        )
        .filter("failures > 0")
        .withColumn("failure_rate", expr("failures / caller_requests"))
    )


def _field_is_valid_sql(name: str, prefix: str) -> str:
    return f"{prefix}{name} IS NOT NULL AND {_FIELD_CONSTRAINTS.get(name, 'true').format(prefix + name)}"


def _is_valid_sql(prefix: str = "") -> str:
    return " AND ".join(_field_is_valid_sql(name, prefix) for name in ATTRIBUTES)


def _failed_fields_sql(prefix: str = "") -> str:
    names_sql = ", ".join(
        f"IF({_field_is_valid_sql(name, prefix)}, '', '{name}')" for name in ATTRIBUTES
    )
    return f"array_remove(array({names_sql}), '')"
