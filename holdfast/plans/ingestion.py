"""Jobs that ingest CSV files, billing exports and incremental updates into a typed customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import clean_customers
from holdfast.operators.customer_files import CustomerFiles, split_malformed_lines
from holdfast.operators.profiling import compute_quality_metrics
from holdfast.schema import UPDATES_SCHEMA
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.reports import write_report
from holdfast.sources.sinks import (
    CsvSink,
    LoadResult,
    overwrite_with_fallback,
    resolve_sink,
)
from holdfast.sources.tables import (
    read_customers,
    read_table,
    save_table,
    get_customer_merge_table,
)
from holdfast.sources.text_lines import SourceFormat, read_lines


def audit_files(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: SourceFormat = "csv",
    loose_headers: bool = False,
) -> DataFrame:
    """Report the columns, line counts, missing values and churn counts of each CSV file before it is loaded.

    Writes ``audit``.
    """
    customer_files = CustomerFiles(
        read_lines(spark, source, source_format), loose_headers
    )
    return save_table(customer_files.audit(), f"{output}/audit")


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    target: str | None = None,
    source_format: SourceFormat = "csv",
    loose_headers: bool = False,
    multiline: bool = False,
) -> LoadResult:
    """Load CSV customer files into one typed table, overwriting the previous load.

    ``target`` is a path, ``table:NAME`` or ``jdbc:URL#TABLE``, and defaults to ``customers`` under
    ``output``. If the write fails, the rows go to ``fallback_csv``. Malformed lines go to
    ``quarantine``, and ``report.json`` contains the row count, missing value counts and churn distribution.

    ``multiline`` allows line breaks in quoted fields, as in ``fallback_csv``. Use it only for files with
    reliable quoting: two truncated lines would cause every line between them to be quarantined.
    """
    customer_files = CustomerFiles(
        read_lines(spark, source, source_format, multiline), loose_headers
    )
    records, malformed = split_malformed_lines(
        customer_files.parsed_lines().drop("in_header")
    )
    load_result, quality_metrics, quarantined_count = run_concurrently(
        spark,
        lambda: _write_customers(records, output, target),
        lambda: compute_quality_metrics(records),
        lambda: save_table(malformed, f"{output}/quarantine").count(),
    )
    write_report(
        spark,
        output,
        **_get_load_metrics(load_result),
        malformed_lines=quarantined_count,
        **quality_metrics,
    )
    return load_result


def load_export(
    spark: SparkSession, source: str, output: str, target: str | None = None
) -> LoadResult:
    """Clean a Parquet billing export and write it to the target, falling back to CSV if the write fails.

    See ``ingest_files`` for ``target``, ``fallback_csv`` and ``report.json``.
    """
    customers = read_customers(spark, source)
    quality_metrics = compute_quality_metrics(customers)
    load_result = _write_customers(customers, output, target)
    write_report(spark, output, **_get_load_metrics(load_result), **quality_metrics)
    return load_result


class CustomerStore:
    """Manages the incrementally updated ``customers`` table and its ``quarantine`` table under ``output``.

    The base snapshot is read from ``snapshot_path``. If those files have changed since the store was
    last opened, they replace the previous snapshot, and previously merged updates still apply.
    """

    def __init__(self, spark: SparkSession, snapshot_path: str, output: str):
        self._customers = get_customer_merge_table(spark, f"{output}/customers")
        self._quarantine = MergeTable(
            spark, f"{output}/quarantine", UPDATES_SCHEMA, "update_id", ["received_at"]
        )
        if self._customers.exists() and not files.exists(spark, snapshot_path):
            return
        fingerprint = files.fingerprint(spark, snapshot_path)
        fingerprint_path = f"{output}/customers/_base.json"
        if (
            not files.exists(spark, fingerprint_path)
            or files.read_json(spark, fingerprint_path) != fingerprint
        ):
            size_bytes = files.size_in_bytes(spark, snapshot_path)
            self._customers.rebase(read_customers(spark, snapshot_path), size_bytes)
            files.write_json(spark, fingerprint_path, fingerprint)

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates and quarantine those without a customer id. Idempotent and order-independent."""
        run_concurrently(
            updates.sparkSession,
            lambda: self._customers.merge(
                clean_customers(updates.filter("customer_id IS NOT NULL"))
            ),
            lambda: self._quarantine.merge(updates.filter("customer_id IS NULL")),
        )

    def customers(self) -> DataFrame:
        """Return one row per customer, with the id and export time of its latest update."""
        return self._customers.read()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated quarantined updates."""
        return self._quarantine.read()


def merge_updates(
    spark: SparkSession, customers: str, updates: str, output: str
) -> DataFrame:
    """Upsert incremental account exports into the stored customer table without a full reload.

    The ``customers`` table under ``output`` is initialized from the given customers, which must have
    one row per id, and persists between runs. The most recently exported update replaces a customer's
    entire row. If a merge fails, the previous version of the table remains readable.
    """
    updates_df = read_table(spark, updates, UPDATES_SCHEMA)
    store = CustomerStore(spark, customers, output)
    store.merge(updates_df)
    merged = store.customers()
    row_count, quarantined_count = run_concurrently(
        spark, merged.count, store.quarantined().count
    )
    write_report(
        spark, output, stored_rows=row_count, updates_without_customer=quarantined_count
    )
    return merged


def _write_customers(
    customers: DataFrame, output: str, target: str | None
) -> LoadResult:
    return overwrite_with_fallback(
        customers,
        resolve_sink(target or f"{output}/customers"),
        CsvSink(f"{output}/fallback_csv"),
    )


def _get_load_metrics(load_result: LoadResult) -> dict:
    return {
        "sink": load_result.sink,
        "target_failure": load_result.target_failure,
        "stored_rows": load_result.row_count,
    }
