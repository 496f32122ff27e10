"""Streaming jobs that ingest customer files and upsert customer updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.ingestion import CustomerStore
from holdfast.schema import CUSTOMER_TYPES, FILE_LINES_SCHEMA, UPDATES_SCHEMA, to_ddl
from holdfast.sources.tables import get_customer_merge_table
from holdfast.sources.text_lines import (
    FILE_ID,
    SourceFormat,
    number_lines,
    with_file_position,
)
from holdfast.streaming.file_loader import FileLoader
from holdfast.streaming.runtime import (
    CATCH_UP_TRIGGER,
    IncrementalTable,
    TriggerConfig,
    read_file_stream,
    start,
)


def stream_files(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: SourceFormat = "csv",
    loose_headers: bool = False,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Ingest customer CSV files into an append-only table as they arrive, loading each line exactly once.

    Files may be redelivered or arrive in out-of-order chunks, so a backlog can be split at any point.
    See :class:`FileLoader` for the tables written under ``output``.
    """
    if source_format == "csv":
        stream = with_file_position(
            read_file_stream(spark, source, "value string", pace, "text")
        )
    else:
        stream = read_file_stream(spark, source, FILE_LINES_SCHEMA, pace)
    loader = FileLoader(spark, output, source_format, loose_headers)

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        loader.load(
            number_lines(micro_batch_df) if source_format == "csv" else micro_batch_df,
            micro_batch_id,
        )

    return start(stream, process_micro_batch, output, pace)


def read_loaded_customers(
    spark: SparkSession, output: str, source_format: SourceFormat = "csv"
) -> DataFrame:
    """Read the customer records ingested so far."""
    schema = f"{FILE_ID[source_format]}, line_no bigint, {to_ddl(CUSTOMER_TYPES)}"
    return IncrementalTable(spark, f"{output}/customers").read(schema)


def stream_updates(
    spark: SparkSession,
    customers: str,
    updates: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Upsert a stream of updates into the customer table, handling late, duplicate and out-of-order records.

    Writes the same tables under ``output`` as the batch job ``merge_updates``. Each stored row carries
    its version, so the stream is stateless and replaying a micro-batch is idempotent.
    """
    stream = read_file_stream(spark, updates, UPDATES_SCHEMA, pace)
    store = CustomerStore(spark, customers, output)
    return start(
        stream, lambda micro_batch_df, _: store.merge(micro_batch_df), output, pace
    )


def read_current_customers(spark: SparkSession, output: str) -> DataFrame:
    """Read the current row for each customer, including the ID of the update that last changed it."""
    return (
        get_customer_merge_table(spark, f"{output}/customers")
        .read()
        .drop("exported_at")
    )
