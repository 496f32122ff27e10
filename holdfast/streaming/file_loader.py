"""Exactly-once ingestion of CSV lines, regardless of how files are split across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from holdfast.operators.customer_files import CustomerFiles, split_malformed_lines
from holdfast.operators.joins import lookup_join, prune_to_keys
from holdfast.session import run_concurrently, materialize
from holdfast.sources.text_lines import FILE_ID, SourceFormat
from holdfast.streaming.runtime import IncrementalTable

_LINE_KEY_COLUMNS = ["file_id", "line_no"]
_LINE_COLUMNS = [*_LINE_KEY_COLUMNS, "line"]


class FileLoader:
    """Appends records to ``customers``, malformed lines to ``quarantine`` and headers to ``loaded_files``.

    Lines that arrive before their header are buffered in ``early_lines`` and loaded when it arrives. Only
    lines from partial or redelivered files are deduplicated against stored data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        source_format: SourceFormat,
        loose_headers: bool = False,
    ):
        self._spark = spark
        self._loose_headers = loose_headers
        self._place_schema = f"{FILE_ID[source_format]}, line_no bigint"
        self._customers = IncrementalTable(spark, f"{output}/customers")
        self._quarantine = IncrementalTable(spark, f"{output}/quarantine")
        self._headers = IncrementalTable(spark, f"{output}/loaded_files")
        self._early_lines = IncrementalTable(spark, f"{output}/early_lines")

    def load(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        """Load one micro-batch. Only earlier micro-batches are read from storage, so a replay is idempotent."""
        line_schema = f"{self._place_schema}, line string"
        stored_headers_df = self._headers.with_increments(
            line_schema, before=micro_batch_id
        )
        ready_df, headerless_df = self._sort_out(
            lines_df.select(_LINE_COLUMNS),
            stored_headers_df,
            self._early_lines.read(line_schema, micro_batch_id),
            micro_batch_id,
        )
        new_headers_df = ready_df.filter("line_no = 0").join(
            stored_headers_df.select("file_id"), "file_id", "left_anti"
        )
        parsed_df = CustomerFiles(ready_df, self._loose_headers).parsed_lines()
        records_df, malformed_df = split_malformed_lines(parsed_df.drop("in_header"))
        run_concurrently(
            self._spark,
            lambda: self._customers.append(records_df, micro_batch_id),
            lambda: self._quarantine.append(malformed_df, micro_batch_id),
            lambda: self._headers.append(new_headers_df, micro_batch_id),
            lambda: self._early_lines.append(headerless_df, micro_batch_id),
        )

    def _sort_out(
        self,
        lines_df: DataFrame,
        stored_headers_df: DataFrame,
        buffered_df: DataFrame,
        micro_batch_id: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Split lines into those ready to parse (with one header per file) and those still missing a header."""
        flagged_files_df = materialize(
            _find_partial_or_duplicate_files(lines_df, stored_headers_df, buffered_df),
            "irregular-files",
        )
        flagged_count, min_micro_batch_id = flagged_files_df.agg(
            count("*"), coalesce(F.min("increment"), lit(micro_batch_id))
        ).first()
        if not flagged_count:
            return lines_df, lines_df.limit(0)
        joined_df = lookup_join(lines_df, flagged_files_df, "file_id", "left")
        readable_files_df = flagged_files_df.filter("is_readable").select("file_id")
        incoming_df = joined_df.filter(
            "is_readable AND (line_no > 0 OR increment IS NULL)"
        ).select(_LINE_COLUMNS)
        candidates_df = incoming_df.union(
            lookup_join(
                stored_headers_df.select(_LINE_COLUMNS).union(buffered_df),
                readable_files_df,
                "file_id",
            )
        )
        stored_keys_df = prune_to_keys(
            self._stored_places(min_micro_batch_id, micro_batch_id), readable_files_df
        )
        new_lines_df = (
            candidates_df.groupBy(_LINE_KEY_COLUMNS)
            .agg(F.min("line").alias("line"))
            .join(stored_keys_df, _LINE_KEY_COLUMNS, "left_anti")
        )
        ready_df = (
            joined_df.filter("is_readable IS NULL")
            .select(_LINE_COLUMNS)
            .union(materialize(new_lines_df, "unseen-lines"))
        )
        return ready_df, joined_df.filter("NOT is_readable").select(_LINE_COLUMNS)

    def _stored_places(self, since: int, before: int) -> DataFrame:
        """Return the keys of all lines loaded or quarantined by the micro-batches in ``[since, before)``."""
        tables = self._customers, self._quarantine
        records_df, malformed_df = (
            table.with_increments(self._place_schema, before) for table in tables
        )
        return (
            records_df.union(malformed_df)
            .filter(f"increment >= {since}")
            .select(_LINE_KEY_COLUMNS)
        )


def _find_partial_or_duplicate_files(
    lines_df: DataFrame, stored_headers_df: DataFrame, buffered_df: DataFrame
) -> DataFrame:
    """Return the files in ``lines_df`` that were seen before, contain duplicate lines or have no header.

    ``increment`` is the earlier micro-batch that loaded the header; ``is_readable`` is true once a header has arrived.
    """
    line_counts_df = lines_df.groupBy(_LINE_KEY_COLUMNS).count()
    file_stats_df = line_counts_df.groupBy("file_id").agg(
        expr("any(line_no <=> 0) AS has_header"), F.max("count").alias("copies")
    )
    buffered_files_df = buffered_df.selectExpr(
        "file_id", "true AS has_waited"
    ).distinct()
    return (
        file_stats_df.join(
            stored_headers_df.select("file_id", "increment"), "file_id", "left"
        )
        .join(buffered_files_df, "file_id", "left")
        .filter("increment IS NOT NULL OR has_waited OR copies > 1 OR NOT has_header")
        .selectExpr(
            "file_id", "increment", "has_header OR increment IS NOT NULL AS is_readable"
        )
    )
