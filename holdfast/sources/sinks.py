"""Sinks for customer loads: Parquet, catalog tables and JDBC, with CSV as the fallback."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from holdfast.sources.tables import save_table

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 1000

# These options preserve whitespace, commas, quotes and line breaks through a CSV round trip.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Sink(ABC):
    """An output destination for a single table."""

    kind: str

    @abstractmethod
    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the sink with ``df`` and return the stored rows."""

    def count(self, stored_df: DataFrame) -> int:
        """Count the stored rows, given the DataFrame returned by :meth:`replace`."""
        return stored_df.count()


@dataclass(frozen=True)
class ParquetSink(Sink):
    """A directory of Parquet files."""

    path: str
    kind = "parquet"

    def replace(self, df: DataFrame) -> DataFrame:
        return save_table(df, self.path)


@dataclass(frozen=True)
class CsvSink(Sink):
    """A directory of CSV files with headers. Empty strings are read back as null; other values are preserved."""

    path: str
    kind = "csv"

    def replace(self, df: DataFrame) -> DataFrame:
        df.write.options(**LOSSLESS_CSV_OPTIONS).csv(self.path, mode="overwrite")
        return df.sparkSession.read.options(**LOSSLESS_CSV_OPTIONS).csv(
            self.path, df.schema
        )


@dataclass(frozen=True)
class CatalogSink(Sink):
    """A table in one of the session's catalogs."""

    name: str
    kind = "catalog"

    def replace(self, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(self.name, mode="overwrite")
        return df.sparkSession.table(self.name)


@dataclass(frozen=True)
class JdbcSink(Sink):
    """A database table, written in batches over a limited number of connections.

    Reading it back would pull every row through a single connection, so the count is pushed down
    to the database and :meth:`replace` returns the input DataFrame instead of the stored rows.
    """

    url: str = field(repr=False)
    table: str = "customers"
    connections: int = 16
    kind = "jdbc"

    def replace(self, df: DataFrame) -> DataFrame:
        writer = df.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.table, mode="overwrite")
        return df

    def count(self, stored_df: DataFrame) -> int:
        count_query = f"(SELECT COUNT(*) AS stored_rows FROM {self.table}) counted"
        return int(stored_df.sparkSession.read.jdbc(self.url, count_query).first()[0])


def resolve_sink(target: str) -> Sink:
    """Return the sink for a target given as ``table:NAME``, ``jdbc:URL#TABLE`` or a path."""
    if target.startswith("table:"):
        return CatalogSink(target.removeprefix("table:"))
    if target.startswith("jdbc:"):
        return JdbcSink(*target.rsplit("#", 1))
    return ParquetSink(target)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the stored rows, row count, sink type, and the target's error message, if any."""

    rows: DataFrame
    row_count: int
    sink: str
    target_failure: str | None


def overwrite_with_fallback(df: DataFrame, target: Sink, fallback: Sink) -> LoadResult:
    """Write ``df`` to ``target``, or to ``fallback`` if that write fails, and count the stored rows.

    Spark evaluates lazily, so a write failure may actually be a read failure. The input is then
    checked with a no-op write: if that also fails, the error is raised and the fallback is untouched.
    """
    sink, failure_reason = target, None
    try:
        stored_df = target.replace(df)
    except (PySparkException, Py4JJavaError) as error:
        df.write.save(format="noop", mode="overwrite")
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        sink, failure_reason = fallback, cause.strip().partition("\n")[0]
        log.warning(
            "Cannot write the %s target, saving as %s instead: %s",
            target.kind,
            fallback.kind,
            failure_reason,
        )
        stored_df = fallback.replace(df)
    return LoadResult(stored_df, sink.count(stored_df), sink.kind, failure_reason)
