"""Shared streaming utilities: the file source, deduplication, trigger configuration and an idempotent sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import default_settings
from holdfast.sources import files

# Deduplication state never expires, because a duplicate may arrive at any time. RocksDB keeps the state on disk
# instead of the heap, and changelog checkpointing writes only the changes from each micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    Without an ``interval`` such as "1 minute", the query stops after processing all available files. Each
    micro-batch reads at most ``files_per_increment`` files, which limits reprocessing after a restart.
    """

    interval: str | None = None
    files_per_increment: int = 5000


CATCH_UP_TRIGGER = TriggerConfig()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger_config: TriggerConfig,
    file_format: str = "parquet",
) -> DataFrame:
    """Read existing and newly arriving files at ``path`` as a streaming DataFrame."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_increment)
    )
    # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_file(spark, files.require_exists(spark, path)):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.load(path)


def first_deliveries(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` over the lifetime of the stream.

    Spark's streaming deduplication shuffles all rows for a key to one task. To limit skew, a first pass
    salted with the input partition ID reduces each key to at most one row per input partition.
    """
    salted_df = stream.withColumn("salt", spark_partition_id())
    return salted_df.dropDuplicates([key, "salt"]).drop("salt").dropDuplicates([key])


def start(
    stream: DataFrame,
    process_micro_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query with ``process_micro_batch`` as its sink. The last micro-batch may be replayed after a restart."""
    spark = stream.sparkSession
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    # State store partitions are never coalesced, so default to one per core unless the session sets the count.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, _STATE_STORE_SETTINGS | shuffle_settings):
        return (
            writer.foreachBatch(process_micro_batch).trigger(**trigger_options).start()
        )


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table partitioned by micro-batch ID. A replayed micro-batch overwrites its own partition."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        df.write.parquet(f"{self.path}/increment={micro_batch_id}", mode="overwrite")

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Read all micro-batches, or those with an ID below ``before``. The result is empty if none were written."""
        return self.with_increments(schema, before).drop("increment")

    def with_increments(self, schema: str, before: int | None = None) -> DataFrame:
        """Read the same rows as :meth:`read`, keeping the micro-batch ID in the ``increment`` column."""
        reader = self.spark.read.schema(f"{schema}, increment bigint")
        df = (
            reader.parquet(self.path)
            if files.exists(self.spark, self.path)
            else reader.parquet()
        )
        return df if before is None else df.filter(f"increment < {before}")
