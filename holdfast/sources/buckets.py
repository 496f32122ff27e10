"""Read and write Parquet directories bucketed by a join key, so joins on that key avoid shuffling them.

Spark only gets bucketing metadata from its catalog, so the directory is registered as an
external table just long enough to write it or resolve a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` as Parquet with one file per bucket."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=files.qualify_path(df.sparkSession, path),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read data written by :func:`write_bucketed`. The key and bucket count must match the write."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
