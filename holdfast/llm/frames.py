"""DataFrame helpers shared by the corpus operators.

Operators compute on narrow tables and join only the results back to the documents. A result table
is broadcast if its estimated size is within the broadcast threshold. Otherwise it is shuffled, and
adaptive query execution splits skewed partitions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from holdfast.llm.arrays import find_runs
from holdfast.operators.joins import BROADCAST_CONFIG_KEY
from holdfast.session import new_scratch_dir

# Default broadcast threshold, kept low because tasks also hold full document texts in memory.
MAX_BROADCAST_BYTES = 48 * 2**20


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared storage whose row count and size are computed lazily."""

    rows: DataFrame

    @property
    def count(self) -> int:
        """The number of rows."""
        return self._measures[0]

    @property
    def size(self) -> int:
        """The estimated in-memory size in bytes."""
        return self._measures[1] or 0

    @cached_property
    def _measures(self) -> Row:
        return self.rows.agg(
            F.count("*"),
            F.sum(_estimate_bytes(struct(*self.rows.columns), self.rows.schema)),
        ).first()

    @property
    def lookup(self) -> DataFrame:
        """The rows with a join hint: broadcast if within the size threshold, otherwise sort-merge."""
        threshold = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES)
            )
        )
        return (
            broadcast(self.rows) if self.size <= threshold else self.rows.hint("merge")
        )


def materialize(df: DataFrame, name: str) -> MaterializedTable:
    """Write ``df`` to shared storage as zstd-compressed Parquet, so it survives executor loss."""
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return MaterializedTable(df.sparkSession.read.schema(df.schema).parquet(path))


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            2 * word_size,
        )
    if isinstance(dtype, ArrayType):
        return coalesce(
            aggregate(
                value,
                3 * word_size,
                lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
            ),
            word_size,
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value), lit(0))
    return word_size


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_temp_column(df: DataFrame, expression: Column) -> tuple[DataFrame, str]:
    """Add an expensive ``expression`` as a uniquely named column that the optimizer cannot inline into filters."""
    temp_col = unique_column_name(df, "computed")
    return df.select("*", explode(array(expression)).alias(temp_col)), temp_col


def join_as_struct(
    df: DataFrame, table: MaterializedTable, **keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``table`` on null-safe ``keys``, adding its row as a uniquely named struct (null if unmatched)."""
    struct_col = unique_column_name(df, "attached")
    key_col = unique_column_name(df, "wanted")
    keyed_df = df.withColumn(
        key_col, struct(*(value.alias(column) for column, value in keys.items()))
    )
    conditions = [
        col(key_col)[column].eqNullSafe(col(struct_col)[column]) for column in keys
    ]
    return (
        keyed_df.join(
            table.lookup.select(struct("*").alias(struct_col)), conditions, "left"
        ).drop(key_col),
        struct_col,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, one call processes thousands of small groups. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = find_runs(table[key].to_numpy())[0][-1]
            if last_group_start:
                yield from func(table.slice(0, last_group_start))
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield from func(pa.Table.from_batches(pending_batches))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
