"""Range bucketing and global row numbering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from holdfast.functions.expressions import array_literal, literal_at_index
from holdfast.session import materialize


def with_range_slices(df: DataFrame, column: str) -> DataFrame:
    """Bucket a double column into ascending ranges, numbered in ``slice_no``, without shuffling rows.

    Approximate percentiles define about two evenly sized ranges per shuffle partition, which get the even
    slice numbers. Each odd slice holds the rows equal to one boundary, which isolates heavily skewed values.
    """
    depth = (
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1
    ).bit_length()
    fractions = [step / 2**depth for step in range(1, 2**depth)]
    bounds_sql = f"percentile_approx({column}, {array_literal(fractions, 'double')}, {8 * 2**depth})"
    bounds = df.selectExpr(bounds_sql).first()[0] or fractions
    value = col(column)
    slice_no = col("slice_no")
    sliced = df.withColumn("slice_no", lit(0))
    for half_width in (2**level for level in reversed(range(depth))):
        is_above = value > literal_at_index(
            "slice_no", bounds[half_width - 1 :: 2 * half_width], "double"
        )
        sliced = sliced.withColumn("slice_no", 2 * slice_no + is_above.cast("int"))
    is_boundary = value.eqNullSafe(
        literal_at_index("slice_no", [*bounds, None], "double")
    )
    return sliced.withColumn("slice_no", 2 * slice_no + is_boundary.cast("int"))


def with_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str, start: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, globally ordered by ``order_by``.

    Rows are numbered within each range partition, then offset using the partition row counts. Range
    boundaries are sampled, so the partitions are materialized to keep the counts and rows consistent.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .withColumn("slice_no", spark_partition_id())
        .sortWithinPartitions(*order_by)
    )
    indexed = materialize(
        sorted_df.withColumn("sequence_no", monotonically_increasing_id()), "ranks"
    )
    offsets = {}
    for slice_no, min_id, size in sorted(
        indexed.groupBy("slice_no").agg(F.min("sequence_no"), count("*")).collect()
    ):
        offsets[slice_no] = start - min_id
        start += size
    offset = literal_at_index(
        "slice_no",
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)],
        "bigint",
    )
    return indexed.withColumn(output_col, col("sequence_no") + offset).drop(
        "slice_no", "sequence_no"
    )
