"""Helpers that split wide projections to keep generated code under the JIT method size limit.

Whole-stage codegen fuses consecutive projections into one Java method, and the JVM does not
JIT-compile methods with more than 8,000 bytes of bytecode. Parsing, feature derivation and scoring
together easily exceed that limit, and then run three to five times slower.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from holdfast.functions.expressions import array_literal

EXPRESSIONS_PER_PROJECTION = 24
# Above this many columns, Spark skips whole-stage codegen and splits the generated code itself.
MAX_FUSED_COLUMNS = 100


def new_step(df: DataFrame) -> DataFrame:
    """Make codegen start a new method for subsequent operations. Rows are unchanged; no data is moved or copied."""
    return df.selectExpr("*", "explode(array(0)) AS step_marker").drop("step_marker")


def with_columns_batched(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add new columns from a name-to-SQL mapping in batches, one generated method per batch."""
    batch_size = (
        EXPRESSIONS_PER_PROJECTION
        if len(columns) <= MAX_FUSED_COLUMNS
        else len(columns)
    )
    for batch in batched(columns.items(), batch_size):
        df = new_step(df).selectExpr("*", *(f"{sql} AS {name}" for name, sql in batch))
    return df


def chunk_array_elements(elements: Iterable[str]) -> list[str]:
    """Split SQL element expressions into array expressions that each fit in one projection."""
    return [
        f"array({', '.join(chunk)})"
        for chunk in batched(elements, EXPRESSIONS_PER_PROJECTION)
    ]


def with_long_array(df: DataFrame, output_col: str, chunks: Sequence[str]) -> DataFrame:
    """Add an array of doubles by concatenating the SQL arrays in ``chunks``, each built in its own generated method."""
    chunk_cols = [f"{output_col}_part_{index}" for index in range(len(chunks))]
    for chunk_col, chunk in zip(chunk_cols, chunks):
        df = new_step(df).selectExpr("*", f"{chunk} AS {chunk_col}")
    array_sql = (
        f"concat({', '.join(chunk_cols)})" if chunks else array_literal([], "double")
    )
    return df.selectExpr("*", f"{array_sql} AS {output_col}").drop(*chunk_cols)
