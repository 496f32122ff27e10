"""Helpers for comparing Spark results with DuckDB SQL results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _describe_fields(actual.schema) == _describe_fields(expected.schema)
    assert actual.num_rows == expected.num_rows
    mismatches = [
        (got, wanted)
        for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected))
        if not _is_close(got, wanted)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _describe_fields(fields) -> list[tuple]:
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(dtype: pa.DataType):
    if pa.types.is_list(dtype):
        return [_type_name(dtype.value_type)]
    return _describe_fields(dtype) if pa.types.is_struct(dtype) else str(dtype)


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, dict) and isinstance(wanted, dict):
        return all(_is_close(got[name], wanted[name]) for name in wanted)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False
