"""Helpers for building SQL expressions from fitted values."""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

Scalar = str | int | float | None

_NEEDS_NO_ESCAPING = re.compile(r"[A-Za-z0-9 _()/.-]*")


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Doubles keep full precision, and strings are safe from SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _NEEDS_NO_ESCAPING.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def array_literal(values: Iterable[Scalar], element_type: str) -> str:
    """Format values as a SQL array literal, cast so that even an empty array has ``element_type``."""
    return f"CAST(array({sql_literals(values)}) AS array<{element_type}>)"


def lookup(
    key: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> Column:
    """Look up ``key`` in a small static mapping, falling back to ``default``."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return expr(f"CASE {key} {cases} ELSE {literal(default)} END")


def literal_at_index(index: str, values: Iterable[Scalar], element_type: str) -> Column:
    """Return the literal at the 0-based ``index`` of ``values``, cast to the SQL type ``element_type``."""
    return expr(f"{array_literal(values, element_type)}[{index}]")


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once by preventing Spark from inlining it into downstream filters and projections."""
    return explode(array(expression))
