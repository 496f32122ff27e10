"""Parsing of customer records from CSV files that each have their own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from holdfast.functions.csv_text import (
    NULL_TOKENS,
    split_fields,
    unless_null_token,
    unquoted,
)
from holdfast.functions.expressions import evaluate_once, sql_literals
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.features import FLAG_RULES, with_features
from holdfast.operators.joins import lookup_join
from holdfast.operators.projection import new_step
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.session import materialize

# Each line is classified as a record, empty, or malformed for one of three reasons.
RECORD, EMPTY = "record", "empty"
NO_HEADER = "no readable header"
BROKEN_QUOTING = "broken quoting"
SURPLUS_FIELDS = "more fields than the header"
# Columns reported for malformed lines in addition to file_id and line_no. Both are null for valid records.
MALFORMED_COLUMNS = ("line", "reason")
_IS_MALFORMED = f"line_kind NOT IN ({sql_literals([RECORD, EMPTY])})"


class CustomerFiles:
    """Parser for numbered lines from any number of CSV files, using each file's own header.

    Parsing is distributed, so a large file is never shuffled into a single task. With
    ``loose_headers``, case and underscores in header names are ignored, so ``MonthlyCharges``
    maps to ``monthly_charges``.
    """

    def __init__(
        self,
        lines: DataFrame,
        loose_headers: bool = False,
        null_tokens: Sequence[str] = NULL_TOKENS,
    ):
        self._null_tokens = null_tokens
        self._headers = materialize(_header_names(lines, loose_headers), "headers")
        column_positions_df = self._headers.selectExpr(
            "file_id",
            "array_size(names) AS header_columns",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in CUSTOMER_COLUMNS
            ),
        )
        line_kind = F.expr(f"""CASE WHEN line = '' THEN '{EMPTY}'
                     WHEN header_columns IS NULL THEN '{NO_HEADER}'
                     WHEN fields IS NULL THEN '{BROKEN_QUOTING}'
                     WHEN size(fields) > header_columns THEN '{SURPLUS_FIELDS}'
                     ELSE '{RECORD}' END""")
        self._lines = (
            lookup_join(
                lines.filter("line_no > 0"), column_positions_df, "file_id", "left"
            )
            .withColumn("fields", evaluate_once(split_fields("line")))
            .withColumn("line_kind", line_kind)
        )

    def records(self) -> DataFrame:
        """Return one typed row per well-formed line. Missing columns and missing trailing fields are null.

        The ``in_header`` struct indicates which customer columns are present in the source file's header.
        """
        return self._parsed(f"line_kind = '{RECORD}'")

    def parsed_lines(self) -> DataFrame:
        """Return the :meth:`records` and malformed lines from a single pass, for :func:`split_malformed_lines`."""
        error_exprs = (
            f"IF({_IS_MALFORMED}, line, NULL) AS line",
            f"nullif(line_kind, '{RECORD}') AS reason",
        )
        return self._parsed("line != ''", *error_exprs)

    def audit(self) -> DataFrame:
        """Return schema and data quality metrics for every file, including header-only files."""
        is_record = f"line_kind = '{RECORD}'"
        null_count_sql = " + ".join(
            f"int({name}_at >= 0 AND {name} IS NULL)" for name in CUSTOMER_COLUMNS
        )
        metric_exprs = {
            "records": f"count_if({is_record})",
            "empty_lines": f"count_if(line_kind = '{EMPTY}')",
            "malformed_lines": f"count_if({_IS_MALFORMED})",
            "missing_values": f"sum(IF({is_record}, {null_count_sql}, 0))",
            "churned": f"count_if({is_record} AND churn = 'Yes')",
            "retained": f"count_if({is_record} AND churn = 'No')",
        }
        metrics_df = (
            self._typed(self._lines)
            .groupBy("file_id")
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
        )
        expected_cols_sql = f"array({sql_literals(CUSTOMER_COLUMNS)})"
        return self._headers.join(metrics_df, "file_id", "left").selectExpr(
            "file_id",
            "array_size(names) AS header_columns",
            f"sort_array(array_except({expected_cols_sql}, names)) AS absent_columns",
            f"sort_array(array_except(names, {expected_cols_sql})) AS unknown_columns",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_exprs),
        )

    def _parsed(self, condition: str, *extra_exprs: str) -> DataFrame:
        in_header_sql = ", ".join(
            f"{name}_at >= 0 AS {name}" for name in CUSTOMER_COLUMNS
        )
        typed_df = self._typed(self._lines.filter(condition))
        return typed_df.selectExpr(
            "file_id",
            "line_no",
            *CUSTOMER_COLUMNS,
            f"struct({in_header_sql}) AS in_header",
            *extra_exprs,
        )

    def _typed(self, lines: DataFrame) -> DataFrame:
        string_fields_df = (
            lines.selectExpr(
                "*", *(f"get(fields, {name}_at) AS {name}" for name in CUSTOMER_COLUMNS)
            )
            .withColumns({name: unquoted(name) for name in CUSTOMER_COLUMNS})
            .transform(new_step)
            .withColumns(
                {
                    name: unless_null_token(name, self._null_tokens)
                    for name in CUSTOMER_COLUMNS
                }
            )
        )
        return new_step(clean_customers(string_fields_df))


def split_malformed_lines(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize parsed lines, or a DataFrame derived from them, and return valid records and raw malformed lines.

    All lines are read eagerly, so unreadable input fails the job before it overwrites any output.
    """
    materialized_df = materialize(parsed_df, "parsed-lines")
    malformed_df = materialized_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", *MALFORMED_COLUMNS
    )
    return (
        materialized_df.filter("reason IS NULL").drop(*MALFORMED_COLUMNS),
        malformed_df,
    )


def _header_names(lines: DataFrame, loose_headers: bool) -> DataFrame:
    """Parse each file's column names, stripping quotes and surrounding spaces."""
    headers_df = lines.filter("line_no = 0").select(
        "file_id", split_fields("nullif(line, '')").alias("names")
    )
    stripped_name_sql = (
        """trim(replace(regexp_replace(name, r'\\A"|"\\z', ''), '""', '"'))"""
    )
    headers_df = headers_df.withColumn(
        "names", F.expr(f"transform(names, name -> {stripped_name_sql})")
    )
    if not loose_headers:
        return headers_df
    name_mapping_sql = sql_literals(
        text for name in CUSTOMER_COLUMNS for text in (name.replace("_", ""), name)
    )
    canonical_name_sql = f"coalesce(try_element_at(map({name_mapping_sql}), lower(replace(name, '_'))), name)"
    return headers_df.withColumn(
        "names", F.expr(f"transform(names, name -> {canonical_name_sql})")
    )


def header_has_columns(*columns: str) -> Column:
    """Return a predicate that is true when the header of a record's source file contains all ``columns``."""
    return F.expr(" AND ".join(f"in_header.{name}" for name in columns))


def with_file_features(records: DataFrame) -> DataFrame:
    """Add derived features to parsed records. A flag is null if the source file lacks a required column."""
    flag_exprs = {
        flag: when(header_has_columns(*required_cols), col(flag))
        for flag, (_, required_cols) in FLAG_RULES.items()
    }
    return with_features(records).withColumns(flag_exprs)
