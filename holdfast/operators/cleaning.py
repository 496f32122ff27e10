"""Type casting for customer records. Missing values are not imputed here."""

from pyspark.sql import DataFrame

from holdfast.functions.numbers import parse_decimal, finite_or_null, int_or_null
from holdfast.functions.risk import churn_label
from holdfast.schema import NUMERIC_ATTRIBUTES, INTEGER_ATTRIBUTES


def clean_customers(records: DataFrame) -> DataFrame:
    """Cast the four numeric attributes to their target types from string or numeric columns.

    Unparseable, NaN and infinite values become null, as do counts that are not valid integers.
    """
    dtypes = dict(records.dtypes)
    cols_to_cast = [name for name in NUMERIC_ATTRIBUTES if dtypes[name] != "int"]
    numeric_exprs = {
        name: parse_decimal(name) if dtypes[name] == "string" else finite_or_null(name)
        for name in cols_to_cast
    }
    integer_exprs = {
        name: int_or_null(name) for name in cols_to_cast if name in INTEGER_ATTRIBUTES
    }
    return records.withColumns(numeric_exprs).withColumns(integer_exprs)


def get_labeled_customers(customers: DataFrame) -> DataFrame:
    """Return customers with a known outcome, adding ``label`` (1 for churned, 0 for retained)."""
    return customers.filter("churn IN ('Yes', 'No')").withColumn("label", churn_label())
