"""Lifetime value assumptions, fixed-threshold value bands and percentile-based segments."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from holdfast.functions.expressions import literal, sql_literals, lookup

# Expected total tenure in months: for known contract types, for any other contract type, and for
# sources with no contract data.
EXPECTED_TENURE = {"Month-to-month": 18, "One year": 36, "Two year": 60}
OTHER_CONTRACT_TENURE = 24
DEFAULT_TENURE = 36

# Inclusive lower bounds of the fixed value bands.
HIGH_VALUE_THRESHOLD = 3000
MEDIUM_VALUE_THRESHOLD = 1000
VALUE_LEVELS = LOW_VALUE, MEDIUM_VALUE, HIGH_VALUE = (
    "Low Value",
    "Medium Value",
    "High Value",
)


def expected_tenure(contract: str = "contract") -> Column:
    """Return the expected total tenure in months for the contract type."""
    return lookup(contract, EXPECTED_TENURE, OTHER_CONTRACT_TENURE)


def contract_type(contract: str = "contract") -> Column:
    """Return the contract type if it is in ``EXPECTED_TENURE``, otherwise ``other``."""
    return expr(
        f"IF({contract} IN ({sql_literals(EXPECTED_TENURE)}), {contract}, 'other')"
    )


def value_band(amount: str) -> Column:
    """Bucket an amount by fixed thresholds, for responses that must not depend on other customers."""
    return expr(f"""CASE WHEN {amount} >= {HIGH_VALUE_THRESHOLD} THEN '{HIGH_VALUE}'
                 WHEN {amount} >= {MEDIUM_VALUE_THRESHOLD} THEN '{MEDIUM_VALUE}'
                 WHEN {amount} IS NOT NULL THEN '{LOW_VALUE}' END""")


def value_segment(
    amount: str, low_cutoff: float | None, high_cutoff: float | None
) -> Column:
    """Bucket an amount by two percentiles of the customer base. Each cutoff is an inclusive upper bound."""
    return expr(f"""CASE WHEN {amount} <= {literal(low_cutoff)} THEN '{LOW_VALUE}'
                 WHEN {amount} <= {literal(high_cutoff)} THEN '{MEDIUM_VALUE}'
                 WHEN {amount} > {literal(high_cutoff)} THEN '{HIGH_VALUE}' END""")
