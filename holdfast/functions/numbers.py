"""Numeric parsing and missing-value handling: null, NaN and infinity are all normalized to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A plain cast would also accept "410.0d", "0x1p3" and "nan", so strings are validated first.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_or_null(number: str) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and turns infinities into NaN, so number is evaluated only once.
    return expr(f"nanvl(({number}) % double('inf'), double(NULL))")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string such as ``-1.5``, ``.75`` or ``1.25e3``, returning null for anything else."""
    return finite_or_null(
        f"IF({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def int_or_null(number: str) -> Column:
    """Cast a double to an int, returning null if it has a fractional part or is out of range."""
    return expr(f"IF({number} = rint({number}), try_cast({number} AS int), NULL)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0 or either input is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def safe_corr(x: str, y: str) -> Column:
    """Return a group's Pearson correlation, or null where Spark's ``corr`` would fail on a constant column."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return expr(
        f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def round_to_cents(amount: str) -> Column:
    """Round a monetary amount to two decimal places using half-up rounding."""
    return expr(f"round({amount}, 2)")
