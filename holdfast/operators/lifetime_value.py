"""Formula-based customer lifetime value (LTV), with segmentation and reports."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import evaluate_once, literal, sql_literals
from holdfast.functions.numbers import round_to_cents
from holdfast.functions.risk import churn_label
from holdfast.functions.value import (
    DEFAULT_TENURE,
    VALUE_LEVELS,
    contract_type,
    expected_tenure,
    value_segment,
)
from holdfast.operators.customer_files import header_has_columns
from holdfast.operators.profiling import SKETCH_ACCURACY
from holdfast.operators.quantiles import SortedColumns, exact_quantiles
from holdfast.session import create_literal_df

# The bottom and top 20% of customers form the low and high value segments.
SEGMENT_QUANTILES = (0.2, 0.8)
LTV_COLUMNS = ("historical_ltv", "predicted_ltv", "total_ltv")
# Columns required to compute LTV. All others are optional.
LTV_INPUT_COLUMNS = ("customer_id", "tenure", "monthly_charges")
HAS_LTV_INPUTS = "tenure IS NOT NULL AND monthly_charges IS NOT NULL"

Cutoffs = tuple[float | None, float | None]


def with_lifetime_value(customers: DataFrame, rounded: bool = True) -> DataFrame:
    """Add historical, predicted and total LTV: the monthly charge times the elapsed and remaining tenure.

    The default expected tenure applies where ``in_header`` shows that the source has no contract column.
    Null inputs propagate to the values derived from them.
    """
    expected_months = expected_tenure()
    if "in_header" in customers.columns:
        expected_months = when(
            header_has_columns("contract"), expected_months
        ).otherwise(DEFAULT_TENURE)
    remaining_months = (
        "IF(tenure >= expected_total_tenure, 0, bigint(expected_total_tenure) - tenure)"
    )
    ltv_df = (
        customers.withColumn("expected_total_tenure", expected_months)
        .selectExpr(
            "*",
            "monthly_charges * tenure AS historical_ltv",
            f"{remaining_months} AS remaining_tenure",
        )
        .selectExpr("*", "monthly_charges * remaining_tenure AS predicted_ltv")
        .selectExpr("*", "historical_ltv + predicted_ltv AS total_ltv")
    )
    return (
        ltv_df.withColumns({name: round_to_cents(name) for name in LTV_COLUMNS})
        if rounded
        else ltv_df
    )


def file_lifetime_values(records: DataFrame) -> DataFrame:
    """Compute LTV for file records, using the default tenure for files without a contract column."""
    return with_lifetime_value(records).select(
        "file_id", "line_no", "customer_id", "expected_total_tenure", *LTV_COLUMNS
    )


def segment_cuts(valued: DataFrame, column: str = "total_ltv") -> Cutoffs:
    """Return the exact percentile cutoffs between the three LTV segments, raising an error if they are equal."""
    return _distinct_cutoffs(*exact_quantiles(valued, column, SEGMENT_QUANTILES))


def approximate_segment_cuts(valued: DataFrame, column: str = "total_ltv") -> Cutoffs:
    """Approximate the segment cutoffs in a single scan with ``percentile_approx``."""
    cutoffs = valued.selectExpr(
        f"percentile_approx({column}, array({sql_literals(SEGMENT_QUANTILES)}), {SKETCH_ACCURACY})"
    )
    return tuple(cutoffs.first()[0] or (None, None))


def with_segments(
    valued: DataFrame, cutoffs: Cutoffs | None = None, column: str = "total_ltv"
) -> DataFrame:
    """Add ``ltv_segment`` using ``cutoffs``, which default to the exact percentiles of ``valued``."""
    return valued.withColumn(
        "ltv_segment", value_segment(column, *(cutoffs or segment_cuts(valued, column)))
    )


def segment_summary(
    valued: DataFrame, cutoffs: Cutoffs, column: str = "total_ltv"
) -> DataFrame:
    """Return the customer count, mean LTV, upper bound and churn rate for each of the three segments."""
    segment_structs = ", ".join(
        f"""struct('{level}' AS ltv_segment,
                   count_if(ltv_segment = '{level}') AS customers,
                   avg(IF(ltv_segment = '{level}', {column}, NULL)) AS avg_ltv,
                   double({literal(bound)}) AS upper_bound,
                   avg(IF(ltv_segment = '{level}', label, NULL)) AS churn_rate)"""
        for level, bound in zip(VALUE_LEVELS, (*cutoffs, None))
    )
    segmented = with_segments(valued, cutoffs, column).withColumn(
        "label", churn_label()
    )
    return segmented.selectExpr(f"array({segment_structs}) AS segments").selectExpr(
        "inline(segments)"
    )


def averages_by_contract(customers: DataFrame) -> DataFrame:
    """Compute mean tenure and mean historical, predicted and total LTV per contract type, plus an ``all`` row."""
    ltv_df = with_lifetime_value(
        customers.filter(HAS_LTV_INPUTS), rounded=False
    ).withColumn("kind", contract_type())
    averages = ltv_df.rollup("kind").agg(
        expr(
            "IF(grouping(kind) = 0, max(expected_total_tenure), NULL) AS expected_tenure"
        ),
        expr("count(*) AS customers"),
        *(expr(f"avg({name}) AS avg_{name}") for name in ("tenure", *LTV_COLUMNS)),
    )
    return averages.selectExpr("coalesce(kind, 'all') AS contract_type", "*").drop(
        "kind"
    )


def value_histogram(valued: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Count customers per non-empty ``total_ltv`` bin and segment; ``cutoffs`` default to the exact percentiles.

    Binning uses integer cents so that a value exactly on a bin edge always falls in the upper bin.
    """
    order_stats = SortedColumns(valued, ["total_ltv"])
    count = order_stats.count("total_ltv")
    if not count:
        schema = "bin bigint, ltv_segment string, bin_low double, bin_high double, customers bigint"
        return create_literal_df(valued.sparkSession, [], schema)
    *percentiles, lower_quartile, upper_quartile = order_stats.quantiles(
        [*SEGMENT_QUANTILES, 0.25, 0.75]
    )["total_ltv"]
    low, high = order_stats.extremes("total_ltv")
    num_bins = _bin_count(count, high - low, upper_quartile - lower_quartile)

    low_cents, high_cents = (round(Fraction(amount) * 100) for amount in (low, high))
    cents_type = (
        "bigint"
        if 2 * max(-low_cents, high_cents) * num_bins < 2**63
        else "decimal(38, 0)"
    )
    offset_cents = (
        f"(CAST(rint(total_ltv * 100) AS {cents_type}) - {literal(low_cents)})"
    )
    bin_number = expr(
        f"least({offset_cents} * {num_bins} DIV {high_cents - low_cents}, {num_bins - 1}) AS bin"
    )
    bin_edge = f"{literal(low)} + {literal(high - low)} * ({{}}) / {num_bins}".format

    ltv_df = valued.select(evaluate_once(col("total_ltv")).alias("total_ltv")).dropna()
    counts = (
        with_segments(ltv_df, cutoffs or _distinct_cutoffs(*percentiles))
        .groupBy(bin_number, "ltv_segment")
        .count()
    )
    return counts.selectExpr(
        "bin",
        "ltv_segment",
        f"{bin_edge('bin')} AS bin_low",
        f"{bin_edge('bin + 1')} AS bin_high",
        "count AS customers",
    )


def _bin_count(count: int, value_range: float, interquartile_range: float) -> int:
    """Return the larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule."""
    sturges = (count - 1).bit_length() + 1
    if not interquartile_range:
        return sturges
    return max(
        sturges, math.ceil(value_range * math.cbrt(count) / (2 * interquartile_range))
    )


def _distinct_cutoffs(low: float | None, high: float | None) -> Cutoffs:
    if low is not None and low == high:
        raise UnusableDataError(
            f"Cannot form value segments: the 20th and 80th percentiles are both {low}"
        )
    return low, high
