"""Combine churn risk and lifetime value to measure value at risk and prioritize customers for retention.

``scored`` DataFrames must contain an unrounded ``probability`` and a ``total_ltv`` column.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.functions.expressions import literal
from holdfast.functions.risk import RISK_LEVELS, is_not_churned, risk_level
from holdfast.functions.value import VALUE_LEVELS
from holdfast.operators.lifetime_value import (
    HAS_LTV_INPUTS,
    SEGMENT_QUANTILES,
    with_lifetime_value,
)
from holdfast.operators.quantiles import SortedColumns, exact_quantiles
from holdfast.operators.ranking import with_global_row_number
from holdfast.session import materialize, create_literal_df

PRIORITY_SHARE = 0.01
VALUE_AT_RISK = "probability * total_ltv"


def filter_retainable_customers(customers: DataFrame) -> DataFrame:
    """Return customers who have not churned and whose lifetime value can be computed."""
    return customers.filter(is_not_churned()).filter(HAS_LTV_INPUTS)


def risk_value_cells(scored: DataFrame) -> DataFrame:
    """Aggregate customer count, LTV and value at risk for all nine combinations of risk level and ``ltv_segment``."""
    customers = scored.withColumn("risk_level", risk_level()).selectExpr(
        "risk_level",
        "ltv_segment",
        "1L AS customers",
        "total_ltv AS ltv_sum",
        f"{VALUE_AT_RISK} AS value_at_risk",
    )
    empty_cells = create_literal_df(
        scored.sparkSession,
        [
            (risk, segment, 0, 0.0, 0.0)
            for risk in RISK_LEVELS
            for segment in VALUE_LEVELS
        ],
        "risk_level string, ltv_segment string, customers bigint, ltv_sum double, value_at_risk double",
    )
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in ("customers", "ltv_sum", "value_at_risk")
    )
    return (
        customers.union(empty_cells.coalesce(1))
        .groupBy("risk_level", "ltv_segment")
        .agg(*sum_exprs)
    )


def build_priority_list(scored: DataFrame, share: float = PRIORITY_SHARE) -> DataFrame:
    """Return the top ``share`` of customers by value at risk, with a 1-based ``priority``.

    The result grows with the customer base, so a single-task top-k would not scale. The exact cutoff
    is computed first, and only the customers at or above it are ranked, in parallel.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    columns = ("probability", "total_ltv", "value_at_risk")
    candidates = materialize(
        scored.withColumn("value_at_risk", expr(VALUE_AT_RISK)).select(
            "customer_id", *columns
        ),
        "candidates",
    )
    sorted_columns = SortedColumns(candidates, ["value_at_risk"])
    candidate_count = sorted_columns.count("value_at_risk")
    target_count = math.ceil(candidate_count * Fraction(str(share)))
    if target_count:
        (cutoff,) = sorted_columns.locate(
            [("value_at_risk", candidate_count - target_count)]
        ).values()
        candidates = candidates.filter(f"value_at_risk >= {literal(cutoff.low)}")
    ranked = with_global_row_number(
        candidates, "priority", desc("value_at_risk"), "customer_id"
    )
    return ranked.filter(f"priority <= {target_count}").select(
        "customer_id", "priority", *columns
    )


def select_retention_candidates(customers: DataFrame) -> DataFrame:
    """Return the id and ``total_ltv`` of retainable customers above the low-segment cutoff of all customers."""
    customers_with_ltv = with_lifetime_value(customers)
    (low_cutoff,) = exact_quantiles(
        customers_with_ltv, "total_ltv", SEGMENT_QUANTILES[:1]
    )
    return (
        filter_retainable_customers(customers_with_ltv)
        .filter(f"total_ltv > {literal(low_cutoff)}")
        .select("customer_id", "total_ltv")
    )
