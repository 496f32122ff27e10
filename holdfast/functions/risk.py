"""Column expressions for churn labels, predictions and risk levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint

from holdfast.functions.expressions import lookup

# The decision threshold is exclusive; risk level thresholds are inclusive lower bounds.
DECISION_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.4
RISK_LEVELS = HIGH_RISK, MEDIUM_RISK, LOW_RISK = (
    "High Risk",
    "Medium Risk",
    "Low Risk",
)

PROBABILITY_DECIMALS = 4
PROBABILITY_SCALE = 10**PROBABILITY_DECIMALS


def churn_label(churn: str = "churn") -> Column:
    """Encode exact matches of ``Yes`` as 1 and ``No`` as 0, and anything else as null."""
    return lookup(churn, {"Yes": 1, "No": 0})


def is_not_churned(churn: str = "churn") -> Column:
    """Return true unless the customer is known to have churned."""
    return expr(f"{churn} IS DISTINCT FROM 'Yes'")


def churn_prediction(probability: str = "probability") -> Column:
    """Return 1 if the churn probability exceeds the decision threshold, or 0 if it does not."""
    return expr(f"int({probability} > {DECISION_THRESHOLD}D)")


def risk_level(probability: str = "probability") -> Column:
    """Map an unrounded probability to its risk level."""
    return expr(f"""CASE WHEN {probability} >= {HIGH_RISK_THRESHOLD}D THEN '{HIGH_RISK}'
                 WHEN {probability} >= {MEDIUM_RISK_THRESHOLD}D THEN '{MEDIUM_RISK}'
                 WHEN {probability} IS NOT NULL THEN '{LOW_RISK}' END""")


def round_probability(probability: str = "probability") -> Column:
    """Round a probability to the precision used in responses."""
    return F.round(probability, PROBABILITY_DECIMALS)


def to_fixed_point(rounded_probability: Column) -> Column:
    """Convert a rounded probability to a fixed-point integer, so sums are exact and order-independent."""
    return rint(rounded_probability * PROBABILITY_SCALE).cast("bigint")


def churn_response_columns(probability: str = "probability") -> list[Column]:
    """Return the prediction, probability and risk level response columns, all null if the probability is null."""
    return [
        churn_prediction(probability).alias("churn_prediction"),
        round_probability(probability).alias("churn_probability"),
        risk_level(probability).alias("risk_level"),
    ]
