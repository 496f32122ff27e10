"""Feature engineering: the eight features derived from customer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import sql_literals
from holdfast.schema import SERVICES

# Inclusive upper bound of each tenure group, in months; the first group starts at month 0.
TENURE_GROUPS = {"0-6m": 6, "6-12m": 12, "12-24m": 24, "24-48m": 48, "48-72m": 72}
LONG_TERM_THRESHOLD_MONTHS = 24
# Values that indicate an active service.
ACTIVE_SERVICE_VALUES = ("Yes", "DSL", "Fiber optic")

# Maps each flag to its SQL condition and required input columns.
FLAG_RULES = {
    "is_long_term": (f"tenure > {LONG_TERM_THRESHOLD_MONTHS}", ("tenure",)),
    "has_premium_support": (
        "online_security = 'Yes' AND tech_support = 'Yes'",
        ("online_security", "tech_support"),
    ),
    "is_autopay": ("payment_method RLIKE '(?i)automatic'", ("payment_method",)),
    "has_streaming": (
        "streaming_tv = 'Yes' OR streaming_movies = 'Yes'",
        ("streaming_tv", "streaming_movies"),
    ),
}

_TENURE_CASES = " ".join(
    f"WHEN tenure <= {max_months} THEN '{group}'"
    for group, max_months in TENURE_GROUPS.items()
)
_FEATURES = {
    "avg_monthly_charge": "IF(tenure > 0, total_charges / tenure, monthly_charges)",
    "charge_tenure_ratio": "IF(tenure > 0, monthly_charges / tenure, monthly_charges)",
    "tenure_group": f"CASE WHEN tenure < 0 THEN NULL {_TENURE_CASES} END",
    "total_services": " + ".join(
        f"IF({name} IN ({sql_literals(ACTIVE_SERVICE_VALUES)}), 1, 0)"
        for name in SERVICES
    ),
    **{flag: f"IF({condition}, 1, 0)" for flag, (condition, _) in FLAG_RULES.items()},
}
DERIVED_FEATURES = tuple(_FEATURES)


def with_features(records: DataFrame) -> DataFrame:
    """Add the derived features to cleaned records.

    A null ``total_charges`` means nothing has been billed yet and is set to 0. No other nulls are
    imputed: ratios based on a null charge are null, as is ``tenure_group`` for a tenure outside 0 to 72.
    Flags and the service count are never null.
    """
    imputed = records.withColumn("total_charges", expr("coalesce(total_charges, 0D)"))
    return imputed.withColumns({name: expr(sql) for name, sql in _FEATURES.items()})
