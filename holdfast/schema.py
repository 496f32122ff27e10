"""Customer column types, column groups, and the schemas of all input tables."""

from collections.abc import Mapping

SERVICES = (
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

ATTRIBUTE_TYPES = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    **dict.fromkeys(SERVICES, "string"),
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "double",
}
RECORD_TYPES = {"customer_id": "string", **ATTRIBUTE_TYPES}
CUSTOMER_TYPES = {**RECORD_TYPES, "churn": "string"}

ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
TEXT_ATTRIBUTES = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == "string"
)
NUMERIC_ATTRIBUTES = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type != "string"
)
INTEGER_ATTRIBUTES = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == "int"
)
CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)

# Feature preprocessing: measures are scaled, flags pass through, categorical features are encoded.
MEASURES = (
    *NUMERIC_ATTRIBUTES,
    "avg_monthly_charge",
    "charge_tenure_ratio",
    "total_services",
)
FLAGS = ("is_long_term", "has_premium_support", "is_autopay", "has_streaming")
NUMERIC_FEATURES = (*MEASURES, *FLAGS)
CATEGORICAL_FEATURES = (*TEXT_ATTRIBUTES, "tenure_group")

# Ordered by increasing complexity; ties in model selection go to the simpler model.
MODEL_NAMES = LOGISTIC, FOREST, BOOSTED = ("logistic", "forest", "boosted")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# The billing system exports total_charges as a string, blank for accounts that were never billed.
BILLING_EXPORT_SCHEMA = to_ddl({**CUSTOMER_TYPES, "total_charges": "string"})
UPDATES_SCHEMA = f"update_id bigint, exported_at timestamp, received_at timestamp, {BILLING_EXPORT_SCHEMA}"
FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
REQUESTS_SCHEMA = f"request_id bigint, caller string, sent_at timestamp, received_at timestamp, {to_ddl(RECORD_TYPES)}"
BATCHES_SCHEMA = f"batch_id bigint, caller string, received_at timestamp, customers array<struct<{to_ddl(RECORD_TYPES)}>>"
API_CALLS_SCHEMA = "call_id bigint, received_at timestamp, endpoint string, body string"
CHURN_HOLDOUT_SCHEMA = "run_id bigint, model_name string, customer_id string, churned int, probability double"
LTV_HOLDOUT_SCHEMA = (
    "run_id bigint, customer_id string, actual double, predicted double"
)
MODEL_TERMS_SCHEMA = "term_no bigint, feature string, category string, weight double, center double, spread double, fill_value double"
MODEL_NODES_SCHEMA = "tree_no bigint, node_no bigint, feature string, threshold double, leaf_value double"
