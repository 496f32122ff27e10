"""DuckDB SQL fragments shared by multiple queries.

Each rule is implemented as simply as possible and shares only column names with the Spark code, so
that a bug in one is not repeated in the other. Each function returns a SQL expression or subquery.
"""

from holdfast.schema import (
    ATTRIBUTES,
    CATEGORICAL_FEATURES,
    CUSTOMER_COLUMNS,
    FLAGS,
    MEASURES,
    SERVICES,
    TEXT_ATTRIBUTES,
)

EXPECTED_TENURE = "CASE contract WHEN 'Month-to-month' THEN 18 WHEN 'One year' THEN 36 WHEN 'Two year' THEN 60 ELSE 24 END"
CONTRACT_TYPE = "CASE WHEN contract IN ('Month-to-month', 'One year', 'Two year') THEN contract ELSE 'other' END"


def parse_double(expr: str) -> str:
    """Parse the string expression ``expr`` as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_int(expr: str) -> str:
    """Parse the string expression ``expr`` as an integer, or null if invalid."""
    return f"CASE WHEN {parse_double(expr)} = floor({parse_double(expr)}) THEN try_cast({parse_double(expr)} AS INTEGER) END"


def risk_level(probability: str = "p") -> str:
    """Map a churn probability to a risk level."""
    return f"""CASE WHEN {probability} >= 0.7 THEN 'High Risk' WHEN {probability} >= 0.4 THEN 'Medium Risk'
                    WHEN {probability} < 0.4 THEN 'Low Risk' END"""


def value_band(amount: str = "v") -> str:
    """Map an amount to a value band using fixed thresholds."""
    return f"""CASE WHEN {amount} >= 3000 THEN 'High Value' WHEN {amount} >= 1000 THEN 'Medium Value'
                    WHEN {amount} < 1000 THEN 'Low Value' END"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def clean_charges(export: str) -> str:
    """Convert both charge columns of a billing export to finite numbers or null."""
    return f"""(SELECT * REPLACE (CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
                                  {parse_double("total_charges")} AS total_charges) FROM {export})"""


def with_features(records: str) -> str:
    """Add the derived feature columns."""
    service_count = " + ".join(
        f"coalesce({name} IN ('Yes', 'DSL', 'Fiber optic'), false)::INTEGER"
        for name in SERVICES
    )
    return f"""(
        SELECT *,
            CASE WHEN tenure > 0 THEN total_charges / tenure ELSE monthly_charges END AS avg_monthly_charge,
            CASE WHEN tenure > 0 THEN monthly_charges / tenure ELSE monthly_charges END AS charge_tenure_ratio,
            CASE WHEN tenure BETWEEN 0 AND 6 THEN '0-6m' WHEN tenure BETWEEN 7 AND 12 THEN '6-12m'
                 WHEN tenure BETWEEN 13 AND 24 THEN '12-24m' WHEN tenure BETWEEN 25 AND 48 THEN '24-48m'
                 WHEN tenure BETWEEN 49 AND 72 THEN '48-72m' END AS tenure_group,
            {service_count} AS total_services,
            coalesce(tenure > 24, false)::INTEGER AS is_long_term,
            coalesce(online_security = 'Yes' AND tech_support = 'Yes', false)::INTEGER AS has_premium_support,
            coalesce(contains(lower(payment_method), 'automatic'), false)::INTEGER AS is_autopay,
            coalesce(streaming_tv = 'Yes' OR streaming_movies = 'Yes', false)::INTEGER AS has_streaming
        FROM (SELECT * REPLACE (coalesce(total_charges, 0) AS total_charges) FROM {records}))"""


def model_inputs(features: str, key: str, zero_when: str = "false") -> str:
    """Return one row per record and saved churn model term, with the term's scaled ``input``."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN coalesce({name}, fill_value)"
        for name in (*MEASURES, *FLAGS)
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN CASE WHEN {name} IS NULL THEN fill_value WHEN {name} = category THEN 1 ELSE 0 END"
        for name in CATEGORICAL_FEATURES
    )
    unscaled = f"CASE WHEN {zero_when} THEN 0 ELSE CASE feature WHEN 'intercept' THEN 1 {numeric_cases} {categorical_cases} ELSE 0 END END"
    return f"""(
        SELECT {key}, term_no, feature, category, weight, ({unscaled} - center) / spread AS input
        FROM (SELECT *, unnest((SELECT list(churn_model) FROM churn_model), recursive := true) FROM {features}))"""


def with_churn_probability(records: str, key: str, zero_when: str = "false") -> str:
    """Add the derived features and the saved churn model's predicted probability ``p``."""
    return f"""(
        WITH to_score AS MATERIALIZED {with_features(records)}
        SELECT * FROM to_score JOIN (
            SELECT {key}, 1 / (1 + exp(-sum(weight * input ORDER BY term_no))) AS p
            FROM {model_inputs("to_score", key, zero_when)} GROUP BY ALL
        ) USING ({key}))"""


def with_ltv_estimate(records: str, key: str) -> str:
    """Add the saved LTV model's prediction ``v``."""
    feature_cols = ("tenure", "monthly_charges", "total_charges", "senior_citizen")
    feature_value = (
        "CASE feature "
        + " ".join(f"WHEN '{name}' THEN coalesce({name}, 0)" for name in feature_cols)
        + " END"
    )
    return f"""(
        WITH RECURSIVE to_value AS MATERIALIZED {records},
        walk AS (
            SELECT {key}, {", ".join(feature_cols)}, unnest((SELECT list(DISTINCT tree_no) FROM ltv_model)) AS tree_no,
                   1::BIGINT AS node_no
            FROM to_value
            UNION ALL
            SELECT {key}, {", ".join(feature_cols)}, tree_no, 2 * node_no + ({feature_value} > threshold)::INTEGER
            FROM walk JOIN ltv_model USING (tree_no, node_no) WHERE feature IN {feature_cols})
        SELECT * FROM to_value JOIN (
            SELECT {key}, sum(leaf_value ORDER BY tree_no) AS v
            FROM walk JOIN ltv_model USING (tree_no, node_no) WHERE feature NOT IN {feature_cols} GROUP BY ALL
        ) USING ({key}))"""


def with_total_ltv(customers: str) -> str:
    """Add each customer's ``total_ltv``."""
    total_ltv = f"CASE WHEN tenure IS NOT NULL THEN round(monthly_charges * greatest(tenure, {EXPECTED_TENURE}), 2) END"
    return f"(SELECT *, {total_ltv} AS total_ltv FROM {customers})"


def with_ltv_segment(customers: str) -> str:
    """Add ``total_ltv``, its percentiles ``p20`` and ``p80``, and ``ltv_segment``."""
    return f"""(
        SELECT *, CASE WHEN total_ltv <= p20 THEN 'Low Value' WHEN total_ltv <= p80 THEN 'Medium Value'
                       WHEN total_ltv > p80 THEN 'High Value' END AS ltv_segment
        FROM (SELECT *, round(quantile_cont(total_ltv, 0.2) OVER (), 6) AS p20,
                        round(quantile_cont(total_ltv, 0.8) OVER (), 6) AS p80 FROM {with_total_ltv(customers)}))"""


def unpivot(relation: str, columns: tuple[str, ...], data_type: str = "VARCHAR") -> str:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, keeping the original columns."""
    values = ", ".join(f"{name}::{data_type}" for name in columns)
    return f"(SELECT *, unnest({list(columns)}) AS column_name, unnest([{values}]) AS value FROM {relation})"


def evaluate_scores(scores: str, group_keys: str) -> str:
    """Compute the confusion matrix, classification metrics and ROC AUC per group from ``label`` and ``p``."""
    return f"""(
        SELECT * EXCLUDE (rank_sum), tp + fn AS positives, tn + fp AS negatives,
               {safe_divide("tp + tn", "tn + fp + fn + tp")} AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision",
               {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1,
               (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
        FROM (
            SELECT {group_keys}, sum(label * mid_rank) AS rank_sum,
                   count(*) FILTER (label = 0 AND p <= 0.5) AS tn, count(*) FILTER (label = 0 AND p > 0.5) AS fp,
                   count(*) FILTER (label = 1 AND p <= 0.5) AS fn, count(*) FILTER (label = 1 AND p > 0.5) AS tp
            FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p)
                            + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2 AS mid_rank FROM {scores})
            GROUP BY {group_keys}))"""


def _field_is_invalid(name: str) -> str:
    if name in TEXT_ATTRIBUTES:
        return f"{name} IS NULL"
    is_valid = (
        "senior_citizen IN (0, 1)"
        if name == "senior_citizen"
        else f"isfinite({name}) AND {name} >= 0"
    )
    return f"({is_valid}) IS NOT TRUE"


def _extract_file_column(name: str) -> str:
    expr = f"fields[list_position(names, '{name}')]"
    if name in ("senior_citizen", "tenure"):
        return parse_int(expr)
    if name in ("monthly_charges", "total_charges"):
        return parse_double(expr)
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN {expr} END"


CUSTOMER_COLUMN_LIST = ", ".join(CUSTOMER_COLUMNS)
CHURN_PREDICTION_COLUMNS = f"(p > 0.5)::INTEGER AS churn_prediction, round(p, 4) AS churn_probability, {risk_level()} AS risk_level"
FAILED_FIELDS = "list_filter([{}], lambda name: name IS NOT NULL)".format(
    ", ".join(
        f"CASE WHEN {_field_is_invalid(name)} THEN '{name}' END" for name in ATTRIBUTES
    )
)

SUBSCRIBERS = clean_charges("subscribers")
LABELLED = f"(SELECT *, (churn = 'Yes')::INTEGER AS label FROM {SUBSCRIBERS} WHERE churn IN ('Yes', 'No'))"
LTV_ELIGIBLE = f"(SELECT * FROM {SUBSCRIBERS} WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL)"
REQUESTS = f"(SELECT *, {FAILED_FIELDS} AS failed_fields FROM (SELECT DISTINCT * FROM score_requests))"
VALID_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE len(failed_fields) = 0)"
SCORED_REQUESTS = with_churn_probability(VALID_REQUESTS, "request_id")

LATEST_UPDATES = f"""(
    SELECT * FROM {clean_charges("subscriber_updates")} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, update_id DESC) = 1)"""
MERGED_CUSTOMERS = f"""(
    SELECT {CUSTOMER_COLUMN_LIST}, update_id FROM {LATEST_UPDATES}
    UNION ALL
    SELECT {CUSTOMER_COLUMN_LIST}, NULL FROM {SUBSCRIBERS} ANTI JOIN subscriber_updates USING (customer_id))"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*),'
FILE_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD})+') THEN list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD}', 1),
            lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        ) END AS fields FROM extract_lines),
    headers AS (
        SELECT file_id, list_transform(fields, lambda name: trim(name, ' ')) AS names FROM split WHERE line_no = 0)
    SELECT file_id, line_no, names,
           CASE WHEN line_no = 0 THEN 'header' WHEN line = '' THEN 'empty'
                WHEN len(fields) <= len(names) THEN 'record' ELSE 'malformed' END AS kind,
           {", ".join(f"{_extract_file_column(name)} AS {name}" for name in CUSTOMER_COLUMNS)}
    FROM split JOIN headers USING (file_id))"""
FILE_RECORDS = f"(SELECT * FROM {FILE_LINES} WHERE kind = 'record')"
