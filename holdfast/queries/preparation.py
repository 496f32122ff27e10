"""Feature engineering, imputation, encoding, scaling and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import get_labeled_customers
from holdfast.operators.customer_files import with_file_features
from holdfast.operators.encoding import label_encode
from holdfast.operators.features import DERIVED_FEATURES
from holdfast.operators.splitting import validate_split, side_summary, with_sides
from holdfast.plans import preparation
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import path
from holdfast.schema import CATEGORICAL_FEATURES, FLAGS, MEASURES, TEXT_ATTRIBUTES
from holdfast.session import new_scratch_dir

_FEATURES = sql.with_features(sql.SUBSCRIBERS)
_MODE_TEMPLATE = "(SELECT {0} FROM customers WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
_IMPUTED_TEXT_COLUMNS = ", ".join(
    f"coalesce({name}, {_MODE_TEMPLATE.format(name)}) AS {name}"
    for name in TEXT_ATTRIBUTES
)
_LABEL_ENCODED_COLUMNS = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan'))::INTEGER - 1 AS {name}"
    for name in CATEGORICAL_FEATURES
)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets and return their rows, with active dummy variables listed by name."""
    prepared = preparation.prepare(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "prepare")
    )
    return prepared.preparation.named_inputs(
        prepared.customers, ["customer_id", "label", "side"]
    )


def prepare_train_side_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both splits, fitting the imputer, vocabulary and scaler on the train split only to avoid leakage."""
    prepared = preparation.prepare(
        spark,
        path(data_dir, "subscribers"),
        new_scratch_dir(spark, "prepare"),
        fit_on="train",
    )
    return prepared.preparation.named_inputs(
        prepared.customers, ["customer_id", "label", "side"]
    )


def prepare_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each update into model inputs using saved preprocessing state fitted on labeled customers."""
    output_dir = new_scratch_dir(spark, "prepare-updates")
    preparation.prepare(spark, path(data_dir, "subscribers"), f"{output_dir}/training")
    return preparation.prepare_updates(
        spark,
        path(data_dir, "subscriber_updates"),
        f"{output_dir}/training",
        output_dir,
    )


_IMPUTE_AND_SCALE_TEMPLATE = """(coalesce({0}, (SELECT median({0}) FROM customers)) - (SELECT avg({0}) FROM filled))
    / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM filled) AS {0}"""
_IMPUTED_MEASURES = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in MEASURES
)
_DUMMY_NAME_TEMPLATE = """CASE WHEN {0} IN (SELECT {0} FROM customers) AND {0} > (SELECT min({0}) FROM customers)
    THEN '{0}_' || {0} END"""
PREPARED_UPDATES_SQL = f"""
    WITH customers AS MATERIALIZED {sql.with_features(sql.LABELLED)},
    filled AS MATERIALIZED (SELECT {_IMPUTED_MEASURES} FROM customers)
    SELECT DISTINCT update_id, customer_id, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label,
           {", ".join(map(_IMPUTE_AND_SCALE_TEMPLATE.format, MEASURES))}, {", ".join(FLAGS)},
           list_sort(list_filter(
               [{", ".join(map(_DUMMY_NAME_TEMPLATE.format, TEXT_ATTRIBUTES))}, 'tenure_group_' || nullif(tenure_group, '0-6m')],
               lambda name: name IS NOT NULL)) AS dummies
    FROM (SELECT * REPLACE ({_IMPUTED_TEXT_COLUMNS}) FROM {sql.with_features(sql.clean_charges("subscriber_updates"))})"""


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attribute values in the customer export."""
    return preparation.impute(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "impute")
    )


IMPUTED_CUSTOMERS_SQL = f"""
    WITH customers AS {sql.SUBSCRIBERS}
    SELECT * REPLACE (
        coalesce(senior_citizen, median(senior_citizen) OVER ()) AS senior_citizen,
        coalesce(tenure, median(tenure) OVER ()) AS tenure,
        coalesce(monthly_charges, median(monthly_charges) OVER ()) AS monthly_charges,
        coalesce(total_charges, 0) AS total_charges,
        {_IMPUTED_TEXT_COLUMNS})
    FROM customers"""


def prepare_label_encoded_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets with label encoding instead of one-hot encoding, and return the saved rows."""
    output_dir = new_scratch_dir(spark, "prepare-codes")
    preparation.prepare(
        spark, path(data_dir, "subscribers"), output_dir, encoding="label"
    )
    return spark.read.parquet(f"{output_dir}/sets")


_STANDARDIZE_TEMPLATE = (
    "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}"
)
# Omits the `side` column because the train/test assignment is random.
LABEL_ENCODED_INPUTS_SQL = f"""
    WITH customers AS {sql.with_features(sql.LABELLED)}
    SELECT customer_id, label, {", ".join(map(_STANDARDIZE_TEMPLATE.format, MEASURES))}, {", ".join(FLAGS)}, {_LABEL_ENCODED_COLUMNS}
    FROM (SELECT * REPLACE ({_IMPUTED_MEASURES}, {_IMPUTED_TEXT_COLUMNS}) FROM customers)"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight account features used by the churn models."""
    return data_folder.load_subscriber_features(spark, data_dir).select(
        "customer_id", "total_charges", *DERIVED_FEATURES
    )


CUSTOMER_FEATURES_SQL = (
    f"SELECT customer_id, total_charges, {', '.join(DERIVED_FEATURES)} FROM {_FEATURES}"
)


def features_from_partial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive service features from CSV files with differing schemas; a flag is null if a source column is missing."""
    features = with_file_features(
        data_folder.load_customer_files(spark, data_dir).records()
    )
    return features.select(
        "file_id",
        "line_no",
        "customer_id",
        "total_services",
        "has_premium_support",
        "has_streaming",
        "is_autopay",
    )


FILE_FEATURES_SQL = f"""
    SELECT file_id, line_no, customer_id, total_services,
           CASE WHEN list_has_all(names, ['online_security', 'tech_support']) THEN has_premium_support END
               AS has_premium_support,
           CASE WHEN list_has_all(names, ['streaming_tv', 'streaming_movies']) THEN has_streaming END AS has_streaming,
           CASE WHEN list_contains(names, 'payment_method') THEN is_autopay END AS is_autopay
    FROM {sql.with_features(sql.FILE_RECORDS)}"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the category vocabulary that defines the one-hot columns."""
    return preparation.fit_vocabulary(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "vocabulary")
    )


VOCABULARY_SQL = f"""
    WITH cells AS {sql.unpivot(_FEATURES, CATEGORICAL_FEATURES)},
    entries AS (
        SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS place,
               count(*) AS customers
        FROM cells WHERE value IS NOT NULL AND column_name != 'tenure_group' GROUP BY column_name, value
        UNION ALL
        SELECT 'tenure_group', name, place,
               (SELECT count(*) FROM cells WHERE column_name = 'tenure_group' AND value = name)
        FROM (VALUES ('0-6m', 0), ('6-12m', 1), ('12-24m', 2), ('24-48m', 3), ('48-72m', 4)) tenure_groups(name, place))
    SELECT column_name, value, place::INTEGER AS "position", customers,
           CASE WHEN place > 0 THEN column_name || '_' || value END AS dummy_name
    FROM entries"""


def one_hot_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode valid requests using the saved vocabulary fitted on the customer table."""
    output_dir = new_scratch_dir(spark, "one-hot")
    preparation.fit_vocabulary(spark, path(data_dir, "subscribers"), output_dir)
    return preparation.encode_requests(
        spark, path(data_dir, "score_requests"), f"{output_dir}/vocabulary", output_dir
    )


ONE_HOT_REQUESTS_SQL = f"""
    WITH dummies AS (
        SELECT column_name, value,
               row_number() OVER (ORDER BY list_position({list(CATEGORICAL_FEATURES)}, column_name), "position") - 1 AS number
        FROM ({VOCABULARY_SQL}) WHERE "position" > 0)
    SELECT request_id, (SELECT count(*) FROM dummies)::INTEGER AS width,
           coalesce(list(number::INTEGER ORDER BY number) FILTER (number IS NOT NULL), []) AS ones
    FROM {sql.unpivot(sql.with_features(sql.VALID_REQUESTS), CATEGORICAL_FEATURES)} LEFT JOIN dummies USING (column_name, value)
    GROUP BY request_id"""


def label_encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode each customer's categorical features as integers."""
    return label_encode(
        data_folder.load_subscriber_features(spark, data_dir).select(
            "customer_id", *CATEGORICAL_FEATURES
        )
    )


LABEL_CODES_SQL = f"SELECT customer_id, {_LABEL_ENCODED_COLUMNS} FROM {_FEATURES}"


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, and return the mean and scale of each numeric feature."""
    return preparation.fit_scaler(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "scaler")
    )


SCALER_SQL = f"""
    SELECT column_name AS measure, count(value) AS present, avg(value) AS mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM {sql.unpivot(_FEATURES, MEASURES, "DOUBLE")} GROUP BY column_name"""


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each update's numeric features using the saved scaler fitted on the customer table."""
    output_dir = new_scratch_dir(spark, "scale")
    preparation.fit_scaler(spark, path(data_dir, "subscribers"), output_dir)
    return preparation.scale_updates(
        spark, path(data_dir, "subscriber_updates"), f"{output_dir}/scaler", output_dir
    )


SCALED_UPDATES_SQL = f"""
    SELECT update_id, customer_id,
           {", ".join(f"max((value - mean) / scale) FILTER (measure = '{name}') AS {name}" for name in MEASURES)}
    FROM {sql.unpivot(sql.with_features(sql.clean_charges("subscriber_updates")), MEASURES, "DOUBLE")}
    JOIN ({SCALER_SQL}) ON measure = column_name GROUP BY update_id, customer_id"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled customer to train or test in an exact 80/20 split stratified by churn."""
    split_df = preparation.split(
        spark, path(data_dir, "subscribers"), new_scratch_dir(spark, "split")
    )
    return split_df.select("customer_id", "label", "side")


def split_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the train and test splits are disjoint and complete, and return their sizes and churn rates."""
    labeled_df = get_labeled_customers(data_folder.load_subscribers(spark, data_dir))
    split_df = with_sides(labeled_df)
    validate_split(labeled_df, split_df)
    return side_summary(split_df)


SPLIT_SIZES_SQL = f"""
    WITH sizes AS (
        SELECT count(*) AS n, sum(label)::BIGINT AS m, count(*) - (count(*) + 4) // 5 AS t FROM {sql.LABELLED}),
    shares AS (SELECT *, m * t // n + (m * t % n > (n - m) * t % n)::INTEGER AS trained FROM sizes)
    SELECT *, churners / nullif(customers, 0) AS churn_rate
    FROM (SELECT 'train' AS side, t AS customers, trained AS churners FROM shares
          UNION ALL SELECT 'test', n - t, m - trained FROM shares)"""
