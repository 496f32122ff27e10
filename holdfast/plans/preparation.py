"""Jobs that preprocess a customer table into model inputs, end to end or one step at a time."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import churn_label
from holdfast.models.preparation import Encoding, Preparation
from holdfast.models.store import load_preparation, save_preparation
from holdfast.operators import scaling
from holdfast.operators.cleaning import clean_customers, get_labeled_customers
from holdfast.operators.encoding import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    one_hot_encode,
    with_dummy_names,
)
from holdfast.operators.features import with_features
from holdfast.operators.imputation import impute_missing, fit_imputations
from holdfast.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    SEED,
    SPLITS,
    TEST_SHARE,
    validate_split,
    side_summary,
    with_sides,
)
from holdfast.operators.validation import filter_valid_records
from holdfast.schema import MEASURES, REQUESTS_SCHEMA, UPDATES_SCHEMA
from holdfast.session import run_concurrently
from holdfast.sources.reports import collect_report_rows, write_report
from holdfast.sources.tables import read_customers, read_table, save_table

# The rows used to fit the imputation values, vocabulary and scaler. "train" avoids leakage from the test set.
FitOn = Literal["all", "train"]


@dataclass(frozen=True)
class TrainingData:
    """Features of labeled customers, with ``label`` and ``side`` columns, and the fitted ``Preparation``."""

    customers: DataFrame
    preparation: Preparation

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
        fit_on: FitOn = "all",
        preparation: Preparation | None = None,
    ) -> "TrainingData":
        """Derive features, make a stratified train/test split, and fit a ``preparation`` unless one is given."""
        features = with_features(get_labeled_customers(customers))
        assign_splits = partial(with_sides, features, test_share, seed)
        if preparation or fit_on == "train":
            splits = assign_splits()
            return cls(splits, preparation or Preparation.fit(splits.filter(IS_TRAIN)))
        return cls(
            *run_concurrently(
                customers.sparkSession,
                assign_splits,
                partial(Preparation.fit, features),
            )
        )

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.customers.filter(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test set used for model evaluation."""
        return self.customers.filter(IS_TEST)


def prepare(
    spark: SparkSession,
    customers: str,
    output: str,
    encoding: Encoding = "onehot",
    scaled: bool = True,
    fit_on: FitOn = "all",
    saved_preparation: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> TrainingData:
    """Build imputed, encoded and scaled train and test sets from a customer table.

    Writes ``sets``, partitioned by ``side``, with id, label and one column per model input, and the
    fitted ``preparation.json`` and ``vocabulary``. Set ``saved_preparation`` to a previous run's output
    to apply it without refitting. ``report.json`` lists the input columns and summarizes both splits.
    """
    customers_df = read_customers(spark, customers)
    preparation = (
        load_preparation(spark, saved_preparation) if saved_preparation else None
    )
    data = TrainingData.of(customers_df, test_share, seed, fit_on, preparation)
    save_preparation(spark, data.preparation, output)
    passthrough_columns = ("customer_id", "label", "side")
    prepared = data.preparation.design_table(
        data.customers, passthrough_columns, encoding, scaled
    )
    stored = _write_splits(prepared, f"{output}/sets")
    input_columns = [
        name for name in prepared.columns if name not in passthrough_columns
    ]
    missing_counts = with_features(customers_df).selectExpr(
        "count(*) - count_if(churn IN ('Yes', 'No'))", "count_if(tenure_group IS NULL)"
    )
    split_stats, (unlabeled_count, ungrouped_count) = run_concurrently(
        spark, lambda: collect_report_rows(side_summary(stored)), missing_counts.first
    )
    write_report(
        spark,
        output,
        rows_without_label=unlabeled_count,
        rows_without_tenure_group=ungrouped_count,
        sides=split_stats,
        inputs=input_columns,
    )
    return data


def prepare_updates(
    spark: SparkSession, updates: str, saved_preparation: str, output: str
) -> DataFrame:
    """Transform deduplicated updates into model inputs using the output of ``prepare``, without refitting.

    Writes ``prepared``, and returns the same rows with the active one-hot features listed by name.
    """
    preparation = load_preparation(spark, saved_preparation)
    passthrough_columns = ("update_id", "customer_id", "label")
    deduplicated = read_table(spark, updates, UPDATES_SCHEMA).dropDuplicates(
        ["update_id"]
    )
    features = with_features(clean_customers(deduplicated)).withColumn(
        "label", churn_label()
    )
    save_table(
        preparation.design_table(features, passthrough_columns), f"{output}/prepared"
    )
    return preparation.named_inputs(features, passthrough_columns)


def impute(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """Impute missing customer attributes. The id and the churn outcome are never imputed.

    Writes ``customers``; ``report.json`` contains each column's fill value and imputed count.
    """
    customers_df = read_customers(spark, customers)
    imputations = fit_imputations(customers_df)
    imputed = save_table(
        impute_missing(customers_df, imputations), f"{output}/customers"
    )
    write_report(
        spark,
        output,
        fills={name: asdict(imputation) for name, imputation in imputations.items()},
    )
    return imputed


def split(
    spark: SparkSession,
    customers: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split labeled customers into exact-size train and test sets, stratified by churn label.

    Writes ``sides``, partitioned by ``side``.
    """
    labeled = get_labeled_customers(read_customers(spark, customers))
    return _write_splits(with_sides(labeled, test_share, seed), f"{output}/sides")


def review_split(
    spark: SparkSession, customers: str, sides: str, output: str
) -> DataFrame:
    """Validate that the stored splits are disjoint and complete, and report the size and churn rate of each.

    Writes ``side_summary``.
    """
    splits = read_table(spark, sides, "customer_id string, label int, side string")
    validate_split(get_labeled_customers(read_customers(spark, customers)), splits)
    return save_table(side_summary(splits), f"{output}/side_summary")


def fit_scaler(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """Fit the mean and scale used to standardize each measure.

    Writes ``scaler``.
    """
    scaler = scaling.fit_scaler(with_features(read_customers(spark, customers)))
    return save_table(scaler.coalesce(1), f"{output}/scaler")


def scale_updates(
    spark: SparkSession, updates: str, scaler: str, output: str
) -> DataFrame:
    """Standardize the measures of each distinct update with a saved scaler, without refitting.

    Writes ``scaled``.
    """
    features = with_features(
        clean_customers(read_table(spark, updates, UPDATES_SCHEMA))
    )
    scaled = scaling.standardize(
        features, read_table(spark, scaler, scaling.SCALER_SCHEMA)
    )
    return save_table(
        scaled.select("update_id", "customer_id", *MEASURES).distinct(),
        f"{output}/scaled",
    )


def fit_vocabulary(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """Build the vocabulary of categorical values and their counts, which determines the one-hot columns.

    Writes ``vocabulary``.
    """
    vocabulary = Vocabulary.fit(with_features(read_customers(spark, customers)))
    return save_table(
        with_dummy_names(vocabulary.table).hint("rebalance"), f"{output}/vocabulary"
    )


def encode_requests(
    spark: SparkSession, requests: str, vocabulary: str, output: str
) -> DataFrame:
    """One-hot encode each distinct valid request with a saved vocabulary.

    Writes ``encoded``.
    """
    features = with_features(
        filter_valid_records(read_table(spark, requests, REQUESTS_SCHEMA))
    )
    encoded = one_hot_encode(
        features, Vocabulary(read_table(spark, vocabulary, VOCABULARY_SCHEMA))
    )
    return save_table(
        encoded.select("request_id", "width", "ones").distinct(), f"{output}/encoded"
    )


def _write_splits(df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by ``side``. One write per split avoids the sort that ``partitionBy`` triggers."""
    writes = (
        partial(
            save_table, df.filter(df.side == name).drop("side"), f"{path}/side={name}"
        )
        for name in SPLITS
    )
    run_concurrently(df.sparkSession, *writes)
    return df.sparkSession.read.schema(df.schema).parquet(path)
