"""Backtesting of deployed models against the current customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.functions.value import contract_type
from holdfast.models.ensemble import ChurnModel
from holdfast.models.ltv import LtvTreeModel, with_value_features
from holdfast.operators.cleaning import get_labeled_customers
from holdfast.operators.evaluation import (
    CONFUSION,
    classification_report,
    explode_slices,
    regression_errors,
)
from holdfast.operators.features import with_features
from holdfast.operators.lifetime_value import HAS_LTV_INPUTS


def backtest_churn(customers: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute the confusion matrix, precision, recall and ROC AUC on labeled customers, overall and by tenure group."""
    scored_df = model.score(with_features(get_labeled_customers(customers)))
    slices_df = explode_slices(scored_df, expr("coalesce(tenure_group, 'other')"))
    return classification_report(slices_df, ["slice"]).select(
        "slice", *CONFUSION, "precision", "recall", "roc_auc"
    )


def backtest_ltv(customers: DataFrame, model: LtvTreeModel) -> DataFrame:
    """Compute regression errors against the formula-derived target, overall and by contract type."""
    features = with_value_features(
        customers.filter(HAS_LTV_INPUTS), [*model.features, model.target]
    )
    predictions_df = features.select(
        "contract",
        col(model.target).alias("actual"),
        model.estimate().alias("predicted"),
    )
    return regression_errors(explode_slices(predictions_df, contract_type()), ["slice"])
