"""Evaluation metrics for past training runs and backtests of the serving models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.store import load_ltv_model
from holdfast.operators import evaluation
from holdfast.operators.backtesting import backtest_churn, backtest_ltv
from holdfast.plans.evaluation import report_runs
from holdfast.queries import data_folder
from holdfast.queries import shared_sql as sql
from holdfast.queries.data_folder import load_holdout_scores, path
from holdfast.schema import LTV_HOLDOUT_SCHEMA
from holdfast.session import new_scratch_dir
from holdfast.sources.tables import read_table

_RUN_MODEL_KEYS = ("run_id", "model_name")
_SCORES = """(SELECT run_id, model_name, churned AS label, probability AS p
              FROM churn_holdout WHERE churned IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1)"""
_MODEL_METRICS = sql.evaluate_scores(_SCORES, "run_id, model_name")
_MODEL_TIE_BREAK_ORDER = "coalesce(list_position(['logistic', 'forest', 'boosted'], model_name), 4), model_name"


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run and model."""
    return evaluation.confusion_metrics(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )


CLASSIFICATION_METRICS_SQL = f"""
    SELECT run_id, model_name, tn, fp, fn, tp, accuracy, "precision", recall, f1 FROM {_MODEL_METRICS}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and model."""
    report = evaluation.classification_report(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )
    return report.select(*_RUN_MODEL_KEYS, "positives", "negatives", "roc_auc")


ROC_AUC_SQL = (
    f"SELECT run_id, model_name, positives, negatives, roc_auc FROM {_MODEL_METRICS}"
)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per run and model in a single scan, for test sets too large to rank."""
    return evaluation.approximate_roc_auc(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per run for each of recall, F1 and ROC AUC."""
    report = evaluation.classification_report(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )
    return evaluation.select_best_models(
        report, ["run_id"], ["recall", "f1", "roc_auc"]
    )


BEST_MODELS_SQL = f"""
    SELECT run_id, column_name AS metric, model_name, value AS score
    FROM {sql.unpivot(_MODEL_METRICS, ("recall", "f1", "roc_auc"), "DOUBLE")} WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, column_name ORDER BY value DESC, {_MODEL_TIE_BREAK_ORDER}) = 1"""


def write_training_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's model comparison as JSON and return the saved reports."""
    reports = report_runs(
        spark, path(data_dir, "churn_holdout"), new_scratch_dir(spark, "run-reports")
    )
    metric_columns = (
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
        "confusion_matrix",
    )
    return reports.select(
        *_RUN_MODEL_KEYS, *metric_columns, "recall_rank", "created_at"
    )


# All report columns except the created_at timestamp.
RUN_REPORT_FIGURES_SQL = f"""
    SELECT run_id, model_name, accuracy, "precision", recall, f1 AS f1_score, roc_auc,
           [[tn, fp], [fn, tp]] AS confusion_matrix,
           (row_number() OVER (PARTITION BY run_id ORDER BY recall DESC, {_MODEL_TIE_BREAK_ORDER}))::INTEGER AS recall_rank
    FROM {_MODEL_METRICS}"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared of the LTV predictions per run."""
    predictions = evaluation.filter_valid_estimates(
        read_table(spark, path(data_dir, "ltv_holdout"), LTV_HOLDOUT_SCHEMA)
    )
    return evaluation.regression_report(predictions, ["run_id"])


REGRESSION_METRICS_SQL = """
    SELECT run_id, count(*) AS customers, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN bool_and(miss = 0)::DOUBLE
                ELSE 1 - sum(miss * miss) / sum(pow(actual - mean, 2)) END AS r2
    FROM (SELECT *, predicted - actual AS miss, avg(actual) OVER (PARTITION BY run_id) AS mean
          FROM ltv_holdout WHERE isfinite(actual) AND isfinite(predicted))
    GROUP BY run_id"""


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TP, FP, FN, precision and recall at each decision threshold, per run and model."""
    return evaluation.threshold_sweep(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )


THRESHOLD_TRADEOFF_SQL = f"""
    SELECT *, {sql.safe_divide("tp", "tp + fp")} AS "precision", {sql.safe_divide("tp", "tp + fn")} AS recall
    FROM (SELECT run_id, model_name, pct::INTEGER AS threshold_pct,
                 count(*) FILTER (label = 1 AND p > pct / 100) AS tp,
                 count(*) FILTER (label = 0 AND p > pct / 100) AS fp,
                 count(*) FILTER (label = 1 AND p <= pct / 100) AS fn
          FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM {_SCORES}) GROUP BY run_id, model_name, pct)"""


def risk_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn count and rate for each risk level, per run and model."""
    return evaluation.outcomes_by_risk_level(
        load_holdout_scores(spark, data_dir), _RUN_MODEL_KEYS
    )


RISK_LEVEL_OUTCOMES_SQL = f"""
    SELECT run_id, model_name, risk_level, count(*) FILTER (inside) AS customers,
           count(*) FILTER (inside AND label = 1) AS churners,
           avg(label) FILTER (inside) AS churn_rate, avg(p) FILTER (inside) AS mean_probability
    FROM (SELECT *, risk_level = {sql.risk_level()} AS inside
          FROM (SELECT *, unnest(['High Risk', 'Medium Risk', 'Low Risk']) AS risk_level FROM {_SCORES}))
    GROUP BY ALL"""


def backtest_saved_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the serving churn model against current labels, overall and by tenure group."""
    return backtest_churn(
        data_folder.load_subscribers(spark, data_dir),
        data_folder.churn_model(spark, data_dir),
    )


_TENURE_SLICES = f"""(SELECT label, p, unnest(['all', coalesce(tenure_group, 'other')]) AS slice
                      FROM {sql.with_churn_probability(sql.LABELLED, "customer_id")})"""
CHURN_BACKTEST_SQL = f"""
    SELECT slice, tn, fp, fn, tp, "precision", recall, roc_auc FROM {sql.evaluate_scores(_TENURE_SLICES, "slice")}"""


def backtest_saved_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the serving LTV model against formula-based LTV, overall and by contract type."""
    return backtest_ltv(
        data_folder.load_subscribers(spark, data_dir),
        load_ltv_model(spark, path(data_dir, "ltv_model")),
    )


LTV_BACKTEST_SQL = f"""
    SELECT slice, count(*) AS customers, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN min(total_ltv) < max(total_ltv) THEN 1 - avg(miss * miss) / var_pop(total_ltv) END AS r2
    FROM (SELECT total_ltv, v - total_ltv AS miss, unnest(['all', {sql.CONTRACT_TYPE}]) AS slice
          FROM {sql.with_ltv_estimate(sql.with_total_ltv(sql.LTV_ELIGIBLE), "customer_id")})
    GROUP BY slice"""
