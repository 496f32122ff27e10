"""Jobs that report on previous training runs and backtest the serving models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from holdfast.models.store import load_churn_model, load_ltv_model
from holdfast.operators.backtesting import backtest_churn, backtest_ltv
from holdfast.operators.evaluation import (
    CONFUSION_MATRIX,
    classification_report,
    outcomes_by_risk_level,
    rank_models,
    threshold_sweep,
    filter_valid_scores,
)
from holdfast.schema import CHURN_HOLDOUT_SCHEMA
from holdfast.session import run_concurrently
from holdfast.sources.tables import read_customers, read_table, save_table

RUN_REPORT_SCHEMA = """
    run_id bigint,
    created_at timestamp,
    models array<struct<
        recall_rank int, model_name string, accuracy double, precision double, recall double,
        f1_score double, roc_auc double, confusion_matrix array<array<bigint>>
    >>
"""


def report_runs(spark: SparkSession, holdout: str, output: str) -> DataFrame:
    """Write one JSON model comparison per training run, with models ordered by descending recall.

    Writes ``reports/run_id=N``, then reads the reports back and returns one row per run and model.
    """
    metrics = classification_report(
        filter_valid_scores(read_table(spark, holdout, CHURN_HOLDOUT_SCHEMA)),
        ["run_id", "model_name"],
    )
    model_struct_sql = f"""struct(rank AS recall_rank, model_name, accuracy, precision, recall, f1 AS f1_score, roc_auc,
                       {CONFUSION_MATRIX} AS confusion_matrix)"""
    reports = (
        rank_models(metrics, ["run_id"], "recall")
        .groupBy("run_id")
        .agg(
            current_timestamp().alias("created_at"),
            expr(f"sort_array(collect_list({model_struct_sql})) AS models"),
        )
    )
    writer = reports.write.partitionBy("run_id").option(
        "partitionOverwriteMode", "static"
    )
    writer.json(f"{output}/reports", mode="overwrite", ignoreNullFields=False)
    return spark.read.json(f"{output}/reports", RUN_REPORT_SCHEMA).selectExpr(
        "run_id", "inline(models)", "created_at"
    )


def review_thresholds(spark: SparkSession, holdout: str, output: str) -> DataFrame:
    """Run a decision threshold sweep and compare risk levels with actual outcomes.

    Writes ``thresholds`` and ``risk_levels``, and returns ``thresholds``.
    """
    scores = filter_valid_scores(read_table(spark, holdout, CHURN_HOLDOUT_SCHEMA))
    group_keys = ["run_id", "model_name"]
    thresholds, _ = run_concurrently(
        spark,
        lambda: save_table(threshold_sweep(scores, group_keys), f"{output}/thresholds"),
        lambda: save_table(
            outcomes_by_risk_level(scores, group_keys), f"{output}/risk_levels"
        ),
    )
    return thresholds


def backtest_churn_model(
    spark: SparkSession, customers: str, model: str, output: str
) -> DataFrame:
    """Evaluate a saved churn model against current outcomes, overall and by tenure group.

    Writes ``backtest``.
    """
    return save_table(
        backtest_churn(
            read_customers(spark, customers), load_churn_model(spark, model)
        ),
        f"{output}/backtest",
    )


def backtest_ltv_model(
    spark: SparkSession, customers: str, model: str, output: str
) -> DataFrame:
    """Measure a saved LTV model's error against the LTV formula, overall and by contract.

    Writes ``backtest``.
    """
    return save_table(
        backtest_ltv(read_customers(spark, customers), load_ltv_model(spark, model)),
        f"{output}/backtest",
    )
