"""Jobs that build the tables for retention dashboards and campaigns."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.functions.risk import churn_response_columns, risk_level
from holdfast.models.store import load_churn_model
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.lifetime_value import LTV_INPUT_COLUMNS, with_segments
from holdfast.operators.retention import (
    PRIORITY_SHARE,
    build_priority_list,
    filter_retainable_customers,
    risk_value_cells,
)
from holdfast.operators.scoring import risk_and_value, risk_changes, score_customers
from holdfast.plans.ingestion import CustomerStore
from holdfast.schema import UPDATES_SCHEMA
from holdfast.session import materialize
from holdfast.sources import files
from holdfast.sources.commits import CommittedFolder
from holdfast.sources.reports import write_report
from holdfast.sources.tables import read_customers, read_table, save_table

log = logging.getLogger(__name__)


def score_base(
    spark: SparkSession, customers: str, model: str, output: str
) -> DataFrame:
    """Compute the churn risk and LTV segment of every customer in one table.

    Only id, tenure and monthly charges are required; model inputs derived from other missing columns
    default to 0. Writes ``customers``; ``report.json`` contains the stored row count.
    """
    churn_model = load_churn_model(spark, model)
    scored = score_customers(
        read_customers(spark, customers, LTV_INPUT_COLUMNS),
        churn_model,
        "total_services",
    )
    predictions = scored.select(
        "customer_id",
        "total_services",
        *churn_response_columns(),
        "total_ltv",
        "ltv_segment",
    )
    stored = save_table(predictions, f"{output}/customers")
    write_report(spark, output, stored_rows=stored.count())
    return stored


def rescore_updates(
    spark: SparkSession, customers: str, updates: str, model: str, output: str
) -> DataFrame:
    """Rescore only the updated customers and report the change in their churn risk.

    Writes ``risk_changes``.
    """
    updates_df = clean_customers(read_table(spark, updates, UPDATES_SCHEMA))
    risk_changes_df = risk_changes(
        read_customers(spark, customers), updates_df, load_churn_model(spark, model)
    )
    return save_table(risk_changes_df, f"{output}/risk_changes")


def plan_campaign(
    spark: SparkSession,
    customers: str,
    model: str,
    output: str,
    share: float = PRIORITY_SHARE,
) -> DataFrame:
    """Select the top ``share`` of retainable customers by value at risk, ranked by contact priority.

    Writes ``campaign``.
    """
    retainable = filter_retainable_customers(
        read_customers(spark, customers, LTV_INPUT_COLUMNS)
    )
    candidates = risk_and_value(retainable, load_churn_model(spark, model))
    return save_table(build_priority_list(candidates, share), f"{output}/campaign")


def refresh_dashboard(
    spark: SparkSession,
    customers: str,
    updates: str,
    model: str,
    output: str,
    refresh_id: str | None = None,
) -> DataFrame:
    """Merge updates, recompute churn risk and LTV for retainable customers, and publish the risk-value matrix.

    Each stage is committed on completion, and a run with the same ``refresh_id`` as the most recent one
    resumes where it stopped. The id defaults to a fingerprint of the input files, so any change starts a new refresh.
    ``output`` contains the merged ``customers``, each refresh's scored table under ``refreshes``, and
    the ``matrix``, whose previous version stays published until all stages complete.
    """
    refresh_id = refresh_id or _fingerprint_inputs(spark, customers, updates, model)
    churn_model = load_churn_model(spark, model)
    refreshes = CommittedFolder(spark, f"{output}/refreshes")
    if next(refreshes.entries(), "").partition("-")[2] != refresh_id:
        with refreshes.commit_next(refresh_id):
            log.info("Starting refresh %s", refresh_id)
    stages = CommittedFolder(spark, refreshes.latest())

    def merge() -> None:
        CustomerStore(spark, customers, output).merge(
            read_table(spark, updates, UPDATES_SCHEMA)
        )

    def score() -> None:
        retainable = filter_retainable_customers(
            read_customers(spark, f"{output}/customers")
        )
        # Reading a merged table requires a join, so materialize the narrow result and reuse it for the percentiles.
        scored = materialize(risk_and_value(retainable, churn_model), "scored")
        save_table(
            with_segments(scored).withColumn("risk_level", risk_level()),
            stages.path("score"),
        )

    def publish() -> None:
        with CommittedFolder(spark, f"{output}/matrix").commit_next(
            "matrix"
        ) as version_path:
            save_table(
                risk_value_cells(spark.read.parquet(stages.path("score"))), version_path
            )

    completed_stages = set(stages.entries())
    for name, run_stage in {"merge": merge, "score": score, "publish": publish}.items():
        if name in completed_stages:
            log.info("Refresh %s has already finished the stage %s", refresh_id, name)
            continue
        with stages.commit(name):
            run_stage()
    return read_published_matrix(spark, output)


def read_published_matrix(spark: SparkSession, output: str) -> DataFrame:
    """Read the matrix published by the latest completed refresh in ``output``."""
    version_path = CommittedFolder(spark, f"{output}/matrix").latest()
    if version_path is None:
        raise MissingInputError(f"No matrix has been published in {output}")
    return spark.read.parquet(version_path)


def _fingerprint_inputs(spark: SparkSession, *inputs: str) -> str:
    return hashlib.sha256(
        "\n".join(files.fingerprint(spark, path) for path in inputs).encode()
    ).hexdigest()[:16]
