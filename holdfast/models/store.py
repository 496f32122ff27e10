"""Saving and loading models.

A model location is either an unversioned Parquet table (of terms or tree nodes) or a versioned folder
written by this module. Each save creates a version that becomes active only once it is committed,
so scoring never reads a partially written model or mismatched preprocessing state.
"""

import logging

from pyspark.sql import SparkSession

from holdfast.errors import MissingModelError
from holdfast.models.ensemble import ChurnModel, EnsembleChurnModel
from holdfast.models.linear import LinearChurnModel
from holdfast.models.ltv import LtvFormula, LtvModel, LtvTreeModel
from holdfast.models.preparation import Preparation
from holdfast.models.trees import TREE_NODES_SCHEMA, Trees
from holdfast.operators.encoding import VOCABULARY_SCHEMA, Vocabulary
from holdfast.schema import LOGISTIC, MODEL_NODES_SCHEMA, MODEL_TERMS_SCHEMA
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.commits import CommittedFolder
from holdfast.sources.tables import read_table, save_table

log = logging.getLogger(__name__)


def save_preparation(
    spark: SparkSession, preparation: Preparation, folder: str
) -> None:
    """Save imputation and scaling parameters to ``preparation.json`` and category values to the ``vocabulary`` table."""
    params = dict(vars(preparation))
    save_table(params.pop("vocabulary").table, f"{folder}/vocabulary")
    files.write_json(spark, f"{folder}/preparation.json", params)


def load_preparation(spark: SparkSession, folder: str) -> Preparation:
    """Load the preprocessing state written by :func:`save_preparation`."""
    if not files.exists(spark, f"{folder}/preparation.json"):
        raise MissingModelError(f"No saved preparation at {folder}")
    vocabulary = Vocabulary(
        read_table(spark, f"{folder}/vocabulary", VOCABULARY_SCHEMA)
    )
    return Preparation(
        **files.read_json(spark, f"{folder}/preparation.json"), vocabulary=vocabulary
    )


def save_churn_model(
    spark: SparkSession, model: ChurnModel, preparation: Preparation, location: str
) -> None:
    """Commit a churn model and its preprocessing state as the active version at ``location``."""
    with CommittedFolder(spark, location).commit_next(model.kind) as version_dir:
        run_concurrently(
            spark,
            lambda: save_preparation(spark, preparation, version_dir),
            lambda: save_table(model.to_table(spark), f"{version_dir}/model"),
        )


def load_churn_model(spark: SparkSession, location: str) -> ChurnModel:
    """Load the active churn model from ``location``."""
    version_dir = CommittedFolder(spark, location).latest()
    table_path = _table_path(spark, location, version_dir, "churn")
    kind = version_dir.rpartition("-")[2] if version_dir else LOGISTIC
    if kind == LOGISTIC:
        return LinearChurnModel.from_table(
            read_table(spark, table_path, MODEL_TERMS_SCHEMA)
        )
    trees = Trees.from_table(read_table(spark, table_path, TREE_NODES_SCHEMA))
    return EnsembleChurnModel(kind, load_preparation(spark, version_dir), trees)


def save_ltv_model(spark: SparkSession, model: LtvTreeModel, location: str) -> None:
    """Commit an LTV model and its feature and target names as the active version at ``location``."""
    with CommittedFolder(spark, location).commit_next("ltv") as version_dir:
        files.write_json(
            spark,
            f"{version_dir}/columns.json",
            {"features": list(model.features), "target": model.target},
        )
        save_table(model.to_table(spark), f"{version_dir}/model")


def load_ltv_model(spark: SparkSession, location: str) -> LtvTreeModel:
    """Load the active LTV model from ``location``, using the default features and target if none were saved."""
    version_dir = CommittedFolder(spark, location).latest()
    nodes_df = read_table(
        spark, _table_path(spark, location, version_dir, "value"), MODEL_NODES_SCHEMA
    )
    has_metadata = version_dir and files.exists(spark, f"{version_dir}/columns.json")
    return LtvTreeModel.from_table(
        nodes_df,
        **(
            files.read_json(spark, f"{version_dir}/columns.json")
            if has_metadata
            else {}
        ),
    )


def load_ltv_model_or_formula(spark: SparkSession, location: str) -> LtvModel:
    """Load the LTV model from ``location``, falling back to the formula if it is missing. A corrupt model still raises."""
    try:
        return load_ltv_model(spark, location)
    except MissingModelError as exc:
        log.warning("%s; estimating future value by formula", exc)
        return LtvFormula()


def _table_path(
    spark: SparkSession, location: str, version_dir: str | None, model_name: str
) -> str:
    if version_dir:
        return f"{version_dir}/model"
    if not files.has_data_files(spark, location):
        raise MissingModelError(f"No saved {model_name} model at {location}")
    return location
