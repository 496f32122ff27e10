"""Random forest and gradient-boosted churn models: fitted trees bundled with their feature preprocessing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, least, lit

from holdfast.models.linear import LinearChurnModel
from holdfast.models.preparation import Preparation
from holdfast.models.trees import Trees
from holdfast.schema import BOOSTED, FOREST, NUMERIC_FEATURES

# Approximate number of feature values a task densifies at a time, regardless of the model's feature count.
MAX_DENSE_CELLS = 2**22


@dataclass(frozen=True)
class EnsembleChurnModel:
    """Tree ensemble with the same scoring interface as :class:`LinearChurnModel`, so scoring jobs accept either.

    Tree outputs sum to the churn probability for a random forest, and to its log-odds for boosted trees.
    """

    kind: str
    preparation: Preparation
    trees: Trees

    @classmethod
    def from_spark_model(
        cls,
        spark: SparkSession,
        model: RandomForestClassificationModel | GBTClassificationModel,
        preparation: Preparation,
    ) -> "EnsembleChurnModel":
        """Convert a fitted Spark ML classifier, scaling node values to reproduce its probabilities."""
        if isinstance(model, GBTClassificationModel):
            return cls(
                BOOSTED,
                preparation,
                Trees.from_spark_model(spark, model, "2 * tree_weight * prediction"),
            )
        return cls.from_groves(spark, [model], model.getNumTrees, preparation)

    @classmethod
    def from_groves(
        cls,
        spark: SparkSession,
        forests: Iterable[RandomForestClassificationModel],
        total_trees: int,
        preparation: Preparation,
    ) -> "EnsembleChurnModel":
        """Merge Spark ML random forests into one, weighting each of the ``total_trees`` equally."""
        value_expr = (
            f"impurityStats[1] / (impurityStats[0] + impurityStats[1]) / {total_trees}"
        )
        return cls(
            FOREST,
            preparation,
            Trees.joined(
                [
                    Trees.from_spark_model(spark, forest, value_expr)
                    for forest in forests
                ]
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of all trees as a DataFrame."""
        return self.trees.to_table(spark)

    def score(self, features: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column. One-hot features are densified only if a tree splits on them."""
        used_features = np.union1d(
            np.arange(len(NUMERIC_FEATURES)), self.trees.input_no
        )
        predict = replace(
            self.trees, input_no=used_features.searchsorted(self.trees.input_no)
        ).walker()
        densify = _make_densifier(used_features)

        @arrow_udf("double")
        def sum_leaf_values(
            numeric_values: pa.Array, one_hot_indices: pa.Array
        ) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        predict(inputs)
                        for _, inputs in densify(numeric_values, one_hot_indices)
                    ]
                )
            )

        probability = self._probability(sum_leaf_values("numbers", "ones"))
        return (
            self.preparation.encode(features)
            .withColumn("probability", probability)
            .drop("numbers", "ones")
        )

    def path_contributions(self, features: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per record and ``term_no``, with its ``input``, its ``contribution`` and the ``probability``."""
        n_features = self.preparation.width
        predict = self.trees.walker()
        densify = _make_densifier(np.arange(n_features))

        def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, inputs in densify(batch["numbers"], batch["ones"]):
                    contributions, (row, feature_idx) = np.zeros(
                        inputs.size
                    ), np.divmod(np.arange(inputs.size), n_features)
                    outputs = [
                        feature_idx + 1,
                        inputs.ravel(),
                        contributions,
                        predict(inputs, contributions)[row],
                    ]
                    passthrough = batch.select(keep_cols).take(start + row).columns
                    yield pa.record_batch(
                        passthrough + outputs,
                        names=[
                            *keep_cols,
                            "term_no",
                            "input",
                            "contribution",
                            "output",
                        ],
                    )

        schema = f"{features.select(*keep_cols).schema.toDDL()}, term_no bigint, input double, contribution double"
        encoded_df = self.preparation.encode(features).select(
            *keep_cols, "numbers", "ones"
        )
        contributions_df = encoded_df.mapInArrow(explain, f"{schema}, output double")
        return contributions_df.withColumn(
            "probability", self._probability(col("output"))
        ).drop("output")

    def _probability(self, output: Column) -> Column:
        return (
            1 / (1 + exp(-output)) if self.kind == BOOSTED else least(output, lit(1.0))
        )


ChurnModel = LinearChurnModel | EnsembleChurnModel


def _make_densifier(
    selected_features: np.ndarray,
) -> Callable[[pa.Array, pa.Array], Iterator[tuple[int, np.ndarray]]]:
    """Return a function that converts sparse records to batches of (row offset, dense matrix of ``selected_features``)."""
    batch_size = max(1, MAX_DENSE_CELLS // len(selected_features))

    def densify(
        numeric_values: pa.Array, one_hot_indices: pa.Array
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(numeric_values), batch_size):
            one_hot_batch = one_hot_indices[start : start + batch_size]
            inputs = np.zeros((len(one_hot_batch), len(selected_features)))
            inputs[:, : len(NUMERIC_FEATURES)] = (
                numeric_values[start : start + batch_size]
                .flatten()
                .to_numpy()
                .reshape(len(one_hot_batch), -1)
            )
            row = np.repeat(
                np.arange(len(one_hot_batch)), one_hot_batch.value_lengths()
            )
            feature_idx = one_hot_batch.flatten().to_numpy() + len(NUMERIC_FEATURES)
            is_selected = np.isin(feature_idx, selected_features)
            inputs[
                row[is_selected],
                selected_features.searchsorted(feature_idx[is_selected]),
            ] = 1
            yield start, inputs

    return densify
