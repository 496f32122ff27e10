"""Fitted trees stored as flat arrays and evaluated on Arrow batches inside Spark tasks.

Spark ML trains the ensembles, but it is over ten times slower at scoring a large forest, and a
hundred trees expressed as SQL generate too much code for the JVM to compile. The functions sent to
the executors use only NumPy and Arrow, so the workers do not need to import this package.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import literal_at_index
from holdfast.session import new_scratch_dir

# A record follows the lower_no child when its input is <= threshold. Leaves have a null input_no.
TREE_NODES_SCHEMA = """tree_no bigint, node_no bigint, is_root boolean, input_no bigint, threshold double,
                lower_no bigint, upper_no bigint, value double"""


@dataclass(frozen=True)
class Trees:
    """An ensemble that sums the ``value`` of the leaf reached in each tree. A leaf's child indices point to itself."""

    roots: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "Trees":
        """Collect a ``TREE_NODES_SCHEMA`` table into an ensemble. Size depends on tree count and depth, not data volume."""
        nodes_pdf = nodes_df.toArrow().to_pandas().sort_values(["tree_no", "node_no"])
        if nodes_pdf.empty:
            raise UnusableDataError("A tree model needs at least one node")
        node_keys = pd.MultiIndex.from_frame(nodes_pdf[["tree_no", "node_no"]])
        child_indices = [
            node_keys.get_indexer(
                pd.MultiIndex.from_frame(nodes_pdf[["tree_no", child_col]])
            )
            for child_col in ("lower_no", "upper_no")
        ]
        children = np.where(
            nodes_pdf.input_no.isna(), np.arange(len(nodes_pdf)), child_indices
        ).T
        if (children < 0).any():
            raise UnusableDataError("A node of the tree model lacks a child")
        input_no = nodes_pdf.input_no.fillna(0).to_numpy(np.int64)
        return cls(
            np.flatnonzero(nodes_pdf.is_root),
            input_no,
            nodes_pdf.threshold.to_numpy(),
            children,
            nodes_pdf.value.to_numpy(),
        )

    @classmethod
    def from_spark_model(
        cls, spark: SparkSession, model: Model, node_value_sql: str
    ) -> "Trees":
        """Convert a fitted Spark ML ensemble by saving it and reading back its node table.

        ``node_value_sql`` is a SQL expression over a node's ``prediction``, ``impurityStats`` and ``tree_weight``.
        """
        path = new_scratch_dir(spark, "trees")
        model.save(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        return cls.from_table(
            nodes_df.withColumn(
                "tree_weight", literal_at_index("treeID", model.treeWeights, "double")
            ).selectExpr(
                "treeID AS tree_no",
                "id AS node_no",
                "id = 0 AS is_root",
                "IF(leftChild < 0, NULL, split.featureIndex) AS input_no",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                "leftChild AS lower_no",
                "rightChild AS upper_no",
                f"{node_value_sql} AS value",
            )
        )

    @classmethod
    def joined(cls, ensembles: Sequence["Trees"]) -> "Trees":
        """Concatenate ``ensembles`` into one, preserving tree order."""
        offsets = np.cumsum([0, *(len(ensemble.value) for ensemble in ensembles)])
        return cls(
            np.concatenate(
                [
                    ensemble.roots + offset
                    for ensemble, offset in zip(ensembles, offsets)
                ]
            ),
            np.concatenate([ensemble.input_no for ensemble in ensembles]),
            np.concatenate([ensemble.threshold for ensemble in ensembles]),
            np.concatenate(
                [
                    ensemble.children + offset
                    for ensemble, offset in zip(ensembles, offsets)
                ]
            ),
            np.concatenate([ensemble.value for ensemble in ensembles]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the ensemble to the node table read by :meth:`from_table`."""
        node_no = np.arange(len(self.value))
        is_root = np.isin(node_no, self.roots)
        columns = {
            "tree_no": is_root.cumsum(),
            "node_no": node_no,
            "is_root": is_root,
            "input_no": pa.array(self.input_no, mask=self.is_leaf(node_no)),
            "threshold": self.threshold,
            "lower_no": self.children[:, 0],
            "upper_no": self.children[:, 1],
            "value": self.value,
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def is_leaf(self, nodes: np.ndarray | int) -> np.ndarray | bool:
        """Return whether each node is a leaf."""
        return self.children[nodes, 0] == nodes

    def baseline(self) -> float:
        """Return the baseline prediction: the sum of the root node values."""
        return float(self.value[self.roots].sum())

    def output(self, inputs: Column) -> Column:
        """Evaluate the ensemble on an array column of non-null doubles, summing leaf values in tree order."""
        predict = self.walker()

        @arrow_udf("double")
        def sum_of_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(predict(batch.flatten().to_numpy().reshape(len(batch), -1)))

        return sum_of_leaves(inputs)

    def walker(self) -> Callable[..., np.ndarray]:
        """Return a function that executors can use to evaluate the ensemble on each row of an input matrix.

        If given a flat ``contributions`` array with one element per input value, each split on the decision path
        adds its parent-to-child value change in place. The baseline plus a row's contributions equals its output.
        """
        roots = self.roots
        input_no = self.input_no
        threshold = self.threshold
        value = self.value
        children, max_depth, level_nodes = self.children.ravel(), 0, self.roots
        while (internal_nodes := level_nodes[~self.is_leaf(level_nodes)]).size:
            max_depth, level_nodes = (
                max_depth + 1,
                self.children[internal_nodes].ravel(),
            )

        def predict(
            inputs: np.ndarray, contributions: np.ndarray | None = None
        ) -> np.ndarray:
            flat_inputs = inputs.ravel()
            row_offsets = np.arange(len(inputs)) * inputs.shape[1]
            predictions = np.zeros(len(inputs))
            for node in roots:
                for _ in range(max_depth):
                    flat_indices = row_offsets + input_no.take(node)
                    parent = node
                    node = children.take(
                        2 * node
                        + (flat_inputs.take(flat_indices) > threshold.take(node))
                    )
                    if contributions is not None:
                        contributions[flat_indices] += value.take(node) - value.take(
                            parent
                        )
                predictions += value.take(node)
            return predictions

        return predict
