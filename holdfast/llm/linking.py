"""Build connected components from candidate groups without materializing all pairs in a group."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    signum,
    xxhash64,
)

from holdfast.llm.arrays import find_runs
from holdfast.llm.frames import MaterializedTable, map_groups, materialize


def compare_block_pairs(
    members: DataFrame,
    group_key: Column,
    block_id: Column,
    n_blocks: Column,
    compare: Callable[[pa.Table, pa.Table | None], dict[str, np.ndarray] | None],
    schema: str,
) -> DataFrame:
    """Compare the blocks of each group pairwise, so that a skewed group is distributed across many tasks.

    Each member belongs to one ``block_id``, which is paired with the blocks numbered below
    ``n_blocks``. ``compare`` receives the members of both blocks, or None as the second argument
    when a block is compared with itself. It returns the columns of ``schema``, or None.
    """

    def compare_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by([("meeting", "ascending"), ("side", "ascending")])
        side, results = table["side"].to_numpy(), []
        for start, size in zip(*find_runs(table["meeting"].to_numpy())):
            left_size = np.count_nonzero(side[start : start + size] < 0)
            if side[start] == 0 and size > 1:
                results.append(compare(table.slice(start, size), None))
            elif 0 < left_size < size:
                results.append(
                    compare(
                        table.slice(start, left_size),
                        table.slice(start + left_size, size - left_size),
                    )
                )
        if non_empty := [result for result in results if result]:
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in non_empty])
                    for name in non_empty[0]
                }
            )

    other_block_id = col("partner")
    block_id = block_id.cast("long")
    replicated = members.select(
        "*", explode(sequence(lit(0), n_blocks.cast("long") - 1)).alias("partner")
    )
    pair_members = replicated.select(
        *members.columns,
        xxhash64(
            group_key,
            least(block_id, other_block_id),
            greatest(block_id, other_block_id),
        ).alias("meeting"),
        signum(block_id - other_block_id).cast("byte").alias("side"),
    )
    return map_groups(pair_members, "meeting", compare_pairs, schema)


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Contract (``node``, ``parent``) edges into stars, where each non-root node points to its component's minimum.

    In each iteration a node keeps only the edge to its smallest neighbor and reattaches its other
    parents to that neighbor. Pointer jumping then redirects every edge to its grandparent, so path
    lengths shrink geometrically.
    """
    while True:
        oriented_edges = edges.selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
        distinct_edges = materialize(
            oriented_edges.filter("node > parent").distinct(), "links"
        )
        endpoints = distinct_edges.rows.union(
            distinct_edges.rows.selectExpr("parent", "NULL")
        )
        degrees = endpoints.groupBy("node").agg(
            F.min("parent").alias("lowest"), count("*").alias("degree")
        )
        inner_nodes = materialize(
            degrees.filter("lowest IS NOT NULL AND degree > 1").drop("degree"),
            "inner-nodes",
        )
        if not inner_nodes.count:
            return distinct_edges
        edges = (
            distinct_edges.rows.join(inner_nodes.lookup, "node", "left")
            .join(inner_nodes.lookup.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(lowest < parent, lowest, node) AS node",
                "coalesce(grandparent, parent) AS parent",
            )
        )


def with_component(nodes: DataFrame, components: MaterializedTable) -> DataFrame:
    """Add ``component``, the smallest node in the connected component of ``node``."""
    joined = nodes.join(components.lookup, "node", "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")
