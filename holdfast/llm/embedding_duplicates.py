"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each tree recursively partitions a label's vectors by random hyperplanes through the origin. A vector
close to a hyperplane is assigned to both children, which keeps most similar pairs together. Cosine
similarity is computed within each leaf, and matching pairs are merged into connected components.

A pair exactly at the threshold stays together in a split with probability 0.94. With the default
settings it shares a leaf with probability above 0.999 up to depth 14 (4 million vectors per label),
and above 0.9 up to depth 29.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.arrays import (
    batch_slices,
    hash64,
    intersection_counts,
    component_labels,
)
from holdfast.llm.frames import join_as_struct, materialize
from holdfast.llm.linking import (
    compare_block_pairs,
    connected_components,
    with_component,
)

# Size of the hyperplane pool that tree nodes select from by hash, and approximate vector elements projected per batch.
_NUM_HYPERPLANES = 1024
_VECTOR_ELEMENTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the random-projection forest.

    ``spill`` is the overlap on each side of a hyperplane, relative to the distance between a pair at the threshold.
    """

    threshold: float = 0.93
    trees: int = 12
    leaf_size: int = 1024
    spill: float = 0.27
    seed: int = 0


def mark_similar_vectors(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity at or above the threshold.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Adds ``n_links`` (the number of other rows
    linked directly), ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether that is the row's own id). A row has no links if its label is null, or if its vector is
    null, empty or zero, or contains a null or non-finite value. Vectors of different dimensions are
    not compared. Duplicate rows link to each other, and ``component_id`` is null only if every id in
    the component is null.
    """
    embedding = col("embedding")
    label = col("label")
    keys = {
        "hash": xxhash64(label, embedding),
        "rehash": xxhash64(lit(1), embedding, label),
    }
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label.isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    distinct_df = (
        vectors.filter(is_valid)
        .groupBy(*(key.alias(name) for name, key in keys.items()))
        .agg(
            first(xxhash64(label, F.size(embedding))).alias("root"),
            first(embedding).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    nodes = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    ).rows

    edges = materialize(
        _find_leaf_edges(nodes, _build_forest(nodes, settings), settings),
        "vector-links",
    ).rows
    members = with_component(
        nodes.drop("embedding", "root"), connected_components(edges.drop("links"))
    )
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    linked_df = members.join(
        materialize(components.filter("size > 1"), "vector-components").lookup,
        "component",
    )
    link_counts = linked_df.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    results = link_counts.selectExpr(
        *keys, "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )

    join_keys = {name: when(is_valid, key) for name, key in keys.items()}
    joined_df, result_col = join_as_struct(
        vectors, materialize(results, "linked-vectors"), **join_keys
    )
    component_id = coalesce(col(result_col)["component_id"], "vec_id")
    new_columns = {
        "n_links": coalesce(col(result_col)["n_links"], lit(0)),
        "component_id": component_id,
    }
    return joined_df.withColumns(
        {**new_columns, "kept": component_id.eqNullSafe(col("vec_id"))}
    ).drop(result_col)


def _build_forest(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return every ``leaf`` assignment of each ``node``, with the leaf's size in ``blocks``.

    Each pass splits oversized leaves to the depth that a balanced split would need. A leaf that a pass
    fails to halve contains near duplicates that no hyperplane will separate, so it is not split again.
    """
    trees = nodes.select(
        "node", "root", explode(sequence(lit(1), lit(settings.trees))).alias("tree")
    )
    leaf = xxhash64("root", "tree", lit(settings.seed))
    assignments = trees.select(
        "node", leaf.alias("leaf"), lit(None).cast("long").alias("parent_size")
    )
    final_dfs = []
    while True:
        sizes = (
            assignments.groupBy("leaf", "parent_size")
            .count()
            .filter(col("count") > settings.leaf_size)
        )
        oversized = sizes.selectExpr(
            "leaf",
            "count AS size",
            "coalesce(2 * count <= parent_size, true) AS splits",
        )
        oversized = materialize(oversized, "large-leaves")
        sized_df = assignments.join(oversized.lookup, "leaf", "left")
        size_in_blocks = ceil(coalesce("size", lit(1)) / settings.leaf_size).alias(
            "blocks"
        )
        final_dfs.append(
            sized_df.filter("splits IS NOT TRUE").select("node", "leaf", size_in_blocks)
        )
        if not oversized.count or oversized.rows.filter("splits").isEmpty():
            return reduce(DataFrame.union, final_dfs)
        to_split_df = sized_df.filter("splits").join(
            nodes.select("node", "embedding"), "node"
        )
        assignments = materialize(_split_leaves(to_split_df, settings), "leaves").rows


def _split_leaves(df: DataFrame, settings: ForestSettings) -> DataFrame:
    margin = settings.spill * math.sqrt(2 - 2 * settings.threshold)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                hyperplanes = np.random.default_rng(settings.seed).standard_normal(
                    (_NUM_HYPERPLANES, dim)
                )
                rows = np.flatnonzero(dims == dim)
                for chunk in batch_slices(dims[rows], _VECTOR_ELEMENTS_PER_BATCH):
                    yield from assign_leaves(batch.take(rows[chunk]), hyperplanes)

    def assign_leaves(
        batch: pa.RecordBatch, hyperplanes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        node, leaf, size = (batch[name].to_numpy() for name in ("node", "leaf", "size"))
        unit_vectors, rows = _normalize_vectors(batch["embedding"]), np.arange(
            len(batch)
        )
        depth = np.ceil(np.log2(2 * size / settings.leaf_size))
        for level in range(1, int(depth.max()) + 1):
            projection = np.einsum(
                "ij,ij->i", unit_vectors[rows], hyperplanes[leaf % _NUM_HYPERPLANES]
            )
            side_masks = projection <= margin, projection > -margin
            rows = np.concatenate([rows[mask] for mask in side_masks])
            leaf = np.concatenate(
                [hash64(leaf[mask], side) for side, mask in enumerate(side_masks)]
            ).view(np.int64)
            done = depth[rows] == level
            yield pa.record_batch(
                {
                    "node": node[rows[done]],
                    "leaf": leaf[done],
                    "parent_size": size[rows[done]],
                }
            )
            rows, leaf = rows[~done], leaf[~done]

    input_df = df.select("node", "leaf", "size", "embedding")
    return input_df.mapInArrow(split_batches, "node long, leaf long, parent_size long")


def _find_leaf_edges(
    nodes: DataFrame, assignments: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return each linked ``node`` per block comparison, with its count of new ``links`` and a connected ``parent``.

    A pair is counted only in its lowest-numbered shared leaf, so counts sum exactly across leaves
    and individual pairs never need to be shuffled.
    """

    def compare_blocks(
        left: pa.Table, right: pa.Table | None
    ) -> dict[str, np.ndarray] | None:
        table, offset = (
            (left, 0) if right is None else (pa.concat_tables([left, right]), len(left))
        )
        unit_vectors = _normalize_vectors(table["embedding"])
        is_similar = (
            unit_vectors[: len(left)] @ unit_vectors[offset:].T >= settings.threshold
        )
        if right is None:
            is_similar = np.triu(is_similar, 1)
        rows = np.flatnonzero(is_similar.any(axis=1))
        cols = np.flatnonzero(is_similar.any(axis=0))
        if not len(rows):
            return None
        lower_leaves = table["lower"]
        seen = (
            intersection_counts(
                *_flatten_lists(lower_leaves.take(rows)),
                *_flatten_lists(lower_leaves.take(cols + offset))
            )
            > 0
        )
        src, dst = np.nonzero(is_similar[np.ix_(rows, cols)] & ~seen)
        src, dst = rows[src], cols[dst] + offset
        node = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        links = (
            np.bincount(src, copies[dst], len(node))
            + np.bincount(dst, copies[src], len(node))
        ).astype(int)
        sorted_nodes, rank = np.unique(node, return_inverse=True)
        parent = sorted_nodes[component_labels(len(node), rank[src], rank[dst])[rank]]
        return {
            "node": node[links > 0],
            "parent": parent[links > 0],
            "links": links[links > 0],
        }

    leaves = assignments.groupBy("node").agg(
        collect_list(struct("leaf", "blocks")).alias("places")
    )
    members = nodes.join(leaves, "node").selectExpr(
        "node", "copies", "embedding", "places", "inline(places)"
    )
    members = members.withColumn(
        "lower", expr("filter(places.leaf, other -> other < leaf)")
    ).drop("places")
    block_columns = col("leaf"), expr("pmod(hash(node), blocks)"), col("blocks")
    return compare_block_pairs(
        members, *block_columns, compare_blocks, "node long, parent long, links long"
    )


def _flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in float64, applying max-abs scaling first to avoid overflow."""
    matrix = _flatten_lists(column)[0].reshape(len(column), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
