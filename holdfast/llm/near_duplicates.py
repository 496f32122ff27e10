"""Near-duplicate detection using DartMinHash signatures (Christiani, 2020) and LSH banding.

Each text is represented as a set of word shingles weighted by frequency. Two texts share an edge if
their weighted Jaccard similarity meets the threshold, and each connected component is a duplicate
cluster. Signatures only generate candidate pairs: every edge is verified against the texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    hash64,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    intersection_counts,
    component_labels,
    segment_sums,
)
from holdfast.llm.frames import (
    MaterializedTable,
    join_as_struct,
    with_temp_column,
    materialize,
)
from holdfast.llm.linking import (
    compare_block_pairs,
    connected_components,
    with_component,
)
from holdfast.llm.text import (
    TextBuffer,
    digest,
    normalize_word_bytes,
    iter_text_batches,
    text_bytes,
)

_NO_DART_SENTINEL = np.iinfo(np.uint64).max
# CDF of the Poisson distribution with mean 1, scaled by 65,536.
_POISSON_CDF = np.round(
    np.cumsum([2**16 / math.e / math.factorial(darts) for darts in range(10)])
).astype(int)
# Fixed cost added to each text's length when sizing blocks, so that blocks of short texts stay small too.
_TEXT_OVERHEAD_BYTES = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. With the defaults, the false-negative rate exactly at the threshold is 1 in 20,000."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_width: int = 5
    # Approximate block size for all-pairs comparison within a bucket. A task processes two blocks at a time.
    block_bytes: int = 4 * 2**20


def mark_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add ``class_id`` (the cluster's smallest ``doc_id``), ``class_size`` (its row count) and ``kept``.

    A text shorter than the shingle width is treated as one shingle. A text without words matches
    only its exact duplicates, and null is treated as empty. A null ``doc_id`` sorts last. Rows with
    the same id and text get the same result. If different texts tie on the id, only one is kept.
    """
    clustered_df, cluster_col = _with_duplicate_cluster(docs, settings)
    cluster = col(cluster_col)
    return clustered_df.withColumns(
        {
            "class_id": coalesce(cluster["class_id"], "doc_id"),
            "class_size": coalesce(cluster["class_size"], lit(1)),
            "kept": cluster.isNull() | _is_cluster_representative(cluster),
        }
    ).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`mark_near_duplicates` cluster, even if that row has exact duplicates."""
    clustered_df, cluster_col = _with_duplicate_cluster(docs, settings)
    cluster = col(cluster_col)
    singleton_key = lit(b"")
    # Filters on this key cannot be pushed into the join, so both sides of the union reuse one shuffle of the texts.
    keyed_df, key_col = with_temp_column(
        clustered_df,
        when(cluster.isNull(), singleton_key).when(
            _is_cluster_representative(cluster), cluster["digest"]
        ),
    )
    keyed_df = keyed_df.drop(cluster_col)
    representatives_df = keyed_df.filter(col(key_col) != singleton_key).dropDuplicates(
        [key_col]
    )
    return (
        keyed_df.filter(col(key_col) == singleton_key)
        .union(representatives_df)
        .drop(key_col)
    )


def _is_cluster_representative(cluster: Column) -> Column:
    return cluster["leads"] & col("doc_id").eqNullSafe(cluster["class_id"])


def _with_duplicate_cluster(
    docs: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, str]:
    """Join a cluster struct to every document that has duplicates. Exact duplicates share one graph node."""
    contents_df = docs.select(
        "doc_id", digest(text_bytes()).alias("digest"), text_bytes().alias("content")
    )
    signatures_df = contents_df.select(
        "doc_id",
        "digest",
        _lsh_buckets(col("content"), settings).alias("bands"),
        (length("content") + lit(_TEXT_OVERHEAD_BYTES).cast("long")).alias("cost"),
    )
    distinct_df = signatures_df.groupBy("digest", "bands", "cost").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "signatures"
    ).rows

    members_df = with_component(
        nodes_df.drop("bands", "cost"),
        _cluster_candidates(nodes_df, contents_df, settings),
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "digest"))
    sizes_df = members_df.groupBy("component").agg(
        representative.alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_df = members_df.join(
        materialize(sizes_df.filter("class_size > 1"), "classes").lookup, "component"
    ).selectExpr(
        "digest",
        "leader.first_id AS class_id",
        "class_size",
        "digest = leader.digest AS leads",
    )
    return join_as_struct(
        docs, materialize(clusters_df, "class-members"), digest=digest(text_bytes())
    )


def _cluster_candidates(
    nodes_df: DataFrame, contents_df: DataFrame, settings: MinHashSettings
) -> MaterializedTable:
    """Return the connected components of all verified edges between nodes that share an LSH bucket.

    Every member is first compared with its bucket's pivot, which resolves a group of near-duplicates
    in linear time. Only buckets that still span multiple components are compared further.
    """
    entries_df = nodes_df.select("node", "cost", explode("bands").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets_df.filter("size > 1").drop("size"), "buckets")
    members_df = materialize(
        entries_df.join(shared_buckets.lookup, "bucket"), "bucket-members"
    ).rows
    candidate_nodes = materialize(
        nodes_df.select("node", "digest").join(
            members_df.select("node").distinct(), "node"
        ),
        "candidates",
    )
    candidates_df = contents_df.join(candidate_nodes.lookup, "digest").select(
        "node", "content"
    )
    texts_df = materialize(
        candidates_df.dropDuplicates(["node"]), "candidate-texts"
    ).rows.hint("merge")

    pairs_df = members_df.filter("node != pivot").select("node", "pivot").distinct()
    text_pairs_df = pairs_df.join(texts_df, "node").join(
        texts_df.toDF("pivot", "pivot_content"), "pivot"
    )
    verified_df = text_pairs_df.filter(
        _are_similar(col("content"), col("pivot_content"), settings)
    )
    pivot_components = connected_components(
        verified_df.selectExpr("node", "pivot AS parent")
    )
    extra_edges = materialize(
        _find_cross_component_edges(
            with_component(members_df, pivot_components), texts_df, settings
        ),
        "further-links",
    )
    return (
        connected_components(pivot_components.rows.union(extra_edges.rows))
        if extra_edges.count
        else pivot_components
    )


def _find_multi_component_buckets(
    members_df: DataFrame, settings: MinHashSettings
) -> MaterializedTable:
    """Return buckets with multiple components, with block counts for the largest component and for the rest."""
    component_costs_df = members_df.groupBy("bucket", "component").agg(
        F.sum("cost").alias("cost")
    )
    totals_df = component_costs_df.groupBy("bucket").agg(
        expr("max(struct(cost, component)) AS top"), F.sum("cost").alias("total")
    )
    mixed_buckets_df = totals_df.filter("top.cost < total").selectExpr(
        "bucket",
        "top.component AS largest",
        f"ceil((total - top.cost) / {settings.block_bytes}) AS other_blocks",
        f"ceil(top.cost / {settings.block_bytes}) AS largest_blocks",
    )
    return materialize(mixed_buckets_df, "mixed-buckets")


def _find_isolated_nodes(
    texts_df: DataFrame, settings: MinHashSettings
) -> MaterializedTable:
    """Return nodes with too few shared shingle hashes to meet the similarity threshold with any other text."""

    def explode_shingle_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch["content"].to_pylist()
            nodes = batch["node"].to_numpy()
            for rows in iter_text_batches(contents):
                hashes, weights = weighted_shingle_hashes(
                    contents[rows], settings.shingle_words
                )
                node_columns = {
                    "node": np.repeat(nodes[rows], weights),
                    "weight": np.repeat(weights, weights),
                }
                yield pa.record_batch({"strip": hashes.view(np.int64), **node_columns})

    by_hash = texts_df.mapInArrow(
        explode_shingle_hashes, "strip long, node long, weight long"
    ).groupBy("strip")
    doc_freq_df = by_hash.agg(
        F.min("node").alias("node"),
        F.min("weight").alias("weight"),
        count("*").alias("holders"),
    )
    unshared_counts_df = (
        doc_freq_df.filter("holders = 1").groupBy("node", "weight").count()
    )
    shared_fraction = (col("weight") - col("count")) / col("weight")
    return materialize(
        unshared_counts_df.filter(shared_fraction < settings.threshold).selectExpr(
            "node", "true AS is_loner"
        ),
        "loners",
    )


def _find_cross_component_edges(
    members_df: DataFrame, texts_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between components that share a bucket, skipping comparisons within its largest component.

    A widely quoted passage can skew a bucket by filling it with otherwise dissimilar texts. These
    isolated nodes are found in linear time and pruned from such buckets before blocks are compared.
    """
    mixed_buckets = _find_multi_component_buckets(members_df, settings)
    if not mixed_buckets.rows.filter("other_blocks > 1").isEmpty():
        mixed_members_df = members_df.join(mixed_buckets.lookup, "bucket")
        isolated_nodes = _find_isolated_nodes(
            texts_df.join(
                mixed_members_df.filter("other_blocks > 1").select("node").distinct(),
                "node",
            ),
            settings,
        )
        remaining_df = mixed_members_df.join(
            isolated_nodes.lookup, "node", "left"
        ).filter("other_blocks = 1 OR is_loner IS NULL")
        members_df = materialize(
            remaining_df.select(members_df.columns), "unsettled-members"
        ).rows
        mixed_buckets = _find_multi_component_buckets(members_df, settings)
    block_assignments_df = members_df.join(mixed_buckets.lookup, "bucket").selectExpr(
        "node",
        "component",
        "bucket",
        """if(component = largest, other_blocks + pmod(hash(node), largest_blocks), pmod(hash(node), other_blocks))
           AS block""",
        "if(component = largest, other_blocks, other_blocks + largest_blocks) AS partners",
    )

    def compare_blocks(
        left_block: pa.Table, right_block: pa.Table | None
    ) -> dict[str, np.ndarray]:
        table = (
            left_block
            if right_block is None
            else pa.concat_tables([left_block, right_block])
        )
        left, right = _find_similar_pairs(
            table["content"].to_pylist(),
            0 if right_block is None else len(left_block),
            settings,
        )
        components, component_idx = np.unique(
            table["component"].to_numpy(), return_inverse=True
        )
        parents = components[
            component_labels(len(components), component_idx[left], component_idx[right])
        ]
        return {
            "node": components[parents != components],
            "parent": parents[parents != components],
        }

    block_columns = col("bucket"), col("block"), col("partners")
    return compare_block_pairs(
        block_assignments_df.join(texts_df, "node"),
        *block_columns,
        compare_blocks,
        "node long, parent long",
    )


def weighted_shingle_hashes(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per shingle occurrence, and the total weight of each text.

    A shingle of weight w expands to w distinct hashes, so the weighted Jaccard similarity of two
    texts equals the unweighted Jaccard similarity of their hash sets.
    """
    all_hashes, all_weights = [], []
    for rows in iter_text_batches(texts):
        buffer = TextBuffer([normalize_word_bytes(text) for text in texts[rows]])
        starts, ends = buffer.tokens()
        counts = buffer.count(starts)
        bounds = offsets(np.maximum(counts, width))
        word_hashes = np.zeros(bounds[-1] + width, np.uint64)
        word_hashes[concat_ranges(counts, bounds[:-1])] = buffer.hashes(starts, ends)
        shingles = np.zeros(bounds[-1], np.uint64)
        for shift in range(width):
            shingles = (
                shingles * GOLDEN_RATIO_64 + word_hashes[shift : shift + bounds[-1]]
            )
        weights = np.where(counts > 0, np.diff(bounds) - width + 1, 0)
        sorted_keys = np.sort(
            parent_indices(weights).astype(np.uint64) << 52
            | shingles[concat_ranges(weights, bounds[:-1])] >> 12
        )
        all_hashes.append(
            hash64(sorted_keys << 12, concat_ranges(find_runs(sorted_keys)[1]))
        )
        all_weights.append(weights)
    return np.concatenate(all_hashes), np.concatenate(all_weights)


def dart_minhash_signatures(
    hashes: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute each text's DartMinHash signature: the minimum dart rank at each of ``size`` coordinates.

    The rank axis of each shingle hash is split into unit cells. A cell's hash determines its
    Poisson-distributed dart count and the darts' ranks and coordinates, so texts that share a
    shingle hash share its darts. About ``size * log(size)`` darts fill all coordinates, so the cost
    is the larger of that and the text length, not their product.
    """
    poisson_lookup = np.repeat(
        np.arange(len(_POISSON_CDF), dtype=np.uint8), np.diff(_POISSON_CDF, prepend=0)
    )
    signatures = np.full((len(weights), size), _NO_DART_SENTINEL)
    text_idx = parent_indices(weights)
    stride = np.ceil(size * (math.log(size) + 1) / np.maximum(weights, 1)).astype(
        np.int64
    )
    iteration = 0
    while len(text_idx):
        cell_counts = stride[text_idx]
        cell_ranks = concat_ranges(cell_counts, iteration * cell_counts)
        cell_hashes = hash64(np.repeat(hashes, cell_counts), cell_ranks)
        dart_counts = poisson_lookup[(cell_hashes >> 48).view(np.int64)]
        cell_idx = parent_indices(dart_counts)
        dart_hashes = hash64(
            cell_hashes[cell_idx],
            np.arange(len(cell_idx)) - offsets(dart_counts)[cell_idx],
        )
        coordinates = ((dart_hashes & 0xFFFFFF) * size >> 24).view(np.int64)
        dart_ranks = cell_ranks[cell_idx].view(np.uint64) << 40 | dart_hashes >> 24
        np.minimum.at(
            signatures.reshape(-1),
            np.repeat(text_idx * size, cell_counts)[cell_idx] + coordinates,
            dart_ranks,
        )
        is_incomplete = (signatures == _NO_DART_SENTINEL).any(axis=1)[text_idx]
        hashes = hashes[is_incomplete]
        text_idx = text_idx[is_incomplete]
        iteration = iteration + 1
    return signatures


def _lsh_buckets(content: Column, settings: MinHashSettings) -> Column:
    """Return the text's LSH bucket key for each band, or an empty array if it has no words."""
    size = settings.bands * settings.band_width

    def compute_buckets(column: pa.Array) -> pa.Array:
        texts, chunks = column.to_pylist(), []
        for rows in iter_text_batches(texts):
            hashes, weights = weighted_shingle_hashes(
                texts[rows], settings.shingle_words
            )
            salted = hash64(
                dart_minhash_signatures(hashes, weights, size)[weights > 0],
                np.arange(size),
            )
            keys = salted.reshape(-1, settings.band_width).sum(axis=1).view(np.int64)
            chunks.append(
                pa.ListArray.from_arrays(offsets((weights > 0) * settings.bands), keys)
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(compute_buckets, "array<long>")(content)


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray, total_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    return intersection_sizes / (total_sizes - intersection_sizes) >= threshold


def _are_similar(
    left_content: Column, right_content: Column, settings: MinHashSettings
) -> Column:
    def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (left.to_pylist(), right.to_pylist())
        results = []
        for rows in iter_text_batches(sides[0]):
            hashed_sides = [
                weighted_shingle_hashes(side[rows], settings.shingle_words)
                for side in sides
            ]
            per_text_hashes = (
                np.split(hashes, offsets(weights)[1:-1])
                for hashes, weights in hashed_sides
            )
            intersection_sizes = np.array(
                [
                    len(np.intersect1d(*pair, assume_unique=True))
                    for pair in zip(*per_text_hashes)
                ]
            )
            results.append(
                _meets_jaccard_threshold(
                    intersection_sizes,
                    hashed_sides[0][1] + hashed_sides[1][1],
                    settings.threshold,
                )
            )
        return pa.array(np.concatenate(results))

    return arrow_udf(check_similarity, "boolean")(left_content, right_content)


def _find_similar_pairs(
    texts: list[bytes], split: int, settings: MinHashSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs on opposite sides of ``split``, or among all texts if it is 0."""
    hashes, weights = weighted_shingle_hashes(texts, settings.shingle_words)
    _, hash_idx, doc_freq = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = doc_freq[hash_idx] > 1
    hashes = hash_idx[is_shared]
    sizes = segment_sums(is_shared, weights)
    bounds, end = offsets(sizes), split or len(texts)
    intersection_sizes = intersection_counts(
        hashes[: bounds[end]], sizes[:end], hashes[bounds[split] :], sizes[split:]
    )
    left, right = np.nonzero(
        _meets_jaccard_threshold(
            intersection_sizes,
            weights[:end, None] + weights[split:],
            settings.threshold,
        )
    )
    return left, right + split
