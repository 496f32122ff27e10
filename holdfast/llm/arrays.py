"""NumPy helpers for ragged arrays within a task: many short lists concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Compute well-distributed, salted 64-bit hashes of integers using SplitMix64."""
    hashes = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_RATIO_64
    )
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` of all lists."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0, and hash sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets(sizes)]
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all ``keys`` are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to approximately ``target_size``."""
    starts, lengths = find_runs(offsets(sizes)[:-1] // target_size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def merge_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. Group ids and positions must be below 2**31."""
    group_prefix = group.astype(np.int64) << 32
    starts = np.sort(group_prefix + start)
    ends = np.sort(group_prefix + end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def intersection_counts(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    width: int = 2048,
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets.

    Multiplies incidence matrices in chunks of ``width`` common elements.
    """
    common = np.intersect1d(left, right)
    counts = np.zeros((len(left_sizes), len(right_sizes)), np.int32)

    def iter_incidence_matrices(
        elements: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        columns = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        match_indices = np.flatnonzero(common[columns] == elements)
        match_indices = match_indices[np.argsort(columns[match_indices])]
        rows = parent_indices(sizes)[match_indices]
        columns = columns[match_indices]
        for start, length in zip(*find_runs(columns // width)):
            chunk_columns = columns[start : start + length] % width
            matrix = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
            matrix[rows[start : start + length], chunk_columns] = 1
            yield matrix

    if len(common):
        for lhs, rhs in zip(
            iter_incidence_matrices(left, left_sizes),
            iter_incidence_matrices(right, right_sizes),
        ):
            counts += (lhs @ rhs.T).astype(np.int32)
    return counts


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize each list to one binary value, which is much cheaper for Spark to transfer than an array."""
    bounds = pa.array(
        offsets(sizes) * (values.nbytes // max(len(values), 1)), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, bounds.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_binary` into flat values and list sizes."""
    blobs = column.to_pylist()
    sizes = (
        np.fromiter(map(len, blobs), np.int64, len(blobs)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(blobs), dtype), sizes
