"""Exact substring deduplication against earlier documents, using a depth-limited radix sort of suffixes.

Suffixes are sorted in most-significant-digit passes, only up to the window length. The groups that
remain equal are exactly the repeated windows; a match is never decided by a hash.

Shuffling every suffix would move 50x the corpus size. Instead, each window has an anchor (a minimizer),
a shorter substring determined by the window's content. Equal windows have equal anchors, and about a
dozen consecutive windows, called a segment, share one. The job makes three passes over the texts:

1. Shuffle anchors as short hashes. A segment whose anchor is unique cannot be a duplicate.
2. Partition the remaining segments into buckets by anchor, and sort the suffixes in each bucket.
3. Remove the duplicate spans from the texts.

Records are packed thousands per row for the shuffle, and every task first combines its own duplicates map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    xxhash64,
)

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_slices,
    from_binary,
    merge_spans,
    hash64,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_binary,
)
from holdfast.llm.frames import join_as_struct, materialize
from holdfast.llm.text import TextBuffer, digest, text_lengths, text_bytes

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_BYTES = 2**17
_MAX_HOT_ANCHORS = 2**22
_LOCATION_FIELDS = [("doc_id", "i8"), ("variant", "i8"), ("start", "i4")]
# A byte span. ``variant`` is a hash of the text, which distinguishes rows that share an id.
_SPAN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("size", "i4")])
# A segment keyed by its anchor hash. ``copies`` is the anchor's count within the map-side batch. It is stored
# on one of the anchor's segments and is 0 on the rest.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("copies", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "u1"),
    ]
)


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. ``window`` is the minimum length in bytes of a duplicate to remove, at least 16."""

    window: int = 50
    # Number of anchors or suffixes a task sorts at a time. Does not affect results.
    sort_size: int = 2**20

    def __post_init__(self):
        if self.window < 16:
            raise ValueError("The window must be at least 16 bytes long.")

    @property
    def choices(self) -> int:
        """Number of possible anchor offsets in a window, which is also the maximum number of windows per segment."""
        return min((self.window - 12) // 2, 255)

    @property
    def segment(self) -> np.dtype:
        """Record dtype for a segment with its bytes, or for a span confirmed as a duplicate map-side (``settled``)."""
        return np.dtype(
            [
                *_SPAN_DTYPE.descr,
                ("settled", "?"),
                ("content", f"V{self.window + self.choices - 1}"),
            ]
        )


def remove_repeated_bytes(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes``, and ``kept_text``,
    which also drops characters split by a span boundary. Windows are matched against the original input
    and never cross documents. Null text is treated as empty, and text shorter than the window is
    unchanged. Duplicates within one id are kept, whether in one row or several. Rows with a null id
    are neither deduplicated nor matched against.
    """
    join_keys = {
        "doc_id": col("doc_id").cast("long"),
        "variant": xxhash64(text_bytes()),
    }
    texts_df = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        text_bytes().alias("content"),
    )
    texts_df = texts_df.filter(
        col("doc_id").isNotNull() & (length("content") >= settings.window)
    )
    summary_df = _summarize_texts(texts_df)

    candidate_spans_df, hot_anchors = _find_candidate_spans(
        texts_df, summary_df.agg(F.sum("size")).first()[0] or 0, settings
    )
    originals_df = summary_df.filter("NOT is_copy").select("doc_id", "variant")
    candidates = materialize(
        originals_df.join(candidate_spans_df.drop("variant"), "doc_id"), "suspect-spans"
    )
    suffix_count_df = candidates.rows.selectExpr(
        "sum(aggregate(spans, 0L, (total, span) -> total + span.end - span.start))"
    )
    joined_df, struct_col = join_as_struct(
        texts_df, candidates, doc_id=col("doc_id"), variant=col("variant")
    )
    candidate_texts_df = joined_df.filter(col(struct_col).isNotNull()).select(
        *texts_df.columns, f"{struct_col}.spans"
    )
    repeats_df = _find_repeated_spans(
        candidate_texts_df,
        _bucket_count(docs, suffix_count_df.first()[0] or 0, settings),
        hot_anchors,
        settings,
    )

    exact_duplicates_df = summary_df.filter("is_copy").selectExpr(
        "doc_id", "variant", f"CAST(array(struct(0, size)) AS {_SPANS_TYPE})"
    )
    joined_df, struct_col = join_as_struct(
        docs,
        materialize(repeats_df.union(exact_duplicates_df), "repeated-spans"),
        **join_keys,
    )
    spans = coalesce(col(struct_col)["spans"], array().cast(_SPANS_TYPE))
    kept_bytes, kept_text = _remove_byte_spans(spans)
    return joined_df.withColumns(
        {"removed_spans": spans, "kept_bytes": kept_bytes, "kept_text": kept_text}
    ).drop(struct_col)


def _summarize_texts(texts_df: DataFrame) -> DataFrame:
    """Return each text's size and flag exact duplicates of earlier texts, which are removed in full without sorting."""
    content = col("content")
    digests_df = texts_df.select(
        "doc_id",
        "variant",
        digest(content).alias("digest"),
        length(content).alias("size"),
    )
    digests_df = materialize(digests_df.distinct(), "text-inventory").rows
    id_ranges_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined_df = digests_df.join(
        materialize(id_ranges_df.filter("first_id < last_id"), "copied-texts").lookup,
        "digest",
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "variant", "size", "coalesce(doc_id > first_id, false) AS is_copy"
    )


def _bucket_count(df: DataFrame, n_records: int, settings: RepeatSettings) -> int:
    """Return a bucket count that keeps buckets within ``sort_size`` and provides at least two per shuffle partition."""
    return max(
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_records // settings.sort_size + 1,
    )


def _find_candidate_spans(
    texts_df: DataFrame, total_bytes: int, settings: RepeatSettings
) -> tuple[DataFrame, np.ndarray]:
    """Return the spans of all segments whose anchor occurs more than once, and the hot anchors that would skew a bucket.

    An anchor is hot if its windows could fill a quarter of a bucket and its share of all anchors is
    large enough that at most ``_MAX_HOT_ANCHORS`` can qualify.
    """
    estimated_anchors = total_bytes * 3 // (2 * settings.choices)
    n_buckets = _bucket_count(texts_df, estimated_anchors, settings)
    hot_threshold = max(
        1,
        settings.sort_size // (4 * settings.choices),
        estimated_anchors // _MAX_HOT_ANCHORS,
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch["content"].to_pylist()
            doc_ids = batch["doc_id"].to_numpy()
            full_spans = (
                np.arange(len(contents)),
                np.zeros(len(contents), np.int64),
                text_lengths(contents),
            )
            for chunk_batch in _iter_chunk_batches(
                contents, *full_spans, 8 * settings.sort_size, settings
            ):
                chunk_idx, position, n_windows, anchor = _minimizer_segments(
                    chunk_batch.pieces, settings
                )
                order = np.argsort(anchor)
                run_starts, counts = find_runs(anchor[order])
                partial_counts = np.zeros(len(anchor), np.uint32)
                partial_counts[order[run_starts]] = counts
                doc_id = doc_ids[chunk_batch.row[chunk_idx]]
                start = chunk_batch.start[chunk_idx] + position
                partition_hash = np.where(
                    partial_counts > 0, anchor, hash64(doc_id, start)
                )
                yield _pack(
                    _OCCURRENCE_DTYPE,
                    (partition_hash >> 32) % n_buckets,
                    anchor,
                    partial_counts,
                    doc_id,
                    start,
                    n_windows,
                )

    def match_anchors(bucket: pa.Table) -> pa.Table:
        anchor, partial_counts, doc_id, start, n_windows = _unpack(
            _OCCURRENCE_DTYPE, bucket
        )
        count_idx = np.flatnonzero(partial_counts)
        count_idx = count_idx[np.argsort(anchor[count_idx])]
        run_starts, counts = find_runs(anchor[count_idx])
        totals = np.add.reduceat(partial_counts[count_idx], run_starts, dtype=np.int64)
        is_repeated = np.ones(len(anchor), bool)
        is_repeated[count_idx] = np.repeat(totals > 1, counts)
        size = n_windows[is_repeated].astype(np.int32) + settings.window - 1
        spans = _pack_spans(
            n_buckets,
            doc_id[is_repeated],
            np.zeros_like(size),
            start[is_repeated],
            size,
        )
        hot_anchors = anchor[count_idx[run_starts]][totals > hot_threshold]
        hot_anchor_lists = [hot_anchors.tolist(), *[None] * len(spans)][: len(spans)]
        return spans.append_column(
            "crowded", pa.array(hot_anchor_lists, pa.list_(pa.int64()))
        )

    occurrences_df = texts_df.select("doc_id", "content").mapInArrow(
        emit_anchors, _packed_schema(_OCCURRENCE_DTYPE)
    )
    matched_df = occurrences_df.groupBy("bucket").applyInArrow(
        match_anchors, f"{_packed_schema(_SPAN_DTYPE)}, crowded array<long>"
    )
    matched_df = materialize(matched_df, "shared-anchors").rows
    hot_anchors = (
        matched_df.select(explode("crowded")).toArrow()[0].to_numpy().astype(np.uint32)
    )
    return _merge_spans_by_document(matched_df.drop("crowded")), hot_anchors


def _find_repeated_spans(
    candidate_texts_df: DataFrame,
    n_buckets: int,
    hot_anchors: np.ndarray,
    settings: RepeatSettings,
) -> DataFrame:
    """Sort the suffixes that start in candidate spans, and return the spans to remove from each text.

    To avoid skew, the windows of a hot anchor are shuffled individually, partitioned by a hash of their full content.
    """
    window = settings.window
    width = settings.segment["content"].itemsize

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_bounds = [
                column.to_numpy() for column in batch["spans"].flatten().flatten()
            ]
            row = parent_indices(pc.list_value_length(batch["spans"]).to_numpy())
            for chunk_batch in _iter_chunk_batches(
                batch["content"].to_pylist(),
                row,
                *span_bounds,
                settings.sort_size,
                settings,
            ):
                doc_id, variant = (
                    batch[name].to_numpy()[chunk_batch.row]
                    for name in ("doc_id", "variant")
                )
                yield from combine_map_side(chunk_batch, doc_id, variant)

    def combine_map_side(
        chunk_batch: _ChunkBatch, doc_id: np.ndarray, variant: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        texts = TextBuffer(chunk_batch.pieces, width)
        chunk_idx, position, n_windows, anchor = _minimizer_segments(
            chunk_batch.pieces, settings
        )
        segment = parent_indices(n_windows)
        suffix_chunk = chunk_idx[segment]
        suffix = concat_ranges(n_windows, position)
        is_repeated = find_repeated_suffixes(
            texts.octets,
            texts.bounds[suffix_chunk] + suffix,
            doc_id[suffix_chunk],
            window,
        )
        span_chunk, start, end = merge_spans(
            suffix_chunk[is_repeated], suffix[is_repeated], suffix[is_repeated] + window
        )
        location = (
            doc_id[span_chunk],
            variant[span_chunk],
            chunk_batch.start[span_chunk] + start,
        )
        confirmed_fields = np.ones(len(span_chunk), bool), np.zeros(
            len(span_chunk), f"V{width}"
        )
        yield _pack(
            settings.segment,
            hash64(location[0], location[2]) % n_buckets,
            *location,
            end - start,
            *confirmed_fields,
        )

        is_hot = np.isin(anchor.astype(np.uint32), hot_anchors)
        segment_mask = ~is_hot & (
            np.bincount(segment[~is_repeated], minlength=len(chunk_idx)) > 0
        )
        hot_window_mask = is_hot[segment] & ~is_repeated
        span_chunk = np.concatenate(
            [chunk_idx[segment_mask], suffix_chunk[hot_window_mask]]
        )
        start = np.concatenate([position[segment_mask], suffix[hot_window_mask]])
        size = np.concatenate(
            [
                n_windows[segment_mask] + window - 1,
                np.full(hot_window_mask.sum(), window),
            ]
        )
        buffer_starts = texts.bounds[span_chunk] + start
        hot_starts = buffer_starts[segment_mask.sum() :]
        partition_hash = np.concatenate(
            [anchor[segment_mask], texts.hashes(hot_starts, hot_starts + window)]
        )
        content = (
            sliding_window_view(texts.data, width)[buffer_starts]
            .view(f"V{width}")
            .ravel()
        )
        location = (
            doc_id[span_chunk],
            variant[span_chunk],
            chunk_batch.start[span_chunk] + start,
        )
        yield _pack(
            settings.segment,
            (partition_hash >> 32) % n_buckets,
            *location,
            size,
            np.zeros(len(span_chunk), bool),
            content,
        )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        doc_id, variant, start, size, is_confirmed, content = _unpack(
            settings.segment, bucket
        )
        n_windows = np.where(is_confirmed, 0, size - window + 1)
        segment = parent_indices(n_windows)
        suffix = concat_ranges(n_windows)
        octets = TextBuffer([content.tobytes()]).octets
        is_repeated = find_repeated_suffixes(
            octets, segment * width + suffix, doc_id[segment], window
        )
        span_segment, span_start, span_end = merge_spans(
            segment[is_repeated], suffix[is_repeated], suffix[is_repeated] + window
        )
        rows = np.concatenate([np.flatnonzero(is_confirmed), span_segment])
        starts = np.concatenate([start[is_confirmed], start[span_segment] + span_start])
        sizes = np.concatenate([size[is_confirmed], span_end - span_start])
        return _pack_spans(n_buckets, doc_id[rows], variant[rows], starts, sizes)

    segments_df = candidate_texts_df.mapInArrow(
        emit_segments, _packed_schema(settings.segment)
    )
    return _merge_spans_by_document(
        segments_df.groupBy("bucket").applyInArrow(
            find_bucket_repeats, _packed_schema(_SPAN_DTYPE)
        )
    )


def find_repeated_suffixes(
    octets: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes match a suffix with a smaller document id.

    The radix sort uses eight-byte digits. Each pass sorts the groups that differ in the next digit,
    then prunes groups that contain only one document.
    """
    order = np.arange(len(suffixes))
    sizes = np.array([len(suffixes)])[: len(suffixes)]
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        group = parent_indices(sizes)
        digit = octets[suffixes[order] + offset].byteswap()
        starts = offsets(sizes)[:-1]
        split_idx = np.flatnonzero(
            np.repeat(
                np.minimum.reduceat(digit, starts) < np.maximum.reduceat(digit, starts),
                sizes,
            )
        )
        by_digit = split_idx[np.argsort(digit[split_idx])]
        sorted_idx = by_digit[
            np.sort(group[by_digit] << 32 | np.arange(len(split_idx))) & 0xFFFFFFFF
        ]
        order[split_idx], digit[split_idx] = order[sorted_idx], digit[sorted_idx]
        starts, sizes = find_runs(group, digit)
        ids = doc_ids[order]
        is_shared = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        order = order[np.repeat(is_shared, sizes)]
        sizes = sizes[is_shared]
    is_repeated = np.zeros(len(suffixes), bool)
    ids = doc_ids[order]
    is_repeated[order] = ids > np.repeat(
        np.minimum.reduceat(ids, offsets(sizes)[:-1]), sizes
    )
    return is_repeated


@dataclass(frozen=True)
class _ChunkBatch:
    """Text chunks that a task processes together, with each chunk's source row and start offset."""

    pieces: list[bytes]
    row: np.ndarray
    start: np.ndarray


def _iter_chunk_batches(
    texts: list[bytes],
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    batch_bytes: int,
    settings: RepeatSettings,
) -> Iterator[_ChunkBatch]:
    """Split spans of ``texts`` into overlapping chunks containing each window once, in batches of about ``batch_bytes``."""
    end = np.minimum(end, text_lengths(texts)[row])
    counts = np.maximum((end - start - settings.window) // _CHUNK_BYTES + 1, 0)
    row = np.repeat(row, counts)
    start = np.repeat(start, counts) + concat_ranges(counts) * _CHUNK_BYTES
    end = np.minimum(np.repeat(end, counts), start + _CHUNK_BYTES + settings.window - 1)
    for batch in batch_slices(end - start, batch_bytes):
        locations = zip(row[batch].tolist(), start[batch].tolist(), end[batch].tolist())
        yield _ChunkBatch(
            [texts[text_idx][lo:hi] for text_idx, lo, hi in locations],
            row[batch],
            start[batch],
        )


def _minimizer_segments(
    chunks: list[bytes], settings: RepeatSettings
) -> list[np.ndarray]:
    """Return the chunk index, first window position, window count and anchor hash of every segment.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the offset of the window's eight-byte
    substring with the smallest hash, modulo the number of possible anchor offsets.
    """
    n_offsets, results = settings.choices, []
    for batch in batch_slices(text_lengths(chunks), _CHUNK_BYTES):
        texts = TextBuffer(chunks[batch], settings.window)
        position = np.arange(len(texts.octets))
        rolling_min = (texts.octets * GOLDEN_RATIO_64).view(np.int64) & -(
            2**32
        ) | position
        width = 1
        while step := min(width, 2 * n_offsets - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor = rolling_min[: texts.bounds[-1]] & 0xFFFFFFFF
        anchor -= n_offsets * (anchor - position[: len(anchor)] >= n_offsets)
        n_windows = np.maximum(texts.sizes - settings.window + 1, 0)
        anchor[
            concat_ranges(texts.sizes + 1 - n_windows, texts.bounds[:-1] + n_windows)
        ] = -1
        run_starts, sizes = find_runs(anchor)
        in_bounds = anchor[run_starts] >= 0
        run_starts = run_starts[in_bounds]
        sizes = sizes[in_bounds]
        chunk_idx = parent_indices(texts.count(run_starts))
        anchor = anchor[run_starts]
        hashes = np.zeros(len(anchor), np.uint64)
        anchor_length = settings.window - n_offsets + 1
        for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
            hashes = hash64(hashes ^ texts.octets[anchor + offset])
        results.append(
            (
                chunk_idx + batch.start,
                run_starts - texts.bounds[chunk_idx],
                sizes,
                hashes,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _packed_schema(dtype: np.dtype) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in dtype.names)])


def _pack(dtype: np.dtype, bucket: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, with each field serialized as a binary value."""
    sorted_keys = np.sort(bucket.astype(np.int64) << 32 | np.arange(len(bucket)))
    order, (run_starts, sizes) = sorted_keys & 0xFFFFFFFF, find_runs(sorted_keys >> 32)
    columns = (
        to_binary(field.astype(dtype[name])[order], sizes)
        for name, field in zip(dtype.names, fields)
    )
    return pa.record_batch(
        [sorted_keys[run_starts] >> 32, *columns], names=["bucket", *dtype.names]
    )


def _unpack(dtype: np.dtype, table: pa.Table) -> list[np.ndarray]:
    return [from_binary(table[name], dtype[name])[0] for name in dtype.names]


def _pack_spans(n_buckets: int, doc_id: np.ndarray, *fields: np.ndarray) -> pa.Table:
    return pa.Table.from_batches(
        [_pack(_SPAN_DTYPE, hash64(doc_id) % n_buckets, doc_id, *fields)]
    )


def _merge_spans_by_document(packed_spans_df: DataFrame) -> DataFrame:
    """Return one row per text, with its spans merged and sorted."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        doc_id, variant, start, size = _unpack(_SPAN_DTYPE, bucket)
        order = np.lexsort((variant, doc_id))
        run_starts, counts = find_runs(doc_id[order], variant[order])
        text_idx, start, end = merge_spans(
            parent_indices(counts), start[order], start[order] + size[order]
        )
        merged = pa.StructArray.from_arrays([start, end], ["start", "end"])
        spans = pa.ListArray.from_arrays(offsets(find_runs(text_idx)[1]), merged)
        return pa.table(
            {
                "doc_id": doc_id[order[run_starts]],
                "variant": variant[order[run_starts]],
                "spans": spans,
            }
        )

    return packed_spans_df.groupBy("bucket").applyInArrow(
        merge_bucket, f"doc_id long, variant long, spans {_SPANS_TYPE}"
    )


def _remove_byte_spans(spans: Column) -> tuple[Column, Column]:
    """Return each text with ``spans`` removed, as a binary column and a string column."""

    def iter_kept_parts(texts: pa.Array, all_spans: pa.Array) -> Iterator[list[bytes]]:
        for scalar, removed_spans in zip(texts, all_spans.to_pylist()):
            text = scalar.as_py()
            bounds = [
                0,
                *(bound for span in removed_spans for bound in span.values()),
                len(text),
            ]
            yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]

    def build_kept_bytes(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in iter_kept_parts(texts, all_spans)],
            pa.binary(),
        )

    def build_kept_text(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in iter_kept_parts(texts, all_spans)
        )
        return pa.array(decoded, pa.string())

    return arrow_udf(build_kept_bytes, "binary")(text_bytes(), spans), arrow_udf(
        build_kept_text, "string"
    )(text_bytes(), spans)
