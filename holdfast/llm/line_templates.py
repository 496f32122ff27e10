"""Remove boilerplate lines using a fixed-depth log template tree, based on Drain (He et al., 2017).

The tree routes each line to a leaf by its token count and then by its leading tokens. Within a
leaf, tokens that a line shares with most similar lines are constants and the rest become
wildcards. Drain mines templates incrementally; this version derives them from token counts, so
results are independent of line order and a leaf can be distributed across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from holdfast.llm.arrays import (
    from_binary,
    hash64,
    offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
    to_binary,
)
from holdfast.llm.frames import join_as_struct, map_groups, materialize
from holdfast.llm.text import (
    TextBuffer,
    digest,
    iter_text_batches,
    text_bytes,
    with_text,
)

_WILDCARD = 0
_LINE_TEMPLATE_SCHEMA = "line long, template long"


@dataclass(frozen=True)
class TemplateSettings:
    """Template mining settings. A template is recurring if it appears in at least ``min_documents`` distinct texts."""

    min_documents: int = 5
    leading_tokens: int = 2
    # Minimum fraction and minimum number of a line's tokens that must remain constants in its template.
    similarity: float = 0.6
    min_constants: int = 4
    # Whether to keep a template's lines in the first document that contains it.
    keep_first: bool = False
    # Leaves with more tokens use a distributed aggregation instead of a single task. Does not affect results.
    leaf_tokens: int = 2**17


def drop_template_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove the lines flagged by :func:`mark_template_lines` from ``text``, preserving all rows and columns."""
    joined, struct_col = join_as_struct(
        docs,
        materialize(_find_lines_to_drop(docs, settings), "dropped-lines"),
        digest=digest(text_bytes()),
    )
    return with_text(joined, _remove_lines(col(struct_col)["line_nos"])).drop(
        struct_col
    )


def mark_template_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Add ``dropped_lines`` (zero-based numbers of lines with a recurring template) and ``clean_text`` without them.

    Tokens are whitespace-delimited. Tokens containing a digit, ``@`` or ``/`` are masked as wildcards
    up front, unless they make up more than half of the line's tokens. Blank lines are kept, null text
    stays null, and all-boilerplate text becomes empty. Exact duplicate texts and duplicate rows count
    as one document and get identical results, as do repeats of a line within a text.
    """
    joined, struct_col = join_as_struct(
        docs,
        materialize(_find_lines_to_drop(docs, settings), "dropped-lines"),
        digest=digest(text_bytes()),
    )
    line_nos = col(struct_col)["line_nos"]
    new_columns = {
        "dropped_lines": coalesce(line_nos, array()),
        "clean_text": _remove_lines(line_nos),
    }
    return joined.withColumns(new_columns).drop(struct_col)


def _remove_lines(line_nos: Column) -> Column:
    def filter_lines(texts: pa.Array, dropped_per_text: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, dropped in zip(texts.to_pylist(), dropped_per_text.to_pylist()):
            dropped_set = set(dropped or ())
            cleaned_texts.append(
                text
                and b"\n".join(
                    line
                    for i, line in enumerate(text.split(b"\n"))
                    if i not in dropped_set
                )
            )
        return pa.array(cleaned_texts, pa.binary())

    cleaned_text = arrow_udf(filter_lines, "binary")(
        when(line_nos.isNotNull(), text_bytes()), line_nos
    )
    return coalesce(cleaned_text.cast("string"), "text")


def _find_lines_to_drop(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``line_nos`` to drop per distinct text, omitting texts with nothing to drop."""
    lines = materialize(_parse_lines(docs, settings), "lines").rows
    line_templates = materialize(
        _mine_line_templates(lines.filter("length(tokens) > 0"), settings),
        "generalised-lines",
    )
    occurrences = lines.join(line_templates.lookup, "line", "left").selectExpr(
        "doc_id", "digest", "line_no", "coalesce(template, line) AS template"
    )
    by_text = occurrences.groupBy("template", "digest").agg(
        F.min("doc_id").alias("first_id")
    )
    template_counts = by_text.groupBy("template").agg(
        F.min("first_id").alias("first_id"), count("*").alias("texts")
    )
    recurring = materialize(
        template_counts.filter(col("texts") >= settings.min_documents).drop("texts"),
        "recurring-templates",
    )
    should_keep = coalesce(col("doc_id") == col("first_id"), lit(False)) & lit(
        settings.keep_first
    )
    matched_lines = (
        occurrences.join(recurring.lookup, "template")
        .groupBy("digest", "line_no")
        .agg(F.max(should_keep).alias("spared"))
    )
    return (
        matched_lines.filter("NOT spared")
        .groupBy("digest")
        .agg(sort_array(collect_list("line_no")).alias("line_nos"))
    )


def _parse_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each non-blank line's leaf and hash. Only a line's first occurrence per text batch carries ``tokens``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch["content"].to_pylist()
            for row_slice in iter_text_batches(contents):
                text_no, line_no, tokens, sizes = _tokenize_lines(
                    TextBuffer(contents[row_slice])
                )
                leaf_hashes = _hash_token_sequences(
                    np.where(
                        concat_ranges(sizes) < settings.leading_tokens,
                        tokens,
                        _WILDCARD,
                    ),
                    sizes,
                )
                line_hashes = _hash_token_sequences(tokens, sizes)
                is_first = np.zeros(len(sizes), bool)
                is_first[np.unique(line_hashes, return_index=True)[1]] = True
                packed_tokens = to_binary(
                    tokens[np.repeat(is_first, sizes)], sizes * is_first
                )
                doc_keys = {
                    name: batch[name].take(row_slice.start + text_no)
                    for name in ("doc_id", "digest")
                }
                yield pa.record_batch(
                    {
                        **doc_keys,
                        "line_no": line_no,
                        "leaf": leaf_hashes,
                        "line": line_hashes,
                        "tokens": packed_tokens,
                    }
                )

    content = text_bytes()
    texts = docs.select(
        col("doc_id").cast("long"),
        digest(content).alias("digest"),
        content.alias("content"),
    )
    return texts.mapInArrow(
        parse_batches,
        "doc_id long, digest binary, line_no long, leaf long, line long, tokens binary",
    )


def _tokenize_lines(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, line numbers, flattened token hashes and token counts of the non-blank lines."""
    (starts, ends), line_ends = texts.tokens(), texts.line_ends()
    sizes = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    line_counts = texts.count(line_ends)
    tokens = (texts.hashes(starts, ends) >> 32).astype(np.uint32)
    marker_positions = np.flatnonzero(
        (texts.data >= ord("/")) & (texts.data <= ord("9")) | (texts.data == ord("@"))
    )
    is_variable = np.zeros(len(tokens), bool)
    is_variable[np.searchsorted(starts, marker_positions, side="right") - 1] = True
    tokens[
        is_variable & np.repeat(2 * segment_sums(is_variable, sizes) <= sizes, sizes)
    ] = _WILDCARD
    return (
        parent_indices(line_counts)[sizes > 0],
        concat_ranges(line_counts)[sizes > 0],
        tokens,
        sizes[sizes > 0],
    )


def _hash_token_sequences(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each token sequence."""
    return segment_sums(hash64(tokens, concat_ranges(sizes)), sizes).view(np.int64)


def _mine_line_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the template of every distinct line that gains a wildcard within its leaf."""
    lines = lines.select("leaf", "line", "tokens").filter(
        length("tokens") > 4 * settings.min_constants
    )
    leaf_bytes = lines.groupBy("leaf").agg(F.sum(length("tokens")).alias("bytes"))
    skewed_leaves = materialize(
        leaf_bytes.filter(col("bytes") > 4 * settings.leaf_tokens).select("leaf"),
        "crowded-leaves",
    )

    def generalize_leaves(table: pa.Table) -> Iterator[pa.RecordBatch]:
        distinct_indices = np.sort(
            np.unique(table["line"].to_numpy(), return_index=True)[1]
        )
        leaf_sizes = find_runs(table["leaf"].to_numpy()[distinct_indices])[1]
        table = table.take(distinct_indices[np.repeat(leaf_sizes > 1, leaf_sizes)])
        tokens, sizes = from_binary(table["tokens"], np.uint32)
        token_keys = (
            hash64(np.repeat(table["leaf"].to_numpy(), sizes), concat_ranges(sizes))
            + tokens
        )
        _, key_indices, frequencies = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        yield _generalize_lines(
            table["line"].to_numpy(), tokens, sizes, frequencies[key_indices], settings
        )

    unskewed_templates = map_groups(
        lines.join(skewed_leaves.lookup, "leaf", "left_anti"),
        "leaf",
        generalize_leaves,
        _LINE_TEMPLATE_SCHEMA,
    )
    if not skewed_leaves.count:
        return unskewed_templates
    return unskewed_templates.union(
        _generalize_skewed_leaves(
            lines.join(skewed_leaves.lookup, "leaf", "left_semi").distinct(), settings
        )
    )


def _generalize_skewed_leaves(
    lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Generalize the distinct lines of skewed leaves, counting tokens with a distributed aggregation."""

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = from_binary(batch["tokens"], np.uint32)
            line_hashes, leaf_hashes = (
                np.repeat(batch[name].to_numpy(), sizes) for name in ("line", "leaf")
            )
            token_keys = (hash64(leaf_hashes, concat_ranges(sizes)) + tokens).view(
                np.int64
            )
            yield pa.record_batch(
                [line_hashes, concat_ranges(sizes), tokens.view("i4"), token_keys],
                ["line", "position", "token", "slot"],
            )

    def generalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, tokens, frequencies = (
                column.to_numpy() for column in batch["fields"].flatten().flatten()
            )
            sizes = pc.list_value_length(batch["fields"]).to_numpy()
            yield _generalize_lines(
                batch["line"].to_numpy(),
                tokens.view(np.uint32),
                sizes,
                frequencies,
                settings,
            )

    line_tokens = materialize(lines, "crowded-lines").rows.mapInArrow(
        explode_tokens, "line long, position long, token int, slot long"
    )
    shared_tokens = materialize(
        line_tokens.groupBy("slot").count().filter("count > 1"), "shared-tokens"
    )
    token_struct = struct(
        "position", "token", coalesce("count", lit(1)).alias("holders")
    )
    by_line = line_tokens.join(shared_tokens.lookup, "slot", "left").groupBy("line")
    return by_line.agg(
        sort_array(collect_list(token_struct)).alias("fields")
    ).mapInArrow(generalize_batches, _LINE_TEMPLATE_SCHEMA)


def _generalize_lines(
    line_hashes: np.ndarray,
    tokens: np.ndarray,
    sizes: np.ndarray,
    frequencies: np.ndarray,
    settings: TemplateSettings,
) -> pa.RecordBatch:
    """Replace variable tokens with wildcards and return the templates of the lines that changed.

    ``frequencies`` counts the lines in the leaf that have each token at the same position. A line's
    support is its k-th highest token frequency, where k is the number of tokens that must remain
    constants. A token is variable if its frequency is at most half the support.
    """
    n_constants = np.maximum(
        np.ceil(settings.similarity * sizes - 1e-9).astype(int), settings.min_constants
    )
    sorted_frequencies = np.sort(parent_indices(sizes) << 40 | frequencies) & (
        2**40 - 1
    )
    support = sorted_frequencies[offsets(sizes)[1:] - n_constants]
    template_hashes = _hash_token_sequences(
        np.where(2 * frequencies <= np.repeat(support, sizes), _WILDCARD, tokens), sizes
    )
    return pa.record_batch(
        {
            "line": line_hashes[template_hashes != line_hashes],
            "template": template_hashes[template_hashes != line_hashes],
        }
    )
