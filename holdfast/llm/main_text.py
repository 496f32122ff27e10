"""Extract the main text of web pages by diffing each page against its nearest same-host neighbors by URL.

Adjacent pages of a site are rendered from the same template. Their text lines are aligned by
longest common subsequence (LCS), and the shared lines are removed.

Diffing cannot detect boilerplate that varies between pages, such as ads and comments, or any
boilerplate on a single-page host. The remaining lines are therefore filtered using the markup.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    size,
)
from xxhash import xxh3_64_intdigest

from holdfast.llm.arrays import find_runs
from holdfast.llm.frames import join_as_struct, map_groups, materialize
from holdfast.llm.html_lines import ARTICLE, UNMARKED, extract_page_lines
from holdfast.llm.text import digest, text_bytes
from holdfast.operators.ranking import with_global_row_number

_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
)
# Line fingerprint with only the fields needed for diffing, which avoids shuffling the text.
_LINE_DTYPE = np.dtype([("hash", "u8"), ("size", "u4"), ("zone", "u1")])


@dataclass(frozen=True)
class DifferencingSettings:
    """Vote thresholds for removing a line. A single neighbor is weak evidence: two articles may share a sentence."""

    # Remove a line if this many nearest pages all contain it, or all of the host's pages if there are fewer.
    votes: int = 2
    # Remove a line marked as article content only if this many neighbors exist and all contain it. A sentence
    # quoted by a third of all articles is then kept on all but two pages in a million.
    article_votes: int = 12
    # Skip neighbors that contain this fraction of a page's text: duplicates give no signal about the template.
    copy_share: float = 0.9
    # Number of pages per group in URL order, regardless of host size. Does not affect results.
    group_pages: int = 256


def extract_main_text(
    pages: DataFrame, settings: DifferencingSettings = DifferencingSettings()
) -> DataFrame:
    """Add the article ``text`` and ``n_shared_lines`` (the number of shared lines removed) to ``url``/``html`` rows.

    Blocks are separated by a blank line. Null HTML is treated as empty and yields empty text. Pages
    with no text or no host (e.g. a null URL) are never used as neighbors. Duplicate rows count as one
    page and get the same text; pages with equal paths are ordered by content hash.
    """
    page_key = digest(concat(digest(text_bytes("url")), text_bytes("html")))
    url = coalesce("url", lit(""))
    fingerprints = pages.select(
        page_key.alias("page"),
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        _line_fingerprints(text_bytes("html")).alias("lines"),
    )
    fingerprints = materialize(fingerprints, "page-outlines").rows.filter(
        "host != '' AND length(lines) > 0"
    )
    ordered_pages = with_global_row_number(
        fingerprints.distinct(), "position", "host", "path", "page", start=0
    )
    joined, struct_col = join_as_struct(
        pages,
        materialize(_find_shared_lines(ordered_pages, settings), "shared-lines"),
        page=page_key,
    )
    shared_line_nos = coalesce(col(struct_col)["shared"], array().cast("array<int>"))
    new_columns = {
        "text": _extract_article_text(text_bytes("html"), shared_line_nos),
        "n_shared_lines": size(shared_line_nos).cast("long"),
    }
    return joined.withColumns(new_columns).drop(struct_col)


def _line_fingerprints(html: Column) -> Column:
    def fingerprint_pages(html_batch: pa.Array) -> pa.Array:
        pages = (
            extract_page_lines(page_html.as_py().decode(errors="replace"))
            for page_html in html_batch
        )
        fingerprints = (
            [
                (xxh3_64_intdigest(text.encode()), len(text), zone)
                for text, zone in lines
            ]
            for lines in pages
        )
        return pa.array(
            [np.array(lines, _LINE_DTYPE).tobytes() for lines in fingerprints],
            pa.binary(),
        )

    return arrow_udf(fingerprint_pages, "binary")(html)


def _extract_article_text(html: Column, shared_line_nos: Column) -> Column:
    """Concatenate the non-shared article lines, falling back to unmarked lines if the page has no marked article."""

    def extract_texts(html_batch: pa.Array, shared_per_page: pa.Array) -> pa.Array:
        texts = []
        for page_html, dropped in zip(
            html_batch, map(set, shared_per_page.to_pylist())
        ):
            lines = extract_page_lines(page_html.as_py().decode(errors="replace"))
            target_zone = (
                ARTICLE if any(zone == ARTICLE for _, zone in lines) else UNMARKED
            )
            remaining_lines = (
                line for line_no, line in enumerate(lines) if line_no not in dropped
            )
            texts.append(
                "\n\n".join(
                    text for text, zone in remaining_lines if zone == target_zone
                )
            )
        return pa.array(texts, pa.string())

    return arrow_udf(extract_texts, "string")(html, shared_line_nos)


def _find_shared_lines(
    ordered_pages: DataFrame, settings: DifferencingSettings
) -> DataFrame:
    """Return the line numbers to remove for each page that has any. Groups overlap to include boundary neighbors."""
    radius = max(settings.votes, settings.article_votes)
    group_size = settings.group_pages

    def diff_pages(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by([("group", "ascending"), ("position", "ascending")])
        shared_by_page = {}
        for start, count in zip(*find_runs(table["group"].to_numpy())):
            rows = table.slice(start, count).to_pylist()
            fingerprints = [np.frombuffer(row["lines"], _LINE_DTYPE) for row in rows]
            hashes = [
                page_fingerprints["hash"].tolist() for page_fingerprints in fingerprints
            ]
            for index, row in enumerate(rows):
                if row["position"] // group_size == row["group"]:
                    neighbors = (
                        hashes[other]
                        for other in _rank_neighbor_pages(rows, index, radius)
                    )
                    if line_nos := _find_template_lines(
                        fingerprints[index], neighbors, settings
                    ):
                        shared_by_page[row["page"]] = line_nos
        if shared_by_page:
            yield pa.record_batch(
                {
                    "page": list(shared_by_page),
                    "shared": pa.array(shared_by_page.values(), pa.list_(pa.int32())),
                }
            )

    group_ids = expr(
        f"explode(sequence(greatest(position - {radius}, 0) DIV {group_size}, (position + {radius}) DIV {group_size}))"
    )
    return map_groups(
        ordered_pages.withColumn("group", group_ids),
        "group",
        diff_pages,
        "page binary, shared array<int>",
    )


def _rank_neighbor_pages(rows: list[dict], index: int, radius: int) -> list[int]:
    """Return the indices of same-host pages within ``radius``, ranked by longest common path prefix, then distance."""
    host = rows[index]["host"]
    path = rows[index]["path"]
    window = range(max(index - radius, 0), min(index + radius + 1, len(rows)))
    neighbors = (
        other for other in window if other != index and rows[other]["host"] == host
    )
    return sorted(
        neighbors,
        key=lambda other: (
            -len(commonprefix((path, rows[other]["path"]))),
            abs(other - index),
        ),
    )


def _find_template_lines(
    fingerprints: np.ndarray,
    neighbors: Iterator[list[int]],
    settings: DifferencingSettings,
) -> list[int]:
    hashes, sizes, zones = (fingerprints[field].tolist() for field in _LINE_DTYPE.names)
    duplicate_threshold = settings.copy_share * sum(sizes)
    alignments = []
    for neighbor in neighbors:
        aligned = longest_common_subsequence(hashes, neighbor)
        if sum(sizes[line] for line in aligned) < duplicate_threshold:
            alignments.append(aligned)
            if not aligned or len(alignments) == max(
                settings.votes, settings.article_votes
            ):
                break
    vote_counts = Counter(
        line for aligned in alignments[: settings.votes] for line in aligned
    )
    article_vote_counts = Counter(
        line for aligned in alignments[: settings.article_votes] for line in aligned
    )
    candidates = (
        line
        for line, votes in vote_counts.items()
        if votes == min(settings.votes, len(alignments))
    )
    return [
        line
        for line in candidates
        if zones[line] != ARTICLE or article_vote_counts[line] == settings.article_votes
    ]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence with ``right``."""
    if not (common := set(left).intersection(right)):
        return []
    positions = [position for position, item in enumerate(left) if item in common]
    aligned = _hirschberg_align(
        [left[position] for position in positions],
        [item for item in right if item in common],
    )
    return [positions[index] for index in aligned]


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS positions in ``left`` using Hirschberg's algorithm, which stores only one row of the DP table."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left_inner, right_inner, aligned = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        [],
    )
    if len(left_inner) == 1 and left_inner[0] in right_inner:
        aligned = [0]
    elif len(left_inner) > 1 and right_inner:
        mid = len(left_inner) // 2
        split = np.argmax(
            _lcs_lengths(left_inner[:mid], right_inner)
            + _lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])[::-1]
        )
        aligned = _hirschberg_align(left_inner[:mid], right_inner[:split]) + [
            mid + index
            for index in _hirschberg_align(left_inner[mid:], right_inner[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + index for index in aligned),
        *range(len(left) - suffix_len, len(left)),
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with every prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    right_items = np.array(right, np.uint64)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_items == item)), out=row[1:]
        )
    return row
