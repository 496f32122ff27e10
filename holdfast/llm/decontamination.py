"""Detect and remove benchmark text in training documents using a generalised suffix automaton.

A window is an n-gram of ``window_words`` words from one benchmark item; a shorter item is a single
window. A document word counts as a hit if it falls within any occurrence of a window. Matching
ignores ASCII case, punctuation and whitespace.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from holdfast.llm.frames import join_as_struct, with_temp_column, materialize
from holdfast.llm.text import digest, normalize_word_bytes, text_bytes, with_text

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SCAN_SCHEMA = (
    f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>, remainder binary"
)


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for the match window size and the per-document coverage threshold."""

    window_words: int = 13
    max_coverage: float = 0.05
    # Approximate bytes of benchmark text per automaton, which uses about 70 times as much memory in
    # each Python worker. Larger benchmarks are sharded, and each shard costs one pass over the corpus.
    automaton_bytes: int = 4 * 2**20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word positions, end exclusive), ``item_ids`` (distinct,
    sorted as strings), ``contaminated`` (the fraction of hit words is nonzero and at least
    ``max_coverage``) and ``clean_text`` (the text with hit spans removed). Null and empty texts have
    no words, so they never match on either side. Items with a null id can match but are omitted from
    ``item_ids``. Rows are evaluated independently, and an empty benchmark produces no hits.
    """
    scanned_df, scan_col = _scan_documents(docs, benchmark, settings)
    scan_result = col(scan_col)
    return scanned_df.withColumns(
        {
            "n_words": scan_result["n_words"],
            "n_hit": _count_hit_words(scan_result),
            "hit_spans": scan_result["spans"],
            "item_ids": scan_result["item_ids"],
            "contaminated": _exceeds_coverage(scan_result, settings),
            "clean_text": _clean_text(scan_result),
        }
    ).drop(scan_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop documents that :func:`mark_contamination` would flag, and remove hit spans from the rest."""
    df, scan_col = _scan_documents(docs, benchmark, settings)
    return with_text(
        df.filter(~_exceeds_coverage(col(scan_col), settings)),
        _clean_text(col(scan_col)),
    ).drop(scan_col)


def _count_hit_words(scan_result: Column) -> Column:
    return aggregate(
        scan_result["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _exceeds_coverage(scan_result: Column, settings: ContaminationSettings) -> Column:
    threshold = Fraction(str(settings.max_coverage))
    hit_count = _count_hit_words(scan_result)
    return (hit_count > 0) & (
        hit_count * threshold.denominator
        >= scan_result["n_words"] * threshold.numerator
    )


def _clean_text(scan_result: Column) -> Column:
    return coalesce(scan_result["remainder"].cast("string"), "text")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> tuple[DataFrame, str]:
    """Add a column of benchmark hits. Documents are not shuffled if the benchmark fits in one automaton."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("content")
    ).distinct()
    items = materialize(items, "test-items")
    num_shards = max(1, math.ceil(items.size / settings.automaton_bytes))

    def broadcast_shard(shard: int) -> Broadcast:
        rows = items.rows.filter(
            pmod(xxhash64("item_id", "content"), lit(num_shards)) == shard
        ).collect()
        return docs.sparkSession.sparkContext.broadcast(
            vars(SuffixAutomaton.of(rows, settings.window_words))
        )

    null_hits = lit(None).cast(_SPANS_TYPE), lit(None).cast("array<string>")
    if num_shards == 1:
        return with_temp_column(docs, _scan(broadcast_shard(0), *null_hits))
    shard_hits = []
    for shard in range(1, num_shards):
        automaton_bc = broadcast_shard(shard)
        df, scan_col = with_temp_column(
            docs.select("text"), _scan(automaton_bc, *null_hits)
        )
        hits_df = df.select(
            digest(text_bytes()).alias("digest"),
            f"{scan_col}.spans",
            f"{scan_col}.item_ids",
        )
        shard_hits.append(
            materialize(hits_df.filter("size(spans) > 0"), "benchmark-hits").rows
        )
        automaton_bc.destroy()
    agg_exprs = (
        flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    merged_hits = materialize(
        reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*agg_exprs),
        "benchmark-hits",
    )
    joined_df, hits_col = join_as_struct(docs, merged_hits, digest=digest(text_bytes()))
    df, scan_col = with_temp_column(
        joined_df,
        _scan(broadcast_shard(0), col(hits_col)["spans"], col(hits_col)["item_ids"]),
    )
    return df.drop(hits_col), scan_col


def _scan(
    automaton_bc: Broadcast, prior_spans: Column, prior_item_ids: Column
) -> Column:
    """Scan each text with one shard's automaton and merge the hits with those from previous shards."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = {
        "n_words": pa.int64(),
        "spans": span_type,
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.binary(),
    }

    def scan_batch(
        texts: pa.Array, batch_spans: pa.Array, batch_item_ids: pa.Array
    ) -> pa.Array:
        automaton = SuffixAutomaton(**automaton_bc.value)
        results = []
        for text_scalar, spans, item_ids in zip(
            texts, batch_spans.to_pylist(), batch_item_ids.to_pylist()
        ):
            text = text_scalar.as_py()
            words = normalize_word_bytes(text).split()
            new_spans, new_ids = automaton.find_windows(words)
            merged = _merge_hit_spans(
                [*new_spans, *((span["start"], span["end"]) for span in spans or ())]
            )
            results.append(
                (
                    len(words),
                    merged,
                    sorted(new_ids.union(item_ids or ())),
                    _remove_word_spans(text, merged),
                )
            )
        return pa.array(results, pa.struct(fields))

    return arrow_udf(scan_batch, _SCAN_SCHEMA)(
        text_bytes(), prior_spans, prior_item_ids
    )


def _merge_hit_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes | None:
    """Remove word spans from the text. Return None if there are none, to avoid sending the text back to the JVM."""
    if not spans:
        return None
    offsets = [
        word.span() for word in re.finditer(rb"[^ ]+", normalize_word_bytes(text))
    ]
    bounds = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (offsets[start][0], offsets[end - 1][1])
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


@dataclass
class SuffixAutomaton:
    """The minimal automaton that accepts every word n-gram of any item (Blumer et al., 1985).

    A state represents the n-grams that share the same end positions. ``moves`` holds its transitions,
    ``longest`` is the length of its longest n-gram, and ``link`` is its suffix link. ``windows`` lists
    the length and item ids of each window that is a suffix of the state's longest n-gram.
    """

    moves: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    windows: list[tuple[tuple[int, frozenset[str]], ...]]

    @classmethod
    def of(
        cls, items: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> "SuffixAutomaton":
        """Build an automaton from ``(item_id, text)`` pairs."""
        automaton = cls([{}], [-1], [0], [])
        items = [
            (item_id, normalize_word_bytes(bytes(text)).split())
            for item_id, text in items
        ]
        for _, words in items:
            reduce(automaton._extend, words, 0)
        automaton._mark_windows(items, window_words)
        return automaton

    def find_windows(
        self, words: list[bytes]
    ) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the spans and item ids of all windows in ``words``, using the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        windows = self.windows
        spans = []
        item_id_sets = set()
        state = 0
        match_length = 0
        for end, word in enumerate(words, 1):
            while (target := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if target:
                state, match_length = target, match_length + 1
                for length, item_ids in windows[state]:
                    if length <= match_length:
                        spans.append((end - length, end))
                        item_id_sets.add(item_ids)
        return spans, set().union(*item_id_sets)

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _mark_windows(
        self, items: list[tuple[str | None, list[bytes]]], window_words: int
    ) -> None:
        windows_by_state: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            length, state = min(window_words, len(words)), 0
            for end, word in enumerate(words, 1):
                state = self.moves[state][word]
                if end >= length:
                    while self.longest[self.link[state]] >= length:
                        state = self.link[state]
                    windows_by_state.setdefault(state, {}).setdefault(
                        length, set()
                    ).add(item_id)
        self.windows = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            entries = tuple(
                (length, frozenset(ids - {None}))
                for length, ids in windows_by_state.get(state, {}).items()
            )
            self.windows[state] = self.windows[self.link[state]] + entries
