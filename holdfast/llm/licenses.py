"""Detect license notices with an exact set-similarity join of text blocks and templates (PPJoin; Xiao et al., 2008).

A block matches a template if it contains at least a threshold fraction of the template's distinct
words. Words are ranked by ascending corpus frequency. Length, prefix and positional filters then
prune almost every candidate pair before its overlap is computed, with no false negatives.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from holdfast.llm.frames import join_as_struct, with_temp_column, materialize
from holdfast.llm.text import (
    SEPARATOR_CHARS,
    WORD_PATTERN,
    digest,
    normalize_word_bytes,
    text_bytes,
    extract_words,
)

# Phrases that identify a license wherever their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Standard short notices for common licenses, and distinctive sentences from the license texts.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "under the BSD License"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "under the MIT License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
# Matches a line break, unless it only wraps a long line mid-sentence.
BLOCK_SEPARATOR_PATTERN = r"\n(?<![^\n]{50}[\p{L},]\r?\n)"
_NOTICES_TYPE = "array<struct<block_no: int, label: string, containment: double>>"


@dataclass(frozen=True)
class LicenseSettings:
    """License scan settings. ``templates`` are (label, text) pairs; ``block_separator`` is the block delimiter regex."""

    templates: Sequence[tuple[str, str]] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    threshold: float = 0.8
    block_separator: str = BLOCK_SEPARATOR_PATTERN


def scan_licenses(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``notices`` and ``licenses`` (the sorted union of mention and notice labels).

    A mention holds a phrase's starting ``word_no`` and label. A notice holds a block number with the
    label and containment of a matching template, unless another template matches a strict superset
    of those words, or the same words with higher containment. A block is a line, or the lines of a
    wrapped sentence. Null and empty texts yield zero words and empty arrays. Duplicate rows get
    identical results.
    """
    texts = docs.select(digest(text_bytes()).alias("digest"), "text")
    blocks = texts.select(
        "digest",
        posexplode(split("text", settings.block_separator)).alias("block_no", "block"),
    )
    notices = materialize(
        _best_matches(match_templates(blocks, settings)), "license-notices"
    )
    text = coalesce("text", lit(""))
    phrase_pattern = "(?i)" + "|".join(
        f"[{SEPARATOR_CHARS}]+".join(_tokenize(phrase)) for phrase in settings.phrases
    )
    # Compute text-derived columns before the join, so the text is shuffled only if the caller selects it.
    annotated, words_col = with_temp_column(
        docs, when(text.rlike(phrase_pattern), extract_words(text))
    )
    n_words = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    mentions = _find_license_mentions(col(words_col), settings.phrases)
    annotated, summary_col = with_temp_column(
        annotated, struct(n_words.alias("n_words"), mentions.alias("mentions"))
    )
    annotated, notices_col = join_as_struct(
        annotated.drop(words_col), notices, digest=digest(text_bytes())
    )
    new_columns = {name: col(summary_col)[name] for name in ("n_words", "mentions")}
    new_columns["notices"] = coalesce(
        col(notices_col)["notices"], array().cast(_NOTICES_TYPE)
    )
    new_columns["licenses"] = array_sort(
        array_union(new_columns["mentions"]["label"], new_columns["notices"]["label"])
    )
    return annotated.withColumns(new_columns).drop(notices_col, summary_col)


def match_templates(
    blocks: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Join (``digest``, ``block_no``, ``block``) rows to every template that meets the containment threshold.

    Returns the block's keys, ``template_no``, ``label``, ``containment`` and the ranks of the
    ``shared`` words. Out-of-vocabulary words cannot contribute to an overlap, so they are dropped first.
    """
    spark = blocks.sparkSession
    templates = [(label, set(_tokenize(text))) for label, text in settings.templates]
    vocabulary = sorted(set().union(*(words for _, words in templates)))
    word_sets, words_col = with_temp_column(
        blocks, _extract_vocabulary_words(col("block"), vocabulary)
    )
    word_sets = word_sets.select("digest", "block_no", col(words_col).alias("words"))
    word_sets = materialize(word_sets.filter("size(words) > 0"), "block-words").rows

    word_counts = dict(
        word_sets.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_ranks = {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: word_counts.get(word, 0))
        )
    }
    prefix_index = _build_prefix_index(templates, word_ranks, settings.threshold)
    index_schema = "rank int, template_no int, label string, template array<int>, needed int, template_position int"

    prefix_words = [
        word
        for word in vocabulary
        if any(entry["rank"] == word_ranks[word] for entry in prefix_index)
    ]
    length_filter = size("words") >= min(
        (entry["needed"] for entry in prefix_index), default=1
    )
    candidates = word_sets.filter(
        length_filter & exists("words", lambda word: word.isin(prefix_words))
    )
    rank_lookup = _literal_table(
        spark,
        [{"word": word, "rank": rank} for word, rank in word_ranks.items()],
        "word string, rank int",
    )
    ranked_words = candidates.select(
        "digest", "block_no", explode("words").alias("word")
    ).join(rank_lookup, "word")
    block_ranks = ranked_words.groupBy("digest", "block_no").agg(
        sort_array(collect_set("rank")).alias("ranks")
    )

    probes = block_ranks.select("*", posexplode("ranks").alias("position", "rank"))
    probes = probes.join(_literal_table(spark, prefix_index, index_schema), "rank")
    prefix_matches = probes.filter("position <= size(ranks) - needed")
    pairs = prefix_matches.groupBy(
        "digest", "block_no", "template_no", "label", "needed", "ranks", "template"
    ).agg(
        expr(
            "count(*) + least(size(ranks) - max(position), size(template) - max(template_position)) - 1 AS at_most"
        )
    )
    overlaps = pairs.filter("at_most >= needed").withColumn(
        "shared", array_intersect("ranks", "template")
    )
    return overlaps.filter("size(shared) >= needed").selectExpr(
        "digest",
        "block_no",
        "template_no",
        "label",
        "size(shared) / size(template) AS containment",
        "shared",
    )


def _tokenize(text: str) -> list[str]:
    return [word.decode() for word in normalize_word_bytes(text.encode()).split()]


def _extract_vocabulary_words(text: Column, vocabulary: list[str]) -> Column:
    """Extract the distinct words of ``text`` that appear in ``vocabulary``, which must be sorted.

    Other words are never copied or lowercased: the regex's own case folding covers exactly A to Z.
    """
    by_initial = groupby(vocabulary, key=lambda word: word[0])
    alternation = "|".join(
        f"{initial}(?:{'|'.join(word[1:] for word in words)})"
        for initial, words in by_initial
    )
    matches = regexp_extract_all(
        concat(lit(" "), text),
        lit(f"[{SEPARATOR_CHARS}]((?i:{alternation}))(?![^{SEPARATOR_CHARS}])"),
        1,
    )
    return array_distinct(extract_words(array_join(array_distinct(matches), " ")))


def _build_prefix_index(
    templates: list[tuple[str, set[str]]], word_ranks: dict[str, int], threshold: float
) -> list[dict]:
    """Index each template's rarest words, enough that a block must contain at least one to reach the threshold."""
    index = []
    for template_no, (label, words) in enumerate(templates):
        ranks, min_overlap = sorted(map(word_ranks.get, words)), max(
            1, math.ceil(threshold * len(words) - 1e-9)
        )
        template = {
            "template_no": template_no,
            "label": label,
            "template": ranks,
            "needed": min_overlap,
        }
        index += [
            {**template, "template_position": pos, "rank": ranks[pos]}
            for pos in range(len(ranks) - min_overlap + 1)
        ]
    return index


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a broadcast DataFrame from settings-derived rows, embedded as a literal in the query plan."""
    rows_literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(spark.range(1).select(inline(rows_literal)))


def _best_matches(matches: DataFrame) -> DataFrame:
    """Collect ``notices`` per text. Related licenses share most words, so a block's dominated matches are dropped."""
    all_matches = collect_list(struct("label", "containment", "shared")).alias("all")
    by_block = matches.groupBy("digest", "block_no").agg(all_matches)
    is_dominated = """size(array_except(one.shared, other.shared)) = 0
        AND (size(other.shared) > size(one.shared) OR other.containment > one.containment)"""
    best_matches = by_block.selectExpr(
        "digest",
        "block_no",
        f"inline(filter(all, one -> NOT exists(all, other -> {is_dominated})))",
    )
    notices = sort_array(collect_set(struct("block_no", "label", "containment")))
    return best_matches.groupBy("digest").agg(notices.alias("notices"))


def _find_license_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase_mentions(phrase: list[str], label: str) -> Column:
        def position_if_match(word: Column, pos: Column) -> Column:
            return when(
                (word == phrase[0])
                & (F.slice(words, pos + 1, len(phrase)) == lit(phrase)),
                pos,
            )

        starts = when(
            array_contains(words, phrase[0]),
            array_compact(transform(words, position_if_match)),
        )
        return transform(
            coalesce(starts, array()), lambda pos: struct(pos.cast("long"), lit(label))
        )

    mentions_type = "array<struct<word_no: long, label: string>>"
    mentions = (
        find_phrase_mentions(_tokenize(phrase), label).cast(mentions_type)
        for phrase, label in phrases.items()
    )
    return array_sort(concat(array().cast(mentions_type), *mentions))
