"""Test license scanning against brute-force containment over all template and block pairs."""

import random

import pytest

from holdfast.llm.licenses import (
    TEMPLATES,
    LicenseSettings,
    match_templates,
    scan_licenses,
)
from holdfast.llm.queries import license_labels
from holdfast.session import create_literal_df
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    make_edge_case_documents,
    make_text,
    get_shuffled_columns,
    tokenize,
)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(3)
    template_words = [word for _, text in TEMPLATES for word in tokenize(text)]
    blocks = [
        " ".join(
            [
                *(word for word in tokenize(text) if rng.random() < 0.75),
                *rng.sample(template_words, 3),
                make_text(i, 2),
            ]
        )
        for i, (_, text) in enumerate(TEMPLATES * 12)
    ]
    rows = [("text", *block) for block in enumerate(blocks)]
    blocks_df = create_literal_df(
        spark, rows, "digest string, block_no int, block string"
    )
    matches = match_templates(blocks_df, LicenseSettings(threshold=threshold)).collect()
    all_pairs = (
        (
            block_no,
            template_no,
            len(set(tokenize(block)) & set(tokenize(text))) / len(set(tokenize(text))),
        )
        for block_no, block in enumerate(blocks)
        for template_no, (_, text) in enumerate(TEMPLATES)
    )
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    assert (
        sorted((row.block_no, row.template_no, row.containment) for row in matches)
        == expected
    )
    assert len(expected) > 100


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_multiline_notice_is_matched_as_one_block(spark, line_break):
    lines = [
        "# Copyright of the made-up authors.",
        "# Redistribution and use in source and binary forms, with",
        "# or without modification, are permitted.",
        "# Every other file of this folder was written by students under the",
        "",
        "# MIT staff paid the license fee.",
    ]
    [row] = collect_and_check_passthrough(
        scan_licenses(make_documents(spark, [(1, line_break.join(lines))]))
    )
    assert row["notices"] == [{"block_no": 1, "label": "bsd", "containment": 1.0}]


def test_license_labels_does_not_shuffle_text_column(spark, small_data, as_at_scale):
    assert "text" not in get_shuffled_columns(license_labels(spark, small_data))


def test_detects_license_phrases_and_notices(spark, as_at_scale):
    cases = {
        "Intro.\nLicensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], [3]),
        "Released under the MIT License.\nALL rights\nreserved; cc-by cc": (
            ["cc-by", "mit", "reserved"],
            [5, 8],
        ),
        "Licensed under the Apache Licence, Version 2.0": (["apache-2.0"], []),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["gpl"],
            [7],
        ),
        "The license fee at MIT\nis under review, acc by": ([], []),
    }
    rows = [*enumerate([*cases, *cases]), *make_edge_case_documents(100)]
    scanned = collect_and_check_passthrough(scan_licenses(make_documents(spark, rows)))
    assert len(scanned) == len(rows)
    for row in scanned:
        assert row["n_words"] == len(tokenize(row["text"]))
        assert (
            row["licenses"],
            [mention["word_no"] for mention in row["mentions"]],
        ) == cases.get(row["text"], ([], []))
    assert [row["notices"] for row in scanned if row["doc_id"] == 2] == [
        [{"block_no": 0, "label": "apache-2.0", "containment": 7 / 8}]
    ]


def test_matches_whole_words_with_ascii_only_case_folding(spark):
    settings = LicenseSettings(
        templates=[("own", "kept été")], phrases={"kept été": "named"}
    )
    matching = ["KEPT_éTé", "😀 Kept--été."]
    non_matching = [
        "\N{KELVIN SIGN}ept été",
        "kept ÉTÉ",
        "😀kept été",
        "kept étés",
        "unkept été",
    ]
    scanned = collect_and_check_passthrough(
        scan_licenses(
            make_documents(spark, list(enumerate(matching + non_matching))), settings
        )
    )
    for row in scanned:
        assert row["licenses"] == (["named", "own"] if row["text"] in matching else [])
        assert row["n_words"] == len(tokenize(row["text"]))
