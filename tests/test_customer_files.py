"""Tests for CSV line parsing and line numbering. The malformed lines are synthetic test data."""

import csv
import random

import pytest

from holdfast.operators.customer_files import CustomerFiles, split_malformed_lines
from holdfast.plans.ingestion import ingest_files
from holdfast.schema import FILE_LINES_SCHEMA
from tests.builders import collect_by_key, table


def reference_split_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "after quote" if char == '"' else state
            fields[-1] += char if char != '"' else ""
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "after quote" else ""
            state = "quoted"
        elif char == '"' or state == "after quote":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def make_customer_file(spark, *lines, **options) -> CustomerFiles:
    rows = [
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    return CustomerFiles(table(spark, rows, FILE_LINES_SCHEMA), **options)


def test_parsing_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "a", " ", "😀", "\\", "NA"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(3000)]
    parsed_df = make_customer_file(
        spark, "gender,partner,contract", *lines
    ).parsed_lines()
    records, malformed = (
        collect_by_key(df, "line_no") for df in split_malformed_lines(parsed_df)
    )

    assert len(records) + len(malformed) == len(lines) and len(records) > 500
    for line_no, line in enumerate(lines, start=1):
        fields = reference_split_csv_line(line)
        if fields is None or len(fields) > 3:
            assert malformed[line_no].line == line
        else:
            row, padded = records[line_no], [*fields, "", ""][:3]
            assert [row.gender, row.partner, row.contract] == [
                None if text in ("", "NA") else text for text in padded
            ]


def test_header_names_must_match_exactly_unless_loose(spark):
    lines = ("customerID, MonthlyCharges ,StreamingTV,tenure", "c-1,20.5,Yes,3")
    strict, loose = (
        make_customer_file(spark, *lines, loose_headers=option).records().first()
        for option in (False, True)
    )
    assert (
        strict.customer_id,
        strict.monthly_charges,
        strict.streaming_tv,
        strict.tenure,
    ) == (None, None, None, 3)
    assert (
        loose.customer_id,
        loose.monthly_charges,
        loose.streaming_tv,
        loose.tenure,
    ) == ("c-1", 20.5, "Yes", 3)


@pytest.mark.parametrize("header", ['gender,"part', ""])
def test_lines_without_valid_header_are_quarantined(spark, header):
    customer_files = make_customer_file(spark, header, "Male,No")
    assert customer_files.records().isEmpty()
    assert split_malformed_lines(customer_files.parsed_lines())[1].collect() == [
        (1, 1, "Male,No", "no readable header")
    ]


def test_null_tokens_are_configurable(spark):
    row = (
        make_customer_file(spark, "gender,partner", "NA,?", null_tokens=["?"])
        .records()
        .first()
    )
    assert (row.gender, row.partner) == ("NA", None)
