"""Test source mixing against hand-computed targets."""

from collections import Counter

import pytest

from holdfast.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    make_edge_case_documents,
)

# In code point order, the sources have weights 3, 1, 2, 3 and 1 and contain 1,000, 10,000, 4,000, 0 and 5,000 words.
DOCUMENTS_BY_SOURCE = {"B": 100, "a": 1000, "z": 400, None: 500}
TEN_WORDS = "w\tw\nw\x0bw\xa0w w w w w w w"
ROWS = [
    (TEN_WORDS, source)
    for source, count in DOCUMENTS_BY_SOURCE.items()
    for _ in range(count)
]
ROWS = [(doc_id, *row) for doc_id, row in enumerate([*ROWS, (None, "é"), (" ", "é")])]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, as_at_scale):
    planned = collect_and_check_passthrough(
        plan_mix(make_documents(spark, ROWS), (3, 1, 2), budget=1.4)
    )
    targets = {"B": 2000, "a": 9000, "z": 8000, "é": 0, None: 9000}
    assert {row["source"]: row["target"] for row in planned} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in planned if row["source"] == source]
        assert sum(row["size"] for row in source_rows) == source_rows[0]["source_size"]
        assert sum(row["size"] * row["copies"] for row in source_rows) == pytest.approx(
            target, rel=0.03
        )
        assert all(
            abs(row["copies"] - target / max(row["source_size"], 1)) < 1
            for row in source_rows
        )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    rows = ROWS + make_edge_case_documents(5000)
    weights = {"a": 1, "z": 0.1, None: 5}
    planned = collect_and_check_passthrough(
        plan_mix(make_documents(spark, rows), weights)
    )
    mixed = collect_and_check_passthrough(
        mix_sources(make_documents(spark, rows[::-1], partitions=5), weights)
    )
    expected = Counter(
        (row["doc_id"], row["text"], copy_no)
        for row in planned
        for copy_no in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], row["text"], row["copy_no"]) for row in mixed)
        == expected
    )
    assert {row["source"] for row in mixed} == set(weights)


def test_budget_above_all_caps_assigns_max_copies(spark):
    planned = collect_and_check_passthrough(
        plan_mix(make_documents(spark, ROWS[:150]), [1], budget=9)
    )
    assert {row["copies"] for row in planned} == {2}
