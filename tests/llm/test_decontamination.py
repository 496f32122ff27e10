"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.decontamination import (
    ContaminationSettings,
    SuffixAutomaton,
    decontaminate,
    mark_contamination,
)
from holdfast.session import create_literal_df
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    make_edge_case_documents,
    make_text,
    tokenize,
)

BENCHMARK_ITEMS = [
    (2, make_text("a", 30)),
    (10, make_text("a", 15)),
    (7, "Short item!"),
    (7, "Again"),
]
BENCHMARK_ITEMS += [(None, "no id"), (8, None), (9, "...")]
short_texts = st.lists(st.sampled_from("abc"), max_size=14).map(" ".join)


def search(text, items, ngram_size):
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_tokens = tokenize(item)
        window_size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[pos : pos + window_size])
            for pos in range(len(item_tokens) - window_size + 1)
            if window_size
        }
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + window_size]) in ngrams:
                matched_positions.update(range(pos, pos + window_size))
                matched_ids.add(item_id)
    return matched_positions, sorted(map(str, matched_ids - {None}))


@pytest.fixture
def benchmark_items(spark):
    return create_literal_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(short_texts, max_size=5), short_texts, st.integers(1, 5))
def test_automaton_matches_brute_force_search(items, text, ngram_size):
    automaton = SuffixAutomaton.of(
        [(str(index), item.encode()) for index, item in enumerate(items)], ngram_size
    )
    spans, item_ids = automaton.find_windows(text.encode().split())
    assert (
        {pos for span in spans for pos in range(*span)},
        sorted(item_ids),
    ) == search(text, enumerate(items), ngram_size)


@pytest.mark.parametrize("automaton_bytes", [2**20, 300])
def test_mark_contamination_reports_matches_and_coverage(
    spark, benchmark_items, automaton_bytes
):
    texts = [
        make_text("a", 12),
        make_text("a", 13).replace(" ", ",\n"),
        f"{make_text(1, 20)} {make_text('a', 30)} SHORT item again",
        f"short item {make_text(2, 38)}",
        f"short item {make_text(2, 39)}",
        "there is no id",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(100)]
    config = ContaminationSettings(automaton_bytes=automaton_bytes)
    marked_rows = collect_and_check_passthrough(
        mark_contamination(make_documents(spark, rows), benchmark_items, config)
    )
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        matched_positions, item_ids = search(row["text"], BENCHMARK_ITEMS, 13)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(tokenize(row["text"])),
            len(matched_positions),
            item_ids,
        )
        assert tokenize(row["clean_text"]) == [
            word
            for pos, word in enumerate(tokenize(row["text"]))
            if pos not in matched_positions
        ]
    assert {row["doc_id"] for row in marked_rows if row["contaminated"]} == {1, 2, 3, 5}


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(
    spark, benchmark_items
):
    clean_text = make_text(3, 100)
    docs_df = make_documents(
        spark,
        [
            (1, "a short item"),
            (2, f"Ça: Short, item. {clean_text}"),
            (3, clean_text),
            (4, None),
        ],
    )
    results_by_id = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_and_check_passthrough(
            decontaminate(docs_df, benchmark_items)
        )
    }
    assert results_by_id == {
        2: (f"Ça: . {clean_text}", len(clean_text) + 6),
        3: (clean_text, len(clean_text)),
        4: (None, None),
    }
    assert decontaminate(docs_df, benchmark_items.limit(0)).count() == 4
