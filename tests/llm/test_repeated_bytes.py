"""Test repeated passage removal against a brute-force index of every byte window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.repeated_bytes import (
    RepeatSettings,
    remove_repeated_bytes,
    find_repeated_suffixes,
)
from holdfast.llm.text import TextBuffer
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    make_text,
)


def reference_removal_masks(rows, window):
    """Return a boolean mask of the bytes to remove for each (doc_id, text) pair."""
    texts = {row: (row[1] or "").encode() for row in rows}
    min_id_by_window = {}
    masks = {}
    for doc_id, text in sorted(
        (doc_id, text) for (doc_id, _), text in texts.items() if doc_id is not None
    ):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(text[start : start + window], doc_id)
    for row, text in texts.items():
        masks[row] = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if (
                row[0] is not None
                and min_id_by_window[text[start : start + window]] < row[0]
            ):
                masks[row][start : start + window] = True
    return masks


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.sets(st.integers(0, 21), max_size=2)),
        max_size=30,
    )
)
def test_radix_sort_groups_equal_windows_only(suffixes):
    strings = [
        bytes(200 if pos in changed_positions else 0 for pos in range(22))
        for _, changed_positions in suffixes
    ]
    texts = TextBuffer(strings)
    ids = np.array([doc_id for doc_id, _ in suffixes], int)
    expected = [
        any(b[:20] == a[:20] and j < i for j, b in zip(ids, strings))
        for i, a in zip(ids, strings)
    ]
    assert (
        find_repeated_suffixes(texts.octets, texts.bounds[:-1], ids, 20).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "limits", [RepeatSettings(), RepeatSettings(window=17, sort_size=200)]
)
def test_removed_bytes_match_reference(spark, limits, request):
    if limits.window != 50:
        request.getfixturevalue("as_at_scale")
    rng = random.Random(7)
    passage = make_text("passage", 60)
    alphabet = "".join(map(chr, range(40, 120)))
    texts = [
        f"{make_text(i, 20)}{passage[i : i + 30 + 2 * i]}{make_text(-i, 20)}"
        for i in range(60)
    ]
    texts += (
        [replace_random_words(passage, i, 3) for i in range(10)]
        + [passage] * 5
        + [make_text("self", 20) * 3]
    )
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(20)] + [
        "é" * 60,
        "a" + "é" * 30 + "è",
    ]
    texts += [
        alphabet,
        f"!{alphabet[: limits.window - 1]}!",
        f"#{alphabet[3 : 3 + limits.window]}#",
        "x" * 70,
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        *make_edge_case_documents(1000),
        (None, passage),
        (2000, make_text("long", 40_000)[100_000:150_000]),
    ]

    actual = collect_and_check_passthrough(
        remove_repeated_bytes(make_documents(spark, rows), limits)
    )
    expected = reference_removal_masks(rows, limits.window)
    assert len(actual) == len(rows)
    for row in actual:
        mask = expected[row["doc_id"], row["text"]]
        text = (row["text"] or "").encode()
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        assert [
            boundary for span in row["removed_spans"] for boundary in span.values()
        ] == boundaries
        assert row["kept_bytes"] == np.frombuffer(text, np.uint8)[~mask].tobytes()
        assert (
            len(row["kept_bytes"]) - len(boundaries)
            <= len(row["kept_text"].encode())
            <= len(row["kept_bytes"])
        )
