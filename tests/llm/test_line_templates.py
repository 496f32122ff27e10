"""Test line template detection against injected boilerplate and a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from holdfast.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    mark_template_lines,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    make_edge_case_documents,
    make_text,
)


def masked(line):
    tokens = re.findall(r"[^\x00-\x20]+", line)
    fields = [None if re.search("[0-9@/]", token) else token for token in tokens]
    return tuple(fields if 2 * fields.count(None) <= len(tokens) else tokens)


def reference_dropped_lines(texts):
    lines_by_text = {text: list(map(masked, text.split("\n"))) for text in texts}
    distinct_lines = {
        line for lines in lines_by_text.values() for line in lines if line
    }
    token_counts = Counter(
        (len(line), line[:2], *field)
        for line in distinct_lines
        for field in enumerate(line)
    )

    def infer_template(line):
        counts = [
            token_counts[len(line), line[:2], *field] for field in enumerate(line)
        ]
        support = sorted(counts, reverse=True)[: max(math.ceil(3 * len(line) / 5), 4)][
            -1
        ]
        return tuple(
            token if 2 * count > support else None for token, count in zip(line, counts)
        )

    texts_by_template = defaultdict(set)
    for text, lines in lines_by_text.items():
        for line in filter(None, lines):
            texts_by_template[infer_template(line)].add(text)
    recurring_lines = {
        line
        for line in distinct_lines
        if len(texts_by_template[infer_template(line)]) >= 5
    }
    return {
        text: [line_no for line_no, line in enumerate(lines) if line in recurring_lines]
        for text, lines in lines_by_text.items()
    }


def test_drops_boilerplate_with_variable_fields_and_keeps_prose(spark):
    def make_boilerplate(seed):
        byline = (
            f"Posted by {make_text(seed, 1)} in the section {make_text(-seed, 1)} today"
        )
        return [byline, f"Page {seed} of 90", "Accept all cookies"]

    rare_line = "\nFour texts say this."
    bodies = [
        f"In the {make_text(f'body {i}', 6)}\n\n{i} {i + 1} {i + 2}"
        + rare_line * (i < 4)
        for i in range(12)
    ]
    rows = [
        (i, "\n".join([make_boilerplate(i + 1)[0], body, *make_boilerplate(i + 1)[1:]]))
        for i, body in enumerate(bodies)
    ]
    duplicates = [(i, make_text("copied", 12)) for i in range(20, 30)]
    docs = make_documents(spark, [*rows, *duplicates, (40, "Accept  all cookies\r")])

    cleaned_df = drop_template_lines(docs)
    assert cleaned_df.columns == docs.columns
    expected = {**dict(enumerate(bodies)), **dict(duplicates), 40: ""}
    assert {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_and_check_passthrough(cleaned_df)
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    keep_first_rows = collect_and_check_passthrough(
        drop_template_lines(docs, TemplateSettings(keep_first=True))
    )
    assert {row["doc_id"]: row["text"] for row in keep_first_rows} == {
        **expected,
        0: rows[0][1],
    }


@pytest.mark.parametrize("leaf_tokens", [2**17, 150])
def test_single_task_and_multi_task_leaves_match_reference(
    spark, as_at_scale, leaf_tokens
):
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "d", "e", "f", "7", "x@y"]
    weights = [30, 6, 3, 2, 2, 1, 2, 1]
    lines = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 9)))
        for _ in range(900)
    ]
    rows = [
        *enumerate("\n".join(lines[start : start + 6]) for start in range(0, 900, 6)),
        *make_edge_case_documents(1000),
    ]
    marked = collect_and_check_passthrough(
        mark_template_lines(
            make_documents(spark, rows), TemplateSettings(leaf_tokens=leaf_tokens)
        )
    )
    expected = reference_dropped_lines([text or "" for _, text in rows])
    assert len(marked) == len(rows)
    for row in marked:
        assert row["dropped_lines"] == expected[row["text"] or ""]
        remaining_lines = [
            line
            for line_no, line in enumerate((row["text"] or "").split("\n"))
            if line_no not in row["dropped_lines"]
        ]
        assert row["clean_text"] == (row["text"] and "\n".join(remaining_lines))
