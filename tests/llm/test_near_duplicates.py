"""Test near-duplicate clusters against brute-force pairwise weighted Jaccard similarity."""

from collections import Counter
from itertools import combinations

import pytest

from holdfast.llm.near_duplicates import (
    MinHashSettings,
    dart_minhash_signatures,
    drop_near_duplicates,
    mark_near_duplicates,
    weighted_shingle_hashes,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    label_connected_components,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    make_text,
    tokenize,
)


def count_shingles(text):
    tokens = tokenize(text)
    return Counter(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(rows):
    shingle_counts = [count_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    texts = [text or "" for _, text in rows]
    edges = [
        (a, b)
        for a, b in pairs
        if texts[a] == texts[b]
        or similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    labels = label_connected_components(len(rows), edges)
    member_ids = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    return {
        row: (min(set(members) - {None}, default=None), len(members))
        for row, members in zip(rows, member_ids)
    }


@pytest.fixture(scope="module")
def rows():
    base = make_text("base", 200)
    chain = [make_text("chain", 200)]
    boundary_words = make_text("edge", 14).split()
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [make_text(seed, 60) for seed in range(20)] + chain + [base] * 30
    texts += [replace_random_words(base, seed, 1 + seed % 8) for seed in range(80)]
    texts += [f"{base} {make_text(-seed, 20 + 2 * seed)}" for seed in range(1, 40)]
    texts += [" ".join(boundary_words[:size]) for size in (14, 12, 10)]
    texts += [
        "Two words",
        "two, WORDS!",
        "two other words",
        "la " * 50,
        "la " * 45,
        "la " * 20,
    ]
    return [*enumerate(texts), *make_edge_case_documents(1000)]


def test_signatures_estimate_weighted_jaccard_similarity():
    base = make_text(1, 120)
    texts = [
        base,
        replace_random_words(base, 2, 4),
        replace_random_words(base, 3, 15),
        f"{base} {base}",
        make_text(4, 5000),
        "one",
    ]
    signatures = dart_minhash_signatures(
        *weighted_shingle_hashes([text.encode() for text in texts], 5), 2000
    )
    for text, signature in zip(texts, signatures):
        expected = similarity(count_shingles(base), count_shingles(text))
        assert (signature == signatures[0]).mean() == pytest.approx(expected, abs=0.04)
        assert (
            signature
            == dart_minhash_signatures(
                *weighted_shingle_hashes([text.encode()], 5), 2000
            )[0]
        ).all()


def test_clusters_match_brute_force(spark, rows, as_at_scale):
    marked = collect_and_check_passthrough(
        mark_near_duplicates(
            make_documents(spark, rows), MinHashSettings(block_bytes=60_000)
        )
    )
    assert len(marked) == len(rows)
    actual = {
        (row["doc_id"], row["text"]): (row["class_id"], row["class_size"])
        for row in marked
    }
    assert actual == brute_force_clusters(rows)
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in marked)


def test_keeps_one_row_per_cluster(spark, rows):
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    representatives = [
        row
        for row, (class_id, _) in brute_force_clusters(rows).items()
        if row[0] == class_id
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(deduplicated_df)
    ) == Counter(representatives)
