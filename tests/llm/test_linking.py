"""Test connected components and the underlying array helpers."""

import random
from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import merge_spans, intersection_counts, component_labels
from holdfast.llm.linking import connected_components
from holdfast.session import create_literal_df
from tests.llm.corpus import label_connected_components

small_sets = st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=6)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_component_labels_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    labels = label_connected_components(20, edges)
    assert component_labels(20, left, right).tolist() == [
        labels.index(label) for label in labels
    ]


@settings(deadline=None)
@given(small_sets, small_sets)
def test_intersection_counts_match_set_intersection_sizes(left, right):
    flattened = [
        (np.array([*chain(*sets)], int), np.array([*map(len, sets)]))
        for sets in (left, right)
    ]
    assert intersection_counts(*flattened[0], *flattened[1], width=4).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, int).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((doc_id, end) in covered for doc_id, _, end in merged)


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(40)] + [
        (99, node) for node in range(50, 100)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    components = connected_components(
        create_literal_df(spark, edges, "node long, parent long")
    )
    labels = label_connected_components(200, edges)
    expected = [
        (node, labels.index(label))
        for node, label in enumerate(labels)
        if labels.index(label) != node
    ]
    assert sorted(map(tuple, components.rows.collect())) == expected
