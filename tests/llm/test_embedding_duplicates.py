"""Test embedding similarity links against brute-force pairwise cosine similarity."""

import math

import numpy as np

from holdfast.llm.embedding_duplicates import ForestSettings, mark_similar_vectors
from holdfast.session import create_literal_df
from tests.llm.corpus import (
    collect_and_check_passthrough,
    label_connected_components,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_deep_trees_match_brute_force_links(spark, as_at_scale):
    rng = np.random.default_rng(8)
    vectors = [vector / np.linalg.norm(vector) for vector in rng.normal(size=(900, 32))]
    vectors += [
        make_vector_at_cosine(vectors[i], (0.9301, 0.9299, 0.96)[i % 3], rng)
        for i in range(300)
    ]
    vectors += [make_vector_at_cosine(vectors[400], 0.998, rng) for _ in range(200)] + [
        vectors[500]
    ] * 100
    for _ in range(12):
        vectors.append(make_vector_at_cosine(vectors[-2], 0.95, rng))
    matrix = np.array(vectors)
    labels = np.arange(len(vectors)) % 2
    adjacency = (
        (matrix @ matrix.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    components = label_connected_components(
        len(matrix), np.argwhere(adjacency).tolist()
    )

    rows = [
        (i, (vector * (1 + i % 3)).tolist(), i % 2) for i, vector in enumerate(vectors)
    ]
    embeddings_df = with_clashing_columns(create_literal_df(spark, rows, SCHEMA))
    marked = collect_and_check_passthrough(
        mark_similar_vectors(embeddings_df, ForestSettings(leaf_size=40))
    )
    actual = sorted(
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in marked
    )
    assert actual == [
        (
            i,
            adjacency[i].sum(),
            components.index(component),
            components.index(component) == i,
        )
        for i, component in enumerate(components)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    linked = [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (40, [1e-300, 2e-300], 1),
    ]
    rows = [(i, *row) for i, row in enumerate(isolated)] + linked
    marked = collect_and_check_passthrough(
        mark_similar_vectors(
            with_clashing_columns(create_literal_df(spark, rows, SCHEMA))
        )
    )
    assert len(marked) == len(rows)
    assert {
        row["vec_id"]: (row["n_links"], row["component_id"], row["kept"])
        for row in marked
    } == {
        **{i: (0, i, True) for i in range(len(isolated))},
        **{vec_id: (3, 40, vec_id == 40) for vec_id in (40, 50, None)},
    }
