import numpy as np
import pytest

from tallygrid.llm.embedding_dedup import (
    find_embedding_duplicates,
    cosine_upper_bounds,
    quantise,
)
from tests.llm.corpus import (
    collect_sorted,
    reference_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_dedup(spark, rows, **options):
    result_df = find_embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), **options
    )
    return [
        (row["n_links"], row["component_id"], row["kept"])
        for row in collect_sorted(result_df, "vec_id")
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 2000])
def test_cosine_upper_bound_holds_and_is_usually_tight(dimensions):
    vectors = normalize_vectors(
        np.random.default_rng(1).standard_t(3, (300, dimensions))
    )
    quantised = quantise(vectors)
    slack = cosine_upper_bounds(quantised, quantised) - vectors @ vectors.T
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and np.median(slack) < 0.08


@pytest.mark.parametrize("block_rows", [40, 4000])
def test_links_match_brute_force(spark, block_rows):
    rng, count = np.random.default_rng(2), 4000
    centroids = rng.normal(size=(100, 16))
    vectors = centroids[rng.integers(100, size=count)] + 0.17 * rng.normal(
        size=(count, 16)
    )
    vectors[-100:] = vectors[rng.integers(10, size=100)]
    labels = rng.integers(2, size=count)
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(count, dtype=bool)
    )
    expected = reference_components(list(range(count)), np.argwhere(adjacency).tolist())

    actual = run_dedup(
        spark,
        list(zip(range(count), vectors.tolist(), labels.tolist())),
        block_rows=block_rows,
    )
    assert actual == [
        (adjacency[vec_id].sum(), expected[vec_id], expected[vec_id] == vec_id)
        for vec_id in range(count)
    ]


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = (
        [(vector, 1) for vector in invalid_vectors]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 1), ([1.0, 0.0, 0.0], 1)]
    )
    actual = run_dedup(spark, [(vec_id, *row) for vec_id, row in enumerate(rows)])
    assert actual == [(0, vec_id, True) for vec_id in range(len(rows))]


def test_handles_extreme_magnitudes_duplicate_and_null_ids_and_empty_input(spark):
    rows = [
        (1, [1e300, 1e300], 1),
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    assert run_dedup(spark, rows) == [
        (1, 1, True),
        (1, 1, True),
        (1, 1, False),
        (0, None, True),
    ]
    assert run_dedup(spark, []) == []
