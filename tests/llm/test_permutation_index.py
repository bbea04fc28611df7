"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from splitframe.llm import permutation_index
from splitframe.llm.permutation_index import (
    build_index,
    footrule_distances,
    build_inverted_files,
    measure_recall,
    search,
)
from tests.compare import rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_inverted_file_footrule_distances_match_brute_force():
    generator = np.random.default_rng(0)
    query, *permutations = (generator.permutation(12)[:5] for _ in range(30))

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 5
                for pivot in range(12)
            ]
        )

    distances = footrule_distances(
        build_inverted_files(np.array(permutations), 12), query, len(permutations)
    )
    assert list(distances) == [
        np.abs(get_pivot_ranks(query) - get_pivot_ranks(permutation)).sum()
        for permutation in permutations
    ]


def test_recall_on_random_vectors_with_dense_cluster(table):
    generator = np.random.default_rng(1)
    embeddings = generator.normal(size=(9000, 64)).astype(np.float32)
    embeddings[::3] = embeddings[0] + 0.05 * embeddings[::3]
    vectors_df = table(VECTORS_SCHEMA, list(enumerate(embeddings.tolist())))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    results = search(index, queries_df).orderBy("query_id", "rank").collect()

    hits = 0
    for query_id in range(0, len(embeddings), 100):
        distances = np.linalg.norm(
            embeddings.astype(np.float64) - embeddings[query_id], axis=1
        )
        neighbours = [row for row in results if row.query_id == query_id]
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[row.vec_id] for row in neighbours), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(distances)[1:11])
        )
    assert index.n_segments == 3 and hits / len(results) >= 0.9
    assert measure_recall(index, queries_df) == pytest.approx(hits / len(results))


def test_queries_on_clustered_vectors_probe_few_balanced_segments(table, monkeypatch):
    monkeypatch.setattr(permutation_index, "_SEGMENT_VECTORS", 300)
    monkeypatch.setattr(permutation_index, "_BLOCK_QUERIES", 20)
    generator = np.random.default_rng(2)
    embeddings = generator.normal(size=(40, 32))[generator.integers(40, size=12_000)]
    embeddings += 0.3 * generator.normal(size=embeddings.shape)
    embeddings[1::3] = embeddings[1]
    vectors_df = table(VECTORS_SCHEMA, list(enumerate(embeddings.tolist())))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert (
        index.n_segments == 40
        and index.segments.selectExpr("max(size(vec_ids))").first()[0] < 400
    )
    assert permutation_index.route(index, queries_df).count() < 0.25 * 120 * 40
    assert measure_recall(index, queries_df) >= 0.95


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(cluttered):
    valid_rows = [
        (0, [1, 0]),
        (5, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (2, [7, 7]),
        (4, [4, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 0, 0],
    ]
    vectors_df = cluttered(
        VECTORS_SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert sorted(rows(results_df)) == [
        (0, 1, 5, 0),
        (0, 2, 2, 2),
        (0, 3, 3, 2),
        (0, 4, 4, 5),
    ]


def test_search_returns_smallest_ids_for_heavily_duplicated_vector(table):
    vectors_df = table(
        "vec_id bigint, embedding array<double>",
        [(vec_id, [0.1, 0.2]) for vec_id in range(1000)],
    )
    results_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=3)
    assert sorted(rows(results_df)) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_empty_tables(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_row_df = table(VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_row_df).isEmpty()
        and search(build_index(single_row_df), empty_df).isEmpty()
    )
    assert measure_recall(build_index(single_row_df), single_row_df) == 1
