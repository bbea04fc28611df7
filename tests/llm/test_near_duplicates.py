"""Test similarity sketches, connected components and near-duplicate clusters against brute force."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from splitframe.llm import near_duplicates
from splitframe.llm.arrays import GOLDEN_GAMMA, mix64
from splitframe.llm.components import connected_components
from splitframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from splitframe.llm.sketching import EMPTY_BIN, intersection_sizes, similarity_sketches
from tests.compare import rows
from tests.llm.prose import DOCUMENTS_SCHEMA, replace_random_words, generate_text, words


def extract_shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def find_duplicates_brute_force(documents):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in documents}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_root, max_root = sorted((component[left], component[right]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    )


def test_early_stopping_matches_full_sketch_and_fills_every_bin():
    sizes = np.array([1, 2, 7, 300])
    elements = mix64(np.arange(sizes.sum(), dtype=np.uint64) + 1)
    for sketch, members in zip(
        similarity_sketches(elements, sizes, 16),
        np.split(elements, np.cumsum(sizes)[:-1]),
    ):
        expected = [EMPTY_BIN] * 16
        for round_index in range(32):
            for hash_value in mix64(
                members + (round_index + 1) * GOLDEN_GAMMA % 2**64
            ).tolist():
                bin_index = (
                    (hash_value >> 40) * 16 >> 24
                    if round_index < 16
                    else round_index - 16
                )
                expected[bin_index] = min(
                    expected[bin_index], round_index << 40 | hash_value % 2**40
                )
        assert sketch.tolist() == expected and EMPTY_BIN not in expected


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_matching_bin_fraction_estimates_jaccard_similarity(size):
    starts = [pair * 10**6 + shift for pair in range(100) for shift in (0, size // 7)]
    elements = mix64(
        np.concatenate(
            [np.arange(start, start + size, dtype=np.uint64) for start in starts]
        )
    )
    sketches = similarity_sketches(elements, np.full(200, size), 280)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (
        abs(estimates.mean() - 0.75) < 0.01
        and estimates.std() < 1.1 * (0.75 * 0.25 / 280) ** 0.5
    )
    assert SimilarityConfig().miss_chance(0.75) < 3e-7


def test_intersections_are_exact(rng):
    texts = [" ".join(rng.choices("aB", k=rng.randint(0, 30))) for _ in range(25)]
    expected = [
        [len(extract_shingles(left) & extract_shingles(right)) for right in texts]
        for left in texts
    ]
    assert intersection_sizes(pa.array(texts), 5).tolist() == expected


def test_connected_components_of_long_paths_across_partitions(table, configure, rng):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    paths = [rng.sample(range(120), 120), list(range(500, 560))]
    edges = [
        *(edge for path in paths for edge in pairwise(path)),
        (900, 900),
        (501, 500),
    ]
    expected = sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
    assert (
        sorted(rows(connected_components(table("a bigint, b bigint", edges))))
        == expected
    )


@pytest.mark.parametrize("cell_bytes", [2**20, 2**16])
def test_duplicate_clusters_match_brute_force(cluttered, rng, cell_bytes):
    original = generate_text(rng, 120)
    footer = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000)
    window_words = words(rng, 400)
    boundary_words = words(rng, 13)
    texts = [
        *(replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(150)),
        *(" ".join(window_words[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{generate_text(rng, rng.randint(2, 12))} {footer}" for _ in range(60)),
        *(
            " ".join(boundary_words[:7]),
            " ".join(boundary_words[:8]),
            " ".join(boundary_words[:10]),
        ),
        *(
            long_text,
            replace_random_words(rng, long_text, 500),
            replace_random_words(rng, long_text, 5000),
        ),
        *("Two Words", "two\n\twords ", "two", "É", "é", "", "", " ", None, None),
    ]
    documents = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    clusters_df = find_duplicate_clusters(
        cluttered(DOCUMENTS_SCHEMA, [*documents, (None, original)]),
        SimilarityConfig(cell_bytes=cell_bytes),
    )
    assert sorted(rows(clusters_df)) == find_duplicates_brute_force(documents)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(
    table, rng, monkeypatch
):
    original_verified = near_duplicates._verified
    assignment_counts = []

    def verified_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_verified(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    footer = generate_text(rng, 80)
    texts = [f"{generate_text(rng, 22)} {footer}" for _ in range(1200)]
    documents = list(enumerate([*texts, *(f"again {text}" for text in texts[:300])]))
    clusters_df = find_duplicate_clusters(
        table(DOCUMENTS_SCHEMA, documents), SimilarityConfig(cell_bytes=2**16)
    )
    assert sorted(rows(clusters_df)) == find_duplicates_brute_force(documents)
    # Comparing every document against every cell would require 200 assignments per document.
    assert sum(assignment_counts) < 30 * len(documents)


def test_deduplication_keeps_one_unchanged_row_per_cluster(cluttered):
    expected = [(1, "a b c"), (3, None), (4, ""), (5, "m n"), (8, "x")]
    docs_df = cluttered(
        DOCUMENTS_SCHEMA,
        [
            *expected,
            (1, "a b c"),
            (2, "A b  c"),
            (5, "p q"),
            (6, "P q"),
            (7, "M n"),
            (None, "y"),
        ],
    )
    assert sorted(rows(drop_near_duplicates(docs_df))) == sorted(
        rows(cluttered(DOCUMENTS_SCHEMA, expected))
    )


def test_empty_table(table):
    assert find_duplicate_clusters(table(DOCUMENTS_SCHEMA, [])).isEmpty()
