"""Test suffix sorting and repeated span removal against brute-force implementations."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from splitframe.llm.arrays import GOLDEN_GAMMA
from splitframe.llm.repeated_spans import find_repeats, remove_repeats
from splitframe.llm.suffix_sort import Suffixes
from tests.compare import rows
from tests.llm.prose import DOCUMENTS_SCHEMA, replace_random_words, generate_text

SUFFIXES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)


def find_spans_brute_force(documents, length):
    seen, results = set(), []
    for doc_id, text in sorted(documents, key=lambda row: row[0]):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                deduplicated,
            )
        )
    return sorted(results)


def collect_span_results(df):
    return sorted(
        (doc_id, size, list(map(tuple, spans)), bytes(content))
        for doc_id, size, spans, content in rows(df)
    )


# Bases 0 and 1 cause many hash collisions between distinct prefixes.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 0, 1])
@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2), SUFFIXES_STRATEGY), max_size=40))
def test_sorts_suffixes_within_groups_despite_hash_collisions(base, items):
    items.sort(key=lambda item: item[0])
    data = np.frombuffer(
        b"".join(suffix.ljust(9, b"?") for _, suffix in items), np.uint8
    ).reshape(-1, 9)
    suffixes = Suffixes(data, np.array([len(suffix) for _, suffix in items]), base)
    order, common_prefix_lengths = suffixes.sort(
        np.array([group for group, _ in items])
    )
    sorted_items = [items[index] for index in order]
    assert sorted_items == sorted(items) and sorted(order) == list(range(len(items)))
    assert list(common_prefix_lengths) == [
        (
            len(os.path.commonprefix([previous[1], item[1]]))
            if previous[0] == item[0]
            else -1
        )
        for previous, item in zip([(None, b""), *sorted_items], sorted_items)
    ]


def test_hashed_common_extensions_match_exact_extensions():
    generator = np.random.default_rng(0)
    suffixes = Suffixes(
        (generator.random((200, 100)) < 0.01).astype(np.uint8),
        generator.integers(0, 101, 200),
    )
    left, right = generator.integers(0, 200, (2, 5000))
    assert np.array_equal(
        suffixes.hashed_extensions(left, right), suffixes.exact_extensions(left, right)
    )


@pytest.mark.parametrize("group_size", [2048, 2])
def test_100_byte_repeats_match_brute_force(cluttered, rng, group_size):
    original = generate_text(rng, 300)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 12)
    min_span = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        *(replace_random_words(rng, original, rng.randint(0, 12)) for _ in range(40)),
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
            for _ in range(10)
        ),
        *(
            f"{generate_text(rng, 8)}\n{line}\n{generate_text(rng, 8)}"
            for _ in range(150)
        ),
        *(
            f"<{min_span}>",
            f"[{min_span}]",
            f"({min_span[:99]})",
            min_span[:50],
            min_span[50:],
            min_span,
        ),
        *("a" * 3000, "ab" * 700, "a" * 99, "", None, "short", "short"),
        f"{generate_text(rng, 30_000)} {original} {passage}{passage}",
    ]
    documents = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    documents += [(9000, generate_text(rng, 40))] * 2
    repeats_df = find_repeats(
        cluttered(DOCUMENTS_SCHEMA, [*documents, (None, original)]),
        group_size=group_size,
    )
    assert collect_span_results(repeats_df) == find_spans_brute_force(documents, 100)


@pytest.mark.parametrize("length", [1, 5, 24])
def test_short_repeats_over_small_alphabet_match_brute_force(table, rng, length):
    documents = [
        (doc_id, "".join(rng.choices("aaaaaabé", k=rng.randint(0, 200))))
        for doc_id in range(80)
    ]
    assert collect_span_results(
        find_repeats(table(DOCUMENTS_SCHEMA, documents), length, group_size=20)
    ) == find_spans_brute_force(documents, length)


def test_remove_repeats_preserves_schema_and_character_boundaries(cluttered):
    documents = [
        (1, "é0123456789ä"),
        (2, "x©0123456789öy"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    docs = cluttered(DOCUMENTS_SCHEMA, documents)
    result = remove_repeats(docs, min_length=10)
    assert result.dtypes == docs.dtypes
    assert sorted(rows(result)) == sorted(
        rows(cluttered(DOCUMENTS_SCHEMA, [documents[0], (2, "xy"), *documents[3:]]))
    )


def test_empty_table(table):
    assert find_repeats(table(DOCUMENTS_SCHEMA, [])).isEmpty()
