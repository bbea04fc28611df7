"""Test vectorised word tokenisation against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from splitframe.llm.arrays import rebatch_by_size
from splitframe.llm.words import Words, ngrams

TEXTS_STRATEGY = st.lists(
    st.text("aAbÉé \t\n\x0b\x0c\r\x00\x1c\xa0.", max_size=60), min_size=1, max_size=6
)


def decode_words(words: Words) -> list[str]:
    return [
        bytes(words.data[start : start + size]).decode()
        for start, size in zip(words.starts, words.lengths)
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_on_whitespace_and_assigns_one_id_per_distinct_word(texts):
    expected = [
        [
            word.decode()
            for word in re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        ]
        for text in texts
    ]
    all_words = sum(expected, [])
    words = Words.between_spaces(pa.array(["left out", *texts])[1:])
    assert decode_words(words) == all_words and list(words.counts) == [
        len(tokens) for tokens in expected
    ]
    for word_ids in (words.hashes(), words.numbers()):
        assert (
            len(set(zip(all_words, word_ids, strict=True)))
            == len(set(all_words))
            == len(set(word_ids))
        )


def test_of_letters_ignores_case_and_punctuation_across_scripts():
    words = Words.of_letters(pa.array(["“Éclair”—it's 42!", "", "漢字ok"]))
    assert decode_words(words) == ["éclair", "it", "s", "42", "漢", "字", "ok"]
    assert list(words.counts) == [4, 0, 3]


def test_ngrams_do_not_cross_document_boundaries():
    tokens = np.arange(1, 7)
    counts = np.array([4, 0, 2])
    assert ngrams(tokens, counts, 3)[0].tolist() == [[1, 2, 3], [2, 3, 4]]
    assert ngrams(tokens, counts, 3, pad_short=True)[0].tolist() == [
        [1, 2, 3],
        [2, 3, 4],
        [5, 6, 0],
    ]


def test_rebatching_is_independent_of_input_batch_boundaries():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 900, 10, 5000, 300, 300, 300, 1)]}
    )
    batch_layouts = [batch], [batch[:3], batch[3:5], batch[5:]]
    batch_sizes = [
        [len(output_batch) for output_batch in rebatch_by_size(batches, 1000)]
        for batches in batch_layouts
    ]
    assert batch_sizes[0] == batch_sizes[1] == [2, 2, 3, 1]
