"""Test the predefined corpus queries with production settings against reference implementations on full tables."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from splitframe.llm import queries
from splitframe.llm.token_matrices import unpack_matrices
from splitframe.queries.inputs import load
from tests.compare import rows
from tests.llm.test_decontamination import compute_reference_score
from tests.llm.test_near_duplicates import find_duplicates_brute_force


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(rows(load(spark, data_dir, "documents").select("doc_id", "text")))


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def test_token_matrices_contain_every_document(spark, data_dir, token_ids):
    actual = defaultdict(list)
    for segment in (
        unpack_matrices(queries.token_matrices(spark, data_dir))
        .orderBy("start")
        .collect()
    ):
        assert segment.offset + len(segment.ids) <= 2048 and segment.start % 2048 == 0
        actual[segment.doc_id] += segment.ids
    assert actual == token_ids


def test_packed_sequences_contain_each_token_exactly_once(spark, data_dir, token_ids):
    positions = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for segment in (
        queries.packed_sequences(spark, data_dir).orderBy("offset").collect()
    ):
        ids = token_ids[segment.doc_id]
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : segment.start + segment.length], "<u4")
        )
        assert (segment.doc_tokens, segment.offset) == (
            len(ids),
            sequence_lengths[segment.sequence_id],
        )
        sequence_lengths[segment.sequence_id] += segment.length
        positions[segment.doc_id] += range(
            segment.start, segment.start + segment.length
        )
    assert all(
        sorted(positions[doc_id]) == list(range(len(ids)))
        for doc_id, ids in token_ids.items()
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.97 * 2048
    )


def test_nearest_neighbours_have_high_recall_against_brute_force(spark, data_dir):
    vec_ids, vectors = map(
        np.array,
        zip(*rows(load(spark, data_dir, "embeddings").select("vec_id", "embedding"))),
    )
    expected = {
        (query_id, vec_id)
        for query_id, query in zip(vec_ids, vectors)
        if query_id % 100 == 0
        for vec_id in vec_ids[np.linalg.norm(vectors - query, axis=1).argsort()[1:11]]
    }
    actual = set(
        rows(queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id"))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_benchmark_leaks_include_all_exact_matches_and_match_reference_scores(
    spark, data_dir, texts
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    items = {
        item_id: tokenize(text)
        for item_id, text in rows(load(spark, data_dir, "benchmark"))
    }
    doc_texts = {
        doc_id: f" {' '.join(tokenize(text))} " for doc_id, text in texts.items()
    }
    item_texts = {item_id: f" {' '.join(item)} " for item_id, item in items.items()}
    matches = {
        (doc_id, item_id)
        for item_id in items
        for doc_id in texts
        if item_texts[item_id] in doc_texts[doc_id]
    }
    leaks = queries.benchmark_leaks(spark, data_dir).collect()
    assert leaks and matches <= {(leak.doc_id, leak.item_id) for leak in leaks}
    for leak in leaks:
        item, passage = (
            items[leak.item_id],
            doc_texts[leak.doc_id].split()[leak.start_word : leak.end_word],
        )
        assert (
            leak.score == compute_reference_score(item, passage) >= min(len(item), 26)
        )


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert sorted(
        rows(queries.near_duplicates(spark, data_dir))
    ) == find_duplicates_brute_force(texts.items())


def test_identifies_languages_of_held_out_documents(spark, data_dir, texts):
    preds = (
        queries.document_languages(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(preds) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in preds
    )
    assert np.mean([row.lang_pred == row.lang for row in preds if row.held_out]) >= 0.99
