"""Test tokenization, best-fit matrix packing and sum-of-squares sequence packing."""

import io
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from splitframe.errors import InputError
from splitframe.llm.online_packing import Piece, SumOfSquaresPacker, pack_online
from splitframe.llm.queries import load_word_vocabulary
from splitframe.llm.token_matrices import (
    best_fit_decreasing,
    pack_matrices,
    unpack_matrices,
    write_matrices,
)
from splitframe.llm.tokenizing import Vocabulary
from tests.llm.prose import DOCUMENTS_SCHEMA, generate_text

SIZES_STRATEGY = st.lists(st.integers(1, 16), min_size=1, max_size=60)
FRAGMENTS = [
    *"aJsÉßİΣ漢1 \t\n\xa0\x85\x1c.,')😀",
    "\N{COMBINING CARON}",
    "'re",
    "<|endoftext|>",
    "The",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture
def documents(rng):
    regular_docs = [
        (doc_id, generate_text(rng, rng.randint(1, 40))) for doc_id in range(300)
    ]
    return [
        *regular_docs,
        (300, None),
        (301, ""),
        (302, " \n"),
        (303, generate_text(rng, 40_000)),
        (-4, "Ünï 漢字 😀"),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    token_ids, offsets = encode(pa.array(texts))
    assert [[*text_ids, 1] for text_ids in np.split(token_ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
    token_ids, _ = vocabulary.encoder()(pa.array(["Two  Spaces\n"]))
    assert Tokenizer.from_str(vocabulary.definition).encode(
        "Two  Spaces\n"
    ).ids == list(token_ids)
    with pytest.raises(InputError):
        Vocabulary.load("absent.json", end_id=1)


@settings(deadline=None, database=None)
@given(SIZES_STRATEGY)
def test_segment_tree_best_fit_matches_linear_scan(sizes):
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=16
        )
        if best_fit < 16:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - size)
    rows = best_fit_decreasing(np.array(sizes), 16)
    assert sorted(sum(rows, [])) == list(range(len(sizes)))
    assert sorted(16 - sum(sizes[index] for index in row) for row in rows) == sorted(
        free_capacities
    )


@settings(deadline=None, database=None)
@given(SIZES_STRATEGY)
def test_each_placement_minimises_sum_of_squares(sizes):
    def sum_of_squares(fill_levels):
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 16
        )

    packer, fill_levels = SumOfSquaresPacker(16), []
    for doc_index, size in enumerate(sizes):
        fill_levels = sorted([*fill_levels, 0], reverse=True)
        feasible_bins = [
            index for index, level in enumerate(fill_levels) if level + size <= 16
        ]
        candidates = [
            [*fill_levels[:index], fill_levels[index] + size, *fill_levels[index + 1 :]]
            for index in feasible_bins
        ]
        fill_levels = sorted(filter(None, min(candidates, key=sum_of_squares)))
        packer.place(Piece(doc_index, 0, size))
        assert (
            sorted(sum(piece.length for piece in window) for window in packer.windows)
            == fill_levels
        )

    windows = packer.finish(max_padding=0)
    assert len(windows) == -(-sum(sizes) // 16)
    assert all(sum(piece.length for piece in window) <= 16 for window in windows)
    packed_tokens = sorted(
        (piece.document, piece.start + offset)
        for piece in sum(windows, [])
        for offset in range(piece.length)
    )
    assert packed_tokens == [
        (doc_index, offset)
        for doc_index, size in enumerate(sizes)
        for offset in range(size)
    ]


def test_written_matrices_round_trip_every_document(
    cluttered, documents, vocabulary, ids_of, tmp_path
):
    docs_df = cluttered(DOCUMENTS_SCHEMA, [*documents, (None, "no id")])
    written_df = write_matrices(
        pack_matrices(docs_df, vocabulary, 128, matrix_rows=5, run_tokens=5000),
        f"{tmp_path}/out",
    )
    segments = defaultdict(list)
    for segment in unpack_matrices(written_df).orderBy("start").collect():
        assert (
            segment.start == sum(map(len, segments[segment.doc_id]))
            and segment.offset + len(segment.ids) <= 128
        )
        segments[segment.doc_id].append(segment.ids)
    assert {doc_id: sum(parts, []) for doc_id, parts in segments.items()} == {
        doc_id: ids_of(text) for doc_id, text in documents
    }
    assert all(len(part) == 128 for parts in segments.values() for part in parts[:-1])

    matrices = written_df.collect()
    assert len({matrix.matrix_id for matrix in matrices}) == len(matrices)
    for matrix in matrices:
        input_ids, position_ids = (
            np.load(io.BytesIO(content))
            for content in (matrix.input_ids, matrix.position_ids)
        )
        lengths = np.diff(matrix.cu_seqlens)
        is_padding = np.repeat([doc_id is None for doc_id in matrix.doc_ids], lengths)
        assert (
            input_ids.shape == position_ids.shape == (matrix.n_rows, 128)
            and input_ids.dtype == np.uint16
        )
        assert list(position_ids.ravel()) == [
            position for length in lengths for position in range(length)
        ]
        assert (
            not input_ids.ravel()[is_padding].any()
            and matrix.n_tokens == (~is_padding).sum()
        )


def test_sequences_contain_every_token_once_with_little_padding(
    cluttered, documents, vocabulary, ids_of
):
    pieces = pack_online(
        cluttered(DOCUMENTS_SCHEMA, [*documents, (None, "no id")]),
        vocabulary,
        capacity=128,
    ).collect()
    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in documents}
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert max(
        sequence_lengths.values()
    ) == 128 and sequence_lengths.total() > 0.99 * 128 * len(sequence_lengths)


def test_unlimited_padding_splits_only_oversized_documents(
    table, documents, vocabulary
):
    pieces_df = pack_online(
        table(DOCUMENTS_SCHEMA, documents[:300]),
        vocabulary,
        capacity=128,
        max_padding=1,
    )
    assert pieces_df.filter("doc_tokens <= 128 and length < doc_tokens").isEmpty()


def test_packing_preserves_duplicate_rows_and_handles_empty_table(table, vocabulary):
    duplicates_df = table(DOCUMENTS_SCHEMA, [(1, "a dog"), (1, "a dog")])
    empty_df = table(DOCUMENTS_SCHEMA, [])
    assert (
        pack_online(duplicates_df, vocabulary).count()
        == unpack_matrices(pack_matrices(duplicates_df, vocabulary)).count()
        == 2
    )
    assert (
        pack_online(empty_df, vocabulary).isEmpty()
        and pack_matrices(empty_df, vocabulary).isEmpty()
    )
