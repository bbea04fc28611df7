"""Test alignment against a reference Smith-Waterman implementation and leak detection on injected benchmark items."""

from itertools import chain, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from splitframe.llm import decontamination
from splitframe.llm.alignment import Stretches, align
from splitframe.llm.arrays import lengths_to_offsets
from splitframe.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.compare import rows
from tests.llm.prose import DOCUMENTS_SCHEMA, generate_text, words

BENCHMARK_SCHEMA = "item_id bigint, text string"
TOKENS_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


def compute_reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def stretches(sequences):
    lengths = np.array([len(tokens) for tokens in sequences])
    return Stretches(
        np.array([*chain(*sequences), 0]), lengths_to_offsets(lengths)[:-1], lengths
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TOKENS_STRATEGY, TOKENS_STRATEGY), min_size=1, max_size=6))
def test_batched_alignment_matches_smith_waterman(pairs):
    for (item, passage), (score, start, end) in zip(
        pairs, align(*map(stretches, zip(*pairs))).T
    ):
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TOKENS_STRATEGY, TOKENS_STRATEGY), min_size=1, max_size=6))
def test_alignment_score_threshold_is_inclusive(pairs):
    scores = [compute_reference_score(*pair) for pair in pairs]
    assert (
        align(*map(stretches, zip(*pairs)), needed=np.array(scores))[0].tolist()
        == scores
    )


def test_detects_verbatim_edited_and_partial_copies_without_false_positives(
    cluttered, rng
):
    item, other_item = words(rng, 40), words(rng, 20)
    reworded = [
        "changed" if position % 5 == 4 else word for position, word in enumerate(item)
    ]
    copies = {
        1: item,
        2: [f"“{word.upper()},”" for word in item],
        3: reworded,
        4: [*item[:12], "some", "more", "words", *item[12:25], *item[28:]],
        5: item[10:25],
        6: [*other_item, *words(rng, 60_000), *item, *item],
    }
    clean_texts = [
        " ".join(item[:6]),
        " ".join(reversed(item)),
        "",
        None,
        *(generate_text(rng, 300) for _ in range(50)),
    ]
    contaminated = [
        (doc_id, f"one two {' '.join(copy)} {generate_text(rng, 30)}")
        for doc_id, copy in copies.items()
    ]
    docs_df = cluttered(
        DOCUMENTS_SCHEMA,
        [
            *contaminated,
            contaminated[0],
            *enumerate(clean_texts, 10),
            (None, " ".join(item)),
        ],
    )
    items = [(7, " ".join(item)), (9, " ".join(item)), (8, " ".join(other_item))]
    items += [(1, None), (2, ""), (3, "one two"), (None, "x y z")]

    leaks = {
        (row.doc_id, row.item_id): row[2:]
        for row in find_leaks(docs_df, cluttered(BENCHMARK_SCHEMA, items)).collect()
    }
    assert set(leaks) == {
        *((doc_id, item_id) for doc_id in copies for item_id in (7, 9)),
        (6, 8),
    }
    assert leaks[1, 7] == leaks[2, 7] == (80, 1.0, 2, 42) and leaks[6, 7] == (
        80,
        1.0,
        60_022,
        60_062,
    )
    assert (
        leaks[3, 7][0] == compute_reference_score(item, reworded)
        and leaks[4, 7][0] == 2 * 37 - 6
    )
    decontaminated_df = drop_contaminated(docs_df, cluttered(BENCHMARK_SCHEMA, items))
    assert sorted(rows(decontaminated_df)) == sorted(
        rows(docs_df.filter("doc_id >= 10"))
    )


def test_detects_frequent_item_and_ignores_shared_template(table, rng):
    preamble = generate_text(rng, 20)
    questions = [generate_text(rng, 30) for _ in range(5)]
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        [
            (item_id, f"{preamble} {question}")
            for item_id, question in enumerate(questions)
        ],
    )
    texts = [
        f"{generate_text(rng, 20)} {(questions[2], preamble, '')[doc_id % 3]}"
        for doc_id in range(300)
    ]
    leaks_df = find_leaks(
        table(DOCUMENTS_SCHEMA, list(enumerate(texts))),
        benchmark_df,
        MatchConfig(template_items=3),
    )
    assert sorted(rows(leaks_df.select("doc_id", "item_id"))) == [
        (doc_id, 2) for doc_id in range(0, 300, 3)
    ]


def test_detects_frequent_edited_copy_in_every_document_containing_it(table, rng):
    long_item = words(rng, 40)
    short_item = words(rng, 15)
    reworded = [
        "changed" if position % 5 == 4 else word
        for position, word in enumerate(long_item)
    ]
    copies = [reworded, [*short_item[:7], "changed", *short_item[8:]], []]
    docs_df = table(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, " ".join(words(rng, 20) + copies[doc_id % 3]))
            for doc_id in range(300)
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        table(BENCHMARK_SCHEMA, [(0, " ".join(long_item)), (1, " ".join(short_item))]),
    )
    scores = [
        compute_reference_score(item, copy)
        for item, copy in zip((long_item, short_item), copies)
    ]
    expected = [
        (doc_id, doc_id % 3, scores[doc_id % 3])
        for doc_id in range(300)
        if doc_id % 3 < 2
    ]
    assert sorted(rows(leaks_df.select("doc_id", "item_id", "score"))) == expected


def test_template_is_a_leak_when_it_dominates_item_or_appears_with_item_specific_text(
    table, rng
):
    prefix = generate_text(rng, 20)
    suffix = generate_text(rng, 20)
    passage = generate_text(rng, 80)
    preamble = generate_text(rng, 20)
    questions = [
        [f"q{index}w{position}" for position in range(80)] for index in range(60)
    ]
    items = [(index, f"{prefix} {index} {suffix}") for index in range(60)]
    items += [
        (100 + index, " ".join([passage, *question[:8]]))
        for index, question in enumerate(questions)
    ]
    items += [
        (200 + index, " ".join([preamble, *question[8:]]))
        for index, question in enumerate(questions)
    ]
    texts = [
        f"{prefix} 999 {suffix}",
        passage,
        preamble,
        " ".join([*questions[4][20:23], preamble]),
        " ".join([preamble, *questions[5][8:13]]),
        " ".join([preamble, *questions[6][40:53]]),
    ]
    leaks_df = find_leaks(
        table(DOCUMENTS_SCHEMA, list(enumerate(texts))), table(BENCHMARK_SCHEMA, items)
    )
    template_leaks = [
        *((0, index, 79) for index in range(60)),
        *((1, 100 + index, 160) for index in range(60)),
    ]
    assert sorted(rows(leaks_df.select("doc_id", "item_id", "score"))) == [
        *template_leaks,
        (4, 205, 50),
        (5, 206, 40),
    ]


def test_phrase_shared_by_all_items_and_documents_yields_few_candidates(
    table, rng, monkeypatch
):
    original_aligned = decontamination._aligned
    candidate_counts = []

    def aligned_spy(texts, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_aligned(texts, candidates_df, *args)

    def make_unique_text(prefix, index):
        return " ".join(f"{prefix}{index}w{position}" for position in range(12))

    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    phrase = "which of the following"
    passage = generate_text(rng, 40)
    items = [
        f"{passage * (index % 2)} {phrase} {make_unique_text('q', index)}"
        for index in range(2000)
    ]
    texts = [
        items[6],
        *(
            f"{make_unique_text('d', index)} {phrase} {make_unique_text('e', index)}"
            for index in range(1, 2000)
        ),
    ]
    leaks_df = find_leaks(
        table(DOCUMENTS_SCHEMA, list(enumerate(texts))),
        table(BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert rows(leaks_df.select("doc_id", "item_id")) == [
        (0, 6)
    ] and candidate_counts == [2000, 1]


def test_edited_copy_recall_against_all_pairs_alignment(table, rng):
    def make_periodic_edit(period, edit_word):
        return lambda item: chain(
            *(
                [word] if position % period else edit_word(word)
                for position, word in enumerate(item, 1)
            )
        )

    def make_random_edit(rate):
        weights = [1 - rate, *[rate / 3] * 3]
        return lambda item: [
            token
            for word in item
            for token in rng.choices([[word], [], ["x"], [word, "x"]], weights)[0]
        ]

    edits = [
        make_periodic_edit(2, lambda word: [word, "x"]),
        make_periodic_edit(3, lambda _: ["x"]),
        make_periodic_edit(3, lambda _: []),
    ]
    edits += [make_random_edit(rate) for rate in (0.1, 0.2, 0.3, 0.4, 0.5)]
    items = [words(rng, rng.randint(6, 40)) for _ in range(40)]
    texts = [
        [*words(rng, 9), *edit(item), *words(rng, 9)]
        for item in items
        for edit in edits
    ]

    word_to_id = {}
    pairs = list(product(range(len(texts)), range(len(items))))
    encoded_texts, encoded_items = (
        [
            [word_to_id.setdefault(word, len(word_to_id) + 1) for word in text]
            for text in corpus
        ]
        for corpus in (texts, items)
    )
    alignment_inputs = zip(
        *((encoded_items[item_id], encoded_texts[doc_id]) for doc_id, item_id in pairs)
    )
    scores = dict(zip(pairs, align(*map(stretches, alignment_inputs))[0]))
    expected = {
        (*pair, score)
        for pair, score in scores.items()
        if score >= min(len(items[pair[1]]), 26)
    }

    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, corpus))) for corpus in (texts, items)
    )
    leaks_df = find_leaks(
        table(DOCUMENTS_SCHEMA, doc_rows), table(BENCHMARK_SCHEMA, benchmark_rows)
    )
    actual = set(rows(leaks_df.select("doc_id", "item_id", "score")))
    assert (
        len(expected) > 200
        and actual <= expected
        and len(actual) >= 0.98 * len(expected)
    )


def test_detects_every_item_in_document_containing_entire_benchmark(
    table, rng, monkeypatch
):
    monkeypatch.setattr(decontamination, "_WORDS_PER_ROW", 70)
    items = [generate_text(rng, 20) for _ in range(40)]
    leaks_df = find_leaks(
        table(DOCUMENTS_SCHEMA, [(1, " ".join(items))]),
        table(BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert sorted(rows(leaks_df)) == [
        (1, item_id, 40, 1.0, 20 * item_id, 20 * item_id + 20) for item_id in range(40)
    ]


def test_empty_tables(table):
    records = [(1, "a b c d")]
    assert find_leaks(
        table(DOCUMENTS_SCHEMA, []), table(BENCHMARK_SCHEMA, records)
    ).isEmpty()
    assert find_leaks(
        table(DOCUMENTS_SCHEMA, records), table(BENCHMARK_SCHEMA, [])
    ).isEmpty()
