"""Test sharded perplexity scoring against a recursive Kneser-Ney reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from splitframe.llm.kneser_ney import (
    classify_quality,
    estimate_discounts,
    score_perplexity,
    train_ngram_model,
)
from tests.llm.prose import DOCUMENTS_SCHEMA, generate_text

DOCUMENTS_WITH_LANG_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


def extract_ngrams(text, order):
    data = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def build_reference_model(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    discounts_by_order = {
        size: (0, *estimate_discounts(Counter(ngram_counts.values())))
        for size, ngram_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        successor_counts = counts_by_context.get(ngram[:-1])
        discounts = discounts_by_order[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            count
            - discounts[min(count, 3)]
            + sum(discounts[min(n, 3)] for n in successor_counts)
            * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        estimate_discounts({1: 100})
        == estimate_discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [2, 5, 7])
def test_perplexities_match_reference_model(cluttered, rng, order):
    train_texts = [
        *(generate_text(rng, 60) for _ in range(40)),
        None,
        "",
        "same text",
        "same text",
    ]
    texts = [
        train_texts[0],
        generate_text(rng, 50),
        "$$$ 漢字 \x00",
        "",
        None,
        "k",
        generate_text(rng, 100_000 if order == 5 else 9),
    ]
    probability = build_reference_model(train_texts, order)
    context = extract_ngrams(train_texts[0], order)[20][:-1]
    assert sum(
        probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    model = train_ngram_model(
        cluttered(DOCUMENTS_SCHEMA, list(enumerate(train_texts))), order
    )
    scores_df = score_perplexity(
        cluttered(DOCUMENTS_SCHEMA, list(enumerate(texts))), model, language=None
    )
    expected = [
        math.exp(
            -np.mean(
                [math.log(probability(ngram)) for ngram in extract_ngrams(text, order)]
            )
        )
        for text in texts
    ]
    assert [
        row.perplexity for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-5)


def test_quantile_threshold_is_computed_per_language(table, cluttered, rng):
    model = train_ngram_model(
        table(
            DOCUMENTS_SCHEMA,
            [(doc_id, generate_text(rng, 200)) for doc_id in range(30)],
        )
    )
    in_domain = [(doc_id, generate_text(rng, 80), "aa") for doc_id in range(9)]
    out_of_domain = [
        (doc_id, generate_text(rng, 80).upper(), None) for doc_id in range(10, 20)
    ]
    edge_cases = [
        (9, "x$q#z " * 40, "aa"),
        *[(20, "tie", "bb")] * 2,
        (21, None, "aa"),
        (22, "", "cc"),
        (None, "", ""),
    ]
    classified = classify_quality(
        cluttered(DOCUMENTS_WITH_LANG_SCHEMA, in_domain + out_of_domain + edge_cases),
        model,
    ).collect()

    assert len(classified) == 24
    for language in ("aa", "bb", None):
        rows = [row for row in classified if row.lang == language and row.n_bytes]
        assert rows[0].threshold == pytest.approx(
            np.quantile([row.perplexity for row in rows], 0.9)
        )
    worst_out_of_domain = max(
        (row for row in classified if row.lang is None), key=lambda row: row.perplexity
    )
    assert {row.doc_id for row in classified if row.kept is False} == {
        9,
        21,
        22,
        worst_out_of_domain.doc_id,
    }


def test_empty_tables(table):
    empty_df = table(DOCUMENTS_WITH_LANG_SCHEMA, [])
    model = train_ngram_model(empty_df)
    assert classify_quality(empty_df, model).isEmpty()
    assert (
        score_perplexity(
            table(DOCUMENTS_WITH_LANG_SCHEMA, [(1, "anything", "aa")]), model
        )
        .first()
        .perplexity
        == 256
    )
