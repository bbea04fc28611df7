"""Test deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from splitframe.llm import toxicity
from splitframe.llm.deobfuscation import Decoder, deobfuscate_texts
from splitframe.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from splitframe.llm.words import Words
from splitframe.session import create_small_dataframe
from tests.compare import rows, values
from tests.llm.prose import DOCUMENTS_SCHEMA, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP1D": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t": "idiot",
    "stuuuuupiiid": "stupid",
    "worthlessssss": "worthless",
    "wor-th_less": "worthless",
    "1 d 1 o t": "idiot",
    "st*pid": "stupid",
    "l000s3r": "loser",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) if toxic else 'good book!'} {generate_text(rng, 30)}."
        for _, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (0, 1), (9999, 1)]
    docs = create_small_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    return train_toxicity_model(
        docs, create_small_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    decoder = Decoder(model.characters)
    restored = decoder.restore(
        pa.array([f"kalo {obfuscated} mine" for obfuscated in OBFUSCATED_INSULTS])
    )
    assert restored.to_pylist() == [
        f"kalo {word} mine" for word in OBFUSCATED_INSULTS.values()
    ]
    plain_texts = [
        "",
        "good book!",
        "kalo 1984, 10.5 $ 1 2 3",
        "漢字 😀",
        "a\n\nb",
        "\x00",
    ]
    assert decoder.restore(pa.array(plain_texts)).to_pylist() == plain_texts


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(-model.characters.costs.reshape(-1, 40) / 100).sum(
        axis=1
    ) == pytest.approx(1, abs=0.01)


def test_viterbi_finds_minimum_cost_path(model, rng):
    decoder = Decoder(model.characters)
    costs = model.characters.costs.reshape((40,) * 4)

    def path_cost(path):
        decoded = codes.copy()
        decoded[lattice.position[path]] = lattice.code[path]
        symbols = [
            code - 96 if chr(code).isalpha() else 27 * chr(code).isdigit()
            for code in decoded[decoded >= 0]
        ]
        return lattice.cost[path].sum() + sum(
            int(costs[*symbols[i : i + 4]]) for i in range(len(symbols) - 3)
        )

    for _ in range(60):
        text = "".join(
            rng.choices(["i", "d", "o", "oo", "1", "0", " ", ".", "kalomi"], k=7)
        )
        codes = np.array([ord(character) for character in f"\n\n\n\n{text}\n\n\n\n"])
        lattice = decoder.lattice(codes)
        choices = [
            list(group)
            for _, group in groupby(
                range(len(lattice.position)), lattice.position.__getitem__
            )
        ]
        assert path_cost(decoder.best_path(codes, lattice)) == min(
            path_cost(list(path)) for path in product(*choices)
        )


def test_long_ambiguous_sequence_matches_reference_viterbi(model, rng):
    decoder = Decoder(model.characters)
    costs = model.characters.costs.reshape((40,) * 4)

    def min_cost(choices):
        state_costs = {(0, 0, 0): 0}
        for candidates in choices:
            prev_costs, state_costs = state_costs, {}
            for (state, prev_cost), (code, cost) in product(
                prev_costs.items(), candidates
            ):
                if code >= 0:
                    symbol = (
                        code - 96 if chr(code).isalpha() else 27 * chr(code).isdigit()
                    )
                    state, cost = (*state[1:], symbol), cost + int(
                        costs[*state, symbol]
                    )
                state_costs[state] = min(
                    prev_cost + cost, state_costs.get(state, math.inf)
                )
        return min(state_costs.values())

    for _ in range(3):
        text = ".".join(rng.choices("idotkalmnesu10", k=1500))
        codes = np.array([ord(character) for character in f"\n\n\n\n{text}\n\n\n\n"])
        lattice = decoder.lattice(codes)

        def build_choices(indices):
            by_position = groupby(sorted(indices), lattice.position.__getitem__)
            candidates = {
                pos: [(lattice.code[i], lattice.cost[i]) for i in group]
                for pos, group in by_position
            }
            return [candidates.get(pos, [(code, 0)]) for pos, code in enumerate(codes)]

        path = decoder.best_path(codes, lattice)
        all_indices = range(len(lattice.position))
        assert len(path) >= len(text) and min_cost(build_choices(path)) == min_cost(
            build_choices(all_indices)
        )


def test_lexicon_measures_match_brute_force(rng):
    (full_words, _), (stems, _), *_ = toxicity._extract_terms(
        Words.of_letters(pa.array(["loser idio"]))
    )
    terms, weights = zip(
        *sorted([(full_words[0], 0.25), (stems[0], 0.875), (stems[1], 0.5)])
    )
    word_weights = {"loser": 1, "loses": 0.875, "idiotic": 0.5, "idi": 0, "kalo": 0}
    texts = [
        rng.choices(list(word_weights), [1, 1, 1, 1, 30], k=count)
        for count in (0, 1, 40, 129, 900, 300)
    ]
    measures = toxicity.Lexicon(np.array(terms), np.array(weights)).measures(
        pa.array(map(" ".join, texts))
    )
    for words, (max_window_score, density) in zip(texts, np.expm1(measures)):
        scores = [word_weights[word] for word in words]
        assert max_window_score == pytest.approx(
            max((sum(scores[i : i + 128]) for i in range(len(scores))), default=0)
        )
        assert density == pytest.approx(100 * sum(scores) / (len(words) + 50))


def test_selects_all_discriminative_terms(table):
    toxic_text = " ".join(
        map("".join, product("abcdefghijklmnopqrstuvwxyz0123", repeat=3))
    )
    examples = table(
        "text string, toxic int", [(toxic_text, 1)] * 2 + [("good book", 0)] * 5
    )
    assert len(toxicity._select_candidate_terms(examples)) == 27_000


def test_detects_obfuscated_insults_and_toxic_passage_in_long_text(
    model, cluttered, rng
):
    toxic = [
        f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"
        for word in [*INSULTS, *OBFUSCATED_INSULTS]
    ]
    toxic.append(
        f"{generate_text(rng, 200_000)} {'a' * 5000} {', '.join(OBFUSCATED_INSULTS)}"
    )
    clean = [
        *(generate_text(rng, 100) for _ in range(40)),
        generate_text(rng, 5000),
        "",
        None,
    ]
    docs = cluttered(
        DOCUMENTS_SCHEMA,
        [*enumerate(toxic), *enumerate(clean, 100), (100, clean[0]), (None, "idiot")],
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(toxic) + len(clean) + 1
    assert all(
        0 <= score <= 1 and (score >= THRESHOLD) == (doc_id < 100)
        for doc_id, score in scores
    )
    assert sorted(rows(drop_toxic(docs, model))) == sorted(
        rows(docs.filter("doc_id >= 100"))
    )


@pytest.fixture
def tirades(table):
    """Return 200 terms too short to stem, plus documents and labels. Each toxic document contains every term."""
    terms = ["".join(letters) for letters in product("bdfgk", "aeiou", "lmnprstv")]
    labels = [(doc_id, int(doc_id < 4)) for doc_id in range(60)]
    docs = table(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, " ".join(terms) if toxic else "good book")
            for doc_id, toxic in labels
        ],
    )
    return terms, docs, table(LABELS_SCHEMA, labels)


def test_fits_every_term_in_long_example(tirades):
    terms, docs, labels = tirades
    weights = train_toxicity_model(docs, labels).lexicon.measures(pa.array(terms))[:, 0]
    assert np.count_nonzero(weights) == len(terms) and weights == pytest.approx(
        weights[0]
    )


def test_distributed_training_matches_in_memory_lexicon(tirades, monkeypatch):
    _, docs, labels = tirades
    monkeypatch.setattr(toxicity, "_FITTING_STEPS", 3)
    in_memory = train_toxicity_model(docs, labels).lexicon
    monkeypatch.setattr(toxicity, "_TERMS_IN_MEMORY", 0)
    distributed = train_toxicity_model(docs, labels).lexicon
    assert (
        len(in_memory.terms) == 200
        and distributed.terms.tolist() == in_memory.terms.tolist()
    )
    assert (
        distributed.weights == pytest.approx(in_memory.weights)
        and in_memory.weights.max() < 1
    )


def test_deobfuscates_text_column(model, table):
    restored = deobfuscate_texts(
        table(DOCUMENTS_SCHEMA, [(1, "Kalo l0ser"), (2, None)]), model.characters
    )
    assert sorted(rows(restored)) == [(1, "kalo loser"), (2, "")]


@pytest.mark.parametrize(
    "documents, labels",
    [([], [(1, 1)]), ([(1, "kalo")], []), ([(1, "kalo"), (2, None)], [(1, 0), (2, 0)])],
)
def test_scores_are_near_zero_without_toxic_examples(table, documents, labels):
    docs = table(DOCUMENTS_SCHEMA, documents)
    scores = score_toxicity(
        docs, train_toxicity_model(docs, table(LABELS_SCHEMA, labels))
    )
    assert values(scores, "score") == pytest.approx([0] * len(documents), abs=0.01)
