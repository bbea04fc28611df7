"""Test the linear SVM against its mathematical definition and language identification on held-out synthetic text."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from splitframe.errors import InputError
from splitframe.llm import linear_svm
from splitframe.llm.language_families import cluster_by_average_linkage
from splitframe.llm.language_id import identify_languages, train_language_identifier
from splitframe.llm.linear_svm import NUM_FEATURES, ByteGrams, solve_dual
from tests.compare import rows
from tests.llm.prose import DOCUMENTS_SCHEMA

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"

# Synthetic syllables. Languages in the same family share most of their syllables.
_FAMILY_SYLLABLES = {
    "germanic": "sk ek en et og de ha st",
    "romance": "la de co me ra te no so",
    "slavic": "на ко по ст ли ра",
}
_LANGUAGE_SYLLABLES = {
    "da": ("germanic", "øj æv"),
    "nb": ("germanic", "øy kj"),
    "sv": ("germanic", "öj äv"),
    "es": ("romance", "ción ll"),
    "pt-BR": ("romance", "ção lh"),
    "ru": ("slavic", "ый эт"),
    "uk": ("slavic", "ій єт"),
    "x1": ("other", "zu qi"),
    "x2": ("other", "一 丁"),
}


def generate_language_text(rng, lang, n_words):
    family, lang_syllables = _LANGUAGE_SYLLABLES[lang]
    syllables = f"{_FAMILY_SYLLABLES.get(family, '')} {lang_syllables}".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def test_dual_solution_minimises_squared_hinge_objective(monkeypatch):
    monkeypatch.setattr(linear_svm, "_SETTLED_STEP", 1e-9)
    generator = np.random.default_rng(0)
    points = generator.normal(size=(60, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.sign(points[:, 0] + 0.3 * generator.normal(size=60))
    weights = solve_dual([(np.arange(5), point) for point in points], labels, cost=0.5)[
        :5
    ]
    losses = np.maximum(1 - labels * (points @ weights), 0)
    assert weights == pytest.approx(2 * 0.5 * (losses * labels) @ points, abs=1e-5)


def test_margins_equal_weighted_counts_regardless_of_batching():
    texts = ["Ab, ÇA 12 va!", "", "x", "ab “ça” va"]
    ngrams = ByteGrams.of(pa.array(texts))
    weights = np.random.default_rng(0).normal(size=(1, NUM_FEATURES))
    expected = [
        weights[0, feature_indices] @ counts
        for feature_indices, counts in ngrams.counts()
    ] / np.sqrt(ngrams.lengths)
    unbatched = [
        ByteGrams.of(pa.array([text])).margins(weights)[0, 0] for text in texts
    ]
    assert ngrams.lengths.tolist() == [len(" ab ça va ".encode()), 1, 3, 11]
    assert (
        ngrams.margins(weights)[:, 0].tolist() == unbatched == pytest.approx(expected)
        and unbatched[0] == unbatched[3]
    )


def test_distinguishes_similar_and_rare_languages_under_class_imbalance(table, rng):
    train_langs = [*_LANGUAGE_SYLLABLES] * 60 + ["da"] * 3000
    docs_df = table(
        LABELLED_SCHEMA,
        [
            (doc_id, generate_language_text(rng, lang, 60), lang)
            for doc_id, lang in enumerate(train_langs)
        ],
    )
    identifier = train_language_identifier(docs_df, max_examples=200)
    family_sizes = [
        (family.name, len(family.languages), len(family.duels))
        for family in identifier.families
    ]
    assert family_sizes == [
        ("germanic", 3, 3),
        ("other", 2, 1),
        ("romance", 2, 1),
        ("slavic", 2, 1),
    ]

    test_langs = [*_LANGUAGE_SYLLABLES] * 40
    texts = [generate_language_text(rng, lang, 25) for lang in test_langs] + [
        f"{generate_language_text(rng, 'es', 500)} {generate_language_text(rng, 'sv', 200_000)}"
    ]
    *predictions, long_doc_prediction = (
        identify_languages(table(DOCUMENTS_SCHEMA, list(enumerate(texts))), identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.family for row in predictions] == [
        _LANGUAGE_SYLLABLES[lang][0] for lang in test_langs
    ]
    assert (
        np.mean([row.lang == lang for row, lang in zip(predictions, test_langs)])
        >= 0.98
    )
    assert (
        np.mean([row.score for row in predictions]) > 0.9
        and long_doc_prediction.lang == "sv"
    )
    ambiguous = identifier.identify(pa.array(["skek enet"]))
    assert (
        ambiguous["family"].to_pylist() == ["germanic"]
        and ambiguous["score"][0].as_py() < 0.9
    )

    retrained = train_language_identifier(docs_df.repartition(5), max_examples=200)
    assert np.array_equal(retrained.against_rest, identifier.against_rest)


def test_handles_null_empty_and_duplicate_rows(cluttered):
    train_rows = [
        (1, "aaa bbb", "en"),
        (1, "aaa bbb", "en"),
        (2, "xxx yyy", "fr"),
        (3, None, "de"),
        (4, "xxx", None),
    ]
    identifier = train_language_identifier(
        cluttered(LABELLED_SCHEMA, [*train_rows, (None, "zzz", "it")])
    )
    test_rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … ½"),
        (4, "AAA!"),
        (4, "AAA!"),
        (5, "yyy"),
        (None, "aaa"),
    ]
    predictions = sorted(
        rows(identify_languages(cluttered(DOCUMENTS_SCHEMA, test_rows), identifier))
    )
    assert predictions[:3] == [(doc_id, "und", "und", 0) for doc_id in (1, 2, 3)]
    assert [row[:3] for row in predictions[3:]] == [
        (4, "germanic", "en"),
        (4, "germanic", "en"),
        (5, "romance", "fr"),
    ]
    assert all(0 < row[3] <= 1 for row in predictions[3:])


def test_training_with_one_zero_or_too_many_languages(table):
    docs_df = table(LABELLED_SCHEMA, [(1, "abc", "en")])
    assert rows(identify_languages(docs_df, train_language_identifier(docs_df))) == [
        (1, "germanic", "en", 1)
    ]
    empty_identifier = train_language_identifier(table(LABELLED_SCHEMA, []))
    assert rows(identify_languages(docs_df, empty_identifier)) == [(1, "und", "und", 0)]
    assert identify_languages(table(DOCUMENTS_SCHEMA, []), empty_identifier).isEmpty()
    oversized_family_rows = [(index, "abc", f"l{index}") for index in range(50)]
    with pytest.raises(InputError, match="smaller families"):
        train_language_identifier(
            table(LABELLED_SCHEMA, oversized_family_rows),
            families={"all": [lang for *_, lang in oversized_family_rows]},
        )


@pytest.mark.parametrize(("size", "largest"), [(2, 2), (9, 1), (12, 3), (25, 8)])
def test_average_linkage_clusters_match_brute_force(size, largest):
    points = np.random.default_rng(size).normal(size=(size, 3))
    similarity, clusters = points @ points.T, [[index] for index in range(size)]
    mean_similarity = similarity[np.triu_indices(size, 1)].mean()
    while merges := [
        (similarity[np.ix_(a, b)].mean(), a, b)
        for a, b in combinations(clusters, 2)
        if len(a + b) <= largest
    ]:
        linkage, left, right = max(merges)
        if linkage <= mean_similarity:
            break
        clusters = [cluster for cluster in clusters if cluster not in (left, right)] + [
            sorted(left + right)
        ]
    assert cluster_by_average_linkage(similarity, largest) == sorted(clusters)
    assert cluster_by_average_linkage(similarity[:1, :1], largest) == [[0]]


def test_many_unlisted_languages_are_clustered_into_families(table, rng):
    def make_syllables(count):
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(count)
        ]

    def make_text(lang):
        return " ".join(
            "".join(rng.choices(lang_syllables[lang], k=rng.randint(1, 3)))
            for _ in range(40)
        )

    family_syllables = {family: make_syllables(8) for family in "abcdefghij"}
    lang_syllables = {
        f"{family}{member}": family_syllables[family] + make_syllables(2)
        for family in family_syllables
        for member in range(5)
    }
    docs_df = table(
        LABELLED_SCHEMA,
        [
            (doc_id, make_text(lang), lang)
            for doc_id, lang in enumerate([*lang_syllables] * 15)
        ],
    )
    identifier = train_language_identifier(docs_df, max_examples=100)
    expected = {
        f"other:{family}0": [f"{family}{member}" for member in range(5)]
        for family in family_syllables
    }
    assert {family.name: family.languages for family in identifier.families} == expected
    test_langs = [*lang_syllables] * 4
    predictions = identifier.identify(pa.array(map(make_text, test_langs)))[
        "lang"
    ].to_pylist()
    assert np.mean(np.array(predictions) == test_langs) >= 0.98
