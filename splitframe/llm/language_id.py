"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear SVM per family selects the family. Within that family, each pair of languages has its
own one-vs-one classifier, whose weights are fitted solely to separate those two. The language with the
most pairwise votes is the prediction.

The classifiers are fitted in parallel, one task each. Prediction uses the full text and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    xxhash64,
)

from splitframe.errors import InputError
from splitframe.functions.columns import require_columns
from splitframe.llm.arrays import rebatch_by_size
from splitframe.llm.corpus import require_positive, select_texts
from splitframe.llm.language_families import find_families
from splitframe.llm.linear_svm import NUM_FEATURES, ByteGrams, fit_svm, fit_platt_slope
from splitframe.session import create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes, grouped into families of easily confused languages.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo_iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
# Fallback family for unlisted languages. The number of pairwise classifiers grows quadratically with its size,
# so it is split when it exceeds MAX_UNLISTED_FAMILY_SIZE.
OTHER_FAMILY = "other"
MAX_UNLISTED_FAMILY_SIZE = 8

# A model with this many classifiers takes 256 MB.
MAX_CLASSIFIERS = 1024
_LETTER = r"\p{L}"
# Augment each full text with excerpts of these word counts so the classifiers also handle short texts.
_EXCERPT_WORDS = (1, 3, 10)
_CALIBRATION_STRIDE = 5

# The languages in the positive and negative classes of a binary classifier.
_BinaryTask = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class Family:
    """Related ``languages``, sorted by name, and their one-vs-one classifiers.

    ``duels`` has one row of weights per language pair, with the earlier language as the positive class.
    """

    name: str
    languages: Sequence[str]
    duels: np.ndarray

    def choose(self, ngrams: ByteGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted language and its probability within the family, breaking ties by probability."""
        num_languages = len(self.languages)
        positive, negative = np.triu_indices(num_languages, 1)
        log_odds = np.zeros((len(ngrams.lengths), num_languages, num_languages))
        log_odds[:, positive, negative] = ngrams.margins(self.duels)
        log_odds[:, negative, positive] = -log_odds[:, positive, negative]
        # Pairwise coupling (Price et al., 1995).
        probs = np.exp(-np.logaddexp.reduce(-log_odds, axis=2))
        predictions = ((log_odds > 0).sum(axis=2) + probs / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[predictions],
            probs[np.arange(len(predictions)), predictions],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language families, sorted by name, with one row of one-vs-rest weights each. Margins are log odds."""

    families: Sequence[Family]
    against_rest: np.ndarray

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Predict the ``family``, ``lang`` and ``score`` of each text."""
        family_names, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            ngrams = ByteGrams.of(texts)
            log_probs = -np.logaddexp(0, -ngrams.margins(self.against_rest))
            family_probs = np.exp(
                log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            for index, family in enumerate(self.families):
                is_member = has_letter & (family_probs.argmax(axis=1) == index)
                if is_member.any():
                    languages[is_member], language_probs = family.choose(
                        ngrams.only(is_member)
                    )
                    family_names[is_member], scores[is_member] = (
                        family.name,
                        language_probs * family_probs[is_member, index],
                    )
        return {
            "family": pa.array(family_names),
            "lang": pa.array(languages),
            "score": pa.array(scores.clip(0, 1)),
        }


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Group languages by family. An unlisted tag such as pt-BR falls back to its primary language subtag."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    grouped = defaultdict(list)
    for language in sorted(languages):
        primary_subtag = language.lower().replace("_", "-").partition("-")[0]
        grouped[
            family_by_language.get(language)
            or family_by_language.get(primary_subtag, OTHER_FAMILY)
        ].append(language)
    return dict(sorted(grouped.items()))


def _with_inferred_families(
    grouped: Mapping[str, list[str]], sample: DataFrame
) -> Mapping[str, list[str]]:
    """Split an oversized fallback family into inferred families, each named after its first language."""
    if len(unlisted := grouped.get(OTHER_FAMILY, [])) <= MAX_UNLISTED_FAMILY_SIZE:
        return grouped
    inferred = find_families(sample, unlisted, MAX_UNLISTED_FAMILY_SIZE)
    listed = [
        (name, members) for name, members in grouped.items() if name != OTHER_FAMILY
    ]
    return dict(
        sorted(
            [
                *listed,
                *((f"{OTHER_FAMILY}:{members[0]}", members) for members in inferred),
            ]
        )
    )


def _check_classifier_limit(count: int) -> None:
    if count > MAX_CLASSIFIERS:
        raise InputError(
            f"These languages need more than {MAX_CLASSIFIERS} machines; name smaller families."
        )


def _build_binary_tasks(grouped: Mapping[str, Sequence[str]]) -> list[_BinaryTask]:
    """Return a one-vs-rest task per family, followed by the one-vs-one tasks within each family."""
    all_languages = [language for members in grouped.values() for language in members]
    one_vs_rest = [
        (members, [other for other in all_languages if other not in members])
        for members in grouped.values()
    ]
    return one_vs_rest + [
        ([positive], [negative])
        for members in grouped.values()
        for positive, negative in combinations(members, 2)
    ]


def _ranked_sample(
    labelled: DataFrame, language_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample distinct texts per language with a 1-based ``rank``. Shuffles about ``2 * limit`` rows per language."""
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    row_count = map_from_arrays(
        lit(list(language_counts)), lit(list(language_counts.values()))
    )[col("lang")]
    candidates = labelled.filter(hash_fraction < (2 * limit + 100) / row_count).filter(
        col("text").rlike(_LETTER)
    )
    deduplicated = candidates.groupBy("lang", "text").agg(
        F.min(hash_fraction).alias("draw")
    )
    return deduplicated.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )


def _generate_examples(rows: pa.Table) -> Iterator[tuple[ByteGrams, np.ndarray]]:
    """Yield batches of n-grams and labels for the full texts and for random excerpts of them."""
    rng = np.random.default_rng(0)

    def sample_excerpt(words: list[str], length: int) -> str:
        start = rng.integers(max(len(words) - length, 0) + 1)
        return " ".join(words[start : start + length])

    for batch in rebatch_by_size(rows.to_batches()):
        labels, tokenized = batch["sign"].to_numpy(), [
            text.split() for text in batch["text"].to_pylist()
        ]
        yield ByteGrams.of(batch["text"]), labels
        for length in _EXCERPT_WORDS:
            yield ByteGrams.of(
                pa.array([sample_excerpt(words, length) for words in tokenized])
            ), labels


def _fit_classifier(rows: pa.Table) -> pa.Table:
    """Fit one classifier on 80% of its texts and calibrate its margins to log odds on the held-out 20%."""
    rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
    is_holdout = rows["rank"].to_numpy() % _CALIBRATION_STRIDE == 0
    counts, labels = [], []
    for ngrams, batch_labels in _generate_examples(rows.filter(~is_holdout)):
        counts += ngrams.counts()
        labels += batch_labels.tolist()
    weights = fit_svm(counts, np.array(labels))

    margins, labels = [], []
    for ngrams, batch_labels in _generate_examples(rows.filter(is_holdout)):
        margins += ngrams.margins(weights[None])[:, 0].tolist()
        labels += batch_labels.tolist()
    weights *= fit_platt_slope(np.array(margins), np.array(labels))
    return pa.table(
        {
            "machine": rows["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def _fit_classifiers(
    sample: DataFrame, binary_tasks: Sequence[_BinaryTask], limit: int
) -> np.ndarray:
    """Fit one row of weights per classifier. Each class's ``limit`` of texts is split evenly among its languages."""
    quota_rows = [
        (classifier_id, language, label, max(limit // len(class_languages), 1))
        for classifier_id, classes in enumerate(binary_tasks)
        for label, class_languages in zip((1, -1), classes)
        for language in class_languages
    ]
    quotas = create_small_dataframe(
        sample.sparkSession, quota_rows, "machine int, lang string, sign int, quota int"
    )
    examples = (
        sample.join(broadcast(quotas), "lang")
        .filter("rank <= quota")
        .repartition(4 * len(binary_tasks), "machine")
    )
    weights = np.zeros((len(binary_tasks), NUM_FEATURES), np.float32)
    for classifier_id, weight_bytes in (
        examples.groupBy("machine")
        .applyInArrow(_fit_classifier, "machine int, weights binary")
        .collect()
    ):
        weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def train_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 1000,
) -> LanguageIdentifier:
    """Train an identifier covering every language in a DataFrame of (``doc_id``, ``text``, ``lang``).

    Each classifier uses at most ``max_examples`` full texts per class, sampled by id hash and evenly across
    the class's languages, so a dominant language neither skews the training data nor overloads a task.
    Languages missing from ``families`` form one extra family or, if there are many, are clustered by similarity.
    Rows without an id, a language or any letters are skipped, texts are deduplicated, and extra columns
    are ignored. An identifier trained on no languages always predicts ``und``.
    """
    require_positive(max_examples=max_examples)
    require_columns(docs, ["lang"])
    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).dropna(
        subset="lang"
    )
    language_counts = dict(labelled.groupBy("lang").count().take(MAX_CLASSIFIERS + 1))
    if not language_counts:
        return LanguageIdentifier([], np.zeros((0, NUM_FEATURES), np.float32))
    _check_classifier_limit(len(language_counts))
    sample = _ranked_sample(labelled, language_counts, max_examples)
    grouped = _with_inferred_families(
        _group_by_family(language_counts, families), sample
    )
    binary_tasks = _build_binary_tasks(grouped)
    _check_classifier_limit(len(binary_tasks))

    weights = _fit_classifiers(sample, binary_tasks, max_examples)
    pair_counts = [
        len(members) * (len(members) - 1) // 2 for members in grouped.values()
    ]
    one_vs_rest, *one_vs_one = np.split(
        weights, np.cumsum([len(grouped), *pair_counts[:-1]])
    )
    return LanguageIdentifier(
        [
            Family(*entry, pair_weights)
            for entry, pair_weights in zip(grouped.items(), one_vs_one)
        ],
        one_vs_rest,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``family`` and ``lang``, and their joint probability as ``score``.

    Predictions use the full text and nothing else. Null texts and texts without letters get ``und`` with score 0.
    Ties go to the name that sorts first. Duplicate rows are classified separately. Extra columns and rows
    without an id are ignored; empty input returns no rows.
    """

    def identify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 2**17):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **identifier.identify(batch["text"])}
            )

    return select_texts(docs).mapInArrow(
        identify_partition, "doc_id bigint, family string, lang string, score double"
    )
