"""Toxicity scoring for deobfuscated text.

A lexicon of *terms* (words and word prefixes) is learned with a noisy-OR model, which explains away benign
words that merely co-occur with toxic ones. Logistic regression then computes a score from two features:
the weighted count of lexicon matches in the text's most toxic passage, and their overall density. This
detects a single abusive passage in a text of any length, without accumulating isolated matches in a long one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    avg,
    broadcast,
    col,
    inline,
    lit,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from splitframe.distributed.checkpoints import stored
from splitframe.functions.columns import require_columns
from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    rebatch_by_size,
    to_list_array,
    parent_indices,
    is_run_start,
)
from splitframe.llm.corpus import (
    bounded_sample,
    pack_extra_columns,
    require_positive,
    unpack_extra_columns,
    select_texts,
)
from splitframe.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_batches,
    train_character_model,
)
from splitframe.llm.words import Words

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_PASSAGE_WORDS = 128
# A term hash and the index of a text within its batch are packed into one integer.
_TEXT_BITS = 18
_COUNT_BATCH_BYTES = 2**22
_PREFILTER_BITS = 20

# Fit on the driver if the toxic examples have at most this many terms in total, to avoid a Spark job per iteration.
_TERMS_IN_MEMORY = 2**21
_FITTING_STEPS = 100
# Smoothing prior: each term is fitted as if it had this much additional density in non-toxic texts.
_PRIOR_DENSITY = 2.0
# Terms at or above this rate get the maximum weight of 1.
_FULL_WEIGHT_RATE = 2.0
# Pruning threshold, needed because the rate of an explained-away term approaches 0 but never reaches it.
_MIN_RATE = 0.001


def _density(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return occurrences per hundred words, smoothed for short texts."""
    return 100 * count / (n_words + 50)


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term hashes, word indices) for whole words, then for each prefix length."""
    yield (words.hashes() >> _TEXT_BITS + 1).view(np.int64), np.arange(
        len(words.starts)
    )
    prefixes = sliding_uint64(words.data)[words.starts]
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= size)
        yield (
            (prefixes[word_idx] & 256**size - 1) * GOLDEN_GAMMA >> _TEXT_BITS + 1
        ).view(np.int64), word_idx


def _term_densities(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (term, text index) pairs, sorted by term, with densities capped at 2 so that no text dominates."""
    words = Words.of_letters(texts)
    word_to_text = parent_indices(words.counts)
    packed = np.concatenate(
        [
            terms << _TEXT_BITS | word_to_text[word_idx]
            for terms, word_idx in _extract_terms(words)
        ]
    )
    packed, counts = np.unique(packed, return_counts=True)
    text_idx = packed & 2**_TEXT_BITS - 1
    return (
        packed >> _TEXT_BITS,
        text_idx,
        np.minimum(_density(counts, words.counts[text_idx]), 2),
    )


def _lookup_terms(
    terms: np.ndarray, sorted_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``terms`` in the ascending ``sorted_terms`` and return the indices of the matches in each array."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[sorted_terms & 2**_PREFILTER_BITS - 1] = True
    candidate_idx = np.flatnonzero(prefilter[terms & 2**_PREFILTER_BITS - 1])
    ranks = np.searchsorted(sorted_terms, terms[candidate_idx])
    is_match = np.append(sorted_terms, -1)[ranks] == terms[candidate_idx]
    return candidate_idx[is_match], ranks[is_match]


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``terms`` in ascending order, with ``weights`` from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return two log-scaled features per text: the maximum passage weight and the overall weighted match density."""
        words = Words.of_letters(texts)
        weights = np.zeros(len(words.starts))
        for terms, word_idx in _extract_terms(words):
            match_idx, ranks = _lookup_terms(terms, self.terms)
            weights[word_idx[match_idx]] += self.weights[ranks]
        hits = np.flatnonzero(weights)
        weights = np.minimum(weights[hits], 1)
        text_idx = np.searchsorted(lengths_to_offsets(words.counts), hits, "right") - 1

        # Use fixed-point prefix sums so that a text's result does not depend on earlier texts in the batch.
        pos = hits + text_idx * _PASSAGE_WORDS
        cumsum = lengths_to_offsets(np.rint(weights * 2**20))
        max_weight = np.zeros(len(texts))
        np.maximum.at(
            max_weight,
            text_idx,
            (cumsum[np.searchsorted(pos, pos + _PASSAGE_WORDS)] - cumsum[:-1]) / 2**20,
        )
        return np.log1p(
            np.column_stack(
                (
                    max_weight,
                    _density(np.bincount(text_idx, weights, len(texts)), words.counts),
                )
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The deobfuscation language model, the lexicon, and the logistic regression intercept and coefficients."""

    characters: CharacterModel
    lexicon: Lexicon
    curve: np.ndarray


def _logistic(features: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefs[0] + features @ coefs[1:]) / 2)) / 2


def _sample_deobfuscated_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_examples: int
) -> DataFrame:
    def deobfuscate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, deobfuscated in deobfuscate_batches(batches, char_model):
            yield pa.record_batch({"text": deobfuscated, "toxic": batch["toxic"]})

    require_columns(labels, ["doc_id", "toxic"])
    texts = select_texts(docs)
    label = col("toxic").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
    )
    sample = bounded_sample(
        stored(valid_labels.join(texts, "doc_id", "left_semi")), "doc_id", max_examples
    )
    return texts.join(broadcast(sample), "doc_id").mapInArrow(
        deobfuscate_partition, "text string, toxic int"
    )


def _select_candidate_terms(examples: DataFrame) -> np.ndarray:
    """Return all terms associated with toxic examples, in ascending order."""

    def aggregate_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _COUNT_BATCH_BYTES):
            terms, text_idx, densities = _term_densities(batch["text"])
            run_starts = np.flatnonzero(is_run_start(terms))
            toxic = batch["toxic"].to_numpy()[text_idx]
            sums = np.add.reduceat(
                [densities, densities * toxic, toxic],
                run_starts,
                axis=1,
                dtype=np.float32,
            )
            yield pa.record_batch(
                [terms[run_starts], *sums], ["term", "in_all", "in_toxic", "n_toxic"]
            )

    partial_sums = examples.mapInArrow(
        aggregate_terms, "term bigint, in_all float, in_toxic float, n_toxic float"
    )
    totals = partial_sums.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    toxic_ratio = col("in_toxic") / col("in_all")
    candidates = totals.filter(
        (col("n_toxic") >= 2) & (toxic_ratio > base_rate + (1 - base_rate) / 3)
    )
    return np.sort(candidates.select("term").toArrow()["term"].to_numpy())


def _featurize_examples(examples: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Return each example's label and sparse features: ``ranks`` (indices into ``candidates``) and ``densities``."""

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            terms, text_idx, densities = _term_densities(batch["text"])
            match_idx, ranks = _lookup_terms(terms, candidates)
            order = np.lexsort((ranks, text_idx[match_idx]))
            offsets = lengths_to_offsets(
                np.bincount(text_idx[match_idx], minlength=len(batch))
            )
            flat_columns = (
                ranks[order].astype(np.int32),
                densities[match_idx][order].astype(np.float32),
            )
            yield pa.record_batch(
                [
                    batch["toxic"],
                    *(to_list_array(values, offsets) for values in flat_columns),
                ],
                column_names,
            )

    column_names = ["toxic", "ranks", "densities"]
    features = examples.mapInArrow(
        featurize_partition, "toxic int, ranks array<int>, densities array<float>"
    )
    # Model the noisy-OR leak as an extra term present in every text.
    leak = {"ranks": lit(len(candidates)), "densities": lit(1).cast("float")}
    return features.withColumns(
        {name: array_append(name, value) for name, value in leak.items()}
    )


def _compute_evidence(toxic: Iterable[pa.RecordBatch], rates: np.ndarray) -> np.ndarray:
    """Sum each term's densities over the ``toxic`` examples, dividing each by that example's predicted P(toxic)."""
    sums = np.zeros(len(rates))
    for batch in toxic:
        example_idx = parent_indices(pc.list_value_length(batch["ranks"]).to_numpy())
        ranks, densities = (
            batch[name].flatten().to_numpy() for name in ("ranks", "densities")
        )
        toxic_probs = -np.expm1(-np.bincount(example_idx, rates[ranks] * densities))
        sums += np.bincount(ranks, densities / toxic_probs[example_idx], len(rates))
    return sums


def _sum_by_rank(entries: DataFrame, n_terms: int) -> list[np.ndarray]:
    """Sum each column after ``rank`` by term. Only one row per term is collected to the driver."""
    ranks, *sums = entries.groupBy("rank").sum(*entries.columns[1:]).toArrow().columns
    return [
        np.bincount(ranks.to_numpy(), column.to_numpy(), n_terms) for column in sums
    ]


def _compute_evidence_distributed(toxic: DataFrame, rates: np.ndarray) -> np.ndarray:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "rank": np.arange(len(rates)),
                "evidence": _compute_evidence(batches, rates),
            }
        )

    return _sum_by_rank(
        toxic.mapInArrow(aggregate_partition, "rank bigint, evidence double"),
        len(rates),
    )[0]


def _fit_lexicon(examples: DataFrame, candidates: np.ndarray) -> Lexicon:
    """Fit P(toxic) = 1 - exp(-leak - sum of rate * density) by expectation-maximization."""
    entries = examples.select(inline(arrays_zip("ranks", "densities")), "toxic").toDF(
        "rank", "density", "toxic"
    )
    entries = entries.withColumn("in_toxic", col("density") * col("toxic"))
    total_density, n_toxic, toxic_density = _sum_by_rank(entries, len(candidates) + 1)
    toxic_examples = examples.filter("toxic = 1")
    evidence_fn = _compute_evidence_distributed
    if n_toxic.sum() <= _TERMS_IN_MEMORY:
        toxic_examples = toxic_examples.toArrow().combine_chunks().to_batches()
        evidence_fn = _compute_evidence

    exposure = total_density + _PRIOR_DENSITY
    rates = toxic_density / exposure
    for _ in range(_FITTING_STEPS):
        rates *= evidence_fn(toxic_examples, rates) / exposure
    selected_idx = np.flatnonzero(rates[:-1] >= _MIN_RATE)
    return Lexicon(
        candidates[selected_idx], np.minimum(rates[selected_idx] / _FULL_WEIGHT_RATE, 1)
    )


def _fit_logistic_regression(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding one empty non-toxic text to the examples."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                [batch["toxic"], *lexicon.measures(batch["text"]).T],
                ["toxic", "worst", "density"],
            )

    training_data = examples.mapInArrow(
        extract_features, "toxic int, worst double, density double"
    ).toArrow()
    labels, *features = (
        np.append(column.to_numpy(), 0) for column in training_data.columns
    )
    design = np.column_stack((np.ones(len(labels)), *features))
    ridge = np.diag([0.001, 0.1, 0.1])
    coefs = np.zeros(3)
    for _ in range(_FITTING_STEPS):
        probs = _logistic(design[:, 1:], coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        coefs += np.linalg.solve(hessian, design.T @ (labels - probs) - ridge @ coefs)
    return coefs


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train the character model on all ``docs``, and the classifier on those with a ``toxic`` value in ``labels``.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids, and all of their candidate
    terms are used for fitting. Labels other than 0 and 1 and labels with no matching document are ignored;
    conflicting labels resolve to 1. If there are no toxic examples, every score is near 0.
    """
    require_positive(max_examples=max_examples)
    char_model = train_character_model(docs)
    examples = stored(
        _sample_deobfuscated_examples(docs, labels, char_model, max_examples)
    )
    candidates = _select_candidate_terms(examples)
    lexicon = _fit_lexicon(
        stored(_featurize_examples(examples, candidates)), candidates
    )
    return ToxicityModel(
        char_model, lexicon, _fit_logistic_regression(examples, lexicon)
    )


def _with_scores(texts: DataFrame, model: ToxicityModel, kept: list[str]) -> DataFrame:
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, deobfuscated in deobfuscate_batches(batches, model.characters):
            scores = _logistic(model.lexicon.measures(deobfuscated), model.curve)
            yield batch.select(kept).append_column("score", pa.array(scores))

    return texts.mapInArrow(
        score_partition,
        StructType([*texts.select(kept).schema, StructField("score", DoubleType())]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its full deobfuscated text.

    Null and empty texts score the same as texts with no lexicon matches. Duplicate rows are each scored. Rows
    with a null id and extra columns are ignored, and empty input produces no rows.
    """
    return _with_scores(select_texts(docs), model, ["doc_id"])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, unchanged and without a shuffle."""
    packed_docs = pack_extra_columns(docs)
    scored_docs = _with_scores(packed_docs, model, packed_docs.columns)
    return scored_docs.filter(col("score") < threshold).select(
        unpack_extra_columns(docs.columns)
    )
