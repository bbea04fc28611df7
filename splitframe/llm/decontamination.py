"""Detect exact and edited copies of benchmark items in training text using seed-and-extend alignment.

Documents and items are tokenized into lowercase words without punctuation. Joining on rare n-grams yields
candidate passage-item pairs. Each candidate is scored with Smith-Waterman alignment, which allows for word
substitutions, insertions and deletions.

Common n-grams are never joined directly to items. Instead, items with the same *template* (shared wording) are
grouped into a *family*. A passage is aligned with the template once, and becomes a candidate only for the
members whose score threshold it meets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from splitframe.distributed.checkpoints import stored
from splitframe.distributed.skew import lookup_join
from splitframe.llm.alignment import AlignmentScoring, Stretches, align
from splitframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    rebatch_by_size,
    to_list_array,
    parent_indices,
)
from splitframe.llm.corpus import never_broadcast, require_positive, select_texts
from splitframe.llm.words import Words, hash_rows

# Size of the Bloom filter that tasks use to prefilter n-grams: 16 MB, regardless of benchmark size.
_BLOOM_FILTER_BITS = 2**27
# Target number of item words aligned with a document per row; further candidates go into additional rows.
_WORDS_PER_ROW = 2**18
_NGRAM_SCHEMA = "id bigint, position bigint, gram bigint, is_plain boolean"


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and leak detection thresholds.

    A plain n-gram is ``seed_words`` consecutive words. A paired n-gram is two runs, each one word shorter,
    separated by at most one word; it detects copies whose edits break every plain n-gram. An n-gram is rare if it
    occurs in at most ``template_items`` distinct items. Document frequency is ignored, so frequently leaked items
    are still detected.

    A document is contaminated if an alignment reaches ``min_similarity`` times the score of an exact copy, or the
    score of ``min_words`` exactly matching words. A template-only match must reach ``min_similarity`` unless the
    item has no rarer text, so a common preamble counts as a leak only if it makes up enough of the item.
    """

    seed_words: int = 3
    template_items: int = 50
    min_similarity: float = 0.5
    min_words: int = 13
    scoring: AlignmentScoring = AlignmentScoring()

    def __post_init__(self):
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "scoring"}
        )
        require_positive(**vars(self.scoring))


def _generate_ngrams(
    ids: pa.Array,
    words: np.ndarray,
    word_counts: np.ndarray,
    size: int,
    bloom: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's n-grams from concatenated word hashes, applying the Bloom filter ``bloom`` if given."""
    run_length = max(size - 1, 1)
    offsets = lengths_to_offsets(word_counts)
    padded = np.append(words, np.zeros(2 * run_length + 1, np.uint64))
    plain, runs = (
        hash_rows(sliding_window_view(padded, length)) for length in (size, run_length)
    )
    paired = (
        (
            runs[: len(words)] * GOLDEN_GAMMA + runs[run_length + gap :][: len(words)],
            2 * run_length + gap,
        )
        for gap in (0, 1)
    )
    for pattern_idx, (hashes, span) in enumerate(
        [(plain[: len(words)], size), *paired]
    ):
        ngrams = hashes.view(np.int64)
        slots = ngrams & _BLOOM_FILTER_BITS - 1
        starts = (
            np.arange(len(ngrams))
            if bloom is None
            else np.flatnonzero(bloom[slots >> 6] >> (slots & 63) & 1)
        )
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        columns = {
            "id": ids.take(text_idx),
            "position": starts - offsets[text_idx],
            "gram": ngrams[starts],
        }
        batch = pa.record_batch(
            columns | {"is_plain": np.full(len(starts), pattern_idx == 0)}
        )
        yield batch.filter(starts + span <= offsets[text_idx + 1])


def _find_ngram_hits(texts: DataFrame, size: int, bloom: np.ndarray) -> DataFrame:
    def extract_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of_letters(batch["text"])
            yield from _generate_ngrams(
                batch["doc_id"], words.hashes(), words.counts, size, bloom
            )

    return texts.mapInArrow(extract_hits, _NGRAM_SCHEMA).select(
        col("id").alias("doc_id"), "position", "gram"
    )


def _extract_item_ngrams(items: DataFrame, size: int) -> DataFrame:
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().to_numpy()
            word_counts = pc.list_value_length(batch["words"]).to_numpy()
            yield from _generate_ngrams(
                batch["item_id"], words.view(np.uint64), word_counts, size
            )

    return (
        items.select("item_id", "words")
        .mapInArrow(extract, _NGRAM_SCHEMA)
        .toDF("item_id", "offset", "gram", "is_plain")
    )


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Set one bit per n-gram. The filter only prunes join input, so false positives do not affect the result."""
    slots = ngrams.select(
        pmod("gram", lit(_BLOOM_FILTER_BITS)).cast("int").alias("slot")
    )
    blocks = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bloom = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of_letters(batch["text"])
            hashes = to_list_array(
                words.hashes().view(np.int64), lengths_to_offsets(words.counts)
            )
            yield pa.record_batch({"item_id": batch["item_id"], "words": hashes})

    return items.mapInArrow(tokenize, "item_id bigint, words array<bigint>")


def _count_item_ngrams(items: DataFrame, size: int) -> DataFrame:
    """Return the items' n-grams with the number of distinct items containing each."""
    ngrams = stored(_extract_item_ngrams(items, size))
    item_counts = stored(
        ngrams.groupBy("gram").agg(count_distinct("item_id").alias("n_items"))
    )
    return lookup_join(ngrams, item_counts, ["gram"], "inner")


def _with_template_words(
    items: DataFrame, ngrams: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add ``template`` (words in common n-grams) and ``shared`` (positions outside its rare or rarest n-grams) per item."""
    is_common = col("n_items") > matching.template_items
    is_own = ~is_common | (
        col("n_items") == F.min("n_items").over(Window.partitionBy("item_id"))
    )
    position = explode(sequence("offset", col("offset") + matching.seed_words - 1))
    covered = (
        ngrams.filter("is_plain")
        .withColumn("is_own", is_own)
        .withColumn("place", position)
    )
    common, own = (
        collect_set(when(condition, col("place")))
        for condition in (is_common, col("is_own"))
    )
    item_positions = covered.groupBy("item_id").agg(
        sort_array(common).alias("common"), own.alias("own")
    )
    template = transform("common", lambda pos: get("words", pos.cast("int"))).alias(
        "template"
    )
    shared = array_except("common", "own").alias("shared")
    return items.join(item_positions, "item_id").select(
        "item_id", "words", shared, template
    )


def _template_score_threshold(matching: MatchConfig) -> Column:
    """Return the minimum score at which a template-only match counts as a leak."""
    long_match_words = when(F.size("shared") == 0, matching.min_words)
    return matching.scoring.match * least(
        matching.min_similarity * F.size("words"), long_match_words
    )


def _find_seed_candidates(
    hits: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Group seed hits into candidates by implied item start, using buckets one item length wide."""
    lengths = items.select("item_id", F.size("words").alias("item_words"))
    seeds = stored(seeds.select("item_id", "offset", "gram").join(lengths, "item_id"))
    item_start = col("position") - col("offset")
    bucket = floor(item_start / col("item_words")).alias("stretch")
    grouped_hits = lookup_join(hits, seeds, ["gram"], "inner").groupBy(
        "doc_id", "item_id", bucket
    )
    return grouped_hits.agg(
        F.min(item_start).alias("first"), F.max(item_start).alias("last")
    ).drop("stretch")


def _find_family_candidates(
    texts: DataFrame,
    hits: DataFrame,
    families: DataFrame,
    members: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Find candidates for family members by aligning each passage once with the family's template."""
    # The template omits item-specific words, so a mismatch against the item is a gap against the template.
    scoring = replace(
        matching.scoring, gap=min(matching.scoring.gap, matching.scoring.mismatch)
    )
    candidates = _find_seed_candidates(
        hits, _extract_item_ngrams(families, matching.seed_words), families
    )
    matches = stored(
        _aligned(texts, candidates, families, replace(matching, scoring=scoring))
    )
    member_matches = lookup_join(
        matches.withColumnRenamed("item_id", "family"), members, ["family"], "inner"
    )
    item_starts = col("start_word"), col("end_word") - col("item_words")
    start_range = least(*item_starts).alias("first"), greatest(*item_starts).alias(
        "last"
    )
    return member_matches.filter("score >= needed").select(
        "doc_id", "item_id", *start_range
    )


def _batch_candidates(leads: DataFrame) -> DataFrame:
    """Collect each document's candidates into lists of bounded size, even if it contains the whole benchmark."""
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("item_id", "first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batched = leads.withColumn(
        "bundle", floor(F.sum(F.size("words")).over(running_window) / _WORDS_PER_ROW)
    )
    candidate_list = collect_list(
        struct("item_id", "words", "shared", "first", "last")
    ).alias("leads")
    return batched.groupBy("doc_id", "bundle").agg(candidate_list).drop("bundle")


def _mask_shared_words(items: Stretches, shared: pa.ListArray) -> Stretches:
    """Return the items with the tokens at ``shared`` positions replaced by a sentinel that matches nothing."""
    tokens = items.tokens.copy()
    tokens[
        np.repeat(items.starts, pc.list_value_length(shared).to_numpy())
        + shared.flatten().to_numpy()
    ] = 0
    return items._replace(tokens=tokens)


def _aligned(
    texts: DataFrame, leads: DataFrame, wording: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Align each candidate passage in ``leads`` with its item and return the alignments that qualify as leaks."""
    scoring = matching.scoring
    seed_score = scoring.match * matching.seed_words
    long_match_score = scoring.match * matching.min_words

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Candidate lists can be much larger than their texts, so batches are split but never merged.
        for batch in (
            chunk
            for input_batch in batches
            for chunk in rebatch_by_size([input_batch], 2**21)
        ):
            words = Words.of_letters(batch["text"])
            candidates = batch["leads"].flatten()
            doc_idx = parent_indices(pc.list_value_length(batch["leads"]).to_numpy())
            lengths = (
                pc.list_value_length(candidates.field("words"))
                .to_numpy()
                .astype(np.int64)
            )
            items = Stretches(
                candidates.field("words").flatten().to_numpy(),
                lengths_to_offsets(lengths)[:-1],
                lengths,
            )

            # Pad each side by half the item length to allow for inserted words.
            first = np.clip(
                candidates.field("first").to_numpy() - lengths // 2,
                0,
                words.counts[doc_idx],
            )
            last = np.clip(
                candidates.field("last").to_numpy() + lengths + lengths // 2,
                first,
                words.counts[doc_idx],
            )
            passages = Stretches(
                words.hashes().view(np.int64),
                lengths_to_offsets(words.counts)[doc_idx] + first,
                last - first,
            )
            min_score = np.minimum(
                np.floor(matching.min_similarity * scoring.match * lengths),
                long_match_score,
            )
            score, start, end = align(items, passages, scoring, min_score)
            similarity = score / (scoring.match * np.maximum(lengths, 1))
            is_long = score >= long_match_score
            has_shared = pc.list_value_length(candidates.field("shared")).to_numpy() > 0
            is_leak = (similarity >= matching.min_similarity) | (is_long & ~has_shared)

            # Other long matches need item-specific words: a seed-length match within the span, or a long one nearby.
            masked_items = _mask_shared_words(items, candidates.field("shared"))
            matched_spans = Stretches(
                passages.tokens, passages.starts + start, end - start
            )
            for spans, threshold in (
                (matched_spans, seed_score),
                (passages, long_match_score),
            ):
                pending = np.flatnonzero(is_long & ~is_leak)
                is_leak[pending] = (
                    align(
                        masked_items.only(pending),
                        spans.only(pending),
                        scoring,
                        threshold,
                    )[0]
                    >= threshold
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "item_id": candidates.field("item_id"),
                    "score": score,
                    "similarity": similarity,
                    "start_word": first + start,
                    "end_word": first + end,
                }
            ).filter(is_leak)

    schema = "doc_id bigint, item_id bigint, score bigint, similarity double, start_word bigint, end_word bigint"
    # Repartition by document before joining the item words, so they avoid a shuffle if small enough to broadcast.
    lookup = wording.select("item_id", "words", "shared")
    with_words = lookup_join(leads.repartition("doc_id"), lookup, ["item_id"], "inner")
    return texts.join(
        never_broadcast(_batch_candidates(with_words)), "doc_id"
    ).mapInArrow(align_batches, schema)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in that document.

    Each row describes the best alignment, with ties going to the earliest: its ``score``, its ``similarity`` from
    0 to 1, and its ``start_word`` and exclusive ``end_word`` in the document. Tables derived from the benchmark
    are broadcast only if their measured size is small; otherwise their hot join keys are salted.

    Texts on either side that are null, empty or shorter than a seed never match. Items with identical words are
    aligned once and all reported. Rows with duplicate ids are reported once, using the best-matching text. Rows
    with a null id and extra columns are ignored. The result is empty if either input is empty.
    """
    texts = select_texts(docs)
    size = matching.seed_words
    # Key items by a hash of their words; the original ids are restored at the end.
    tokenized = _tokenize_items(
        select_texts(benchmark, key="item_id")
    ).withColumnRenamed("item_id", "listed_id")
    tokenized = stored(tokenized.withColumn("item_id", xxhash64("words")))
    items = tokenized.select("item_id", "words").distinct()
    ngrams = stored(_count_item_ngrams(items, size))
    wording = stored(
        _with_template_words(items, ngrams, matching).withColumn(
            "needed", _template_score_threshold(matching)
        )
    )

    family_id = xxhash64("template").alias("family")
    templated = wording.filter(
        matching.scoring.match * F.size("template") >= col("needed")
    )
    empty_shared = array().cast("array<bigint>")
    families = (
        templated.select(family_id, "template", empty_shared)
        .toDF("item_id", "words", "shared")
        .distinct()
    )
    rare_ngrams = ngrams.filter(col("n_items") <= matching.template_items)
    has_families = not templated.isEmpty()
    seeds = (
        rare_ngrams.select("gram").union(
            _extract_item_ngrams(families, size).select("gram")
        )
        if has_families
        else rare_ngrams
    )
    hits = stored(_find_ngram_hits(texts, size, _build_bloom_filter(seeds)))

    candidates = _find_seed_candidates(hits, rare_ngrams, wording)
    if has_families:
        members = templated.select(
            family_id, "item_id", F.size("words").alias("item_words"), "needed"
        )
        candidates = candidates.union(
            _find_family_candidates(texts, hits, stored(families), members, matching)
        )
    aligned = stored(_aligned(texts, candidates, wording, matching))

    alignment = struct("score", "similarity", "start_word", "end_word")
    best = min_by(
        alignment, struct(-col("score"), "start_word", "end_word", -col("similarity"))
    ).alias("best")
    with_original_ids = lookup_join(
        aligned, tokenized.select("item_id", "listed_id"), ["item_id"], "inner"
    )
    leaks = with_original_ids.groupBy("doc_id", col("listed_id").alias("item_id")).agg(
        best
    )
    return leaks.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or reported by ``find_leaks``, leaving the rest unchanged."""
    leaked_ids = never_broadcast(
        stored(find_leaks(docs, benchmark, matching).select("doc_id").distinct())
    )
    return docs.filter("doc_id is not null").join(
        leaked_ids, docs["doc_id"] == leaked_ids["doc_id"], "left_anti"
    )
