"""Quality filtering by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model predicts UTF-8 bytes, so it needs no tokenizer, has no out-of-vocabulary words and works for any script.
Each n-gram is encoded as one integer: a leading 1 followed by its bytes. An n-gram has at most 256 extensions
on either side, so the training joins have no hot keys.

An interpolated probability is a product with one factor for each observed n-gram that ends at a position
and one for each observed context before it. The model stores their logarithms as one ``weight`` per
n-gram. Scoring then reduces to a join and a sum, with no chain of backoff lookups across shards.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    log,
    max_by,
    shiftright,
    struct,
)

from splitframe.distributed.checkpoints import stored
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.skew import lookup_join
from splitframe.errors import InputError, require_choice
from splitframe.llm.arrays import (
    lengths_to_offsets,
    distinct,
    sliding_uint64,
    flatten_bytes,
    rebatch_by_size,
    concat_ranges,
)
from splitframe.llm.blocks import (
    REQUEST_SCHEMA,
    unpack_responses,
    build_requests,
    choose_shard_count,
    pack_blocks,
    unpack_messages,
    build_responses,
    cogroup_blocks,
    shard_for_keys,
)
from splitframe.llm.corpus import select_texts

# Text boundary markers. These two bytes never occur in valid UTF-8.
BEGIN, END = 0xFF, 0xFE
_NUM_SYMBOLS = 256
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BLOCK_BYTES = 2**24
_REQUEST_DTYPE = np.dtype([("key", "<i8")])


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model backed by a (``gram``, ``weight``) DataFrame that can be saved and loaded like any other."""

    weights: DataFrame
    order: int


def _ngram_suffixes[Grams: (np.ndarray, Column)](ngrams: Grams, size: int) -> Grams:
    """Return the last ``size`` bytes of each n-gram, encoded as an n-gram."""
    return ngrams % _NUM_SYMBOLS**size + _NUM_SYMBOLS**size


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts and the per-text offsets.

    Each text yields one n-gram of only ``BEGIN`` padding, then one ending at each byte and one ending at ``END``.
    """
    data, offsets = flatten_bytes(texts)
    separator = np.array([END] + [BEGIN] * order, np.uint8)
    padded = np.insert(
        data, np.repeat(offsets, len(separator)), np.tile(separator, len(offsets))
    )
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + len(separator))[:-1] + 1
    ngrams = sliding_uint64(padded)[
        concat_ranges(starts, lengths + 2)
    ].byteswap() >> 8 * (8 - order)
    return ngrams.view(np.int64) + _NUM_SYMBOLS**order, lengths_to_offsets(lengths + 2)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            chunk_counts = (
                np.unique(_extract_ngrams(chunk["text"], order)[0], return_counts=True)
                for chunk in rebatch_by_size([batch])
            )
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            yield pa.record_batch(
                {"gram": ngrams, "count": np.bincount(inverse, counts).astype(np.int64)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    return (
        partial_counts.filter(col("gram") % _NUM_SYMBOLS != BEGIN)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding bytes)."""
    ngram = col("gram")
    suffixes = (
        struct(
            _ngram_suffixes(ngram, size).alias("gram"),
            lit(size).alias("size"),
            _ngram_suffixes(ngram, size + 1).alias("longer"),
        )
        for size in range(1, order)
    )
    continuation_counts = (
        counts.select(inline(array(*suffixes)))
        .distinct()
        .groupBy("gram", "size")
        .count()
    )
    return counts.withColumn("size", lit(order)).unionByName(continuation_counts)


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        count
        - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _apply_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's backoff weight (``backoff``)."""
    count_of_counts = (
        counts.filter("count <= 4").groupBy("size", "count").agg(F.count("*")).collect()
    )
    discounts_by_size = [
        estimate_discounts(
            {count: n for size, count, n in count_of_counts if size == target_size}
        )
        for target_size in range(1, order + 1)
    ]
    discount_table = array(*(lit(list(discounts)) for discounts in discounts_by_size))
    discount = discount_table[col("size") - 1][
        least(col("count"), lit(3)).cast("int") - 1
    ]
    context_window = Window.partitionBy(shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    discounted_prob = (col("count") - discount) / total
    backoff = F.sum(discount).over(context_window) / total
    return counts.select(
        "gram", "size", discounted_prob.alias("own"), backoff.alias("backoff")
    )


def train_ngram_model(reference_docs: DataFrame, order: int = 5) -> NgramModel:
    """Train a byte n-gram model of order 2 to 7 on all of ``reference_docs``. Duplicate rows are counted separately.

    With no training text, the model is uniform over all 256 bytes.
    """
    require_choice("order", order, range(2, 8))
    counts = stored(
        _with_continuation_counts(
            stored(_count_ngrams(select_texts(reference_docs), order)), order
        )
    )
    ngrams = stored(_apply_discounts(counts, order))

    probability = col("own") + col("backoff") * col("lower")
    levels = [ngrams.filter("size = 1").withColumn("lower", lit(1 / _NUM_SYMBOLS))]
    for size in range(2, order + 1):
        lower_order = levels[-1].select(
            col("gram").alias("ending"), probability.alias("lower")
        )
        level = ngrams.filter(col("size") == size).withColumn(
            "ending", _ngram_suffixes(col("gram"), size - 1)
        )
        levels.append(level.join(lower_order, "ending").drop("ending"))

    log_ratio = log(probability / (col("backoff") * col("lower")))
    ngram_weights = reduce(DataFrame.unionByName, levels).select(
        "gram", log_ratio.alias("weight")
    )
    context_weights = ngrams.groupBy(shiftright("gram", 8).alias("gram")).agg(
        log(F.max("backoff")).alias("weight")
    )
    return NgramModel(
        stored(
            ngram_weights.unionByName(context_weights)
            .groupBy("gram")
            .agg(F.sum("weight").alias("weight"))
        ),
        order,
    )


def score_perplexity(
    docs: DataFrame, model: NgramModel, language: str | None = "lang"
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes`` and the per-byte ``perplexity`` for each row.

    The model is never broadcast: each block of documents looks up its distinct n-grams in the model's shards.
    The end marker counts as one byte in the perplexity, so an empty or null text is scored on that marker alone.
    Duplicate rows are scored separately.
    """
    order = model.order
    texts = select_texts(
        docs, (col(language) if language else lit(None)).cast("string").alias("lang")
    )
    num_shards = max(
        choose_shard_count(texts, _BLOCK_BYTES),
        math.ceil(16 * model.weights.count() / _BLOCK_BYTES),
    )

    def get_lookup_keys(batch: pa.RecordBatch) -> np.ndarray:
        full_ngrams = distinct(
            np.concatenate(
                [
                    distinct(_extract_ngrams(chunk["text"], order)[0])
                    for chunk in rebatch_by_size([batch])
                ]
            )
        )
        return np.concatenate(
            [distinct(_ngram_suffixes(full_ngrams, size)) for size in range(order + 1)]
        )

    def lookup_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = unpack_messages(requests, np.int64)
        shard = shard.sort_by("gram")
        ngrams = shard["gram"].to_numpy()
        weights = np.append(shard["weight"].to_numpy(), 0)
        positions = np.searchsorted(ngrams, keys)
        return build_responses(
            requests,
            np.where(
                np.append(ngrams, 0)[positions] == keys, weights[positions], 0
            ).astype(np.float32),
        )

    def score_block(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        keys = get_lookup_keys(batch)
        weights = unpack_responses(keys, responses, np.float32, num_shards).astype(
            np.float64
        )
        full_ngrams = keys[keys >= _NUM_SYMBOLS**order]
        summed_weights = sum(
            weights[np.searchsorted(keys, _ngram_suffixes(full_ngrams, size))]
            for size in range(1, order + 1)
        )
        doc_totals = []
        for chunk in rebatch_by_size([batch]):
            ngrams, offsets = _extract_ngrams(chunk["text"], order)
            encoded = pa.array(ngrams).dictionary_encode()
            ngram_weights = summed_weights[
                np.searchsorted(full_ngrams, encoded.dictionary.to_numpy())
            ]
            doc_totals.append(
                np.add.reduceat(ngram_weights[encoded.indices.to_numpy()], offsets[:-1])
            )

        n_bytes = np.diff(flatten_bytes(batch["text"])[1])
        # The first key is the empty context, whose weight applies to every prediction.
        perplexity = _NUM_SYMBOLS * np.exp(
            -weights[0] - np.concatenate(doc_totals) / (n_bytes + 1)
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "n_bytes": n_bytes,
                "perplexity": perplexity,
            }
        )

    blocks = pack_blocks(texts, _BLOCK_BYTES)
    requests = build_requests(
        blocks, lambda batch: get_lookup_keys(batch).view(_REQUEST_DTYPE), num_shards
    )
    sharded_weights = model.weights.withColumn(
        "shard", shard_for_keys(col("gram"), num_shards)
    )
    responses = (
        requests.groupBy("route")
        .cogroup(sharded_weights.groupBy("shard"))
        .applyInArrow(lookup_weights, REQUEST_SCHEMA)
    )
    return cogroup_blocks(
        blocks,
        responses,
        score_block,
        "doc_id bigint, lang string, n_bytes bigint, perplexity double",
    )


def _compute_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's interpolated quantile. One range sort avoids skew from a dominant language."""
    ranked = with_rank(
        scores, ["lang"], ["perplexity", "doc_id"], "rank", group_size="n_texts"
    )
    interpolation_weight = 1 - F.abs(col("rank") - 1 - (col("n_texts") - 1) * quantile)
    lower = F.min("perplexity")
    upper = F.max("perplexity")
    threshold = lower + (upper - lower) * max_by(interpolation_weight, "rank")
    return (
        ranked.filter(interpolation_weight > 0)
        .groupBy("lang")
        .agg(threshold.alias("threshold"))
    )


def classify_quality(
    docs: DataFrame,
    model: NgramModel,
    keep_quantile: float = 0.9,
    language: str | None = "lang",
) -> DataFrame:
    """Return the output of ``score_perplexity`` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the exact ``keep_quantile`` of the perplexities of all of the language's non-empty
    texts, and is inclusive. Rows with a null language form their own group. Empty and null texts
    are never kept. Extra columns and rows without an id are ignored; empty input returns no rows.
    """
    if not 0 <= keep_quantile <= 1:
        raise InputError(
            f"keep_quantile must lie between 0 and 1, not {keep_quantile}."
        )
    scores = stored(score_perplexity(docs, model, language))
    has_text = col("n_bytes") > 0
    thresholds = stored(_compute_thresholds(scores.filter(has_text), keep_quantile))
    with_thresholds = lookup_join(scores, thresholds, ["lang"], null_safe=True)
    return with_thresholds.withColumn(
        "kept", has_text & (col("perplexity") <= col("threshold"))
    )
