"""Infer language families from sample texts by clustering on byte n-gram similarity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from splitframe.llm.arrays import rebatch_by_size
from splitframe.llm.linear_svm import NUM_FEATURES, ByteGrams


def _build_language_profile(rows: pa.Table) -> pa.Table:
    """Return the square roots of one language's feature frequencies (a unit vector), weighting all texts equally."""
    frequencies = np.zeros(NUM_FEATURES)
    for batch in rebatch_by_size(rows.sort_by("text").to_batches()):
        for indices, counts in ByteGrams.of(batch["text"]).counts():
            frequencies[indices] += counts / counts.sum() / len(rows)
    return pa.table(
        {
            "lang": rows["lang"][:1],
            "profile": [np.sqrt(frequencies).astype(np.float32).tobytes()],
        }
    )


def compute_similarity_matrix(
    sample: DataFrame, languages: Sequence[str]
) -> np.ndarray:
    """Compute the Bhattacharyya coefficient for each pair of languages, or 0 if either has no texts.

    A single task loads all (``lang``, ``text``) rows of a language, so the rows per language must be bounded.
    """
    texts = sample.filter(col("lang").isin(*languages)).select("lang", "text")
    profiles = np.zeros((len(languages), NUM_FEATURES), np.float32)
    for language, profile in (
        texts.groupBy("lang")
        .applyInArrow(_build_language_profile, "lang string, profile binary")
        .collect()
    ):
        profiles[languages.index(language)] = np.frombuffer(profile, np.float32)
    return (profiles @ profiles.T).astype(np.float64)


def cluster_by_average_linkage(
    similarities: np.ndarray, max_size: int
) -> list[list[int]]:
    """Group indices into clusters of at most ``max_size`` by average linkage.

    Merging continues while the best linkage exceeds the mean pairwise similarity. Ties go to the lowest indices.
    """
    clusters = {index: [index] for index in range(len(similarities))}
    sums = similarities.astype(np.float64)
    sizes = np.ones(len(clusters))
    is_candidate = np.triu(np.ones_like(sums, bool), 1)
    mean_similarity = sums[is_candidate].sum() / max(is_candidate.sum(), 1)
    while len(clusters) > 1:
        linkage = np.where(
            is_candidate & (np.add.outer(sizes, sizes) <= max_size),
            sums / np.outer(sizes, sizes),
            -np.inf,
        )
        target, source = divmod(int(linkage.argmax()), len(sizes))
        if linkage[target, source] <= mean_similarity:
            break
        clusters[target] += clusters.pop(source)
        sizes[target] += sizes[source]
        sums[target] = sums[:, target] = sums[target] + sums[source]
        is_candidate[source] = is_candidate[:, source] = False
    return [sorted(members) for members in clusters.values()]


def find_families(
    sample: DataFrame, languages: Sequence[str], max_size: int
) -> list[list[str]]:
    """Partition the languages into families of at most ``max_size`` by n-gram similarity, each in input order."""
    return [
        [languages[index] for index in members]
        for members in cluster_by_average_linkage(
            compute_similarity_matrix(sample, languages), max_size
        )
    ]
