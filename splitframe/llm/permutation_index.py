"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is added, with the pivot's
rank, to the posting lists (inverted files) of its nearest pivots. A query scans the lists of its own nearest
pivots, ranks vectors by Spearman's footrule distance, and reranks the top candidates by exact distance.

The index is partitioned into evenly sized segments by each vector's nearest pivot, its *home*. Pivots with few
vectors share a segment with nearby pivots, and hot pivots are salted across several. A query is routed only to the
segments of its nearest pivots. The number of pivots to probe, ``reach``, is estimated from the sample: a few if
the vectors are clustered, nearly all if they have no structure.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from splitframe.distributed.checkpoints import stored
from splitframe.distributed.skew import lookup_join
from splitframe.functions.columns import require_columns
from splitframe.llm.arrays import lengths_to_offsets, distinct, concat_ranges
from splitframe.llm.corpus import bounded_sample, require_positive

_SEGMENT_VECTORS = 4096
_BLOCK_QUERIES = 4096
# The probe count covers the home pivots of this fraction of the nearest neighbours within the sample.
_REACHED_SHARE, _SAMPLE_NEIGHBOURS = 0.99, 10
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a segment's arrays and a query matrix, and yields the candidate row indices for each query.
_CandidateSelector = Callable[[dict[str, np.ndarray], np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, permutation prefix length, probe count (``reach``), and a DataFrame with one row per segment.

    ``homes`` holds the first segment id and the segment count for each pivot.
    """

    pivots: np.ndarray
    prefix: int
    reach: int
    homes: np.ndarray
    n_segments: int
    segments: DataFrame


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by id, keeping the lexicographically smallest."""
    require_columns(vectors, ["vec_id", "embedding"])
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), dimension)


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-point sampling, so that they do not concentrate in a dense cluster."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(selected) < n_pivots and min_sq_distances.any():
        selected.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample - sample[selected[-1]]).sum(axis=1)
        )
    return sample[selected]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots = pivots - centroid
    return np.argsort(
        np.square(pivots).sum(axis=1) - 2 * (vectors - centroid) @ pivots.T, axis=1
    )[:, :prefix]


def _estimate_probe_count(sample: np.ndarray, pivots: np.ndarray) -> int:
    """Estimate how many pivots a query must probe to cover the home pivots of nearly all its neighbours.

    The estimate is conservative, because neighbours in the full table are closer than those in the sample.
    """
    if not len(sample):
        return 0
    permutations = nearest_pivots(sample, pivots, len(pivots))
    home_pivots = permutations[:, 0]
    neighbours = nearest_pivots(sample, sample, _SAMPLE_NEIGHBOURS + 1)[:, 1:]
    # Exclude vectors that are themselves pivots, as they are easier to find than out-of-sample vectors.
    is_non_pivot = (sample != pivots[home_pivots]).any(axis=1)
    ranks = np.take_along_axis(
        np.argsort(permutations, axis=1), home_pivots[neighbours], axis=1
    )[is_non_pivot[neighbours]]
    return int(np.quantile(ranks, _REACHED_SHARE)) + 1 if len(ranks) else len(pivots)


def _order_pivots_by_proximity(pivots: np.ndarray) -> list[int]:
    """Return the pivot indices in greedy nearest-neighbour traversal order."""
    permutations = (
        nearest_pivots(pivots, pivots, len(pivots)).tolist() if len(pivots) else []
    )
    visited = {}
    while len(visited) < len(permutations):
        visited[
            next(
                pivot
                for pivot in permutations[next(reversed(visited), 0)]
                if pivot not in visited
            )
        ] = None
    return list(visited)


def _with_computed_column(
    vectors: DataFrame,
    field_ddl: str,
    dimension: int,
    compute: Callable[[np.ndarray], object],
) -> DataFrame:
    """Add a column by applying ``compute`` to the embedding matrix of each batch."""
    schema = StructType([*vectors.schema, *StructType.fromDDL(field_ddl)])
    column_name = schema.names[-1]

    def add_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SEGMENT_VECTORS):
                rows = batch.slice(start, _SEGMENT_VECTORS)
                yield rows.append_column(
                    column_name, pa.array(compute(_to_matrix(rows, dimension)))
                )

    return vectors.mapInArrow(add_column, schema)


def _assign_segments(
    vectors: DataFrame, pivots: np.ndarray, n_segments: int
) -> tuple[DataFrame, np.ndarray]:
    """Range-partition vectors evenly by home pivot. Return them with a ``segment`` column, and the index's ``homes``."""
    with_home = _with_computed_column(
        vectors,
        "home bigint",
        pivots.shape[1],
        lambda rows: nearest_pivots(rows, pivots, 1)[:, 0],
    )
    pivot_counts = dict(with_home.groupBy("home").count().collect())
    pivot_order = _order_pivots_by_proximity(pivots)
    sizes = np.array(
        [pivot_counts.get(pivot, 1) for pivot in range(len(pivots))], np.int64
    )
    starts = np.zeros_like(sizes)
    total = max(int(sizes.sum()), 1)
    starts[pivot_order] = lengths_to_offsets(sizes[pivot_order])[:-1]

    start, size = (
        lit(lookup.tolist()).cast("array<bigint>")[col("home")]
        for lookup in (starts, sizes)
    )
    segment_size = math.ceil(total / n_segments)
    segmented = with_home.withColumn(
        "segment", floor((start + pmod(xxhash64("vec_id"), size)) / segment_size)
    )
    return segmented, np.column_stack(
        (
            starts // segment_size,
            (starts + sizes - 1) // segment_size - starts // segment_size + 1,
        )
    )


def build_inverted_files(
    permutations: np.ndarray, n_pivots: int
) -> dict[str, np.ndarray]:
    """Build a posting list for each pivot: the rows whose permutation contains it, and its rank in each."""
    pivot_ids = permutations.ravel()
    rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), permutations.shape[1])
    offsets = lengths_to_offsets(np.bincount(pivot_ids, minlength=n_pivots))
    return {
        "file_bounds": offsets,
        "posted_rows": rows.astype(np.int16),
        "posted_ranks": ranks.astype(np.int16),
    }


def footrule_distances(
    inverted_files: dict[str, np.ndarray], permutation: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute Spearman's footrule distance from a query to each row. Missing pivots rank just past the prefix."""
    prefix = len(permutation)
    offsets = inverted_files["file_bounds"]
    lengths = offsets[permutation + 1] - offsets[permutation]
    postings = concat_ranges(offsets[permutation], lengths)
    # Disjoint prefixes have the maximum distance; each shared pivot reduces it.
    max_rank = np.maximum(
        inverted_files["posted_ranks"][postings],
        np.repeat(np.arange(prefix, dtype=np.int16), lengths),
    )
    return prefix * (prefix + 1) - 2 * np.bincount(
        inverted_files["posted_rows"][postings], prefix - max_rank, n_rows
    )


def build_index(
    vectors: DataFrame, n_pivots: int = 512, prefix: int = 128, sample_size: int = 2048
) -> PermutationIndex:
    """Build an index over (``vec_id``, ``embedding``) rows, selecting pivots from at most ``sample_size`` of them.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, contain a null or
    non-finite component, or differ from the most common dimension. For duplicate ids, the lexicographically
    smallest vector is kept. Extra columns are ignored, and empty input returns an empty index.
    """
    require_positive(n_pivots=n_pivots, prefix=prefix, sample_size=sample_size)
    valid_vectors = stored(_clean_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    dimension, n_vectors = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)

    sample = _to_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_size).toArrow(), dimension
    )
    pivots = _select_pivots(sample.astype(np.float64), n_pivots)
    prefix, n_segments = min(prefix, len(pivots)), max(
        1, math.ceil(n_vectors / _SEGMENT_VECTORS)
    )

    def build_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _to_matrix(rows, dimension)
        inverted_files = build_inverted_files(
            nearest_pivots(matrix, pivots, prefix), len(pivots)
        )
        arrays = {
            "vec_ids": rows["vec_id"].to_numpy(),
            "components": matrix.ravel(),
            **inverted_files,
        }
        return pa.table(
            {
                "segment": rows["segment"][:1],
                **{name: [values] for name, values in arrays.items()},
            }
        )

    schema = (
        f"segment bigint, vec_ids array<bigint>, components {valid_vectors.schema['embedding'].dataType.simpleString()}, "
        "file_bounds array<bigint>, posted_rows array<smallint>, posted_ranks array<smallint>"
    )
    segmented, segment_ranges = _assign_segments(valid_vectors, pivots, n_segments)
    segments = segmented.groupBy("segment").applyInArrow(build_segment, schema)
    return PermutationIndex(
        pivots,
        prefix,
        _estimate_probe_count(sample, pivots),
        segment_ranges,
        n_segments,
        segments,
    )


def route(index: PermutationIndex, queries: DataFrame) -> DataFrame:
    """Route each valid query to the segments of its probed pivots, returning one row per query and ``segment``."""
    pivots = index.pivots
    n_probes = index.reach
    segment_ranges = index.homes
    dimension = index.pivots.shape[1]

    def find_segments(query_matrix: np.ndarray) -> list[np.ndarray]:
        return [
            distinct(concat_ranges(*segment_ranges[nearest].T))
            for nearest in nearest_pivots(query_matrix, pivots, n_probes)
        ]

    valid_queries = _clean_vectors(queries).filter(F.size("embedding") == dimension)
    routed = stored(
        _with_computed_column(
            valid_queries, "segment array<bigint>", dimension, find_segments
        )
    )
    return routed.withColumn("segment", explode("segment"))


def _search_top_k(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    select_candidates: _CandidateSelector,
) -> DataFrame:
    """Cogroup query blocks with their segments, score the candidates, and merge each segment's top ``k``."""
    dimension = index.pivots.shape[1]

    def score_candidates(segments: pa.Table, block: pa.Table) -> pa.Table:
        if not len(segments) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        arrays = segments.drop_columns(["segment", "block"])
        segment = {
            name: arrays[name][0].values.to_numpy() for name in arrays.column_names
        }
        vec_ids = segment["vec_ids"]
        vectors = segment["components"].reshape(-1, dimension).astype(np.float64)
        query_matrix = _to_matrix(block, dimension).astype(np.float64)
        results = []
        for query_id, query, rows in zip(
            block["vec_id"].to_numpy(),
            query_matrix,
            select_candidates(segment, query_matrix),
        ):
            rows = rows[vec_ids[rows] != query_id]
            scores = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            top_k = np.argsort(scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), vec_ids[rows[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=_RESULT_SCHEMA
        )

    # Segments with no queries are pruned before the shuffle, and only hot segments are replicated.
    routed = route(index, queries)
    n_blocks = col("n_blocks")
    block_counts = stored(
        routed.groupBy("segment").agg(
            ceil(count("*") / _BLOCK_QUERIES).alias("n_blocks")
        )
    )
    probed_segments = index.segments.join(block_counts, "segment")
    segments = probed_segments.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    ).drop("n_blocks")
    blocks = lookup_join(routed, block_counts, ["segment"]).withColumn(
        "block", pmod(xxhash64("vec_id"), n_blocks)
    )
    cogrouped = segments.groupBy("segment", "block").cogroup(
        blocks.groupBy("segment", "block")
    )
    scored = cogrouped.applyInArrow(
        score_candidates, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 10, rerank_share: float = 0.1
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    In each probed segment, the ``rerank_share`` fraction of rows with the lowest footrule distance (at least
    ``20 * k``, plus ties at the cutoff) is reranked by ``score``, the Euclidean distance in double precision.
    Ties are broken by the smaller id. A query never matches its own id, and returns fewer than ``k`` rows if its
    segments have too few. Queries are cleaned like the indexed vectors; invalid queries return no rows.
    """
    require_positive(k=k, rerank_share=rerank_share)
    pivots, prefix = index.pivots, index.prefix

    def select_by_footrule(
        segment: dict[str, np.ndarray], query_matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        n_rows = len(segment["vec_ids"])
        cutoff_idx = min(max(math.ceil(rerank_share * n_rows), 20 * k), n_rows - 1)
        for permutation in nearest_pivots(query_matrix, pivots, prefix):
            distances = footrule_distances(segment, permutation, n_rows)
            yield np.flatnonzero(
                distances <= np.partition(distances, cutoff_idx)[cutoff_idx]
            )

    return _search_top_k(index, queries, k, select_by_footrule)


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 10, rerank_share: float = 0.1
) -> float:
    """Return recall@k of ``search`` against brute-force search, or 1 if there are no true neighbours."""

    def select_all_rows(
        segment: dict[str, np.ndarray], query_matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(segment["vec_ids"])) for _ in query_matrix)

    exact = _search_top_k(
        replace(index, reach=len(index.pivots)), queries, k, select_all_rows
    )
    approximate = search(index, queries, k, rerank_share).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    recall = (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall
