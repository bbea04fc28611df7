"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

Exact duplicates are collapsed first. Every remaining pair of documents that shares an LSH bucket is then either
compared on full shingle sets or already known to be connected, without enumerating the bucket's pairs:

1. Each document is assigned a *leader*, the best-connected document in any of its buckets, and is compared with
   that leader and with the rest of its cell in the leader's group. This resolves most of a duplicate cluster.
2. Where a bucket holds documents that are still unconnected, their groups are compared.

Both steps run in *tiles*, each pairing two size-bounded *cells* (hash partitions of a group). A tile returns one
row per document, not per pair. The cost is linear for a group whose members match its leader. Only members that
do not match are compared with all the others, since any of those may be their only edge.

Shared boilerplate creates hot buckets of such members, which would need a quadratic number of tiles. These documents
go through both steps again instead, using their rarest shingles as buckets. This prefix filter (Xiao et
al., 2008) is exact, and documents that have only the boilerplate in common share no bucket under it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from splitframe.distributed.checkpoints import stored
from splitframe.distributed.skew import lookup_join
from splitframe.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_size,
    to_list_array,
    parent_indices,
)
from splitframe.llm.components import connected_components, find_local_roots
from splitframe.llm.corpus import (
    pack_extra_columns,
    never_broadcast,
    require_positive,
    unpack_extra_columns,
    select_texts,
)
from splitframe.llm.sketching import (
    band_buckets,
    intersection_sizes,
    shingle_sets,
    similarity_sketches,
)

# A document's role within its leader's group, stored in the ``part`` column.
_LEADER, _SETTLED, _UNSETTLED, _COMPARED = range(4)
# Overhead added to each document's text size to bound the number of documents per cell.
_DOC_OVERHEAD_BYTES = 2**13
# A comparison is hot when both of its groups span more than this many cells.
_HOT_BUCKET_CELLS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate search parameters.

    A pair exactly at the default threshold shares no bucket with a probability of at most 3 in 10 million;
    see ``miss_chance``. ``cell_bytes`` controls the tile size and does not affect recall for pairs sharing a bucket.
    """

    percent: int = 75
    words_per_shingle: int = 5
    bands: int = 56
    bins_per_band: int = 5
    cell_bytes: int = 2**20

    def __post_init__(self):
        require_positive(**vars(self))

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that a pair with this Jaccard similarity shares no bucket, assuming independent bins."""
        return (1 - jaccard**self.bins_per_band) ** self.bands


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles, sizes = shingle_sets(batch["text"], similarity.words_per_shingle)
            sketches = similarity_sketches(
                shingles, sizes[sizes > 0], similarity.bands * similarity.bins_per_band
            )
            buckets = band_buckets(sketches, similarity.bands).ravel()
            metadata = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield metadata.append_column(
                "buckets",
                to_list_array(
                    buckets, lengths_to_offsets((sizes > 0) * similarity.bands)
                ),
            )

    weight = least(
        octet_length("text").cast("bigint") + _DOC_OVERHEAD_BYTES,
        lit(similarity.cell_bytes),
    )
    with_metadata = texts.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        weight.alias("weight"),
        "text",
    )
    schema = "doc_id bigint, digest binary, weight bigint, n_shingles bigint, buckets array<bigint>"
    return with_metadata.mapInArrow(sketch_partition, schema)


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", explode("buckets")).drop("buckets")


def _group_by_document(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    buckets = collect_set("bucket").alias("buckets")
    return members.groupBy("doc_id").agg(
        F.max("weight").alias("weight"), buckets, *extra_aggs
    )


def _assign_leaders(unique_docs: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, each with only its shared ``buckets`` and its ``leader``."""
    members = _explode_buckets(unique_docs.select("doc_id", "weight", "buckets"))
    shared_buckets = never_broadcast(
        stored(members.groupBy("bucket").count().filter("count > 1"))
    )
    members = _explode_buckets(
        stored(
            _group_by_document(
                members.join(shared_buckets, "bucket"), F.sum("count").alias("company")
            )
        )
    )
    bucket_leaders = stored(
        members.groupBy("bucket").agg(F.max(struct("company", "doc_id")).alias("best"))
    )
    return _group_by_document(
        members.join(bucket_leaders, "bucket"), F.max("best")["doc_id"].alias("leader")
    )


def _group_key(part: Column | int) -> Column:
    return struct(col("leader"), lit(part).alias("part"))


def _with_cell_counts(comparisons: DataFrame, cell_bytes: int) -> DataFrame:
    """Add the number of cells needed by each of the two groups in a comparison.

    ``comparisons`` has a document's ``weight``, its ``own`` group and the ``other`` group, which may be the same.
    """
    own, other = col("own"), col("other")
    comparisons = comparisons.withColumn(
        "parties", struct(least(own, other), greatest(own, other))
    )

    def count_cells(condition: Column) -> Column:
        return greatest(
            ceil(F.sum(when(condition, col("weight"))) / cell_bytes), lit(1)
        )

    cell_counts = comparisons.groupBy("parties").agg(
        array(count_cells(own <= other), count_cells(own >= other)).alias("cells")
    )
    with_counts = comparisons.join(
        stored(cell_counts.filter(array_max("cells") > 1)), "parties", "left"
    )
    index_by_column = {"own_cells": own > other, "other_cells": own < other}
    return with_counts.withColumns(
        {
            name: coalesce(col("cells")[index.cast("int")], lit(1))
            for name, index in index_by_column.items()
        }
    )


def _tile_comparisons(comparisons: DataFrame) -> DataFrame:
    """Hash both groups of each comparison into cells, and replicate each document once per cell of the other group."""
    own, other, own_cells, other_cells = map(
        col, ("own", "other", "own_cells", "other_cells")
    )
    replicated = comparisons.withColumn(
        "opposite", explode(sequence(lit(0), other_cells - 1))
    )
    own_key = struct(
        own.alias("party"), pmod(xxhash64("doc_id"), own_cells).alias("cell")
    )
    other_key = struct(other.alias("party"), col("opposite").alias("cell"))
    tile_id = xxhash64(least(own_key, other_key), greatest(own_key, other_key))
    return replicated.select(
        tile_id.alias("tile"), "doc_id", "own.*", (own_cells > 1).alias("is_split")
    )


def _verified(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the documents within each tile by exact Jaccard similarity.

    For each tile assignment in ``seats``, return the smallest id in its tile-local connected component (``root``)
    and whether that component contains a leader (``is_settled``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        overlaps = intersection_sizes(tile["text"], similarity.words_per_shingle)
        sizes = overlaps.diagonal()
        is_match = (overlaps > 0) & (
            100 * overlaps >= similarity.percent * (sizes + sizes[:, None] - overlaps)
        )
        roots = find_local_roots(len(tile), *np.nonzero(is_match))
        is_connected_to_leader = np.isin(
            roots, roots[tile["part"].to_numpy() == _LEADER]
        )
        columns = {
            name: tile[name] for name in ("doc_id", "leader", "part", "is_split")
        }
        return pa.table(
            columns
            | {"root": tile["doc_id"].take(roots), "is_settled": is_connected_to_leader}
        )

    schema = "doc_id bigint, leader bigint, part int, is_split boolean, root bigint, is_settled boolean"
    return seats.join(texts, "doc_id").groupBy("tile").applyInArrow(verify_tile, schema)


def _leader_comparisons(candidates: DataFrame) -> DataFrame:
    member_key = _group_key(_UNSETTLED)
    leader_key = _group_key(_LEADER)
    leaders = (
        candidates.select("leader")
        .distinct()
        .select("leader", lit(0), leader_key, member_key)
    )
    return candidates.select(
        "doc_id", "weight", member_key.alias("own"), leader_key.alias("other")
    ).union(leaders)


def _remaining_comparisons(
    candidates: DataFrame, leader_results: DataFrame
) -> DataFrame:
    """Pair each document with the groups in its buckets that may still contain an undiscovered match."""
    role = (
        when(~col("is_split"), _COMPARED)
        .when(col("is_settled"), _SETTLED)
        .otherwise(_UNSETTLED)
    )
    doc_groups = leader_results.filter(col("part") != _LEADER).select(
        "doc_id", _group_key(role).alias("own")
    )
    members = _explode_buckets(
        stored(candidates.drop("leader").join(doc_groups, "doc_id"))
    )
    bucket_groups = stored(
        members.select("bucket", col("own").alias("other")).distinct()
    )
    needs_comparison = (col("own") != col("other")) | (col("own.part") == _UNSETTLED)
    return (
        members.join(bucket_groups, "bucket")
        .filter(needs_comparison)
        .drop("bucket")
        .distinct()
    )


def _with_prefix_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set each document's ``buckets`` to its prefix: the shingles that could be the rarest it shares with a match.

    With shingles ordered rarest first, the overlap of two sets is at most the number either has from their first
    shared shingle onward. A match must cover ``percent`` of each set, and a larger fraction of the smaller one.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles, sizes = shingle_sets(batch["text"], similarity.words_per_shingle)
            metadata = (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes))
                .take(parent_indices(sizes))
            )
            yield metadata.append_column("bucket", pa.array(shingles.view(np.int64)))

    schema = (
        "doc_id bigint, version bigint, weight bigint, n_shingles bigint, bucket bigint"
    )
    versions = docs.select(
        "doc_id", xxhash64("text").alias("version"), "weight", "text"
    )
    shingles = stored(versions.mapInArrow(explode_shingles, schema))
    counts = stored(shingles.groupBy("bucket").count().filter("count > 1"))
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(desc("count"), "bucket")
    )
    ranked = lookup_join(shingles, counts, ["bucket"], "inner").withColumn(
        "overlap", max_overlap.cast("bigint")
    )
    max_overlap = col("overlap")
    size = col("n_shingles")
    percent = similarity.percent
    prefixes = stored(ranked.filter(100 * max_overlap >= percent * size))
    indexing_prefixes = stored(
        prefixes.filter((100 + percent) * max_overlap >= 2 * percent * size)
        .select("bucket")
        .distinct()
    )
    return _group_by_document(
        lookup_join(prefixes, indexing_prefixes, ["bucket"], "left_semi")
    )


def _find_duplicate_edges(
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    use_prefix_filter: bool = True,
) -> DataFrame:
    """Return verified edges that give the same connectivity as comparing every pair that shares a bucket."""
    candidates = stored(_assign_leaders(unique_docs))
    texts = stored(
        texts.join(never_broadcast(candidates), "doc_id", "left_semi").distinct()
    )
    leader_comparisons = _with_cell_counts(
        _leader_comparisons(candidates), similarity.cell_bytes
    )
    leader_results = stored(
        _verified(_tile_comparisons(leader_comparisons), texts, similarity)
    )
    comparisons = _with_cell_counts(
        stored(_remaining_comparisons(candidates, leader_results)),
        similarity.cell_bytes,
    )

    edges = leader_results.select("doc_id", "root")
    is_hot = least("own_cells", "other_cells") > _HOT_BUCKET_CELLS
    if use_prefix_filter and not comparisons.filter(is_hot).isEmpty():
        hot_docs = (
            comparisons.filter(is_hot)
            .select("doc_id", "weight")
            .distinct()
            .join(texts, "doc_id")
        )
        with_prefixes = stored(_with_prefix_shingles(hot_docs, similarity))
        edges = edges.union(
            _find_duplicate_edges(with_prefixes, texts, similarity, False)
        )
        comparisons = comparisons.filter(~is_hot)
    return edges.union(
        _verified(_tile_comparisons(comparisons), texts, similarity).select(
            "doc_id", "root"
        )
    )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document is represented by its
    distinct shingles, or by its whole word sequence if that is shorter than one shingle. Two documents match
    if their Jaccard similarity is greater than or equal to ``similarity.percent`` percent.

    Null, empty and blank texts have no shingles and never match. Rows that share an id each get an output
    row but form a single graph node. Extra columns and rows without an id are ignored; empty input
    returns no rows.
    """
    texts = select_texts(docs)
    sketches = stored(_compute_sketches(texts, similarity))
    sketch_aggs = (first(name).alias(name) for name in ("weight", "buckets"))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    unique_docs = stored(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), *sketch_aggs
        )
    )

    duplicate_digests = unique_docs.filter("n_copies > 1").select(
        "digest", col("doc_id").alias("root")
    )
    exact_edges = sketches.join(duplicate_digests, "digest").select("doc_id", "root")
    roots = connected_components(
        _find_duplicate_edges(unique_docs, texts, similarity).union(exact_edges)
    ).toDF("doc_id", "root")
    clusters = sketches.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    component_id = coalesce("root", "doc_id").alias("component_id")
    return clusters.select(
        "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each cluster, unchanged. Ties go to the text that sorts first."""
    duplicate_ids = stored(
        find_duplicate_clusters(docs, similarity).filter("not kept").select("doc_id")
    )
    retained_docs = pack_extra_columns(docs).join(
        never_broadcast(duplicate_ids), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        retained_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select(unpack_extra_columns(docs.columns))
    )
