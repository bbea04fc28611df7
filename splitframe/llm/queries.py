"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.llm import toxicity
from splitframe.llm.corpus import never_broadcast, spread
from splitframe.llm.decontamination import find_leaks
from splitframe.llm.kneser_ney import classify_quality, train_ngram_model
from splitframe.llm.language_id import identify_languages, train_language_identifier
from splitframe.llm.near_duplicates import find_duplicate_clusters
from splitframe.llm.online_packing import pack_online
from splitframe.llm.permutation_index import build_index, search
from splitframe.llm.repeated_spans import find_repeats
from splitframe.llm.token_matrices import pack_matrices, write_matrices
from splitframe.llm.tokenizing import Vocabulary
from splitframe.queries.inputs import load


def load_word_vocabulary() -> Vocabulary:
    """Load the 49,000-word BPE vocabulary from ``$TOKENIZER_DIR``, with id 1 as the end-of-document token."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding held-out labels."""
    return toxicity.train_toxicity_model(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their CRC-32."""
    pieces = pack_online(docs, load_word_vocabulary(), capacity=2048).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "documents"))


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token matrices with segment bounds and positions, and return the written data."""
    matrices = pack_matrices(
        _load_documents(spark, data_dir), load_word_vocabulary(), width=2048
    )
    return write_matrices(matrices, new_scratch_path(spark, "matrices"))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on high-quality documents, excluding held-out ones."""
    docs = _load_documents(spark, data_dir)
    train_labels = load(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    return classify_quality(
        docs,
        train_ngram_model(
            docs.join(never_broadcast(train_labels), "doc_id", "left_semi")
        ),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector, excluding the vector itself."""
    vectors = load(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_with_checksums(_load_documents(spark, data_dir)).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a verbatim or edited benchmark item, with the item and the match position."""
    return find_leaks(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.75 similarity threshold."""
    return find_duplicate_clusters(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, and flag whether its label was held out."""
    docs = _load_documents(spark, data_dir)
    scores = toxicity.score_toxicity(docs, fit_toxicity(docs, data_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of at least 100 bytes, and a digest of the remaining bytes."""
    return find_repeats(_load_documents(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and family from its text alone, and flag whether its label was held out."""
    docs = _load_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "family",
    )
