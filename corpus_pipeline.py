"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. ``data_dir``
contains the tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its
input columns, regardless of their names.

Every stage drops rows with a null ``doc_id``. Null and empty texts pass all filters and are packed as a
single end-of-document token. The near-duplicate stage keeps one row per duplicated id. A very long text
is processed unsplit in a single task at every stage, then packed as multiple chunks. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from splitframe.distributed.checkpoints import stored
from splitframe.llm.corpus import spread
from splitframe.llm.decontamination import drop_contaminated
from splitframe.llm.near_duplicates import drop_near_duplicates
from splitframe.llm.queries import pack_with_checksums, fit_toxicity
from splitframe.llm.repeated_spans import remove_repeats
from splitframe.llm.toxicity import drop_toxic
from splitframe.queries.inputs import load


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the documents' labels and drop the documents it flags."""
    docs = spread(docs)
    return drop_toxic(docs, fit_toxicity(docs, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(spread(docs))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated spans of 100 bytes or more, dropping documents this empties."""
    deduped_df = remove_repeats(spread(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(spread(docs), load(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents into 2,048-token sequences, returning one row per chunk with its ids."""
    return pack_with_checksums(spread(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet to the shared checkpoint directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
