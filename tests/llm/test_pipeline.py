"""Test the built-in corpus queries and the end-to-end pipeline. The insult is synthetic test data."""

import hashlib
import zlib

import pytest
from pyspark.sql.functions import avg, col, length

import corpus_pipeline
from splitframe.distributed.checkpoints import stored
from splitframe.llm import queries
from splitframe.queries.inputs import load
from tests.compare import rows, values
from tests.llm.prose import DOCUMENTS_SCHEMA, replace_random_words, generate_text
from tests.llm.test_repeated_spans import find_spans_brute_force


@pytest.fixture
def planted(table, cluttered, rng, tmp_path):
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 25)
    texts = {
        **{doc_id: generate_text(rng, 80) for doc_id in range(100, 200)},
        **{
            doc_id: f"{generate_text(rng, 40)} nitwit {generate_text(rng, 40)}"
            for doc_id in range(200, 230)
        },
        1: original,
        2: original,
        3: replace_random_words(rng, original, 2),
        4: f"{generate_text(rng, 90)}<{passage}>",
        5: f"[{passage}]{'z' * 50} {generate_text(rng, 90)}",
        6: f"{generate_text(rng, 50)} {benchmark_item}",
        7: f"{generate_text(rng, 50)} n1tw1t",
        8: None,
        9: "",
        10: generate_text(rng, 30_000),
    }
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 230)]
    table("doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table("item_id bigint, text string", [(1, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = cluttered(
        DOCUMENTS_SCHEMA, [*texts.items(), (1, original), (None, "no id")]
    )
    return docs_df.withColumn("n_chars", length("text").cast("bigint")), texts | {
        5: texts[5].replace(passage, "")
    }


def test_each_stage_removes_only_targeted_content(spark, planted, tmp_path):
    docs_df, expected_texts = planted
    removed_ids_by_stage = [{None, 7, *range(200, 230)}, {2, 3}, set(), {6}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set(values(docs_df, "doc_id")) - set(values(result_df, "doc_id"))
            == removed_ids
        )
        docs_df = result_df
    output_rows = docs_df.collect()
    assert len(output_rows) == 106
    assert all(
        row.text == expected_texts[row.doc_id]
        and (row.n_chars or 0) == len(row.text or "")
        for row in output_rows
    )

    pieces = corpus_pipeline.packed(spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in output_rows}
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_pipeline_handles_empty_corpus(spark, planted, tmp_path):
    planted[0].limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_toxicity_f1_score_on_held_out_documents(spark, data_dir):
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    outcomes = [(row.toxic, row.predicted) for row in predictions if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((1, 0)) + outcomes.count((0, 1)))
        >= 0.8
    )


def test_perplexity_filter_keeps_high_quality_held_out_documents(spark, data_dir):
    held_out_df = load(spark, data_dir, "labels").filter(queries.is_held_out())
    classified_df = queries.perplexity_filter(spark, data_dir).join(
        held_out_df, "doc_id"
    )
    retention_by_quality = dict(
        rows(classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_by_quality[1] >= 0.95 and retention_by_quality[0] <= 0.5


def test_repeated_spans_match_brute_force_on_full_corpus(spark, data_dir):
    reference = find_spans_brute_force(
        rows(load(spark, data_dir, "documents").select("doc_id", "text")), 100
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference
    ]
    assert sorted(rows(queries.repeated_spans(spark, data_dir))) == expected
