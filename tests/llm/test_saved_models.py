"""Test that fitted models round-trip through save and load. The language samples are synthetic."""

import numpy as np
import pytest

from splitframe.errors import InputError
from splitframe.llm import saved_models
from splitframe.llm.language_id import identify_languages, train_language_identifier
from splitframe.llm.whitening import fit_whitening, whiten
from tests.compare import rows
from tests.llm.prose import DOCUMENTS_SCHEMA

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
TRAINING_ROWS = [
    (1, "aaa bbb", "en"),
    (2, "aaa ccc", "de"),
    (3, "aaa ddd", "nl"),
    (4, "xxx yyy", "fr"),
]


@pytest.mark.parametrize("n_vectors", [40, 1, 0])
def test_whitening_model_round_trip(spark, table, tmp_path, n_vectors):
    vectors = table(
        VECTORS_SCHEMA,
        list(enumerate(np.random.default_rng(0).normal(1e6, size=(50, 12)).tolist())),
    )
    fitted = fit_whitening(vectors.filter(f"vec_id < {n_vectors}"), n_components=3)
    path = str(tmp_path / "model")
    saved_models.save_whitening(spark, fitted, path)
    loaded = saved_models.load_whitening(spark, path)
    assert rows(whiten(vectors, loaded)) == rows(whiten(vectors, fitted))
    assert loaded.moments.n == n_vectors and np.array_equal(
        loaded.moments.covariance, fitted.moments.covariance
    )


@pytest.mark.parametrize("taught", [TRAINING_ROWS, []], ids=["four languages", "none"])
def test_language_identifier_round_trip(spark, table, tmp_path, taught):
    fitted = train_language_identifier(
        table(f"{DOCUMENTS_SCHEMA}, lang string", taught)
    )
    path = str(tmp_path / "model")
    saved_models.save_language_identifier(spark, fitted, path)
    docs = table(DOCUMENTS_SCHEMA, [row[:2] for row in TRAINING_ROWS])
    preds = rows(
        identify_languages(docs, saved_models.load_language_identifier(spark, path))
    )
    assert preds == rows(identify_languages(docs, fitted))
    assert [row[2] for row in preds] == [
        lang if taught else "und" for _, _, lang in TRAINING_ROWS
    ]


def test_rejects_existing_save_path_and_invalid_load_paths(spark, table, tmp_path):
    vectors = table(VECTORS_SCHEMA, [(1, [1.0])])
    path = str(tmp_path / "vectors")
    vectors.write.parquet(path)
    with pytest.raises(InputError, match="exists already"):
        saved_models.save_whitening(spark, fit_whitening(vectors), path)
    for invalid_path in (path, str(tmp_path / "absent")):
        with pytest.raises(InputError):
            saved_models.load_whitening(spark, invalid_path)
    assert rows(spark.read.parquet(path)) == [(1, [1.0])]
