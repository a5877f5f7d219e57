"""Tests for the nearest-neighbour quality classifier: voting and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.corpus import in_fold
from shelfcast.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_term_weights,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed).upper().replace(" ", "?!? ")


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        n: generate_text(n) if n % 2 else generate_low_quality_text(n)
        for n in range(100)
    }
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in texts])
    return fit_quality_model(documents(spark, texts), labels_df, max_examples=60)


def test_fit_respects_max_examples(model):
    assert len(model.labels) == len(model.examples) == 60


def test_vote_is_similarity_weighted_and_includes_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    model = QualityModel(np.eye(2), examples, np.array([1, 0, 1, 0, 0]), neighbours=2)
    votes = model.vote(np.array([[5.0, 0], [0, 0], [0, -1]]))
    assert votes == pytest.approx([1.6 / 2.2, 0, 1])


def test_term_weights_are_independent_of_batching():
    texts = ["a b a b", "", "a b a b", "b", generate_text(1, 500), " "]
    unbatched_weights = np.vstack(
        [compute_term_weights(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_term_weights(pa.array(texts)), unbatched_weights)


def test_end_of_long_text_affects_score(spark, model):
    texts = {
        1: generate_text(500),
        2: generate_low_quality_text(501),
        3: generate_text(502, 300) + generate_low_quality_text(503) * 200,
    }
    assert set(collect_by_id(drop_low_quality(documents(spark, texts), model))) == {1}


def test_held_out_predictions_meet_min_recall(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    scores = collect_by_id(queries.quality_scores(spark, sf_dir))
    assert len(scores) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").collect()
    for quality, min_recall in [(0, 0.85), (1, 0.97)]:
        rows = [scores[label.doc_id] for label in labels if label.quality == quality]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out])
            >= min_recall
        )


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    sf_dir = data_dir / "sf0.001"
    flipped_quality = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    overrides = {
        "labels": {"quality": flipped_quality},
        "documents": {"lang": F.lit("xx")},
    }
    for table_name, columns in overrides.items():
        modified_df = spark.read.parquet(f"{sf_dir}/{table_name}.parquet").withColumns(
            columns
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_same_rows(
        *(queries.quality_scores(spark, str(path)) for path in (sf_dir, tmp_path))
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert [row.predicted for row in scores if row.doc_id == 5] == [1, 1]
    assert drop_low_quality(docs_df, model).columns == docs_df.columns
    assert score_quality(documents(spark, {}), model).isEmpty()


def test_handles_invalid_and_conflicting_labels(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (5, 1), (5, 0), (6, None), (4, 7), (99, 1), (None, 1)],
    )
    assert fit_quality_model(
        make_edge_case_documents(spark), labels_df
    ).labels.tolist() == [0, 0.5]


def test_model_without_examples_scores_zero_and_drops_nothing(spark):
    docs_df = documents(spark, {1: generate_text(1)})
    empty_model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert score_quality(docs_df, empty_model).first().score == 0
    assert drop_low_quality(docs_df, empty_model).count() == 1
