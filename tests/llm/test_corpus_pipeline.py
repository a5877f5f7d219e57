"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.byte_bpe import ID_TYPE
from shelfcast.llm.corpus import resolve_tokenizer_path
from shelfcast.llm.packing import EOS_TOKEN_ID, assemble_sequences
from shelfcast.llm.queries import TOKENIZER_FILE
from shelfcast.sources.files import exists
from shelfcast.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(60)}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, 150).upper().replace(" ", "$$$ ") for n in range(100, 140)
}
EXACT_COPY, NEAR_COPY, QUOTING = 200, 201, 202
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    EXACT_COPY: CLEAN_TEXTS[0],
    NEAR_COPY: CLEAN_TEXTS[1] + " tenor",
    QUOTING: f"{generate_text(300, 200)}\n{CLEAN_TEXTS[2]}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "xx", "test", len(text)) for doc_id, text in TEXTS.items()]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def assert_sequences_match_texts(pieces_df, texts: dict) -> None:
    """Assert that the assembled sequences contain exactly the token ids of these texts."""
    unpacked_pieces = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.ids, ID_TYPE)[piece.offset :][: piece.length],
        )
        for row in assemble_sequences(pieces_df).collect()
        for piece in row.pieces
    ]
    token_ids_by_doc = {}
    for doc_id, _, token_ids in sorted(unpacked_pieces):
        token_ids_by_doc.setdefault(doc_id, []).extend(token_ids.tolist())
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    assert token_ids_by_doc == {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for doc_id, text in texts.items()
    }


def test_each_stage_removes_only_its_target_case(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    stage_rows = [collect_by_id(result) for result in results[:-1]]
    dropped_ids = [
        set(before) - set(after) for before, after in zip(stage_rows, stage_rows[1:])
    ]
    assert dropped_ids == [set(LOW_QUALITY_TEXTS), {0}, {NEAR_COPY}, set()]
    changed_texts = {
        i: row.text for i, row in stage_rows[-1].items() if row.text != TEXTS[i]
    }
    assert changed_texts == {QUOTING: generate_text(300, 200)}
    assert all(row.n_chars == len(row.text) for row in stage_rows[-1].values())
    assert_sequences_match_texts(
        results[-1], {i: row.text for i, row in stage_rows[-1].items()}
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), results[-1])


def test_run_deletes_intermediate_output_once_next_is_materialized(
    spark, folder, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    assert corpus_pipeline.run(spark, folder).count() == len(TEXTS)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [exists(spark, path) for path in input_paths] == [True, False, False, False]


def test_quality_stage_drops_blank_texts_and_treats_duplicate_rows_consistently(
    spark, folder
):
    docs_df = make_edge_case_documents(spark)
    filtered_df = corpus_pipeline.filter_by_quality(spark, docs_df, folder)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs_df.columns
    assert ids.count(5) == 2 and {1, 2, 3}.isdisjoint(ids)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("exact_dedup", [1]), ("near_dedup", []), ("substring_dedup", [])],
)
def test_dedup_stage_handles_edge_case_rows(spark, folder, name, dropped):
    docs_df = make_edge_case_documents(spark)
    deduped_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert deduped_df.drop("n_chars").columns == docs_df.columns
    expected = {
        doc_id: text
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id not in dropped
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()
    } == expected


def test_packing_stage_handles_edge_case_rows(spark, folder):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), folder
    )
    assert_sequences_match_texts(pieces_df, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, make_edge_case_documents(spark).limit(0), folder).isEmpty()
