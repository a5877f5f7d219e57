"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shelfcast.llm import exact_dedup, queries
from shelfcast.llm.definitions import EXACT_COPY_GROUPS_SQL
from shelfcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_duplicate_groups(result_df, texts: dict) -> None:
    ids_by_text = {}
    for doc_id, text in texts.items():
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = {
        doc_id: (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(result_df).items()
    } == expected


def test_find_first_occurrences_handles_hash_collisions():
    texts = [b"a", b"b", b"a", b"", b"ab", b"b", b""]
    assert find_first_occurrences(texts, lambda text: 14).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_only_identical_texts_are_duplicates(spark):
    texts = dict(enumerate(["café", "cafe\u0301", "Café", "café ", "café", "café\x00"]))
    assert_duplicate_groups(find_exact_duplicates(documents(spark, texts)), texts)


def test_hot_key_and_oversized_texts_are_resolved_recursively(spark, monkeypatch):
    texts = {n: generate_text(0 if n % 3 == 0 else n % 250, 20) for n in range(1500)}
    texts |= {2000 + n: generate_text(n % 2, 2000) for n in range(9)}
    original_resolve = exact_dedup._resolve
    levels = []

    def spy_resolve(records, bucket_bytes, level=0):
        levels.append(level)
        return original_resolve(records, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_resolve", spy_resolve)
    assert_duplicate_groups(
        find_exact_duplicates(documents(spark, texts), bucket_bytes=4000), texts
    )
    assert max(levels) >= 1


def test_handles_edge_case_rows(spark):
    assert_duplicate_groups(
        find_exact_duplicates(make_edge_case_documents(spark)), EDGE_CASE_TEXTS
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {i: row.text for i, row in collect_by_id(deduped_df).items()} | {
        1: None
    } == EDGE_CASE_TEXTS
    assert 1 not in collect_by_id(deduped_df)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, {})).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    expected = run_sql(sf_dir, "documents", EXACT_COPY_GROUPS_SQL)
    assert_same_rows(queries.exact_copy_groups(spark, str(sf_dir)), expected)
