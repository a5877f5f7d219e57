"""Tests for line, paragraph and passage deduplication."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.substring_dedup import (
    DedupUnits,
    remove_ranges,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def verify_and_collect_texts(result_df, texts: dict) -> dict:
    """Return the output texts, asserting that each equals its input minus the removed spans."""
    rows_by_id = collect_by_id(result_df)
    assert set(rows_by_id) == set(texts)
    for doc_id, row in rows_by_id.items():
        text = texts[doc_id]
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        assert text == row.text
        assert row.n_removed_chars == len(texts[doc_id] or "") - len(text or "")
    return {doc_id: row.text for doc_id, row in rows_by_id.items()}


def test_line_dedup_matches_set_based_reference(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 2 + seed % 12) for seed in range(150)] + [
        generate_text(999, 9)
    ] * 75
    texts = {n: "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for n in range(200)}
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        retained_lines = []
        for line in text.split("\n"):
            if len(line.split()) < 5 or line not in seen:
                retained_lines.append(line)
            seen.add(line)
        expected[doc_id] = "\n".join(retained_lines)
    result_df = remove_duplicate_spans(
        documents(spark, texts), DedupUnits(passage_words=None)
    )
    assert verify_and_collect_texts(result_df, texts) == expected


@pytest.mark.parametrize(
    ("units", "n_partitions"),
    [
        (DedupUnits(), 1),
        (DedupUnits(), 17),
        (DedupUnits(passage_words=None), 3),
        (DedupUnits("paragraph"), 3),
    ],
)
def test_removes_frequent_short_footer_and_keeps_incidental_duplicates(
    spark, units, n_partitions
):
    # The texts and their footer are synthetic test data.
    bodies = {
        n: generate_text(n, 20) + ("\n\nAnd." if n % 10 == 0 else "") for n in range(60)
    }
    texts = {n: f"{body}\n\nAll rights reserved." for n, body in bodies.items()}
    result_df = remove_duplicate_spans(
        documents(spark, texts).repartition(n_partitions), units
    )
    assert verify_and_collect_texts(result_df, texts) == bodies | {0: texts[0]}


@pytest.mark.parametrize(
    ("n_words", "n_documents"), [(1, 50), (2, 25), (3, 17), (4, 13)]
)
def test_shorter_lines_need_higher_document_frequency_to_be_boilerplate(
    spark, n_words, n_documents
):
    """Each document is counted once, and the first occurrence by rank is retained."""
    common_line, rare_line = (
        " ".join([word] * n_words) for word in ("common", "rarer")
    )
    last_id = n_documents - 1
    texts = {
        n: f"{common_line}\n{rare_line}\nown{n}\n{rare_line}" for n in range(last_id)
    }
    texts[last_id] = f"{common_line.upper()}\nown{last_id}\n{common_line}"
    expected = {n: f"{rare_line}\nown{n}\n{rare_line}" for n in range(last_id)}
    expected[last_id] = f"{common_line.upper()}\nown{last_id}"
    latest_first_df = remove_duplicate_spans(
        documents(spark, texts), rank=-F.col("doc_id")
    )
    assert verify_and_collect_texts(latest_first_df, texts) == expected


def test_drops_documents_containing_only_short_boilerplate(spark):
    # The error message is synthetic test data.
    texts = {n: "Page not found." for n in range(30)} | {30: "Page not found.\nSorry."}
    rows_by_id = collect_by_id(deduplicate_substrings(documents(spark, texts)))
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        0: texts[0],
        30: "Sorry.",
    }


def test_normalises_units_and_keeps_first_occurrence_by_rank(spark):
    texts = {
        1: "Un café très fin ici\nOui.",
        2: "début\nUN  CAFE\u0301 TRÈS\tﬁn ici\r\nOui.",
    }
    docs_df = documents(spark, texts)
    assert verify_and_collect_texts(remove_duplicate_spans(docs_df), texts) == {
        1: texts[1],
        2: "début\nOui.",
    }
    latest_first_df = remove_duplicate_spans(docs_df, rank=-F.col("doc_id"))
    assert verify_and_collect_texts(latest_first_df, texts) == {1: "Oui.", 2: texts[2]}


def test_paragraph_dedup_compares_whole_paragraphs(spark):
    a, b, c = (generate_text(seed, 8) for seed in range(3))
    texts = {1: f"{a}\n{b}\n\n{c}", 2: f"{a}\n{c}\n \n{a} {b}\n\nend"}
    result_df = remove_duplicate_spans(documents(spark, texts), DedupUnits("paragraph"))
    assert verify_and_collect_texts(result_df, texts) == {
        1: texts[1],
        2: f"{a}\n{c}\n \nend",
    }


def test_removes_passage_within_line_and_preserves_surrounding_text(spark):
    passages = {
        n: " ".join(f"p{n}x{word}" for word in range(50 + n)) for n in range(40)
    }
    texts = {
        n: f"{generate_text(n, n % 23)} a{n} {passages[n % 40]} z{n} {generate_text(500 + n, n % 17)}".strip()
        for n in range(120)
    }
    texts |= {n: generate_text(n, 300) for n in range(200, 220)}
    deduped_texts = verify_and_collect_texts(
        remove_duplicate_spans(documents(spark, texts)), texts
    )
    for doc_id, text in texts.items():
        if 40 <= doc_id < 120:
            passage_words = set(passages[doc_id % 40].split())
            surrounding_words = [
                word for word in text.split() if word not in passage_words
            ]
            assert deduped_texts[doc_id].split() == surrounding_words
        else:
            assert deduped_texts[doc_id] == text


def test_keeps_passage_one_word_below_min_length(spark):
    texts = {
        n: f"{generate_text(n)} a{n} {generate_text(100 + n % 20, 49)} z{n}"
        for n in range(60)
    }
    assert (
        verify_and_collect_texts(remove_duplicate_spans(documents(spark, texts)), texts)
        == texts
    )


def brute_force_substring_dedup(texts: dict, run_words: int) -> dict:
    """Remove duplicate word n-grams and duplicate lines of five or more words in one pass in id order."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        line_bounds = [0, *accumulate(len(line.split()) for line in text.split("\n"))]
        units = [
            ("line", start, end)
            for start, end in pairwise(line_bounds)
            if end - start >= 5
        ]
        units += [
            ("run", end - run_words, end) for end in range(run_words, len(words) + 1)
        ]
        duplicate_positions = set()
        for kind, start, end in units:
            unit = (kind, *words[start:end])
            if unit in seen:
                duplicate_positions.update(range(start, end))
            seen.add(unit)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return remaining_words


@pytest.mark.parametrize(
    ("run_words", "n_partitions"), [(50, 1), (50, 17), (9, 3), (2, 3)]
)
def test_passage_dedup_matches_brute_force(spark, run_words, n_partitions):
    """Cover overlapping quotations, edited copies and periodic texts."""
    rng = random.Random(run_words)
    sources = [generate_words(seed, 250) for seed in range(12)] + [
        ["la"] * 250,
        list("abc") * 80,
    ]
    texts = {}
    for doc_id in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(150)
            words += rng.choice(sources)[start : start + rng.randint(20, 130)]
        words[rng.randrange(len(words))] = f"édit{doc_id}"
        texts[doc_id] = "".join(word + rng.choices(" \n", [30, 1])[0] for word in words)
    docs_df = documents(spark, texts).repartition(n_partitions)
    deduped_texts = verify_and_collect_texts(
        remove_duplicate_spans(docs_df, DedupUnits(passage_words=run_words)), texts
    )
    remaining_words = {doc_id: text.split() for doc_id, text in deduped_texts.items()}
    assert remaining_words == brute_force_substring_dedup(texts, run_words)


def test_remove_ranges_preserves_line_breaks_and_reports_character_offsets():
    text = "é cut\n\nnext cut too".encode()
    remaining_text, removed_spans = remove_ranges(text, [3, 13, 17], [6, 16, 20])
    assert remaining_text == "é\n\nnext"
    assert removed_spans == [{"start": 1, "end": 5}, {"start": 11, "end": 19}]


def test_deduplicated_sample_documents_share_no_fifty_word_passage(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    deduped_texts = verify_and_collect_texts(
        queries.texts_without_repeats(spark, sf_dir), dict(docs_df.collect())
    )
    doc_id_by_hash = {}
    for doc_id, text in deduped_texts.items():
        words = text.split()
        for start in range(len(words) - 49):
            assert (
                doc_id_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                == doc_id
            )


def test_handles_edge_case_rows(spark):
    assert (
        verify_and_collect_texts(
            remove_duplicate_spans(make_edge_case_documents(spark)), EDGE_CASE_TEXTS
        )
        == EDGE_CASE_TEXTS
    )
    assert remove_duplicate_spans(documents(spark, {})).isEmpty()


def test_drops_only_emptied_documents_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    duplicate_df = docs_df.filter("doc_id = 4").withColumn("doc_id", F.lit(40))
    deduped_df = deduplicate_substrings(docs_df.union(duplicate_df))
    assert deduped_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()
    } == EDGE_CASE_TEXTS
