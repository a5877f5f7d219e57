"""Tests for building a packing plan from a length histogram and packing documents with it."""

from __future__ import annotations

import json
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.byte_bpe import ID_TYPE
from shelfcast.llm.corpus import resolve_tokenizer_path
from shelfcast.llm.pack_plan import enumerate_exact_patterns, fit_repeats, plan_layouts
from shelfcast.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from shelfcast.llm.tokenizer_files import _extract_bpe_ranks, load_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


def expected_pieces(
    texts: dict, tokenizer_file, capacity: int
) -> dict[tuple, tuple[int, bytes]]:
    """Return the start offset and token ids of each piece, keyed by (doc_id, piece)."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces[doc_id, piece] = (start, ids[start:end].tobytes())
    return pieces


def assert_gapless(rows, capacity: int) -> int:
    """Assert that no sequence has a gap or exceeds capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_enumerates_all_patterns_of_up_to_three_pieces():
    expected = [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [5, 1, 0],
        [6, 0, 0],
    ]
    assert sorted(enumerate_exact_patterns(6).tolist()) == expected


@pytest.mark.parametrize("seed", range(3))
def test_fit_repeats_satisfies_kkt_conditions(seed):
    patterns = enumerate_exact_patterns(40)
    histogram = np.append(0.0, np.random.default_rng(seed).integers(0, 30, 40) ** 2)
    packing_matrix = np.stack(
        [np.bincount(pattern, minlength=41) for pattern in patterns]
    )[:, 1:]
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert repeats.min() >= 0 and neg_gradient.max() < 1e-3
    assert np.abs(neg_gradient[repeats > 0]).max() < 1e-3


def test_patterns_find_optimal_packing_missed_by_best_fit():
    layouts = plan_layouts({4: 100, 3: 200}, capacity=10)
    assert sum(layout.repeats for layout in layouts) == 100


@pytest.mark.parametrize(
    ("capacity", "typical", "scale"),
    [(2048, 700, 1), (2048, 60, 1), (2048, 500, 10**7), (1001, 300, 1), (1, 1, 1)],
)
def test_plan_covers_every_piece_with_little_padding(capacity, typical, scale):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(typical), 1, 20_000).astype(int)
    )
    counts = Counter((lengths % capacity + 1).tolist())
    histogram = {length: count * scale for length, count in counts.items()}
    layouts = plan_layouts(histogram, capacity)
    planned_counts = Counter()
    for padding, entries, repeats in layouts:
        assert (
            0
            <= padding
            == capacity - sum(length * copies for length, copies in entries)
        )
        for length, copies in entries:
            planned_counts[length] += copies * repeats
    assert planned_counts == histogram
    min_sequences = (
        sum(length * count for length, count in histogram.items()) / capacity
    )
    assert sum(layout.repeats for layout in layouts) <= 1.01 * min_sequences


@pytest.mark.parametrize(
    ("name", "is_plain"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_token_ids_match_tokenizers_library(name, is_plain):
    tokenizer_json = resolve_tokenizer_path(f"{name}.json").read_text()
    assert bool(_extract_bpe_ranks(json.loads(tokenizer_json))) == is_plain
    # Synthetic strings with contractions, unusual whitespace, symbols and characters across Unicode planes.
    rng = random.Random(0)
    alphabet = "'''   \n\t\x1c\x85\u00a0\u180estrevmldS1²Ⅷ.é\u0301日😀\x00"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)} "
        for code_point in range(0xE000, 0x32000, 53)
    ]
    texts += [
        "a<|endoftext|>b",
        " " * 1_100_000 + "x",
        "".join(texts) * 5 + "<|endoftext|>",
    ]
    encode = load_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file):
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(make_edge_case_documents(spark), tokenizer_file, 64), 64
    )
    rows = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert len(sequences) == assert_gapless(rows, 64)
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences.values())
    unpacked_pieces = {
        (row.doc_id, row.piece): (
            row.start,
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in rows
    }
    assert len(rows) == len(unpacked_pieces)
    assert unpacked_pieces == expected_pieces(EDGE_CASE_TEXTS, tokenizer_file, 64)


def test_splits_only_documents_exceeding_capacity(spark, tokenizer_file):
    docs_df = documents(spark, {n_words: " the" * n_words for n_words in (7, 8, 15)})
    pieces = split_into_pieces(docs_df, tokenizer_file, 8).drop("ids").collect()
    expected = [(7, 0, 0, 8), (8, 0, 0, 1), (8, 1, 1, 8), (15, 0, 0, 8), (15, 1, 8, 8)]
    assert sorted(map(tuple, pieces)) == expected


def test_handles_empty_input(spark, tokenizer_file):
    assert assign_pieces_to_sequences(
        split_into_pieces(documents(spark, {}), tokenizer_file)
    ).isEmpty()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_pieces_to_sequences(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


def test_query_packs_sample_data_with_little_padding(spark, data_dir, tokenizer_file):
    sf_dir = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = expected_pieces(dict(docs_df.collect()), tokenizer_file, 2048)
    rows = queries.packed_pieces(spark, sf_dir).collect()
    expected = [
        (*key, start, len(ids) // 4, zlib.crc32(ids))
        for key, (start, ids) in pieces.items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_gapless(rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
