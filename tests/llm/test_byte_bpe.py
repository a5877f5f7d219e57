"""Tests that compare the pre-tokenizer with a reference regex and the encoder with tiktoken."""

from __future__ import annotations

import random
import struct
import sys
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from shelfcast.llm import queries
from shelfcast.llm.byte_bpe import (
    ID_TYPE,
    SliceEncoder,
    decode,
    encode_documents,
    merge_pairs,
    read_ranks,
)
from shelfcast.llm.corpus import resolve_tokenizer_path
from shelfcast.llm.pretokenizer import Pretokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_fuzz_texts() -> list[str]:
    """Generate random strings with frequent contractions, unusual whitespace and symbols."""
    rng = random.Random(0)
    alphabet = "'''   \n\t\x1c\x85\u00a0\u2028strevmldS1²Ⅷ.é\u0301日😀\x00"
    return ["".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(20_000)]


def test_pretokenizer_matches_reference_regex():
    texts = [
        *generate_fuzz_texts(),
        "'s" * 300,
        "'" * 300 + "s",
        " " * 300 + "'ll",
        "'",
        "s",
    ]
    text_bytes = "".join(texts).encode()
    slices = [
        text_bytes[start:end].decode()
        for start, end in pairwise(Pretokenizer().cuts(pa.array(texts)))
    ]
    assert slices == [
        match for text in texts for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_ids_match_tiktoken_across_unicode(ranks, expected_ids):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points
    ] + generate_fuzz_texts()
    token_ids, offsets = SliceEncoder(partial(merge_pairs, ranks)).encode(
        pa.array(texts)
    )
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(expected_ids, texts)
    )


def test_encode_decode_round_trips_edge_cases(spark, ranks, expected_ids):
    encoded_df = encode_documents(make_edge_case_documents(spark), ranks)
    rows = encoded_df.withColumn("decoded", decode("ids", ranks)).collect()
    decoded = [(row.doc_id, row.decoded.decode()) for row in rows]
    assert sorted(decoded, key=str) == sorted(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS], key=str
    )
    for row in rows:
        token_ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert token_ids == expected_ids(row.decoded.decode()) and row.n_tokens == len(
            token_ids
        )
        offsets = [*np.frombuffer(row.offsets, ID_TYPE), len(row.decoded)]
        assert [
            ranks[bytes(row.decoded[start:end])] for start, end in pairwise(offsets)
        ] == token_ids


def test_empty_input_returns_no_rows(spark, ranks):
    assert encode_documents(documents(spark, {}), ranks).isEmpty()


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    ids_df = make_df(
        spark, "ids binary", [(None,), (struct.pack("<2I", ranks[b"a"], 10**9),)]
    )
    decoded = ids_df.select(decode("ids", ranks)).collect()
    assert [row[0].decode() for row in decoded] == ["", "a\ufffd"]


def test_token_digests_match_reference_on_sample_data(spark, data_dir, expected_ids):
    sample_dir = str(data_dir / "sf0.001")
    digests = collect_by_id(queries.token_digests(spark, sample_dir))
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        token_ids = np.array(expected_ids(row.text), ID_TYPE)
        expected_hashes = (
            sha256(token_ids).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        )
        assert tuple(digests[row.doc_id]) == (
            row.doc_id,
            len(token_ids),
            *expected_hashes,
        )
