"""Byte-level BPE encoding and decoding. Neither needs a shuffle.

Lists of ids and offsets are binary values of little-endian unsigned 32-bit integers, which is the
layout that training data loaders memory-map.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    as_objects,
    lengths_to_bounds,
    pack,
    split_batches,
    unpack,
)
from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.pretokenizer import Pretokenizer

ID_TYPE = np.dtype("<u4")
# Limits of the per-task token id cache: number of pre-tokenized slices, and bytes per slice.
MAX_CACHED_SLICES = 1 << 18
MAX_CACHED_SLICE_BYTES = 64

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: a single byte has no id"
        )
    return ranks


def merge_pairs(ranks: Ranks, piece: bytes) -> bytes:
    """Encode one slice by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Candidate merges are kept in a heap, so a very long slice takes O(n log n) rather than O(n^2).
    """
    if piece in ranks:
        return struct.pack("<I", ranks[piece])
    size, get_rank = len(piece), ranks.get
    # Map each token's start offset to its end offset (0 if no token starts there), and vice versa.
    end_by_start = [*range(1, size + 1), 0]
    start_by_end = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = end_by_start[start]
        if not middle or end_by_start[middle] != end:
            continue
        end_by_start[start], end_by_start[middle], start_by_end[end] = end, 0, start
        if start and (rank := get_rank(piece[start_by_end[start] : end])) is not None:
            heappush(heap, (rank, start_by_end[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : end_by_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end_by_start[end]))
    ids = [ranks[piece[start:end]] for start, end in enumerate(end_by_start) if end]
    return struct.pack(f"<{len(ids)}I", *ids)


class SliceEncoder:
    """Per-task encoder that pre-tokenizes texts and encodes each distinct slice once."""

    def __init__(self, merge: Callable[[bytes], bytes]):
        self._pretokenizer = Pretokenizer()
        self._merge = merge
        self._cached_merge = lru_cache(MAX_CACHED_SLICES)(merge)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds within them."""
        data, text_bounds = unpack(texts)
        split_offsets = self._pretokenizer.cuts(texts)
        slices = pack(data, split_offsets).dictionary_encode()
        merged = [
            (
                self._cached_merge(piece)
                if len(piece) <= MAX_CACHED_SLICE_BYTES
                else self._merge(piece)
            )
            for piece in as_objects(slices.dictionary)
        ]
        ids, slice_bounds = unpack(
            pa.array(merged, pa.binary()).take(slices.indices), ID_TYPE
        )
        return ids, slice_bounds[np.searchsorted(split_offsets, text_bounds)]


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    """Build the id-to-bytes lookup table. Unused ids and one trailing entry map to U+FFFD."""
    tokens = ["�".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _decode_ids(tokens: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Decode each sequence of ``ids``, as delimited by ``bounds``, to bytes."""
    data, offsets = unpack(tokens.take(np.minimum(ids, len(tokens) - 1)))
    return pack(data, offsets[bounds])


def encode_documents(
    documents: DataFrame, ranks: Ranks, decode_again: bool = False
) -> DataFrame:
    """Encode each ``text``. Returns ``doc_id``, ``n_tokens``, ``ids`` and ``offsets``.

    ``offsets`` holds each token's starting byte offset in the UTF-8 text, so any range of tokens
    can be mapped back to its text. Special tokens are not recognized. ``decode_again`` adds a
    ``decoded`` column, equivalent to ``decode`` but without a second Python process per task.

    Every input row produces one output row, even with a null or duplicate id. Null text is treated
    as empty and has no tokens, and long text is not truncated. Other columns are ignored, and
    empty input returns an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SliceEncoder(partial(merge_pairs, ranks))
        tokens = _tokens_by_id(ranks)
        token_lengths = pc.binary_length(tokens).to_numpy()
        for batch in split_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            starts = lengths_to_bounds(token_lengths.take(ids))
            n_tokens = np.diff(bounds)
            offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], n_tokens)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "ids": pack(ids, bounds),
                "offsets": pack(offsets.astype(ID_TYPE), bounds),
            }
            if decode_again:
                columns["decoded"] = _decode_ids(tokens, ids, bounds)
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    schema = "doc_id long, n_tokens long, ids binary, offsets binary"
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded binary" if decode_again else schema
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode ``ids`` to bytes. Null is treated as empty, and unknown ids decode to U+FFFD."""
    tokens = _tokens_by_id(ranks)

    @F.arrow_udf("binary")
    def decode_ids(column: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.binary())]
        for batch in split_batches(
            [pa.record_batch({"ids": column.fill_null(b"")})], "ids"
        ):
            texts.append(_decode_ids(tokens, *unpack(batch["ids"], ID_TYPE)))
        return pa.concat_arrays(texts)

    return decode_ids(ids)
