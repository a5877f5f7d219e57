"""Array helpers with which tasks work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are some tens of times the size of their text, so tasks take it in portions.
CHUNK_BYTES = 2 << 20
# What a row is charged besides its text, which bounds the rows of a portion too.
_ROW_BYTES = 512


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into portions with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in pairwise(run_bounds(np.cumsum(lengths + _ROW_BYTES) // size)):
            yield batch.slice(start, end - start)
        # Workers outlive their tasks, and would keep the peak of each allocator side by side.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Join batches until they have ``n_rows`` rows. No result is empty."""
    held, n_held = [], 0
    for batch in batches:
        held.append(batch)
        n_held += len(batch)
        if n_held >= n_rows:
            joined = pa.concat_batches(held)
            held = []
            n_held = 0
            yield joined
    if n_held:
        yield pa.concat_batches(held)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, and where the last one ends."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after another."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of one run of ``values`` in each row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values in a binary or text column without nulls, and the bounds of its rows in them."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def as_objects(column: pa.Array) -> np.ndarray:
    """A binary or text column as Python ``bytes``."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of a binary or text column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(column)), np.uint64, len(column)
    )


def hash_integers(numbers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer. The constants are those of SplitMix64."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes that depends on their order."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for place, factor in enumerate(hash_integers(np.arange(width)) | np.uint64(1)):
        combined += hashes[place : place + n_windows] * factor
    return combined


class Words(NamedTuple):
    """The words of several texts, in order. A word is a run of bytes without ASCII white space."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # each word's place in the vocabulary
    starts: np.ndarray  # each word's first byte in the joined texts
    ends: np.ndarray  # the byte after its last
    bounds: np.ndarray  # each text's first word, then the number of all words


def split_words(texts: pa.Array) -> Words:
    """Split a column of texts without nulls at blanks and at the characters U+0009 to U+000D."""
    data, text_bounds = unpack(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    coded = (
        pack(data[in_word], lengths_to_bounds(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    bounds = np.searchsorted(starts, text_bounds)
    return Words(coded.dictionary, coded.indices.to_numpy(), starts, ends, bounds)
