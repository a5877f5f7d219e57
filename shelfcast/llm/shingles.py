"""Compact word shingle profiles for computing overlap between documents.

Most shingles occur in a single document, so only their count is needed. Most of the rest occur in
exactly the same documents as adjacent shingles, and can be merged into one token weighted by the
number of shingles. A single shuffle of the 64-bit shingle hashes performs both reductions. The
overlap of two documents is then the total weight of their shared tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import group_by_bucket, get_shuffle_partitions

# Approximate bytes of input text per shingle bucket.
BUCKET_BYTES = 4 << 20
_MIN_BUCKETS = 256
# Number of shingles a task buffers before flushing them to the shuffle.
_SHINGLES_PER_SHUFFLE_BATCH = 1 << 20
# A shingle in at least this many documents of a shuffle batch is common. It is known to be shared,
# so one posting goes to its bucket as a marker and the rest spread over all buckets to avoid skew.
COMMON_SHINGLE_THRESHOLD = 8

# Posting kinds. Each document also emits its shingle set size, stored in the hash column.
_RARE, _COMMON, _SET_SIZE = range(3)
_PACKED_POSTINGS_SCHEMA = "bucket int, id_steps binary, hashes binary, kinds binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words produces one shingle,
    or none if it has no words.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad between texts so that a short text still fills one shingle.
    padded_bounds = arrays.lengths_to_bounds(n_words + width - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    word_hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    padded[arrays.ranges(padded_bounds[:-1], n_words)] = word_hashes

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = arrays.rolling_hashes(padded, width)[
        arrays.ranges(padded_bounds[:-1], n_windows)
    ]
    bounds = arrays.lengths_to_bounds(n_windows)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    text_indices = arrays.bounds_to_run_ids(bounds)
    distinct = arrays.run_bounds(text_indices, hashes)[:-1]
    return hashes[distinct], np.bincount(text_indices[distinct], minlength=len(texts))


def _build_postings(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Build each document's postings: its shingle set size, followed by its shingle hashes."""
    hashes, sizes = compute_shingle_sets(chunk["text"], width)
    starts = arrays.lengths_to_bounds(sizes)[:-1]
    return pa.record_batch(
        {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), sizes + 1),
            "hash": np.insert(hashes, starts, sizes),
            "kind": np.insert(np.full(len(hashes), _RARE, np.uint8), starts, _SET_SIZE),
        }
    )


def _pack_postings(postings: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Ids are delta-encoded for better compression."""
    doc_ids, hashes, kinds = (column.to_numpy() for column in postings.columns)
    by_hash = np.argsort(hashes)
    runs = arrays.run_bounds(hashes[by_hash])
    is_frequent = np.diff(runs) >= COMMON_SHINGLE_THRESHOLD
    common = np.sort(by_hash[np.repeat(is_frequent, np.diff(runs))])
    common = common[kinds[common] == _RARE]
    kinds = kinds.copy()
    kinds[common] = _COMMON

    bucket_keys = hashes.copy()
    bucket_by_doc_id = kinds != _RARE
    bucket_by_doc_id[common[np.unique(hashes[common], return_index=True)[1]]] = False
    bucket_keys[bucket_by_doc_id] = arrays.hash_integers(doc_ids[bucket_by_doc_id])
    buckets = (bucket_keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bounds = arrays.run_bounds(buckets[order])
    id_deltas = np.diff(doc_ids[order], prepend=0)
    id_deltas[bounds[:-1]] = doc_ids[order[bounds[:-1]]]
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int32),
            "id_steps": arrays.pack(id_deltas, bounds),
            "hashes": arrays.pack(hashes[order], bounds),
            "kinds": arrays.pack(kinds[order], bounds),
        }
    )


def _merge_shingles(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's shingles into weighted tokens per document. Null tokens hold set sizes."""
    id_deltas, bounds = arrays.unpack(bucket["id_steps"], np.int64)
    prefix_sums = arrays.lengths_to_bounds(id_deltas)
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    hashes, _ = arrays.unpack(bucket["hashes"], np.int64)
    kinds, _ = arrays.unpack(bucket["kinds"])

    is_size = kinds == _SET_SIZE
    by_hash = np.argsort(hashes)
    by_hash = by_hash[~is_size[by_hash]]
    runs = arrays.run_bounds(hashes[by_hash])
    is_common = np.diff(arrays.lengths_to_bounds(kinds[by_hash] == _COMMON)[runs]) > 0
    is_shared = is_common | (np.diff(runs) > 1)
    shared = by_hash[np.repeat(is_shared, np.diff(runs))]

    # A rare shingle's token is a hash of its document ids, all of which are in this bucket. A
    # common shingle uses its own hash.
    doc_counts = np.diff(runs)[is_shared]
    runs = arrays.lengths_to_bounds(doc_counts)
    doc_set_hashes = np.diff(
        arrays.lengths_to_bounds(arrays.hash_integers(doc_ids[shared]).view(np.int64))[
            runs
        ]
    )
    tokens = np.where(is_common[is_shared], hashes[shared[runs[:-1]]], doc_set_hashes)
    doc_tokens = pa.table(
        {"doc_id": doc_ids[shared], "token": np.repeat(tokens, doc_counts)}
    )
    weighted = doc_tokens.group_by(["doc_id", "token"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    sizes = pa.table({"doc_id": doc_ids[is_size], "weight": hashes[is_size]})
    parts = [weighted.rename_columns({"count_all": "weight"}), sizes]
    return pa.concat_tables(parts, promote_options="default").combine_chunks()


def build_shingle_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and shared ``tokens`` as sorted (token, weight) pairs.

    ``texts`` must be in the format returned by ``prepare_document_texts``.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_buckets = max(
        math.ceil(n_bytes / BUCKET_BYTES),
        4 * get_shuffle_partitions(texts.sparkSession),
        _MIN_BUCKETS,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (
            _build_postings(chunk, width) for chunk in arrays.split_batches(batches)
        )
        for shuffle_batch in arrays.coalesce_batches(
            postings, _SHINGLES_PER_SHUFFLE_BATCH
        ):
            yield _pack_postings(shuffle_batch, n_buckets)

    # Sort so that task output is deterministic across retries.
    packed_postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_postings, _PACKED_POSTINGS_SCHEMA
    )
    weights = (
        group_by_bucket(packed_postings)
        .applyInArrow(_merge_shingles, "doc_id long, token long, weight long")
        .groupBy("doc_id", "token")
        .agg(F.sum("weight").alias("weight"))
    )
    is_size = F.col("token").isNull()
    return weights.groupBy("doc_id").agg(
        F.max(F.when(is_size, F.col("weight"))).alias("n_shingles"),
        F.sort_array(
            F.collect_list(F.when(~is_size, F.struct("token", "weight")))
        ).alias("tokens"),
    )
