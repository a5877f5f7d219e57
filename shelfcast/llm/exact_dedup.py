"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and hash-partitioned into buckets by text. A bucket that fits
in memory is resolved with an open-addressing hash table that compares full texts, so a hash
collision can cost time but never merges different texts. Oversized buckets are spilled again and
recursively repartitioned with a new hash.

Hashing cannot split up duplicates of the same text. So before each spill, the same hash table
merges each task's duplicates into a single record, and a skewed group shrinks with every level.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import as_objects, split_batches, run_bounds
from shelfcast.llm.corpus import (
    group_by_bucket,
    materialize_and_cleanup,
    deduplicate_by_id,
    get_shuffle_partitions,
)
from shelfcast.sources.scratch import materialize

BUCKET_BYTES = 16 << 20
# Leave enough headroom that random variation rarely overflows a bucket.
_TARGET_FILL_RATIO = 0.25
_RECORD_BYTES = 64

# A record represents the duplicate records in ``members``, which cover ``n_copies`` documents.
_RECORD_SCHEMA = "doc_id long, n_copies long, text binary, members array<long>"
_RESOLVED_SCHEMA = (
    "members array<long>, keep_id long, group_size long, text_sha256 string"
)


def find_first_occurrences(
    texts: Sequence[bytes], hash_fn=xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Return the index of each text's first occurrence, by linear probing at load factor < 0.5."""
    slots = [-1] * (2 * len(texts) + 1)
    first_indices = np.empty(len(texts), np.int64)
    for index, text in enumerate(texts):
        slot = hash_fn(text) % len(slots)
        while slots[slot] >= 0 and texts[slots[slot]] != text:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Merge records into one per distinct text, keeping the largest id."""
    first_indices = find_first_occurrences(as_objects(records["text"]))
    order = np.argsort(first_indices, kind="stable")
    bounds = run_bounds(first_indices[order])
    ids = records["doc_id"].to_numpy()[order]
    starts = bounds[:-1]
    return pa.table(
        {
            "doc_id": np.maximum.reduceat(ids, starts),
            "n_copies": np.add.reduceat(records["n_copies"].to_numpy()[order], starts),
            "text": records["text"].take(order[starts]),
            "members": pa.ListArray.from_arrays(bounds, ids),
        }
    )


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    """Resolve each record's duplicate group. The bucket must contain all records with its texts."""
    texts = as_objects(bucket["text"])
    first_indices = find_first_occurrences(texts)
    keep_ids = bucket["doc_id"].to_numpy().copy()
    group_sizes = np.zeros(len(texts), np.int64)
    np.maximum.at(keep_ids, first_indices, bucket["doc_id"].to_numpy())
    np.add.at(group_sizes, first_indices, bucket["n_copies"].to_numpy())
    return pa.table(
        {
            "members": bucket["members"],
            "keep_id": keep_ids[first_indices],
            "group_size": group_sizes[first_indices],
            "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
        }
    )


def _explode_members(records: DataFrame) -> DataFrame:
    member = F.explode("members").alias("doc_id")
    return records.select(member, "keep_id", "group_size", "text_sha256")


def _resolve(records: DataFrame, bucket_bytes: int, level: int = 0) -> DataFrame:
    """Recursively resolve the duplicate group of every member of ``records``."""
    n_bytes = F.length("text").cast("long") + 8 * F.size("members") + _RECORD_BYTES
    spilled = materialize(
        records.withColumns(
            {"hash": F.xxhash64(F.lit(level), "text"), "n_bytes": n_bytes}
        )
    )
    total_bytes = spilled.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / (bucket_bytes * _TARGET_FILL_RATIO)),
        4 * get_shuffle_partitions(records.sparkSession),
    )
    bucketed = spilled.withColumn(
        "bucket", F.pmod("hash", F.lit(n_buckets)).cast("int")
    )

    # Always allow two records per bucket, regardless of size, so that they can be compared.
    n_parts = F.least(F.ceil(F.sum("n_bytes") / bucket_bytes), F.ceil(F.count("*") / 2))
    bucket_sizes = bucketed.groupBy("bucket").agg(n_parts.alias("n_parts"))
    oversized_buckets = materialize(bucket_sizes.filter(F.col("n_parts") > 1))
    within_limit = bucketed.join(oversized_buckets, "bucket", "left_anti")
    resolved = _explode_members(
        group_by_bucket(within_limit).applyInArrow(_resolve_bucket, _RESOLVED_SCHEMA)
    )
    if oversized_buckets.isEmpty():
        return resolved

    overflow = bucketed.join(oversized_buckets, "bucket")
    salted = overflow.withColumn(
        "part", F.pmod(F.xxhash64(F.lit(level), "doc_id"), "n_parts")
    )
    merged = (
        salted.drop("members")
        .groupBy("bucket", "part")
        .applyInArrow(_merge_duplicates, _RECORD_SCHEMA)
    )
    resolved_overflow = _resolve(merged, bucket_bytes, level + 1)
    return resolved.unionByName(
        _explode_members(
            overflow.select("doc_id", "members").join(resolved_overflow, "doc_id")
        )
    )


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents with identical text, marking the largest ``doc_id`` of each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.
    ``bucket_bytes`` limits the text held by one hash table, and does not affect the result.

    Null text is treated as empty, and text larger than a bucket is still compared in full. Rows
    with a null id are dropped, and rows that share an id are deduplicated to the greatest text.
    Other columns are ignored, and empty input returns an empty result.
    """

    def merge_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=bucket_bytes):
            yield from _merge_duplicates(pa.table(batch)).to_batches()

    rows = deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"),
        F.lit(1).cast("long").alias("n_copies"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    records = rows.mapInArrow(merge_local_duplicates, _RECORD_SCHEMA)
    groups = materialize_and_cleanup(
        rows.sparkSession, lambda: _resolve(records, bucket_bytes)
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    keep_ids = (
        find_exact_duplicates(documents, bucket_bytes).filter("kept").select("doc_id")
    )
    return deduplicate_by_id(documents).join(keep_ids, "doc_id", "left_semi")
