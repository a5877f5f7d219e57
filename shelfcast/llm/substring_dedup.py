"""Hash-based deduplication of lines, paragraphs and passages.

Each unit of text is normalised and hashed. Digests are grouped across the corpus, the earliest
occurrence of each is kept, and the others are removed from the original texts.

Units are lines or paragraphs. To catch passages pasted mid-line, every sliding window (*run*) of
50 words is also a unit. Shuffling one digest per word would cost many times the corpus size.
Instead, each run selects a *minimizer* based only on its own words (winnowing), and adjacent runs
with the same minimizer are shuffled as one span. A duplicate span is removed in full. A span whose
minimizer appears in no differing span contains no other duplicates. Only the remaining spans,
where copies start to diverge, are compared run by run. This is equivalent to comparing all runs.

A *short* line or paragraph, such as "Yes.", may repeat by chance. It is hashed and grouped like
any other, but its duplicates are removed only if its document frequency marks it as boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import (
    materialize_and_cleanup,
    disable_broadcast,
    deduplicate_by_id,
    sanitize_text,
)
from shelfcast.sources.scratch import materialize

# Number of units a task deduplicates locally before flushing them to the shuffle.
_UNITS_PER_SHUFFLE_BATCH = 1 << 18
_CHUNK_BYTES = 1 << 20
# Separate seeds prevent a line from colliding with a minimizer that has the same words.
_BLOCK_SEED, _CORE_SEED = 1, 2
_OCCURRENCE_SCHEMA = (
    "key long, digest long, rank long, doc_id long, start int, end int, salt long, varies boolean,"
    " short struct<key: long, digest: long, n_words: int>"
)
_REMOVAL_SCHEMA = "text string, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class DedupUnits:
    """Settings that define the units of text to deduplicate."""

    kind: Literal["line", "paragraph"] = "line"
    # Duplicate lines or paragraphs with fewer words than this are removed only if boilerplate.
    min_words: int = 5
    # Duplicate passages of at least this many words are removed at any position. None disables it.
    passage_words: int | None = 50
    # A short unit is boilerplate if word count times document frequency reaches this threshold.
    # Shorter units repeat by chance more often: one word needs 50 documents, four words need 13.
    boilerplate_words: int = 50

    def __post_init__(self):
        if self.passage_words is not None and self.passage_words < 2:
            raise ValueError("passage_words must be at least 2")


class _Spans(NamedTuple):
    """Word ranges. Spans with the same key are compared in the same task."""

    firsts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    is_short: np.ndarray


# Takes texts, their words and the hashes of the normalised words, and returns spans.
_SpanFinder = Callable[[pa.Array, arrays.Words, np.ndarray], _Spans]


def _range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each word range."""
    packed = hashes.tobytes()
    ranges = (
        packed[start:end]
        for start, end in zip((8 * starts).tolist(), (8 * ends).tolist())
    )
    seeds = np.broadcast_to(seeds, len(starts)).tolist()
    return np.fromiter(
        map(xxhash.xxh64_intdigest, ranges, seeds), np.uint64, len(starts)
    )


def _find_block_spans(
    texts: pa.Array, words: arrays.Words, hashes: np.ndarray, units: DedupUnits
) -> _Spans:
    """Return a span for each line or paragraph with at least one word."""
    data, _ = arrays.unpack(texts)
    next_words = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    if units.kind == "paragraph":
        next_words = next_words[1:][next_words[1:] == next_words[:-1]]
    bounds = np.union1d(next_words, words.bounds)
    starts, ends = bounds[:-1], bounds[1:]
    keys = _range_hashes(hashes, starts, ends, _BLOCK_SEED)
    return _Spans(starts, ends, keys, ends - starts < units.min_words)


def _find_minimizer_spans(
    texts: pa.Array,
    words: arrays.Words,
    hashes: np.ndarray,
    run_words: int,
    max_runs: int,
) -> _Spans:
    """Group runs of ``run_words`` words into spans of up to ``max_runs`` runs, keyed by minimizer.

    A run's minimizer starts at the bigram with the lowest hash among its first ``max_runs``.
    """
    runs = arrays.ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - run_words + 1, 0)
    )
    # Put the hash in the high bits and the position in the low bits, so ties go to the leftmost.
    bigrams = arrays.rolling_hashes(hashes, 2)
    window_min = bigrams << np.uint64(32) | np.arange(len(bigrams), dtype=np.uint64)
    window_size = 1
    while window_size < max_runs:
        step = min(window_size, max_runs - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    min_positions = window_min[runs].astype(np.uint32).astype(np.int64)
    bounds = arrays.run_bounds(min_positions)
    minimizer_starts = min_positions[bounds[:-1]]
    keys = _range_hashes(
        hashes,
        minimizer_starts,
        minimizer_starts + run_words - max_runs + 1,
        _CORE_SEED,
    )
    starts = runs[bounds[:-1]]
    ends = runs[bounds[1:] - 1] + run_words
    return _Spans(starts, ends, keys, np.zeros(len(keys), bool))


def _digest_spans(
    chunk: pa.RecordBatch, finders: Sequence[_SpanFinder]
) -> pa.RecordBatch:
    """Return each finder's spans in text order, with byte ranges. Key and digest identify content.

    ``short`` preserves both for short units until they are counted, and is null for other spans.
    """
    words = arrays.split_words(chunk["text"])
    normalised = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    hashes = arrays.hash_strings(normalised)[words.codes]
    spans = [finder(chunk["text"], words, hashes) for finder in finders]
    starts, ends, keys, is_short = map(np.concatenate, zip(*spans))
    key = keys.view(np.int64)
    digest = _range_hashes(hashes, starts, ends, keys).view(np.int64)
    n_words = (ends - starts).astype(np.int32)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    shifts = (chunk["offset"].to_numpy() - arrays.unpack(chunk["text"])[1][:-1])[
        text_indices
    ]
    return pa.record_batch(
        {
            "key": key,
            "digest": digest,
            "rank": chunk["rank"].take(text_indices),
            "doc_id": chunk["doc_id"].take(text_indices),
            "start": (words.starts[starts] + shifts).astype(np.int32),
            "end": (words.ends[ends - 1] + shifts).astype(np.int32),
            "short": pa.StructArray.from_arrays(
                [key, digest, n_words],
                ["key", "digest", "n_words"],
                mask=pa.array(~is_short),
            ),
        }
    )


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes assigned in order of appearance, and a mask of first occurrences."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _deduplicate_locally(shipment: pa.RecordBatch) -> pa.RecordBatch:
    """Null out the key and digest of in-batch duplicates, and salt all but each key's first span.

    ``varies`` is true if the key has more than one distinct digest.
    """
    _, is_new = _factorize(shipment["digest"])
    keys, is_earliest = _factorize(shipment["key"])
    return pa.record_batch(
        {
            **{
                name: pc.if_else(is_new, shipment[name], None)
                for name in ("key", "digest")
            },
            **{name: shipment[name] for name in ("rank", "doc_id", "start", "end")},
            "salt": pc.if_else(is_earliest, None, shipment["doc_id"]),
            "varies": np.bincount(keys, is_new)[keys] > 1,
            "short": shipment["short"],
        }
    )


def _compare(texts: DataFrame, finders: Sequence[_SpanFinder]) -> DataFrame:
    """Return spans that are duplicates (``is_repeat``), share a key with another, or are ``short``.

    Each task deduplicates locally first. Only its earliest span per key is compared across tasks,
    so a line or passage in, say, a third of all documents does not cause partition skew.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = arrays.split_batches(batches, size=_CHUNK_BYTES)
        span_batches = (_digest_spans(chunk, finders) for chunk in chunks)
        yield from map(
            _deduplicate_locally,
            arrays.coalesce_batches(span_batches, _UNITS_PER_SHUFFLE_BATCH),
        )

    earliest_first = [F.asc_nulls_last("rank"), "doc_id"]
    spans = texts.sortWithinPartitions(*earliest_first, "offset").mapInArrow(
        hash_partition, _OCCURRENCE_SCHEMA
    )
    key_window = Window.partitionBy("key", "salt").orderBy(
        "digest", *earliest_first, "start"
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_repeat = F.col("digest").isNull() | F.lag("digest").over(key_window).eqNullSafe(
        F.col("digest")
    )
    digests_differ = F.min("digest").over(full_window) != F.max("digest").over(
        full_window
    )
    varies = digests_differ | F.max("varies").over(full_window)
    flagged = spans.withColumns({"is_repeat": is_repeat, "varies": varies})
    candidates = flagged.filter("is_repeat OR varies OR short IS NOT NULL")
    return candidates.select("doc_id", "is_repeat", "short", "start", "end")


def _merge_overlapping_ranges(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping spans into sorted ``ranges``, grouped by document and ``group_cols``."""
    keys = ["doc_id", *group_cols]
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_gaps = F.count_if("follows_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("follows_gap", F.col("start") > previous_max_end)
        .withColumn("n_gaps", n_gaps)
        .groupBy(*keys, "n_gaps")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
    )


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per range, with its ``text`` and byte ``offset`` in the document."""

    def extract_excerpt(span: Column) -> Column:
        text = F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        return F.struct(
            span["start"].alias("offset"), text.cast("string").alias("text")
        )

    encoded = texts.withColumn("text", F.col("text").cast("binary"))
    joined = encoded.join(disable_broadcast(ranges), "doc_id")
    return joined.select(
        "doc_id", "rank", F.inline(F.transform("ranges", extract_excerpt))
    )


def _find_duplicate_spans(compared: DataFrame, units: DedupUnits) -> DataFrame:
    """Return one row per duplicate range, excluding short units that are not boilerplate.

    Document counts are pre-aggregated per task. They are materialized so that Spark can either
    broadcast them or split the skewed join for a line that is in a large share of all documents.
    """
    short_units = compared.filter("short IS NOT NULL")
    counts = short_units.groupBy("short").agg(
        F.count_distinct("doc_id").alias("n_documents")
    )
    is_boilerplate = (
        F.col("n_documents") * F.col("short.n_words") >= units.boilerplate_words
    )
    boilerplate = materialize(counts.filter(is_boilerplate).select("short"))
    eligible = compared.filter("short IS NULL").unionByName(
        short_units.join(boilerplate, "short", "semi")
    )
    return eligible.filter("is_repeat").select("doc_id", F.inline("ranges"))


def _find_ranges_to_remove(texts: DataFrame, units: DedupUnits) -> DataFrame:
    """Return the sorted byte ranges to remove, with one row per affected document."""
    full_texts = texts.withColumn("offset", F.lit(0))
    find_blocks = partial(_find_block_spans, units=units)
    if units.passage_words is None:
        compared = materialize(
            _merge_overlapping_ranges(
                _compare(full_texts, [find_blocks]), "is_repeat", "short"
            )
        )
        return _merge_overlapping_ranges(_find_duplicate_spans(compared, units))

    find_runs = partial(_find_minimizer_spans, run_words=units.passage_words)
    find_run_groups = partial(find_runs, max_runs=units.passage_words // 2)
    coarse = materialize(
        _merge_overlapping_ranges(
            _compare(full_texts, [find_blocks, find_run_groups]), "is_repeat", "short"
        )
    )
    unresolved = coarse.filter("NOT is_repeat AND short IS NULL")
    fine = _compare(
        _extract_excerpts(texts, unresolved), [partial(find_runs, max_runs=1)]
    ).filter("is_repeat")
    return _merge_overlapping_ranges(
        _find_duplicate_spans(coarse, units).unionByName(
            fine.select("doc_id", "start", "end")
        )
    )


def remove_ranges(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[str, list[dict]]:
    """Remove sorted byte ranges and return the remaining text and the removed character ranges.

    Ranges separated only by whitespace are merged. Of the whitespace around a removed range, the
    side with more line breaks is kept. Neither side is kept at the start or end of the text.
    """
    merged = []
    for start, end in zip(starts, ends):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    segments, removed, cursor, n_chars = [], [], 0, 0
    for (start, end), next_start in zip(
        merged, [*(start for start, _ in merged[1:]), len(text)]
    ):
        gap_start = cursor + len(text[cursor:start].rstrip())
        gap_end = next_start - len(text[end:next_start].lstrip())
        if gap_start == 0 or gap_end == len(text):
            start, end = gap_start, gap_end
        elif text.count(b"\n", end, gap_end) > text.count(b"\n", gap_start, start):
            start = gap_start
        else:
            end = gap_end
        segments.append(text[cursor:start].decode())
        char_start = n_chars + len(segments[-1])
        n_chars = char_start + len(text[start:end].decode())
        cursor = end
        removed.append({"start": char_start, "end": n_chars})
    return "".join(segments) + text[cursor:].decode(), removed


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Apply ``remove_ranges`` to a batch. A null text produces a null result."""
    bounds = arrays.lengths_to_bounds(
        pc.list_value_length(ranges).fill_null(0).to_numpy()
    ).tolist()
    starts, ends = (column.to_numpy().tolist() for column in ranges.flatten().flatten())
    results = [
        (
            None
            if text is None
            else remove_ranges(text, starts[first:last], ends[first:last])
        )
        for text, first, last in zip(arrays.as_objects(texts), bounds, bounds[1:])
    ]
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def _with_deduplicated_text(
    documents: DataFrame, units: DedupUnits, rank: Column | None
) -> DataFrame:
    """Return each document as a ``row`` struct, with its new ``text`` and ``removed`` ranges."""
    unique_documents = deduplicate_by_id(documents)
    doc_id = F.col("doc_id").cast("long")
    rank = (F.lit(0) if rank is None else rank).cast("long").alias("rank")
    texts = unique_documents.select(doc_id, rank, sanitize_text().alias("text"))
    duplicate_ranges = materialize_and_cleanup(
        texts.sparkSession, lambda: _find_ranges_to_remove(texts, units)
    )
    rows = unique_documents.select(doc_id, F.struct("*").alias("row"))
    joined = rows.join(disable_broadcast(duplicate_ranges), "doc_id", "left")
    affected_text = F.when(F.col("ranges").isNotNull(), sanitize_text("row.text"))
    # Marked nondeterministic only so the optimizer won't run it twice, for a filter and the output.
    removal = F.arrow_udf(_remove_ranges_batch, _REMOVAL_SCHEMA).asNondeterministic()(
        affected_text, "ranges"
    )
    return joined.select("row", removal.alias("cut")).select(
        "row",
        F.coalesce("cut.text", "row.text").alias("text"),
        F.coalesce("cut.removed", F.array()).alias("removed"),
    )


def remove_duplicate_spans(
    documents: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Keep only each unit's first occurrence, ordered by ``rank``, ``doc_id`` and position.

    Units match if their words are equal after NFKD normalisation and lower-casing. A short line or
    paragraph is removed only if enough documents contain it, as configured by ``DedupUnits``.
    ``rank`` is an integer per document, such as a crawl time; nulls sort last. Returns each
    document's ``doc_id``, remaining ``text``, ``n_removed_chars`` and ``removed``: the zero-based,
    end-exclusive character ranges deleted from the original text.

    Null and empty texts are unchanged, long texts are not truncated, and fully duplicated texts
    become empty. Rows with a null id are dropped, and rows with the same id are deduplicated,
    keeping the maximum text. Other columns are ignored, and empty input produces an empty result.
    """
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    deduplicated = _with_deduplicated_text(documents, units, rank)
    return deduplicated.select(
        "row.doc_id", "text", n_removed.alias("n_removed_chars"), "removed"
    )


def deduplicate_substrings(
    documents: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep the input columns and drop documents it empties."""
    deduplicated = _with_deduplicated_text(documents, units, rank)
    remaining = deduplicated.filter((F.size("removed") == 0) | (F.col("text") != ""))
    rows = remaining.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return rows.select("row.*")
