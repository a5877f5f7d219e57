"""Score documents with a GRU language model trained on the corpus itself.

Word counts and network training both use every training token. The most frequent words each get a
dedicated symbol. Other words share a symbol per frequency bucket, and their probability is the
bucket's probability times their share of its counts. Like the add-one unigram baseline, the model
is therefore a normalized distribution over the full vocabulary plus one unknown word.

Training runs for one epoch, split into a few stages. In each stage, tasks train model replicas on
shards of bounded size, and Spark averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays, gru
from shelfcast.llm.corpus import (
    materialize_and_cleanup,
    deduplicate_by_id,
    get_shuffle_partitions,
    sanitize_text,
)
from shelfcast.operators.skew import salted_left_join
from shelfcast.sources.scratch import materialize

# One symbol for all non-broadcast words, then one per log2 rank bucket of broadcast words.
_RARE_SYMBOL, _N_BANDS = 1, 14
_FIRST_WORD_SYMBOL = _RARE_SYMBOL + 1 + _N_BANDS
# Longer words are never broadcast, which also bounds the broadcast size in bytes.
_MAX_BROADCAST_BYTES = 64
_WORDS_PER_SHUFFLE_BATCH = 1 << 20
_SYMBOL_BYTES_PER_CHUNK = 6 << 20

_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, symbols binary, "
    "frequent_log_counts double, log_shares double, rare_words array<string>"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model dimensions and training hyperparameters."""

    shape: gru.ModelShape = gru.ModelShape()
    window_steps: int = 16
    # One learning rate per training stage; each stage uses an equal share of the documents.
    learning_rates: tuple[float, ...] = (0.02, 0.02, 0.01, 0.005)
    shard_tokens: int = 1_000_000
    # Maximum number of frequent words whose counts are broadcast. The rest are looked up with a
    # join, so no counts are dropped.
    broadcast_words: int = 1 << 18

    def __post_init__(self):
        if self.shape.n_symbols <= _FIRST_WORD_SYMBOL:
            raise ValueError(
                "The network has too few classes to give any word a symbol"
            )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word`` in ``text`` after ASCII lowercasing."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = arrays.split_words(pc.ascii_lower(chunk["text"]))
        return pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in arrays.coalesce_batches(
            map(count_chunk, arrays.split_batches(batches)), _WORDS_PER_SHUFFLE_BATCH
        ):
            words = counts["word"].dictionary_encode()
            sums = np.bincount(words.indices.to_numpy(), counts["count"].to_numpy())
            yield pa.record_batch(
                {"word": words.dictionary, "count": sums.astype(np.int64)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class _Vocabulary:
    """Corpus totals and the symbol lookup table for broadcast words."""

    def __init__(
        self, counts: DataFrame, n_documents: int, settings: LanguageModelSettings
    ):
        n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        self.n_tokens = (n_words or 0) + n_documents
        self.smoothed_total = self.n_tokens + n_distinct + (n_documents > 0) + 1
        self.log_end_count = math.log10(n_documents + 1)

        short_words = counts.filter(F.octet_length("word") <= _MAX_BROADCAST_BYTES)
        top_words = _get_most_frequent_words(short_words, settings.broadcast_words)
        ranks = np.arange(len(top_words))
        n_word_symbols = settings.shape.n_symbols - _FIRST_WORD_SYMBOL
        bucket_symbols = _RARE_SYMBOL + np.minimum(
            np.frexp(ranks // n_word_symbols)[1], _N_BANDS
        )
        symbols = np.where(
            ranks < n_word_symbols, _FIRST_WORD_SYMBOL + ranks, bucket_symbols
        )
        smoothed = top_words["count"].to_numpy() + 1.0

        self.symbol_counts = np.bincount(
            symbols, smoothed, settings.shape.n_symbols
        ).astype(float)
        self.symbol_counts[_RARE_SYMBOL] = (
            (n_words or 0) + n_distinct + 1 - smoothed.sum()
        )
        self.symbol_counts[gru.EOS_SYMBOL] = n_documents + 1
        self.head = pa.table(
            {
                "word": top_words["word"],
                "symbol": symbols.astype(gru.SYMBOL_TYPE),
                "log_count": np.log10(smoothed),
                "log_share": np.log10(smoothed / self.symbol_counts[symbols]),
            }
        ).combine_chunks()


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count, dropping ties that span the cutoff.

    N tokens have fewer than sqrt(2 N) distinct counts, so the histogram is small enough to collect.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("n_words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["n_words"].to_numpy()) > limit
    cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_words = counts.filter(F.col("count") > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each document as symbols, sum its broadcast word stats and list its rare words."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(vocabulary.head)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_lookup.value
        for chunk in arrays.split_batches(batches, size=2 * arrays.CHUNK_BYTES):
            words = arrays.split_words(pc.ascii_lower(chunk["text"]))
            entries = lookup.drop_columns("word").take(
                pc.index_in(words.vocabulary, lookup["word"])
            )
            symbols = entries["symbol"].fill_null(_RARE_SYMBOL).to_numpy()[words.codes]
            rare_indices = np.flatnonzero(symbols == _RARE_SYMBOL)
            doc_indices, n_tokens = (
                arrays.bounds_to_run_ids(words.bounds),
                np.diff(words.bounds) + 1,
            )
            log_counts, log_shares = (
                np.bincount(
                    doc_indices, column.fill_null(0).to_numpy()[words.codes], len(chunk)
                )
                for column in (entries["log_count"], entries["log_share"])
            )
            symbols_with_eos = np.insert(symbols, words.bounds[1:], gru.EOS_SYMBOL)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": n_tokens,
                    "symbols": arrays.pack(
                        symbols_with_eos, arrays.lengths_to_bounds(n_tokens)
                    ),
                    "frequent_log_counts": log_counts.astype(float),
                    "log_shares": log_shares.astype(float),
                    "rare_words": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, words.bounds),
                        words.vocabulary.take(words.codes[rare_indices]),
                    ),
                }
            )

    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _train_stage(
    shards: DataFrame,
    initial_weights: np.ndarray,
    settings: LanguageModelSettings,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per shard and average their parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = arrays.unpack(shard.sort_by("draw")["symbols"], gru.SYMBOL_TYPE)
        trained = gru.train(
            settings.shape,
            initial_weights,
            symbols,
            settings.window_steps,
            learning_rate,
        )
        n_tokens = np.full(len(trained), len(symbols))
        return pa.table(
            {"place": np.arange(len(trained)), "value": trained, "n_tokens": n_tokens}
        )

    replicas = shards.groupBy("shard").applyInArrow(
        train_shard, "place long, value float, n_tokens long"
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("n_tokens")) / F.sum(
        "n_tokens"
    )
    averaged = replicas.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    weights = initial_weights.copy()
    weights[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return weights


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, settings: LanguageModelSettings
) -> np.ndarray:
    """Train for one epoch over the training documents in random order and return the weights."""
    n_stages = len(settings.learning_rates)
    n_shards = max(
        math.ceil(vocabulary.n_tokens / settings.shard_tokens / max(n_stages, 1)), 1
    )
    n_tasks = min(n_shards, get_shuffle_partitions(encoded.sparkSession))
    training = encoded.filter(~F.col("held_out")).select(
        "symbols",
        F.xxhash64("doc_id").alias("draw"),
        F.pmod(F.hash("doc_id"), F.lit(n_shards)).alias("shard"),
    )
    weights = settings.shape.initial_weights(vocabulary.symbol_counts)
    for stage, learning_rate in enumerate(settings.learning_rates):
        documents = training.filter(F.pmod("draw", F.lit(n_stages)) == stage)
        # Shards are small but compute-heavy, so Spark must not coalesce their partitions by size.
        shards = documents.repartitionById(n_tasks, "shard")
        weights = _train_stage(shards, weights, settings, learning_rate)
    return weights


def _with_network_scores(
    encoded: DataFrame, shape: gru.ModelShape, weights: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``network_score``, the log10 probability of the sequence."""

    @F.arrow_udf("double")
    def network_score(column: pa.Array) -> pa.Array:
        batch = pa.record_batch({"symbols": column})
        scores = [np.empty(0)]
        for chunk in arrays.split_batches([batch], "symbols", _SYMBOL_BYTES_PER_CHUNK):
            symbols, bounds = arrays.unpack(chunk["symbols"], gru.SYMBOL_TYPE)
            scores.append(gru.log_likelihoods(shape, weights, symbols, bounds))
        return pa.array(np.concatenate(scores) / math.log(10))

    return encoded.withColumn("network_score", network_score("symbols")).drop("symbols")


def _aggregate_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-document ``n_known`` and ``log_counts`` for non-broadcast words seen in training.

    Only words that were too long to broadcast can be hot keys in this join, so those are salted.
    """
    n_rows = F.when(F.octet_length("word") > _MAX_BROADCAST_BYTES, F.col("count"))
    lookup = counts.withColumn("n_rows", n_rows)
    words = encoded.select("doc_id", F.explode("rare_words").alias("word"))
    return (
        salted_left_join(words, lookup, "word", "n_rows", ["doc_id"])
        .filter(F.col("count").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_counts"),
        )
    )


def _score(texts: DataFrame, settings: LanguageModelSettings) -> DataFrame:
    training = texts.filter(~F.col("held_out"))
    counts = materialize(count_words(training))
    vocabulary = _Vocabulary(counts, training.count(), settings)
    encoded = materialize(_encode(texts, vocabulary))
    weights = _train(encoded, vocabulary, settings)

    rare_word_stats = _aggregate_rare_words(encoded, counts)
    doc_stats = encoded.withColumn("n_rare", F.size("rare_words")).drop("rare_words")
    scored = _with_network_scores(doc_stats, settings.shape, weights)
    n_tokens = F.col("n_tokens")
    n_rare = F.col("n_rare")
    rare_log_counts = F.col("log_counts")
    log_counts = (
        F.col("frequent_log_counts") + rare_log_counts + vocabulary.log_end_count
    )
    rare_log_shares = rare_log_counts - n_rare * math.log10(
        vocabulary.symbol_counts[_RARE_SYMBOL]
    )
    joined = scored.join(rare_word_stats, "doc_id", "left").fillna(
        0, ["n_known", "log_counts"]
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        ((n_tokens - n_rare + F.col("n_known")) * int(vocabulary.n_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(vocabulary.smoothed_total)).alias(
            "base_score"
        ),
        (F.col("network_score") + F.col("log_shares") + rare_log_shares).alias("score"),
    )


def score_with_language_model(
    documents: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Each text is tokenized into ASCII-lowercased words followed by an EOS token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (add-one unigrams) and ``score`` (the model), and ``perplexity``.

    Null texts are treated as empty and contain only EOS. Long texts are scored in full without
    resetting the hidden state. With no training data, all tokens are unknown and the network is
    untrained. A null ``held_out`` is treated as false. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the maximum text. Other columns are ignored, and empty
    input produces an empty result.
    """
    texts = deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    scores = materialize_and_cleanup(
        texts.sparkSession, lambda: _score(texts, settings)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
