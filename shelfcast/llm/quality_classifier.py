"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is converted to TF-IDF weights using feature hashing. Besides words, the features are word
shapes, shape bigrams, and the distances between repeated words and phrases, because these signal
low quality in any language. Latent semantic analysis reduces the weights to a short vector. Exact
cosine similarity with every labelled example is then computed, one block of documents at a time.

Only fitting is bounded, by ``max_examples``. Scoring reads every text in full and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import prepare_document_texts, sanitize_text

MAX_EXAMPLES = 8192
DIMENSIONS = 64
N_NEIGHBOURS = 15
MIN_SCORE = 0.7

# Number of hash buckets for words, word shapes, shape bigrams, and each of the two gap features.
_WORD_TERMS = 512
_SHAPE_TERMS = 256
_PAIR_TERMS = 224
_GAP_TERMS = 16
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _PAIR_TERMS + 2 * _GAP_TERMS
_DOCUMENTS_PER_BLOCK = 64
_EXAMPLES_PER_BLOCK = 512
_CHUNK_BYTES = 256 << 10
# Cosine similarities within this tolerance are treated as tied.
_TOLERANCE = 1e-9

# Maps each byte to a class: uppercase letter, other letter or digit. Symbols map to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.int64)
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(string.ascii_lowercase.encode())] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")


def _gap_terms(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the log2-bucketed distance from each key to its previous occurrence in the same text.

    First occurrences get 0. Only the low 32 bits of each key are compared.
    """
    by_key = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    positions = by_key & 0xFFFFFFFF
    keys = by_key >> 32
    is_repeat = (keys[1:] == keys[:-1]) & (
        text_indices[positions[1:]] == text_indices[positions[:-1]]
    )
    terms = np.zeros(len(keys), np.int64)
    terms[positions[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(positions)[is_repeat])[1], _GAP_TERMS - 1
    )
    return terms


def _combine_with_previous(
    hashes: np.ndarray, context_hashes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Combine each hash with the preceding entry of ``context_hashes`` within the same text."""
    previous = np.roll(context_hashes, 1)
    previous[text_starts] = 0
    return arrays.hash_integers(previous) + hashes


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed term's frequency, with one row per text."""
    data, _ = arrays.unpack(texts)
    words = arrays.split_words(texts)
    text_indices = arrays.bounds_to_run_ids(words.bounds)
    text_starts = np.unique(words.bounds)[:-1]
    hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    trigrams = _combine_with_previous(
        hashes, _combine_with_previous(hashes, hashes, text_starts), text_starts
    )
    first, last = words.starts, words.ends - 1
    shape_prefix = (
        _BYTE_SHAPES[data[first]] << 16 | _BYTE_SHAPES[data[(first + last) // 2]] << 8
    )
    shapes = arrays.hash_integers(shape_prefix | _BYTE_SHAPES[data[last]])
    length_buckets = np.frexp(words.ends - words.starts)[1]

    feature_groups = [
        (hashes, _WORD_TERMS),
        (shapes + arrays.hash_integers(length_buckets), _SHAPE_TERMS),
        (_combine_with_previous(shapes, shapes, text_starts), _PAIR_TERMS),
        (_gap_terms(hashes, text_indices), _GAP_TERMS),
        (_gap_terms(trigrams, text_indices), _GAP_TERMS),
    ]
    counts = [
        np.bincount(
            text_indices * n + (terms % n).astype(np.int64), minlength=len(texts) * n
        )
        for terms, n in feature_groups
    ]
    return np.sqrt(
        np.hstack([count.reshape(len(texts), -1) for count in counts]), dtype=np.float32
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), _TOLERANCE
    )


@dataclass(frozen=True)
class QualityModel:
    """The latent-space projection and the projected labelled examples. A few megabytes at most."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, weights: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's k neighbours, including ties."""
        if not len(self.labels):
            return np.zeros(len(weights))
        cosines = _normalize_rows(weights @ self.projection) @ self.examples.T
        kth_index = -min(self.neighbours, len(self.labels))
        threshold = (
            np.partition(cosines, kth_index, axis=1)[:, [kth_index]] - _TOLERANCE
        )
        rows, neighbour_indices = np.nonzero(
            cosines >= np.maximum(threshold, _TOLERANCE)
        )
        similarity = cosines[rows, neighbour_indices]
        weighted_sum = np.bincount(
            rows, similarity * self.labels[neighbour_indices], len(weights)
        )
        total_similarity = np.bincount(rows, similarity, len(weights))
        return (weighted_sum / np.maximum(total_similarity, _TOLERANCE)).round(9)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a quality score column from 0 to 1. Texts with no similar example score 0."""
        broadcast_fields = spark.sparkContext.broadcast(asdict(self))

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = QualityModel(**broadcast_fields.value)
            scores = [np.empty(0)]
            for chunk in arrays.split_batches(
                [pa.record_batch({"text": texts})], size=_CHUNK_BYTES
            ):
                weights = compute_term_weights(chunk["text"])
                for start in range(0, len(weights), _DOCUMENTS_PER_BLOCK):
                    scores.append(
                        model.vote(weights[start : start + _DOCUMENTS_PER_BLOCK])
                    )
            return pa.array(np.concatenate(scores))

        return quality_score(sanitize_text(text))


def _sample_labelled_weights(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term weights and labels for up to ``max_examples`` documents, sampled by id hash."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, size=_CHUNK_BYTES):
            bounds = np.arange(len(chunk) + 1) * N_TERMS
            weights = arrays.pack(compute_term_weights(chunk["text"]).ravel(), bounds)
            yield chunk.select(["doc_id", "label"]).append_column("weights", weights)

    texts = prepare_document_texts(documents)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    table = examples.mapInArrow(
        featurize, "doc_id long, label double, weights binary"
    ).toArrow()
    table = table.sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    weights, _ = arrays.unpack(table["weights"], np.float32)
    return weights.reshape(-1, N_TERMS), table["label"].to_numpy()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = N_NEIGHBOURS,
) -> QualityModel:
    """Fit the model on up to ``max_examples`` documents that have a ``quality`` in ``labels``.

    Labels other than 0 or 1, including null, are ignored. A document with multiple labels becomes
    one example with their mean. Rows with the same id are deduplicated, keeping the maximum text.
    """
    weights, targets = _sample_labelled_weights(documents, labels, max_examples)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    blocks = np.array_split(weights, len(weights) // _EXAMPLES_PER_BLOCK + 1)
    tf_idf = (_normalize_rows(block * idf) for block in blocks)
    # The Gram matrix's eigenvectors are the right singular vectors, in ascending eigenvalue order.
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tf_idf))
    top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
    projection = idf[:, None] * eigenvectors[:, top_components]
    examples = np.vstack([_normalize_rows(block @ projection) for block in blocks])
    return QualityModel(projection, examples, targets, neighbours)


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``, otherwise 0).

    The score depends only on the text. Each input row produces one output row, even with a null or
    duplicate id. The score is 0 if the text is null or has no words, or if the model has no
    examples. Other columns are ignored, and empty input produces an empty result.
    """
    scored = documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, or all rows if the model has no examples."""
    if not len(model.labels):
        return documents
    return documents.filter(model.score(documents.sparkSession) >= min_score)
