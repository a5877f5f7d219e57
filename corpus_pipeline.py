"""Corpus pipeline: quality filtering, exact, near and substring deduplication, sequence packing.

Each stage consumes the output of the previous one. All but the last return the ``documents``
columns, passing nulls and extra columns through unchanged. No stage truncates long texts, and
empty input yields empty output. From the second stage on, rows with a null id are dropped, and
rows sharing an id are treated as one document with the maximum text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import materialize_and_cleanup, read_corpus_table
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.packing import assign_pieces_to_sequences
from shelfcast.llm.quality_classifier import drop_low_quality
from shelfcast.llm.queries import train_quality_classifier, tokenize_into_pieces
from shelfcast.llm.substring_dedup import deduplicate_substrings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Rows are scored on text alone and dropped if it is null or has no words. A score equal to the
    threshold passes. If there are no labels, no rows are dropped.
    """
    return drop_low_quality(docs, train_quality_classifier(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by shingle-set similarity and keep the smallest id in each cluster.

    The similarity threshold is inclusive. Texts that are null or have no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first by id and position; update ``n_chars``.

    Documents with only duplicate content are dropped. Null or empty input texts are unchanged.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per piece, with its sequence, offset and ``ids``.

    Use ``packing.assemble_sequences`` to get one row per sequence. A null or empty text yields one
    piece containing only the end token. Pieces of equal length are packed in document order.
    """
    packed_df = assign_pieces_to_sequences(tokenize_into_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized inside the next stage's scratch scope, so it is cleaned up
    as soon as that next stage has materialized its own output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
