"""Queries that run each corpus operator on a corpus folder's tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, packing
from shelfcast.llm.chat_formatting import format_chats
from shelfcast.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.jaccard_join import near_duplicate_components
from shelfcast.llm.lm_scoring import score_with_language_model
from shelfcast.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from shelfcast.llm.substring_dedup import remove_duplicate_spans
from shelfcast.llm.top_k_search import quantize, search_top_k
from shelfcast.llm.url_filter import UrlRule, classify_urls, url_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# The (fold, number of folds) held out from each model's training data.
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (2, 7)
# Vectors whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 100
# Explicit allow and block rules by host and path.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum id among its near duplicates."""
    return near_duplicate_components(read_corpus_table(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as training text, excluding snapshots of longer conversations."""
    return format_chats(read_corpus_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query vector's top 10 matches by inner product, excluding itself."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def train_quality_classifier(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labels outside the holdout fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return fit_quality_model(read_corpus_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT).alias("held_out")
    scored = score_quality(documents, train_quality_classifier(spark, folder))
    return scored.select("doc_id", held_out, "score", "predicted")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text without its duplicate lines and passages, plus the removed ranges."""
    return remove_duplicate_spans(read_corpus_table(spark, folder, "documents"))


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizers))
    documents = read_corpus_table(spark, folder, "documents")
    return byte_bpe.encode_documents(documents, ranks, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def get_page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag each labelled page as good if it is high quality and not marked toxic.

    Labels are keyed by document, so the join key is the document id at the end of the URL path.
    """
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(\.html|/)?$", 1
    ).try_cast("long")
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    outcomes = labels.select("doc_id", is_good.alias("is_good"))
    return pages.select("url", doc_id.alias("doc_id")).join(outcomes, "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or host reputation."""
    pages = read_corpus_table(spark, folder, "pages")
    outcomes = get_page_outcomes(pages, read_corpus_table(spark, folder, "labels"))
    return classify_urls(pages, outcomes, URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent and unigram models."""
    documents = read_corpus_table(spark, folder, "documents")
    return score_with_language_model(documents, in_fold(*LANGUAGE_MODEL_HOLDOUT))


def tokenize_into_pieces(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Split documents into pieces, each with its token ids and their CRC32 checksum."""
    pieces = packing.split_into_pieces(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset assigned to each document piece."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizers
    )
    return packing.assign_pieces_to_sequences(pieces.drop("ids"))
