"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import (
    chat,
    decontaminate,
    exact_dedup,
    language,
    main_text,
    mixing,
    near_duplicates,
    quality,
    sentence_pieces,
    token_counts,
    url_filter,
)
from kilowatch.llm.samples import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all maximal conversations."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return sentence_pieces.encode_pieces(
        _table(spark, folder, "documents"), model or _tokenizer("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, by windows of ten
    words."""
    found = decontaminate.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").alias("n_near_items"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word runs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048."""
    return token_counts.count_tokens(
        _table(spark, folder, "documents"), vocabulary or _tokenizer("word_bpe_49k.json"))


#: Hosts and paths that the crawl always takes or leaves.
CRAWL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules and the learned path templates allow.

    The last number in a path is the document that the page shows; a page is
    bad if its document is labelled toxic or of low quality.
    """
    pages = _table(spark, folder, "pages")
    shown = F.regexp_extract(url_filter.path_of("url"), r"(\d{1,18})[^/\d]*/?$", 1)
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).cast("int")
    shown = pages.select("page_id", F.when(shown != "", shown).cast("bigint").alias("doc_id"))
    labels = shown.join(_table(spark, folder, "labels").select("doc_id", bad.alias("bad")), "doc_id")
    return url_filter.judge_urls(pages, CRAWL_RULES, labels.select("page_id", "bad"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the
    labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality(docs, quality_labels(labels))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def quality_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: all folds but the first."""
    return labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = _table(spark, folder, "documents")
    model = language.train_languages(docs.where(fold("doc_id", 3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix half as large again as the corpus."""
    return mixing.mix_sources(_table(spark, folder, "documents"))
