"""The corpus operators applied to whole tables.

Every function takes the session and the folder that holds the tables
(`documents`, `pages`, `embeddings`, `benchmark`, `labels`)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.llm import (
    decontamination, language, language_model, lexical_search, line_dedup, packing, simhash, token_counts, toxicity, url_filters, vptree, warc,
)
from contractlens.llm.storage import ship_package
from contractlens.session import shared_dir

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, location: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{location}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in documents, with distance and place."""
    return decontamination.leaked_items(_read(spark, location, "documents"), _read(spark, location, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """All documents, later copies of repeated line runs cut from their text."""
    docs = _read(spark, location, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_runs(docs)


def judged_urls(spark: SparkSession, location: str) -> DataFrame:
    """Every page's host, path, winning rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(_read(spark, location, "pages"), rules)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4,096 tokens."""
    return packing.pack_documents(_read(spark, location, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity, learned from labelled documents outside fold 0 of 5."""
    docs, labels = _read(spark, location, "documents"), _read(spark, location, "labels")
    fold = language.fold("doc_id", 5)
    model = toxicity.learn_toxicity(docs.where(fold != 0), labels.where(fold != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _read(spark, location, "embeddings")
    return vptree.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as read back from normalised web archives."""
    archives = warc.write_archives(_read(spark, location, "pages"), f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}")
    return warc.read_archives(warc.normalise_archives(archives))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Every document's language, learned from labelled documents outside fold 2 of 4."""
    docs = _read(spark, location, "documents")
    fold = language.fold("doc_id", 4)
    found = language.identify(docs, language.learn_filters(docs.where(fold != 2)))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def token_counts_by_document(spark: SparkSession, location: str) -> DataFrame:
    """Every document's words and greedy word pieces."""
    return token_counts.count_tokens(_read(spark, location, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_read(spark, location, "documents"))


def best_documents(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that best fit the words of each benchmark item."""
    return lexical_search.rank_documents(_read(spark, location, "documents"), _read(spark, location, "benchmark"))


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Every document's log10 probability, learned from documents outside fold 0 of 10."""
    fold = language.fold("doc_id", 10)
    found = language_model.score_texts(_read(spark, location, "documents"), fold != 0)
    return found.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
