"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. All but the last return
them with their columns unchanged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.llm import decontamination, language, line_dedup, packing, simhash
from contractlens.llm.storage import ship_package, stored


def known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents without letters or in no language that the corpus labels."""
    return language.keep_known_languages(docs, language.learn_filters(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cuts later copies of repeated line runs; drops documents of which nothing is left."""
    cut = line_dedup.without_repeated_runs(docs)
    emptied = (F.col("deleted_lines") > 0) & (F.length(F.trim("text")) == 0)
    return cut.where(~emptied).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The last stage's result for the `documents` table in `location`."""
    ship_package(spark)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, location))
    return STAGES[-1][1](spark, docs, location)
