"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import (
    fingerprints,
    lexical,
    near_dup,
    packing,
    quality,
    resampling,
    sharding,
    token_files,
    topk,
    toxicity,
    url_filter,
    warc,
)
from starmill.llm.common import is_held_out
from starmill.llm.contamination import find_items, is_contaminated, n_hit
from starmill.llm.tokens import read_definition
from starmill.session import ensure_checkpoint_dir, run_dir

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def top_neighbours_from(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = topk.scaled_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def learning_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """``doc_id, label`` of the documents that aren't held out."""
    return (table(spark, folder, "labels").where(~is_held_out())
            .select("doc_id", F.col(column).alias("label")))


def _scored(docs: DataFrame, score, threshold: float, *more: str) -> DataFrame:
    return (docs.select("doc_id", is_held_out().alias("held_out"), score(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                    *(f"found.{c}" for c in more)))


def quality_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, folder, "documents")
    model = quality.learn_quality(docs, learning_labels(spark, folder, "quality"))
    return _scored(docs, model.scorer(), quality.THRESHOLD)


def toxicity_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences."""
    docs = table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, learning_labels(spark, folder, "toxic"))
    return _scored(docs, model.scorer(), toxicity.THRESHOLD, "sentences")


def url_verdicts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to crawl."""
    return url_filter.judge_urls(table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def near_duplicates_from(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dup.near_duplicates(table(spark, folder, "documents"), percent=85)


def packed_sequences_from(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, read_definition(tokenizer_file()), with_ids=False)


def shards_from(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, read back from shards of the whole corpus."""
    docs = table(spark, folder, "documents")
    return sharding.sharded_documents(sharding.write_shards(docs, run_dir(spark, "shards")))


def contamination_from(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, folder, "benchmark"), "f")
    f = F.col("f")
    return found.select("doc_id", "f.n_words", n_hit(f).alias("n_hit"),
                        F.size("f.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("f.items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(f).alias("contaminated"))


def warc_records_from(spark: SparkSession, folder: str) -> DataFrame:
    """The records read back from archives of all pages."""
    return warc.read_archives(warc.archive_pages(table(spark, folder, "pages")))


def token_files_from(spark: SparkSession, folder: str) -> DataFrame:
    """The documents read back from token files of the whole corpus."""
    docs = table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, read_definition(tokenizer_file())))


def resampled_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution, and which are drawn."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fingerprints_from(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def best_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "item_id", "rank", "doc_id", "score")
