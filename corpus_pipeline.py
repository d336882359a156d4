"""From raw documents to packed training sequences.

The stages run in order, each on what the one before kept: quality, toxicity,
near duplicates, benchmark decontamination and packing. Each stage's result is
written as Parquet in the shared folder and read again, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import near_dup, packing, quality, toxicity
from starmill.llm.common import keep_where, stage, unused_name
from starmill.llm.contamination import find_items, is_contaminated
from starmill.llm.queries import learning_labels, table, tokenizer_file
from starmill.llm.tokens import read_definition
from starmill.operators.transforms import small_side


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking puts above its threshold."""
    score = quality.learn_quality(docs, learning_labels(spark, folder, "quality")).scorer()
    return keep_where(docs, score(F.col("text")), lambda v: v["score"] >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a toxic sentence."""
    score = toxicity.learn_toxicity(docs, learning_labels(spark, folder, "toxic")).scorer()
    return keep_where(docs, score(F.col("text")), lambda v: v["score"] < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate class, that with the smallest id; rows
    without an id come last. Rows are numbered in this order, since ids may be
    missing or repeat with other texts."""
    number = unused_name(docs, "_number")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rows = stage(ordered.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_dup.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), percent=80)
    dropped = classes.where("NOT kept").select(F.col("doc_id").alias(number)).checkpoint()
    return rows.join(small_side(dropped), number, "left_anti").drop(number)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark items to a twentieth or more."""
    found = unused_name(docs, "_found")
    searched = find_items(docs, table(spark, folder, "benchmark"), found)
    return searched.where(~is_contaminated(F.col(found))).drop(found)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: the token ids of every document piece,
    with its sequence and offset."""
    return packing.pack_documents(docs, read_definition(tokenizer_file()))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
