"""The bounded sample of labelled documents that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """``text, label`` of at most ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other rows are left out).
    The documents are chosen by a hash of their id, so the same ones are taken
    every time. The sample is checkpointed, since training reads it repeatedly.
    """
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_docs))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint()
