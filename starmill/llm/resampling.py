"""Importance resampling of documents towards a target distribution.

Every word and pair of neighbouring words falls into one of a few thousand
buckets by its checksum. How much more frequent a bucket is in the target texts
than in the corpus is its gain, and a document weighs the mean gain of its
features. Adding noise of a Gumbel distribution to the weights and taking the
highest sums draws documents without replacement, in proportion to their
importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.common import stage
from starmill.llm.words import in_parts, words_in
from starmill.operators.ranking import with_positions

BUCKETS = 10_000


def feature_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First for words, then for pairs of neighbouring words: the bucket of each
    occurrence, in order of the texts, and how many each text has."""
    distinct, word, text = words_in(texts)
    count = np.bincount(text, minlength=len(texts))
    sums = np.fromiter(map(crc32, distinct), np.int64, len(distinct))
    yield (sums % buckets)[word], count

    inside = text[1:] == text[:-1]
    pairs = pa.array(word[:-1][inside] * max(1, len(distinct)) + word[1:][inside]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct)))
    # A checksum goes on from that of the text before it.
    begun = [crc32(b" ", int(s)) for s in sums]
    sums = np.fromiter(map(crc32, map(distinct.__getitem__, second.tolist()), map(begun.__getitem__, first.tolist())),
                       np.int64, len(first))
    yield (sums % buckets)[pairs.indices.to_numpy()], np.maximum(count - 1, 0)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``texts`` in each bucket. Each task hands back one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for part in in_parts(batches):
            for bucket, _ in feature_buckets(part.column("text"), buckets):
                found += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its
    share in the corpus, with one feature added to every bucket."""
    all_corpus, all_target = (float(c.sum() + len(c)) for c in (corpus, target))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; the weight is
    the mean gain rounded down, 0 without features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            total, features, words = (np.zeros(part.num_rows, np.int64) for _ in range(3))
            for bucket, count in feature_buckets(part.column("text"), len(gain)):
                sums = np.concatenate([[0], np.cumsum(gain.take(bucket))])
                end = np.cumsum(count)
                total += sums[end] - sums[end - count]
                words = np.maximum(words, count)
                features += count
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` percent of the documents that have ``min_words`` words,
    so that they resemble the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``
    (``doc_id, text``); documents that aren't drawn have no rank. The noise
    depends on ``seed`` and the id alone, so a draw can be repeated. Equal
    scores go to the smaller id, and rows without an id come last among them.
    NULL and empty texts have no features and weight 0. Rows that repeat an id
    count one by one.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / F.lit(4294967296.0))))
    rows = stage(weighed(docs, gain).withColumns({"score": F.col("weight") + noise, "able": F.col("n_words") >= min_words}),
                 "weighed-documents")
    drawn = percent * rows.where("able").count() // 100
    order = [F.col("able").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    rank = F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank"))
    return (with_positions(rows, order, out="rank")
            .select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank")))
