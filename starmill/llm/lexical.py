"""Ranked lexical search by dense matrix products.

What a term adds to a document's score is its weight, which depends on how many
documents have it, times its impact in the document. With the impacts of some
documents as one matrix and the weights of some search texts as another, their
product holds all scores. Only terms of the search texts count, so a
tile of such texts has a small vocabulary of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.common import stage
from starmill.llm.words import in_parts, words_in

# UTF-8 text of the search texts looked for in one go over the documents. Their
# tables take up to about 50 MB in each task.
BLOCK_BYTES = 1_000_000
# Search texts, documents and terms of one matrix product at most.
TEXTS, DOCS, TERMS = 32, 512, 4096
# Doubles add whole numbers exactly below this.
EXACT = 2 ** 53
# A term's impact stays below this, however often it occurs.
MOST_IMPACT = 1_000_000
# Stands for a missing id, so that it comes last.
NO_ID = 2 ** 63 - 1

COUNTED = "doc_id long, n_terms long, terms binary, counts binary"
FOUND = "text_no long, doc_id long, score long"


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document its number of terms, and the terms of the ``vocabulary`` in
    it with their counts, as 32-bit numbers."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(sent.value)}
        for part in in_parts(batches):
            distinct, word, text = words_in(part.column("text"))
            known = np.fromiter((place.get(w, -1) for w in distinct), np.int64, len(distinct))[word]
            pairs, counts = np.unique((text * len(place) + known)[known >= 0], return_counts=True)
            text_of, terms = np.divmod(pairs, max(1, len(place)))
            ends = np.searchsorted(text_of, np.arange(part.num_rows + 1)).astype("<i4") * 4
            packed = lambda x: pa.Array.from_buffers(
                pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(x.astype("<i4"))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(text, minlength=part.num_rows).astype(np.int64)),
                 packed(terms), packed(counts)], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTED)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)


def documents_with(counted: DataFrame, n: int) -> np.ndarray:
    """In how many documents each of the ``n`` terms occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n, np.int64)
        for batch in batches:
            seen += np.bincount(_unpacked(batch.column("terms")), minlength=n)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["term", "n"])
    out = np.zeros(n, np.int64)
    for term, count in (counted.select("terms").mapInArrow(run, "term long, n long")
                        .groupBy("term").agg(F.sum("n")).collect()):
        out[term] = count
    return out


def weight_tiles(text: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For every tile of search texts, its terms in groups, each with the matrix
    of their weights in the texts. ``text`` and ``term`` list which text has
    which term. A group is so small that its sums are exact."""
    most = int(min(TERMS, max(1, (EXACT - 1) // (MOST_IMPACT * max(1, int(weight.max(initial=0)))))))
    tiles = []
    for first in range(0, int(text.max(initial=-1)) + 1, TEXTS):
        own = (text >= first) & (text < first + TEXTS)
        terms, groups = np.unique(term[own]), []
        for at in range(0, len(terms), most):
            some = terms[at:at + most]
            inside = own & (term >= some[0]) & (term <= some[-1])
            matrix = np.zeros((len(some), TEXTS))
            matrix[np.searchsorted(some, term[inside]), text[inside] - first] = weight[term[inside]]
            groups.append((some, matrix))
        tiles.append(groups)
    return tiles


class Best:
    """The ``k`` best documents of each search text so far."""

    def __init__(self, texts: int, k: int):
        self.k, self.kth = k, np.ones(texts, np.int64)
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(texts)]

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per text from ``first`` on."""
        scores = scores[:, :len(self.found) - first]
        # Equal scores stay in, as a smaller id may follow.
        row, column = np.nonzero(scores >= self.kth[first:first + scores.shape[1]])
        for text in np.unique(column):
            rows = row[column == text]
            best = self.found[first + text] + list(zip((-scores[rows, text]).tolist(), ids[rows].tolist()))
            best = self.found[first + text] = sorted(best)[:self.k]
            if len(best) == self.k:
                self.kth[first + text] = -best[-1][0]


def best_in_tasks(counted: DataFrame, tiles: list, texts: int, docs: int, terms: int, vocabulary: int, k: int) -> DataFrame:
    """The ``k`` best documents of every search text in each task. ``docs``
    documents have ``terms`` terms in all."""
    sent = counted.sparkSession.sparkContext.broadcast(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, column = Best(texts, k), np.full(vocabulary, -1)
        for batch in (b.slice(at, DOCS) for b in batches for at in range(0, b.num_rows, DOCS)):
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            lengths = [90 * n * docs // terms + 10 for n in batch.column("n_terms").to_pylist()]  # may pass 64 bits
            sizes = [len(t) // 4 for t in batch.column("terms").to_pylist()]
            row, term, count = np.repeat(np.arange(len(ids)), sizes), _unpacked(batch.column("terms")), _unpacked(batch.column("counts"))
            impact = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(np.array(lengths, np.int64), sizes))
            for tile, groups in enumerate(sent.value):
                scores = np.zeros((len(ids), TEXTS), np.int64)
                for some, weights in groups:
                    column[some] = np.arange(len(some))
                    at = column[term]
                    known = at >= 0
                    impacts = np.zeros((len(ids), len(some)))
                    impacts[row[known], at[known]] = impact[known]
                    scores += (impacts @ weights).astype(np.int64)
                    column[some] = -1
                best.add(tile * TEXTS, ids, scores)
        rows = [(text, doc, -score) for text, found in enumerate(best.found) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                                         ["text_no", "doc_id", "score"])

    return counted.mapInArrow(run, FOUND)


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents for ``items`` (``item_id, text``), in each task."""
    vocabulary, word, text = words_in(pa.array([t for _, t in items], pa.string()))
    pairs = np.unique(text * max(1, len(vocabulary)) + word)
    text, term = np.divmod(pairs, max(1, len(vocabulary)))
    counted = stage(count_terms(docs, vocabulary), "counted-terms")
    n, terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    seen = documents_with(counted, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(s) + 1))) for s in seen], np.int64)
    found = best_in_tasks(counted, weight_tiles(text, term, weight), len(items), n, terms or 1, len(vocabulary), k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "text_no long, item_id long")
    return found.join(F.broadcast(names), "text_no")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest scores above 0 for
    each of ``items`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``. Equal scores go to the smaller id,
    and rows without one come last among them. Documents and items without words are
    never found and find nothing. Rows that repeat an id, or have none, are
    searched, and searched for, one by one. All items are used: those beyond
    ``block_bytes`` of text are looked for in further goes over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in dealt.where(F.col("block") == block).collect()]
        found.append(_search_block(docs, rows, k).withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "text_no").orderBy(F.col("score").desc(), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
