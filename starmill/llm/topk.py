"""Exact top-k search: the highest inner products of query vectors with all
others, by tiled matrix products.

Queries and candidates are dealt into blocks of bounded size, each pair of
blocks is one tile, and every tile keeps only the k best candidates of each of
its queries. The lists of one query are then merged like a tree, a fixed
number at a time, so no task ever holds more than a few short lists per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells (rows times dimensions) of one block: 32 MB as doubles.
BLOCK_CELLS = 4_000_000
# Lists merged at once.
FAN_IN = 16
# Doubles add whole numbers exactly below this.
EXACT = 2.0 ** 53
LONG = 2 ** 63

_TILE = "query_id long, query_block int, block int, top array<struct<neg:long,vec_id:long>>"


def scaled_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Columns ``vec_id`` and ``v``, the vector with each component x turned
    into floor(scale * x). Rows without an id, and vectors that are NULL,
    empty or hold a NULL or non-finite component, are left out."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & ~bad)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(v, lambda x: F.floor(x * scale)).alias("v")))


def _dot(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; results past a long stay at its ends."""
    if float(np.abs(q.astype(float)).max()) * float(np.abs(c.astype(float)).max()) * q.shape[1] < EXACT:
        return (q.astype(float) @ c.T.astype(float)).astype(np.int64)
    exact = q.astype(object) @ c.T.astype(object)
    return np.clip(exact, 1 - LONG, LONG - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[dict]:
    """The k highest scores; ``ids`` ascend, so the first of equals wins."""
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > last)
        keep = np.concatenate([above, np.flatnonzero(scores == last)[:k - len(above)]])
    else:
        keep = np.arange(len(scores))
    return [{"neg": -int(scores[i]), "vec_id": int(ids[i])} for i in keep]


def _by_length(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length, in order of id."""
    ids = ids.combine_chunks().to_numpy(zero_copy_only=False)
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = {}
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        flat = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        out[int(n)] = ids[rows], flat.reshape(len(rows), n)
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5,
          block_cells: int = BLOCK_CELLS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both sides have ``vec_id`` (long) and ``v`` (array of long). A query never
    meets candidates with its own id; vectors of different lengths have no
    score. Equal scores go to the smaller id. Rows that repeat an id count as
    one candidate each, and a repeated query's lists are merged. Returns
    ``query_id, rank, vec_id, score`` with ranks from 1; a query without any
    candidate returns no row.
    """
    rows, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    asked = queries.count()
    per_block = max(1, block_cells // (width or 1))
    blocks, query_blocks = (max(1, math.ceil(n / per_block)) for n in (rows, asked))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block_of = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    # New column names, as both sides may come from one table.
    left = (queries.withColumn("query_block", block_of(query_blocks))
            .withColumn("block", every(blocks)).toDF("query_id", "q", "query_block", "block"))
    right = (candidates.withColumn("block", block_of(blocks))
             .withColumn("query_block", every(query_blocks)))

    def tile(key, q: pa.Table, c: pa.Table) -> pa.Table:
        found = []
        theirs = _by_length(c["vec_id"], c["v"]) if c.num_rows else {}
        for n, (qids, qm) in (_by_length(q["query_id"], q["q"]) if q.num_rows else {}).items():
            if n not in theirs:
                continue
            ids, m = theirs[n]
            step = max(1, block_cells // len(ids))
            for at in range(0, len(qids), step):
                scores = _dot(qm[at:at + step], m)
                for qid, line in zip(qids[at:at + step], scores):
                    own = np.searchsorted(ids, [qid, qid + 1])
                    if own[0] == own[1]:
                        top = _best(line, ids, k)
                    else:
                        top = _best(np.delete(line, slice(*own)), np.delete(ids, slice(*own)), k)
                    if top:
                        found.append({"query_id": int(qid), "query_block": key[0].as_py(),
                                      "block": key[1].as_py(), "top": top})
        return pa.Table.from_pylist(found, schema=pa.schema([
            ("query_id", pa.int64()), ("query_block", pa.int32()), ("block", pa.int32()),
            ("top", pa.list_(pa.struct([("neg", pa.int64()), ("vec_id", pa.int64())])))]))

    lists = (left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
             .applyInArrow(tile, _TILE).select("query_id", "block", "top"))
    while True:
        blocks = math.ceil(blocks / FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")))
        if blocks == 1:
            break
    return (lists.select("query_id", F.posexplode("top").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id",
                    (-F.col("hit.neg")).alias("score")))
