"""Near-duplicate classes by a chosen-path set similarity join.

A document is the set of its 5-word shingles, and two are linked if their sets
have a Jaccard similarity of at least the threshold. The join works on minwise
signatures. Independent trees split the documents: at every node two positions
of the signature are chosen, and a document follows the branches named by its
values there, so similar documents meet again and again while others part.
Nodes with few documents are compared exhaustively by signature. A node that
no longer splits holds only similar documents and is kept whole.

What the signatures bring together are candidate classes. They are then
compared on full sets, each document being sent to one place only. A class too
large for one task is dealt into chunks that share some documents; whatever
these leave outside the class's main part is compared with the whole class, so
no link is missed there and no task has to hold it.
"""

from __future__ import annotations

from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.common import map_rows, stage
from starmill.operators.graph import bipartite_components
from starmill.operators.transforms import small_side
from starmill.session import ensure_checkpoint_dir

SHINGLE = 5
SIGNATURE = 64
TREES = 6
# Documents of a node that are compared with one another by signature.
NODE_DOCS = 200
# Share of a node's documents that a branch must leave behind to be split again.
SPLIT = 0.3
# Share of the pairs just at the threshold that may fail to become candidates.
MISSED = 1e-6
# Shingles compared in one task.
CHUNK_SHINGLES = 500_000
# Chunks whose first document all chunks of a class share.
SHARED = 16

_MULTIPLY = np.random.default_rng(5).integers(0, 2**31, SIGNATURE, np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = np.random.default_rng(6).integers(0, 2**32, SIGNATURE, np.uint32)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words (of all
    its words if there are fewer). Words are what ASCII white space separates,
    with A-Z lower-cased; without any the set is empty."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ hashes[i:i + len(runs)]) * _PRIME
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(found: np.ndarray) -> bytes:
    """The least value of the set under each of 64 orders."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2000):
        mixed = np.multiply.outer(_MULTIPLY, values[at:at + 2000])
        mixed += _ADD[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return least.astype("<u4").tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of each row; the digest names
    the set and is NULL for an empty one."""
    def make():
        def step(batch):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text)
                yield ((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found))
                       if len(found) else (doc_id, 0, None, None))
        return step
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make,
                    "doc_id long, n_shingles long, digest binary, signature binary")


def _branches(node, signature):
    """The two branches a signature follows from a node."""
    first = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(SIGNATURE))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64(node, F.lit(2)), F.lit(SIGNATURE - 1)), F.lit(SIGNATURE))
    return [F.xxhash64(node, at, F.substring(signature, (at * 4 + 1).cast("int"), F.lit(4)))
            for at in (first, second)]


def candidate_values(percent: int) -> int:
    """How many equal signature values make a pair a candidate. Each value is
    equal with the pair's similarity as its probability."""
    p, below = percent / 100, 0.0
    for n in range(SIGNATURE):
        below += comb(SIGNATURE, n) * p**n * (1 - p)**(SIGNATURE - n)
        if below > MISSED:
            return n
    return SIGNATURE


def _pairs_by_signature(members: list[dict], least: int) -> list[tuple[int, int]]:
    """(document, first document of its group), from the pairs of one node with
    at least so many equal signature values."""
    ids = [m["rep"] for m in members]
    values = np.frombuffer(b"".join(m["signature"] for m in members), "<u4").reshape(len(ids), -1)
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        near = np.flatnonzero((values[i + 1:] == values[i]).sum(axis=1) >= least) + i + 1
        if len(near):
            joined = np.append(group[near], group[i])
            group[np.isin(group, joined)] = joined.min()
    size = np.bincount(group)
    return [(ids[i], ids[g]) for i, g in enumerate(group) if size[g] > 1]


def candidate_edges(sets: DataFrame, percent: int, trees: int = TREES, node_docs: int = NODE_DOCS) -> DataFrame:
    """Edges (``rep``, ``root``) that connect the documents of ``sets``
    (``rep, signature``) which the trees bring together."""
    roots = [b for t in range(trees) for b in _branches(F.lit(t), F.col("signature"))]
    nodes = sets.select("rep", F.explode(F.array(*roots)).alias("node"), F.lit(None).cast("long").alias("above"))
    small, whole = [], []
    while True:
        nodes = nodes.checkpoint()
        sizes = (nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("root"))
                 .where("n > 1"))
        nodes = nodes.join(sizes, "node").checkpoint()
        few = F.col("n") <= node_docs
        alike = ~few & (F.col("n") > (1 - SPLIT) * F.col("above"))
        small.append(nodes.where(few).select("node", "rep"))
        whole.append(nodes.where(F.coalesce(alike, F.lit(False))).select("rep", "root"))
        rest = nodes.where(~few & ~F.coalesce(alike, F.lit(False)))
        if rest.isEmpty():
            break
        nodes = (rest.join(sets, "rep")
                 .select("rep", F.explode(F.array(*_branches(F.col("node"), F.col("signature")))).alias("node"),
                         F.col("n").alias("above")))
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    # Most pairs meet in several nodes; nodes with the same documents count once.
    members = (union(small).groupBy("node").agg(F.array_sort(F.collect_set("rep")).alias("reps"))
               .select("reps").distinct())
    gathered = (members.select(F.xxhash64("reps").alias("node"), F.explode("reps").alias("rep"))
                .join(sets, "rep").groupBy("node").agg(F.collect_list(F.struct("rep", "signature")).alias("members")))

    least = candidate_values(percent)

    def make():
        return lambda batch: (pair for m in batch["members"] for pair in _pairs_by_signature(m, least))
    return map_rows(gathered.select("members"), make, "rep long, root long").unionByName(union(whole))


def linked(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(document, root) for the connected documents of one chunk, on full sets."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(ids))
    marked = np.zeros(len(values), bool)
    for i in range(len(ids) - 1):
        n = sizes[i]
        others = np.flatnonzero((group != group[i]) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)))
        others = others[others > i]
        if not len(others):
            continue
        own = tokens[starts[i]:starts[i] + n]
        marked[own] = True
        lengths = sizes[others]
        begin = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts[others] - begin, lengths)
        common = np.add.reduceat(marked[tokens[at]].astype(np.int64), begin)
        marked[own] = False
        near = others[100 * common >= percent * (lengths + n - common)]
        if len(near):
            joined = np.append(group[near], group[i])
            group[np.isin(group, joined)] = joined.min()
    return [(ids[i], ids[g]) for i, g in enumerate(group) if g != i]


def confirmed_edges(docs: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Edges between the documents of each chunk. ``placed`` has ``rep, class,
    chunk`` and names a document once for every chunk it belongs to."""
    texts = (docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
             .join(small_side(placed), "rep")
             .repartition("class", "chunk").sortWithinPartitions("class", "chunk", "rep"))

    def run(batches):
        rows = ((c, k, r, t) for b in batches for c, k, r, t in
                zip(*(b.column(n).to_pylist() for n in ("class", "chunk", "rep", "text"))))
        for _, chunk in groupby(rows, key=lambda r: r[:2]):
            ids, sets = [], []
            for _, _, rep, text in chunk:
                found = shingles(text)
                if len(found):
                    ids.append(rep)
                    sets.append(found)
            pairs = linked(ids, sets, percent) if len(ids) > 1 else []
            if pairs:
                yield pa.RecordBatch.from_pydict(dict(zip(("rep", "root"), zip(*pairs))), pa.schema(
                    [("rep", pa.int64()), ("root", pa.int64())]))

    return texts.select("class", "chunk", "rep", "text").mapInArrow(run, "rep long, root long")


def _components(edges: DataFrame) -> DataFrame:
    """``rep, component``: every connected document with the smallest it reaches."""
    both = edges.unionByName(edges.select(F.col("root").alias("rep"), "root"))
    return bipartite_components(both, "rep", "root")[0].toDF("rep", "component")


def near_duplicates(docs: DataFrame, percent: int, trees: int = TREES, node_docs: int = NODE_DOCS,
                    chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Classes of documents connected by links of at least ``percent`` percent.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs`` (``doc_id, text``). The component is the smallest id reachable,
    and a document is kept if that is its own. Documents without words are
    linked with nothing. Rows that repeat an id and text are kept together. A
    row without an id has the component of documents with an equal set, if
    there are any, and is kept if not.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = stage(signatures(docs), "signatures")
    equal = (found.where("digest IS NOT NULL").groupBy("digest")
             .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"),
                  F.first("n_shingles").alias("n"), F.count(F.lit(1)).alias("rows")))
    classes = stage(equal, "equal-sets")
    known = classes.where("rep IS NOT NULL")

    near = _components(candidate_edges(known.select("rep", "signature"), percent, trees, node_docs))
    near = (near.join(known.groupBy("rep").agg(F.sum("n").alias("n")), "rep")
            .withColumnRenamed("component", "class").checkpoint())
    sizes = near.groupBy("class").agg(F.ceil(F.sum("n") / chunk_shingles).alias("chunks"))
    near = (near.join(sizes, "class")
            .withColumn("chunk", F.pmod(F.xxhash64("rep"), F.col("chunks"))).drop("n").checkpoint())
    large = near.where("chunks > 1")
    placed = near.select("rep", "class", "chunk")
    split = not large.isEmpty()
    if split:
        shared = (large.where(F.col("chunk") < SHARED).groupBy("class", "chunks", "chunk")
                  .agg(F.min("rep").alias("rep"))
                  .select("rep", "class", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")))
        placed = placed.unionByName(shared).distinct()
    edges = confirmed_edges(docs, placed.checkpoint(), percent).checkpoint()
    components = _components(edges).checkpoint()
    if split:
        parts = (large.join(components, "rep", "left")
                 .withColumn("component", F.coalesce("component", "rep")))
        main = (parts.groupBy("class", "component").count().groupBy("class")
                .agg(F.max_by("component", "count").alias("main")))
        outside = parts.join(main, "class").where("component != main").select("rep", "class", "chunks", "chunk")
        outside = outside.checkpoint()
        if not outside.isEmpty():
            components = _components(edges.unionByName(
                _rest_edges(docs, large, outside, percent))).checkpoint()

    moved = (classes.join(components, "rep", "left")
             .withColumn("component_id", F.coalesce("component", "rep"))
             .where("rows > 1 OR component IS NOT NULL").select("digest", "component_id"))
    return (found.select("doc_id", "n_shingles", "digest").join(moved, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def _rest_edges(docs: DataFrame, large: DataFrame, outside: DataFrame, percent: int) -> DataFrame:
    """Edges between the documents outside the main part of a large class and
    all of its documents: each chunk of the former meets each of the latter."""
    theirs = outside.select("class", F.col("chunk").alias("guest")).distinct()
    meet = lambda host, guest: F.concat_ws("/", host.cast("string"), guest.cast("string"))
    hosts = large.join(theirs, "class").select("rep", "class", meet(F.col("chunk"), F.col("guest")).alias("chunk"))
    guests = (outside.withColumn("host", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("rep", "class", meet(F.col("host"), F.col("chunk")).alias("chunk")))
    return confirmed_edges(docs, hosts.unionByName(guests).distinct().checkpoint(), percent)
