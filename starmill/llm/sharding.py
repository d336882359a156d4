"""Shards of bounded size by extendible hashing.

A document belongs to the shard whose name is a prefix of its hash's bits. All
start in one shard; only a shard above the byte limit is split on one more
bit, so small ones stay whole and a growing corpus splits few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.common import unused_name
from starmill.operators.transforms import small_side
from starmill.session import ensure_checkpoint_dir

LIMIT_BYTES = 64 * 1024 * 1024
# Bits of the hash looked at in one pass; a shard needing more takes another.
BITS = 16


def _hash() -> Column:
    """Rows without an id, or that share one, still go to different shards."""
    return F.xxhash64("doc_id", "text")


def shard_documents(docs: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """``doc_id, bytes, shard, depth, shard_bytes`` for every row of ``docs``
    (``doc_id, text``).

    ``bytes`` is the text's length in UTF-8 (NULL: 0), ``shard`` an ``s`` and
    the ``depth`` bits that its documents' hashes share. No shard exceeds the
    limit unless all its rows have the same id and text: a single longer
    document, or repeated rows, which stay together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                       _hash().alias("hash")).checkpoint()
    placed = []
    for known in range(0, 64, BITS):
        # Bytes for each value of the next bits, then for each of its prefixes.
        # Every shard still open has at most 2**BITS values.
        prefix = F.shiftrightunsigned("hash", 64 - known - BITS)
        slots = (rows.groupBy(prefix.alias("slot")).agg(F.sum("bytes").alias("bytes"))
                 .withColumn("open", F.shiftrightunsigned("slot", BITS)).repartition("open"))
        fits, total = F.lit(None).cast("int"), F.col("bytes")
        for depth in range(BITS, -1 if known == 0 else 0, -1):
            stem = F.shiftrightunsigned("slot", BITS - depth)
            slots = slots.withColumn(f"sum{depth}", F.sum("bytes").over(Window.partitionBy("open", stem)))
            within = F.col(f"sum{depth}") <= limit_bytes
            if known + BITS == 64 and depth == BITS:
                within = F.lit(True)
            fits = F.when(within, F.lit(depth)).otherwise(fits)
            total = F.when(within, F.col(f"sum{depth}")).otherwise(total)
        slots = slots.select("slot", fits.alias("bits"), total.alias("shard_bytes")).checkpoint()
        found = rows.withColumn("slot", prefix).join(slots, "slot")
        name = F.expr(f"lpad(bin(shiftrightunsigned(slot, {BITS} - bits)), bits + {known}, '0')")
        placed.append(found.where("bits IS NOT NULL")
                      .select("doc_id", "bytes", F.concat(F.lit("s"), name).alias("shard"),
                              (F.col("bits") + known).alias("depth"), "shard_bytes"))
        if slots.where("bits IS NULL").isEmpty():
            break
        rows = found.where("bits IS NULL").select("doc_id", "bytes", "hash").checkpoint()
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def write_shards(docs: DataFrame, path: str, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """Write ``docs`` as Parquet with one folder per shard, rows without an id
    included. Returns them as read back, with their shard as the last column: ``shard``,
    or a longer name if ``docs`` has a column of that name."""
    shards = shard_documents(docs, limit_bytes).select("shard").distinct().checkpoint()
    # The bits that even the least split shard has lead to the few that may fit.
    known = shards.agg(F.min(F.length("shard"))).first()[0] or 1
    name, bits = unused_name(docs, "shard"), unused_name(docs, "_bits")
    own, shard = F.col(bits), F.col(name)
    fits = (F.substring(own, 1, known) == F.substring(shard, 1, known)) & own.startswith(shard)
    hashed = docs.withColumn(bits, F.concat(F.lit("s"), F.lpad(F.bin(_hash()), 64, "0")))
    placed = hashed.join(small_side(shards.toDF(name)), fits).drop(bits)
    # Unlike a plain repartition, this deals a large shard out to several tasks.
    placed.hint("rebalance", name).write.partitionBy(name).parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def sharded_documents(shards: DataFrame) -> DataFrame:
    """The columns of :func:`shard_documents`, from what :func:`write_shards` wrote."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = shards.select("doc_id", size.alias("bytes"), F.col(shards.columns[-1]).alias("shard")).checkpoint()
    sizes = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).checkpoint()
    return (rows.join(small_side(sizes), "shard")
            .select("doc_id", "bytes", "shard", (F.length("shard") - 1).alias("depth"), "shard_bytes"))
