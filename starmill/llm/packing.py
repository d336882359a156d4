"""Best-fit packing of documents into training sequences by minimum bin slack.

A sequence's contents depend only on the lengths put in it, and there are at
most as many different lengths as a sequence has tokens. So the packing is
planned on the histogram of lengths: subset sums over the available lengths,
kept as a bit set, give the fullest feasible combination, which is used as
often as its lengths last. Each such step uses up at least one length, which
bounds the plan's size whatever the size of the corpus. Spark then deals the
pieces into the planned places by their number among pieces of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.common import map_rows, stage
from starmill.llm.tokens import shared_encoder

# Pieces numbered in one task; a more frequent length is split.
NUMBERED_TOGETHER = 20_000
# The same in tokens, for pieces that carry their ids.
TOKENS_TOGETHER = 2_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """The token ids of every document and ``end_id``, cut into pieces of
    ``capacity`` tokens if there are more; the last piece may be shorter.

    ``definition`` is the tokenizer file's text. A NULL or empty text has only
    the end id. ``ids`` holds the piece's little-endian unsigned 32-bit ids,
    ``ids_crc32`` their checksum. Rows that repeat a document are packed as
    often as they occur. Without ``with_ids`` the ids are dropped.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def make():
        encoder = shared_encoder(sent.value)

        def step(batch):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), width):
                    part = ids[at:at + width]
                    yield (doc_id, at // width, at // 4, len(part) // 4, zlib.crc32(part),
                           part if with_ids else None)
        return step

    out = map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, PIECES)
    return out if with_ids else out.drop("ids")


def fullest(room: int, available: list[tuple[int, int]], long_first: bool) -> list[int]:
    """The lengths, at most as often as available, with the greatest sum up to
    ``room``. ``available`` has (length, count) with the longest first. Of
    equally full combinations, ``long_first`` takes the longest lengths one by one;
    without it, lengths are added from the longest on until the room can be
    filled, which spares the short ones."""
    mask, sums, steps = (1 << room + 1) - 1, 1, []
    for length, count in reversed(available) if long_first else available:
        if length > room:
            continue
        most = min(count, room // length)
        steps.append((length, most, sums))
        part = 1
        while most:  # 1, 2, 4, ... and the rest make up any number of pieces
            part = min(part, most)
            sums |= sums << part * length & mask
            most -= part
            part *= 2
        if not long_first and sums >> room:
            break
    best, chosen = sums.bit_length() - 1, []
    for length, most, before in reversed(steps):
        tries = range(min(most, best // length), -1, -1) if long_first else range(most + 1)
        n = next(n for n in tries if best >= n * length and before >> best - n * length & 1)
        chosen += [length] * n
        best -= n * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int,
              long_first: bool) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """The number of bins, and places for ``counts[length]`` pieces of each
    length, as rows of (length, first number, uses per bin, first bin, offset in
    the bin). Every bin starts with the longest piece left."""
    left = dict(sorted(counts.items(), reverse=True))
    taken = dict.fromkeys(left, 0)
    bins, plan = 0, []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, [x for x in left.items() if x[1]], long_first)]
        left[longest] += 1
        uses = {x: chosen.count(x) for x in sorted(set(chosen), reverse=True)}
        times = min(left[x] // n for x, n in uses.items())
        offset = 0
        for length, n in uses.items():
            plan.append((length, taken[length], n, bins, offset))
            taken[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        bins += times
    return bins, plan


def numbered(pieces: DataFrame, histogram: DataFrame, together: int = NUMBERED_TOGETHER) -> DataFrame:
    """Add ``number``, from 0 without gaps among pieces of one length. A length
    with many pieces is dealt into groups that are numbered on their own and
    then moved up by the sizes of the groups before."""
    size = F.col("count") / together
    if "ids" in pieces.columns:
        size = F.greatest(size, F.col("count") * F.col("length") / TOKENS_TOGETHER)
    groups = histogram.select("length", F.ceil(size).alias("groups"))
    keys = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    dealt = (pieces.join(F.broadcast(groups), "length")
             .withColumn("group", F.pmod(F.xxhash64(*keys), F.col("groups"))).drop("groups"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*keys))
    return (dealt.withColumn("number", within - 1).join(firsts, ["length", "group"])
            .withColumn("number", F.col("number") + F.col("first")).drop("group", "first"))


def pack(pieces: DataFrame, capacity: int = 2048, together: int = NUMBERED_TOGETHER) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for every piece, such that
    no sequence holds more than ``capacity`` tokens and each is filled without
    gaps from 0. ``pieces`` has the columns of :func:`token_pieces`, is read
    twice, and has lengths from 1 to ``capacity``."""
    histogram = pieces.groupBy("length").count().checkpoint()  # at most ``capacity`` rows
    counts = {r["length"]: r["count"] for r in histogram.collect()}
    # Neither preference is always better, and planning is cheap.
    _, plan = min(plan_bins(counts, capacity, long_first) for long_first in (False, True))
    plan.sort()
    sent = pieces.sparkSession.sparkContext.broadcast(np.array(plan, np.int64).reshape(-1, 5).T)

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, first, uses, first_bin, offset = sent.value
        size, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, numbers))
        at = np.searchsorted((length << 48) + first, (size << 48) + number, "right") - 1
        turn = number - first[at]
        return pa.StructArray.from_arrays(
            [pa.array(first_bin[at] + turn // uses[at]), pa.array(offset[at] + turn % uses[at] * size)],
            ["sequence_id", "offset"])

    # Only the two numbers go through Python, not the pieces' token ids.
    found = F.arrow_udf(place, "sequence_id long, offset long")("length", "number")
    return (numbered(pieces, histogram, together).withColumn("place", found)
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """The pieces of all documents with their places in the training sequences.
    Without ``with_ids`` the token ids are dropped and only the places remain."""
    return pack(stage(token_pieces(docs, definition, capacity, end_id, with_ids), "pieces"), capacity)
