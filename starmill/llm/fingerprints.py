"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of a few characters, the sequence of phrases into
longer phrases, and so on until one is left. Where to cut is decided by
deterministic coin tossing: neighbours are compared until each place has one
of eight labels, and a phrase begins where the label is highest. So the cuts
depend on the few characters around them only, and equal passages get equal
phrases inside, wherever they stand.

A phrase's name is a hash of what it consists of. The name of the last phrase
tells equal texts; samples of the names on two lower levels tell how much two
texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.words import in_parts
from starmill.session import ensure_checkpoint_dir

# Names sampled on a level, of which a fingerprint keeps one byte each.
SAMPLED = 64
# Levels sampled: phrases of about 9 and 27 bytes. Texts with fewer phrases than
# ENOUGH on the upper level are compared on the lower one.
LOWER, UPPER, ENOUGH = 2, 3, 16
# Text that one task sorts and reads.
BLOCK_BYTES = 16_000_000

_RANDOM = np.random.default_rng(11)
_ODD = lambda n, kind: _RANDOM.integers(0, np.iinfo(kind).max, n, kind) | kind(1)
_BYTE, _PLACE = _ODD(256, np.uint64), _ODD(64, np.uint64)
_TIMES, _PLUS = _ODD(SAMPLED, np.uint32), _ODD(SAMPLED, np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _label_table() -> np.ndarray:
    """For a byte and the byte before it (as ``256 * own + before``): twice the
    number of the lowest bit in which they differ, plus the own bit there."""
    own, before = np.divmod(np.arange(65536), 256)
    differ = np.where(own == before, 1, own ^ before)
    bit = np.log2(differ & -differ).astype(int)
    return (2 * bit + (own >> bit & 1)).astype(np.uint8)


_LABEL = _label_table()


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One of eight labels per symbol, different from its neighbours' labels.
    ``first`` lists where texts begin; neighbours within a text differ."""
    if symbols.dtype != np.uint8:
        before = np.empty_like(symbols)
        before[1:] = symbols[:-1]
        before[first] = symbols[first] ^ np.uint64(1)
        differ = symbols ^ before
        lowest = differ & (~differ + np.uint64(1))
        symbols = np.bitwise_count(lowest - np.uint64(1)) << 1 | ((symbols & lowest) != 0)
    for _ in range(2):
        pair = symbols.astype(np.uint16) << 8
        pair[1:] |= symbols[:-1]
        pair[first] = (symbols[first].astype(np.uint16) << 8) | (symbols[first] ^ 1)
        symbols = _LABEL[pair]
    return symbols


def phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of some texts, and where each text begins among
    them. ``symbols`` are bytes or names, ``first`` where each text begins."""
    new = np.empty(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    runs = np.flatnonzero(new)  # equal neighbours count as one symbol
    lengths = np.diff(runs, append=len(symbols))
    symbols, first = symbols[runs], np.searchsorted(runs, first)
    label = _labels(symbols, first)
    begins = np.zeros(len(symbols), bool)
    begins[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    begins[first[1:] - 1] = False  # the last symbol of a text has no right neighbour
    begins[first] = True
    at = np.flatnonzero(begins)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    named = _BYTE[symbols] if symbols.dtype == np.uint8 else symbols * _BYTE[0]
    if len(runs) != len(new):
        named = named ^ (lengths.astype(np.uint64) - np.uint64(1)) * _BYTE[1]
    named ^= named >> np.uint64(31)
    names = np.add.reduceat(named * _PLACE[place & 63], at)
    names = (names ^ names >> np.uint64(32)) * _MIX
    return names ^ names >> np.uint64(29), np.searchsorted(at, first)


def _sampled(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least name of each text under each of 64 orders, one byte of it."""
    short, out = (names >> np.uint64(32)).astype(np.uint32), np.empty((len(first), SAMPLED), np.uint8)
    for i, (times, plus) in enumerate(zip(_TIMES, _PLUS)):
        least = np.minimum.reduceat(short * times + plus, first)
        out[:, i] = (least * np.uint32(0x85EBCA6B)) >> np.uint32(24)
    return out


def fingerprints(texts: list[bytes]) -> list[str]:
    """A fingerprint in hexadecimal digits for each UTF-8 text: the name of the
    whole (8 bytes), its number of upper phrases (4) and both samples. That of
    an empty text is all zeros."""
    some = [i for i, t in enumerate(texts) if t]
    out = ["0" * 2 * (12 + 2 * SAMPLED)] * len(texts)
    if not some:
        return out
    symbols = np.frombuffer(b"".join(texts[i] for i in some), np.uint8)
    first = np.cumsum([0] + [len(texts[i]) for i in some[:-1]])
    samples = []
    for level in range(1, UPPER + 1):
        symbols, first = phrases(symbols, first)
        if level in (LOWER, UPPER):
            samples.append(_sampled(symbols, first))
    count = np.diff(first, append=len(symbols))
    whole, left, size = np.empty(len(some), np.uint64), np.arange(len(some)), count
    while True:
        done = size == 1
        whole[left[done]] = symbols[first[done]]
        if done.all():
            break
        symbols, left, size = symbols[np.repeat(~done, size)], left[~done], size[~done]
        symbols, first = phrases(symbols, np.cumsum(size) - size)
        size = np.diff(first, append=len(symbols))
    for i, *parts in zip(some, whole.astype(">u8"), count.astype(">u4"), *samples):
        out[i] = b"".join(p.tobytes() for p in parts).hex()
    return out


def likeness(one: str, other: str) -> float:
    """About what share of their phrases two texts have in common, from their
    fingerprints: 1 for equal texts, 0 for an empty and another one."""
    if one[:16] == other[:16]:
        return 1.0
    a, b = bytes.fromhex(one), bytes.fromhex(other)
    if not any(a) or not any(b):
        return 0.0
    few = min(int.from_bytes(x[8:12], "big") for x in (a, b)) < ENOUGH
    at = 12 if few else 12 + SAMPLED
    same = sum(x == y for x, y in zip(a[at:at + SAMPLED], b[at:at + SAMPLED])) / SAMPLED
    alike = max(0.0, (same - 1 / 256) / (1 - 1 / 256))  # a byte is also equal by chance
    return 2 * alike / (1 + alike)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = in_parts([pa.RecordBatch.from_arrays([batch], ["text"])])
            yield pa.array([f for p in parts for f in fingerprints(
                [t or b"" for t in p.column("text").cast(pa.binary()).to_pylist()])], pa.string())
    return F.arrow_udf(run, "string")(text)


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of
    the text ``following`` it."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def in_order(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``block, ahead, doc_id, text`` of all documents, in blocks of neighbouring
    ids. Each block also has the first document of the next one, marked as
    ``ahead``, and the last block has the very first. So a task that reads a block
    in order sees every document's successor, and texts are shuffled once. Rows
    without an id follow in an order set by their texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    number = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), number.alias("number"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = rows.select("number").repartitionByRange(size // block_bytes + 1, "number")
    firsts = dealt.groupBy(F.spark_partition_id()).agg(F.min("number").alias("first")).collect()
    firsts = np.array(sorted(r["first"] for r in firsts), np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(firsts)

    def places(numbers: pa.Array) -> pa.Array:
        numbers = numbers.to_numpy()
        block = np.searchsorted(sent.value, numbers, "right") - 1
        leads = sent.value[block] == numbers
        before = np.where(block == 0, len(sent.value) - 1, block - 1)
        return pa.array([[(b, False), (p, True)] if lead else [(b, False)]
                         for b, p, lead in zip(block.tolist(), before.tolist(), leads)],
                        pa.list_(pa.struct([("block", pa.int32()), ("ahead", pa.bool_())])))

    place = F.explode(F.arrow_udf(places, "array<struct<block:int,ahead:boolean>>")("number"))
    placed = rows.withColumn("place", place).select("place.*", "number", "doc_id", "text")
    return (placed.repartitionById(len(firsts) or 1, "block").sortWithinPartitions("block", "ahead", "number", "text")
            .drop("number"))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Fingerprints of all documents (``doc_id, text``) and of edited copies, to see
    how well likeness tells an edited text from another one.

    A copy's last quarter is replaced by the beginning of the next document's
    text, in order of id; the first follows the last. Returns a row for every
    row of ``docs``, with the number of characters (0 for NULL) and the
    likeness of the document's fingerprint to its copy's and to the next one's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, whose successor is yet to come
        for part in in_parts(batches):
            rows = list(zip(*(c.to_pylist() for c in part.columns)))
            prints = fingerprints([r[3].encode("utf-8", "replace") for r in rows])
            rows = ([last] if last else []) + [(*r, p) for r, p in zip(rows, prints)]
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
            copies = [_edited(a[3], b[3]).encode("utf-8", "replace") for a, b in pairs]
            out = [(a[2], len(a[3]), hashlib.sha256(copy).hexdigest(), a[4], edited, likeness(a[4], edited), likeness(a[4], b[4]))
                   for (a, b), copy, edited in zip(pairs, copies, fingerprints(copies))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [f.split()[0] for f in COMPARED.split(", ")])

    return in_order(docs, block_bytes).mapInArrow(run, COMPARED)
