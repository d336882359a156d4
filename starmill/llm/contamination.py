"""Benchmark decontamination: test passages found in documents by multi-pattern
search with Wu-Manber's tables over words.

Every run of ``window`` words of a test item is a pattern. For each pair of
neighbouring words a table says how far the search may jump ahead when it ends
on that pair. Only where a pattern may end are the patterns with this last pair
looked up, and the words themselves compared.

The tables are flat arrays over the items' text and take about four times its
size. A large benchmark is searched for in several passes over the documents,
so that a task holds the tables of one block of items.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmill.llm.common import stage, text_function

# UTF-8 text of the items that are searched for in one pass.
BLOCK_BYTES = 16_000_000

# Words are runs of a-z (upper case lowered), 0-9 and everything outside ASCII.
_WORD_BYTES = bytes(b | 0x20 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class Searcher:
    """Wu-Manber's tables for all runs of ``length`` words of some items, each
    an id and its words. No item has fewer words."""

    def __init__(self, length: int, items: list[tuple[str | None, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.items = [item for item, _ in items]
        words = [w for _, own in items for w in own]
        sizes = np.array([len(own) for _, own in items])
        self.ends = np.cumsum(sizes)
        self.text = b" ".join(words)
        self.begin = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=self.begin[1:])
        place = np.arange(len(words)) - np.repeat(self.ends - sizes, sizes)
        left = np.repeat(sizes, sizes) - place

        # A pair ends a pattern unless it stands near the start of its item.
        far = length - self.block
        pairs = np.flatnonzero(left >= self.block)
        keys = np.fromiter((crc32(self._run(i, self.block)) for i in memoryview(pairs)), np.uint64, len(pairs))
        jumps = np.minimum(np.maximum(far - place[pairs], 0), 255)
        nearest_last = np.argsort(-jumps, kind="stable")
        slots = 1 << (2 * len(words)).bit_length()
        shift = np.full(slots, min(far + 1, 255), np.uint8)
        shift[keys[nearest_last] % np.uint64(slots)] = jumps[nearest_last]
        self.shift = shift.tobytes()

        # Patterns in order of their last pair, then of all their words.
        first = np.flatnonzero(left >= length)
        last = keys[np.searchsorted(pairs, first + far)]
        whole = np.fromiter((crc32(self._run(i, length)) for i in memoryview(first)), np.uint64, len(first))
        hashes = last << np.uint64(32) | whole
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first = hashes[order], first[order].astype(np.uint32)

    def _run(self, at: int, length: int) -> bytes:
        """Words of the items from number ``at`` on."""
        return self.text[self.begin[at]:self.begin[at + length] - 1]

    def _items_with(self, run: bytes, key: int) -> set[str | None]:
        """Ids of the items that hold the words ``run``."""
        wanted, hashes = key << 32 | crc32(run), memoryview(self.hashes)
        at, found = bisect_left(hashes, wanted), set()
        while at < len(hashes) and hashes[at] == wanted:
            first = int(self.first[at])
            if self._run(first, self.length) == run:
                found.add(self.items[np.searchsorted(self.ends, first, "right")])
            at += 1
        return found

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """(start, ids of the items) of every occurrence."""
        length, block, shift, known = self.length, self.block, self.shift, {}
        at, end, slots = length, len(words), len(shift)
        while at <= end:
            key = crc32(b" ".join(words[at - block:at]))
            jump = shift[key % slots]
            if jump:
                at += jump
                continue
            run = b" ".join(words[at - length:at])
            if run not in known:
                known[run] = self._items_with(run, key)
            if known[run]:
                yield at - length, known[run]
            at += 1


def searchers(items: list[tuple[str | None, str]], window: int) -> list[Searcher]:
    """Tables for (item id, text) pairs, one for each length of pattern. An
    item with fewer words than ``window`` is a single pattern."""
    by_length, known = defaultdict(list), {}
    for item, text in items:
        if words := [known.setdefault(w, w) for w in words_of(text)]:  # one object for equal words
            by_length[min(window, len(words))].append((item, words))
    return [Searcher(n, own) for n, own in by_length.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, benchmark: DataFrame, name: str, window: int = 13,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name`` that tells where the texts of
    ``benchmark`` (``item_id, text``) occur in the column ``text``.

    Its fields are the text's number of words, the spans of words inside any
    occurrence (end excluded, joined where they meet), and the ids of the items
    found. NULL and empty texts have no words; items without words are left
    out; items that repeat an id count as one. An item without an id counts in
    the spans but can't be named among the items.

    Items are dealt into blocks of about ``block_bytes``, and the documents are
    written between the passes for two blocks. An item is never divided, so its
    text has to fit in a task's memory four times.
    """
    items = (benchmark.where(F.col("text").isNotNull())
             .select(F.col("item_id").cast("string"), "text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = F.lit(None).cast(T.StructType.fromDDL(HITS))
    for b in range(blocks):
        if b:
            docs = stage(docs, "searched-documents")
        own = [(r["item_id"], r["text"]) for r in items.where(block == b).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(searchers(own, window))
        docs = docs.withColumn(name, _finder(sent)(F.struct(F.col("text"), found.alias("before"))))
        found = F.col(name)
    return docs


def _finder(sent):
    """A function from ``text`` and what was found in it before to all that is
    found with the tables sent."""
    def make():
        def find(row):
            words, before = words_of(row["text"]), row["before"] or {"spans": [], "items": []}
            spans, found = [(s["start"], s["end"]) for s in before["spans"]], set(before["items"])
            for tables in sent.value:
                for start, items in tables.find(words):
                    spans.append((start, start + tables.length))
                    found |= items
            return {"n_words": len(words), "items": sorted(found - {None}),
                    "spans": [{"start": s, "end": e} for s, e in merged(spans)]}
        return find

    return text_function(make, HITS)


def n_hit(found: Column) -> Column:
    """Words of the text that lie inside an occurrence."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """True if words of a test item were found and they make up at least one in
    ``one_in`` words of the document."""
    return (n_hit(found) > 0) & (n_hit(found) * one_in >= found["n_words"])
