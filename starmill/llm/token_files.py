"""Token files with random access: directly addressable codes.

An id is cut into chunks of 8 bits. The first level holds the lowest chunk of
every id; a bitmap marks the ids that go on, and their next chunks form the
second level, and so on. Frequent ids are small and take one byte and one bit.
A directory of the bitmap's running counts says where an id's next chunk lies,
so any token is read without decoding those before it.

A file is: 8 bytes ``TOKDAC01``; the number of documents, tokens and levels;
per document its id, whether it has one, and its first token; then per level
its number of chunks, the chunks, the bitmap and the directory. Numbers are
little-endian, of 64 bits.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.common import map_rows, one_task_each, stage
from starmill.llm.files import create, open_file
from starmill.llm.tokens import shared_encoder
from starmill.session import run_dir

MAGIC = b"TOKDAC01"
# Ids between two entries of a directory.
STEP = 512
# Tokens after which a file is closed, at the end of a document.
FILE_TOKENS = 8_000_000

FILE_LIST = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())])


def pack_ids(ids: np.ndarray) -> bytes:
    """The levels of a file for unsigned 32-bit ``ids``."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        counts = np.add.reduceat(more, np.arange(0, len(rest), STEP), dtype=np.int64) if len(rest) else np.empty(0, np.int64)
        out += [np.int64(len(rest)).tobytes(), (rest & 255).astype(np.uint8).tobytes(),
                np.packbits(more, bitorder="little").tobytes(), (np.cumsum(counts) - counts).tobytes()]
        if not more.any():
            return b"".join(out)
        rest = rest[more] >> 8


class TokenFile:
    """A token file's bytes, read at any place."""

    def __init__(self, data):
        self.data = data
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        docs, self.tokens, levels = (int(x) for x in np.frombuffer(data, "<i8", 3, 8))
        at = 32
        ids = np.frombuffer(data, "<i8", docs, at)
        has_id = np.frombuffer(data, np.uint8, docs, at + 8 * docs)
        self.doc_ids = [int(i) if h else None for i, h in zip(ids, has_id)]
        at += 9 * docs
        self.starts = np.append(np.frombuffer(data, "<i8", docs, at), self.tokens)
        at += 8 * docs
        self.levels = []
        for _ in range(levels):
            n = int(np.frombuffer(data, "<i8", 1, at)[0])
            bits, blocks = (n + 7) // 8, (n + STEP - 1) // STEP
            self.levels.append((np.frombuffer(data, np.uint8, n, at + 8),
                                np.frombuffer(data, np.uint8, bits, at + 8 + n),
                                np.frombuffer(data, "<i8", blocks, at + 8 + n + bits)))
            at += 8 + n + bits + 8 * blocks

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids of the tokens from ``start`` up to ``end``."""
        out = np.zeros(end - start, np.uint32)
        places = np.arange(end - start)
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            if start == end:
                break
            out[places] |= chunks[start:end].astype(np.uint32) << (8 * level)
            # The bits from the last directory entry on give both the place of
            # the first next chunk and the ids that have one.
            base = start // STEP * STEP
            bits = np.unpackbits(bitmap[base // 8:(end + 7) // 8], count=end - base, bitorder="little")
            places = places[bits[start - base:].astype(bool)]
            start = int(directory[base // STEP]) + int(bits[:start - base].sum())
            end = start + len(places)
        return out

    def document(self, i: int) -> np.ndarray:
        return self.read(int(self.starts[i]), int(self.starts[i + 1]))


def file_bytes(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """A file of documents given by their ids and their tokens' ids."""
    lengths = np.array([len(t) // 4 for t in texts], np.int64)
    levels = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
    top = int(max((np.frombuffer(t, "<u4").max() for t in texts if t), default=0))
    count = max(1, (top.bit_length() + 7) // 8)
    return b"".join([
        MAGIC, np.array([len(texts), lengths.sum(), count], "<i8").tobytes(),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
        (np.cumsum(lengths) - lengths).tobytes(), levels])


def write_token_files(docs: DataFrame, definition: str, end_id: int = 2, folder: str | None = None,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id, text``) and an end id each,
    in ascending order of ``doc_id`` (rows without one first).

    A NULL or empty text has only the end id; repeated rows are all written.
    Files go to ``folder``, by default a new one in the shared folder. Returns
    the list of files: ``path, start, n_tokens``, where ``start`` counts the
    tokens in the files before.
    """
    folder = folder or run_dir(docs.sparkSession, "tokens")
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encoder, part, number = shared_encoder(sent.value), TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def close():
            path, out = create(folder, ".tok")
            with out:
                out.write(file_bytes(ids, texts))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "path": path, "n_tokens": size}], FILE_LIST)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= file_tokens:
                    yield close()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = stage(ordered.mapInArrow(write, "part int, number int, path string, n_tokens long"), "token-files")
    # One row per file, so a single task can number them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    def make():
        def step(batch):
            for path, first in zip(batch["path"], batch["start"]):
                with open_file(path) as f:
                    data = TokenFile(f.read_buffer())
                for i, doc_id in enumerate(data.doc_ids):
                    ids = data.document(i)
                    yield doc_id, first + int(data.starts[i]), len(ids), zlib.crc32(ids.astype("<u4").tobytes())
        return step
    return map_rows(one_task_each(files), make, "doc_id long, start long, n_tokens long, ids_crc32 long")
