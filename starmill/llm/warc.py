"""WARC archives with random access.

A crawl is often delivered as one gzip stream per file, which can only be read
from its start. The normaliser inflates such a stream once, writes every record
as a gzip member of its own, and lists the members' places in an index beside
the archive. Pages whose payload repeats are archived once, with revisit
records that refer to the page that holds it.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.common import map_rows, one_task_each, stage
from starmill.llm.files import create, open_file
from starmill.operators.transforms import small_side
from starmill.session import ensure_checkpoint_dir, run_dir

# Bytes of records, before compression, after which an archive is closed.
ARCHIVE_BYTES = 256_000_000
LEVEL = 3
COPIED = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2020-01-01T00:00:00Z"

ARCHIVES = "path string, index string, records long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_repeats(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: of pages with equal payloads,
    all refer to the one with the largest id, which itself has a NULL."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    repeated = (rows.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("digest", "last").checkpoint())
    other = ~F.col("page_id").eqNullSafe(F.col("last"))
    return (rows.join(small_side(repeated), "digest", "left")
            .select("page_id", "url", "payload", "digest", F.when(other, F.col("last")).alias("refers_to")))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str = DATE) -> bytes:
    """One WARC record; a revisit has the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode()}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_streams(rows: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of :func:`with_repeats` as archives that are one gzip
    stream each. Returns their ``path``."""
    listed = pa.schema([("path", pa.string())])

    def write(batches):
        out = None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    (path, out), size = create(folder, ".warc.gz"), 0
                    packer = zlib.compressobj(LEVEL, wbits=31)
                data = record(*row)
                out.write(packer.compress(data))
                size += len(data)
                if size >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": path}], listed)
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path}], listed)

    return stage(rows.mapInArrow(write, "path string"), "warc-streams")


def _head(stream) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it stands and as fields; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:-1])
    return b"".join(lines), {k.strip().lower(): v.strip() for k, _, v in fields}


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (``path``) with every record as its own gzip member.

    Takes archives that are one gzip stream as well as ones of several members,
    reads each once and holds a part of a record at a time. The index has a
    line with offset, length and record id for every record. Returns ``path,
    index, records``.
    """
    def make():
        def step(batch):
            for path in batch["path"]:
                target, out = create(folder, ".warc.gz")
                index, at = [], 0
                with open_file(path) as source, gzip.GzipFile(fileobj=source) as stream, out:
                    while head := _head(stream):
                        packer, start = zlib.compressobj(LEVEL, wbits=31), at
                        at += out.write(packer.compress(head[0]))
                        left = int(head[1]["content-length"])
                        while left:
                            part = stream.read(min(left, COPIED))
                            if not part:
                                raise EOFError(f"{path} ends within a record")
                            left -= len(part)
                            at += out.write(packer.compress(part))
                        at += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        index.append(f"{start}\t{at - start}\t{head[1].get('warc-record-id', '')}\n")
                beside, out = create(folder, ".idx")
                with out:
                    out.write("".join(index).encode())
                yield target, beside, len(index)
        return step
    return stage(map_rows(one_task_each(archives), make, ARCHIVES), "warc-archives")


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record at a place named by an index: its fields, those of its HTTP
    header, and its payload."""
    file.seek(offset)
    data = zlib.decompress(file.read(length), wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    parse = lambda text: {k.lower(): v for k, _, v in (x.partition(": ") for x in text.decode().split("\r\n")[1:])}
    fields = parse(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, parse(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their indexes. Size
    and digest are those of the full payload; a revisit gives them itself."""
    def make():
        def step(batch):
            for path, index in zip(batch["path"], batch["index"]):
                with open_file(index) as f:
                    places = [line.split(b"\t") for line in f.read().splitlines()]
                with open_file(path) as f:
                    for offset, length, _ in places:
                        fields, http, payload = read_record(f, int(offset), int(length))
                        refers_to = _number(fields.get("warc-refers-to"))
                        whole = fields["warc-type"] == "response"
                        digest = (b32encode(hashlib.sha1(payload).digest()).decode() if whole
                                  else fields["warc-payload-digest"].removeprefix("sha1:"))
                        yield (_number(fields["warc-record-id"]), len(payload) if whole else int(http["content-length"]),
                               digest, fields["warc-type"], refers_to)
        return step
    return map_rows(one_task_each(archives), make, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) in ``folder``, by default a new
    one in the shared folder. Returns the list of archives.

    A NULL html is an empty payload, a NULL url leaves the target out. Rows
    that repeat the page with the largest id of a payload are responses too.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    folder = folder or run_dir(pages.sparkSession, "warc")
    streams = write_streams(with_repeats(pages), f"{folder}/streams", archive_bytes)
    return normalise(streams, f"{folder}/archives")
