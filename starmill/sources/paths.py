"""File-system checks through Hadoop's FileSystem, so any Spark path works
(local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed (``_SUCCESS`` exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly in ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (failing if it exists)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in one step: readers see all of it or no file.
    Fails if ``path`` exists."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    (source, fs), (target, _) = _fs(spark, draft), _fs(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
