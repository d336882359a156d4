"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch that fails after writing is replayed with the same batch id,
so each write below is keyed by the batch id and overwrites, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.sources import paths


class EpochTable:
    """A result table rewritten whole by each micro-batch (for complete-mode
    aggregates). Batch ``n`` goes to ``<root>/e<n>``; readers take the latest
    committed batch, so they never see a half-written result."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/e{batch_id:012d}")

    def latest_path(self, before: int | None = None) -> str | None:
        """The latest committed batch, or the latest one before batch ``before``."""
        done = [d for d in paths.child_dirs(self.spark, self.root)
                if d.startswith("e") and (before is None or int(d[1:]) < before)
                and paths.is_committed(self.spark, f"{self.root}/{d}")]
        return f"{self.root}/{max(done)}" if done else None

    def read(self, before: int | None = None) -> DataFrame | None:
        p = self.latest_path(before)
        return self.spark.read.parquet(p) if p else None


def batch_partition(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows in an append-only table."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
