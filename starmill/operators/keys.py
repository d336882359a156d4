"""Surrogate keys: the first free key and dense assignment of new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.ranking import with_positions


def next_key(dim: DataFrame, sk: str) -> DataFrame:
    """One row: the greatest key plus 1, or 1 for an empty table."""
    return dim.agg((F.coalesce(F.max(sk), F.lit(0)) + 1).cast("long").alias("next_key"))


def max_key(dim: DataFrame | None, sk: str) -> int:
    """Greatest key as a Python integer, 0 for a missing or empty table."""
    if dim is None:
        return 0
    v = dim.agg(F.max(sk)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(df: DataFrame, business_key: str, sk: str, start: int,
                num_partitions: int | None = None) -> DataFrame:
    """Give each row of ``df`` (one per distinct business key) the key
    ``start + i`` where ``i`` is its 0-based position in ascending binary order
    of ``business_key``. The result does not depend on partitioning."""
    ranked = with_positions(df, [business_key], out="_pos", num_partitions=num_partitions)
    return ranked.withColumn(sk, (F.col("_pos") + F.lit(start - 1)).cast("long")).drop("_pos")
