"""The extraction bookmark: a batch high-water mark over a text column.

This is a load bookmark, not a streaming event-time watermark: rows whose
``Date_ID`` is at or below it are never extracted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.schema import WATERMARK_SCHEMA


def high_watermark(df: DataFrame, col: str = "Date_ID") -> DataFrame:
    """One row, ``max_date``: the greatest non-NULL value in binary text order
    (NULL when there is none)."""
    return df.agg(F.max(col).alias("max_date"))


def capture(df: DataFrame, col: str = "Date_ID") -> str | None:
    """The greatest value as a Python string, read once so it is fixed for the job."""
    return high_watermark(df, col).first()[0]


def bookmark_value(state: DataFrame | None) -> str | None:
    """Greatest non-NULL ``last_load`` of a bookmark table, or None."""
    if state is None:
        return None
    return state.agg(F.max("last_load")).first()[0]


def next_state_value(old: str | None, new: str | None) -> str | None:
    if old is None:
        return new
    if new is None:
        return old
    return max(old, new, key=lambda s: s.encode("utf-8"))


def state_frame(spark, value: str | None) -> DataFrame:
    return spark.createDataFrame([(value,)], WATERMARK_SCHEMA)
