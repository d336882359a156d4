"""Filters, duplicates and sorts used by the loads and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_range(df: DataFrame, col: str, low: str | None, high: str | None) -> DataFrame:
    """Rows with ``low < col <= high`` in binary text order. A missing bound is
    open; NULL values never pass. Literal bounds reach the scan as pushed filters."""
    c = F.col(col)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c > F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return df.where(cond)


def drop_duplicate_rows(df: DataFrame, *together: str) -> DataFrame:
    """Each distinct row once (NULL equals NULL). With ``together``, rows that are
    equal in these columns end up in one partition, ready to be grouped by them.

    Spark sorts rows to find a maximum of texts, and it would leave out a step
    that merely drops duplicates before one. Moving the rows in between keeps
    it, so duplicates go by hash, in each task, and little is left to sort.
    """
    rows = df.dropDuplicates()
    return rows.repartition(*together) if together else rows


# Rows that one task groups at once where hardly any two belong together.
ROWS_AT_ONCE = 500_000


def parts_for(df: DataFrame) -> int:
    """Number of parts of about ``ROWS_AT_ONCE`` rows that ``df`` makes."""
    return df.count() // ROWS_AT_ONCE + 1


def deal_rows(df: DataFrame, *together: str) -> DataFrame:
    """``df`` in parts of about ``ROWS_AT_ONCE`` rows, those that are equal in
    ``together`` in the same part, ready to be grouped by these columns.

    Spark begins to group rows where it reads them. When most groups are a single
    row that task keeps all it reads, and large files mean large tasks. The rows
    are counted first, so ``df`` should be cheap to read.
    """
    return df.repartition(parts_for(df), *together)


# Rows of a few numbers each up to which a join side is broadcast (about
# 30 MB); longer sides are shuffled.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``limit`` rows. Takes
    staged or checkpointed rows, since it counts them."""
    return F.broadcast(df) if df.count() <= limit else df


# Rows up to which every batch of a load may broadcast a join side.
BATCH_BROADCAST_ROWS = 10_000


def batch_side(df: DataFrame, limit: int = BATCH_BROADCAST_ROWS) -> DataFrame:
    """``df`` kept from being broadcast if it has more than ``limit`` rows. A
    broadcast passes through Spark's driver, and a load in many batches would
    send whole dimensions there again and again. ``df`` should be cheap to count."""
    return df if df.count() <= limit else df.hint("merge")


def sort_by(df: DataFrame, cols: Sequence[str], ascending: Sequence[bool]) -> DataFrame:
    """Global sort with a direction per key: NULLs first ascending, last descending."""
    order = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last()
             for c, a in zip(cols, ascending)]
    return df.orderBy(*order)
