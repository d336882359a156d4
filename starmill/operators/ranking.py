"""Positions and running sums in a sort order, computed without funnelling a
group through one task.

A plain ``row_number()`` over a window sends every row of a partition key to a
single task, and with no partition key it sends the whole table there. Here
the rows are range-partitioned on (group, order) instead, so even a group
holding a third of the table spreads over many tasks. The ranged data is
checkpointed to the shared checkpoint folder, because range boundaries are
sampled and must not change between the counting pass and the numbering
pass. Each task then numbers its rows locally, and a small table of per-task
totals (one row per task and group) turns local numbers into positions and
running sums within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.session import ensure_checkpoint_dir


def _order(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_positions(df: DataFrame, order: Sequence[Column | str], group_cols: Sequence[str] = (),
                   out: str = "position", running: tuple[str, str] | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in the
    given order (names sort ascending with NULLs first; pass Columns such as
    ``F.col("x").desc()`` for other orders). Rows that tie on every order
    column get distinct consecutive positions. With ``running=(value, name)``
    also add ``name``, the running sum of ``value`` up to and including the row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + [_order(c) for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps every partition a contiguous slice of the order.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    part = F.spark_partition_id()
    ranged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn("_part", part)
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
              .checkpoint(eager=True))
    gnames = [f"_g{i}" for i in range(len(group_cols))]
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_start")]
    if running:
        aggs.append(F.sum(running[0]).alias("_s"))
    counts = (ranged.groupBy(F.col("_part").alias("_cpart"),
                             *[F.col(c).alias(g) for c, g in zip(group_cols, gnames)])
              .agg(*aggs))
    before = Window.partitionBy(*gnames).orderBy("_cpart").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if running:
        counts = counts.withColumn("_soffset", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    cond = [F.col("_part") == F.col("_cpart")] + [
        F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, gnames)]
    joined = ranged.join(counts, cond, "inner")
    cols = [F.col(c) for c in df.columns]
    cols.append((F.col("_offset") + (F.col("_idx") - F.col("_start")) + F.lit(1)).alias(out))
    if running:
        local = Window.partitionBy("_part", *group_cols).orderBy("_idx").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        cols.append((F.col("_soffset") + F.sum(running[0]).over(local)).alias(running[1]))
    return joined.select(*cols)
