"""Type-1 slowly changing dimensions with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import model_category
from starmill.operators.keys import assign_keys, max_key
from starmill.operators.transforms import batch_side, drop_duplicate_rows
from starmill.schema import DimensionSpec
from starmill.session import ensure_checkpoint_dir


def latest_rows(batch: DataFrame, spec: DimensionSpec, order_col: str = "Date_ID") -> DataFrame:
    """Each non-NULL business ID with the attribute, and the ``order_col``, of its
    row with the greatest ``order_col``, then the greatest attribute (NULL
    lowest), which is the order of structs. What Spark has to sort is a member's
    names by day, however many rows it has."""
    bk, order = spec.business_key, [order_col, spec.attribute]
    names = drop_duplicate_rows(batch.where(F.col(bk).isNotNull()).select(bk, *order), bk)
    return names.groupBy(bk).agg(F.max(F.struct(*order)).alias("_latest")).select(bk, "_latest.*")


def batch_members(batch: DataFrame, spec: DimensionSpec, order_col: str = "Date_ID") -> DataFrame:
    """One row per distinct non-NULL business ID of the batch, with its
    attribute: the latest one, or what follows from the ID."""
    bk = spec.business_key
    if spec.attribute_rule == "latest" and spec.attribute is not None:
        return latest_rows(batch, spec, order_col).drop(order_col)
    ids = batch.where(F.col(bk).isNotNull()).select(bk).distinct()
    return ids if spec.attribute is None else ids.withColumn(spec.attribute, model_category(bk))


def scd1_dimension(batch: DataFrame, current: DataFrame | None, spec: DimensionSpec,
                   num_partitions: int | None = None, overwrite: bool = True) -> DataFrame:
    """The whole new dimension after a type-1 load of ``batch``.

    Every current row stays with its key, repeated IDs and NULL IDs included;
    a row whose ID is a batch member takes the member's attribute, even a NULL
    one. Members not yet in the dimension get keys ``M+1, M+2, …`` in ascending
    ID order, where ``M`` is the greatest current key (0 when there is none).
    Without ``overwrite`` known members keep their attributes, for batches older
    than what the dimension holds.
    """
    bk, sk, attr = spec.business_key, spec.surrogate_key, spec.attribute
    ensure_checkpoint_dir(batch.sparkSession)
    members = batch_members(batch, spec).checkpoint()  # read for the update and for the new keys
    if current is None:
        current = batch.sparkSession.createDataFrame([], spec.schema)
    current = current.select(*spec.columns)
    if attr is None or not overwrite:
        updated = current
    else:
        m = members.select(F.col(bk).alias("_m_id"), F.col(attr).alias("_m_attr"),
                           F.lit(True).alias("_hit"))
        updated = current.join(batch_side(m), F.col(bk) == F.col("_m_id"), "left").select(
            bk, F.when(F.col("_hit"), F.col("_m_attr")).otherwise(F.col(attr)).alias(attr), sk)
    known = current.select(F.col(bk).alias("_k_id")).where(F.col("_k_id").isNotNull())
    new = members.join(batch_side(known), F.col(bk) == F.col("_k_id"), "left_anti")
    keyed = assign_keys(new, bk, sk, max_key(current, sk) + 1, num_partitions=num_partitions)
    return updated.unionByName(keyed.select(*spec.columns))


def changed_attributes(batch: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current rows whose ID is a batch member and whose stored attribute
    differs from the member's (NULL-safe): what a type-1 load overwrites."""
    bk, sk, attr = spec.business_key, spec.surrogate_key, spec.attribute
    m = batch_members(batch, spec).select(F.col(bk).alias("_m_id"), F.col(attr).alias("new_name"))
    return (current.join(m, F.col(bk) == F.col("_m_id"), "inner")
            .where(~F.col(attr).eqNullSafe(F.col("new_name")))
            .select(bk, sk, F.col(attr).alias("old_name"), "new_name"))
