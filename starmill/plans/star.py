"""Loading the star: four type-1 dimensions and the fact table.

A :class:`Star` is one folder holding the bronze batches, the silver dataset
and the gold layer (versioned dimension and bookmark tables, and the fact
table partitioned by date-key bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.functions import ratio
from starmill.operators.dimension import scd1_dimension
from starmill.operators.lookup import attribute_by_key, star_lookup
from starmill.operators.merge import BUCKET_WIDTH, PartitionedTable
from starmill.plans import extract as X
from starmill.plans.silver import replace_silver
from starmill.sources.tables import TableStore


class Star:
    """Locations of one star schema and its staging areas. With a
    ``catalog_schema`` the gold tables can be queried as
    ``<catalog_schema>.<table>``, always with their current content."""

    def __init__(self, spark: SparkSession, root: str, catalog_schema: str | None = None,
                 date_bucket_width: int = BUCKET_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gold = TableStore(spark, f"{self.root}/gold", catalog_schema)
        self.fact = PartitionedTable(spark, f"{self.root}/gold/factsales", S.FACT_SCHEMA,
                                     "date_bucket", "dim_date_key", date_bucket_width,
                                     catalog_schema and f"{catalog_schema}.factsales")
        self.bronze_root = f"{self.root}/bronze"
        self.refined = TableStore(spark, f"{self.root}/refined")

    def dimension(self, spec: S.DimensionSpec) -> DataFrame | None:
        return self.gold.read(spec.name, spec.schema)

    def bookmark(self) -> str | None:
        return X.read_watermark(self.gold)


def load_dimension(star: Star, batch: DataFrame, spec: S.DimensionSpec, overwrite: bool = True) -> DataFrame:
    """Type-1 load of one dimension from a silver batch; the new version is
    written to gold (created on the first run) and returned as stored.
    Without ``overwrite`` only new members are added."""
    new = scd1_dimension(batch, star.dimension(spec), spec, overwrite=overwrite)
    star.gold.write(spec.name, new)
    return star.dimension(spec)


def fact_rows(batch: DataFrame, dims: Sequence[tuple[S.DimensionSpec, DataFrame]]) -> DataFrame:
    """Fact rows of a silver batch at the four-key grain.

    Rows are first summed per combination of business IDs (map-side partial
    aggregation shrinks a hot branch before any shuffle), the IDs are swapped
    for keys, and the sums are summed again per key combination because
    several IDs can share a key (NULL or unmatched IDs all get NULL).
    Sums skip NULLs; ``RevPerUnit`` is recomputed from the sums.
    """
    ids = [spec.business_key for spec, _ in dims]
    pre = batch.groupBy(*ids).agg(F.sum("Revenue").alias("Revenue"),
                                  F.sum("Units_Sold").alias("Units_Sold"))
    keyed = star_lookup(pre, dims, ["Revenue", "Units_Sold"], in_batches=True)
    keys = [spec.surrogate_key for spec, _ in dims]
    summed = keyed.groupBy(*keys).agg(F.sum("Revenue").cast("long").alias("Revenue"),
                                      F.sum("Units_Sold").cast("long").alias("Units_Sold"))
    return summed.select("Revenue", "Units_Sold",
                         ratio("Revenue", "Units_Sold").alias("RevPerUnit"), *keys)


def load_fact(star: Star, batch: DataFrame, duplicates: str = "sum") -> DataFrame:
    """Merge a silver batch into the fact table on the four keys, using the
    current dimensions; matched rows take the batch's measures.

    ``duplicates="sum"`` first sums batch rows that share a key combination
    (the fact grain), so the merge is always unambiguous. ``"error"`` keeps
    batch rows as they are and refuses the merge when several of them would
    update the same fact row.
    """
    dims = [(spec, star.dimension(spec)) for spec in S.DIMENSIONS]
    if duplicates == "sum":
        rows, strict = fact_rows(batch, dims), False
    elif duplicates == "error":
        keyed = star_lookup(batch, dims, ["Revenue", "Units_Sold"])
        rows = keyed.select("Revenue", "Units_Sold", ratio("Revenue", "Units_Sold").alias("RevPerUnit"),
                            *S.FACT_KEYS)
        strict = True
    else:
        raise ValueError("duplicates must be 'sum' or 'error'")
    star.fact.merge(rows, S.FACT_KEYS, strict=strict)
    return star.fact.read()


def for_each_dimension(step: Callable[[S.DimensionSpec], object]) -> list:
    """The results of ``step`` for the four dimensions. They are independent,
    so their Spark jobs are submitted concurrently and share the cluster."""
    with ThreadPoolExecutor(max_workers=len(S.DIMENSIONS)) as pool:
        return list(pool.map(step, S.DIMENSIONS))


def load_dimensions(star: Star, silver: DataFrame, overwrite: bool = True) -> None:
    """Load the four dimensions from one silver batch."""
    for_each_dimension(lambda spec: load_dimension(star, silver, spec, overwrite))


def load_batch(star: Star, silver: DataFrame) -> DataFrame:
    """Dimensions first, then the fact, for one silver batch."""
    load_dimensions(star, silver)
    return load_fact(star, silver)


def incremental_star_load(spark: SparkSession, landing: DataFrame, star: Star,
                          upper: str | None = None, upper_is_present: bool = False) -> DataFrame:
    """One whole incremental load: extract past the bookmark into bronze,
    rebuild silver from that batch, load the four dimensions, merge the fact
    and only then advance the bookmark. An empty batch changes nothing.

    Every table changes in one step, so a failure leaves each table either old or new; rerunning the
    load after a failure takes the same batch and is idempotent.
    """
    ext = X.extract_increment(spark, landing, star.gold, star.bronze_root,
                              upper=upper, advance=False, upper_is_present=upper_is_present)
    if ext.path is None:
        return star.fact.read()
    silver = replace_silver(star.refined, X.read_bronze(spark, ext))
    fact = load_batch(star, silver)
    X.advance_watermark(star.gold, ext.upper, ext.lower, old_known=True)
    return fact


def resolved_fact(star: Star) -> DataFrame:
    """Fact rows with keys resolved back to business IDs and attributes."""
    return denormalize(star.fact.read(),
                       {spec.name: star.dimension(spec) for spec in S.DIMENSIONS})


def denormalize(fact: DataFrame, dims: dict[str, DataFrame | None]) -> DataFrame:
    """Each fact row with the business ID and attribute of its four members.
    Duplicated keys resolve to the row with the smallest business ID."""
    out = fact
    for spec in S.DIMENSIONS:
        dim = dims.get(spec.name)
        if dim is None:
            dim = fact.sparkSession.createDataFrame([], spec.schema)
        out = out.join(attribute_by_key(dim, spec), spec.surrogate_key, "left")
    return out.select("Revenue", "Units_Sold", "RevPerUnit", "Branch_ID", "BranchName",
                      "Dealer_ID", "DealerName", "Model_ID", "model_category", "Date_ID")
