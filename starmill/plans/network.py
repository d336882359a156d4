"""The branch–dealer trading network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.graph import bipartite_components
from starmill.sources import sales


def dealer_branch_components(rows: DataFrame) -> DataFrame:
    """Branches grouped into networks linked through shared dealers: each
    branch with its component (the smallest branch ID in it) and the
    component's numbers of branches and dealers."""
    edges = rows.where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull()).select(
        "Branch_ID", "Dealer_ID")
    branches, dealers = bipartite_components(edges, "Branch_ID", "Dealer_ID")
    nb = branches.groupBy(F.col("label").alias("_c")).agg(F.count(F.lit(1)).alias("branches"))
    nd = dealers.groupBy(F.col("label").alias("_d")).agg(F.count(F.lit(1)).alias("dealers"))
    return (branches.join(nb, F.col("label") == F.col("_c"))
            .join(nd, F.col("label") == F.col("_d"), "left")
            .select(F.col("node").alias("Branch_ID"), F.col("label").alias("component"),
                    "branches", F.coalesce("dealers", F.lit(0)).cast("long").alias("dealers")))


def dealer_branch_components_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_branch_components(sales.landing(spark, folder))
