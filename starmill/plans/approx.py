"""Sketch-based estimates and a reproducible stratified sample of the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.ranking import with_positions
from starmill.plans.silver import build_silver
from starmill.sources import sales


def approx_distinct_dealers_per_branch(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct dealers per branch (relative
    standard deviation ``rsd``). Each task keeps a fixed-size sketch per
    branch, so memory does not grow with the number of dealers."""
    return rows.groupBy("Branch_ID").agg(
        F.approx_count_distinct("Dealer_ID", rsd=rsd).cast("double").alias("dealers_estimate"))


def approx_distinct_dealers_per_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_dealers_per_branch(sales.landing(spark, folder))


def approx_revperunit_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit per model
    category from mergeable quantile summaries; the rank error is at most
    1/``accuracy`` of the group size."""
    q = F.percentile_approx("RevPerUnit", [0.5, 0.9, 0.99], accuracy)
    agg = silver.where(F.col("RevPerUnit").isNotNull()).groupBy("model_category").agg(q.alias("_q"))
    return agg.select("model_category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_revperunit_quantiles_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_revperunit_quantiles(build_silver(sales.landing(spark, folder)))


# Share of all landing rows that makes a dealer a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_top_dealers(rows: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Dealers holding at least ``share`` of all rows, with their row counts.

    Counting per dealer is a partial aggregate (one row per dealer per task
    before the shuffle), so the counts are exact at the cost of a sketch and
    the threshold needs no error margin."""
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    per = (rows.where(F.col("Dealer_ID").isNotNull()).groupBy("Dealer_ID")
           .agg(F.count(F.lit(1)).alias("_c")))
    return (per.crossJoin(total).where(F.col("_c") >= F.lit(share) * F.col("_total"))
            .select("Dealer_ID", F.col("_c").cast("double").alias("rows_estimate")))


def approx_top_dealers_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_dealers(sales.landing(spark, folder))


def stratified_sample(rows: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """A sample of ``round(fraction * n)`` rows (at least one) from every
    stratum of ``n`` rows, every row of a stratum equally likely.

    Each row draws a uniform number, a hash of ``seed``, its values and which
    copy of them it is, so the same rows and seed give the same sample however
    the table is split into files; a stratum keeps its rows
    with the smallest draws. Only rows below a generous per-stratum bound are
    ranked (several standard deviations above the expected need); a stratum
    that falls short of its quota is ranked over all its rows instead, so
    the sample size is always exact. Ranking is range-partitioned, so a
    stratum holding a third of the table is spread over many tasks.
    """
    block = 100_000  # copies are counted out in blocks, so no array grows with the data
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    base = (copies.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / block))))
            .withColumn("_copy", F.explode(F.sequence(
                F.col("_block") * block, F.least("_copies", (F.col("_block") + 1) * block) - 1))))
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    draw = F.pmod(F.xxhash64(F.lit(seed), *values, "_copy"), F.lit(2**53)) / F.lit(2.0**53)
    base = base.select(*rows.columns, draw.alias("_u"))
    sizes = base.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("long")
    bound = F.least(F.lit(1.0), (k + F.lit(6.0) * F.sqrt(k) + F.lit(10.0)) / F.col("_n"))
    quota = sizes.select("_s", k.alias("_k"), bound.alias("_p"))
    tagged = base.join(quota, F.col(stratum).eqNullSafe(F.col("_s")))
    cand = tagged.where(F.col("_u") < F.col("_p"))
    have = cand.groupBy(F.col("_s").alias("_cs")).agg(F.count(F.lit(1)).alias("_c"))
    short = (quota.join(have, F.col("_s").eqNullSafe(F.col("_cs")), "left")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k")).select(F.col("_s").alias("_ss")))
    if not short.isEmpty():
        rest = tagged.where(F.col("_u") >= F.col("_p")).join(
            short, F.col("_s").eqNullSafe(F.col("_ss")), "left_semi")
        cand = cand.unionByName(rest)
    ranked = with_positions(cand, ["_u"], [stratum], out="_pos")
    return ranked.where(F.col("_pos") <= F.col("_k")).select(*rows.columns)


# Sample fraction and seed of the branch audit sample.
AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240101


def stratified_sample_by_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% audit sample of landing rows drawn within each branch."""
    return stratified_sample(sales.landing(spark, folder), "Branch_ID", AUDIT_FRACTION, AUDIT_SEED)
