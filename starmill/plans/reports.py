"""Aggregate reports over the landed sales (read as silver).

Each report is a declarative aggregate, so Spark plans a partial (map-side)
aggregation before the shuffle: a branch or dealer holding a large share of
the rows is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.operators.ranking import with_positions
from starmill.operators.transforms import sort_by
from starmill.plans.silver import build_silver
from starmill.sources import sales


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Units per year and branch name, year ascending (NULL first), then total
    descending (NULL last). Names are exact text, so two IDs sharing a name
    share a group."""
    agg = silver.groupBy("Year", "BranchName").agg(
        F.sum("Units_Sold").cast("long").alias("total_units_sold"))
    return sort_by(agg, ["Year", "total_units_sold"], [True, False])


def units_by_year_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_year_branch(build_silver(sales.landing(spark, folder)))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS total_units_sold
FROM sales_landing GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, total_units_sold DESC NULLS LAST
"""




def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return sales.landing(spark, folder)


def _sum(c: str, alias: str) -> F.Column:
    return F.sum(c).cast("long").alias(alias)


def revenue_by_branch_year(rows: DataFrame) -> DataFrame:
    """Revenue, units and rows per year and branch ID (NULLs form groups)."""
    return rows.groupBy("Year", "Branch_ID").agg(
        _sum("Revenue", "revenue"), _sum("Units_Sold", "units"),
        F.count(F.lit(1)).alias("sales_rows"))


def revenue_by_branch_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_branch_year(_landing(spark, folder))


REVENUE_BY_BRANCH_YEAR_SQL = """
SELECT Year, Branch_ID, CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(*) AS sales_rows
FROM sales_landing GROUP BY Year, Branch_ID
"""


def units_by_dealer_year(rows: DataFrame) -> DataFrame:
    """Units per year and dealer ID (NULLs form groups; IDs compared exactly)."""
    return rows.groupBy("Year", "Dealer_ID").agg(_sum("Units_Sold", "units"))


def units_by_dealer_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_dealer_year(_landing(spark, folder))


UNITS_BY_DEALER_YEAR_SQL = """
SELECT Year, Dealer_ID, CAST(sum(Units_Sold) AS BIGINT) AS units FROM sales_landing GROUP BY Year, Dealer_ID
"""


def monthly_revenue_trend(rows: DataFrame) -> DataFrame:
    """Revenue, units and rows per calendar month as the rows give it."""
    return rows.groupBy("Year", "Month").agg(
        _sum("Revenue", "revenue"), _sum("Units_Sold", "units"),
        F.count(F.lit(1)).alias("sales_rows"))


def monthly_revenue_trend_from(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_trend(_landing(spark, folder))


MONTHLY_REVENUE_TREND_SQL = """
SELECT Year, Month, CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(*) AS sales_rows
FROM sales_landing GROUP BY Year, Month
"""


def category_revenue_per_unit(silver: DataFrame) -> DataFrame:
    """Per model category: pooled revenue over units (rows with both
    measures) and the mean of the row ratios."""
    both = F.col("Revenue").isNotNull() & F.col("Units_Sold").isNotNull()
    agg = silver.groupBy("model_category").agg(
        F.sum(F.when(both, F.col("Revenue"))).alias("_r"),
        F.sum(F.when(both, F.col("Units_Sold"))).alias("_u"),
        F.avg("RevPerUnit").alias("mean_rev_per_unit"))
    return agg.select("model_category",
                      F.try_divide(F.col("_r").cast("double"), F.col("_u").cast("double"))
                      .alias("pooled_rev_per_unit"), "mean_rev_per_unit")


def category_revenue_per_unit_from(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue_per_unit(build_silver(_landing(spark, folder)))


_CATEGORY = """CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
       ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END"""
_RPU = "CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0)"

CATEGORY_REVENUE_PER_UNIT_SQL = f"""
SELECT model_category,
       CAST(sum(CASE WHEN Revenue IS NOT NULL AND Units_Sold IS NOT NULL THEN Revenue END) AS DOUBLE)
         / nullif(CAST(sum(CASE WHEN Revenue IS NOT NULL AND Units_Sold IS NOT NULL THEN Units_Sold END) AS DOUBLE), 0)
         AS pooled_rev_per_unit,
       avg(rpu) AS mean_rev_per_unit
FROM (SELECT *, {_CATEGORY} AS model_category, {_RPU} AS rpu FROM sales_landing)
GROUP BY model_category
"""


def top_per_group(agg: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``. Spark recognises the
    row-number filter and keeps only the top ``k`` per group in every task
    before the shuffle, so a group's size never reaches one task."""
    w = Window.partitionBy(group).orderBy(*order)
    return agg.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_dealers_per_year(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the highest revenue in each year, ties broken by dealer ID."""
    agg = (rows.where(F.col("Year").isNotNull() & F.col("Dealer_ID").isNotNull())
           .groupBy("Year", "Dealer_ID").agg(_sum("Revenue", "revenue"))
           .where(F.col("revenue").isNotNull()))
    top = top_per_group(agg, "Year", [F.col("revenue").desc(), F.col("Dealer_ID").asc()], k)
    return top.select("Year", "rank", "Dealer_ID", "revenue")


def top_dealers_per_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_dealers_per_year(_landing(spark, folder))


TOP_DEALERS_PER_YEAR_SQL = """
SELECT Year, CAST(rank AS INTEGER) AS rank, Dealer_ID, revenue FROM (
  SELECT Year, Dealer_ID, revenue, row_number() OVER (PARTITION BY Year ORDER BY revenue DESC, Dealer_ID) AS rank
  FROM (SELECT Year, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM sales_landing
        WHERE Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY 1, 2) WHERE revenue IS NOT NULL)
WHERE rank <= 10
"""


def top_models_per_branch(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling models by units at each branch, ties broken by model ID."""
    agg = (rows.where(F.col("Branch_ID").isNotNull() & F.col("Model_ID").isNotNull())
           .groupBy("Branch_ID", "Model_ID").agg(_sum("Units_Sold", "units"))
           .where(F.col("units").isNotNull()))
    top = top_per_group(agg, "Branch_ID", [F.col("units").desc(), F.col("Model_ID").asc()], k)
    return top.select("Branch_ID", "rank", "Model_ID", "units")


def top_models_per_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_models_per_branch(_landing(spark, folder))


TOP_MODELS_PER_BRANCH_SQL = """
SELECT Branch_ID, CAST(rank AS INTEGER) AS rank, Model_ID, units FROM (
  SELECT Branch_ID, Model_ID, units, row_number() OVER (PARTITION BY Branch_ID ORDER BY units DESC, Model_ID) AS rank
  FROM (SELECT Branch_ID, Model_ID, CAST(sum(Units_Sold) AS BIGINT) AS units FROM sales_landing
        WHERE Branch_ID IS NOT NULL AND Model_ID IS NOT NULL GROUP BY 1, 2) WHERE units IS NOT NULL)
WHERE rank <= 5
"""


def branch_yoy_growth(rows: DataFrame) -> DataFrame:
    """Units per branch and year beside the previous year's units."""
    agg = (rows.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
           .groupBy("Branch_ID", "Year").agg(_sum("Units_Sold", "units")))
    prev = agg.select(F.col("Branch_ID").alias("_b"), (F.col("Year") + 1).alias("_y"),
                      F.col("units").alias("prev_units"))
    j = agg.join(prev, (F.col("Branch_ID") == F.col("_b")) & (F.col("Year") == F.col("_y")), "left")
    growth = F.try_divide((F.col("units") - F.col("prev_units")).cast("double"),
                          F.col("prev_units").cast("double"))
    return j.select("Branch_ID", "Year", "units", "prev_units", growth.alias("growth"))


def branch_yoy_growth_from(spark: SparkSession, folder: str) -> DataFrame:
    return branch_yoy_growth(_landing(spark, folder))


BRANCH_YOY_GROWTH_SQL = """
WITH a AS (SELECT Branch_ID, Year, CAST(sum(Units_Sold) AS BIGINT) AS units FROM sales_landing
           WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2)
SELECT a.Branch_ID, a.Year, a.units, p.units AS prev_units,
       CAST(a.units - p.units AS DOUBLE) / nullif(CAST(p.units AS DOUBLE), 0) AS growth
FROM a LEFT JOIN a p ON a.Branch_ID = p.Branch_ID AND a.Year = p.Year + 1
"""


def branch_unit_share_by_year(rows: DataFrame) -> DataFrame:
    """Each branch's units as a share of its year's units."""
    base = rows.where(F.col("Year").isNotNull())
    agg = base.groupBy("Year", "Branch_ID").agg(_sum("Units_Sold", "units"))
    yearly = base.groupBy(F.col("Year").alias("_y")).agg(_sum("Units_Sold", "year_units"))
    j = agg.join(yearly, F.col("Year") == F.col("_y"), "left")
    share = F.try_divide(F.col("units").cast("double"), F.col("year_units").cast("double"))
    return j.select("Year", "Branch_ID", "units", "year_units", share.alias("share"))


def branch_unit_share_by_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return branch_unit_share_by_year(_landing(spark, folder))


BRANCH_UNIT_SHARE_BY_YEAR_SQL = """
WITH a AS (SELECT Year, Branch_ID, CAST(sum(Units_Sold) AS BIGINT) AS units FROM sales_landing
           WHERE Year IS NOT NULL GROUP BY 1, 2),
y AS (SELECT Year, CAST(sum(Units_Sold) AS BIGINT) AS year_units FROM sales_landing WHERE Year IS NOT NULL GROUP BY 1)
SELECT a.Year, a.Branch_ID, a.units, y.year_units,
       CAST(a.units AS DOUBLE) / nullif(CAST(y.year_units AS DOUBLE), 0) AS share
FROM a JOIN y ON a.Year = y.Year
"""


def running_units_by_branch(rows: DataFrame) -> DataFrame:
    """Units per branch and Date_ID with the branch's running total in
    Date_ID order. The running window sees one row per branch and day, so
    a branch's series is bounded by the calendar, not by its sales."""
    agg = (rows.where(F.col("Branch_ID").isNotNull() & F.col("Date_ID").isNotNull())
           .groupBy("Branch_ID", "Date_ID")
           .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("long").alias("day_units")))
    w = Window.partitionBy("Branch_ID").orderBy("Date_ID").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return agg.withColumn("cumulative_units", F.sum("day_units").over(w).cast("long"))


def running_units_by_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return running_units_by_branch(_landing(spark, folder))


RUNNING_UNITS_BY_BRANCH_SQL = """
SELECT Branch_ID, Date_ID, day_units,
       CAST(sum(day_units) OVER (PARTITION BY Branch_ID ORDER BY Date_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_units
FROM (SELECT Branch_ID, Date_ID, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS day_units FROM sales_landing
      WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL GROUP BY 1, 2)
"""


def dealer_rank_within_branch(rows: DataFrame) -> DataFrame:
    """Rank of each dealer in its branch by revenue; ties share a rank and
    the next rank skips. Positions come from the range-partitioned ranking,
    so a branch with very many dealers is not sorted in one task; a dealer's
    rank is the first position holding its revenue in its branch."""
    agg = (rows.where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull())
           .groupBy("Branch_ID", "Dealer_ID").agg(_sum("Revenue", "revenue"))
           .where(F.col("revenue").isNotNull()))
    ranked = with_positions(agg, [F.col("revenue").desc()], ["Branch_ID"], out="_pos")
    first = ranked.groupBy(F.col("Branch_ID").alias("_b"), F.col("revenue").alias("_r")).agg(
        F.min("_pos").alias("_first"))
    return ranked.join(first, (F.col("Branch_ID") == F.col("_b")) & (F.col("revenue") == F.col("_r"))).select(
        "Branch_ID", "Dealer_ID", "revenue", F.col("_first").cast("int").alias("rank"))


def dealer_rank_within_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_rank_within_branch(_landing(spark, folder))


DEALER_RANK_WITHIN_BRANCH_SQL = """
SELECT Branch_ID, Dealer_ID, revenue, CAST(rank() OVER (PARTITION BY Branch_ID ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT Branch_ID, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM sales_landing
      WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY 1, 2) WHERE revenue IS NOT NULL
"""


def daily_sales_totals(rows: DataFrame) -> DataFrame:
    """Revenue, units, rows and distinct dealers per Date_ID."""
    return rows.groupBy("Date_ID").agg(
        _sum("Revenue", "revenue"), _sum("Units_Sold", "units"),
        F.count(F.lit(1)).alias("sales_rows"), F.countDistinct("Dealer_ID").alias("dealers"))


def daily_sales_totals_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales_totals(_landing(spark, folder))


DAILY_SALES_TOTALS_SQL = """
SELECT Date_ID, CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(*) AS sales_rows, count(DISTINCT Dealer_ID) AS dealers
FROM sales_landing GROUP BY Date_ID
"""


def distinct_dealers_per_branch(rows: DataFrame) -> DataFrame:
    """Exact distinct dealers per branch. The distinct pairs are formed
    first (a partial aggregate), then counted per branch."""
    pairs = rows.select("Branch_ID", "Dealer_ID").distinct()
    return pairs.groupBy("Branch_ID").agg(F.count("Dealer_ID").alias("dealers"))


def distinct_dealers_per_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_dealers_per_branch(_landing(spark, folder))


DISTINCT_DEALERS_PER_BRANCH_SQL = """
SELECT Branch_ID, count(DISTINCT Dealer_ID) AS dealers FROM sales_landing GROUP BY Branch_ID
"""


def units_rollup_year_branch(rows: DataFrame) -> DataFrame:
    """Units per year and branch, per year, and in total, with a level that
    tells a subtotal from a NULL group."""
    r = rows.rollup("Year", "Branch_ID").agg(
        _sum("Units_Sold", "units"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "Year", "Branch_ID", "units")


def units_rollup_year_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return units_rollup_year_branch(_landing(spark, folder))


UNITS_ROLLUP_YEAR_BRANCH_SQL = """
SELECT CAST(CASE grouping(Year, Branch_ID) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Year, Branch_ID, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM sales_landing GROUP BY ROLLUP (Year, Branch_ID)
"""


def revenue_cube_category_year(silver: DataFrame) -> DataFrame:
    """Revenue over every combination of category and year, with totals."""
    c = silver.cube("model_category", "Year").agg(
        _sum("Revenue", "revenue"), F.grouping("model_category").alias("_gc"),
        F.grouping("Year").alias("_gy"))
    return c.select("model_category", "Year", (F.col("_gc") == 1).alias("cat_all"),
                    (F.col("_gy") == 1).alias("year_all"), "revenue")


def revenue_cube_category_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_cube_category_year(build_silver(_landing(spark, folder)))


REVENUE_CUBE_CATEGORY_YEAR_SQL = f"""
SELECT model_category, Year, grouping(model_category) = 1 AS cat_all, grouping(Year) = 1 AS year_all,
       CAST(sum(Revenue) AS BIGINT) AS revenue
FROM (SELECT *, {_CATEGORY} AS model_category FROM sales_landing)
GROUP BY CUBE (model_category, Year)
"""
