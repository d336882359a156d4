"""The star's tables under their names in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schema as S
from starmill.plans.loads import seeded_star
from starmill.plans.loads import LOAD_DIM_BRANCH_SQL, LOAD_DIM_DATE_SQL, LOAD_DIM_DEALER_SQL, LOAD_DIM_MODEL_SQL
from starmill.plans.loads import LOAD_FACT_SALES_SQL
from starmill.plans.star import Star, incremental_star_load
from starmill.sources import sales
from starmill.sources.files import query_path, read_table

GOLD = "gold"
CONTENTS = "stage string, table_name string, row_count bigint, total_revenue bigint, total_units bigint"
SIZES = "count(*) AS row_count, {} AS total_revenue, {} AS total_units"
NO_SUMS = SIZES.format("CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)")
SUMS = SIZES.format("sum(Revenue)", "sum(Units_Sold)")


def gold_contents(star: Star, schema: str, stage: str) -> list[tuple]:
    """Rows and summed measures of the star's gold tables, queried by name."""
    spark = star.spark
    tables = [(spec.name, NO_SUMS) for spec in S.DIMENSIONS] + [("factsales", SUMS)]
    return [(stage, name, *read_table(spark, f"{schema}.{name}").selectExpr(*sizes.split(", ")).first())
            for name, sizes in tables]


def silver_contents(star: Star, stage: str) -> tuple:
    """The same of the silver files, which are queried where they lie."""
    path = star.refined.current_path("silver")
    sizes = (0, None, None) if path is None else query_path(star.spark, path, f"SELECT {SUMS} FROM {{src}}").first()
    return (stage, "silver", *sizes)


def publish_star_catalog(star: Star, schema: str, landing: DataFrame) -> DataFrame:
    """Run an incremental load on a star whose gold tables are registered in
    ``schema``, and report what the names show before and after it."""
    before = gold_contents(star, schema, "before")
    incremental_star_load(star.spark, landing, star)
    after = gold_contents(star, schema, "after")
    return star.spark.createDataFrame([*before, *after, silver_contents(star, "after")], CONTENTS)


def publish_star_catalog_from(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``folder``'s gold tables in the catalog, load the next batch, and
    compare what the same names show before and after."""
    star = seeded_star(spark, folder, "published-star", catalog_schema=GOLD)
    return publish_star_catalog(star, GOLD, sales.landing(spark, folder))


_NONE = "CAST(NULL AS BIGINT) AS total_revenue, CAST(NULL AS BIGINT) AS total_units"
_BOTH = "CAST(sum(Revenue) AS BIGINT) AS total_revenue, CAST(sum(Units_Sold) AS BIGINT) AS total_units"
_LOADED = {"dim_branch": LOAD_DIM_BRANCH_SQL, "dim_dealer": LOAD_DIM_DEALER_SQL, "dim_model": LOAD_DIM_MODEL_SQL,
           "dim_date": LOAD_DIM_DATE_SQL, "factsales": LOAD_FACT_SALES_SQL}

PUBLISH_STAR_CATALOG_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'before' AS stage, '{t}' AS table_name, count(*) AS row_count, {_BOTH if t == 'factsales' else _NONE} FROM {t}"
     for t in _LOADED]
    + [f"SELECT 'after', '{t}', count(*), {_BOTH if t == 'factsales' else _NONE} FROM ({sql})" for t, sql in _LOADED.items()]
    + [f"""SELECT 'after', 'silver', count(*), {_BOTH} FROM sales_landing
WHERE Date_ID IS NOT NULL AND ((SELECT max(last_load) FROM load_watermark) IS NULL
      OR Date_ID > (SELECT max(last_load) FROM load_watermark))"""])
