"""Bronze to silver refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.functions import model_category, ratio, to_text
from starmill.session import run_dir
from starmill.sources import sales
from starmill.sources.tables import TableStore


def build_silver(bronze: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``RevPerUnit`` to every bronze row. No row is
    filtered, deduplicated or corrected."""
    return bronze.select(*S.LANDING_COLUMNS).withColumns({
        "model_category": model_category("Model_ID"),
        "RevPerUnit": ratio("Revenue", "Units_Sold"),
    })


def replace_silver(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Build silver from ``bronze`` and store it as the new version of the
    silver table; readers see the previous silver until it is complete."""
    store.write("silver", build_silver(bronze))
    return store.read("silver", S.SILVER_SCHEMA)


def legacy_layout(silver: DataFrame) -> DataFrame:
    """Silver in its original layout for older consumers: units as decimal
    text and the category column under its historical spelling."""
    cols = [to_text("Units_Sold").alias("Units_Sold") if c == "Units_Sold" else F.col(c)
            for c in S.LANDING_COLUMNS]
    return silver.select(*cols, F.col("model_category").alias("model_catogery"), "RevPerUnit")


def build_silver_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver over every landed row of ``folder``; the stored rows."""
    return replace_silver(TableStore(spark, run_dir(spark, "silver")), sales.landing(spark, folder))


def silver_legacy_layout_from(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over every landed row, in the original layout for older consumers."""
    return legacy_layout(build_silver(sales.landing(spark, folder)))


BUILD_SILVER_SALES_SQL = """
SELECT *, CASE WHEN Model_ID IS NULL THEN NULL
               WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
               ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit
FROM sales_landing
"""

SILVER_LEGACY_LAYOUT_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, CAST(Units_Sold AS VARCHAR) AS Units_Sold,
       Date_ID, Day, Month, Year, BranchName, DealerName,
       CASE WHEN Model_ID IS NULL THEN NULL
            WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
            ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_catogery,
       CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit
FROM sales_landing
"""
