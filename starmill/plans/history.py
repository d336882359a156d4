"""Attributes that the type-1 dimensions don't hold: former names of branches
and dealers, and the full product names of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.operators import csv_lines as C
from starmill.operators.ranking import with_positions
from starmill.operators.transforms import drop_duplicate_rows
from starmill.session import ensure_checkpoint_dir, run_dir
from starmill.sources import sales
from starmill.sources.tables import TableStore

HISTORIES = {"branch": S.DIM_BRANCH, "dealer": S.DIM_DEALER}


def named_days(rows: DataFrame, spec: S.DimensionSpec) -> DataFrame:
    """``id, Date_ID, version, spelling`` for every day that a member has rows on.

    Names are compared without edge spaces and in upper case, and a day's name
    is the greatest one. Versions count from 0 and a new one starts where the
    name changes; days without a name belong to the version before, or to the
    first. A member has at most one row per day here, however many sales.
    """
    name = F.trim(spec.attribute)
    names = drop_duplicate_rows(rows.where(F.col(spec.business_key).isNotNull()).select(
        F.col(spec.business_key).alias("id"), "Date_ID", name.alias("spelling")), "id")
    best = F.max(F.when(F.col("spelling").isNotNull(), F.struct(F.upper("spelling").alias("name"), "spelling")))
    days = names.groupBy("id", "Date_ID").agg(best.alias("best"))
    order = Window.partitionBy("id").orderBy("Date_ID")
    before = F.last("best.name", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    changed = F.coalesce(F.col("best.name") != before, F.lit(False)).cast("int")
    return (days.withColumn("changed", changed)
            .select("id", "Date_ID", F.sum("changed").over(order).alias("version"), "best.spelling"))


def versions(days: DataFrame) -> DataFrame:
    """One row per version: ``id, version, name`` (its greatest spelling),
    ``valid_from`` and ``valid_to`` (excluded; NULL for the current one)."""
    spans = days.groupBy("id", "version").agg(F.max("spelling").alias("name"), F.min("Date_ID").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return spans.withColumn("valid_to", following)


def build_star_with_history(landing: DataFrame, store: TableStore) -> DataFrame:
    """Write branch and dealer dimensions that keep former names (type 2), and a
    fact table whose rows hold the key of the version valid on their date.

    The tables are ``dim_branch_history`` and ``dim_dealer_history`` with a
    surrogate key per version, and ``factsales_history``. Rows without a Date_ID
    are left out, and a missing ID has a NULL key. Returns every version with
    the revenue and units sold in its time, taken from the stored tables.
    """
    ensure_checkpoint_dir(store.spark)
    rows = landing.where("Date_ID IS NOT NULL")
    fact = (rows.groupBy("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")
            .agg(F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")))
    for kind, spec in HISTORIES.items():
        days = named_days(rows, spec).checkpoint()
        keyed = with_positions(versions(days), ["id", "valid_from"], out=spec.surrogate_key).checkpoint()
        store.write(f"{spec.name}_history", keyed.select(
            F.col("id").alias(spec.business_key), F.col("name").alias(spec.attribute), "valid_from", "valid_to",
            spec.surrogate_key))
        valid = (days.join(keyed, ["id", "version"])
                 .select(F.col("id").alias(spec.business_key), "Date_ID", spec.surrogate_key))
        fact = fact.join(valid, [spec.business_key, "Date_ID"], "left")
    store.write("factsales_history", fact.select(
        "Revenue", "Units_Sold", "dim_branch_key", "dim_dealer_key", "Model_ID", "Date_ID"))

    def sold(kind: str, spec: S.DimensionSpec) -> DataFrame:
        sums = (store.read("factsales_history").groupBy(spec.surrogate_key)
                .agg(F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")))
        return store.read(f"{spec.name}_history").join(sums, spec.surrogate_key).select(
            F.lit(kind).alias("dimension"), F.col(spec.business_key).alias("business_id"),
            F.col(spec.attribute).alias("name"), "valid_from", "valid_to", "Revenue", "Units_Sold")
    branch, dealer = (sold(*h) for h in HISTORIES.items())
    return branch.unionByName(dealer)


def build_star_with_history_from(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and dealer dimensions with former names over ``folder``'s landing table; their versions."""
    return build_star_with_history(sales.landing(spark, folder), TableStore(spark, run_dir(spark, "history")))


def _versions_sql(kind: str, bk: str, attr: str) -> str:
    return f"""
SELECT '{kind}' AS dimension, id AS business_id, max(trim(raw, ' ')) FILTER (WHERE upper(replace(trim(raw, ' '), 'ß', 'ss')) = span_name) AS name,
       valid_from, valid_to, CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold
FROM (
  SELECT *, max(day_name) OVER (PARTITION BY id, version) AS span_name FROM (
    SELECT r.{bk} AS id, r.{attr} AS raw, r.Revenue, r.Units_Sold, d.day_name, d.version, v.valid_from, v.valid_to
    FROM sales_landing r
    JOIN days_{kind} d ON r.{bk} = d.id AND r.Date_ID = d.Date_ID
    JOIN (SELECT id, version, min(Date_ID) AS valid_from,
                 lead(min(Date_ID)) OVER (PARTITION BY id ORDER BY version) AS valid_to
          FROM days_{kind} GROUP BY id, version) v ON d.id = v.id AND d.version = v.version))
GROUP BY id, valid_from, valid_to"""


def _days_sql(kind: str, bk: str, attr: str) -> str:
    return f"""days_{kind} AS (
  SELECT id, Date_ID, day_name, sum(changed) OVER (PARTITION BY id ORDER BY Date_ID) AS version FROM (
    SELECT *, CASE WHEN day_name <> last_value(day_name IGNORE NULLS) OVER
             (PARTITION BY id ORDER BY Date_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 1 ELSE 0 END AS changed
    FROM (SELECT {bk} AS id, Date_ID, max(upper(replace(trim({attr}, ' '), 'ß', 'ss'))) AS day_name FROM sales_landing
          WHERE {bk} IS NOT NULL AND Date_ID IS NOT NULL GROUP BY 1, 2)))"""


BUILD_STAR_WITH_HISTORY_SQL = ("WITH " + ",\n".join(
    _days_sql(k, s.business_key, s.attribute) for k, s in HISTORIES.items())
    + "\nUNION ALL".join(_versions_sql(k, s.business_key, s.attribute) for k, s in HISTORIES.items()))


def product_names(files: list[DataFrame]) -> DataFrame:
    """``Model_ID, Product_Name`` from tables of CSV lines: the name on the
    model's line with the greatest Date_ID (NULL lowest), and the greatest name
    among those. Lines that cannot be converted, and lines without either value, don't count."""
    found = []
    for lines in files:
        rows = C.conform(C.parse_lines(lines), keep=["Product_Name"])
        found.append(rows.where("error IS NULL AND Model_ID IS NOT NULL AND Product_Name IS NOT NULL")
                     .select("Model_ID", "Date_ID", "Product_Name"))
    names = found[0]
    for more in found[1:]:
        names = names.unionByName(more)
    latest = F.max(F.struct("Date_ID", "Product_Name"))["Product_Name"]
    return drop_duplicate_rows(names, "Model_ID").groupBy("Model_ID").agg(latest.alias("Product_Name"))


def add_product_to_models(store: TableStore, models: DataFrame, files: list[DataFrame]) -> DataFrame:
    """Write the model dimension with each model's full product name, which the
    landing table doesn't keep. Every row stays as it is and gains the column,
    NULL where the files name no product."""
    store.write(S.DIM_MODEL.name, models.select(*S.DIM_MODEL.columns).join(product_names(files), "Model_ID", "left"))
    return store.read(S.DIM_MODEL.name)


def add_product_to_models_from(spark: SparkSession, folder: str) -> DataFrame:
    """Add product names from all of ``folder``'s files to its model dimension; the new dimension."""
    files = [sales.named_file_lines(spark, folder), sales.file_lines(spark, folder)]
    return add_product_to_models(TableStore(spark, run_dir(spark, "products")),
                                 sales.dimension(spark, folder, S.DIM_MODEL), files)
