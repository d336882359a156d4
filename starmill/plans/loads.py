"""Runs of the star loads against a folder of sales tables.

Each run copies the folder's current gold tables (dimensions, fact and
bookmark) into a fresh star under the shared folder, runs the load there and
returns the table it produced, leaving the source folder untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.operators.dimension import changed_attributes, scd1_dimension
from starmill.operators.keys import assign_keys, max_key
from starmill.operators.ranking import with_positions
from starmill.operators.lookup import star_lookup
from starmill.operators.transforms import drop_duplicate_rows, filter_range
from starmill.plans import extract as X
from starmill.plans.landing import DAILY_FILE, land_named_file
from starmill.plans.silver import build_silver
from starmill.plans.star import (
    Star,
    incremental_star_load,
    load_batch,
    load_dimension,
    resolved_fact,
)
from starmill.session import run_dir
from starmill.sources import paths, sales


def seeded_star(spark: SparkSession, folder: str, name: str, dims=S.DIMENSIONS,
                with_fact: bool = True, catalog_schema: str | None = None) -> Star:
    """A new star whose gold layer starts as ``folder``'s tables; a missing one
    is created by the first load."""
    star = Star(spark, run_dir(spark, name), catalog_schema)
    for name in (X.BOOKMARK_TABLE, *(spec.name for spec in dims)):
        if paths.exists(spark, sales.table_path(folder, name)):
            star.gold.adopt(name, sales.table_path(folder, name))
    if with_fact and paths.exists(spark, sales.table_path(folder, "factsales")):
        star.fact.create(sales.fact(spark, folder))
    return star


def batch_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the batch past ``folder``'s bookmark."""
    return build_silver(X.batch_rows(spark, folder))


def _load_one(spark: SparkSession, folder: str, spec: S.DimensionSpec) -> DataFrame:
    star = seeded_star(spark, folder, spec.name, dims=[spec], with_fact=False)
    return load_dimension(star, batch_silver(spark, folder), spec)


def load_dim_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 load of the branch dimension from the batch past the bookmark."""
    return _load_one(spark, folder, S.DIM_BRANCH)


def load_dim_dealer_from(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 load of the dealer dimension from the batch past the bookmark."""
    return _load_one(spark, folder, S.DIM_DEALER)


def load_dim_model_from(spark: SparkSession, folder: str) -> DataFrame:
    """Load of the model dimension (category derived from the ID) from the batch past the bookmark."""
    return _load_one(spark, folder, S.DIM_MODEL)


def load_dim_date_from(spark: SparkSession, folder: str) -> DataFrame:
    """Load of the key-only date dimension from the batch past the bookmark."""
    return _load_one(spark, folder, S.DIM_DATE)


def load_fact_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions then fact for the batch past the bookmark; the new fact table."""
    star = seeded_star(spark, folder, "load-fact")
    return load_batch(star, batch_silver(spark, folder))


def incremental_star_load_from(spark: SparkSession, folder: str) -> DataFrame:
    star = seeded_star(spark, folder, "incremental-load")
    return incremental_star_load(spark, sales.landing(spark, folder), star)


def load_file_to_star(lines: DataFrame, name: str, earlier: str, landing_path: str, quarantine_path: str,
                      star: Star) -> DataFrame:
    """Take the file called ``name`` all the way: land it, then load everything
    past the star's bookmark. The landing table is the rows landed ``earlier``
    (a path that is only read) and those at ``landing_path``, where the file's
    good rows are added. Running the job again lands the file again but leaves
    the star as it is, as none of its rows are past the new bookmark."""
    land_named_file(lines, name, landing_path, quarantine_path)
    spark = star.spark
    landed = [spark.read.parquet(p).select(*S.LANDING_COLUMNS) for p in (earlier, landing_path)]
    return incremental_star_load(spark, landed[0].unionByName(landed[1]), star)


def load_file_to_star_from(spark: SparkSession, folder: str, name: str = DAILY_FILE) -> DataFrame:
    """Land one file of ``folder``, chosen by name, and load the star up to it; the new fact."""
    star = seeded_star(spark, folder, "file-to-star")
    return load_file_to_star(sales.named_file_lines(spark, folder), name, sales.table_path(folder, "sales_landing"),
                             f"{star.root}/landing", f"{star.root}/quarantine", star)


def initial_full_load_from(spark: SparkSession, folder: str) -> DataFrame:
    """First load into an empty star: every landed row with a Date_ID."""
    star = Star(spark, run_dir(spark, "initial-load"))
    return incremental_star_load(spark, sales.landing(spark, folder), star)


def replay_batch_idempotent_from(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same batch twice; the fact after the second load."""
    star = seeded_star(spark, folder, "replay")
    silver = batch_silver(spark, folder)
    load_batch(star, silver)
    return load_batch(star, silver)


# Number of distinct Date_IDs each backfill window takes.
BACKFILL_WINDOW = 100


def stage_windows(landing: DataFrame, lower: str | None, width: int, path: str) -> list[tuple[str, str]]:
    """Write the rows above ``lower`` to ``path``, one folder for each window of
    ``width`` consecutive distinct Date_IDs, and return each window's folder and
    greatest Date_ID in order. The landing table is read twice, however many
    windows there are; only their bounds reach the driver."""
    rows = filter_range(landing, "Date_ID", lower, None)
    dates = with_positions(drop_duplicate_rows(rows.select("Date_ID")), ["Date_ID"], out="_pos")
    dates = dates.select("Date_ID", F.floor((F.col("_pos") - 1) / F.lit(width)).alias("window")).checkpoint()
    (rows.join(dates, "Date_ID").select(*S.LANDING_COLUMNS, "window").hint("rebalance", "window")
     .write.partitionBy("window").parquet(path))
    bounds = dates.groupBy("window").agg(F.max("Date_ID").alias("upper")).orderBy("window").collect()
    return [(f"{path}/window={r['window']}", r["upper"]) for r in bounds]


def backfill(spark: SparkSession, landing: DataFrame, star: Star, width: int = BACKFILL_WINDOW) -> int:
    """Catch a star up window by window of ``width`` distinct Date_IDs, each read
    from its own folder. The bookmark is written after each window, so a
    stopped backfill resumes from it. Returns the number of windows loaded."""
    staged = f"{star.root}/windows-{uuid.uuid4().hex}"
    windows = stage_windows(landing, star.bookmark(), width, staged)
    for folder, upper in windows:
        rows = spark.read.schema(S.LANDING_SCHEMA).parquet(folder)
        incremental_star_load(spark, rows, star, upper=upper, upper_is_present=True)
    return len(windows)


def backfill_in_windows_from(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty star; fact rows resolved back to business IDs."""
    landing = sales.landing(spark, folder)
    star = Star(spark, run_dir(spark, "backfill"))
    backfill(spark, landing, star)
    r = resolved_fact(star)
    return r.select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold",
                    "RevPerUnit")


def star_key_lookup_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver row with its four IDs swapped for the current keys."""
    silver = build_silver(sales.landing(spark, folder))
    dims = [(spec, sales.dimension(spark, folder, spec)) for spec in S.DIMENSIONS]
    return star_lookup(silver, dims, ["Revenue", "Units_Sold", "RevPerUnit"])


def count_new_members_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: distinct batch IDs, how many are known and how many new."""
    batch = X.batch_rows(spark, folder)
    parts = []
    for spec in S.DIMENSIONS:
        bk = spec.business_key
        ids = batch.where(F.col(bk).isNotNull()).select(F.col(bk).alias("_id")).distinct()
        known = sales.dimension(spark, folder, spec).select(F.col(bk).alias("_k")).distinct()
        flagged = ids.join(known, F.col("_id") == F.col("_k"), "left")
        parts.append(flagged.agg(
            F.lit(spec.name).alias("dimension"),
            F.count(F.lit(1)).alias("batch_members"),
            F.count("_k").alias("known_members"),
            (F.count(F.lit(1)) - F.count("_k")).alias("new_members")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_branch_names_from(spark: SparkSession, folder: str) -> DataFrame:
    """Known branches whose batch name differs from the stored one: what a type-1 load overwrites."""
    return changed_attributes(X.batch_rows(spark, folder),
                              sales.dimension(spark, folder, S.DIM_BRANCH), S.DIM_BRANCH)


def fact_merge_conflicts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Four-key combinations that several batch rows produce and at least one
    fact row holds: the updates a strict merge refuses."""
    batch = X.batch_rows(spark, folder)
    dims = [(spec, scd1_dimension(batch, sales.dimension(spark, folder, spec), spec))
            for spec in S.DIMENSIONS]
    keyed = star_lookup(batch, dims, [])
    src = keyed.groupBy(*S.FACT_KEYS).agg(F.count(F.lit(1)).alias("source_rows")).where(
        "source_rows > 1")
    tgt = sales.fact(spark, folder).groupBy(*S.FACT_KEYS).agg(
        F.count(F.lit(1)).alias("target_rows"))
    tgt = tgt.select(*[F.col(k).alias(f"_t_{k}") for k in S.FACT_KEYS], "target_rows")
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in S.FACT_KEYS]
    return src.join(tgt, cond, "inner").select(*S.FACT_KEYS, "source_rows", "target_rows")


def next_surrogate_key_from(spark: SparkSession, folder: str) -> DataFrame:
    """First free surrogate key of each dimension."""
    parts = [sales.dimension(spark, folder, spec).agg(
        F.lit(spec.name).alias("dimension"),
        (F.coalesce(F.max(spec.surrogate_key), F.lit(0)) + 1).cast("long").alias("next_key"))
        for spec in S.DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_surrogate_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    """Dense new keys for landed dealers missing from the dealer dimension."""
    dim = sales.dimension(spark, folder, S.DIM_DEALER)
    ids = sales.landing(spark, folder).where(F.col("Dealer_ID").isNotNull()).select("Dealer_ID").distinct()
    known = dim.select(F.col("Dealer_ID").alias("_k")).where(F.col("_k").isNotNull())
    new = ids.join(known, F.col("Dealer_ID") == F.col("_k"), "left_anti")
    return assign_keys(new, "Dealer_ID", "dim_dealer_key", max_key(dim, "dim_dealer_key") + 1)



# Expected-result SQL (DuckDB) for the loads, over the source tables as views.

_BATCH = """batch AS (
  SELECT * FROM sales_landing
  WHERE Date_ID IS NOT NULL
    AND ((SELECT max(last_load) FROM load_watermark) IS NULL
         OR Date_ID > (SELECT max(last_load) FROM load_watermark)))"""


def _dim_sql(table: str, bk: str, attr: str | None, sk: str, rule: str) -> str:
    if attr is None:
        members = f"members AS (SELECT DISTINCT {bk} FROM batch WHERE {bk} IS NOT NULL)"
        existing = f"SELECT {bk}, {sk} FROM {table}"
        new_cols = f"{bk}"
    else:
        if rule == "derived":
            members = (f"members AS (SELECT DISTINCT {bk}, CASE WHEN strpos({bk}, '-') = 0 THEN {bk} "
                       f"ELSE substr({bk}, 1, strpos({bk}, '-') - 1) END AS {attr} "
                       f"FROM batch WHERE {bk} IS NOT NULL)")
        else:
            members = (f"members AS (SELECT {bk}, {attr} FROM (SELECT {bk}, {attr}, row_number() OVER "
                       f"(PARTITION BY {bk} ORDER BY Date_ID DESC, {attr} DESC NULLS LAST) AS rn "
                       f"FROM batch WHERE {bk} IS NOT NULL) WHERE rn = 1)")
        existing = (f"SELECT d.{bk}, CASE WHEN m.{bk} IS NOT NULL THEN m.{attr} ELSE d.{attr} END AS {attr}, "
                    f"d.{sk} FROM {table} d LEFT JOIN members m ON d.{bk} = m.{bk}")
        new_cols = f"{bk}, {attr}"
    return f"""
WITH {_BATCH},
{members},
mx AS (SELECT coalesce(max({sk}), 0) AS m FROM {table})
{existing}
UNION ALL
SELECT {new_cols}, CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY {bk}) AS BIGINT) AS {sk}
FROM members WHERE {bk} NOT IN (SELECT {bk} FROM {table} WHERE {bk} IS NOT NULL)
"""


LOAD_DIM_BRANCH_SQL = _dim_sql("dim_branch", "Branch_ID", "BranchName", "dim_branch_key", "latest")
LOAD_DIM_DEALER_SQL = _dim_sql("dim_dealer", "Dealer_ID", "DealerName", "dim_dealer_key", "latest")
LOAD_DIM_MODEL_SQL = _dim_sql("dim_model", "Model_ID", "model_category", "dim_model_key", "derived")
LOAD_DIM_DATE_SQL = _dim_sql("dim_date", "Date_ID", None, "dim_date_key", "latest")


LOAD_FACT_SALES_SQL = f"""
WITH {_BATCH},
nb AS ({LOAD_DIM_BRANCH_SQL}),
nd AS ({LOAD_DIM_DEALER_SQL}),
nm AS ({LOAD_DIM_MODEL_SQL}),
nt AS ({LOAD_DIM_DATE_SQL}),
kb AS (SELECT Branch_ID, min(dim_branch_key) AS k FROM nb WHERE Branch_ID IS NOT NULL GROUP BY 1),
kd AS (SELECT Dealer_ID, min(dim_dealer_key) AS k FROM nd WHERE Dealer_ID IS NOT NULL GROUP BY 1),
km AS (SELECT Model_ID, min(dim_model_key) AS k FROM nm WHERE Model_ID IS NOT NULL GROUP BY 1),
kt AS (SELECT Date_ID, min(dim_date_key) AS k FROM nt WHERE Date_ID IS NOT NULL GROUP BY 1),
src AS (
  SELECT CAST(sum(b.Revenue) AS BIGINT) AS Revenue, CAST(sum(b.Units_Sold) AS BIGINT) AS Units_Sold,
         kb.k AS dim_branch_key, kd.k AS dim_dealer_key, km.k AS dim_model_key, kt.k AS dim_date_key
  FROM batch b
  LEFT JOIN kb ON b.Branch_ID = kb.Branch_ID LEFT JOIN kd ON b.Dealer_ID = kd.Dealer_ID
  LEFT JOIN km ON b.Model_ID = km.Model_ID LEFT JOIN kt ON b.Date_ID = kt.Date_ID
  GROUP BY ALL),
srcr AS (SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit,
                dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key FROM src)
SELECT CASE WHEN hit THEN s.Revenue ELSE f.Revenue END AS Revenue,
       CASE WHEN hit THEN s.Units_Sold ELSE f.Units_Sold END AS Units_Sold,
       CASE WHEN hit THEN s.RevPerUnit ELSE f.RevPerUnit END AS RevPerUnit,
       f.dim_branch_key, f.dim_dealer_key, f.dim_model_key, f.dim_date_key
FROM factsales f LEFT JOIN (SELECT *, true AS hit FROM srcr) s
  ON f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
 AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
UNION ALL
SELECT s.* FROM srcr s WHERE NOT EXISTS (
  SELECT 1 FROM factsales f
  WHERE f.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key AND f.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
    AND f.dim_model_key IS NOT DISTINCT FROM s.dim_model_key AND f.dim_date_key IS NOT DISTINCT FROM s.dim_date_key)
"""

INCREMENTAL_STAR_LOAD_SQL = LOAD_FACT_SALES_SQL
REPLAY_BATCH_IDEMPOTENT_SQL = LOAD_FACT_SALES_SQL

INITIAL_FULL_LOAD_SQL = """
WITH b AS (SELECT * FROM sales_landing WHERE Date_ID IS NOT NULL),
kb AS (SELECT Branch_ID, row_number() OVER (ORDER BY Branch_ID) AS k FROM (SELECT DISTINCT Branch_ID FROM b WHERE Branch_ID IS NOT NULL)),
kd AS (SELECT Dealer_ID, row_number() OVER (ORDER BY Dealer_ID) AS k FROM (SELECT DISTINCT Dealer_ID FROM b WHERE Dealer_ID IS NOT NULL)),
km AS (SELECT Model_ID, row_number() OVER (ORDER BY Model_ID) AS k FROM (SELECT DISTINCT Model_ID FROM b WHERE Model_ID IS NOT NULL)),
kt AS (SELECT Date_ID, row_number() OVER (ORDER BY Date_ID) AS k FROM (SELECT DISTINCT Date_ID FROM b)),
s AS (
  SELECT CAST(sum(b.Revenue) AS BIGINT) AS Revenue, CAST(sum(b.Units_Sold) AS BIGINT) AS Units_Sold,
         CAST(kb.k AS BIGINT) AS dim_branch_key, CAST(kd.k AS BIGINT) AS dim_dealer_key,
         CAST(km.k AS BIGINT) AS dim_model_key, CAST(kt.k AS BIGINT) AS dim_date_key
  FROM b LEFT JOIN kb ON b.Branch_ID = kb.Branch_ID LEFT JOIN kd ON b.Dealer_ID = kd.Dealer_ID
  LEFT JOIN km ON b.Model_ID = km.Model_ID LEFT JOIN kt ON b.Date_ID = kt.Date_ID
  GROUP BY ALL)
SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key FROM s
"""

BACKFILL_IN_WINDOWS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, CAST(sum(Revenue) AS BIGINT) AS Revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold,
       CAST(sum(Revenue) AS DOUBLE) / nullif(CAST(sum(Units_Sold) AS DOUBLE), 0) AS RevPerUnit
FROM sales_landing WHERE Date_ID IS NOT NULL
GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID
"""

_KEY_MAPS = """
kb AS (SELECT Branch_ID, min(dim_branch_key) AS k FROM dim_branch WHERE Branch_ID IS NOT NULL GROUP BY 1),
kd AS (SELECT Dealer_ID, min(dim_dealer_key) AS k FROM dim_dealer WHERE Dealer_ID IS NOT NULL GROUP BY 1),
km AS (SELECT Model_ID, min(dim_model_key) AS k FROM dim_model WHERE Model_ID IS NOT NULL GROUP BY 1),
kt AS (SELECT Date_ID, min(dim_date_key) AS k FROM dim_date WHERE Date_ID IS NOT NULL GROUP BY 1)"""

STAR_KEY_LOOKUP_SQL = f"""
WITH {_KEY_MAPS}
SELECT b.Revenue, b.Units_Sold, CAST(b.Revenue AS DOUBLE) / nullif(CAST(b.Units_Sold AS DOUBLE), 0) AS RevPerUnit,
       kb.k AS dim_branch_key, kd.k AS dim_dealer_key, km.k AS dim_model_key, kt.k AS dim_date_key
FROM sales_landing b
LEFT JOIN kb ON b.Branch_ID = kb.Branch_ID LEFT JOIN kd ON b.Dealer_ID = kd.Dealer_ID
LEFT JOIN km ON b.Model_ID = km.Model_ID LEFT JOIN kt ON b.Date_ID = kt.Date_ID
"""

COUNT_NEW_MEMBERS_SQL = f"""
WITH {_BATCH}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dimension, count(*) AS batch_members,
       count(*) FILTER (WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)) AS known_members,
       count(*) FILTER (WHERE {c} NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)) AS new_members
FROM (SELECT DISTINCT {c} FROM batch WHERE {c} IS NOT NULL)"""
    for t, c in [("dim_branch", "Branch_ID"), ("dim_dealer", "Dealer_ID"),
                 ("dim_model", "Model_ID"), ("dim_date", "Date_ID")])

CHANGED_BRANCH_NAMES_SQL = f"""
WITH {_BATCH},
m AS (SELECT Branch_ID, BranchName FROM (SELECT Branch_ID, BranchName, row_number() OVER
      (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
      FROM batch WHERE Branch_ID IS NOT NULL) WHERE rn = 1)
SELECT d.Branch_ID, d.dim_branch_key, d.BranchName AS old_name, m.BranchName AS new_name
FROM dim_branch d JOIN m ON d.Branch_ID = m.Branch_ID
WHERE d.BranchName IS DISTINCT FROM m.BranchName
"""

NEXT_SURROGATE_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dimension, CAST(coalesce(max({k}), 0) + 1 AS BIGINT) AS next_key FROM {t}"
    for t, k in [("dim_branch", "dim_branch_key"), ("dim_dealer", "dim_dealer_key"),
                 ("dim_model", "dim_model_key"), ("dim_date", "dim_date_key")])

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT Dealer_ID, CAST((SELECT coalesce(max(dim_dealer_key), 0) FROM dim_dealer)
                       + row_number() OVER (ORDER BY Dealer_ID) AS BIGINT) AS dim_dealer_key
FROM (SELECT DISTINCT Dealer_ID FROM sales_landing WHERE Dealer_ID IS NOT NULL
      AND Dealer_ID NOT IN (SELECT Dealer_ID FROM dim_dealer WHERE Dealer_ID IS NOT NULL))
"""

FACT_MERGE_CONFLICTS_SQL = f"""
WITH {_BATCH},
nb AS ({LOAD_DIM_BRANCH_SQL}),
nd AS ({LOAD_DIM_DEALER_SQL}),
nm AS ({LOAD_DIM_MODEL_SQL}),
nt AS ({LOAD_DIM_DATE_SQL}),
kb AS (SELECT Branch_ID, min(dim_branch_key) AS k FROM nb WHERE Branch_ID IS NOT NULL GROUP BY 1),
kd AS (SELECT Dealer_ID, min(dim_dealer_key) AS k FROM nd WHERE Dealer_ID IS NOT NULL GROUP BY 1),
km AS (SELECT Model_ID, min(dim_model_key) AS k FROM nm WHERE Model_ID IS NOT NULL GROUP BY 1),
kt AS (SELECT Date_ID, min(dim_date_key) AS k FROM nt WHERE Date_ID IS NOT NULL GROUP BY 1),
src AS (
  SELECT kb.k AS dim_branch_key, kd.k AS dim_dealer_key, km.k AS dim_model_key, kt.k AS dim_date_key,
         count(*) AS source_rows
  FROM batch b
  LEFT JOIN kb ON b.Branch_ID = kb.Branch_ID LEFT JOIN kd ON b.Dealer_ID = kd.Dealer_ID
  LEFT JOIN km ON b.Model_ID = km.Model_ID LEFT JOIN kt ON b.Date_ID = kt.Date_ID
  GROUP BY ALL HAVING count(*) > 1),
tgt AS (SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key, count(*) AS target_rows
        FROM factsales GROUP BY ALL)
SELECT s.dim_branch_key, s.dim_dealer_key, s.dim_model_key, s.dim_date_key, s.source_rows, t.target_rows
FROM src s JOIN tgt t
  ON s.dim_branch_key IS NOT DISTINCT FROM t.dim_branch_key AND s.dim_dealer_key IS NOT DISTINCT FROM t.dim_dealer_key
 AND s.dim_model_key IS NOT DISTINCT FROM t.dim_model_key AND s.dim_date_key IS NOT DISTINCT FROM t.dim_date_key
"""
