"""Repairs of a star that ordinary loads never make: keys damaged by faulty
loads, sales that came too late for their batch, and sales that were withdrawn."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.functions import ratio
from starmill.operators.keys import assign_keys, max_key
from starmill.operators.lookup import star_lookup
from starmill.operators.transforms import drop_duplicate_rows
from starmill.operators.watermark import bookmark_value
from starmill.plans.loads import seeded_star
from starmill.plans.star import Star, fact_rows, for_each_dimension, load_dimensions
from starmill.session import ensure_checkpoint_dir
from starmill.sources import sales
from starmill.sources.files import write_bronze


def surviving_keys(dim: DataFrame, spec: S.DimensionSpec) -> DataFrame:
    """``old, id, new`` for every key of the dimension: the business ID it
    belongs to (the smallest of its rows) and the key that this ID keeps (the
    smallest that belongs to it). Both are NULL if the key has no ID."""
    bk, sk = spec.business_key, spec.surrogate_key
    owners = dim.where(F.col(sk).isNotNull()).groupBy(F.col(sk).alias("old")).agg(F.min(bk).alias("id"))
    kept = owners.where("id IS NOT NULL").groupBy(F.col("id").alias("_id")).agg(F.min("old").alias("new"))
    return owners.join(kept, F.col("id") == F.col("_id"), "left").select("old", "id", "new")


def repaired_dimension(dim: DataFrame, keys: DataFrame, spec: S.DimensionSpec, free: int) -> DataFrame:
    """One row per business ID, with the key it keeps. An ID whose keys all belong
    to others gets a fresh one from ``free`` on. The attribute is that of the
    ID's row with its key, the greatest if there are several."""
    bk, sk = spec.business_key, spec.surrogate_key
    kept = keys.where("old = new").select(F.col("id").alias("_id"), "new")
    rows = dim.where(F.col(bk).isNotNull()).join(kept, F.col(bk) == F.col("_id"), "left")
    best = [F.coalesce(F.col(sk) == F.col("new"), F.lit(False)).alias("own")]
    best += [F.col(spec.attribute)] if spec.attribute else []
    members = rows.groupBy(bk, "new").agg(F.max(F.struct(*best)).alias("best"))
    members = members.select(bk, *([F.col("best")[spec.attribute].alias(spec.attribute)] if spec.attribute else []), "new")
    fresh = assign_keys(members.where("new IS NULL").drop("new"), bk, sk, free)
    return (members.where("new IS NOT NULL").withColumnRenamed("new", sk).select(*spec.columns)
            .unionByName(fresh.select(*spec.columns)))


def repair_star_keys(star: Star) -> DataFrame:
    """Give every business ID of the star one surrogate key and move its fact
    rows there; the repaired fact.

    Keys of members without an ID become NULL in the fact, and keys that no
    dimension row has stay as they are: fresh keys start above them, so no ID
    takes over their rows. The fact is written before the dimensions. A repair
    that stopped in between still finds the old keys when it is run again,
    and on a sound star nothing is written.
    """
    spark, fact = star.spark, star.fact.read()
    ensure_checkpoint_dir(spark)
    dims = {spec.name: star.dimension(spec) for spec in S.DIMENSIONS}
    keys = dict(zip(dims, for_each_dimension(lambda spec: surviving_keys(dims[spec.name], spec).checkpoint())))
    free = {spec.name: 1 + max(max_key(dims[spec.name], spec.surrogate_key), max_key(fact, spec.surrogate_key))
            for spec in S.DIMENSIONS}

    moved, columns = fact, {}
    for spec in S.DIMENSIONS:
        changed = keys[spec.name].where("NOT old <=> new")
        if changed.isEmpty():
            continue
        sk, old, new = spec.surrogate_key, f"_old_{spec.name}", f"_new_{spec.name}"
        moved = moved.join(changed.select(F.col("old").alias(old), F.col("new").alias(new)), F.col(sk) == F.col(old), "left")
        columns[sk] = F.when(F.col(old).isNotNull(), F.col(new)).otherwise(F.col(sk)).alias(sk)
    if columns:
        star.fact.rewrite(moved.select(*[columns.get(c, F.col(c)) for c in S.FACT_COLUMNS]))

    def write(spec: S.DimensionSpec) -> None:
        old = dims[spec.name]
        new = repaired_dimension(old, keys[spec.name], spec, free[spec.name]).checkpoint()
        if not old.exceptAll(new).isEmpty():
            star.gold.write(spec.name, new)
    for_each_dimension(write)
    return star.fact.read()


def repair_star_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the keys of ``folder``'s star; the repaired fact."""
    return repair_star_keys(seeded_star(spark, folder, "repaired-keys"))


def counted_bronze(bronze: DataFrame) -> DataFrame:
    """The landing columns of the rows that each ``batch_folder``'s last run
    wrote; rows of earlier ``run_id`` are left over from failed runs."""
    runs = drop_duplicate_rows(bronze.select("batch_folder", "run_id"), "batch_folder")
    last = runs.groupBy("batch_folder").agg(F.max("run_id").alias("run_id"))
    return bronze.join(last, ["batch_folder", "run_id"]).select(*S.LANDING_COLUMNS)


def _same(ids: list[str], right: dict[str, str]) -> list[Column]:
    return [F.col(c).eqNullSafe(F.col(right[c])) for c in ids]


LATE_SALES = "late_rows long, Revenue long, Units_Sold long, RevPerUnit double"


def catch_up_late_sales(star: Star, landing: DataFrame, bronze: DataFrame, bookmark: str | None) -> DataFrame:
    """Bring sales that were landed after their batch had been taken into bronze
    and the fact.

    Late are the copies of landing rows, from the first Date_ID in ``bronze`` to
    the ``bookmark``, that bronze has fewer of. Missing dimension members are
    added; known ones keep their attributes, which may be newer. A merge
    replaces measures, so the sums of a combination cover all its landing rows.
    The bookmark stays. The bronze batch is written last: until it is there, a
    job that stopped finds the same rows again and merges the same sums.

    Returns each combination of the four IDs that had late rows, with their
    number and the new measures.
    """
    spark = star.spark
    ensure_checkpoint_dir(spark)
    ids = [spec.business_key for spec in S.DIMENSIONS]
    first = bronze.agg(F.min("Date_ID")).first()[0]
    nothing = spark.createDataFrame([], ", ".join(f"{c} string" for c in ids) + ", " + LATE_SALES)
    if first is None or bookmark is None:
        return nothing
    scope = landing.select(*S.LANDING_COLUMNS).where((F.col("Date_ID") >= F.lit(first)) & (F.col("Date_ID") <= F.lit(bookmark)))
    late = scope.exceptAll(counted_bronze(bronze)).checkpoint()
    if late.isEmpty():
        return nothing

    named = {c: f"_{c}" for c in ids}
    late_ids = (late.groupBy(*ids).agg(F.count(F.lit(1)).alias("late_rows"))
                .withColumnsRenamed(named).checkpoint())
    sums = (scope.join(late_ids, _same(ids, named)).groupBy(*ids, "late_rows")
            .agg(F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")))
    found = sums.withColumn("RevPerUnit", ratio("Revenue", "Units_Sold")).select(*nothing.columns).checkpoint()

    load_dimensions(star, late, overwrite=False)
    dims = [(spec, star.dimension(spec)) for spec in S.DIMENSIONS]
    # Several IDs can share a key (all rows without an ID do), so the sums per key
    # take in every row of the dates in question.
    same_days = scope.join(late.select("Date_ID").distinct(), "Date_ID", "left_semi")
    keys = {c: f"_{c}" for c in S.FACT_KEYS}
    touched = drop_duplicate_rows(star_lookup(found, dims, [])).withColumnsRenamed(keys)
    star.fact.merge(fact_rows(same_days, dims).join(touched, _same(S.FACT_KEYS, keys), "left_semi"), S.FACT_KEYS)
    write_bronze(late, star.bronze_root, f"late_{uuid.uuid4().hex}")
    return found


def catch_up_late_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    """Bring ``folder``'s late sales into its star; what changed."""
    star = seeded_star(spark, folder, "late-sales")
    return catch_up_late_sales(star, sales.landing(spark, folder), sales.bronze(spark, folder),
                               bookmark_value(sales.watermark(spark, folder)))


def restate_fact_range(star: Star, bronze: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rebuild the fact rows of the Date_IDs from ``first`` to ``last`` (by
    default all that ``bronze`` has) from the batches' last runs; the new fact.

    Sales that bronze no longer has disappear. Missing dimension members are
    added and known ones stay as they are, and so do the bookmark and all
    fact rows outside the range. The fact changes in one step, and only its
    buckets with a date in the range are rewritten.
    """
    ends = bronze.agg(F.min("Date_ID"), F.max("Date_ID")).first()
    first, last = (ends[0] if first is None else first), (ends[1] if last is None else last)
    if first is None or last is None:
        return star.fact.read()
    inside = F.col("Date_ID").between(F.lit(first), F.lit(last))
    source = counted_bronze(bronze).where(inside)
    load_dimensions(star, source, overwrite=False)
    dims = [(spec, star.dimension(spec)) for spec in S.DIMENSIONS]
    dates = star.dimension(S.DIM_DATE).where(inside).select("dim_date_key")
    star.fact.replace_rows(dates, fact_rows(source, dims))
    return star.fact.read()


def restate_fact_range_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact rows of the dates that ``folder``'s bronze covers; the new fact."""
    return restate_fact_range(seeded_star(spark, folder, "restated"), sales.bronze(spark, folder))


def _key_repair_sql(dim: str, bk: str, sk: str) -> str:
    return f"""o_{dim} AS (SELECT {sk} AS old, min({bk}) AS id FROM {dim} GROUP BY 1),
m_{dim} AS (SELECT o.old, s.new, true AS hit FROM o_{dim} o
  LEFT JOIN (SELECT id, min(old) AS new FROM o_{dim} WHERE id IS NOT NULL GROUP BY 1) s ON o.id = s.id)"""


REPAIR_STAR_KEYS_SQL = "WITH " + ",\n".join(
    _key_repair_sql(s.name, s.business_key, s.surrogate_key) for s in S.DIMENSIONS) + """
SELECT Revenue, Units_Sold, RevPerUnit, """ + ", ".join(
    f"CASE WHEN {s.name}.hit THEN {s.name}.new ELSE f.{s.surrogate_key} END AS {s.surrogate_key}" for s in S.DIMENSIONS) + """
FROM factsales f """ + " ".join(
    f"LEFT JOIN m_{s.name} AS {s.name} ON f.{s.surrogate_key} = {s.name}.old" for s in S.DIMENSIONS)

_COUNTED = """counted AS (SELECT b.* FROM bronze_sales b JOIN
  (SELECT batch_folder, max(run_id) AS run_id FROM bronze_sales GROUP BY 1) r
  ON b.batch_folder = r.batch_folder AND b.run_id = r.run_id)"""
_ALL = ", ".join(S.LANDING_COLUMNS)

CATCH_UP_LATE_SALES_SQL = f"""
WITH {_COUNTED},
scope AS (SELECT * FROM sales_landing WHERE Date_ID >= (SELECT min(Date_ID) FROM bronze_sales)
          AND Date_ID <= (SELECT max(last_load) FROM load_watermark)),
late AS (SELECT {_ALL} FROM scope EXCEPT ALL SELECT {_ALL} FROM counted),
n AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) AS late_rows FROM late GROUP BY ALL)
SELECT n.Branch_ID, n.Dealer_ID, n.Model_ID, n.Date_ID, n.late_rows, CAST(sum(s.Revenue) AS BIGINT) AS Revenue,
       CAST(sum(s.Units_Sold) AS BIGINT) AS Units_Sold,
       CAST(sum(s.Revenue) AS DOUBLE) / nullif(CAST(sum(s.Units_Sold) AS DOUBLE), 0) AS RevPerUnit
FROM n JOIN sales_landing s ON n.Branch_ID IS NOT DISTINCT FROM s.Branch_ID AND n.Dealer_ID IS NOT DISTINCT FROM s.Dealer_ID
  AND n.Model_ID IS NOT DISTINCT FROM s.Model_ID AND n.Date_ID = s.Date_ID
GROUP BY n.Branch_ID, n.Dealer_ID, n.Model_ID, n.Date_ID, n.late_rows
"""


def _added_sql(name: str, bk: str, sk: str) -> str:
    return f"""k_{name} AS (SELECT {bk}, min({sk}) AS k FROM {name} WHERE {bk} IS NOT NULL GROUP BY 1
  UNION ALL SELECT {bk}, (SELECT coalesce(max({sk}), 0) FROM {name}) + row_number() OVER (ORDER BY {bk})
  FROM (SELECT DISTINCT {bk} FROM src WHERE {bk} IS NOT NULL AND {bk} NOT IN
        (SELECT {bk} FROM {name} WHERE {bk} IS NOT NULL)))"""


RESTATE_FACT_RANGE_SQL = f"""
WITH {_COUNTED},
ends AS (SELECT min(Date_ID) AS a, max(Date_ID) AS z FROM bronze_sales),
src AS (SELECT c.* FROM counted c, ends WHERE c.Date_ID BETWEEN a AND z),
""" + ",\n".join(_added_sql(s.name, s.business_key, s.surrogate_key) for s in S.DIMENSIONS) + """,
sums AS (SELECT CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold, """ + ", ".join(
    f"CAST(k_{s.name}.k AS BIGINT) AS {s.surrogate_key}" for s in S.DIMENSIONS) + " FROM src " + " ".join(
    f"LEFT JOIN k_{s.name} ON src.{s.business_key} = k_{s.name}.{s.business_key}" for s in S.DIMENSIONS) + """
  GROUP BY ALL)
SELECT * FROM factsales WHERE dim_date_key IS NULL OR dim_date_key NOT IN
  (SELECT dim_date_key FROM dim_date, ends WHERE Date_ID BETWEEN a AND z)
UNION ALL
SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key FROM sums
"""
