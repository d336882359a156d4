"""Data-quality audits and member histories over the landing table and the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.operators.lookup import attribute_by_key
from starmill.operators.ranking import with_positions
from starmill.operators.transforms import deal_rows, drop_duplicate_rows, parts_for
from starmill.plans.silver import build_silver
from starmill.plans.star import denormalize
from starmill.sources import sales


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return sales.landing(spark, folder)


def landing_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Rows occurring more than once (all eleven columns equal, NULL equal to NULL)."""
    return (deal_rows(rows, *S.LANDING_COLUMNS).groupBy(*S.LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def landing_exact_duplicates_from(spark: SparkSession, folder: str) -> DataFrame:
    return landing_exact_duplicates(_landing(spark, folder))


LANDING_EXACT_DUPLICATES_SQL = f"""
SELECT {', '.join(S.LANDING_COLUMNS)}, count(*) AS copies FROM sales_landing
GROUP BY ALL HAVING count(*) > 1
"""


def landing_null_profile(rows: DataFrame) -> DataFrame:
    """Per landing column: NULLs, distinct values and text length range.

    The columns are unpivoted to (column, text) pairs, deduplicated per
    column with a partial aggregate, and then summarised per column, so
    every column's distinct count is computed in one distributed pass.
    """
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in S.LANDING_COLUMNS])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count("v").alias("distinct_values"),
        F.min(F.char_length("v")).cast("int").alias("min_length"),
        F.max(F.char_length("v")).cast("int").alias("max_length"))
    names = rows.sparkSession.createDataFrame([(c,) for c in S.LANDING_COLUMNS], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name", F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_length", "max_length")


def landing_null_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return landing_null_profile(_landing(spark, folder))


LANDING_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows, count(DISTINCT {c}) AS distinct_values,
       CAST(min(length(CAST({c} AS VARCHAR))) AS INTEGER) AS min_length,
       CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length FROM sales_landing"""
    for c in S.LANDING_COLUMNS)

# The usual ID shapes, exact and case-sensitive.
ID_SHAPES = {
    "Branch_ID": r"BR[0-9]+",
    "Dealer_ID": r"DLR[0-9]+",
    "Model_ID": r"[A-Za-z]+-M[0-9]+",
    "Date_ID": r"DT[0-9]{5}",
}


def id_format_anomalies(rows: DataFrame) -> DataFrame:
    """ID values that break their column's usual shape, with row counts."""
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.col(c).rlike(rf"\A{p}\z").alias("_ok"))
        for c, p in ID_SHAPES.items()])).alias("p")).select("p.*")
    return (pairs.where(F.col("value").isNotNull() & ~F.col("_ok"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def id_format_anomalies_from(spark: SparkSession, folder: str) -> DataFrame:
    return id_format_anomalies(_landing(spark, folder))


ID_FORMAT_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM sales_landing
WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{p}') GROUP BY {c}"""
    for c, p in ID_SHAPES.items())


def date_id_calendar_conflicts(rows: DataFrame) -> DataFrame:
    """Date_IDs whose rows carry more than one (Year, Month, Day)."""
    triples = (rows.where(F.col("Date_ID").isNotNull())
               .groupBy("Date_ID", "Year", "Month", "Day").agg(F.count(F.lit(1)).alias("_n")))
    top = F.min(F.struct((-F.col("_n")).alias("k"), "Year", "Month", "Day"))
    per = triples.groupBy("Date_ID").agg(
        F.count(F.lit(1)).alias("triples"), F.sum("_n").cast("long").alias("rows"), top.alias("_t"))
    return per.where(F.col("triples") >= 2).select(
        "Date_ID", "triples", "rows", F.col("_t.Year").alias("top_year"),
        F.col("_t.Month").alias("top_month"), F.col("_t.Day").alias("top_day"))


def date_id_calendar_conflicts_from(spark: SparkSession, folder: str) -> DataFrame:
    return date_id_calendar_conflicts(_landing(spark, folder))


DATE_ID_CALENDAR_CONFLICTS_SQL = """
WITH t AS (SELECT Date_ID, Year, Month, Day, count(*) AS n FROM sales_landing WHERE Date_ID IS NOT NULL
           GROUP BY Date_ID, Year, Month, Day),
r AS (SELECT *, row_number() OVER (PARTITION BY Date_ID ORDER BY n DESC, Year ASC NULLS FIRST,
                                   Month ASC NULLS FIRST, Day ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY Date_ID) AS triples, sum(n) OVER (PARTITION BY Date_ID) AS rows FROM t)
SELECT Date_ID, triples, CAST(rows AS BIGINT) AS rows, Year AS top_year, Month AS top_month, Day AS top_day
FROM r WHERE rn = 1 AND triples >= 2
"""


def _span() -> list[Column]:
    return [F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id")]


def _per_day(rows: DataFrame, keys: list[str], member: list[str]) -> DataFrame:
    """Sales rows and units of each combination of ``keys`` and Date_ID. Spark sorts
    rows to find the least or greatest text; this needs no order, and leaves at
    most a calendar's worth of rows per member to sort. Those that are equal in
    ``member`` come in the same part, and more rows make more parts, not larger ones."""
    parts = parts_for(rows)
    days = (rows.repartition(parts, *keys, "Date_ID").groupBy(*keys, "Date_ID")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("Units_Sold").alias("units")))
    return days.repartition(parts, *member)


def _name_versions(rows: DataFrame, bk: str, attribute: str) -> DataFrame:
    return (_per_day(rows.where(F.col(bk).isNotNull()), [bk, attribute], [bk, attribute]).groupBy(bk, attribute)
            .agg(*_span(), F.sum("n").alias("sales_rows")))


def distinct_branch_members(rows: DataFrame) -> DataFrame:
    """Distinct (Branch_ID, BranchName) pairs, as the branch dimension load reads them."""
    return rows.select("Branch_ID", "BranchName").distinct()


def distinct_branch_members_from(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_branch_members(_landing(spark, folder))


DISTINCT_BRANCH_MEMBERS_SQL = "SELECT DISTINCT Branch_ID, BranchName FROM sales_landing"


def branch_name_versions(rows: DataFrame) -> DataFrame:
    """Each name a branch was landed with and the Date_ID span of that name."""
    return _name_versions(rows, "Branch_ID", "BranchName")


def branch_name_versions_from(spark: SparkSession, folder: str) -> DataFrame:
    return branch_name_versions(_landing(spark, folder))


BRANCH_NAME_VERSIONS_SQL = """
SELECT Branch_ID, BranchName, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id, count(*) AS sales_rows
FROM sales_landing WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID, BranchName
"""


def dealer_name_versions(rows: DataFrame) -> DataFrame:
    """Each name a dealer was landed with and the Date_ID span of that name:
    the history a type-1 dealer dimension overwrites."""
    return _name_versions(rows, "Dealer_ID", "DealerName")


def dealer_name_versions_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_name_versions(_landing(spark, folder))


DEALER_NAME_VERSIONS_SQL = """
SELECT Dealer_ID, DealerName, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id, count(*) AS sales_rows
FROM sales_landing WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID, DealerName
"""


def dealer_first_last_sale(rows: DataFrame) -> DataFrame:
    """Each dealer's first and last Date_ID, sales rows and number of branches."""
    return (_per_day(rows.where(F.col("Dealer_ID").isNotNull()), ["Dealer_ID", "Branch_ID"], ["Dealer_ID"])
            .groupBy("Dealer_ID")
            .agg(*_span(), F.sum("n").alias("sales_rows"), F.count_distinct("Branch_ID").alias("branches")))


def dealer_first_last_sale_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_first_last_sale(_landing(spark, folder))


DEALER_FIRST_LAST_SALE_SQL = """
SELECT Dealer_ID, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id, count(*) AS sales_rows,
       count(DISTINCT Branch_ID) AS branches
FROM sales_landing WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
"""


def branch_dealer_pairs(rows: DataFrame) -> DataFrame:
    """Every branch and dealer pair that traded, with rows, units and Date_ID span."""
    pair = ["Branch_ID", "Dealer_ID"]
    return (_per_day(rows.where("Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL"), pair, pair)
            .groupBy(*pair).agg(F.sum("n").alias("sales_rows"), F.sum("units").alias("units"), *_span()))


def branch_dealer_pairs_from(spark: SparkSession, folder: str) -> DataFrame:
    return branch_dealer_pairs(_landing(spark, folder))


BRANCH_DEALER_PAIRS_SQL = """
SELECT Branch_ID, Dealer_ID, count(*) AS sales_rows, CAST(sum(Units_Sold) AS BIGINT) AS units,
       min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id
FROM sales_landing WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Branch_ID, Dealer_ID
"""

# Cutoff Date_ID after which a dealer counts as active.
INACTIVE_CUTOFF = "DT02035"


def inactive_dealers(dim_dealer: DataFrame, rows: DataFrame, cutoff: str) -> DataFrame:
    """Dimension rows of dealers with no landed sale after ``cutoff``."""
    days = drop_duplicate_rows(rows.where(F.col("Dealer_ID").isNotNull()).select("Dealer_ID", "Date_ID"), "Dealer_ID")
    last = (days.groupBy(F.col("Dealer_ID").alias("_d"))
            .agg(F.max("Date_ID").alias("last_date_id")))
    j = dim_dealer.where(F.col("Dealer_ID").isNotNull()).join(
        last, F.col("Dealer_ID") == F.col("_d"), "left")
    active = F.col("last_date_id").isNotNull() & (F.col("last_date_id") > F.lit(cutoff))
    return j.where(~active).select("Dealer_ID", "dim_dealer_key", "last_date_id")


def inactive_dealers_from(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_dealers(sales.dimension(spark, folder, S.DIM_DEALER), _landing(spark, folder),
                            INACTIVE_CUTOFF)


INACTIVE_DEALERS_SQL = """
WITH l AS (SELECT Dealer_ID, max(Date_ID) AS last_date_id FROM sales_landing WHERE Dealer_ID IS NOT NULL GROUP BY 1)
SELECT d.Dealer_ID, d.dim_dealer_key, l.last_date_id FROM dim_dealer d LEFT JOIN l ON d.Dealer_ID = l.Dealer_ID
WHERE d.Dealer_ID IS NOT NULL AND (l.last_date_id IS NULL OR l.last_date_id <= 'DT02035')
"""


def new_members_by_date(rows: DataFrame) -> DataFrame:
    """How many dealers and models make their first landed sale on each Date_ID."""
    def firsts(col: str, out: str) -> DataFrame:
        days = drop_duplicate_rows(rows.where(F.col(col).isNotNull()).select(col, "Date_ID"), col)
        f = (days.groupBy(col).agg(F.min("Date_ID").alias("Date_ID"))
             .where(F.col("Date_ID").isNotNull()))
        return f.groupBy("Date_ID").agg(F.count(F.lit(1)).alias(out))
    d, m = firsts("Dealer_ID", "new_dealers"), firsts("Model_ID", "new_models")
    return d.join(m, "Date_ID", "full").select(
        "Date_ID", F.coalesce("new_dealers", F.lit(0)).alias("new_dealers"),
        F.coalesce("new_models", F.lit(0)).alias("new_models"))


def new_members_by_date_from(spark: SparkSession, folder: str) -> DataFrame:
    return new_members_by_date(_landing(spark, folder))


NEW_MEMBERS_BY_DATE_SQL = """
WITH d AS (SELECT f AS Date_ID, count(*) AS n FROM (SELECT Dealer_ID, min(Date_ID) AS f FROM sales_landing
           WHERE Dealer_ID IS NOT NULL GROUP BY 1) WHERE f IS NOT NULL GROUP BY 1),
m AS (SELECT f AS Date_ID, count(*) AS n FROM (SELECT Model_ID, min(Date_ID) AS f FROM sales_landing
      WHERE Model_ID IS NOT NULL GROUP BY 1) WHERE f IS NOT NULL GROUP BY 1)
SELECT coalesce(d.Date_ID, m.Date_ID) AS Date_ID, coalesce(d.n, 0) AS new_dealers, coalesce(m.n, 0) AS new_models
FROM d FULL JOIN m ON d.Date_ID = m.Date_ID
"""


def dealer_churn_by_year(rows: DataFrame) -> DataFrame:
    """Per year: active dealers, newly active ones, and those not active the next year."""
    active = (rows.where(F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull())
              .select("Dealer_ID", "Year").distinct())
    first = active.groupBy(F.col("Dealer_ID").alias("_d")).agg(F.min("Year").alias("_first"))
    nxt = active.select(F.col("Dealer_ID").alias("_n_d"), (F.col("Year") - 1).alias("_n_y"),
                        F.lit(True).alias("_next"))
    j = (active.join(first, F.col("Dealer_ID") == F.col("_d"))
         .join(nxt, (F.col("Dealer_ID") == F.col("_n_d")) & (F.col("Year") == F.col("_n_y")), "left"))
    per = j.groupBy("Year").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("_first") == F.col("Year"), True)).alias("new"),
        F.count(F.when(F.col("_next").isNull(), True)).alias("churned"))
    top = active.agg(F.max("Year").alias("_top"))
    return per.crossJoin(top).select(
        "Year", "active", "new",
        F.when(F.col("Year") == F.col("_top"), F.lit(None)).otherwise(F.col("churned"))
        .cast("long").alias("churned"))


def dealer_churn_by_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_churn_by_year(_landing(spark, folder))


DEALER_CHURN_BY_YEAR_SQL = """
WITH a AS (SELECT DISTINCT Dealer_ID, Year FROM sales_landing WHERE Dealer_ID IS NOT NULL AND Year IS NOT NULL),
f AS (SELECT Dealer_ID, min(Year) AS fy FROM a GROUP BY 1)
SELECT a.Year, count(*) AS active, count(*) FILTER (WHERE f.fy = a.Year) AS new,
       CASE WHEN a.Year = (SELECT max(Year) FROM a) THEN NULL
            ELSE count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.Dealer_ID = a.Dealer_ID AND b.Year = a.Year + 1)) END AS churned
FROM a JOIN f ON a.Dealer_ID = f.Dealer_ID GROUP BY a.Year
"""


def fact_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: NULL keys, and keys that point to no dimension row."""
    out = None
    for spec in S.DIMENSIONS:
        sk = spec.surrogate_key
        keys = dims[spec.name].select(F.col(sk).alias("_k")).distinct()
        flagged = fact.select(sk).join(keys, F.col(sk) == F.col("_k"), "left")
        orphan = F.col(sk).isNotNull() & F.col("_k").isNull()
        part = flagged.agg(
            F.lit(sk).alias("key_column"),
            F.count(F.when(F.col(sk).isNull(), True)).alias("null_rows"),
            F.count(F.when(orphan, True)).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, F.col(sk))).alias("orphan_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def _dims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {spec.name: sales.dimension(spark, folder, spec) for spec in S.DIMENSIONS}


def fact_orphan_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    return fact_orphan_keys(sales.fact(spark, folder), _dims(spark, folder))


FACT_ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS key_column, count(*) FILTER (WHERE f.{k} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t})) AS orphan_rows,
       count(DISTINCT CASE WHEN f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t}) THEN f.{k} END) AS orphan_keys
FROM factsales f"""
    for t, k in [("dim_branch", "dim_branch_key"), ("dim_dealer", "dim_dealer_key"),
                 ("dim_model", "dim_model_key"), ("dim_date", "dim_date_key")])


def dimension_key_integrity(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: IDs with several rows, keys with several rows, NULL IDs."""
    out = None
    for spec in S.DIMENSIONS:
        d, bk, sk = dims[spec.name], spec.business_key, spec.surrogate_key
        ids = (d.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.count(F.lit(1)).alias("rows"))
               .where("rows > 1").select(F.lit("id_with_keys").alias("problem"),
                                         F.col(bk).alias("value"), "rows"))
        keys = (d.groupBy(sk).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                .select(F.lit("key_with_rows").alias("problem"), F.col(sk).cast("string").alias("value"), "rows"))
        nulls = (d.where(F.col(bk).isNull()).groupBy(sk).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("null_id").alias("problem"), F.col(sk).cast("string").alias("value"), "rows"))
        part = ids.unionByName(keys).unionByName(nulls).select(
            F.lit(spec.name).alias("dimension"), "problem", "value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def dimension_key_integrity_from(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_key_integrity(_dims(spark, folder))


DIMENSION_KEY_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dimension, 'id_with_keys' AS problem, {b} AS value, count(*) AS rows FROM {t}
WHERE {b} IS NOT NULL GROUP BY {b} HAVING count(*) > 1
UNION ALL
SELECT '{t}', 'key_with_rows', CAST({k} AS VARCHAR), count(*) FROM {t} GROUP BY {k} HAVING count(*) > 1
UNION ALL
SELECT '{t}', 'null_id', CAST({k} AS VARCHAR), count(*) FROM {t} WHERE {b} IS NULL GROUP BY {k}"""
    for t, b, k in [("dim_branch", "Branch_ID", "dim_branch_key"), ("dim_dealer", "Dealer_ID", "dim_dealer_key"),
                    ("dim_model", "Model_ID", "dim_model_key"), ("dim_date", "Date_ID", "dim_date_key")])


def fact_with_dimensions_from(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with the business IDs and attributes of its members."""
    return denormalize(sales.fact(spark, folder), _dims(spark, folder))


def _resolver(t: str, b: str, a: str | None, k: str) -> str:
    attr_col = f", {a}" if a else ""
    attr_order = f", {a} ASC NULLS FIRST" if a else ""
    return (f"(SELECT {k}, {b}{attr_col} FROM (SELECT *, row_number() OVER (PARTITION BY {k} "
            f"ORDER BY {b} ASC NULLS LAST{attr_order}) AS rn FROM {t}) WHERE rn = 1)")


_RESOLVE = {
    "b": _resolver("dim_branch", "Branch_ID", "BranchName", "dim_branch_key"),
    "d": _resolver("dim_dealer", "Dealer_ID", "DealerName", "dim_dealer_key"),
    "m": _resolver("dim_model", "Model_ID", "model_category", "dim_model_key"),
    "t": _resolver("dim_date", "Date_ID", None, "dim_date_key"),
}

FACT_WITH_DIMENSIONS_SQL = f"""
SELECT f.Revenue, f.Units_Sold, f.RevPerUnit, b.Branch_ID, b.BranchName, d.Dealer_ID, d.DealerName,
       m.Model_ID, m.model_category, t.Date_ID
FROM factsales f
LEFT JOIN {_RESOLVE['b']} b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN {_RESOLVE['d']} d ON f.dim_dealer_key = d.dim_dealer_key
LEFT JOIN {_RESOLVE['m']} m ON f.dim_model_key = m.dim_model_key
LEFT JOIN {_RESOLVE['t']} t ON f.dim_date_key = t.dim_date_key
"""


def fact_silver_reconciliation(rows: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Business-ID combinations whose fact measures disagree with the landed
    rows they come from, within the Date_IDs the date dimension covers."""
    ids = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]
    # The scope bound is one value, read once so it reaches both scans as a literal.
    top = dims["dim_date"].agg(F.max("Date_ID")).first()[0]
    in_scope = F.col("Date_ID") <= F.lit(top) if top is not None else F.lit(False)
    silver = (rows.where(in_scope)
              .groupBy(*ids).agg(F.sum("Revenue").cast("long").alias("silver_revenue"),
                                 F.sum("Units_Sold").cast("long").alias("silver_units")))
    resolved = fact
    for spec in S.DIMENSIONS:
        m = attribute_by_key(dims[spec.name], spec).select(spec.surrogate_key, spec.business_key)
        resolved = resolved.join(m, spec.surrogate_key, "left")
    f = (resolved.where(in_scope)
         .groupBy(*[F.col(c).alias(f"_f_{c}") for c in ids])
         .agg(F.sum("Revenue").cast("long").alias("fact_revenue"),
              F.sum("Units_Sold").cast("long").alias("fact_units")))
    cond = [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in ids]
    j = silver.join(f, cond, "full")
    differs = (~F.col("silver_revenue").eqNullSafe(F.col("fact_revenue"))
               | ~F.col("silver_units").eqNullSafe(F.col("fact_units")))
    # A match is NULL-safe equality, so either side's IDs name the combination.
    return j.where(differs).select(
        *[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) for c in ids],
        "silver_revenue", "fact_revenue", "silver_units", "fact_units")


def fact_silver_reconciliation_from(spark: SparkSession, folder: str) -> DataFrame:
    return fact_silver_reconciliation(_landing(spark, folder), sales.fact(spark, folder),
                                      _dims(spark, folder))


FACT_SILVER_RECONCILIATION_SQL = f"""
WITH scope AS (SELECT max(Date_ID) AS top FROM dim_date),
s AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, CAST(sum(Revenue) AS BIGINT) AS silver_revenue,
             CAST(sum(Units_Sold) AS BIGINT) AS silver_units
      FROM sales_landing WHERE Date_ID <= (SELECT top FROM scope) GROUP BY ALL),
r AS (SELECT b.Branch_ID, d.Dealer_ID, m.Model_ID, t.Date_ID, f.Revenue, f.Units_Sold FROM factsales f
      LEFT JOIN {_RESOLVE['b']} b ON f.dim_branch_key = b.dim_branch_key
      LEFT JOIN {_RESOLVE['d']} d ON f.dim_dealer_key = d.dim_dealer_key
      LEFT JOIN {_RESOLVE['m']} m ON f.dim_model_key = m.dim_model_key
      LEFT JOIN {_RESOLVE['t']} t ON f.dim_date_key = t.dim_date_key),
fa AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, CAST(sum(Revenue) AS BIGINT) AS fact_revenue,
              CAST(sum(Units_Sold) AS BIGINT) AS fact_units
       FROM r WHERE Date_ID <= (SELECT top FROM scope) GROUP BY ALL)
SELECT coalesce(s.Branch_ID, fa.Branch_ID) AS Branch_ID, coalesce(s.Dealer_ID, fa.Dealer_ID) AS Dealer_ID,
       coalesce(s.Model_ID, fa.Model_ID) AS Model_ID, coalesce(s.Date_ID, fa.Date_ID) AS Date_ID,
       s.silver_revenue, fa.fact_revenue, s.silver_units, fa.fact_units
FROM s FULL JOIN fa ON s.Branch_ID IS NOT DISTINCT FROM fa.Branch_ID AND s.Dealer_ID IS NOT DISTINCT FROM fa.Dealer_ID
 AND s.Model_ID IS NOT DISTINCT FROM fa.Model_ID AND s.Date_ID IS NOT DISTINCT FROM fa.Date_ID
WHERE s.silver_revenue IS DISTINCT FROM fa.fact_revenue OR s.silver_units IS DISTINCT FROM fa.fact_units
"""


def category_mix_by_branch(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Units per branch and model category from the star, with each
    category's share of its branch."""
    b = attribute_by_key(dims["dim_branch"], S.DIM_BRANCH).select("dim_branch_key", "Branch_ID")
    m = attribute_by_key(dims["dim_model"], S.DIM_MODEL).select("dim_model_key", "model_category")
    agg = (fact.join(b, "dim_branch_key", "left").join(m, "dim_model_key", "left")
           .groupBy("Branch_ID", "model_category").agg(F.sum("Units_Sold").cast("long").alias("units")))
    per_branch = agg.groupBy(F.col("Branch_ID").alias("_b")).agg(
        F.sum("units").cast("long").alias("branch_units"))
    j = agg.join(per_branch, F.col("Branch_ID").eqNullSafe(F.col("_b")), "left")
    share = F.try_divide(F.col("units").cast("double"), F.col("branch_units").cast("double"))
    return j.select("Branch_ID", "model_category", "units", "branch_units", share.alias("share"))


def category_mix_by_branch_from(spark: SparkSession, folder: str) -> DataFrame:
    return category_mix_by_branch(sales.fact(spark, folder), _dims(spark, folder))


CATEGORY_MIX_BY_BRANCH_SQL = f"""
WITH a AS (SELECT b.Branch_ID, m.model_category, CAST(sum(f.Units_Sold) AS BIGINT) AS units FROM factsales f
           LEFT JOIN {_RESOLVE['b']} b ON f.dim_branch_key = b.dim_branch_key
           LEFT JOIN {_RESOLVE['m']} m ON f.dim_model_key = m.dim_model_key GROUP BY ALL),
t AS (SELECT Branch_ID, CAST(sum(units) AS BIGINT) AS branch_units FROM a GROUP BY 1)
SELECT a.Branch_ID, a.model_category, a.units, t.branch_units,
       CAST(a.units AS DOUBLE) / nullif(CAST(t.branch_units AS DOUBLE), 0) AS share
FROM a JOIN t ON a.Branch_ID IS NOT DISTINCT FROM t.Branch_ID
"""

# Share of total revenue the Pareto set must reach.
PARETO_SHARE = 0.8


def dealer_revenue_pareto(rows: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """The smallest set of top dealers (revenue descending, then ID) that
    together make ``share`` of all revenue. Positions and running revenue come
    from a range-partitioned prefix sum, so no single task sees every dealer."""
    per = (rows.where(F.col("Dealer_ID").isNotNull()).groupBy("Dealer_ID")
           .agg(F.sum("Revenue").cast("long").alias("revenue")).where(F.col("revenue").isNotNull()))
    total = per.agg(F.sum("revenue").alias("_total"))
    ranked = with_positions(per, [F.col("revenue").desc(), F.col("Dealer_ID").asc()],
                            out="position", running=("revenue", "_cum"))
    j = ranked.crossJoin(total).where(F.col("_total") > 0)
    j = j.withColumn("cumulative_share", F.col("_cum").cast("double") / F.col("_total").cast("double"))
    first_over = j.where(F.col("cumulative_share") >= F.lit(share)).agg(F.min("position").alias("_stop"))
    return (j.crossJoin(first_over).where(F.col("position") <= F.col("_stop"))
            .select(F.col("position").cast("long").alias("position"), "Dealer_ID", "revenue",
                    "cumulative_share"))


def dealer_revenue_pareto_from(spark: SparkSession, folder: str) -> DataFrame:
    return dealer_revenue_pareto(_landing(spark, folder))


DEALER_REVENUE_PARETO_SQL = """
WITH p AS (SELECT Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM sales_landing
           WHERE Dealer_ID IS NOT NULL GROUP BY 1 HAVING sum(Revenue) IS NOT NULL),
t AS (SELECT sum(revenue) AS total FROM p),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, Dealer_ID) AS position, Dealer_ID, revenue,
             CAST(sum(revenue) OVER (ORDER BY revenue DESC, Dealer_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / CAST((SELECT total FROM t) AS DOUBLE) AS cumulative_share FROM p WHERE (SELECT total FROM t) > 0)
SELECT position, Dealer_ID, revenue, cumulative_share FROM r
WHERE position <= (SELECT min(position) FROM r WHERE cumulative_share >= 0.8)
"""


def quartiles(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact 25th and 75th percentiles of ``value`` per ``group``, linearly
    interpolated between closest ranks. Equal values are counted first, and the
    running counts come from the distributed position operator, so a large
    group is never sorted in one task."""
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_times"))
    ranked = with_positions(counts, [value], [group], out="_pos", running=("_times", "_upto"))
    sizes = counts.groupBy(F.col(group).alias("_g")).agg(F.sum("_times").alias("_all"))
    rank = lambda q: F.lit(1.0) + F.lit(q) * (F.col("_all") - 1)
    wanted = (sizes.select("_g", F.explode(F.array(*[F.struct(F.lit(q).alias("q"), rank(q).alias("h")) for q in (0.25, 0.75)]))
                           .alias("w")).select("_g", "w.q", "w.h")
              .withColumn("rank", F.explode(F.array(F.floor("h"), F.ceil("h")))))
    ends = (ranked.join(wanted, F.col(group).eqNullSafe(F.col("_g")) & (F.col("rank") <= F.col("_upto"))
                        & (F.col("rank") > F.col("_upto") - F.col("_times")))
            .groupBy("_g", "q", "h").agg(F.min(value).alias("low"), F.max(value).alias("high")))
    at = F.col("low") + (F.col("h") - F.floor("h")) * (F.col("high") - F.col("low"))
    return ends.groupBy(F.col("_g").alias(group)).agg(
        F.max(F.when(F.col("q") == 0.25, at)).alias("q1"), F.max(F.when(F.col("q") == 0.75, at)).alias("q3"))


# Width of the fence around the quartile range, in interquartile ranges.
OUTLIER_FENCE = 3.0


def revenue_outliers_per_category(silver: DataFrame, fence: float = OUTLIER_FENCE) -> DataFrame:
    """Rows whose revenue per unit lies beyond ``fence`` interquartile ranges
    outside their category's quartiles."""
    q = quartiles(silver, "model_category", "RevPerUnit").withColumnRenamed("model_category", "_c")
    j = silver.where(F.col("RevPerUnit").isNotNull()).join(
        q, F.col("model_category").eqNullSafe(F.col("_c")))
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("RevPerUnit") < F.col("q1") - F.lit(fence) * iqr) | (
        F.col("RevPerUnit") > F.col("q3") + F.lit(fence) * iqr)
    return j.where(out).select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "model_category",
                               "RevPerUnit", "q1", "q3")


def revenue_outliers_per_category_from(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_outliers_per_category(build_silver(_landing(spark, folder)))


REVENUE_OUTLIERS_PER_CATEGORY_SQL = """
WITH s AS (SELECT *, CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
                     ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
                  CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit FROM sales_landing),
q AS (SELECT model_category, quantile_cont(RevPerUnit, 0.25) AS q1, quantile_cont(RevPerUnit, 0.75) AS q3
      FROM s WHERE RevPerUnit IS NOT NULL GROUP BY 1)
SELECT s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Date_ID, s.model_category, s.RevPerUnit, q.q1, q.q3
FROM s JOIN q ON s.model_category IS NOT DISTINCT FROM q.model_category
WHERE s.RevPerUnit < q.q1 - 3 * (q.q3 - q.q1) OR s.RevPerUnit > q.q3 + 3 * (q.q3 - q.q1)
"""


def bronze_batch_inventory(bronze: DataFrame) -> DataFrame:
    """Per bronze batch folder: its lower bound (the text after ``after=``), rows,
    runs that wrote them and Date_ID range. More than one run means that a
    retry did not replace the failed attempt. Rows are counted per run and date
    first, so a folder of any size is a few rows when the ends are looked for."""
    days = bronze.groupBy("batch_folder", "run_id", "Date_ID").agg(F.count(F.lit(1)).alias("n"))
    after = F.substring_index("batch_folder", "after=", 1)
    bound = F.when(F.contains("batch_folder", F.lit("after=")),
                   F.expr("substring(batch_folder, length(_before) + 7)"))
    return (days.groupBy("batch_folder")
            .agg(F.sum("n").alias("row_count"), F.count_distinct("run_id").alias("runs"),
                 F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id"))
            .withColumn("_before", after)
            .select("batch_folder", bound.alias("lower_bound"), "row_count", "runs", "first_date_id", "last_date_id"))


def bronze_batch_inventory_from(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_batch_inventory(sales.bronze(spark, folder))


BRONZE_BATCH_INVENTORY_SQL = """
SELECT batch_folder, CASE WHEN strpos(batch_folder, 'after=') > 0
       THEN substr(batch_folder, strpos(batch_folder, 'after=') + 6) END AS lower_bound,
       count(*) AS row_count, count(DISTINCT run_id) AS runs,
       min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id
FROM bronze_sales GROUP BY batch_folder
"""

# Date keys per bucket that the profile assumes.
PROFILE_WIDTH = 100


def fact_bucket_profile(fact: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Rows and distinct dates per bucket of ``width`` date keys, to choose a
    bucket width before a backfill. Rows without a date key have a bucket of their own."""
    days = fact.groupBy("dim_date_key").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("dim_date_key") / F.lit(width)).cast("long")
    return days.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("row_count"),
                                                    F.count("dim_date_key").alias("distinct_dates"))


def fact_bucket_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return fact_bucket_profile(sales.fact(spark, folder))


FACT_BUCKET_PROFILE_SQL = f"""
SELECT CAST(floor(dim_date_key / {PROFILE_WIDTH}) AS BIGINT) AS bucket, count(*) AS row_count,
       count(DISTINCT dim_date_key) AS distinct_dates
FROM factsales GROUP BY 1
"""
