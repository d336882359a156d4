"""Repaired keys, late sales, restated ranges, published names and other jobs on an
existing star, on small made-up tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.plans import catalog, history, loads, repairs
from starmill.plans.star import Star, incremental_star_load
from starmill.sources import sales
from starmill.sources.tables import TableStore


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _fact(spark, keys):
    return spark.createDataFrame([(i, 1, float(i), *k) for i, k in enumerate(keys)], S.FACT_SCHEMA)


@pytest.fixture
def damaged(spark, tmp_path):
    """Made up: B has two keys, C shares key 5 with B, D only has keys of A, and 9 has no ID."""
    star = Star(spark, str(tmp_path / "star"))
    star.gold.write("dim_branch", spark.createDataFrame(
        [("A", "a", 1), ("A", "a", 1), ("B", "old", 5), ("B", "new", 3), ("C", "c", 5), ("C", "c2", 7),
         ("D", "d", 1), (None, "none", 9), ("b", "other", 4)], S.DIM_BRANCH.schema))
    for spec in S.DIMENSIONS[1:]:
        star.gold.write(spec.name, spark.createDataFrame([("x", *["n"][: len(spec.columns) - 2], 1)], spec.schema))
    star.fact.create(_fact(spark, [(k, 1, None, 1) for k in (1, 5, 3, 7, 9, 4, 10, None, 5)]))
    return star


def test_keys_are_repaired_once(spark, damaged):
    got = repairs.repair_star_keys(damaged)
    assert {r[0]: r[3] for r in got.collect()} == {0: 1, 1: 3, 2: 3, 3: 7, 4: None, 5: 4, 6: 10, 7: None, 8: 3}
    # 10 is in the fact without a member, so the fresh key of D is 11.
    branches = _bag(damaged.dimension(S.DIM_BRANCH))
    assert branches == Counter([("A", "a", 1), ("B", "new", 3), ("C", "c2", 7), ("D", "d", 11), ("b", "other", 4)])
    manifests, stored = damaged.fact.bucket_folders(), damaged.gold.versions("dim_branch")
    assert _bag(repairs.repair_star_keys(damaged)) == _bag(got)
    assert damaged.fact.bucket_folders() == manifests and damaged.gold.versions("dim_branch") == stored


def test_repair_of_an_empty_star(spark, tmp_path):
    star = Star(spark, str(tmp_path / "star"))
    for spec in S.DIMENSIONS:
        star.gold.write(spec.name, spark.createDataFrame([], spec.schema))
    assert repairs.repair_star_keys(star).count() == 0


# Made-up sales: branch, dealer, model, revenue, units, date.
def _rows(spark, rows):
    return spark.createDataFrame([(b, d, m, r, u, t, 1, 1, 2020, f"{b} name", None) for b, d, m, r, u, t in rows],
                                 S.LANDING_SCHEMA)


SALE, AGAIN = ("B1", "D1", "M-1", 10, 1, "DT1"), ("B1", None, "M-1", 7, None, "DT2")


def test_late_sales_are_caught_up_once(spark, tmp_path):
    old = _rows(spark, [SALE, AGAIN, ("B1", "D1", "M-1", 3, 1, "DT3")])
    star = Star(spark, str(tmp_path / "star"))
    incremental_star_load(spark, old, star)
    # The failed first run also wrote rows that its retry didn't; they don't count.
    bronze = (old.withColumns({"batch_folder": F.lit("after="), "run_id": F.lit("run-2")})
              .unionByName(_rows(spark, [("B2", "D9", "N-1", 5, 5, "DT2"), SALE]).withColumns(
                  {"batch_folder": F.lit("after="), "run_id": F.lit("run-1")})))
    late = [SALE, AGAIN, AGAIN, ("B2", "D9", "N-1", 5, 5, "DT2")]
    now = old.unionByName(_rows(spark, [*late, ("B1", "D1", "M-1", 1, 1, "DT0"), ("B1", "D1", "M-1", 1, 1, "DT4")]))
    got = repairs.catch_up_late_sales(star, now, bronze, star.bookmark())
    assert _bag(got) == Counter([("B1", "D1", "M-1", "DT1", 1, 20, 2, 10.0), ("B1", None, "M-1", "DT2", 2, 21, None, None),
                                 ("B2", "D9", "N-1", "DT2", 1, 5, 5, 1.0)])
    assert star.bookmark() == "DT3"
    fresh = Star(spark, str(tmp_path / "fresh"))
    incremental_star_load(spark, now.where("Date_ID BETWEEN 'DT1' AND 'DT3'"), fresh)
    measures = S.FACT_MEASURES
    assert _bag(star.fact.read().select(measures)) == _bag(fresh.fact.read().select(measures))
    caught = spark.read.parquet(f"{star.bronze_root}/batch_from=late_*").withColumns(
        {"batch_folder": F.lit("late"), "run_id": F.lit("run-1")})
    assert _bag(caught.select(S.LANDING_COLUMNS)) == _bag(_rows(spark, late))
    assert repairs.catch_up_late_sales(star, now, bronze.unionByName(caught), "DT3").count() == 0
    assert repairs.catch_up_late_sales(star, now, bronze, None).count() == 0


def test_restated_range_loses_withdrawn_sales(spark, odd_dir):
    star = loads.seeded_star(spark, odd_dir, "restated")
    bronze = sales.bronze(spark, odd_dir)
    first = _bag(repairs.restate_fact_range(star, bronze, "DT01500", "DT01600"))
    untouched = star.fact.bucket_folders()
    assert _bag(repairs.restate_fact_range(star, bronze, "DT01500", "DT01600")) == first
    assert len({f for f in star.fact.bucket_folders().values()} & set(untouched.values())) > 0
    emptied = repairs.restate_fact_range(star, bronze.where("Date_ID NOT BETWEEN 'DT01500' AND 'DT01600'"), "DT01500", "DT01600")
    dates = star.dimension(S.DIM_DATE).where("Date_ID BETWEEN 'DT01500' AND 'DT01600'")
    assert emptied.join(dates, "dim_date_key").count() == 0 < emptied.count() < sum(first.values())


def test_names_always_show_the_current_tables(spark, tmp_path):
    star = Star(spark, str(tmp_path / "star"), catalog_schema="gold_names")
    first = _rows(spark, [SALE, AGAIN])
    incremental_star_load(spark, first, star)
    fact = spark.table("gold_names.factsales")
    assert fact.columns == S.FACT_COLUMNS and fact.count() == 2
    more = first.unionByName(_rows(spark, [("B2", "D1", "M-1", 4, 1, "DT3"), ("B2", "D1", "M-1", 4, 1, "DT999")]))
    report = catalog.publish_star_catalog(star, "gold_names", more)
    sizes = {tuple(r)[:2]: tuple(r)[2:] for r in report.collect()}
    assert len(sizes) == 11 and sizes["before", "factsales"] == (2, 17, 1) and sizes["after", "factsales"] == (4, 25, 3)
    assert sizes["before", "dim_branch"][0] == 1 and sizes["after", "dim_branch"][0] == 2 and sizes["after", "silver"] == (2, 8, 2)
    for _ in range(3):
        star.fact.register()
    assert spark.sql("SHOW TABLES IN gold_names LIKE 'factsales_at_*'").count() == 2
    again = catalog.publish_star_catalog(star, "gold_names", more.limit(0))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in again.collect()}["after", "factsales"] == (4, 25, 3)


def test_former_names(spark, tmp_path):
    # Made-up names over time; None, case and edge spaces make no version, a name that returns does.
    names = [("DT1", None), ("DT2", "north "), ("DT3", "North"), ("DT3", "a"), ("DT4", None), ("DT5", "South"), ("DT6", "NORTH"), (None, "x")]
    rows = spark.createDataFrame([("B1", None, "M", 1, 1, d, 1, 1, 2020, n, None) for d, n in names]
                                 + [("B2", None, "M", 5, None, "DT1", 1, 1, 2020, None, None)], S.LANDING_SCHEMA)
    store = TableStore(spark, str(tmp_path))
    got = history.build_star_with_history(rows, store)
    assert _bag(got) == Counter([("branch", "B1", "north", "DT1", "DT5", 5, 5), ("branch", "B1", "South", "DT5", "DT6", 1, 1),
                                 ("branch", "B1", "NORTH", "DT6", None, 1, 1), ("branch", "B2", None, "DT1", None, 5, None)])
    keys = store.read("dim_branch_history").select("dim_branch_key")
    assert sorted(r[0] for r in keys.collect()) == [1, 2, 3, 4]
