"""Physical plans: filters reach the scan, scans read only needed columns,
top-k limits groups before the shuffle, and ranking is range-partitioned."""

import re

import pytest
from pyspark.sql import functions as F

from starmill import schema as S
from starmill.operators import transforms
from starmill.operators.dimension import batch_members
from starmill.operators.ranking import with_positions
from starmill.plans import audits, extract, loads, pricing, reports
from starmill.plans.silver import build_silver
from starmill.sources import sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sales(spark):
    """Made-up sales of a few branches, dealers and models."""
    n = F.col("id")
    made = {"Branch_ID": F.format_string("BR%d", n % 7), "Dealer_ID": F.format_string("DLR%d", n % 50),
            "Model_ID": F.format_string("Izu-M%d", n % 11), "Revenue": n * 100 + 1, "Units_Sold": n % 5 + 1,
            "Date_ID": F.format_string("DT%05d", n % 40), "Day": (n % 28 + 1).cast("int"), "Month": (n % 12 + 1).cast("int"),
            "Year": (n % 3 + 2020).cast("int"), "BranchName": F.format_string("B%d", n % 7), "DealerName": F.format_string("D%d", n % 50)}
    return spark.range(1000).select(*[made[c].alias(c) for c in S.LANDING_COLUMNS])


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(extract.filter_date_range_from(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Date_ID), GreaterThan(Date_ID,DT02000), LessThanOrEqual(Date_ID,DT02200)]" in plan


def test_report_reads_only_its_columns(spark, small_dir):
    plan = _plan(reports.units_by_year_branch_from(spark, small_dir))
    assert "ReadSchema: struct<Units_Sold:bigint,Year:int,BranchName:string>" in plan
    assert "partial_sum" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.top_dealers_per_year_from(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_positions_spread_over_partitions(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("g"), (F.col("id") % 97).alias("v"))
    ranked = with_positions(df, ["v"], ["g"], out="pos", num_partitions=5)
    per_part = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_part) > 1
    assert sorted(r.pos for r in ranked.collect()) == list(range(1, 5001))


@pytest.mark.parametrize("query", [
    audits.branch_name_versions_from, audits.dealer_name_versions_from, audits.dealer_first_last_sale_from,
    audits.branch_dealer_pairs_from, audits.inactive_dealers_from, audits.new_members_by_date_from,
    audits.bronze_batch_inventory_from])
def test_rows_are_hashed_before_texts_are_sorted(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for branch in plan.split("FileScan")[:-1]:  # the operator that takes in the scanned rows comes last
        aggregates = re.findall(r"(\w+)Aggregate\(", branch)
        assert not aggregates or aggregates[-1] == "Hash", plan


@pytest.mark.parametrize("query", [
    audits.landing_exact_duplicates_from, audits.branch_dealer_pairs_from,
    audits.dealer_first_last_sale_from, audits.dealer_name_versions_from])
def test_rows_are_dealt_before_they_are_grouped(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(transforms, "ROWS_AT_ONCE", 700)
    parts = sales.landing(spark, small_dir).count() // 700 + 1
    plan = _plan(query(spark, small_dir))
    steps = re.findall(r"Aggregate\(|Exchange hashpartitioning\(.*REPARTITION_BY_NUM", plan)
    assert steps[-1].startswith("Exchange"), plan  # the operator that takes in the scanned rows comes last
    assert 1 < int(re.search(r", (\d+)\), REPARTITION", steps[-1])[1]) <= parts


@pytest.mark.parametrize("query", [audits.branch_dealer_pairs, audits.dealer_first_last_sale, audits.dealer_name_versions])
def test_more_rows_make_more_parts_in_every_step(spark, monkeypatch, query):
    monkeypatch.setattr(transforms, "ROWS_AT_ONCE", 100)
    exchanges = re.findall(r"Exchange .*", _plan(query(_sales(spark))))
    assert len(exchanges) > 1 and all("REPARTITION_BY_NUM" in e for e in exchanges), exchanges


def test_prices_are_judged_where_sales_are_read(spark):
    plan = _plan(pricing.revenue_per_unit_anomalies(build_silver(_sales(spark))))
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 4, plan


def test_batches_broadcast_short_dimensions_only(spark):
    members = spark.range(50).select(F.format_string("D%03d", "id").alias("Dealer_ID"), F.lit("a").alias("DealerName"),
                                     F.col("id").alias("dim_dealer_key"))
    short, long = (_plan(spark.range(9).join(transforms.batch_side(members, most), F.col("id") == F.col("dim_dealer_key")))
                   for most in (50, 49))
    assert "BroadcastHashJoin" in short and "Broadcast" not in long


def test_member_names_are_hashed_before_they_are_sorted(spark, small_dir):
    rows = sales.landing(spark, small_dir)
    plan = _plan(batch_members(rows, S.DIM_DEALER))
    assert re.findall(r"(\w+)Aggregate\(", plan)[-2:] == ["Hash", "Hash"]


def test_backfill_reads_each_window_alone(spark, small_dir, tmp_path):
    rows = sales.landing(spark, small_dir)
    windows = loads.stage_windows(rows, "DT02000", 150, str(tmp_path / "windows"))
    ids = sorted({r[0] for r in rows.where("Date_ID > 'DT02000'").select("Date_ID").collect()})
    assert [upper for _, upper in windows] == [*ids[149::150], *([ids[-1]] if len(ids) % 150 else [])]
    found = [{r[0] for r in spark.read.parquet(f).select("Date_ID").collect()} for f, _ in windows]
    assert found == [set(ids[i:i + 150]) for i in range(0, len(ids), 150)]


def test_report_order_with_missing_values(spark):
    # Made-up totals: missing years come first, and missing totals last within a year.
    rows = [(2021, "b", 5), (None, "a", 1), (2020, "c", None), (2021, "d", 9), (2020, "e", -1), (None, "f", 7), (2021, None, None)]
    silver = spark.createDataFrame(rows, "Year int, BranchName string, Units_Sold long").repartition(4)
    got = [tuple(r) for r in reports.units_by_year_branch(silver).collect()]
    assert got == [(None, "f", 7), (None, "a", 1), (2020, "e", -1), (2020, "c", None), (2021, "d", 9), (2021, "b", 5), (2021, None, None)]
