"""Upserts: NULL-safe matching, NULL overwrites, cardinality checks, and
bucket-local rewrites of the partitioned fact table."""

import os
from collections import Counter

import pytest

from starmill import schema as S
from starmill.sources.tables import TableStore

SCHEMA = "k1 bigint, k2 bigint, v string"


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_versions_swap_the_catalog_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "gold"), catalog_schema="gold_test")
    store.write("t", spark.createDataFrame([(1, 1, "a")], SCHEMA))
    store.write("t", spark.createDataFrame([(1, 1, "b"), (2, 2, "c")], SCHEMA))
    assert _bag(spark.table("gold_test.t")) == Counter({(1, 1, "b"): 1, (2, 2, "c"): 1})
    assert store.current_path("t").endswith("v000002")


def test_first_loads_need_no_gold_tables(spark, odd_dir, tmp_path):
    from starmill.plans import extract, loads
    from starmill.sources import sales
    sales.landing(spark, odd_dir).write.parquet(str(tmp_path / "sales_landing.parquet"))
    spark.createDataFrame([("DT1",), ("DT9999",), (None,)], S.WATERMARK_SCHEMA).write.parquet(
        str(tmp_path / "load_watermark.parquet"))
    folder = str(tmp_path)
    assert {r["next_key"] for r in loads.next_surrogate_key_from(spark, folder).collect()} == {1}
    assert [tuple(r) for r in extract.advance_watermark_from(spark, folder).collect()] == [("DT9999",)]
    assert loads.load_dim_branch_from(spark, folder).count() == 0  # nothing past the bookmark
