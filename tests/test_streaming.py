"""Streams split into several micro-batches and restarted in between give
the same results as the batch jobs."""

from collections import Counter

import pytest

from starmill.plans import reports
from starmill.plans.extract import batch_rows
from starmill.sources import sales
from starmill.streaming import jobs


def _split(df, path, parts):
    df.repartition(parts).write.mode("overwrite").parquet(path)
    return path


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def split_landing(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("split")
    return _split(sales.landing(spark, odd_dir), str(root / "landing"), 5)


def test_bronze_stream_exactly_once_across_restarts(spark, odd_dir, split_landing, tmp_path):
    lower = sales.watermark(spark, odd_dir).agg({"last_load": "max"}).first()[0]
    for _ in range(3):
        jobs.stream_to_bronze(spark, split_landing, lower, str(tmp_path / "bronze"),
                              str(tmp_path / "ckpt"), max_files=2)
    got = spark.read.parquet(str(tmp_path / "bronze"))
    assert _bag(got) == _bag(batch_rows(spark, odd_dir))


def test_running_aggregates_do_not_depend_on_batches(spark, odd_dir, split_landing, tmp_path):
    for _ in range(2):
        rows = jobs.landing_stream(spark, split_landing, max_files=2)
        t = jobs.maintain_aggregate(spark, jobs.units_by_year_branch_stream(rows),
                                    str(tmp_path / "out"), str(tmp_path / "ckpt"))
    expect = reports.units_by_year_branch_from(spark, odd_dir)
    assert _bag(t.read()) == _bag(expect)


def test_streamed_star_load_equals_batch_load_for_one_micro_batch(spark, odd_dir):
    from starmill.plans import loads
    streamed = jobs.stream_star_load_from(spark, odd_dir)
    assert _bag(streamed) == _bag(loads.load_fact_sales_from(spark, odd_dir))


@pytest.mark.parametrize("max_files", [None, 2, 1])
def test_streamed_star_does_not_depend_on_batches(spark, odd_dir, split_landing, tmp_path, max_files):
    from starmill.plans import loads
    from starmill.plans.star import resolved_fact
    whole = loads.seeded_star(spark, odd_dir, "whole")
    loads.load_batch(whole, loads.batch_silver(spark, odd_dir))
    star = loads.seeded_star(spark, odd_dir, "streamed")
    jobs.star_load_stream(spark, split_landing, star, str(tmp_path / "ckpt"), max_files=max_files)
    assert _bag(resolved_fact(star)) == _bag(resolved_fact(whole))


def test_streams_find_single_files_and_folders(spark, odd_dir, split_landing, tmp_path):
    _split(sales.landing(spark, odd_dir), str(tmp_path / "sales_landing.parquet"), 3)
    got = jobs.stream_units_by_year_branch_from(spark, str(tmp_path))
    assert _bag(got) == _bag(jobs.stream_units_by_year_branch_from(spark, odd_dir))


def test_landed_file_that_gains_lines_stops_the_stream(spark, tmp_path):
    def land():
        jobs.land_file_stream(spark, str(tmp_path / "in"), *(str(tmp_path / d) for d in ("out", "bad", "done", "ckpt")))
    # Made-up file lines.
    lines = [("a.csv", 1, "Branch_ID,Revenue"), ("a.csv", 2, "BR1,5"), ("a.csv", 3, "BR2,6")]
    for n in (2, 2):
        spark.createDataFrame(lines[:n], jobs.LINES_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        land()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    spark.createDataFrame(lines[2:], jobs.LINES_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
    with pytest.raises(Exception, match="has new lines"):
        land()
