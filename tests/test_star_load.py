"""Two incremental loads from CSV lines to the fact table, a replay, a
windowed backfill and the recovery of an interrupted extract."""

from collections import Counter

import pytest

from starmill import schema as S
from starmill.plans import extract as X
from starmill.plans import loads
from starmill.plans.star import Star
from tests.oracle import assert_same_bag

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
# Made-up sales files: the second renames a branch, adds new members with zero
# units and a model without a hyphen, and carries a late row.
BATCH1 = [HEADER,
          'BR01,DLR01,Aro-M1,900,3,DT00001,1,1,2021,North,"Hill, Dale Autos",Aro',
          "BR02,DLR02,Bex-M2,500,2,DT00001,2,1,2021,South,Lake Autos,Bex",
          "BR01,DLR02,Aro-M3,700,1,DT00002,3,1,2022,North,Lake Autos,Aro"]
BATCH2 = [HEADER,
          'BR02,DLR01,Aro-M1,1200,4,DT00003,4,1,2022,South Bay,"Hill, Dale Autos",Aro',
          "BR00,DLR03,SOLO9,300,0,DT00003,4,1,2022,East,Ridge Autos,Solo",
          'BR01,DLR01,Aro-M1,1000,4,DT00001,1,1,2021,North,"Hill, Dale Autos",Aro']


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_replay_changes_nothing(spark, odd_dir):
    star = loads.seeded_star(spark, odd_dir, "replay-test")
    silver = loads.batch_silver(spark, odd_dir)
    first = _bag(loads.load_batch(star, silver))
    dims_first = {spec.name: _bag(star.dimension(spec)) for spec in S.DIMENSIONS}
    second = _bag(loads.load_batch(star, silver))
    assert first == second
    assert dims_first == {spec.name: _bag(star.dimension(spec)) for spec in S.DIMENSIONS}


@pytest.mark.parametrize("width", [400])
def test_windowed_backfill_equals_one_full_load(spark, odd_dir, tmp_path, width):
    from starmill.plans.star import resolved_fact
    from starmill.sources import sales
    star = Star(spark, str(tmp_path / "star"))
    windows = loads.backfill(spark, sales.landing(spark, odd_dir), star, width)
    assert windows > 1
    out = resolved_fact(star).select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue",
                                     "Units_Sold", "RevPerUnit")
    assert_same_bag(out, odd_dir, loads.BACKFILL_IN_WINDOWS_SQL)
    # Resuming after the last window finds nothing to load.
    assert loads.backfill(spark, sales.landing(spark, odd_dir), star, width) == 0


def test_interrupted_extract_is_replaced_on_retry(spark, small_dir, tmp_path):
    from starmill.sources import sales
    state = X.seeded_state(spark, small_dir, str(tmp_path))
    rows = sales.landing(spark, small_dir)

    def stop(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        X.extract_increment(spark, rows, state, str(tmp_path / "bronze"), after_write=stop)
    assert X.read_watermark(state) == "DT01900"
    done = X.extract_increment(spark, rows, state, str(tmp_path / "bronze"))
    assert _bag(X.read_bronze(spark, done)) == _bag(X.batch_rows(spark, small_dir))
    assert X.read_watermark(state) == done.upper


def test_retry_after_more_rows_arrive_keeps_each_row_once(spark, small_dir, tmp_path):
    from starmill.sources import sales
    state = X.seeded_state(spark, small_dir, str(tmp_path))
    rows = sales.landing(spark, small_dir)
    early = rows.where("Date_ID <= 'DT02300'")

    def stop(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        X.extract_increment(spark, early, state, str(tmp_path / "bronze"), after_write=stop)
    done = X.extract_increment(spark, rows, state, str(tmp_path / "bronze"))
    assert done.lower == "DT01900"
    assert _bag(X.read_bronze(spark, done)) == _bag(X.batch_rows(spark, small_dir))
