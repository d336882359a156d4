"""Round trips through the file and catalog helpers."""

from collections import Counter

from starmill import schema as S
from starmill.sources.tables import TableStore


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_adopted_version_is_read_and_superseded(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "gold"))
    store.adopt("dim_date", f"{small_dir}/dim_date.parquet")
    assert store.versions("dim_date") == [1]
    assert store.read("dim_date").count() == spark.read.parquet(f"{small_dir}/dim_date.parquet").count()
    store.write("dim_date", spark.createDataFrame([("DT00001", 1)], S.DIM_DATE.schema))
    assert store.versions("dim_date") == [1, 2]
    assert store.read("dim_date").count() == 1
