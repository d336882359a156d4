"""Dense surrogate keys and distributed positions."""

import random

import pytest
from pyspark.sql import functions as F

from starmill.operators.keys import assign_keys
from starmill.operators.ranking import with_positions


@pytest.mark.parametrize("parts", [1, 7])
def test_keys_dense_ordered_and_independent_of_partitioning(spark, parts):
    rng = random.Random(5)
    # Made-up IDs, including odd ones that sort above the usual shape.
    ids = sorted({f"DLR{rng.randint(0, 99999):08d}" for _ in range(3000)} | {"DT1234", "dlr7", "-x", " a"})
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "Dealer_ID string").repartition(parts)
    got = {r[0]: r[1] for r in assign_keys(df, "Dealer_ID", "k", 101, num_partitions=parts).collect()}
    expect = {v: 101 + i for i, v in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert got == expect


def test_positions_and_running_sums_within_groups(spark):
    rng = random.Random(9)
    rows = [(("hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])), rng.randint(-50, 50))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = with_positions(df, [F.col("v").desc()], ["g"], out="pos", running=("v", "run"),
                         num_partitions=6).collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append(r)
    for g, rs in by.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        assert [r.v for r in rs] == sorted((r.v for r in rs), reverse=True)
        total = 0
        for r in rs:
            total += r.v
            assert r.run == total
