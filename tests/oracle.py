"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return v.item()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        extra = list((b_got - b_exp).items())[:5]
        missing = list((b_exp - b_got).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra={extra} missing={missing}")
