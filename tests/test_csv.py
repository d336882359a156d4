"""CSV line parsing, conversion and file audits against a plain-Python parser."""

import csv
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmill import schema as S
from starmill.sources.csv_files import read_csv, read_lines, write_lines_as_files


def py_fields(line):
    row = next(csv.reader([line], quotechar='"', escapechar="\\", doublequote=False))
    return [v if v != "" else None for v in row]


def py_number(text, lo, hi):
    if text is None:
        return None, False
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None, True
    v = int(Decimal(t))
    if not lo <= v <= hi:
        return None, True
    return v, False


def py_conform(lines):
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, rows in files.items():
        rows.sort()
        header = py_fields(rows[0][1])
        for n, line in rows[1:]:
            if line == "":
                continue
            vals = py_fields(line)
            rec, errs = [], []
            for c in S.LANDING_COLUMNS:
                t = vals[header.index(c)] if c in header and header.index(c) < len(vals) else None
                if c in S.ID_COLUMNS:
                    rec.append(None if t is None else t[:200])
                elif c in S.NAME_COLUMNS:
                    rec.append(None if t is None else t[:2000])
                else:
                    bits = 63 if c in S.LONG_COLUMNS else 31
                    v, bad = py_number(t, -(2 ** bits), 2 ** bits - 1)
                    rec.append(v)
                    if bad:
                        errs.append(c)
            out.append((f, n, *rec, ",".join(errs) or None))
    return out


def test_number_conversion(spark):
    vals = ["12.7", " 2", "1.0", "two", "abc", "12,5", "-", "", "-3.9", ".5", "99999999999999999999", "+4"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    from starmill.functions import whole_number_text
    got = [r[0] for r in df.select(whole_number_text("t").try_cast("bigint")).collect()]
    exp = [py_number(v if v != "" else None, -(2 ** 63), 2 ** 63 - 1)[0] for v in vals]
    assert got == exp


# Made-up lines: escapes at every place of a quoted field, in files of three layouts.
ESCAPED = {
    "a.csv": ["Branch_ID,DealerName,Revenue", 'x,"a\\bc",1', 'x,"end\\\\",2', '"q\\",\\"",", ",3', "", ' ,"\\\\\\"",4'],
    "b.csv": ["DealerName,Revenue", '"\\n",5', "Branch_ID,DealerName,Revenue", "DealerName,Revenue"],
    "c.csv": ["Revenue,Extra,Branch_ID", '7,"\\"', "8"],
}


def test_csv_files_of_all_layouts_in_one_scan(spark, tmp_path):
    rows = [(f, i, x) for f, lines in ESCAPED.items() for i, x in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    root = write_lines_as_files(lines, str(tmp_path / "in"))
    columns = ["Branch_ID", "DealerName", "Revenue"]
    got = read_csv(spark, root, columns, line_sep="\r\n")
    want = Counter()
    for f, text in ESCAPED.items():
        header = text[0].split(",")
        for x in filter(None, text[1:]):
            values = dict(zip(header, py_fields(x)))
            want[(f, *(values.get(c) for c in columns))] += 1
    assert Counter(map(tuple, got.collect())) == want
    assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()  # it was scanned once, before
    assert Counter(map(tuple, read_lines(spark, root).collect())) == Counter(rows)


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    path = tmp_path / "big.txt"
    path.write_text("".join(f"line {i} {'x' * (i % 50)}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_lines(spark, str(path), file_name="big")
        assert got.count() == 5000
        assert got.where("line NOT LIKE concat('line ', line_no, ' %')").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
