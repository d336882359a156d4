"""Sketch estimates, the stratified sample and network components against
exact brute-force answers."""

import math
from collections import Counter

import pytest

from starmill.plans import approx, network
from starmill.sources import sales
from tests.oracle import duck_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_dealer_estimates_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(folder, "SELECT Branch_ID, count(DISTINCT Dealer_ID) FROM sales_landing GROUP BY 1")
    got = {r[0]: r[1] for r in approx.approx_distinct_dealers_per_branch_from(spark, folder).collect()}
    assert set(got) == {r[0] for r in exact}
    for b, n in exact:
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[b] - n) <= bound, (b, n, got[b])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    _, vals = duck_rows(folder, """
        SELECT CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
               ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS c,
               CAST(Revenue AS DOUBLE) / nullif(CAST(Units_Sold AS DOUBLE), 0) AS v
        FROM sales_landing""")
    groups = {}
    for c, v in vals:
        if v is not None:
            groups.setdefault(c, []).append(v)
    got = {r[0]: r[1:] for r in approx.approx_revperunit_quantiles_from(spark, folder).collect()}
    assert set(got) == set(groups)
    for c, xs in groups.items():
        xs.sort()
        n = len(xs)
        for q, est in zip((0.5, 0.9, 0.99), got[c]):
            target = math.ceil(q * n)
            ok_ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            near_rank = any(abs(r - target) <= 0.01 * n for r in ok_ranks)
            ref = xs[max(target, 1) - 1]
            near_value = abs(est - ref) <= 0.05 * abs(ref)
            assert near_rank or near_value, (c, q, est, ref)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    folder = request.getfixturevalue(which)
    _, tot = duck_rows(folder, "SELECT count(*) FROM sales_landing")
    n = tot[0][0]
    _, counts = duck_rows(folder, "SELECT Dealer_ID, count(*) FROM sales_landing WHERE Dealer_ID IS NOT NULL GROUP BY 1")
    c = dict(counts)
    got = {r[0]: r[1] for r in approx.approx_top_dealers_from(spark, folder).collect()}
    e = 0.001 * n
    for d, est in got.items():
        assert abs(est - c[d]) <= e
        assert c[d] >= 0.01 * n - e
    for d, cnt in c.items():
        if cnt >= 0.01 * n + e:
            assert d in got


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stratified_sample(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = sales.landing(spark, folder)
    population = Counter(map(tuple, rows.collect()))
    sample = [tuple(r) for r in approx.stratified_sample_by_branch_from(spark, folder).collect()]
    assert not Counter(sample) - population
    sizes = Counter(r[0] for r in population.elements())
    got = Counter(r[0] for r in sample)
    for b, n in sizes.items():
        k = got.get(b, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = [tuple(r) for r in approx.stratified_sample_by_branch_from(spark, folder).collect()]
    assert Counter(again) == Counter(sample)


def _py_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, d in edges:
        parent[find(("b", b))] = find(("d", d))
    comp = {}
    for b, _ in edges:
        comp.setdefault(find(("b", b)), set()).add(b)
    dealers = {}
    for b, d in edges:
        dealers.setdefault(find(("b", b)), set()).add(d)
    out = {}
    for root, bs in comp.items():
        for b in bs:
            out[b] = (b, min(bs, key=lambda s: s.encode()), len(bs), len(dealers[root]))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    _, edges = duck_rows(folder, "SELECT Branch_ID, Dealer_ID FROM sales_landing "
                                 "WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL")
    got = {r[0]: tuple(r) for r in network.dealer_branch_components_from(spark, folder).collect()}
    assert got == _py_components(edges)


def test_components_on_a_long_chain(spark):
    # A made-up chain B00-D00-B01-D01-... plus a separate pair, to exercise many rounds.
    edges = []
    for i in range(40):
        edges.append((f"B{i:02d}", f"D{i:02d}"))
        edges.append((f"B{i + 1:02d}", f"D{i:02d}"))
    edges.append(("Z1", "Q1"))
    df = spark.createDataFrame(edges, "Branch_ID string, Dealer_ID string")
    got = {r[0]: tuple(r) for r in network.dealer_branch_components(df).collect()}
    assert got == _py_components(edges)


def test_sample_does_not_depend_on_partitions(spark, small_dir):
    from starmill.sources import sales
    rows = sales.landing(spark, small_dir)
    one, many = (approx.stratified_sample(rows.repartition(n), "Branch_ID", 0.1, 7).collect() for n in (1, 9))
    assert sorted(map(str, one)) == sorted(map(str, many))
