"""Property tests against brute-force Python models on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmill import schema as S
from starmill.operators.dimension import scd1_dimension
from starmill.operators.transforms import filter_range
from starmill.plans import extract as X
from starmill.sources.tables import TableStore

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
ids = st.one_of(st.none(), st.sampled_from(["DT00001", "DT00002", "DT00010", "DT1234", "dt00003", "DT0003 ", "A"]))


def _b(s):
    return s.encode("utf-8")


@SETTINGS
@given(values=st.lists(ids, max_size=25), low=ids, high=ids)
def test_filter_range_is_binary_half_open(spark, values, low, high):
    df = spark.createDataFrame([(v,) for v in values], "Date_ID string")
    got = Counter(r[0] for r in filter_range(df, "Date_ID", low, high).collect())
    expect = Counter(v for v in values if v is not None
                     and (low is None or _b(v) > _b(low)) and (high is None or _b(v) <= _b(high)))
    assert got == expect


keys = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2)))
row = st.tuples(keys, st.one_of(st.none(), st.text(alphabet="ab", max_size=2)))


names = st.one_of(st.none(), st.sampled_from(["North", "north", "South ", "Ab"]))
batch_row = st.tuples(st.one_of(st.none(), st.sampled_from(["B1", "B2", "B3", "b1"])),
                      st.sampled_from(["DT00001", "DT00002", "DT00003"]), names)
dim_row = st.tuples(st.one_of(st.none(), st.sampled_from(["B1", "B2", "B9"])), names,
                    st.integers(1, 50))


@SETTINGS
@given(batch=st.lists(batch_row, max_size=15), current=st.lists(dim_row, max_size=6))
def test_type1_dimension_matches_model(spark, batch, current):
    b = spark.createDataFrame(batch, "Branch_ID string, Date_ID string, BranchName string")
    c = spark.createDataFrame(current, S.DIM_BRANCH.schema)
    got = Counter(map(tuple, scd1_dimension(b, c, S.DIM_BRANCH).collect()))
    members = {}
    for bid, d, n in batch:
        if bid is None:
            continue
        rank = (_b(d), n is not None, _b(n) if n is not None else b"")
        if bid not in members or rank > members[bid][0]:
            members[bid] = (rank, n)
    expect = Counter((bid, members[bid][1] if bid in members else n, k) for bid, n, k in current)
    start = max([k for _, _, k in current], default=0)
    known = {bid for bid, _, _ in current}
    for i, bid in enumerate(sorted((m for m in members if m not in known), key=_b)):
        expect[(bid, members[bid][1], start + i + 1)] += 1
    assert got == expect


@settings(max_examples=5, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(first=st.lists(ids, min_size=1, max_size=12), later=st.lists(ids, max_size=12))
def test_consecutive_extracts_never_overlap(spark, tmp_path_factory, first, later):
    root = str(tmp_path_factory.mktemp("x"))
    state = TableStore(spark, f"{root}/state")

    def landing(vals):
        return spark.createDataFrame([(None, None, None, None, None, v, None, None, None, None, None)
                                      for v in vals], S.LANDING_SCHEMA)

    a = X.extract_increment(spark, landing(first), state, f"{root}/bronze")
    b = X.extract_increment(spark, landing(first + later), state, f"{root}/bronze")
    got_a = [r.Date_ID for r in X.read_bronze(spark, a).collect()]
    got_b = [r.Date_ID for r in X.read_bronze(spark, b).collect()]
    if got_a and got_b:
        assert max(map(_b, got_a)) < min(map(_b, got_b))
    top = max((_b(v) for v in first + later if v is not None), default=None)
    if top is not None:
        assert _b(X.read_watermark(state)) == top
