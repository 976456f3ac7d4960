"""Property tests on small generated tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.functions.columns import normalize_column_name, normal_name
from civicflow.operators.rows import first_row_per_key
from civicflow.operators.shares import percent_of_total
from civicflow.plans.areas import count_by_key
from civicflow.plans.seasonality import condition_shares

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

names = st.text(alphabet=st.sampled_from(list("aBc éÉ\t_.x")), max_size=12)


@given(names)
def test_normalising_a_header_twice_changes_nothing(h):
    once = normalize_column_name(h)
    assert normalize_column_name(once) == once


@given(names)
def test_normal_name_is_idempotent(h):
    assert normal_name(normal_name(h)) == normal_name(h)


keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", " ", "  ", "A"])), min_size=1, max_size=40)


@SETTINGS
@given(keys, st.integers(min_value=1, max_value=6))
def test_counts_add_up_and_ignore_partitioning(spark, ks, parts):
    df = spark.createDataFrame([(k,) for k in ks], "k string").repartition(parts)
    got = {r.k: r.ct for r in count_by_key(df, "k").collect()}
    assert sum(got.values()) == len(ks)
    assert got == {k: ks.count(k) for k in set(ks)}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["DRY", "WET", "  ", "ICY"]), st.integers(2014, 2016)),
                min_size=1, max_size=40))
def test_unrounded_shares_add_up_to_100(spark, rows):
    df = spark.createDataFrame(rows, "c string, y int")
    p = df.groupBy("c").pivot("y", [2014, 2015, 2016]).count().fillna(0, subset=["2014", "2015", "2016"])
    shares = percent_of_total(p, ["2014", "2015", "2016"]).collect()
    for y in ("2014", "2015", "2016"):
        vals = [r[y] for r in shares]
        if any(v is not None for v in vals):
            assert abs(sum(vals) - 100.0) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.text(alphabet="0123", min_size=1, max_size=3),
                          st.integers(0, 9)), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=5))
def test_first_row_per_key_is_the_smallest_order_value(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o string, v int").repartition(parts)
    got = {r.k: (r.o, r.v) for r in first_row_per_key(df, "k", "o").collect()}
    for k in {r[0] for r in rows}:
        assert got[k] == min((o, v) for kk, o, v in rows if kk == k)


@SETTINGS
@given(st.lists(st.sampled_from(["DRY", "WET", " ", None]), min_size=1, max_size=30))
def test_condition_labels_have_one_decimal(spark, conds):
    df = spark.createDataFrame([(c, dt.datetime(2014, 3, 1)) for c in conds],
                               "c string, t timestamp_ntz")
    for r in condition_shares(df, "c", "t", [2014]).collect():
        assert r["2014"] is None or (r["2014"].endswith("%") and r["2014"][-3] == ".")
