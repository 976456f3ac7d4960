import pytest
from pyspark.sql import functions as F

from civicflow.operators.sketches import heavy_hitters
from civicflow.plans import accidents as A

from conftest import assert_same, duck

PAIRS = [
    (A.accidents_by_hour_weekday, A.ACCIDENTS_BY_HOUR_WEEKDAY_SQL),
    (A.accident_offenses_by_area, A.ACCIDENT_OFFENSES_BY_AREA_SQL),
    (A.injuries_by_condition, A.INJURIES_BY_CONDITION_SQL),
    (A.vulnerable_user_accidents, A.VULNERABLE_USER_ACCIDENTS_SQL),
    (A.year_over_year_by_area, A.YEAR_OVER_YEAR_BY_AREA_SQL),
    (A.late_reported_accidents, A.LATE_REPORTED_ACCIDENTS_SQL),
    (A.grid_cell_hotspots, A.GRID_CELL_HOTSPOTS_SQL),
    (A.rolling_area_counts, A.ROLLING_AREA_COUNTS_SQL),
    (A.anomalous_days, A.ANOMALOUS_DAYS_SQL),
    (A.district_accident_rates, A.DISTRICT_ACCIDENT_RATES_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_accident_reports_match_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), duck(root, sql))


@pytest.mark.parametrize("fn,sql", PAIRS[:6], ids=[p[0].__name__ for p in PAIRS[:6]])
def test_accident_reports_on_odd_rows(spark, odd_root, fn, sql):
    assert_same(fn(spark, odd_root), duck(odd_root, sql))


def test_anomalous_days_finds_planted_spike(spark):
    import datetime as dt
    rows = []
    base = dt.datetime(2020, 1, 1, 8)
    for d in range(60):
        n = 20 if d == 45 else (2 + d % 3)
        rows += [(base + dt.timedelta(days=d),)] * n
    df = spark.createDataFrame(rows, "first_occurrence_date timestamp_ntz").withColumn(
        "exec_date", F.lit(dt.date(2021, 9, 17)))
    import tempfile
    root = tempfile.mkdtemp(prefix="anom-")
    df.write.parquet(f"{root}/accident_reports.parquet")
    got = A.anomalous_days(spark, root).collect()
    assert [r.day for r in got] == [dt.date(2020, 2, 15)]
    assert got[0]["count"] == 20


def test_approx_distinct_within_five_percent(spark, root):
    got = {r.neighborhood_id: r for r in A.approx_distinct_addresses(spark, root).collect()}
    exact = duck(root, """SELECT neighborhood_id, count(*) AS rows, count(DISTINCT incident_address) AS d
        FROM accident_reports WHERE exec_date = DATE '2021-09-17' GROUP BY 1""")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        key = None if r.neighborhood_id is None or r.neighborhood_id != r.neighborhood_id else r.neighborhood_id
        g = got[key]
        assert g.rows == r.rows
        if r.d == 0:
            assert g.addresses == 0
        else:
            assert abs(g.addresses - r.d) <= 0.05 * r.d


def test_approx_top_addresses_guarantees(spark, root):
    got = {r.incident_address: r.accidents for r in A.approx_top_addresses(spark, root).collect()}
    exact = duck(root, """SELECT incident_address, count(*) AS c, sum(count(*)) OVER () AS n
        FROM accident_reports WHERE exec_date = DATE '2021-09-17' AND incident_address IS NOT NULL GROUP BY 1""")
    n = exact.n.iloc[0]
    for r in exact.itertuples():
        if r.c >= 0.005 * n:
            assert r.incident_address in got
        if r.c < 0.004 * n:
            assert r.incident_address not in got
        if r.incident_address in got:
            assert abs(got[r.incident_address] - r.c) <= 0.001 * n
    assert got


def test_heavy_hitters_skewed_many_partitions(spark):
    # One value holds a third of the rows; many rare values spread over partitions.
    data = [("hot",)] * 3000 + [(f"v{i % 2500}",) for i in range(6000)] + [("warm",)] * 60 + [(None,)] * 50
    df = spark.createDataFrame(data, "a string").repartition(13)
    got = {r.a: r.c for r in heavy_hitters(df, "a", 0.005, 0.001, out="c").collect()}
    n = 9060
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * n and abs(got["warm"] - 60) <= 0.001 * n
