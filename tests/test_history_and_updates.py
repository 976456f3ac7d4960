"""Version history, published table, drift, inferred types, corrections and forecast bounds."""

import datetime as dt

import numpy as np
import pytest

from civicflow.plans import areas as A
from civicflow.plans import quality as Q
from civicflow.plans import seasonality as S
from civicflow.plans import snapshots as P
from conftest import assert_same, duck


def test_published_table_is_the_latest_snapshot(spark, odd_root):
    assert_same(P.publish_accident_table(spark, odd_root), duck(odd_root, P.PUBLISH_ACCIDENT_TABLE_SQL))


def test_drift_matches_sql(spark, odd_root):
    assert_same(Q.snapshot_drift_monitor(spark, odd_root), duck(odd_root, Q.SNAPSHOT_DRIFT_MONITOR_SQL))


def test_accidents_around_requests_match_all_pairs(spark, root):
    got = A.accidents_around_requests(spark, root)
    assert_same(got, duck(root, A.ACCIDENTS_AROUND_REQUESTS_SQL))
    assert got.where("before > 0 AND after > 0").count() > 0


def test_accidents_around_requests_with_odd_rows(spark):
    """Every case against every accident, with times at the limits, missing values, repeated ids and impossible dates."""
    rng = np.random.default_rng(8)
    day, start, reach = dt.date(2021, 9, 17), dt.datetime(2021, 5, 1), dt.timedelta(days=28)

    def place():
        return tuple(round(float(v), 4) for v in rng.integers(-40, 40, 2) * 0.0005 + (-104.99, 39.74))

    def time():
        return start + dt.timedelta(hours=int(rng.integers(0, 24 * 139)))

    cases = [(i, ["Hole", "Graffiti", None][i % 3], *place(), time()) for i in range(150)]
    cases += [(200, "Hole", None, 39.74, start), (201, "far", 0.0, 0.0, start), (202, "far", float("nan"), float("inf"), start),
              (203, "old", -104.99, 39.74, dt.datetime(1900, 1, 1))]
    accidents = [(i, "1", *place(), time()) for i in range(300)]
    accidents += [(400, "1", -104.99, 39.74, start + reach), (401, "1", -104.99, 39.74, start - reach), (402, "1", -104.99, 39.74, dt.datetime(2931, 1, 1)),
                  (403, "1", None, 39.74, start), (404, "1", -104.99, 39.74, None), (405, "1", 0.0, 0.0, start),
                  (406, "1", float("inf"), float("nan"), start), (407, "1", -1e300, 1e300, start), (408, "1", -104.99, 39.74, dt.datetime(1899, 12, 20))]
    # Of the rows of one accident, that of the smallest offense counts.
    later = [(i, "2", -104.99, 39.74, start) for i in range(50)]
    tables = {
        "service_requests": spark.createDataFrame([(*c, day) for c in cases + cases[:40]],
                                                  "case_id long, request_type string, longitude double, latitude double, case_created_dttm timestamp_ntz, exec_date date"),
        "accident_reports": spark.createDataFrame([(*a, day) for a in later + accidents + accidents[:40]],
                                                  "incident_id long, offense_id string, geo_lon double, geo_lat double, first_occurrence_date timestamp_ntz, exec_date date"),
    }
    want = {}
    for _, kind, x, y, created in cases:
        if x is None or created > dt.datetime(2021, 9, 17) - reach:
            continue
        total = want.setdefault(kind, [0, 0, 0])
        total[0] += 1
        for _, _, lon, lat, at in accidents:
            if None not in (lon, lat, at) and (lon, lat) != (0, 0) and np.hypot(lon - x, lat - y) <= 0.00201 and created - reach <= at < created + reach:
                total[1 if at < created else 2] += 1
    got = {r.request_type: [r.cases, r.before, r.after] for r in A.accidents_around_requests(spark, tables, radius=0.00201).collect()}
    assert got == want and want["old"] == [1, 1, 0] and want["far"] == [2, 0, 0] and min(want["Hole"]) > 0
    none = A.accidents_around_requests(spark, tables | {"accident_reports": tables["accident_reports"].limit(0)}).collect()
    assert {r.request_type: (r.cases, r.before, r.after, r.change_pct) for r in none} == {k: (v[0], 0, 0, None) for k, v in want.items()}
    assert A.accidents_around_requests(spark, tables | {"service_requests": tables["service_requests"].limit(0)}).collect() == []


def test_accidents_around_requests_copies_few_rows(spark, root):
    """Requests are not copied for each place, and accidents only if a request reaches their time."""
    plan = A.accidents_around_requests(spark, root)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copied = [i for i, line in enumerate(plan) if "Generate" in line]
    assert not any("longitude" in plan[i] or "latitude" in plan[i] for i in copied)
    kept = [i for i, line in enumerate(plan) if "Join LeftSemi" in line]
    assert len(kept) == 1 and all(i < kept[0] for i in copied if "geo_l" in plan[i])


def test_profile_and_transitions_match_sql_with_repeated_rows(spark, odd_root):
    assert_same(Q.column_quality_profile(spark, odd_root), duck(odd_root, Q.COLUMN_QUALITY_PROFILE_SQL))
    assert_same(P.case_status_transitions(spark, odd_root), duck(odd_root, P.CASE_STATUS_TRANSITIONS_SQL))


def test_history_grows_by_snapshot_as_if_built_at_once(spark, odd_root, scratch_dir):
    expected = duck(odd_root, P.ACCIDENT_VERSION_HISTORY_SQL)
    assert_same(P.accident_version_history(spark, odd_root), expected)
    rows = spark.read.parquet(f"{odd_root}/accident_reports.parquet")
    dates = sorted(r[0] for r in rows.select("exec_date").distinct().collect())
    for n in (1, len(dates) - 1, len(dates), len(dates)):
        part = f"{scratch_dir}/{n}"
        rows.where(rows.exec_date.isin(dates[:n])).write.mode("ignore").parquet(f"{part}/accident_reports.parquet")
        got = P.accident_version_history(spark, part, out=f"{scratch_dir}/history")
    assert_same(got, expected)


def test_a_version_that_returns_has_two_periods(spark):
    d = [dt.date(2021, 1, n) for n in (1, 2, 3, 4)]
    rows = spark.createDataFrame([("a", d[0]), ("a", d[0]), ("a", d[2]), ("b", d[1]), ("b", d[2]), ("b", d[3])], "v string, exec_date date")
    got = sorted(tuple(r) for r in P.version_periods(rows, ["v"], d).collect())
    assert got == [("a", d[0], d[1]), ("a", d[2], d[3]), ("b", d[1], None)]


def test_forecast_bounds_match_the_design_matrix(spark, root):
    obs = duck(root, """SELECT month(first_occurrence_date) AS m, year(first_occurrence_date) AS y, count(*)::DOUBLE AS c
        FROM accident_reports WHERE exec_date = DATE '2021-09-17' AND first_occurrence_date >= TIMESTAMP '2014-01-01'
        AND first_occurrence_date < TIMESTAMP '2020-01-01' GROUP BY 1, 2""")
    months = np.arange(1, 13)
    x = np.column_stack([obs.m.to_numpy()[:, None] == months, obs.y - 2014]).astype(float)
    ahead = np.column_stack([np.eye(12), np.full(12, 6.0)])
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ obs.c
    assert len(obs) == 72  # 59 degrees of freedom
    s = np.sqrt(((obs.c - x @ beta) ** 2).sum() / 59)
    width = 2.0009954 * s * np.sqrt(1 + np.einsum("ij,jk,ik->i", ahead, inverse, ahead))
    got = S.monthly_forecast_intervals(spark, root).orderBy("mth").toPandas()
    assert list(got.mth) == list(months)
    for name, want in (("forecast", ahead @ beta), ("lower", ahead @ beta - width), ("upper", ahead @ beta + width)):
        assert got[name].to_numpy() == pytest.approx(want, rel=1e-5)
    none = S.monthly_forecast_intervals(spark, root, end="2014-03-01", year=2015).toPandas()
    assert len(none) == 12 and none[["forecast", "lower", "upper"]].isna().all(axis=None)
