"""Duplicate requests, series breaks, shifts, clusters, surfaces, totals, placement and survival against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators.series import lagged_regression, level_breaks
from civicflow.plans import hotspots as H
from civicflow.plans import placement as L
from civicflow.plans import survival as V
from civicflow.plans import totals as T
from civicflow.plans import trends as R
from civicflow.plans.duplicates import duplicate_groups, group_duplicate_requests
from conftest import assert_same, duck

REQUESTS = "case_id long, request_type string, incident_address string, longitude double, latitude double, case_created_dttm timestamp_ntz"


# --- duplicate requests --------------------------------------------------------------

def plain_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    def linked(a, b) -> bool:
        if a[1] is None or a[1] != b[1] or abs(a[5] - b[5]) > dt.timedelta(days=7):
            return False
        same = a[2] is not None and a[2].strip() != "" and a[2] == b[2]
        return same or None not in (*a[3:5], *b[3:5]) and math.hypot(a[3] - b[3], a[4] - b[4]) <= 0.0005

    head = {r[0]: r[0] for r in rows}
    pairs = [(a[0], b[0]) for i, a in enumerate(rows) for b in rows[:i] if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(head[a], head[b])
            changed |= (head[a], head[b]) != (least, least)
            head[a] = head[b] = least
    sizes = Counter(head.values())
    return {i: (h, sizes[h]) for i, h in head.items() if sizes[h] > 1}


def test_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    start = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(400):
        place = rng.integers(0, 40, 2) * 0.0003 if rng.random() < 0.7 else (None, None)
        rows.append((i, ["Hole", "Graffiti", None][int(rng.choice(3, p=[0.6, 0.3, 0.1]))], [None, " ", "1 Main", "2 Oak", f"{i} Elm"][int(rng.integers(5))],
                     *[None if v is None else float(v) - 104.9 for v in place], start + dt.timedelta(hours=int(rng.integers(0, 24 * 120)))))
    # Exactly seven days apart, and a microsecond more.
    rows += [(1000, "x", "a", None, None, start), (1001, "x", "a", None, None, start + dt.timedelta(days=7)),
             (1002, "x", "a", None, None, start + dt.timedelta(days=14, microseconds=1))]
    table = spark.createDataFrame(rows, REQUESTS)
    got = {r.case_id: (r.group_id, r.cases) for r in duplicate_groups(table).collect()}
    assert got == plain_groups(rows) and got[1001] == (1000, 2)
    assert duplicate_groups(table.limit(0)).collect() == []


def test_duplicate_requests_of_a_snapshot(spark, odd_root):
    rows = spark.read.parquet(f"{odd_root}/service_requests.parquet").where("exec_date = DATE '2021-09-17'")
    one = rows.dropDuplicates(["case_id"]).select(*[c.split()[0] for c in REQUESTS.split(", ")])
    repeated = rows.groupBy("case_id").agg(F.count_distinct(F.struct(*one.columns[1:4])).alias("n")).where("n > 1").count()
    got = {r.case_id: (r.group_id, r.cases) for r in group_duplicate_requests(spark, odd_root).collect()}
    if not repeated:
        assert got == plain_groups([tuple(r) for r in one.collect()])


# --- series --------------------------------------------------------------------------

def plain_cut(values, shortest, penalty):
    """Least cost over all cuts, by trying every last segment."""
    n, best = len(values), {0: (-penalty, [])}
    for end in range(1, n + 1):
        options = [(best[a][0] + penalty + ((values[a:end] - values[a:end].mean()) ** 2).sum(), [*best[a][1], a])
                   for a in best if end - a >= shortest]
        if options:
            best[end] = min(options)
    return best[n]


def test_breaks_are_the_cheapest_cut():
    rng = np.random.default_rng(1)
    for _ in range(20):
        values = np.repeat(rng.normal(0, 3, 4), rng.integers(5, 15, 4)) + rng.normal(0, 1, 1)[0]
        values = values + rng.normal(0, 0.5, len(values))
        assert level_breaks(values, 4, 2.0) == plain_cut(values, 4, 2.0)[1]
    assert level_breaks(np.full(300, 7.3), 28, 0.0) == [0]
    assert level_breaks(np.arange(5.0), 28, 1.0) == [0] and level_breaks(np.empty(0), 28, 1.0) == []


def accidents(spark, path, days: dict[dt.date, int]):
    """A made-up accident table with the given number of rows per day."""
    rows = [(dt.datetime.combine(d, dt.time(12)), dt.date(2021, 9, 17)) for d, n in days.items() for _ in range(n)]
    spark.createDataFrame(rows, "first_occurrence_date timestamp_ntz, exec_date date").write.parquet(f"{path}/accident_reports.parquet")
    return path


def test_a_planted_break_and_shift_are_found(spark, scratch_dir):
    day, rng = dt.date(2014, 1, 1), np.random.default_rng(3)
    counts = {}
    while day < dt.date(2021, 9, 17):
        counts[day] = int(rng.poisson(8 if day < dt.date(2020, 4, 1) else 4))
        day += dt.timedelta(days=1)
    root = accidents(spark, scratch_dir, counts)
    first, second = sorted(R.accident_series_breaks(spark, root).collect())
    assert abs((second.first_day - dt.date(2020, 4, 1)).days) <= 7 and -60 < second.change_pct < -40
    assert first.first_day == dt.date(2014, 1, 1) and second.last_day == dt.date(2021, 9, 16) and first.change_pct is None
    shift = {r.term: r for r in R.accident_shift_estimate(spark, root).collect()}
    assert len(shift) == 14 and -150 < shift["shift"].estimate < -90 and shift["shift"].p_value < 1e-6
    assert shift["shift"].ci_low < shift["shift"].estimate < shift["shift"].ci_high


def test_series_without_accidents(spark, scratch_dir):
    root = accidents(spark, scratch_dir, {})
    assert [(r.segment, r.mean_count, r.change_pct) for r in R.accident_series_breaks(spark, root).collect()] == [(1, 0.0, None)]
    assert {(r.estimate, r.std_error) for r in R.accident_shift_estimate(spark, root).collect()} == {(0.0, None)}


def test_errors_of_dependent_rows():
    """A mean of four values by hand: residuals -1.5, -0.5, 0.5, 1.5; lagged products 1.25 (1 apart) and -1.5 (2 apart)."""
    (estimate, error, z, p, low, high), = lagged_regression(np.ones((4, 1)), np.arange(1.0, 5.0), 2)
    variance = (5 + 2 * (2 / 3) * 1.25 + 2 * (1 / 3) * -1.5) / 16
    assert (estimate, error) == (pytest.approx(2.5), pytest.approx(math.sqrt(variance)))
    assert z == pytest.approx(2.5 / error) and 0 < p < 1e-3 and high - low == pytest.approx(2 * 1.959964 * error)
    both = lagged_regression(np.ones((5, 2)), np.array([1.0, 2, 1, 3, 1]), 1)
    assert both == [(None,) * 6] * 2


# --- clusters and surfaces --------------------------------------------------------------

def test_cluster_scores_by_hand(spark):
    def square(x, y):
        corners = [(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]
        return [[{"x": float(a), "y": float(b)} for a, b in corners]]

    # Four squares in a row and one that touches the first at a corner only.
    places = [(0, 0), (1, 0), (2, 0), (3, 0), (-1, 1)]
    areas = spark.createDataFrame([(i, square(*p), c, 5) for i, (p, c) in enumerate(zip(places, [9, 8, 1, 0, 2]))],
                                  "id int, geometry array<array<struct<x double, y double>>>, requests int, accidents int")
    pairs = H.neighbor_pairs(areas, "id")
    assert {tuple(r) for r in pairs.collect()} == {(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)}
    got = {r.id: r for r in H.local_scores(areas, pairs, "id", ["requests", "accidents"]).collect()}
    x = np.array([9, 8, 1, 0, 2.0])
    for i, near in {0: [0, 1], 1: [0, 1, 2], 2: [1, 2, 3], 3: [2, 3], 4: [4]}.items():
        k = len(near)
        z = (x[near].sum() - x.mean() * k) / (x.std() * math.sqrt((5 * k - k * k) / 4))
        assert got[i].neighbors == k - 1 and got[i].requests_z == pytest.approx(z) and got[i].accidents_z is None


def test_clusters_of_the_city(spark, root):
    rows = H.area_cluster_significance(spark, root).collect()
    assert len(rows) == len({r.nbhd_id for r in rows}) == 77
    assert all(r.both_hot == bool((r.requests_z or 0) >= 1.96 and (r.accidents_z or 0) >= 1.96) for r in rows)


def test_surface_equals_direct_sums(spark):
    rng = np.random.default_rng(9)
    points = [(float(x), float(y), 1, 0) for x, y in rng.normal(-104.9, 0.01, (40, 2))] * 2 + [(0.0041, 0.0, 0, 1)]
    got = H.spread_points(spark.createDataFrame(points, "x double, y double, a int, b int"), ["a", "b"], 0.002, 0.01)
    want = defaultdict(lambda: [0.0, 0.0])
    for x, y, *weights in points:
        cells = {}
        for i in range(math.floor(x / 0.002) - 7, math.floor(x / 0.002) + 8):
            for j in range(math.floor(y / 0.002) - 7, math.floor(y / 0.002) + 8):
                d = math.hypot((i + 0.5) * 0.002 - x, (j + 0.5) * 0.002 - y)
                if d < 0.01:
                    cells[i, j] = (1 - d * d / 1e-4) ** 2
        for cell, share in cells.items():
            for k, w in enumerate(weights):
                want[cell][k] += w * share / sum(cells.values())
    found = {(r.cell_x, r.cell_y): (r.a, r.b) for r in got.collect()}
    assert sum(a for a, _ in found.values()) == pytest.approx(80) and sum(b for _, b in found.values()) == pytest.approx(1)
    assert all(found.get(c, (0, 0)) == pytest.approx(tuple(v), abs=1e-9) for c, v in want.items()) and set(found) <= set(want)


def test_surface_adds_up_in_slices_and_leaves_out_points_nowhere(spark, monkeypatch):
    monkeypatch.setattr(H, "SHARES_AT_ONCE", 500)
    nowhere = [(None, 1.0, 1), (float("nan"), 1.0, 1), (float("inf"), 1.0, 1), (1e300, 1.0, 1)]
    table = "x double, y double, a int"
    assert H.spread_points(spark.createDataFrame(nowhere, table), ["a"], 0.5, 1.0).collect() == []
    points = [(i % 7 / 3, i % 11 / 5, i % 3) for i in range(300)]
    found = H.spread_points(spark.createDataFrame(points + nowhere, table), ["a"], 0.5, 1.0).collect()
    assert len({(r.cell_x, r.cell_y) for r in found}) == len(found)
    assert sum(r.a for r in found) == pytest.approx(sum(a for *_, a in points))


def test_surface_plans_no_row_per_point_and_cell(spark, root):
    """Cells near a point are summed up before they become rows."""
    plan = H.event_density_surface(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "transform(" not in plan


# --- totals, placement and survival ------------------------------------------------------------

@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_reports_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    for report, sql in ((T.refresh_accident_totals, T.REFRESH_ACCIDENT_TOTALS_SQL), (T.accident_report_cube, T.ACCIDENT_REPORT_CUBE_SQL),
                        (V.request_survival_by_type, V.REQUEST_SURVIVAL_BY_TYPE_SQL)):
        assert_same(report(spark, root), duck(root, sql))


def test_totals_by_level_count_every_address_once(spark):
    rng = np.random.default_rng(6)
    choices = ["a", "b", None], ["x", "y", None], [2019, 2020, None], ["1 Main", "2 Oak", "3 Elm", "4 Ash", "", None]
    rows = [tuple(c[int(rng.integers(len(c)))] for c in choices) + ((None, 1, 2)[i % 3], i % 2) for i in range(60)]
    rows += [("hot", "x", 2020, "5 Fir", 0, 0)] * 20 + [("no address", "x", 2020, None, None, None)]
    table = spark.createDataFrame(rows, "neighborhood_id string, top_traffic_accident_offense string, year int, incident_address string, "
                                        "seriously_injured int, fatalities int")
    groups = defaultdict(list)
    for row in rows:
        for left_out in itertools.product([False, True], repeat=3):
            groups[left_out + tuple(None if out else v for out, v in zip(left_out, row))].append(row)
    want = {k: (len(g), sum(r[4] or 0 for r in g), sum(r[5] or 0 for r in g), len({r[3] for r in g} - {None})) for k, g in groups.items()}
    got = T.totals_by_level(table).select(*T.LEVELS.values(), *T.LEVELS, "accidents", *T.MEASURES, "addresses").collect()
    assert len(got) == len(want) and {tuple(r[:6]): tuple(r[6:]) for r in got} == want
    assert T.totals_by_level(table.limit(0)).collect() == []


def test_totals_by_level_repeat_no_addresses(spark, root):
    """Rows are repeated for the levels only when their addresses have been counted."""
    rows = spark.read.parquet(f"{root}/accident_reports.parquet").withColumn("year", F.year("first_occurrence_date"))
    plan = T.totals_by_level(rows)._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert len(repeated) == 1 and "incident_address" not in repeated[0]


def test_totals_go_on_from_stored_ones(spark, odd_root, scratch_dir):
    T.refresh_accident_totals(spark, odd_root, "2021-09-13", "2021-09-15", store=scratch_dir)
    again = T.refresh_accident_totals(spark, odd_root, store=scratch_dir)
    assert_same(again.where("accidents > 0 OR added > 0 OR removed > 0"), duck(odd_root, T.REFRESH_ACCIDENT_TOTALS_SQL))


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    rows = spark.createDataFrame([("a", None, dt.date(2021, 1, 1)), (None, "a", dt.date(2021, 1, 2))], "p string, q string, exec_date date")
    rows = rows.withColumn("first_occurrence_date", F.lit(None).cast("timestamp_ntz"))
    assert [tuple(r) for r in T.changed_rows(rows, "2021-01-01", "2021-01-02", ["year"]).collect()] == [(None, 1, 1)]


def test_names_with_one_error(spark):
    areas = spark.createDataFrame([(1, "Baker"), (2, "Barnum"), (3, "Barnum West"), (4, "Cole"), (5, "Code"), (6, "Montclair"), (7, "montclair "), (8, "Ab")],
                                  "nbhd_id int, nbhd_name string")
    typed = {" BAKER": ("name", 1), "Bakr": ("misspelt", 1), "Bakerr": ("misspelt", 1), "Bkaer": ("misspelt", 1), "Vaker": ("misspelt", 1),
             "Bkare": None, "barnum  west": ("name", 3), "Cope": None, "Cole": ("name", 4), "Montclair": None, "Montclar": None,
             "": None, "b": ("misspelt", 8), "ba": ("misspelt", 8), None: None}
    table = spark.createDataFrame([(t,) for t in typed], "typed string")
    got = {r.typed: (r.method, r.nbhd_id) for r in L.match_names(table, areas).collect()}
    assert got == {t: v for t, v in typed.items() if v}


def test_every_event_has_one_place(spark, root):
    got = L.area_of_every_event(spark, root)
    acc = spark.read.parquet(f"{root}/accident_reports.parquet").where("exec_date = DATE '2021-09-17'")
    assert got.where("source = 'accident'").count() == acc.select("incident_id").distinct().count()
    counts = {r.method: r["count"] for r in got.groupBy("method").count().collect()}
    assert counts["point"] > counts["name"] > 0 and got.where("(nbhd_id IS NULL) <> (method = 'none')").count() == 0


def test_survival_by_hand(spark):
    day = V.DAY
    rows = [("a", day, True), ("a", day, False), ("a", 2 * day, True), ("a", 40 * day, False), (None, 5, False), ("b", 3 * V.HOUR, True)]
    got = {r.k: r for r in V.survival(spark.createDataFrame(rows, "k string, duration long, done boolean"), "k", [1, 7]).collect()}
    assert (got["a"].open_1d, got["a"].open_7d, got["a"].median_hours) == (pytest.approx(0.75), pytest.approx(0.375), 48.0)
    assert (got[None].resolved, got[None].running, got[None].open_7d, got[None].median_hours) == (0, 1, 1.0, None)
    assert (got["b"].open_1d, got["b"].median_hours) == (0.0, 3.0)
