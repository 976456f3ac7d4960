import pytest
from pyspark.sql import functions as F

from civicflow.functions.columns import normal_name
from civicflow.functions.geometry import polygon_centroid
from civicflow.operators.spatial import locate_points
from civicflow.plans import areas as A

from conftest import assert_same, duck

PAIRS = [
    (A.service_counts_by_area, A.SERVICE_COUNTS_BY_AREA_SQL),
    (A.area_heat_table, A.AREA_HEAT_TABLE_SQL),
    (A.max_area_count, A.MAX_AREA_COUNT_SQL),
    (A.neighborhood_centroids, A.NEIGHBORHOOD_CENTROIDS_SQL),
    (A.top_accident_areas, A.TOP_ACCIDENT_AREAS_SQL),
    (A.area_rank_comparison, A.AREA_RANK_COMPARISON_SQL),
    (A.area_count_correlation, A.AREA_COUNT_CORRELATION_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_area_reports_match_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), duck(root, sql))


def test_hotspots_match_sql_with_lower_threshold(spark, root):
    got = A.area_hotspots(spark, root, threshold=60)
    sql = A.AREA_HOTSPOTS_SQL.replace("h.ct > 1000", "h.ct > 60")
    exp = duck(root, sql)
    assert len(exp) > 0
    assert_same(got, exp)


def test_hotspot_overlap(spark, root):
    got = A.hotspot_overlap(spark, root, threshold=60).collect()
    top = {r.neighborhood_id: r.rank for r in A.top_accident_areas(spark, root).collect()}
    assert got
    for r in got:
        assert r.in_top == (r.nbhd_name in top)
        assert r.accident_rank == top.get(r.nbhd_name)


def test_centroids_of_known_shapes(spark):
    sq = [[(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)],
          [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
    two = [[(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)],
           [(4.0, 0.0), (4.0, 1.0), (5.0, 1.0), (5.0, 0.0), (4.0, 0.0)]]
    line = [[(0.0, 0.0), (1.0, 1.0), (2.0, 2.0), (0.0, 0.0)]]
    far = [[(-101.5 + x, 41.2 + y) for x, y in r] for r in sq]
    df = spark.createDataFrame(
        [(1, sq), (2, two), (3, line), (4, far)],
        "id int, g array<array<struct<x:double,y:double>>>",
    )
    got = {r.id: r for r in df.select("id", polygon_centroid("g").alias("c")).select("id", "c.*").collect()}
    assert got[1].x == pytest.approx(2.033333, abs=1e-6) and got[1].y == pytest.approx(2.033333, abs=1e-6)
    assert got[2].x == pytest.approx(1.7) and got[2].y == pytest.approx(0.9)
    assert got[3].x is None and got[3].y is None
    assert got[4].x == pytest.approx(-101.5 + 2.033333, abs=1e-6)


def _inside(rings, x, y):
    n = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                n += 1
    return n % 2 == 1


def test_locate_points_against_brute_force(spark, root):
    areas = spark.read.parquet(f"{root}/neighborhoods.parquet")
    polys = [(r.nbhd_name, [[(p.x, p.y) for p in ring] for ring in r.geometry]) for r in areas.collect()]
    pts = spark.read.parquet(f"{root}/service_requests.parquet").select("case_id", "longitude", "latitude")
    got = locate_points(pts, "longitude", "latitude", areas).collect()
    assert len(got) == pts.count()
    mism = 0
    for r in got:
        if r.longitude is None or r.latitude is None:
            assert r.located is None
            continue
        names = [n for n, g in polys if _inside(g, r.longitude, r.latitude)]
        if r.located is None:
            mism += bool(names)
        else:
            mism += r.located not in names
    assert mism == 0


def test_locate_points_edges_holes_and_parts(spark):
    # A square with a square hole, and a second area of two parts sharing an edge with it.
    a = [[(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)],
         [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
    b = [[(4.0, 0.0), (4.0, 4.0), (6.0, 4.0), (6.0, 0.0), (4.0, 0.0)],
         [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (11.0, 10.0), (10.0, 10.0)]]
    areas = spark.createDataFrame([("A", a), ("B", b)], "nbhd_name string, geometry array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 5.0, 1.0), (4, 10.5, 10.5), (5, 4.0, 2.0), (6, None, 1.0), (7, 20.0, 20.0)],
        "id int, x double, y double",
    )
    got = {r.id: r.located for r in locate_points(pts, "x", "y", areas, cell=1.5).collect()}
    assert got[1] == "A" and got[2] is None and got[3] == "B" and got[4] == "B"
    assert got[5] in ("A", "B") and got[6] is None and got[7] is None
    assert len(got) == 7


def test_assign_points(spark, root):
    got = A.assign_points_to_neighborhoods(spark, root)
    n_inc = duck(root, """SELECT count(DISTINCT incident_id) AS n FROM (
        SELECT incident_id, arg_min(geo_lon, offense_id) AS lon, arg_min(geo_lat, offense_id) AS lat
        FROM accident_reports WHERE exec_date = DATE '2021-09-17' GROUP BY 1) WHERE lon IS NOT NULL AND lat IS NOT NULL""")
    assert got.count() == n_inc.n[0]
    assert got.select("incident_id").distinct().count() == got.count()
    bad = got.where(F.col("agrees") & (F.col("named") != F.col("located"))).count()
    assert bad == 0
    assert got.where("agrees").count() > 0.5 * got.count()


def test_service_counts_by_polygon(spark, root):
    got = A.service_counts_by_polygon(spark, root).collect()
    total = duck(root, "SELECT count(*) AS n FROM service_requests WHERE exec_date = DATE '2021-09-17'").n[0]
    assert sum(r.located for r in got) == total
    assert len(got) == 78
    assert sum(1 for r in got if r.nbhd_name is None) == 1


def test_normal_name():
    assert normal_name("  Belle  Rivière ") == normal_name("belle rivière")
    assert normal_name("KESTREL'S BEND") == "kestrel's bend"


def test_name_reconciliation(spark, root):
    got = A.neighborhood_name_reconciliation(spark, root).collect()
    official = {r.nbhd_name for r in spark.read.parquet(f"{root}/neighborhoods.parquet").collect()}
    norm = {}
    for n in official:
        norm.setdefault(normal_name(n), []).append(n)
    for r in got:
        if r.raw_name in official:
            assert (r.match, r.matched_name) == ("exact", r.raw_name)
        elif len(norm.get(normal_name(r.raw_name), [])) == 1:
            assert (r.match, r.matched_name) == ("normalized", norm[normal_name(r.raw_name)][0])
        else:
            assert (r.match, r.matched_name) == ("none", None)
    assert {r.table_name for r in got} == {"accident_reports", "service_requests"}
    assert any(r.match == "normalized" for r in got)


def test_heat_table_fill_and_exact_names(spark):
    areas_df = spark.createDataFrame([("A",), ("B",)], "nbhd_name string")
    counts = spark.createDataFrame([("A", 5), ("b", 7), (None, 3)], "neighborhood string, ct long")
    got = {r.nbhd_name: r for r in A.heat_table(counts, "neighborhood", areas_df, fill=0).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].ct, got["A"].imputed) == (5, False)
    assert (got["B"].ct, got["B"].imputed) == (0, True)
    assert got["A"].intensity == 1.0 and got["B"].intensity == 0.0
    fixed = {r.nbhd_name: r for r in A.heat_table(counts, "neighborhood", areas_df, fill=300, scale=(0, 6100)).collect()}
    assert fixed["B"].ct == 300 and fixed["A"].intensity == pytest.approx(5 / 6100)


def test_top_areas_rank_on_number_not_label(spark):
    import datetime as dt
    # 24, 19 and 4 events in one year: shares 51.1%, 40.4% and 8.5%, whose
    # label text would sort as 8.5%, 51.1%, 40.4%.
    rows = [("big", dt.datetime(2015, 1, 1))] * 24 + [("mid", dt.datetime(2015, 1, 1))] * 19 \
        + [("small", dt.datetime(2015, 1, 1))] * 4
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = A.top_areas(df, "k", "t", k=3).orderBy("rank").collect()
    assert [r.k for r in got] == ["big", "mid", "small"]
    assert [r.rank for r in got] == [1, 2, 3]
    assert got[0].label == "51.1%" and got[1].label == "40.4%" and got[2].label == "8.5%"
