import io
import struct
import zipfile

from civicflow.sources.shapefile import decode_archive, read_dbf, read_polygons, scan_boundaries


def _polygon_shp(records):
    """Minimal polygon .shp writer for the test (ESRI layout)."""
    bodies = []
    for rings in records:
        pts = [p for r in rings for p in r]
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        parts, n = [], 0
        for r in rings:
            parts.append(n)
            n += len(r)
        b = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
        b += struct.pack(f"<{len(parts)}i", *parts) + b"".join(struct.pack("<2d", *p) for p in pts)
        bodies.append(b)
    content = b"".join(struct.pack(">2i", i + 1, len(b) // 2) + b for i, b in enumerate(bodies))
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(content)) // 2) + struct.pack("<2i", 1000, 5)
    return head + struct.pack("<8d", 0, 0, 0, 0, 0, 0, 0, 0) + content


def _dbf(names):
    enc = [n.encode("utf-8") for n in names]
    w = max(len(e) for e in enc)
    head = struct.pack("<B3BIHH20x", 3, 121, 1, 1, len(names), 65, 1 + w)
    desc = b"NBHD_NAME".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14
    return head + desc + b"\r" + b"".join(b" " + e.ljust(w, b" ") for e in enc) + b"\x1a"


SQUARE_WITH_HOLE = [[(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)],
                    [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
TWO_PARTS = [[(5.0, 0.0), (5.0, 1.0), (6.0, 1.0), (5.0, 0.0)],
             [(8.0, 8.0), (8.0, 9.0), (9.0, 9.0), (8.0, 8.0)]]


def _archive(names, geoms):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.shp", _polygon_shp(geoms))
        z.writestr("a.dbf", _dbf(names))
        z.writestr("a.cpg", "UTF-8")
    return buf.getvalue()


def test_round_trip_bytes():
    shp = _polygon_shp([SQUARE_WITH_HOLE, TWO_PARTS])
    assert read_polygons(shp) == [SQUARE_WITH_HOLE, TWO_PARTS]
    assert read_dbf(_dbf(["Belle Rivière", "Kestrel's Bend"])) == [
        {"NBHD_NAME": "Belle Rivière"}, {"NBHD_NAME": "Kestrel's Bend"}]
    got = decode_archive(_archive(["A", "B"], [SQUARE_WITH_HOLE, TWO_PARTS]), "NBHD_NAME")
    assert [n for n, _ in got] == ["A", "B"]
    assert [[(p["x"], p["y"]) for p in r] for r in got[0][1]] == SQUARE_WITH_HOLE


def test_scan_boundaries_reads_every_archive(spark, scratch_dir):
    for i, (names, geoms) in enumerate([(["A"], [SQUARE_WITH_HOLE]), (["Belle Rivière", "C"], [TWO_PARTS, SQUARE_WITH_HOLE])]):
        with open(f"{scratch_dir}/part{i}.zip", "wb") as f:
            f.write(_archive(names, geoms))
    df = scan_boundaries(spark, scratch_dir)
    assert df.schema.simpleString() == "struct<nbhd_name:string,geometry:array<array<struct<x:double,y:double>>>>"
    rows = {r.nbhd_name: [[(p.x, p.y) for p in ring] for ring in r.geometry] for r in df.collect()}
    assert rows == {"A": SQUARE_WITH_HOLE, "Belle Rivière": TWO_PARTS, "C": SQUARE_WITH_HOLE}
