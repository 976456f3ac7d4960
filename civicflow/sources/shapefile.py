"""Area outlines delivered as zipped ESRI shapefiles.

Each archive holds a polygon ``.shp`` file and its ``.dbf`` attribute table
(optionally a ``.cpg`` naming the text encoding). The archives are read with
Spark's ``binaryFile`` source, one row per archive, and decoded on the
executors with ``mapInPandas``; an archive cannot be split, so the work
spreads over archives. Only polygon records (shape type 5) and text
attributes are decoded: that is what area outlines need.

Byte layouts follow the published ESRI shapefile technical description and
the dBASE III file format.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

GEOMETRY_TYPE = "array<array<struct<x:double,y:double>>>"
POLYGON = 5
NULL_SHAPE = 0


def read_polygons(shp: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Polygon records of a ``.shp`` file: per record its parts (rings) as
    point lists in stored order; None for a null shape."""
    file_words = struct.unpack(">i", shp[24:28])[0]
    end = min(len(shp), file_words * 2)
    pos = 100
    out = []
    while pos + 8 <= end:
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8: pos + 8 + words * 2]
        pos += 8 + words * 2
        shape_type = struct.unpack("<i", body[:4])[0]
        if shape_type == NULL_SHAPE:
            out.append(None)
            continue
        if shape_type != POLYGON:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        pts = np.frombuffer(body, dtype="<f8", count=2 * n_points, offset=44 + 4 * n_parts).reshape(-1, 2)
        bounds = parts + [n_points]
        out.append([[(float(x), float(y)) for x, y in pts[a:b]] for a, b in zip(bounds[:-1], bounds[1:])])
    return out


def read_dbf(dbf: bytes, encoding: str = "utf-8") -> list[dict[str, str | None] | None]:
    """Records of a dBASE table as dicts of text (trailing blanks removed);
    None for a deleted record, so that the others keep their places."""
    n_rec, header_len, rec_len = struct.unpack("<IHH", dbf[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and dbf[pos] != 0x0D:
        desc = dbf[pos:pos + 32]
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, chr(desc[11]), desc[16]))
        pos += 32
    rows = []
    for i in range(n_rec):
        rec = dbf[header_len + i * rec_len: header_len + (i + 1) * rec_len]
        if not rec or rec[:1] == b"*":
            rows.append(None)
            continue
        off = 1
        row = {}
        for name, _, length in fields:
            raw = rec[off:off + length]
            off += length
            text = raw.decode(encoding).rstrip(" \x00")
            row[name] = text if text != "" else None
        rows.append(row)
    return rows


def decode_archive(content: bytes, name_field: str) -> list[tuple[str | None, list]]:
    """(name, rings) for every record of every shapefile in one zip archive."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        members = {m.lower(): m for m in z.namelist()}
        for member in sorted(members):
            if not member.endswith(".shp"):
                continue
            stem = member[:-4]
            shp = z.read(members[member])
            dbf = z.read(members[stem + ".dbf"])
            encoding = "utf-8"
            if stem + ".cpg" in members:
                encoding = z.read(members[stem + ".cpg"]).decode("ascii").strip() or encoding
            shapes = read_polygons(shp)
            attrs = read_dbf(dbf, encoding)
            if len(shapes) != len(attrs):
                raise ValueError(f"{member} has {len(shapes)} shapes but {len(attrs)} attribute records")
            for shape, attr in zip(shapes, attrs):
                if attr is None:
                    continue
                rings = [[{"x": x, "y": y} for x, y in ring] for ring in (shape or [])]
                out.append((attr.get(name_field), rings))
    return out


def _decoder(name_field: str):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names, geoms = [], []
            for content in pdf["content"]:
                for name, rings in decode_archive(bytes(content), name_field):
                    names.append(name)
                    geoms.append(rings)
            yield pd.DataFrame({"nbhd_name": names, "geometry": geoms})

    return decode


def scan_boundaries(spark: SparkSession, path: str, name_field: str = "NBHD_NAME",
                    pattern: str = "*.zip") -> DataFrame:
    """Loads every zipped shapefile under ``path`` as ``(nbhd_name, geometry)``
    rows: one per polygon record, rings as closed point lists with their
    order and orientation kept."""
    # The binaryFile source spreads whole files over tasks by size; each
    # archive is decoded whole by the task that reads it.
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(path)
        .select("content")
    )
    return files.mapInPandas(_decoder(name_field), f"nbhd_name string, geometry {GEOMETRY_TYPE}")
