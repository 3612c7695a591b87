"""ESRI shapefile folders as polygon rows, decoded on the executors.

A ``binaryFile`` scan reads each ``.shp`` and ``.dbf`` whole; the two are joined
by file stem and decoded in Arrow batches with ``mapInPandas``, following the
public ESRI shapefile and dBASE III layouts. Parallelism is one file pair per
task, so a single file must fit in an executor's memory.

Output: ``source`` (file stem), ``record`` (1-based), ``rings`` (outer ring then
holes, as stored) and ``metadata`` (attribute name to trimmed text; empty
attributes are left out). Attribute text is decoded with the code page of a
``.cpg`` file when there is one, else as UTF-8.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLYGON_ROWS = ("source string, record int, "
                "rings array<array<struct<x:double,y:double>>>, metadata map<string,string>")

# Shape types: null, polygon, and polygon with Z or M values (their x/y part is read).
_NULL, _POLYGONS = 0, (5, 15, 25)


def decode_shp(data: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Polygon records of a ``.shp`` file; null shapes give None."""
    if len(data) < 100 or struct.unpack(">i", data[0:4])[0] != 9994:
        raise ValueError("not a shapefile")
    out, pos = [], 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        body = data[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", body[0:4])[0]
        if kind == _NULL:
            out.append(None)
            continue
        if kind not in _POLYGONS:
            raise ValueError(f"shape type {kind} is not a polygon")
        nparts, npoints = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{nparts}i", body[44:44 + 4 * nparts]))
        base = 44 + 4 * nparts
        coords = struct.unpack(f"<{2 * npoints}d", body[base: base + 16 * npoints])
        points = list(zip(coords[0::2], coords[1::2]))
        bounds = parts + [npoints]
        out.append([points[bounds[i]:bounds[i + 1]] for i in range(nparts)])
    return out


def decode_dbf(data: bytes, encoding: str = "utf-8") -> list[dict[str, str]]:
    """Attribute records of a dBASE III ``.dbf`` file (deleted records give {})."""
    count, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    rows = []
    for i in range(count):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            rows.append({})
            continue
        row, off = {}, 1
        for name, width in fields:
            text = rec[off:off + width].decode(encoding, errors="replace").strip()
            off += width
            if text:
                row[name] = text
        rows.append(row)
    return rows


def _encoding(cpg) -> str:
    """The code page named by a ``.cpg`` file, if Python knows it; else UTF-8."""
    import codecs

    name = bytes(cpg).decode("ascii", errors="ignore").strip() if cpg is not None else ""
    try:
        return codecs.lookup(name).name if name else "utf-8"
    except LookupError:
        return "utf-8"


def _decode_pairs(batches):
    for pdf in batches:
        out = []
        for stem, shp, dbf, cpg in zip(pdf["stem"], pdf["shp"], pdf["dbf"], pdf["cpg"]):
            shapes = decode_shp(bytes(shp))
            attrs = decode_dbf(bytes(dbf), _encoding(cpg)) if dbf is not None else [{} for _ in shapes]
            for i, rings in enumerate(shapes):
                if rings is None:
                    continue
                out.append({
                    "source": stem, "record": i + 1,
                    "rings": [[{"x": x, "y": y} for x, y in ring] for ring in rings],
                    "metadata": attrs[i] if i < len(attrs) else {},
                })
        yield pd.DataFrame(out, columns=["source", "record", "rings", "metadata"])


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon rows with attribute maps from every ``.shp``/``.dbf`` pair under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = files.select(
        F.regexp_extract("path", r"^(.*)\.(?i:shp|dbf|cpg)$", 1).alias("stem"),
        F.lower(F.regexp_extract("path", r"\.((?i:shp|dbf|cpg))$", 1)).alias("ext"),
        "content",
    )
    shp = named.where(F.col("ext") == "shp").select("stem", F.col("content").alias("shp"))
    dbf = named.where(F.col("ext") == "dbf").select("stem", F.col("content").alias("dbf"))
    cpg = named.where(F.col("ext") == "cpg").select("stem", F.col("content").alias("cpg"))
    pairs = shp.join(dbf, "stem", "left").join(cpg, "stem", "left")
    return pairs.mapInPandas(_decode_pairs, POLYGON_ROWS)
