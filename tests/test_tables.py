"""Table maintenance and landing jobs: counts, statuses and laws."""

from __future__ import annotations

import csv
import io
import struct

from pyspark.sql import functions as F

from lodestone.context import Workspace
from lodestone.operators.tables import compact, convert_format, declare_external, file_stats, set_codec, write_checked
from lodestone.plans import tables
from lodestone.sources.shapefile import decode_dbf, decode_shp


def test_table_stats(spark, sf001):
    row = tables.table_stats(spark, sf001).first()
    n = spark.read.parquet(f"{sf001}/landing_lines.parquet").count()
    assert (row.num_rows, row.format, row.codec, row.num_columns) == (n, "parquet", "snappy", 3)
    assert row.num_files >= 1 and row.total_bytes > 0


def test_truncate_keeps_schema(spark, sf001):
    df = tables.table_truncate(spark, sf001)
    assert df.count() == 0 and df.columns == ["path", "line_no", "line"]


def test_compaction_convert_and_codec_keep_rows(spark):
    ws = Workspace(spark, "maintenance laws")
    rows = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("v"))
    write_checked(rows, ws.path("v0"), "parquet", files=20)
    table = ws.table("t")
    declare_external(spark, table, "parquet", ws.path("v0"))
    assert file_stats(spark, table).first().num_files == 20
    compact(spark, table, "parquet", ws.path("v1"), target_files=2)
    assert file_stats(spark, table).first().num_files <= 2
    set_codec(spark, table, "gzip")
    spark.range(0, 10).select(F.lit(-1).cast("long").alias("k"), F.lit("new").alias("v")).write.insertInto(table)
    convert_format(spark, table, "orc", ws.path("v2"))
    assert spark.table(table).count() == 5010
    assert spark.table(table).exceptAll(rows.unionByName(
        spark.range(0, 10).select(F.lit(-1).cast("long").alias("k"), F.lit("new").alias("v")))).count() == 0


def _status_py(ds, line):
    if line == ds.header:
        return "header"
    if ds.quoted:
        fields = next(csv.reader(io.StringIO(line))) if line else [""]
    else:
        fields = line.split(ds.sep)
    if len(fields) != len(ds.columns):
        return "bad_count"
    return "empty_key" if fields[0] == "" else "ok"


def test_shapefile_decoders():
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    body = struct.pack("<i4d2i", 5, 0, 0, 1, 1, 1, 4) + struct.pack("<i", 0) + b"".join(struct.pack("<2d", *p) for p in ring)
    record = struct.pack(">2i", 1, len(body) // 2) + body
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(record) // 2) + struct.pack("<2i", 1000, 5) + b"\x00" * 64
    assert decode_shp(header + record) == [[ring]]
    fields = b"name".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([8, 0]) + b"\x00" * 14
    dbf = struct.pack("<4BIHH20x", 3, 126, 1, 1, 2, 32 + 32 + 1, 9) + fields + b"\x0d" + b" Mission " + b"*deleted" + b"\x1a"
    assert decode_dbf(dbf) == [{"name": "Mission"}, {}]


def test_shapefile_polygon_z_and_code_page():
    from lodestone.sources.shapefile import _encoding

    ring = [(0.0, 0.0), (2.0, 0.0), (0.0, 2.0), (0.0, 0.0)]
    body = (struct.pack("<i4d2i", 15, 0, 0, 2, 2, 1, 4) + struct.pack("<i", 0)
            + b"".join(struct.pack("<2d", *p) for p in ring) + struct.pack("<2d", 0, 0) + struct.pack("<4d", 0, 0, 0, 0))
    record = struct.pack(">2i", 1, len(body) // 2) + body
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(record) // 2) + struct.pack("<2i", 1000, 15) + b"\x00" * 64
    assert decode_shp(header + record) == [[ring]]
    assert _encoding(b"UTF-8") == "utf-8" and _encoding(b"1252") == "cp1252" and _encoding(None) == "utf-8"
    assert _encoding(b"no-such-page") == "utf-8"
