"""Readers, writers and generators round-trip through files the tests write."""

from __future__ import annotations

import json

from lodestone.context import Workspace
from lodestone.operators.tables import list_tables
from lodestone.sources import files as src
from lodestone.sources.generate import generate_cells, generate_records


def test_pretty_json_documents(spark):
    ws = Workspace(spark, "pretty json")
    text = '{\n  "a": 1,\n  "b": {\n    "c": 2\n  }\n}\n{\n  "a": 3\n}\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(ws.path("pretty"))
    docs = [json.loads(r.doc) for r in src.read_json_documents(spark, ws.path("pretty"), pretty=True).collect()]
    assert docs == [{"a": 1, "b": {"c": 2}}, {"a": 3}]


def test_generators_repeat_and_scale(spark):
    a = generate_records(spark, 1000, "2026-01-19", partitions=4)
    b = generate_records(spark, 1000, "2026-01-19", partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    row = a.first()
    assert row.TIME_IN_ISO == "20260119" and row.VAL == "val20260119" and len(row.U_ID) == 36
    assert a.select("U_ID").distinct().count() == 1000
    cells = generate_cells(spark, 12, partitions=3).orderBy("seq").collect()
    assert bytes(cells[10].row_key) == b"row10" and bytes(cells[10].value) == b"value10"
    counters = generate_cells(spark, 3, style="uuid_counter").orderBy("seq").collect()
    assert bytes(counters[2].value) == b"\x00\x00\x00\x02"


def test_catalog_listing(spark):
    ws = Workspace(spark, "catalog listing")
    spark.sql(f"CREATE TABLE {ws.table('t1')} (a INT) USING parquet")
    assert list_tables(spark, ws.database) == ["t1"]
    spark.sql(f"DROP TABLE {ws.table('t1')}")
    assert list_tables(spark, ws.database) == []


def test_whole_xml_files(spark):
    ws = Workspace(spark, "whole xml")
    # a made-up configuration file whose elements span lines
    text = '<?xml version="1.0"?>\n<configuration>\n  <property>\n    <name>a.b</name>\n    <value>12</value>\n  </property>\n</configuration>\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(ws.path("conf"))
    rows = src.read_xml_files_as_json(spark, ws.path("conf")).collect()
    assert len(rows) == 1 and rows[0].reason is None
    assert json.loads(rows[0].json) == {"configuration": {"property": {"name": "a.b", "value": 12}}}


def test_spread_and_cache(spark):
    from lodestone.operators.tables import spread_and_cache

    df = spread_and_cache(spark.range(0, 1000), 7)
    try:
        assert df.rdd.getNumPartitions() == 7 and df.is_cached and df.count() == 1000
    finally:
        df.unpersist()
