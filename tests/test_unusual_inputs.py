"""Inputs that are rare in landed data but legal; all rows here are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lodestone.functions import jsonfn
from lodestone.functions.xml import xml_fragment_to_json
from lodestone.operators import tables as T
from lodestone.context import Workspace
from lodestone.plans import cells, changes, files, posts
from lodestone.plans.tables import TEXT_TABLE_OPTIONS
from lodestone.sources import landing
from lodestone.streaming.metrics import valid_reading


def _one(spark, column, **values):
    row = spark.range(1).select(*(F.lit(v).alias(k) for k, v in values.items()))
    return row.select(column.alias("out")).first().out


def test_json_object_is_the_whole_text(spark):
    cases = {
        '{"a":1}': True, ' {"a":[1,{"b":2}]} ': True, '{"a":1,"a":2}': True, '{"a":1} garbage': False,
        '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a":1': False,
    }
    for text, want in cases.items():
        assert _one(spark, jsonfn.is_json_object(F.col("d")), d=text) is want, text


def test_text_fields_take_only_strings(spark):
    body = '{"createddate":"x","tweetmessage":5,"user":{"id":7,"name":{"a":1},"userlocation":"Ohio"}}'
    post = _one(spark, jsonfn.typed(F.col("d")), d=body)
    assert (post.createddate, post.tweetmessage, post.user.id, post.user.name, post.user.userlocation) == ("x", None, 7, None, "Ohio")


def test_dump_lines_are_not_cut_inside_strings(spark):
    lines = spark.createDataFrame(
        [("p", 1, '[{"t":"a}][{b"}][{"u":"\\\\"},'), ("p", 2, '{"t":"a}][{b"}'), ("p", 3, '{"a":1}] [{"b":"x\\"}][{"}]')],
        "path string, line_no long, line string",
    )
    got = [(r.line_no, r.piece, r.doc, r.ok) for r in files.repaired_pieces(lines).orderBy("line_no", "piece").collect()]
    assert got == [
        (1, 0, '{"t":"a}][{b"}', True), (1, 1, '{"u":"\\\\"}', True), (2, 0, '{"t":"a}][{b"}', True),
        (3, 0, '{"a":1}', True), (3, 1, '{"b":"x\\"}][{"}', True),
    ]


def test_reading_values_are_digits_only(spark):
    rows = spark.createDataFrame([("h", "k", v, 1) for v in ("12", "12\n", "1000", "1001", "012")], "host string, key string, value string, clock long")
    assert [r[0] for r in rows.select(valid_reading()).collect()] == [True, False, True, False, False]


def test_long_quoted_fields(spark):
    line = 'a,"' + "x," * 200_000 + '""y",b'
    assert _one(spark, F.length(F.regexp_replace("d", landing._QUOTED_FIELD, "")), d=line) == 4


def test_nulls_survive_a_text_table(spark):
    ws = Workspace(spark, "null text")
    table = ws.table("t")
    T.declare_external(spark, table, "csv", ws.path("t"), "a STRING, b STRING", options=TEXT_TABLE_OPTIONS)
    rows = [("x", None), ("", "y")]
    spark.createDataFrame(rows, "a string, b string").write.insertInto(table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(rows, key=str)
    T.convert_format(spark, table, "orc", ws.path("orc"))
    T.convert_format(spark, table, "csv", ws.path("again"), options=TEXT_TABLE_OPTIONS)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(rows, key=str)


def test_a_deleted_family_leaves_no_cells(spark, sf001, monkeypatch):
    made = []
    create = cells.create_cell_table
    monkeypatch.setattr(cells, "create_cell_table", lambda ws, name="cells": made.append(create(ws, name)) or made[-1])
    cells.cells_alter_family(spark, sf001).collect()
    spark.sql(f"ALTER TABLE {made[0]} RECOVER PARTITIONS")
    puts, families = cells._inputs(spark, sf001)
    want = {r.family: r["count"] for r in cells.C.accepted(puts, families).groupBy("family").count().collect() if r.family != "m"}
    assert {r.family: r["count"] for r in spark.table(made[0]).groupBy("family").count().collect()} == want


def test_xml_names_depth_and_numbers():
    convert = xml_fragment_to_json
    assert convert('<x:a xmlns:x="u" x:b="1">t</x:a>') == ('{"x:a":{"content":"t","x:b":1,"xmlns:x":"u"}}', None)
    assert convert("<a><![CDATA[<!DOCTYPE b>]]></a>") == ('{"a":"<!DOCTYPE b>"}', None)
    assert convert("<!DOCTYPE a [<!ENTITY e 'x'>]><a>&e;</a>") == (None, "dtd")
    assert convert(f"<a>{'9' * 5000}</a>") == (f'{{"a":{"9" * 5000}}}', None)
    deep = convert("<a>" * 3000 + "x" + "</a>" * 3000)[0]
    assert deep.count('{"a":') == 3000
    assert convert("<a>1<b/>2</a>") == (json.dumps({"a": {"b": "", "content": [1, 2]}}, separators=(",", ":")), None)
    assert convert("<a>") == (None, "malformed") and convert("") == ("{}", None)


def test_exported_text_comes_back_unchanged(spark, tmp_path):
    texts = [None, "", " a ", "a,b", 'say "x"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "cr\ronly", "\t", "#no comment", "é😀", '"', "null"]
    made = spark.createDataFrame([(i, i, "I", t, None) for i, t in enumerate(texts)] * 2, "seq long, key long, op string, col1 string, col2 int")
    got = changes.export_changes(made.withColumn("committed_at", F.lit("2026-02-03 04:05:06").cast("timestamp")), f"{tmp_path}/csv").orderBy("seq").collect()
    assert [r.col1 for r in got] == texts
    assert len({r.U_ID for r in got}) == len(texts) and {(r.TIME_IN_ISO, r.VAL) for r in got} == {("20260203", "val20260203")}


def test_ingest_counts_dropped_copies(spark, tmp_path):
    bodies = ['{"a":1,"b":2}', '{"b":2,"a":1}', '{"a":1}', "{", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string").withColumn("landed_at", F.current_timestamp())
    rows.write.parquet(f"{tmp_path}/post_json.parquet")
    assert sorted(r.line_id for r in posts.post_ingest(spark, str(tmp_path)).collect()) == [0, 2]
