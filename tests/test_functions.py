"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lodestone.functions import binary, jsonfn, text
from lodestone.functions.regions import register_region_function, state_part, us_region
from lodestone.functions.xml import xml_fragment_to_json


@pytest.mark.parametrize("state,region", [
    ("California", "West"), ("New Jersey", "NorthEast"), ("IOWA", "MidWest"), ("Idaho", "West"),
    ("Washington", "West"), ("washington d.c.", "South"), (" Texas", None), ("", None),
    (None, None), ("Atlantis", None), ("new york", "NorthEast"),
])
def test_us_region(spark, state, region):
    df = spark.createDataFrame([(state,)], "s string")
    assert df.select(us_region(F.col("s"))).first()[0] == region


def test_new_jersey_is_not_midwest(spark):
    df = spark.createDataFrame([("New Jersey",)], "s string")
    assert df.select(us_region(F.col("s"))).first()[0] != "MidWest"


def test_region_sql_function_and_state_part(spark):
    register_region_function(spark, "region_of_test")
    assert spark.sql("SELECT region_of_test('oHIo')").first()[0] == "MidWest"
    df = spark.createDataFrame([("Texas, Austin",), ("Texas ,Austin",), ("Texas",), (None,)], "loc string")
    assert [r[0] for r in df.select(state_part(F.col("loc"))).collect()] == ["Texas", "Texas ", "Texas", None]


def test_strict_region_raises(spark):
    df = spark.createDataFrame([("Atlantis",)], "s string")
    with pytest.raises(Exception):
        df.select(us_region(F.col("s"), strict=True)).collect()


@pytest.mark.parametrize("line,tokens", [
    ("a  b  ", ["a", "", "b"]), ("", [""]), ("  ", []), (" a", ["", "a"]),
    ("a\tb c", ["a\tb", "c"]), ("Hello, World!", ["Hello,", "World!"]),
])
def test_space_tokens_match_java_split(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(text.space_tokens(F.col("line"))).first()[0] == tokens


def test_string_helpers(spark):
    df = spark.createDataFrame([("Chief executives", "Legislators", "a,b,c")], "a string, b string, c string")
    row = df.select(text.replace_char(F.col("a")), text.duplicate(F.col("b")), text.split_part(F.col("c"), ",", 0),
                    text.split_part(F.col("c"), ",", 7), text.hypotenuse(F.lit(3), F.lit(4)),
                    text.prefixed("row", F.lit(42))).first()
    assert tuple(row) == ("ChiEf ExEcutivEs", "LegislatorsLegislators", "a", None, 5.0, "row42")
    nulls = spark.createDataFrame([(None,)], "s string").select(text.replace_char(F.col("s")), text.duplicate(F.col("s")))
    assert tuple(nulls.first()) == (None, None)


@pytest.mark.parametrize("raw,value", [("12", 12), (" 7 ", 7), ("-3", -3), ("1.5", None), ("abc", None),
                                       ("", None), (None, None), ("99999999999", None)])
def test_strict_int(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(text.strict_int(F.col("s"))).first()[0] == value


def test_json_helpers(spark):
    rows = [('{"b": 1, "a": "x"}',), ('{"a":"x","b":1}',), ('{"a": "\\u0078", "b": 1}',), ('{"a":',), ("[1]",), (None,)]
    df = spark.createDataFrame(rows, "doc string")
    out = df.select(jsonfn.is_json_object(F.col("doc")), jsonfn.canonical_json(F.col("doc"))).collect()
    assert [r[0] for r in out] == [True, True, True, False, False, False]
    assert out[0][1] == out[1][1] == out[2][1]
    vals = spark.createDataFrame([('{"val1": 2}',), ('{"val1": "2"}',), ('{"val1": 2.5}',), ("nope",), ('{"x": 1}',)], "a string")
    assert [r[0] for r in vals.select(jsonfn.integer_field(F.col("a"), "$.val1")).collect()] == [2, None, None, None, None]
    paths = spark.createDataFrame([('{"a": {"b": 5}}',), ('{"a": {"b": null}}',), ('{"a": {"b": 5}',)], "d string")
    assert [r[0] for r in paths.select(jsonfn.path_text(F.col("d"), "$.a.b")).collect()] == ["5", None, None]


def test_cell_bytes_round_trip_and_order(spark):
    ids = [-(2 ** 63), -5, -1, 0, 1, 42, 2 ** 40, 2 ** 63 - 1]
    df = spark.createDataFrame([(i, i % 1000 - 500) for i in ids], "id long, n int")
    enc = df.select("id", "n", binary.ordered_long_key(F.col("id")).alias("k"), binary.int_bytes(F.col("n")).alias("b"))
    rows = enc.select("id", "n", "k", "b", binary.ordered_key_to_long(F.col("k")).alias("id2"),
                      binary.bytes_to_int(F.col("b")).alias("n2")).collect()
    assert all(r.id == r.id2 and r.n == r.n2 for r in rows)
    assert all(len(r.k) == 8 and len(r.b) == 4 for r in rows)
    assert [r.id for r in sorted(rows, key=lambda r: bytes(r.k))] == sorted(ids)
    neg = spark.createDataFrame([(-2,)], "n int").select(binary.int_bytes(F.col("n"))).first()[0]
    assert bytes(neg) == b"\xff\xff\xff\xfe"


@pytest.mark.parametrize("fragment,expected", [
    ('<property><name>a</name><value>007</value><value>x</value></property>',
     {"property": {"name": "a", "value": ["007", "x"]}}),
    ('<p n="1" s="t"><v>false</v></p>', {"p": {"n": 1, "s": "t", "v": False}}),
    ('<v>1.5e3</v>', {"v": 1500.0}), ('<v>-3</v>', {"v": -3}), ('<v>0.25</v>', {"v": 0.25}),
    ('<v>null</v>', {"v": None}), ('<v/>', {"v": ""}), ('<v></v>', {"v": ""}),
    ('<note lang="en">one <b>two</b> three</note>', {"note": {"lang": "en", "b": "two", "content": ["one", "three"]}}),
    ('<v><![CDATA[a<b && c>]]></v>', {"v": "a<b && c>"}), ('<v>caf&#233; &amp; cr&#xE8;me</v>', {"v": "café & crème"}),
    ('<?xml version="1.0"?>', {}), ('<!-- a comment -->', {}), ('', {}), ('  <name>x.y</name>', {"name": "x.y"}),
])
def test_xml_rules(fragment, expected):
    doc, reason = xml_fragment_to_json(fragment)
    assert reason is None and json.loads(doc) == expected


# made-up malformed and hostile fragments (an external-entity DTD among them) for the test
@pytest.mark.parametrize("fragment", [
    "<configuration>", "<a><b></a>", "<p><v>x</valeu></p>", '<!DOCTYPE c [<!ENTITY big "x">]>',
    '<!DOCTYPE c SYSTEM "file:///etc/passwd"><c>&ext;</c>', "<v>&undefined;</v>",
])
def test_xml_rejects(fragment):
    doc, reason = xml_fragment_to_json(fragment)
    assert doc is None and reason


@pytest.mark.parametrize("line,sep,fields", [
    ("a|b||c", "|", ["a", "b", "", "c"]), ("a.b", ".", ["a", "b"]), ("a\tb\t", "\t", ["a", "b", ""]),
    ("x,,", ",", ["x", "", ""]), ("no separator", ",", ["no separator"]),
])
def test_plain_fields_split_literally(spark, line, sep, fields):
    from lodestone.sources.landing import plain_fields

    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(plain_fields(F.col("line"), sep)).first()[0] == fields
