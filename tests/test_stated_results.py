"""Jobs on a few rows made up for the test, with results written out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re

import pytest

from lodestone.operators.graph import triangle_counts
from lodestone.plans import cells, files, graph, posts, streams


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def bodies(spark, tmp_path):
    rows = [
        (1, '{"createddate":"2026","tweetmessage":"it cost 1.50, \\"2.0\\"","user":{"id":1.50,"name":"A 7","screenname":-0.10,"userlocation":true}}'),
        (2, '{"createddate":"2026","user":{"id":5}} trailing'),
        (3, '{"createddate":1e3,"user":null}'),
        (4, '{"createddate":"x","createddate":"x","user":{"id":12345678901234567890.10,"screenname":"s"}}'),
        (5, '{"createddate":"2026","user":{"id":5}}],["a"'),
        (6, '{"createddate":"2026"'),
        (7, ""),
        (8, None),
        (9, '{"createddate":{"day": 1.0},"user":{"id":' + "7" * 40 + '}}'),
    ]
    return _save(spark, tmp_path, "post_json", rows, "line_id long, body string")


def test_numbers_come_as_written_and_bad_bodies_as_nulls(spark, bodies):
    got = {r[0]: tuple(r)[1:] for r in posts.json_tuple_fields(spark, bodies).collect()}
    assert got[1] == ('it cost 1.50, "2.0"', "2026", "1.50", "A 7")
    assert got[3] == (None, "1e3", None, None)
    assert got[4] == (None, "x", "12345678901234567890.10", None)
    assert got[9][2] == "7" * 40
    assert all(got[i] == (None,) * 4 for i in (2, 5, 6, 7, 8))
    got = {r[0]: tuple(r)[1:] for r in posts.json_path_fields(spark, bodies).collect()}
    assert got[1] == ("2026", "-0.10", "true") and got[3] == ("1e3", None, None) and got[4] == ("x", "s", None)
    assert got[9][0].replace(" ", "") == '{"day":1.0}'
    assert all(got[i] == (None,) * 3 for i in (2, 5, 6, 7, 8))


def test_unclosed_records_have_no_ordinal(spark, tmp_path):
    post = ['{', '  "createddate": "%s",', '  "user": {', '    "id": 3', '  }', '}']
    text = ["}", "stray", "{", '  "createddate": "lost"', *(line.replace("%s", "first") for line in post), "between", *(line.replace("%s", "second") for line in post), "{"]
    rows = [(f"feeds/{name}.txt", i + 1, line) for name in "ab" for i, line in enumerate(text)]
    folder = _save(spark, tmp_path, "file_lines", rows, "path string, line_no long, line string")
    got = sorted((r.path, r.ordinal, r.createddate, r.user_id) for r in files.pretty_posts_scan(spark, folder).collect())
    assert got == [(f"feeds/{name}.txt", n, date, 3) for name in "ab" for n, date in ((1, "first"), (2, "second"))]


@pytest.mark.parametrize("lines", [[], ["", " a ", "b", "b", *(f"line {i}" for i in range(300))]], ids=["none", "some"])
def test_files_of_single_records_are_read_back_together(spark, tmp_path, lines):
    rows = [*((f"people/{i % 3}.json", i, line) for i, line in enumerate(lines)), ("library/a.txt", 1, "other")]
    read = files.per_record_files(spark, _save(spark, tmp_path, "file_lines", rows, "path string, line_no long, line string"))
    assert sorted(r.line for r in read.collect()) == sorted(lines)
    assert len(read.inputFiles()) == 1


def test_triangles_around_a_busy_address(spark):
    # address 0 writes to 3,000 others, of which 1 to 9 all write to each other
    rows = [(0, i) for i in range(1, 3001)] + list(itertools.combinations(range(1, 10), 2)) + [(5, 4), (7, 7), (0, 1), (-1, -1), (8000, 8001)]
    got = {r.id: r.triangles for r in triangle_counts(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()}
    inside = 36 - 8  # triangles of nine linked addresses that hold a given one
    assert got[0] == 36 and all(got[i] == inside + 8 for i in range(1, 10))
    assert len(got) == 3004 and sum(got.values()) == 36 + 9 * 36


def _at(seconds):
    return dt.datetime(2026, 1, 1) + dt.timedelta(seconds=seconds)


def test_late_readings_never_count_however_they_are_batched(spark, tmp_path):
    start = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [("h", "k", "5", start, _at(900)), ("h", "k", "5", start + 299, _at(900.000001)), ("h", "k", "5", start + 300, _at(1)), ("H", "k", "7", start, _at(0)),
            ("h", "k", "5", start, _at(900)), ("h", "k", "07", start, _at(0)), ("", "k", "7", start, _at(0)), ("h", "k", "1", start * 1000, _at(10**6)), ("h", "k", "1", -1, _at(0))]
    want = {("h", start): 2, ("h", start + 300): 1, ("H", start): 1, ("h", start * 1000 // 300 * 300): 1}
    schema = "host string, key string, value string, clock long, received_at timestamp_ntz"
    for name, files_ in (("one", 1), ("many", 5)):
        spark.createDataFrame(rows, schema).repartition(files_).write.parquet(f"{tmp_path}/{name}/metric_readings.parquet")
        got = {(r.host, r.window_start): r.readings for r in streams.metric_window_counts(spark, f"{tmp_path}/{name}").collect()}
        assert got == want


def _keyed_tables(spark, folder):
    changes = [(1, 5, "U", "b", 2, _at(50)), (1, 3, "I", "a", None, _at(30)), (1, 5, "U", "b", 2, _at(50)), (1, 9, "D", None, None, _at(90)), (1, 7, "x", "no", 1, _at(70)),
               (2, 4, "D", None, None, _at(40)), (2, 6, "I", None, None, _at(60)), (3, 8, "U", "new", 3, _at(80))]
    landed = [(*c, _at(1000 - c[1])) for c in changes]  # newer changes land first
    schema = "key long, seq long, op string, col1 string, col2 int, committed_at timestamp_ntz, landed_at timestamp_ntz"
    spark.createDataFrame(landed, schema).write.parquet(f"{folder}/change_records.parquet")
    rows = [(1, "old", 0, 0, 1), (1, "first", 1, 0, 2), (4, "kept", 4, 0, 3), (5, "later load", 5, 1, 4)]
    return _save(spark, folder, "keyed_rows", rows, "ID long, COL1 string, COL2 int, load_no int, row_no long")


def test_history_and_snapshot_of_a_keyed_table(spark, tmp_path):
    folder = _keyed_tables(spark, tmp_path)
    got = {tuple(r) for r in streams.keyed_history(spark, folder).collect()}
    assert got == {
        (1, None, "first", 1, None, _at(30)), (1, 3, "a", None, _at(30), _at(50)), (1, 5, "b", 2, _at(50), _at(90)),
        (2, 6, None, None, _at(60), None), (3, 8, "new", 3, _at(80), None), (4, None, "kept", 4, None, None),
    }
    assert {tuple(r) for r in streams.cdc_snapshot_current(spark, folder).collect()} == {(2, None, None), (3, "new", 3), (4, "kept", 4)}


def test_greatest_value_wins_between_equal_versions(spark, tmp_path):
    rows = [(b"r", "cf", "q", 5, 1, b"value"), (b"r", "cf", "q", 5, 2, b"\xff"), (b"r", "cf", "q", 4, 9, b"z"), (b"s", "cf", "", 1, 3, b"a"), (b"", "cf", "q", 1, 4, b"a"),
            (b"s", "tmp", "q", 1, 5, b"a"), (b"s", "cf", "q", 1, 6, None), (b"s", "cf", "", 1, 3, b"a")]
    _save(spark, tmp_path, "cell_families", [("cf", 1, "NONE")], "family string, max_versions int, compression string")
    folder = _save(spark, tmp_path, "cell_puts", rows, "row_key binary, family string, qualifier string, ts long, seq long, value binary")
    got = {(bytes(r.row_key), r.family, r.qualifier): (r.ts, r.seq, bytes(r.value)) for r in cells.cells_put_get_round_trip(spark, folder).collect()}
    assert got == {(b"r", "cf", "q"): (5, 2, b"\xff"), (b"s", "cf", ""): (1, 3, b"value3")}


def test_retried_puts_count_once_in_balanced_regions(spark, tmp_path):
    keys = [b"a", b"b", b"b", b"b", b"b", b"c", b"\xff", b"d"]
    puts = [(key, "cf", "q", 1, seq, b"v%d" % seq) for seq, key in enumerate(keys)]
    rows = [*puts, (b"", "cf", "q", 1, 20, b"x"), (b"a", "no", "q", 1, 21, b"x"), (b"a", "cf", "q", 1, 22, None), *puts[:4], *puts[:2]]
    _save(spark, tmp_path, "cell_families", [("cf", 1, "NONE")], "family string, max_versions int, compression string")
    folder = _save(spark, tmp_path, "cell_puts", rows, "row_key binary, family string, qualifier string, ts long, seq long, value binary")
    got = {(r.region, bytes(r.start_key), r.row_keys, r.cells) for r in cells.cells_balanced_regions(spark, folder, regions=4).collect()}
    assert got == {(0, b"a", 2, 5), (2, b"c", 1, 1), (3, b"d", 2, 2)}


def test_circles_need_mail_both_ways(spark, tmp_path):
    rows = [(5, 3), (3, 5), (3, 5), (3, 9), (9, 3), (9, 9), (1, 5), (7, 7), (20, 21), (21, 20), (21, 9)]
    got = {tuple(r) for r in graph.mail_circles(spark, _save(spark, tmp_path, "mail_edges", rows, "MAIL_FROM long, MAIL_TO long")).collect()}
    assert got == {(3, 3, 3), (5, 3, 3), (9, 3, 3), (1, 1, 1), (7, 7, 1), (20, 20, 2), (21, 20, 2)}


def test_stored_buckets_are_compared_without_a_shuffle(spark, sf001):
    plan = streams.keyed_table_diff(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
