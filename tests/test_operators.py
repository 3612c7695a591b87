"""Operators checked against brute force on rows built here, and laws on the sample tables."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lodestone.context import Workspace
from lodestone.operators.graph import pagerank, vertices_with_degrees
from lodestone.operators.ordered import global_positions, rank_in_groups
from lodestone.plans import files
from lodestone.plans.files import repaired_pieces

SQUARE = [[(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]
RIGHT = [[(10, 0), (20, 0), (20, 10), (10, 10), (10, 0)]]
CONCAVE = [[(0, 20), (10, 20), (10, 30), (5, 25), (0, 30), (0, 20)]]
OVERLAY = [[(-5, -5), (25, -5), (25, 35), (-5, 35), (-5, -5)]]


def _poly_rows():
    def ring(r):
        return [{"x": float(x), "y": float(y)} for x, y in r]
    return [(i + 1, [ring(r) for r in p]) for i, p in enumerate([SQUARE, RIGHT, CONCAVE, OVERLAY])]


def _inside_py(px, py, rings):
    crossings = 0
    for r in rings:
        for (x1, y1), (x2, y2) in zip(r, r[1:]):
            if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def _pagerank_py(edges, tol=0.001, reset=0.15):
    verts = {v for e in edges for v in e}
    deg = defaultdict(int)
    for s, _ in edges:
        deg[s] += 1
    rank = {v: reset for v in verts}
    delta = dict(rank)
    active = set(verts)
    while True:
        senders = {v for v in active if delta[v] > tol}
        if not senders:
            break
        msg = defaultdict(float)
        for s, d in edges:
            if s in senders:
                msg[d] += delta[s] / deg[s]
        for v, m in msg.items():
            rank[v] += (1 - reset) * m
            delta[v] = (1 - reset) * m
        active = set(msg)
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


def test_pagerank_matches_plain_python(spark):
    # parallel edges, a self-loop, a dangling vertex and two components
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (6, 7), (7, 6)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.rank for r in pagerank(df, "a", "b").collect()}
    want = _pagerank_py(edges)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)
    assert abs(sum(got.values()) - len(want)) < 1e-9


def test_pagerank_on_mail_graph(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/mail_edges.parquet")
    pairs = [(r[0], r[1]) for r in edges.collect()]
    got = {r.id: r.rank for r in pagerank(edges, "MAIL_FROM", "MAIL_TO").collect()}
    want = _pagerank_py(pairs)
    assert all(abs(got[v] - want[v]) < 1e-6 * max(1.0, want[v]) for v in want)


def test_degrees_sum_to_edges(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/mail_edges.parquet")
    v = vertices_with_degrees(edges, "MAIL_FROM", "MAIL_TO")
    sums = v.agg(F.sum("out_degree"), F.sum("in_degree")).first()
    assert sums[0] == sums[1] == edges.count()


def test_global_positions_and_ranks(spark):
    rows = [(g, v) for g in ("hot", "a", "b") for v in range(300 if g == "hot" else 7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    pos = global_positions(df, ["g", "v"], flag=F.col("v") % 10 == 0, partitions=6).collect()
    ordered = sorted(rows)
    assert sorted((r._pos, r.g, r.v) for r in pos) == [(i + 1, g, v) for i, (g, v) in enumerate(ordered)]
    cum, expected = {(r.g, r.v): r._cum for r in pos}, 0
    for g, v in ordered:
        expected += v % 10 == 0
        assert cum[(g, v)] == expected
    ranked = rank_in_groups(df, ["g"], [F.col("v").desc()]).collect()
    assert all(r.rank == (300 if r.g == "hot" else 7) - r.v for r in ranked)


def _repair_py(line):
    import re
    body = re.sub(r"[,\]]\s*$", "", re.sub(r"^\s*\[", "", line))
    pieces = re.split(r"(?<=\})\s*\]\s*\[\s*(?=\{)", body)
    out = []
    for i, p in enumerate(pieces):
        try:
            ok = isinstance(json.loads(p), dict)
        except ValueError:
            ok = False
        out.append((i, p, ok))
    return out


def test_json_repair_against_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet").where(F.col("path").startswith("dumps/"))
    got = sorted((r.path, r.line_no, r.piece, r.doc, r.ok) for r in repaired_pieces(lines).collect())
    want = sorted((r.path, r.line_no, i, p, ok) for r in lines.collect() for i, p, ok in _repair_py(r.line))
    assert got == want
    assert any(r[2] == 1 for r in got)  # seams were split


def test_json_dump_cells_are_unique_and_parse(spark, sf001):
    cells = files.json_dump_to_cells(spark, sf001).collect()
    keys = [bytes(c.row_key) for c in cells]
    assert len(keys) == len(set(keys))
    for c in cells:
        doc = json.loads(bytes(c.value).decode())
        assert doc["id"] == bytes(c.row_key).decode() and c.family == "cf" and c.qualifier == "json"


def test_xml_job_accounts_for_every_line(spark, sf001):
    accepted = files.xml_to_json(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet").where(F.col("path").startswith("conf/"))
    n_ok = accepted.count()
    assert 0 < n_ok < lines.count()
    assert all(isinstance(json.loads(r.json), dict) for r in accepted.collect())


def test_xml_rejects_complement_accepted(spark, sf001):
    rejects = files.xml_rejects(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet").where(F.col("path").startswith("conf/"))
    assert rejects.count() + files.xml_to_json(spark, sf001).count() == lines.count()
    assert {r.reason for r in rejects.collect()} <= {"dtd", "malformed"}


def test_workspace_tables_live_under_checkpoint_dir(spark):
    ws = Workspace(spark, "layout check")
    assert ws.root.startswith(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0])
    assert ws.database.startswith("lodestone_layout_check_")


def test_xml_job_equals_converter(spark, sf001):
    from lodestone.functions.xml import xml_fragment_to_json

    lines = spark.read.parquet(f"{sf001}/file_lines.parquet").where(F.col("path").startswith("conf/")).collect()
    want = sorted((r.path, r.line_no, json.loads(doc)) for r in lines
                  for doc, _ in [xml_fragment_to_json(r.line)] if doc is not None)
    got = sorted((r.path, r.line_no, json.loads(r.json)) for r in files.xml_to_json(spark, sf001).collect())
    assert [(p, n) for p, n, _ in got] == [(p, n) for p, n, _ in want] and got == want


def test_json_dump_cells_match_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet").where(F.col("path").startswith("dumps/")).collect()
    best = {}
    for r in lines:
        for i, piece, ok in _repair_py(r.line):
            if not ok:
                continue
            doc = json.loads(piece)
            if isinstance(doc.get("id"), str) and doc["id"]:
                key = (r.path, r.line_no, i)
                if doc["id"] not in best or key > best[doc["id"]][0]:
                    best[doc["id"]] = (key, doc)
    got = {bytes(c.row_key).decode(): json.loads(bytes(c.value).decode()) for c in files.json_dump_to_cells(spark, sf001).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_first_keys_fast_path_and_hot_smallest_key(spark):
    from lodestone.operators.cells import first_keys

    rows = [(b"a", i) for i in range(2000)] + [(bytes([k]), 0) for k in (0x62, 0x63, 0x80, 0xff, 0x10)]
    df = spark.createDataFrame(rows, "row_key binary, seq long").repartition(4)
    got = [bytes(r.row_key) for r in first_keys(df, 3).collect()]
    assert got == [b"\x10", b"a", b"b"]  # hot key 'a' forces the exact fallback
    few = spark.createDataFrame([(bytes([k]), 0) for k in range(50)], "row_key binary, seq long")
    assert [bytes(r.row_key) for r in first_keys(few, 5).collect()] == [bytes([k]) for k in range(5)]


def test_rows_to_cells_and_back(spark):
    from lodestone.operators.cells import from_rows, scan_wide

    rows = spark.createDataFrame(
        [(b"k1", b"1", b"x"), (b"k2", None, b"y"), (b"k3", b"3", None)], "row_key binary, price binary, volume binary")
    cells_df = from_rows(rows, "row_key", "hist").select(
        "row_key", "family", "qualifier", F.lit(1).cast("long").alias("ts"), F.lit(1).cast("long").alias("seq"), "value")
    assert cells_df.count() == 4  # nulls give no cell
    back = scan_wide(cells_df, "hist", ["price", "volume"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_import_delimited_maps_fields_and_counts_bad_lines(spark):
    from lodestone.operators.cells import import_delimited

    # made-up stock lines for the test: good, an embedded comma, no separator, an empty key
    lines = spark.createDataFrame(
        [(1, "k1,Acme"), (2, "k2,Acme, Inc."), (3, "nocomma"), (4, ",Empty"), (5, "k5,")], "line_no long, line string")
    cells_df, bad = import_delimited(lines, ["HBASE_ROW_KEY", "cf:company"])
    got = sorted((bytes(r.row_key), r.family, r.qualifier, bytes(r.value)) for r in cells_df.collect())
    assert got == [(b"k1", "cf", "company", b"Acme"), (b"k5", "cf", "company", b"")]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(2, "bad_count"), (3, "bad_count"), (4, "empty_key")]
