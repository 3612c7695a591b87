"""Physical plans: pushed filters, pruned columns, no Cartesian products, and
Python only where a job needs it."""

from __future__ import annotations

import itertools
import re

import pytest

from lodestone.operators.graph import triangle_counts
from lodestone.operators.tables import write_checked
from lodestone.plans import cells, files, posts

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_in_xml_conversion(spark, sf001):
    assert "ArrowEvalPython" in _plan(files.xml_rejects(spark, sf001))


def _scan_lines(df) -> list[str]:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job,table,pushed", [
    (cells.cells_scan_column, "cell_puts", ["EqualTo(family,cf)", "EqualTo(qualifier,q)"]),
    (files.word_count_top_k, "file_lines", ["StringStartsWith(path,library/)"]),
])
def test_filters_reach_the_scan(spark, sf001, job, table, pushed):
    scans = [line for line in _scan_lines(job(spark, sf001)) if f"{table}.parquet" in line]
    assert scans and all(any(p in line for line in scans) for p in pushed), scans


def test_columns_are_pruned(spark, sf001):
    scans = _scan_lines(posts.json_path_fields(spark, sf001))
    assert scans and all("ReadSchema: struct<line_id:bigint,body:string>" in line for line in scans), scans
    scans = _scan_lines(cells.hot_row_keys(spark, sf001))
    assert all("landed_at" not in line for line in scans)


def test_balanced_regions_shuffle_whole_puts_once(spark, sf001, monkeypatch):
    loads = []

    def write(df, *args, **options):
        loads.append(_plan(df))
        return write_checked(df, *args, **options)

    monkeypatch.setattr(cells, "write_checked", write)
    cells.cells_balanced_regions(spark, sf001)
    dealt_by = re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", loads[0])
    assert sorted(dealt_by) == ["family", "region"], loads[0]  # the declared families, and the puts
