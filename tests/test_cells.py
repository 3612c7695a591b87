"""Cell-table jobs against expected-result SQL, on the sample tables and the odd tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodestone.context import Workspace
from lodestone.operators.cells import put
from lodestone.plans import cells
from tests.compare import assert_same

CASES = [
    (cells.cells_latest, cells.LATEST_CELLS_SQL),
    (cells.cells_get, cells.GET_COUNTERS_SQL),
    (cells.cells_scan_column, cells.SCAN_COLUMN_SQL),
    (cells.cells_scan_table, cells.SCAN_WIDE_HIST_SQL),
    (cells.cells_scan_family, cells.SCAN_FAMILY_SQL),
    (cells.cells_scan_limit, cells.FIRST_ROWS_SQL),
    (cells.cells_count_rows, cells.COUNT_ROWS_SQL),
    (cells.cells_all_versions, cells.HIST_VERSIONS_SQL),
    (cells.cells_major_compaction, cells.MAJOR_COMPACTION_SQL),
    (cells.cells_alter_family, cells.ALTERED_FAMILIES_SQL),
    (cells.hot_row_keys, cells.HOT_KEYS_SQL),
    (cells.region_load, cells.REGION_LOAD_SQL),
    (cells.cell_batch_put, cells.BATCH_PUT_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_a_load_task_reads_a_bounded_part_of_the_files(spark, tmp_path):
    # made-up values of 1 MB that do not compress, in three parts of 16 MB
    schema = pa.schema([("row_key", pa.binary()), ("family", pa.string()), ("qualifier", pa.string()),
                        ("ts", pa.int64()), ("seq", pa.int64()), ("value", pa.binary())])
    made = [{"row_key": b"k%d" % i, "family": "f", "qualifier": "q", "ts": i, "seq": i, "value": os.urandom(1 << 20)} for i in range(48)]
    pq.write_table(pa.Table.from_pylist(made, schema), f"{tmp_path}/puts.parquet", row_group_size=16)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = cells.create_cell_table(Workspace(spark, "split_load"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # else a small file is shared among all cores
    try:
        put(spark, table, spark.read.parquet(f"{tmp_path}/puts.parquet"))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert spark.table(table).select("_metadata.file_path").distinct().count() >= 3
    assert spark.table(table).count() == 48
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
