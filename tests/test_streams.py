"""Streams across several micro-batches and restarts, with files added between runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestone.context import Workspace
from lodestone.sources.streams import table_stream
from lodestone.streaming.cdc import apply_change_stream, current_table, read_state, snapshot_state
from lodestone.streaming.metrics import routed, run_to_end

CHANGE_SCHEMA = "key long, seq long, op string, col1 string, col2 int"


def test_cdc_over_batches_with_late_and_replayed_changes(spark):
    ws = Workspace(spark, "cdc batches")
    land = ws.path("in/change_records.parquet")
    initial = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "ID long, COL1 string, COL2 int")
    batches = [
        [(1, 10, "U", "a1", 10), (2, 11, "D", None, None), (4, 12, "I", "d", 4), (5, 13, "X", "bad", 0)],
        [(1, 9, "U", "late", 9), (2, 11, "D", None, None), (4, 15, "U", None, 40), (6, 16, "u", "bad", 0)],
        [(2, 20, "I", "b2", 20), (3, 21, "D", None, None), (3, 19, "U", "old", 19)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        apply_change_stream(lambda: table_stream(spark, ws.path("in"), "change_records"), ws)
        if i == 1:  # fold the first batches; later reads combine the snapshot and the newer log
            assert snapshot_state(spark, ws.path("state")) is not None
    result = sorted(tuple(r) for r in current_table(initial, read_state(spark, ws.path("state"))).collect())
    assert result == [(1, "a1", 10), (2, "b2", 20), (4, None, 40)]
    # a restart with no new input changes nothing
    apply_change_stream(lambda: table_stream(spark, ws.path("in"), "change_records"), ws)
    again = sorted(tuple(r) for r in current_table(initial, read_state(spark, ws.path("state"))).collect())
    assert again == result
    snapshot_state(spark, ws.path("state"))
    folded = sorted(tuple(r) for r in current_table(initial, read_state(spark, ws.path("state"))).collect())
    assert folded == result
    rejected = spark.read.parquet(ws.path("quarantine")).select("key", "op").collect()
    assert sorted(tuple(r) for r in rejected) == [(5, "X"), (6, "u")]


def test_metric_route_restart_adds_no_duplicates(spark, sf001):
    ws = Workspace(spark, "route restart")
    readings = spark.read.parquet(f"{sf001}/metric_readings.parquet")
    land = ws.path("in/metric_readings.parquet")
    first, second = readings.randomSplit([0.5, 0.5], seed=7)
    out = ws.path("out")

    def run() -> None:
        stream = routed(table_stream(spark, ws.path("in"), "metric_readings"))
        run_to_end(stream.writeStream.format("parquet").partitionBy("route")
                   .option("checkpointLocation", ws.path("ckpt")).option("path", out))

    first.write.parquet(land)
    run()
    run()
    second.write.mode("append").parquet(land)
    run()
    got = spark.read.parquet(out).select("host", "key", "value", "clock")
    assert got.count() == readings.count()
    assert got.exceptAll(readings.select("host", "key", "value", "clock")).count() == 0
    assert spark.read.parquet(out).where(F.col("route").isNull()).count() == 0
