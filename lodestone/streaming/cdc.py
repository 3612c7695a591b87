"""Change data capture into a keyed table, safe against replays, late arrivals
and restarts.

The newest valid change per key (greatest ``seq``: op, values and the seq
itself, so deletes stay as markers) is kept by a streaming aggregation in
Spark's checkpointed state store. Each micro-batch touches only the keys that
changed, and the updated keys are written to an update log under the batch id.
A retried batch rewrites its own folder, so delivery is effectively once. A late
change with an older seq, or a replayed change, never replaces a newer one.
Changes with an op other than I, U or D go to a quarantine file sink. The
current table is the initial rows overlaid with the newest change per key.

Layout under the state folder: ``log/batch_id=N`` holds each batch's updated
keys, and ``snapshots/upto=N`` holds the log folded up to batch N (one row per
key). Reads take the newest snapshot plus the later log batches, so taking a
snapshot now and then keeps reads bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, list_children
from lodestone.operators.keyed import latest_per_key
from lodestone.streaming.metrics import run_to_end

VALID_OPS = ["I", "U", "D"]
STATE_COLUMNS = ["seq", "op", "col1", "col2"]
STATE_SCHEMA = "key bigint, seq bigint, op string, col1 string, col2 int"


def newest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the valid change with the greatest seq (a streaming aggregation)."""
    valid = changes.where(F.col("op").isin(VALID_OPS))
    newest = valid.groupBy("key").agg(F.max_by(F.struct(*STATE_COLUMNS), "seq").alias("_s"))
    return newest.select("key", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS])


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(name[len(prefix):]) for name, done in list_children(spark, folder)
                  if done and name.startswith(prefix))


def read_state(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The newest change per key: the newest snapshot plus the later log batches
    (only batches up to ``upto`` when given), or empty."""
    parts = []
    snapshots = [n for n in _committed(spark, f"{root}/snapshots", "upto=") if upto is None or n <= upto]
    folded = snapshots[-1] if snapshots else -1
    if snapshots:
        parts.append(spark.read.parquet(f"{root}/snapshots/upto={folded}").select("key", *STATE_COLUMNS))
    if _committed(spark, f"{root}/log", "batch_id="):
        log = spark.read.parquet(f"{root}/log").where(F.col("batch_id") > folded)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        parts.append(log.select("key", *STATE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(rows, "key", ["seq"], STATE_COLUMNS)


def snapshot_state(spark: SparkSession, root: str) -> int | None:
    """Fold the log up to its newest committed batch into a snapshot; returns that
    batch id (None when there is nothing to fold). Safe to repeat."""
    batches = _committed(spark, f"{root}/log", "batch_id=")
    if not batches:
        return None
    upto = batches[-1]
    read_state(spark, root, upto).write.mode("overwrite").parquet(f"{root}/snapshots/upto={upto}")
    return upto


def current_table(initial: DataFrame, state: DataFrame) -> DataFrame:
    """Initial ``(ID, COL1, COL2)`` rows overlaid with the state; deleted keys removed."""
    s = state.select(F.col("key").alias("ID"), "op", F.col("col1").alias("_c1"), F.col("col2").alias("_c2"))
    both = initial.join(s, "ID", "full_outer")
    changed = F.col("op").isNotNull()
    return both.where(~changed | (F.col("op") != "D")).select(
        "ID",
        F.when(changed, F.col("_c1")).otherwise(F.col("COL1")).alias("COL1"),
        F.when(changed, F.col("_c2")).otherwise(F.col("COL2")).alias("COL2"),
    )


def apply_change_stream(changes: Callable[[], DataFrame], ws: Workspace) -> str:
    """Run the change stream to the end of its input; returns the update-log folder.

    ``changes`` returns a fresh streaming DataFrame of change records; the state
    and quarantine queries each need their own source.
    """
    state_root = ws.path("state")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_root}/log/batch_id={batch_id}")

    run_to_end(newest_changes(changes()).writeStream.outputMode("update").foreachBatch(write_updates)
               .option("checkpointLocation", ws.path("checkpoint/state")))
    bad = changes().where(F.col("op").isNull() | ~F.col("op").isin(VALID_OPS))
    run_to_end(bad.withColumn("reason", F.lit("invalid_op")).writeStream.format("parquet")
               .option("checkpointLocation", ws.path("checkpoint/quarantine"))
               .option("path", ws.path("quarantine")))
    return state_root
