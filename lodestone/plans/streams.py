"""Streaming jobs registered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.operators.keyed import difference, history, latest_per_key
from lodestone.operators.ordered import with_next
from lodestone.plans.keyed import current_rows
from lodestone.sources.streams import table_stream
from lodestone.streaming.cdc import STATE_COLUMNS, VALID_OPS, apply_change_stream, current_table, read_state, snapshot_state
from lodestone.streaming.flows import metric_outbox, metric_route, metric_route_counts, metric_trends, metric_window_counts, ssn_route

__all__ = [
    "cdc_apply", "cdc_quarantine", "cdc_snapshot_current", "host_outages", "keyed_history", "keyed_table_diff", "metric_outbox",
    "metric_route", "metric_route_counts", "metric_trends", "metric_window_counts", "ssn_route",
]


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table kept current from the change stream (run, then restarted)."""
    ws = Workspace(spark, "cdc_apply")
    for _ in range(2):
        state_root = apply_change_stream(lambda: table_stream(spark, data_dir, "change_records"), ws)
    return current_table(current_rows(spark, data_dir), read_state(spark, state_root))


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the keyed table's rows, each with the time span in which it was valid."""
    valid = read_table(spark, data_dir, "change_records").where(F.col("op").isin(VALID_OPS)).dropDuplicates(["seq"])
    return history(current_rows(spark, data_dir), valid.withColumnsRenamed({"key": "ID", "col1": "COL1", "col2": "COL2"}), "ID", ["COL1", "COL2"])


def keyed_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net inserts, updates and deletes of the change feed, from both versions of the keyed table stored in buckets."""
    ws = Workspace(spark, "keyed_table_diff")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = current_rows(spark, data_dir)
    valid = read_table(spark, data_dir, "change_records").where(F.col("op").isin(VALID_OPS))
    after = current_table(before, latest_per_key(valid, "key", ["seq"], STATE_COLUMNS))
    for name, rows in (("before", before), ("after", after)):
        # one file a bucket, as the rows of a bucket come from one task
        rows.repartition(buckets, "ID").write.bucketBy(buckets, "ID").sortBy("ID").saveAsTable(ws.table(name))
    return difference(spark.table(ws.table("before")), spark.table(ws.table("after")), "ID", ["COL1", "COL2"])


def cdc_snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after a stream of changes that is folded into a snapshot half-way.

    Changes land in two parts, by landing time. The log of the first is folded into a
    snapshot, which keeps each key's last seq, deletions included; the stream then goes on
    from its checkpoint, and the table is read from the snapshot and the later log.
    """
    ws = Workspace(spark, "cdc_snapshot_current")
    changes = read_table(spark, data_dir, "change_records")
    middle = changes.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    early = F.coalesce(F.col("landed_at") <= F.lit(middle), F.lit(True))

    def land_and_apply(part: DataFrame) -> str:
        part.write.mode("append").parquet(ws.path("landed"))
        return apply_change_stream(lambda: spark.readStream.schema(changes.schema).parquet(ws.path("landed")), ws)

    state_root = land_and_apply(changes.where(early))
    snapshot_state(spark, state_root)
    land_and_apply(changes.where(~early))
    return current_table(current_rows(spark, data_dir), read_state(spark, state_root))


def host_outages(spark: SparkSession, data_dir: str, silence: int = 3600) -> DataFrame:
    """Times of more than ``silence`` seconds in which a host was not heard, the last one still open if it lasts."""
    readings = read_table(spark, data_dir, "metric_readings")
    end = readings.select(F.max("received_at")).first()[0]
    heard = readings.where("host <> ''").select("host", F.col("received_at").alias("last_seen")).distinct()
    spans = with_next(heard, ["host"], ["last_seen"], "last_seen", "next_seen")
    lasted = F.coalesce("next_seen", F.lit(end).cast("timestamp_ntz")) - F.col("last_seen")
    return spans.where(lasted > F.make_dt_interval(secs=F.lit(silence))).select("host", "last_seen", "next_seen")


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records the CDC stream quarantines (ops other than I, U and D), as landed."""
    ws = Workspace(spark, "cdc_quarantine")
    apply_change_stream(lambda: table_stream(spark, data_dir, "change_records"), ws)
    return spark.read.parquet(ws.path("quarantine")).select("key", "seq", "op", "reason")


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
CDC_CURRENT_SQL = """WITH init AS (SELECT DISTINCT ID, COL1, COL2 FROM keyed_rows WHERE load_no = 0),
ch AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM change_records WHERE op IN ('I', 'U', 'D')) WHERE rn = 1)
SELECT coalesce(ch.key, init.ID) AS ID,
  CASE WHEN ch.key IS NOT NULL THEN ch.col1 ELSE init.COL1 END AS COL1,
  CASE WHEN ch.key IS NOT NULL THEN ch.col2 ELSE init.COL2 END AS COL2
FROM init FULL OUTER JOIN ch ON init.ID = ch.key
WHERE ch.op IS NULL OR ch.op <> 'D'"""

KEYED_HISTORY_SQL = """WITH ch AS (
  SELECT DISTINCT key AS ID, seq, op, col1 AS COL1, col2 AS COL2, committed_at FROM change_records WHERE op IN ('I', 'U', 'D')),
init AS (SELECT ID, COL1, COL2 FROM keyed_rows WHERE load_no = 0 QUALIFY row_number() OVER (PARTITION BY ID ORDER BY row_no DESC) = 1),
versions AS (
  SELECT ID, NULL::BIGINT AS seq, NULL AS op, COL1, COL2, NULL::TIMESTAMP AS committed_at FROM init UNION ALL
  SELECT ID, seq, op, COL1, COL2, committed_at FROM ch)
SELECT ID, seq, COL1, COL2, committed_at AS valid_from, valid_to
FROM (SELECT *, lead(committed_at) OVER (PARTITION BY ID ORDER BY seq NULLS FIRST) AS valid_to FROM versions)
WHERE op IS NULL OR op <> 'D'"""

TABLE_DIFF_SQL = f"""WITH after AS ({CDC_CURRENT_SQL}),
before AS (SELECT ID, COL1, COL2 FROM keyed_rows WHERE load_no = 0 QUALIFY row_number() OVER (PARTITION BY ID ORDER BY row_no DESC) = 1)
SELECT coalesce(a.ID, b.ID) AS ID, CASE WHEN b.ID IS NULL THEN 'I' WHEN a.ID IS NULL THEN 'D' ELSE 'U' END AS op,
  a.COL1, a.COL2, b.COL1 AS OLD_COL1, b.COL2 AS OLD_COL2
FROM after a FULL OUTER JOIN before b ON a.ID = b.ID
WHERE a.ID IS NULL OR b.ID IS NULL OR a.COL1 IS DISTINCT FROM b.COL1 OR a.COL2 IS DISTINCT FROM b.COL2"""

HOST_OUTAGES_SQL = """WITH heard AS (
  SELECT DISTINCT host, received_at AS last_seen FROM metric_readings WHERE host <> ''),
spans AS (SELECT host, last_seen, lead(last_seen) OVER (PARTITION BY host ORDER BY last_seen) AS next_seen FROM heard)
SELECT * FROM spans
WHERE coalesce(next_seen, (SELECT max(received_at) FROM metric_readings)) - last_seen > INTERVAL 1 HOUR"""

CDC_QUARANTINE_SQL = """SELECT key, seq, op, 'invalid_op' AS reason FROM change_records
WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')"""
