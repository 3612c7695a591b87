"""Streaming flows: each writes through a checkpoint, is run to the end of the
available input, restarted once (which must add nothing), and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.sources.streams import table_stream
from lodestone.streaming.metrics import hourly_trends, outbox_records, route_counts, routed, run_to_end, window_counts

# Digits shaped like a US social security number, not glued to a word.
SSN_PATTERN = r"(?<![\p{L}\p{Nd}_])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{Nd}_])"
PATIENT_HEADER_PREFIX = "id,first_name,"


def _twice(start) -> None:
    """Run a checkpointed query, then restart it from its checkpoint."""
    start()
    start()


def metric_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every reading to success or failure, written partitioned by route."""
    ws = Workspace(spark, "metric_route")
    out = ws.path("routed")

    def start() -> None:
        stream = routed(table_stream(spark, data_dir, "metric_readings"))
        run_to_end(stream.writeStream.format("parquet").partitionBy("route")
                   .option("checkpointLocation", ws.path("checkpoint")).option("path", out))

    _twice(start)
    return spark.read.parquet(out).select("host", "key", "value", "clock", "route", "result")


def metric_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings as JSON sender records in a checkpointed text outbox."""
    ws = Workspace(spark, "metric_outbox")
    out = ws.path("outbox")

    def start() -> None:
        stream = outbox_records(table_stream(spark, data_dir, "metric_readings"))
        run_to_end(stream.writeStream.format("text")
                   .option("checkpointLocation", ws.path("checkpoint")).option("path", out))

    _twice(start)
    return spark.read.text(out).select(F.col("value").alias("payload"))


def metric_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per (host, route), emitted per micro-batch as updates.

    Each micro-batch's updated counts are written under its batch id (a retried
    batch overwrites its own folder), and the current counts are the latest
    update per group, so a restart never double counts.
    """
    ws = Workspace(spark, "metric_route_counts")
    updates = ws.path("updates")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{updates}/batch_id={batch_id}")

    def start() -> None:
        counts = route_counts(table_stream(spark, data_dir, "metric_readings"))
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_updates)
                   .option("checkpointLocation", ws.path("checkpoint")))

    _twice(start)
    emitted = spark.read.parquet(updates)
    return emitted.groupBy("host", "route").agg(
        F.max_by("readings", "batch_id").alias("readings"))


def metric_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per host and five-minute window, leaving out those that arrive too late.

    Each micro-batch is counted by itself and written under its batch id; a retried batch
    overwrites its own folder. The counts of all batches add up when they are read, so the
    stream holds no state, however many windows stay open.
    """
    ws = Workspace(spark, "metric_window_counts")
    counted = ws.path("counted")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        window_counts(batch).write.mode("overwrite").parquet(f"{counted}/batch_id={batch_id}")

    def start() -> None:
        run_to_end(table_stream(spark, data_dir, "metric_readings").writeStream.foreachBatch(count_batch)
                   .option("checkpointLocation", ws.path("checkpoint")))

    _twice(start)
    return spark.read.parquet(counted).groupBy("host", "window_start").agg(F.sum("readings").alias("readings"))


def metric_trends(spark: SparkSession, data_dir: str, deliveries: int = 4) -> DataFrame:
    """Hourly minimum, average and maximum per host and item, counting redelivered readings once.

    The readings land in ``deliveries`` parts in the order in which they were received, and
    the stream goes on from its checkpoint after each. Copies of a reading have the same
    time of receipt, so the stream only remembers readings received in the last hour. Each
    micro-batch is summed up under its batch id, and the sums are merged when they are read.
    """
    ws = Workspace(spark, "metric_trends")
    readings = read_table(spark, data_dir, "metric_readings")
    landed, summed = ws.path("landed"), ws.path("summed")

    def sum_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_trends(batch).write.mode("overwrite").parquet(f"{summed}/batch_id={batch_id}")

    def start() -> None:
        stream = spark.readStream.schema(readings.schema).parquet(landed)
        once = stream.withColumn("received", F.col("received_at").cast("timestamp")).withWatermark("received", "1 hour")
        run_to_end(once.dropDuplicatesWithinWatermark(readings.columns).writeStream.foreachBatch(sum_batch)
                   .option("checkpointLocation", ws.path("checkpoint")))

    cuts = readings.select(F.percentile_approx("received_at", [i / deliveries for i in range(1, deliveries)])).first()[0] or []
    part = F.lit(0)
    for cut in sorted(set(cuts)):
        part = part + F.coalesce(F.col("received_at") > F.lit(cut), F.lit(False)).cast("int")
    for i in range(len(set(cuts)) + 1):
        readings.where(part == i).write.mode("append").parquet(landed)
        start()
    start()
    sums = spark.read.parquet(summed).groupBy("host", "key", "hour_start").agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"), F.sum("total").alias("total"), F.max("max_value").alias("max_value"))
    return sums.select("host", "key", "hour_start", "readings", "min_value", (F.col("total") / F.col("readings")).alias("avg_value"), "max_value")


def ssn_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient lines routed to ``ssn`` or ``nossn`` folders by an SSN-shaped value."""
    ws = Workspace(spark, "ssn_route")
    out = ws.path("routed")

    def start() -> None:
        lines = table_stream(spark, data_dir, "landing_lines")
        patients = lines.where(F.col("path").startswith("landing/patients/")).where(
            ~F.col("line").startswith(PATIENT_HEADER_PREFIX))
        tagged = patients.select(
            "path", "line_no", "line",
            F.when(F.col("line").rlike(SSN_PATTERN), "ssn").otherwise("nossn").alias("route"))
        run_to_end(tagged.writeStream.format("parquet").partitionBy("route")
                   .option("checkpointLocation", ws.path("checkpoint")).option("path", out))

    _twice(start)
    return spark.read.parquet(out).select("path", "line_no", "route")


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
_VALID_SQL = """coalesce(host IS NOT NULL AND host <> '' AND key IS NOT NULL AND clock IS NOT NULL
  AND regexp_full_match(value, '[1-9][0-9]{0,3}') AND TRY_CAST(value AS INTEGER) <= 1000, false)"""

ROUTED_READINGS_SQL = f"""SELECT host, key, value, clock,
  CASE WHEN {_VALID_SQL} THEN 'success' ELSE 'failure' END AS route,
  CASE WHEN {_VALID_SQL} THEN value END AS result
FROM metric_readings"""

ROUTE_COUNTS_SQL = f"SELECT host, route, count(*) AS readings FROM ({ROUTED_READINGS_SQL}) GROUP BY host, route"

WINDOW_COUNTS_SQL = f"""SELECT host, clock - ((clock % 300) + 300) % 300 AS window_start, count(*) AS readings
FROM metric_readings
WHERE {_VALID_SQL} AND epoch_us(received_at) <= (clock - ((clock % 300) + 300) % 300 + 900) * 1000000::HUGEINT
GROUP BY ALL"""

TRENDS_SQL = f"""SELECT host, key, clock - ((clock % 3600) + 3600) % 3600 AS hour_start, count(*) AS readings,
  min(CAST(value AS INTEGER)) AS min_value, avg(CAST(value AS INTEGER)) AS avg_value, max(CAST(value AS INTEGER)) AS max_value
FROM (SELECT DISTINCT host, key, value, clock, received_at FROM metric_readings WHERE {_VALID_SQL}) GROUP BY ALL"""

OUTBOX_SQL = f"""SELECT json_object('host', host, 'key', key, 'value', value, 'clock', clock)::VARCHAR AS payload
FROM metric_readings WHERE {_VALID_SQL}"""

SSN_ROUTES_SQL = """SELECT path, line_no,
  CASE WHEN regexp_matches(line, '(^|[^\\p{L}\\p{Nd}_])[0-9]{3}-[0-9]{2}-[0-9]{4}([^\\p{L}\\p{Nd}_]|$)')
       THEN 'ssn' ELSE 'nossn' END AS route
FROM landing_lines
WHERE starts_with(path, 'landing/patients/') AND NOT starts_with(line, 'id,first_name,')"""
