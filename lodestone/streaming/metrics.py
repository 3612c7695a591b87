"""Monitoring readings as a stream: validation, routing, sender outbox, running counts.

All sinks are checkpointed: file sinks commit each micro-batch through their
metadata log, so a restarted query neither loses nor repeats committed output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One to four ASCII digits, no sign, space or leading zero.
_VALUE = r"^[1-9][0-9]{0,3}\z"


def valid_reading() -> Column:
    """Host present and non-empty, key and clock present, value an integer 1..1000."""
    value = F.col("value")
    ok = (
        F.col("host").isNotNull() & (F.col("host") != "")
        & F.col("key").isNotNull() & F.col("clock").isNotNull()
        & value.rlike(_VALUE) & (value.try_cast("int") <= 1000)
    )
    return F.coalesce(ok, F.lit(False))


def routed(readings: DataFrame) -> DataFrame:
    """Readings with ``route`` (success/failure) and ``result`` (the value when valid)."""
    valid = valid_reading()
    return readings.select(
        "host", "key", "value", "clock",
        F.when(valid, "success").otherwise("failure").alias("route"),
        F.when(valid, F.col("value")).alias("result"),
    )


def outbox_records(readings: DataFrame) -> DataFrame:
    """Sender records of the valid readings as JSON payloads."""
    valid = readings.where(valid_reading())
    return valid.select(F.to_json(F.struct("host", "key", "value", "clock")).alias("payload"))


def route_counts(readings: DataFrame) -> DataFrame:
    """Running readings per (host, route); a null host is its own group."""
    return routed(readings).groupBy("host", "route").agg(F.count(F.lit(1)).alias("readings"))


def window_counts(readings: DataFrame, seconds: int = 300, grace: int = 600) -> DataFrame:
    """Valid readings per host and window of ``seconds``, without those received too late.

    A reading is late if it was received more than ``grace`` seconds after its window's end.
    That is decided for each reading by itself, so the order of arrival and the clocks of
    other hosts have no say, as they would with a watermark.
    """
    start = F.col("clock") - F.pmod("clock", F.lit(seconds))
    since_epoch = F.col("received_at").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    received = since_epoch.cast("interval second").cast("decimal(20,6)")
    in_time = received <= start.cast("decimal(20,0)") + (seconds + grace)
    return readings.where(valid_reading() & in_time).groupBy("host", start.alias("window_start")).agg(F.count(F.lit(1)).alias("readings"))


def hourly_trends(readings: DataFrame) -> DataFrame:
    """Valid readings per host, item and hour: how many, their sum, and the least and greatest value."""
    value = F.col("value").cast("int")
    hour = F.col("clock") - F.pmod("clock", F.lit(3600))
    return readings.where(valid_reading()).groupBy("host", "key", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(value).alias("total"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def run_to_end(stream_writer) -> None:
    """Start a query that processes everything available, then wait for it."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
