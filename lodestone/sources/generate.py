"""Distributed generators for load tests, repeatable from a seed.

Rows come from ``spark.range`` split over ``partitions``, so generation is
spread over the executors and never built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.binary import int_bytes, utf8
from lodestone.functions.text import basic_iso_date, prefixed


def seeded_uuid(seed: str, *parts: Column) -> Column:
    """A repeatable version-4 UUID text from a seed and row values."""
    h = F.md5(F.concat_ws("/", F.lit(seed), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab" * 4), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def random_uuid() -> Column:
    """A fresh random UUID per row (not repeatable)."""
    return F.expr("uuid()")


def generate_records(spark: SparkSession, n: int, run_date: str, seed: str = "lodestone",
                     partitions: int | None = None, batches: int = 100, jobs: int = 10) -> DataFrame:
    """``n`` bulk records: U_ID, TIME_IN_ISO (run date), VAL, BATCH_ID, JOB_ID, POS_ID."""
    ids = spark.range(0, n, numPartitions=partitions)
    day = F.to_date(F.lit(run_date))
    return ids.select(
        seeded_uuid(seed, F.lit("u"), F.col("id")).alias("U_ID"),
        basic_iso_date(day).alias("TIME_IN_ISO"),
        F.concat(F.lit("val"), basic_iso_date(day)).alias("VAL"),
        seeded_uuid(seed, F.lit("b"), F.col("id") % batches).alias("BATCH_ID"),
        seeded_uuid(seed, F.lit("j"), F.col("id") % jobs).alias("JOB_ID"),
        seeded_uuid(seed, F.lit("p"), F.col("id")).alias("POS_ID"),
    )


def generated_puts(cells: DataFrame) -> DataFrame:
    """A put for each of ``cells``, to the same cell and version, with the text ``valueN`` for its seq N."""
    return cells.withColumn("value", utf8(prefixed("value", F.col("seq"))))


def generate_cells(spark: SparkSession, n: int, style: str = "row_value", family: str = "cf",
                   ts: int = 0, partitions: int | None = None, seed: str = "lodestone") -> DataFrame:
    """``n`` cells: ``rowN`` -> ``valueN`` text, or a UUID key -> 4-byte counter."""
    ids = spark.range(0, n, numPartitions=partitions)
    if style == "row_value":
        key, qualifier, value = utf8(prefixed("row", F.col("id"))), F.lit("q"), utf8(prefixed("value", F.col("id")))
    elif style == "uuid_counter":
        key, qualifier, value = utf8(seeded_uuid(seed, F.col("id"))), F.lit("count"), int_bytes(F.col("id").cast("int"))
    else:
        raise ValueError(f"unknown cell style {style!r}")
    return ids.select(key.alias("row_key"), F.lit(family).alias("family"), qualifier.alias("qualifier"),
                      F.lit(ts).cast("long").alias("ts"), F.col("id").alias("seq"), value.alias("value"))
