"""Exports of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.functions.text import basic_iso_date, prefixed
from lodestone.sinks.files import write_csv
from lodestone.sources.generate import seeded_uuid

CHANGE_EXPORT = "U_ID string, TIME_IN_ISO string, VAL string, seq bigint, key bigint, op string, col1 string, col2 int"


def export_changes(changes: DataFrame, folder: str) -> DataFrame:
    """Write each change once as a CSV record under ``folder`` and read the files back."""
    day = basic_iso_date(F.col("committed_at"))
    write_csv(
        changes.dropDuplicates(["seq"]).select(
            seeded_uuid("changes", F.col("seq")).alias("U_ID"), day.alias("TIME_IN_ISO"), prefixed("val", day).alias("VAL"),
            "seq", "key", "op", "col1", "col2",
        ),
        folder,
    )
    # the reader turns a field without quotes or text into its null value, which no text may equal
    return changes.sparkSession.read.options(
        header=True, quote='"', escape='"', nullValue="\0null", multiLine=True, lineSep="\n", mode="FAILFAST"
    ).schema(CHANGE_EXPORT).csv(folder)


def changes_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed exported as CSV files with a header, as read back from them."""
    return export_changes(read_table(spark, data_dir, "change_records"), work_dir(spark, "changes csv export"))
