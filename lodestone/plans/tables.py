"""Table-maintenance jobs over landed lines: describe, compact, convert,
truncate, and the full text-to-ORC patient table lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.operators import tables as T
from lodestone.plans.landing import INT_TEXT_SQL, MAILING, PATIENTS
from lodestone.sources.landing import PATIENT_COLUMNS, records, under


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed lines as a Parquet table and describe it."""
    ws = Workspace(spark, "table_stats")
    table = ws.table("lines")
    T.write_checked(_lines(spark, data_dir), ws.path("lines"), "parquet", options={"compression": "snappy"})
    T.declare_external(spark, table, "parquet", ws.path("lines"), options={"compression": "snappy"})
    return T.table_stats(spark, table)


def table_compact(spark: SparkSession, data_dir: str, target_files: int = 1, small_files: int = 16) -> DataFrame:
    """Write the lines as many small files, then merge them into ``target_files``."""
    ws = Workspace(spark, "table_compact")
    table = ws.table("lines")
    T.write_checked(_lines(spark, data_dir), ws.path("lines/v0"), "parquet", files=small_files)
    T.declare_external(spark, table, "parquet", ws.path("lines/v0"))
    T.compact(spark, table, "parquet", ws.path("lines/v1"), target_files)
    files = T.file_stats(spark, table).first()["num_files"]
    if files > target_files:
        raise RuntimeError(f"compaction left {files} files, more than {target_files}")
    return spark.table(table)


def table_convert_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailing-list lines as a text table, rewritten to ORC and back to text."""
    ws = Workspace(spark, "table_convert_format")
    table = ws.table("mailing_lines")
    lines = under(_lines(spark, data_dir), MAILING.folder).select("line")
    T.write_checked(lines, ws.path("v0"), "text")
    T.declare_external(spark, table, "text", ws.path("v0"), "line STRING")
    T.convert_format(spark, table, "orc", ws.path("v1"))
    T.convert_format(spark, table, "text", ws.path("v2"))
    return spark.table(table).select(F.col(spark.table(table).columns[0]).alias("line"))


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A managed table of the lines, truncated: no rows, same three columns."""
    ws = Workspace(spark, "table_truncate")
    table = ws.table("lines")
    spark.sql(f"CREATE TABLE {table} (path STRING, line_no BIGINT, line STRING) USING parquet")
    _lines(spark, data_dir).select("path", "line_no", "line").write.insertInto(table)
    spark.sql(f"TRUNCATE TABLE {table}")
    return spark.table(table)


# Text-table options that keep empty text apart from null and keep edge spaces.
TEXT_TABLE_OPTIONS = {
    "nullValue": "\\N", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def patient_records(lines: DataFrame) -> DataFrame:
    rows = under(lines, PATIENTS.folder).where(F.col("line") != PATIENTS.header)
    return records(rows, PATIENTS, empty_as_null=False)


def patient_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text load, ORC copy, appends, report, compaction, codec change and format switch."""
    ws = Workspace(spark, "patient_table_lifecycle")
    recs = patient_records(_lines(spark, data_dir))
    first_file = recs.select(F.min("path")).scalar()
    first, later = recs.where(F.col("path") == first_file), recs.where(F.col("path") != first_file)
    cols = ", ".join(f"{c} {'INT' if c == 'id' else 'STRING'}" for c in PATIENT_COLUMNS)

    text = ws.table("patients_text")
    T.declare_external(spark, text, "csv", ws.path("patients_text"), cols, options=TEXT_TABLE_OPTIONS)
    first.select(*PATIENT_COLUMNS).write.insertInto(text, overwrite=True)

    table = ws.table("patients")
    spark.sql(f"CREATE TABLE {table} USING orc OPTIONS ('compression' 'zlib') "
              f"LOCATION '{ws.path('patients/v0')}' AS SELECT * FROM {text}")
    later.select(*PATIENT_COLUMNS).write.insertInto(table)
    T.table_stats(spark, table, default_codec="zlib").write.parquet(ws.path("reports/after_append"))

    T.compact(spark, table, "orc", ws.path("patients/v1"), 1, options={"compression": "zlib"})
    T.set_codec(spark, table, "snappy")
    T.table_stats(spark, table, default_codec="snappy").write.parquet(ws.path("reports/after_compact"))
    T.convert_format(spark, table, "csv", ws.path("patients/v2"), options=TEXT_TABLE_OPTIONS)
    return spark.table(table).select(*PATIENT_COLUMNS)


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
PATIENT_RECORDS_SQL = f"""SELECT {INT_TEXT_SQL.format(v="f[1]")} AS id, f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10]
FROM (SELECT string_split(line, ',') AS f FROM landing_lines
      WHERE starts_with(path, 'landing/patients/')
        AND line <> 'id,first_name,last_name,gender,dob,language,icd9_short_desc,icd9_proc_desc,icd9_long_desc,ssn')"""

LANDED_LINES_SQL = "SELECT path, line_no, line FROM landing_lines"
MAILING_LINES_SQL = "SELECT line FROM landing_lines WHERE starts_with(path, 'landing/mailing_list/')"
