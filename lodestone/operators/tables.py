"""Table maintenance as Spark jobs: staged replacement, compaction, format and
codec switches, truncation and file statistics.

Replacement never overwrites data in place: the new contents are written to a
fresh folder, their row count is checked against the count observed while
writing, and only then is the table name switched to the new folder. A reader
sees the old or the new table, never a half-written one. One writer per table
at a time is assumed; this is not a transactional table format.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _options_sql(options: dict[str, str] | None) -> str:
    if not options:
        return ""
    body = ", ".join("'{}' '{}'".format(k, v.replace("\\", "\\\\")) for k, v in options.items())
    return f" OPTIONS ({body})"


def declare_external(
    spark: SparkSession,
    table: str,
    fmt: str,
    location: str,
    schema_ddl: str | None = None,
    partitioned_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    existing: bool = True,
) -> None:
    """(Re)declare ``table`` over files at ``location``; dropping it keeps the files.

    ``existing=False`` declares a new, empty table (no partitions to discover).
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cols = f" ({schema_ddl})" if schema_ddl else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {table}{cols} USING {fmt}{_options_sql(options)}{parts} LOCATION '{location}'")
    if partitioned_by and existing:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def write_checked(
    df: DataFrame,
    location: str,
    fmt: str,
    partitioned_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    files: int | None = None,
    sort_within: list[str] | None = None,
) -> int:
    """Write ``df`` to a fresh ``location`` and return its row count, verified by reading back."""
    spark = df.sparkSession
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    out = df
    if files is not None:
        out = out.repartition(files)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists")
    if options:
        writer = writer.options(**options)
    if partitioned_by:
        writer = writer.partitionBy(*partitioned_by)
    writer.save(location)
    observed = int(obs.get["rows"])
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**{k: v for k, v in options.items() if k != "compression"})
    written = reader.load(location).count()
    if written != observed:
        raise RuntimeError(f"{location}: wrote {observed} rows but read back {written}")
    return observed


def staged_replace(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    fmt: str,
    location: str,
    partitioned_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    files: int | None = None,
    sort_within: list[str] | None = None,
    expected_rows: int | None = None,
) -> int:
    """Write ``df`` to ``location``, check its rows, then point ``table`` at it."""
    rows = write_checked(df, location, fmt, partitioned_by, options, files, sort_within)
    if expected_rows is not None and rows != expected_rows:
        raise RuntimeError(f"{table}: staged {rows} rows, expected {expected_rows}; table left unchanged")
    if not partitioned_by and _provider(spark, table) == fmt.lower():
        # same format: one catalog update points the table at the new files
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        declare_external(spark, table, fmt, location, schema_ddl(df, partitioned_by), partitioned_by, options)
    spark.sql(f"REFRESH TABLE {table}")
    return rows


def _provider(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return describe(spark, table).get("Provider", "").lower() or None


def schema_ddl(df: DataFrame, partitioned_by: list[str] | None = None) -> str:
    """Column DDL of ``df`` with partition columns last, as table DDL requires."""
    parts = partitioned_by or []
    fields = [f for f in df.schema.fields if f.name not in parts] + [
        f for p in parts for f in df.schema.fields if f.name == p
    ]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


@dataclass
class TableStats:
    num_rows: int
    num_files: int
    total_bytes: int
    format: str
    codec: str
    num_columns: int


def file_stats(spark: SparkSession, table: str) -> DataFrame:
    """One row: files and bytes of ``table``'s data files, from the scan's file metadata.

    Aggregated on the executors: one partial row per file, never a file listing
    on the driver.
    """
    files = spark.table(table).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    ).groupBy("path").agg(F.max("size").alias("size"))
    return files.agg(F.count(F.lit(1)).alias("num_files"), F.coalesce(F.sum("size"), F.lit(0)).alias("total_bytes"))


def describe(spark: SparkSession, table: str) -> dict[str, str]:
    """``DESCRIBE TABLE EXTENDED`` as a dict of its detail rows."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r.col_name: r.data_type for r in rows if r.col_name}


def table_stats(spark: SparkSession, table: str, default_codec: str = "snappy") -> DataFrame:
    """Rows, files, bytes, format, codec and column count of a table, as one row."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    info = describe(spark, table)
    fmt = info.get("Provider", "unknown").lower()
    codec = _codec_of(info, default_codec)
    ncols = len(spark.table(table).columns)
    rows = spark.table(table).agg(F.count(F.lit(1)).alias("num_rows"))
    stats = file_stats(spark, table)
    return rows.select(
        "num_rows", stats.select("num_files").scalar().alias("num_files"), stats.select("total_bytes").scalar().alias("total_bytes"),
        F.lit(fmt).alias("format"), F.lit(codec).alias("codec"), F.lit(ncols).alias("num_columns"),
    )


def _codec_of(info: dict[str, str], default_codec: str) -> str:
    for key in ("Storage Properties", "Table Properties"):
        text = info.get(key, "")
        for part in text.strip("[]").split(","):
            k, _, v = part.partition("=")
            if k.strip().lower() in ("compression", "orc.compress", "parquet.compression"):
                return v.strip().lower()
    return default_codec


def compact(
    spark: SparkSession,
    table: str,
    fmt: str,
    location: str,
    target_files: int = 1,
    options: dict[str, str] | None = None,
    partitioned_by: list[str] | None = None,
) -> int:
    """Merge ``table``'s files into at most ``target_files`` files per partition.

    The rows are rewritten to a new folder, their count is compared with the
    table's count, and the table is switched and its statistics refreshed.
    """
    before = spark.table(table).count()
    df = spark.table(table)
    if partitioned_by:
        df = df.repartition(target_files, *partitioned_by)
        files = None
    else:
        files = target_files
    rows = staged_replace(spark, table, df, fmt, location, partitioned_by, options, files, expected_rows=before)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    return rows


def set_codec(spark: SparkSession, table: str, codec: str) -> None:
    """Change the codec used for new files only; existing files keep theirs (readers mix them)."""
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('compression'='{codec}')")
    spark.sql(f"REFRESH TABLE {table}")


def convert_format(
    spark: SparkSession,
    table: str,
    fmt: str,
    location: str,
    options: dict[str, str] | None = None,
) -> int:
    """Switch ``table`` to another file format by rewriting its rows (never relabelling files)."""
    before = spark.table(table).count()
    return staged_replace(spark, table, spark.table(table), fmt, location, options=options, expected_rows=before)


def spread_and_cache(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` and keep them for reuse; call
    ``unpersist()`` when done."""
    return df.repartition(partitions).persist()


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables in a catalog database (session views excluded)."""
    return [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
