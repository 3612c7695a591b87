"""Readers for files at rest: text lines, CSV/TSV with declared schemas, JSON
(typed, inferred or raw), ORC and Avro under a reader schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.sinks.files import AVRO_FORMAT


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) with the file it came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False,
             sep: str = ",", quoted: bool = True) -> DataFrame:
    """Quote-aware CSV (or another separator) under a declared schema; malformed
    fields read as null instead of failing the scan."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "\u0000")
    return reader.csv(path)


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines read by a declared (possibly nested) schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """JSON lines with an inferred schema, and that schema as printable text."""
    df = spark.read.json(path)
    return df, df.schema.treeString()


def read_json_documents(spark: SparkSession, path: str, pretty: bool = False) -> DataFrame:
    """Unparsed documents, one per row (``doc``).

    ``pretty=True`` splits back-to-back pretty-printed objects at each closing
    brace in column 0 (nested braces must be indented), restores the brace and
    drops blank records; otherwise every line is one document.
    """
    if not pretty:
        return spark.read.text(path).select(F.col("value").alias("doc"))
    recs = spark.read.option("lineSep", "\n}").text(path)
    doc = F.concat(F.regexp_replace("value", r"^\s+", ""), F.lit("}"))
    return recs.where(~F.col("value").rlike(r"^\s*$")).select(doc.alias("doc"))


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Avro files, optionally under a literal reader schema (JSON text)."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)


def read_xml_files_as_json(spark: SparkSession, path: str) -> DataFrame:
    """Whole XML files converted to JSON documents (``path``, ``json``, ``reason``).

    Each file is read as one text value, so elements may span lines; one file
    must fit in an executor's memory.
    """
    from lodestone.functions.xml import xml_to_json

    files = spark.read.text(path, wholetext=True)
    # input_file_name, not the _metadata column: selecting _metadata makes the
    # text source split lines again
    converted = files.select(F.input_file_name().alias("path"), xml_to_json(F.col("value")).alias("_r"))
    return converted.select("path", "_r.json", "_r.reason")
