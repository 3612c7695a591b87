"""Turn a documents table into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the source tables. ``run`` applies them in order; every stage's result is
saved under the session's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.mixture import take_mixture
from lodestone.llm.packing import pack_documents
from lodestone.llm.quality import keep_good_documents
from lodestone.llm.repeats import readable, remove_repeats
from lodestone.llm.shingle_join import link_similar


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    return keep_good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near copies.

    Of several rows with one id, one stays. Only those few are told apart by their id, so
    that the other texts are not shuffled. Rows without an id all stay.
    """
    folder = work_dir(spark, "near copies")
    link_similar(docs).where("component_id <> doc_id").select("doc_id").distinct().write.parquet(f"{folder}/copies")
    docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id").write.parquet(f"{folder}/repeated")
    copies, repeated = (spark.read.parquet(f"{folder}/{name}") for name in ("copies", "repeated"))
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = remove_repeats(docs)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(readable("kept"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    taken = take_mixture(docs)
    return taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All tokens of the mixed documents in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the whole documents table."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
