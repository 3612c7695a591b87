"""Shared run context: durable work folders, catalog workspaces and table paths.

Every job that writes files or cuts lineage does so under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session;
only a local-mode session without it gets a private folder, so tests and laptops work.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_root(spark: SparkSession) -> str:
    """The durable folder for checkpoints and job output, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and staged tables on a cluster"
        )
    root = tempfile.mkdtemp(prefix="lodestone-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lodestone/{_slug(name)}-{uuid.uuid4().hex[:12]}"


def _slug(name: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", name.lower()).strip("_") or "job"


class Workspace:
    """A catalog database whose managed tables live under a durable run folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.database = f"lodestone_{_slug(name)}_{uuid.uuid4().hex[:10]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/db'"
        )

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's Parquet tables under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly under ``path`` and whether each holds ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        done = status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))
        out.append((child.getName(), bool(done)))
    return out
