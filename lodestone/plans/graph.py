"""Jobs over the mail graph (``mail_edges``: MAIL_FROM, MAIL_TO)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table, work_dir
from lodestone.operators.components import connected_components
from lodestone.operators.graph import pagerank, triangle_counts, vertices_with_degrees
from lodestone.operators.tables import declare_external, write_checked


def mail_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the mail graph with value 1.0 and out- and in-degrees (edge rows)."""
    return vertices_with_degrees(read_table(spark, data_dir, "mail_edges"), "MAIL_FROM", "MAIL_TO")


def mail_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each address, how many pairs of its correspondents also mail each other."""
    counts = triangle_counts(read_table(spark, data_dir, "mail_edges"), "MAIL_FROM", "MAIL_TO")
    return counts.select(F.col("id").alias("ID"), F.col("triangles").alias("TRIANGLES"))


def mail_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses held together by chains of two-way mail: each one's smallest ID and its size."""
    mail = read_table(spark, data_dir, "mail_edges").select(F.col("MAIL_FROM").alias("a"), F.col("MAIL_TO").alias("b"))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    ways = mail.where("a <> b").groupBy(low.alias("a"), high.alias("b")).agg((F.min(F.col("a") < F.col("b")) != F.max(F.col("a") < F.col("b"))).alias("both"))
    folder = work_dir(spark, "mail_circles")
    ways.where("both").select("a", "b").write.parquet(folder)
    linked = connected_components(spark.read.parquet(folder)).withColumnsRenamed({"id": "ID", "component": "CIRCLE"})
    circles = mail.select(F.explode(F.array("a", "b")).alias("ID")).distinct().join(linked, "ID", "left").withColumn("CIRCLE", F.coalesce("CIRCLE", "ID"))
    sizes = circles.groupBy("CIRCLE").agg(F.count(F.lit(1)).alias("MEMBERS"))
    return circles.join(sizes, "CIRCLE").select("ID", "CIRCLE", "MEMBERS")


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank(read_table(spark, data_dir, "mail_edges"), "MAIL_FROM", "MAIL_TO", tol=0.001)
    return ranks.select(F.col("id").alias("ID"), F.col("rank").alias("RANK"))


def mail_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank to tolerance 0.001, saved as a table of (ID, RANK)."""
    ws = Workspace(spark, "mail_pagerank")
    write_checked(_ranks(spark, data_dir), ws.path("ranks"), "parquet")
    declare_external(spark, ws.table("ranks"), "parquet", ws.path("ranks"))
    return spark.table(ws.table("ranks"))


def pagerank_top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked addresses, ties by id."""
    return _ranks(spark, data_dir).orderBy(F.col("RANK").desc(), F.col("ID").asc()).limit(k)


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
DEGREES_SQL = """WITH ids AS (SELECT MAIL_FROM AS id FROM mail_edges UNION SELECT MAIL_TO FROM mail_edges)
SELECT id, 1.0 AS value,
  (SELECT count(*) FROM mail_edges WHERE MAIL_FROM = id) AS out_degree,
  (SELECT count(*) FROM mail_edges WHERE MAIL_TO = id) AS in_degree
FROM ids"""

TRIANGLES_SQL = """WITH links AS (
  SELECT DISTINCT least(MAIL_FROM, MAIL_TO) AS a, greatest(MAIL_FROM, MAIL_TO) AS b FROM mail_edges WHERE MAIL_FROM <> MAIL_TO),
corners AS (
  SELECT unnest([x.a, x.b, y.b]) AS id FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b)
SELECT ids.id AS ID, count(corners.id) AS TRIANGLES
FROM (SELECT MAIL_FROM AS id FROM mail_edges UNION SELECT MAIL_TO FROM mail_edges) ids LEFT JOIN corners USING (id)
GROUP BY ids.id"""
