"""Graph jobs on an edge DataFrame: vertex derivation with degrees, and
delta-propagation PageRank with a tolerance.

PageRank keeps one row per vertex (rank, delta, active). Each round joins the
active senders to the weighted edges and sums messages per receiver, a partial
aggregate, so a heavily mailed address combines map-side. Parallel edges are
merged into one weighted edge up front. The vertex table is checkpointed to the
shared checkpoint folder every round, cutting the lineage so the plan never grows
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodestone.context import shared_root, work_dir

log = logging.getLogger(__name__)

#: Parts into which the edges of every sender are dealt, so that a busy one is not a single task's work.
SENDER_SLICES = 4


def vertices_with_degrees(edges: DataFrame, src: str, dst: str, value: float = 1.0) -> DataFrame:
    """Every id in either column with ``value``, out-degree and in-degree (edge rows)."""
    out_deg = edges.groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    both = out_deg.join(in_deg, "id", "full_outer")
    return both.select(
        "id", F.lit(value).alias("value"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
    )


def triangle_counts(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(id, triangles)``: how many triangles each id of ``edges`` belongs to, 0 included.

    Direction, parallel edges and self-loops play no part. Each link points from the end
    with fewer links to the busier one. Then every id, the busiest included, has at most
    the square root of twice the number of links going out, so joining the pairs of links
    that leave an id with the link that closes them never makes all pairs around a hub.
    """
    folder = work_dir(edges.sparkSession, "triangles")
    a, b = F.col(src), F.col(dst)
    edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct().write.parquet(f"{folder}/links")
    links = edges.sparkSession.read.parquet(f"{folder}/links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    ranked = links.join(degrees.withColumnsRenamed({"id": "a", "degree": "da"}), "a").join(
        degrees.withColumnsRenamed({"id": "b", "degree": "db"}), "b")
    ends = F.array_sort(F.array(F.struct(F.col("da").alias("degree"), F.col("a").alias("id")), F.struct(F.col("db").alias("degree"), F.col("b").alias("id"))))
    ranked.select(ends[0]["id"].alias("low"), ends[1]["id"].alias("high")).write.parquet(f"{folder}/pointed")
    pointed = edges.sparkSession.read.parquet(f"{folder}/pointed")

    other = pointed.withColumnRenamed("high", "other")
    open_pairs = pointed.join(other, "low").where("high < other").select("low", F.col("high").alias("a"), F.col("other").alias("b"))
    corners = open_pairs.join(links, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    ids = edges.select(F.explode(F.array(a, b)).alias("id")).where("id is not null").distinct()
    return ids.join(found, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    tol: float = 0.001,
    reset: float = 0.15,
    max_iter: int | None = None,
) -> DataFrame:
    """``(id, rank)`` by delta PageRank, scaled so ranks sum to the vertex count.

    Every vertex starts with rank = delta = ``reset``. A vertex that received
    messages in the last round (all vertices in the first) and whose delta
    exceeds ``tol`` sends ``delta / out_degree`` along each out-edge row; a
    receiver adds ``(1 - reset) * sum`` to its rank and takes that as its delta.
    Rounds stop when nobody sends (or after ``max_iter`` rounds).

    The vertex table is checkpointed after every round, and the stop test reads
    the checkpointed table, so each round is one job over materialised input.
    """
    spark = edges.sparkSession
    shared_root(spark)
    # adaptive execution would drop the partitioning that checkpoints keep between rounds
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _ranks(edges, src, dst, tol, reset, max_iter)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _ranks(edges: DataFrame, src: str, dst: str, tol: float, reset: float, max_iter: int | None) -> DataFrame:
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (
        e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
        .join(out_deg, "src")
        .select("src", "dst", (F.col("mult") / F.col("deg")).alias("w"), F.pmod(F.xxhash64("dst"), F.lit(SENDER_SLICES)).alias("slice"))
        .repartition("src", "slice")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ids = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    v = ids.select("id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"), F.lit(True).alias("active"))
    # hash-partitioned by id; checkpoints keep the partitioning, so each round's
    # join with the per-receiver message sums does not reshuffle the vertices
    v = v.repartition("id").checkpoint(eager=True)

    def sending(frame: DataFrame) -> DataFrame:
        return frame.where(F.col("active") & (F.col("delta") > tol))

    def one_round(frame: DataFrame) -> DataFrame:
        senders = sending(frame).select(
            F.col("id").alias("src"), "delta", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SENDER_SLICES - 1).cast("long"))).alias("slice"))
        msgs = weighted.join(senders, ["src", "slice"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("delta") * F.col("w")).alias("msg"))
        got = F.col("msg").isNotNull()
        return frame.join(msgs, "id", "left").select(
            "id",
            F.when(got, F.col("rank") + (1 - reset) * F.col("msg")).otherwise(F.col("rank")).alias("rank"),
            F.when(got, (1 - reset) * F.col("msg")).otherwise(F.col("delta")).alias("delta"),
            got.alias("active"),
        )

    rounds = 0
    pending = not sending(v).isEmpty()
    while pending and (max_iter is None or rounds < max_iter):
        # the next round's sender count is observed while this round is checkpointed
        obs = Observation(f"pagerank_round_{rounds}")
        nxt = one_round(v)
        v = nxt.observe(obs, F.sum(F.when(F.col("active") & (F.col("delta") > tol), 1).otherwise(0)).alias("n")
                        ).checkpoint(eager=True)
        pending = bool(obs.get["n"])
        rounds += 1
    weighted.unpersist()
    n = v.select(F.count(F.lit(1)).cast("double")).scalar()
    total = v.select(F.sum("rank")).scalar()
    return v.select("id", (F.col("rank") * n / total).alias("rank"))
