"""Exact top-k vector search by the threshold algorithm over sorted per-dimension lists.

Rows are dealt into blocks and queries into groups, and every group meets every
block in a task of its own. A block keeps, for each dimension, its rows in order of
that component. A query walks all lists from their best ends together, scores each
row it meets, and stops once no unseen row could beat its k-th best score: such a
row's components are all at most those last read from the lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.context import read_table

BLOCK_ROWS = 16_384
GROUP_QUERIES = 512
FIRST_DEPTH = 32


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query id, row id, score)`` of each query's ``k`` best rows, ties to the smaller row id.

    Rows must be in order of id. A row with the query's own id is left out.
    """
    count, width = rows.shape
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
    kind = np.float64 if bound < 2**52 else np.int64  # exact either way
    rows, queries = rows.astype(kind), queries.astype(kind)
    order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
    lists = np.take_along_axis(rows.T, order, axis=1)
    out, every = [], np.arange(width)
    for own, query in zip(query_ids, queries, strict=True):
        seen = ids == own
        found, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=kind)
        read, depth = 0, FIRST_DEPTH
        while read < count and width:
            depth = min(depth, count)
            # negative components are read from the smallest values up
            met = np.where((query >= 0)[:, None], order[:, ::-1][:, read:depth], order[:, read:depth]).ravel()
            fresh = np.zeros(count, dtype=bool)
            fresh[met] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh)
            found, scores = np.concatenate([found, new]), np.concatenate([scores, rows[new] @ query])
            keep = np.lexsort((found, -scores))[:k]
            found, scores = found[keep], scores[keep]
            limit = query @ np.where(query >= 0, lists[every, count - depth], lists[every, depth - 1])
            if len(found) == k and scores[-1] > limit or seen.all():
                break
            read, depth = depth, depth * 4
        if not width:
            found = np.flatnonzero(~seen)[:k]
            scores = np.zeros(len(found))
        out += [(int(own), int(ids[i]), int(s)) for i, s in zip(found, scores, strict=True)]
    return out


def top_k_products(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows with the largest inner product: ``query_id``, ``rank``, ``id_col``, ``score``.

    Components are scaled to whole numbers, ``floor(256 * x)``. ``is_query`` is an SQL
    condition that picks the queries. Vectors that are null or hold a null or non-finite
    component take no part, nor do null ids; vectors meet only those of their own length.
    Ties go to the smaller id, rows with the query's id are never its answers, repeated
    rows count once, and a query without other rows gives none.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(256 * x.cast("double"))).alias("v"),
        F.expr(is_query).alias("asks"),
    )
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = -(-max(total, 1) // BLOCK_ROWS), -(-max(asking, 1) // GROUP_QUERIES)

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    rows = usable.select("id", "v", F.lit(False).alias("asks"), part(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    queries = usable.where("asks").select("id", "v", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part(groups).alias("group"))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        keep = np.flatnonzero(~asks)
        keep = keep[np.unique(ids[keep], return_index=True)[1]]
        ask = np.flatnonzero(asks)
        ask = ask[np.unique(ids[ask], return_index=True)[1]]
        found = best_in_block(ids[keep], flat[keep], ids[ask], flat[ask], k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns, strict=True)})

    near = rows.unionByName(queries).withColumn("width", F.size("v")).groupBy("width", "block", "group").applyInArrow(
        search, "query_id long, id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_k_products(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
