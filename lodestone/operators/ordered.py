"""Global row positions and in-group ranks that stay distributed under skew.

A window without PARTITION BY sends every row to one task, and a window per
group sends a hot group to one task. Instead the rows are range-partitioned on
the ordering (a hot group is split across many range partitions), numbered
inside each partition, and offset by the sizes of the earlier partitions. The
only broadcast is the offset table: one row per range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.context import shared_root

_SLOT_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    flag: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``_pos``: 1-based position in ``order``.

    With ``flag`` (a boolean column) it also adds ``_cum``: the number of flagged
    rows at or before each row in the same order. Ties in ``order`` are broken
    arbitrarily, so give a total order when positions must repeat across runs.
    The numbered rows are checkpointed, so a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    work = df if flag is None else df.withColumn("_flag", flag.cast("long"))
    ranged = (
        work.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    shared_root(spark)  # makes sure a checkpoint folder is set
    pinned = ranged.checkpoint(eager=True)
    part = pinned.withColumn("_part", F.shiftright("_mid", _SLOT_BITS)).withColumn(
        "_slot", F.col("_mid").bitwiseAND(F.lit((1 << _SLOT_BITS) - 1))
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    if flag is not None:
        aggs.append(F.sum("_flag").alias("_nflag"))
    sizes = part.groupBy("_part").agg(*aggs)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *([F.coalesce(F.sum("_nflag").over(earlier), F.lit(0)).alias("_flag_before")] if flag is not None else []),
    )
    # one row per range partition: bounded by the partition count, safe to broadcast
    out = part.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_before") + F.col("_slot") + 1)
    if flag is not None:
        local = Window.partitionBy("_part").orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn("_cum", F.col("_flag_before") + F.sum("_flag").over(local))
    return out.drop("_mid", "_slot", "_before", "_flag", "_flag_before", "_part")


def rank_in_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
) -> DataFrame:
    """``df`` with ``name``: 1-based rank inside each group by ``order``.

    Works for groups of any size: positions come from :func:`global_positions`
    and each group's first position is a partial aggregate joined back.
    """
    pos = global_positions(df, [*group, *order])
    firsts = pos.groupBy(*group).agg(F.min("_pos").alias("_first"))
    firsts = firsts.withColumnsRenamed({g: f"_g_{g}" for g in group})
    joined = pos.join(firsts, [pos[g].eqNullSafe(firsts[f"_g_{g}"]) for g in group])
    return joined.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop(
        "_pos", "_first", *[f"_g_{g}" for g in group]
    )


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], column: str, name: str) -> DataFrame:
    """``df`` with ``name``: the value of ``column`` in the next row of the same group by ``order``.

    Null in a group's last row. Works for groups of any size, like :func:`rank_in_groups`.
    """
    pos = global_positions(df, [*group, *order])
    following = pos.select((F.col("_pos") - 1).alias("_before"), *[F.col(g).alias(f"_g_{g}") for g in group], F.col(column).alias(name))
    same = F.col("_pos") == F.col("_before")
    for g in group:
        same = same & pos[g].eqNullSafe(following[f"_g_{g}"])
    return pos.join(following, same, "left").drop("_pos", "_before", *[f"_g_{g}" for g in group])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    k: int | Column,
    name: str = "rank",
    salts: int | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based ``name`` rank.

    Two phases keep a hot group spread out: rows are first ranked within
    (group, salt), where the salt hashes the whole row into ``salts`` buckets
    (default: the shuffle partition count), and only each bucket's first ``k``
    rows go on to the final per-group ranking. ``k`` may be a column, as when
    each group has its own limit.
    """
    spark = df.sparkSession
    n = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    limit = F.lit(k) if isinstance(k, int) else k
    order_cols = _cols(order)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)))
    first = salted.withColumn(
        "_r1", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order_cols))
    ).where(F.col("_r1") <= limit)
    final = first.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order_cols)))
    return final.where(F.col(name) <= limit).drop("_salt", "_r1")
