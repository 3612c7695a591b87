"""Wide-column tables as long-form cell DataFrames.

A cell is ``(row_key binary, family, qualifier, ts, seq, value binary)``; ``seq``
is the caller's sequence that breaks timestamp ties, so results never depend on
arrival or partition order. Row keys compare as unsigned bytes, as Spark orders
``BINARY``. Every operation is a set-at-a-time DataFrame job: the latest version
is a partial ``max_by`` aggregate (a hot cell combines map-side), ranks use
range-partitioned positions, and the declared-family table is joined as is:
Spark broadcasts it from its measured size (a handful of rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.ordered import global_positions, rank_in_groups, top_k_per_group
from lodestone.sources.landing import plain_fields

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "value"]

#: Most file bytes that one task reads when cells are loaded or compacted.
SPLIT_BYTES = 16 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs run in this block read cell files in splits of ``SPLIT_BYTES``.

    Spark measures splits in compressed bytes, and cell values can take thirty times as
    much in memory, where a task sorts all that it reads.
    """
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def newest_first() -> list[Column]:
    """Version order within a cell: newest timestamp first, then highest sequence."""
    return [F.col("ts").desc(), F.col("seq").desc()]


def accepted(puts: DataFrame, families: DataFrame, dedupe: bool = False) -> DataFrame:
    """Puts with a non-empty key, a declared family (exact case) and a value.

    ``dedupe`` collapses retried writes, which repeat their ``seq``.
    """
    declared = families.select("family").distinct()
    good = puts.where((F.length("row_key") > 0) & F.col("value").isNotNull()).join(declared, "family", "left_semi")
    good = good.select(*CELL_COLUMNS)
    return good.dropDuplicates(["seq"]) if dedupe else good


def rejected(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Every put that cannot be applied, with the first reason that applies."""
    declared = families.select(F.col("family").alias("_declared")).distinct()
    checked = puts.join(declared, puts["family"] == declared["_declared"], "left")
    reason = (
        F.when(F.length("row_key") == 0, "empty_row_key")
        .when(F.col("_declared").isNull(), "undeclared_family")
        .when(F.col("value").isNull(), "null_value")
    )
    return checked.withColumn("reason", reason).drop("_declared")


def latest(cells: DataFrame) -> DataFrame:
    """One row per cell (row_key, family, qualifier) with its newest (ts, seq) version.

    Of versions equal in both, the greatest value in unsigned byte order wins, so the
    result never depends on which was written first.
    """
    newest = cells.groupBy("row_key", "family", "qualifier").agg(F.max(F.struct("ts", "seq", "value")).alias("_v"))
    return newest.select("row_key", "family", "qualifier", "_v.ts", "_v.seq", "_v.value")


def get(cells: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Latest value of (key, family, qualifier) for each requested key; null when absent."""
    column = latest(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).join(
        keys.select("row_key").distinct(), "row_key", "left_semi"))
    return keys.select("row_key").distinct().join(column.select("row_key", "value"), "row_key", "left")


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One qualifier across all rows, latest version per row."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest(col).select("row_key", "ts", "value")


def scan_family(cells: DataFrame, family: str) -> DataFrame:
    """Every latest cell of a family, one row per key with a qualifier-to-value map."""
    fam = latest(cells.where(F.col("family") == family))
    return fam.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def scan_wide(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One wide row per key with a column per known qualifier (null when absent)."""
    fam = latest(cells.where(F.col("family") == family))
    return fam.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )


def first_keys(cells: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct row keys (unsigned byte order)."""
    return cells.select("row_key").distinct().orderBy("row_key").limit(n)


def first_rows(cells: DataFrame, n: int) -> DataFrame:
    """All latest cells of the ``n`` smallest row keys (unsigned byte order)."""
    # n keys: a bounded broadcast
    chosen = cells.join(F.broadcast(first_keys(cells, n)), "row_key", "left_semi")
    return latest(chosen).select("row_key", "family", "qualifier", "ts", "value")


def count_rows(cells: DataFrame, interval: int) -> DataFrame:
    """Row (distinct key) count with the key at every ``interval``-th row, plus a
    final ``(total, null)`` row."""
    keys = cells.select("row_key").distinct()
    numbered = global_positions(keys, ["row_key"])
    marks = numbered.where(F.col("_pos") % interval == 0).select(
        F.col("_pos").cast("long").alias("count"), "row_key")
    total = numbered.agg(F.coalesce(F.max("_pos"), F.lit(0)).cast("long").alias("count")).select(
        "count", F.lit(None).cast("binary").alias("row_key"))
    return marks.unionByName(total)


def versions(cells: DataFrame, family: str) -> DataFrame:
    """Every put of a family with ``version`` = 1 for the newest within (row, qualifier)."""
    fam = cells.where(F.col("family") == family)
    ranked = rank_in_groups(fam, ["row_key", "qualifier"], newest_first(), name="version")
    return ranked.select("row_key", "qualifier", "ts", "seq", "value", "version")


def retain_versions(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Keep the newest ``max_versions`` versions of each cell (all when null),
    retried puts (same ``seq``) counted once.

    Families are split first, so each branch reads only its rows. One version is
    a partial ``max_by`` aggregate, where a retried copy cannot change the result;
    more versions use a salted two-phase top-k, so a hot cell never lands in one
    task; keeping all versions only removes copies.
    """
    limits = families.select("family", "max_versions")
    with_limit = cells.join(limits, "family")
    mv = F.col("max_versions")
    keep_all = with_limit.where(mv.isNull()).select(*CELL_COLUMNS).dropDuplicates(["seq"])
    newest = latest(with_limit.where(mv == 1)).select(*CELL_COLUMNS)
    several = with_limit.where(mv > 1).dropDuplicates(["seq"])
    kept = top_k_per_group(several, ["row_key", "family", "qualifier"], newest_first(), mv,
                           name="_version").select(*CELL_COLUMNS)
    return keep_all.unionByName(newest).unionByName(kept)


def hot_keys(cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` keys with the most puts and their share of all puts."""
    per_key = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("puts"))
    total = cells.select(F.count(F.lit(1))).scalar()
    top = per_key.orderBy(F.col("puts").desc(), F.col("row_key").asc()).limit(k)
    return top.select("row_key", "puts", (F.col("puts") / total).alias("share"))


def region_of(row_key: Column, splits: list[bytes]) -> Column:
    """Number of split points ``<=`` the key in unsigned byte order (0..len(splits))."""
    points = F.array(*[F.lit(bytearray(s)) for s in splits])
    return F.size(F.filter(points, lambda s: s <= row_key))


def balanced_regions(cells: DataFrame, regions: int) -> dict[int, bytes]:
    """First row keys of up to ``regions`` regions that share the cells evenly, by region number.

    A key belongs to the region in which the share of cells with smaller keys falls, so it
    is never split, and a busy key may leave region numbers unused. At most ``regions``
    rows reach the driver.
    """
    placed = global_positions(cells.select("row_key", "seq"), ["row_key", "seq"])
    total = placed.count()
    keys = placed.groupBy("row_key").agg((F.min("_pos") - 1).alias("smaller"))
    starts = keys.groupBy(F.expr(f"cast({regions} * smaller div {max(total, 1)} as int)").alias("region")).agg(F.min("row_key").alias("first"))
    return {r["region"]: bytes(r["first"]) for r in starts.orderBy("region").collect()}


def region_load(cells: DataFrame, splits: list[bytes]) -> DataFrame:
    """Puts and distinct keys per pre-split region, empty regions included."""
    spark = cells.sparkSession
    per = cells.withColumn("region", region_of(F.col("row_key"), splits)).groupBy("region").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("row_keys"))
    regions = spark.range(len(splits) + 1).select(F.col("id").cast("int").alias("region"))
    return regions.join(per, "region", "left").select(
        "region", F.coalesce("cells", F.lit(0)).alias("cells"), F.coalesce("row_keys", F.lit(0)).alias("row_keys"))


def from_rows(rows: DataFrame, key: str, family: str, columns: list[str] | None = None) -> DataFrame:
    """A wide row to one cell per non-key column (null values give no cell)."""
    cols = columns or sorted(c for c in rows.columns if c != key)
    long = rows.unpivot([key], cols, "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"), "qualifier", "value")


def put(spark, table: str, cells: DataFrame) -> None:
    """Append puts to a family-partitioned cell table; readers take the newest (ts, seq)."""
    with small_splits(spark):
        cells.select("row_key", "qualifier", "ts", "seq", "value", "family").write.insertInto(table)


ROW_KEY_FIELD = "HBASE_ROW_KEY"


def import_delimited(lines: DataFrame, columns: list[str], sep: str = ",", ts: int = 0) -> tuple[DataFrame, DataFrame]:
    """Delimited lines to cells by a column mapping, without quote handling.

    ``columns`` names each field: ``HBASE_ROW_KEY`` for the row key, otherwise
    ``family:qualifier``. A line is bad when its field count differs from the
    mapping or its key is empty. Returns ``(cells, bad)``: one cell per mapped,
    non-null field of each good line (``seq`` is the line's ``line_no``), and
    the bad lines with a reason.
    """
    key_at = columns.index(ROW_KEY_FIELD)
    fields = plain_fields(F.col("line"), sep)
    reason = (F.when(F.size(fields) != len(columns), "bad_count")
              .when(F.get(fields, key_at) == "", "empty_key"))
    checked = lines.withColumn("_f", fields).withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull())
    mapped = [(i, c.split(":", 1)) for i, c in enumerate(columns) if c != ROW_KEY_FIELD]
    cells = good.select(
        F.encode(F.get(F.col("_f"), key_at), "UTF-8").alias("row_key"), F.col("line_no").alias("seq"),
        F.explode(F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                                     F.encode(F.get(F.col("_f"), i), "UTF-8").alias("value"))
                            for i, (fam, qual) in mapped])).alias("_c"),
    ).select("row_key", "_c.family", "_c.qualifier", F.lit(ts).cast("long").alias("ts"), "seq", "_c.value")
    bad = checked.where(F.col("reason").isNotNull()).drop("_f")
    return cells.where(F.col("value").isNotNull()), bad
