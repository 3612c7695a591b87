"""Jobs over the wide-column cell table (``cell_puts`` + ``cell_families``).

The cell table is an ordinary Parquet table partitioned by family, so a family
scan prunes partitions and a family delete is a partition drop. Accepted cells
have a non-empty key, a declared family and a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.operators import cells as C
from lodestone.operators.tables import declare_external, staged_replace, write_checked
from lodestone.sources.generate import generated_puts

# Pre-split points of the cell table, compared as UTF-8 bytes.
REGION_SPLITS = [b"aaaaaaaa", b"bbbbbbbb", b"cccccccc", b"dddddddd", b"eeeeeeee", b"ffffffff"]

CELL_TABLE_DDL = "row_key BINARY, qualifier STRING, ts BIGINT, seq BIGINT, value BINARY, family STRING"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cell_puts"), read_table(spark, data_dir, "cell_families")


def _accepted(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    puts, families = _inputs(spark, data_dir)
    return C.accepted(puts, families, dedupe=dedupe)


def create_cell_table(ws: Workspace, name: str = "cells") -> str:
    """An empty family-partitioned cell table in the workspace."""
    table = ws.table(name)
    declare_external(ws.spark, table, "parquet", ws.path(f"{name}/v0"), CELL_TABLE_DDL, ["family"], existing=False)
    return table


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every cell after all puts."""
    return C.latest(_accepted(spark, data_dir)).select("row_key", "family", "qualifier", "ts", "value")


def cells_put_get_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the cell table, append a generated put to the version of each accepted one, and read every cell back."""
    ws = Workspace(spark, "cells_put_get_round_trip")
    table = create_cell_table(ws)
    puts = _accepted(spark, data_dir)
    C.put(spark, table, puts)
    C.put(spark, table, generated_puts(puts))
    return C.latest(spark.table(table))


def cells_balanced_regions(spark: SparkSession, data_dir: str, regions: int = 7) -> DataFrame:
    """Spread the accepted puts evenly over regions, load them region by region in key order, and report each region.

    A retried put repeats its row key and ``seq``, so its copies meet in one range of the load and are dropped there.
    """
    ws = Workspace(spark, "cells_balanced_regions")
    starts = C.balanced_regions(_accepted(spark, data_dir, dedupe=True), regions)
    numbers, splits = F.array(*map(F.lit, starts or [0])), list(starts.values())[1:]
    region = F.get(numbers, C.region_of(F.col("row_key"), splits)) if splits else numbers[0]
    table = ws.table("cells")
    # small ranges: a task holds its rows twice, sorted to find copies and sorted as they are written
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = _accepted(spark, data_dir).withColumn("region", region).repartitionByRange(n, "region", "row_key", "seq")
    placed = placed.dropDuplicates(["region", "row_key", "seq"])
    write_checked(placed, ws.path("cells"), "parquet", ["region"], sort_within=["region", "row_key", "qualifier"])
    declare_external(spark, table, "parquet", ws.path("cells"), f"{CELL_TABLE_DDL}, region INT", ["region"])
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('split_points' = '{','.join(s.hex() for s in splits)}')")
    return spark.table(table).groupBy("region").agg(
        F.min("row_key").alias("start_key"), F.count_distinct("row_key").alias("row_keys"), F.count(F.lit(1)).alias("cells"))


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest m:count for every key starting ``row1``, the global counter and an absent key."""
    puts, _ = _inputs(spark, data_dir)
    wanted = puts.select("row_key").where(F.substring("row_key", 1, 4) == F.lit(bytearray(b"row1")))
    extra = spark.createDataFrame([(bytearray(b"counter#global"),), (bytearray(b"nope"),)], "row_key binary")
    return C.get(_accepted(spark, data_dir), wanted.unionByName(extra), "m", "count")


def cells_scan_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """One qualifier (cf:q) across all rows: each row's latest value and timestamp."""
    return C.scan_column(_accepted(spark, data_dir), "cf", "q")


def cells_scan_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest cell of family cf, one row per key with a qualifier-to-value map."""
    return C.scan_family(_accepted(spark, data_dir), "cf")


def cells_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hist family as one wide row per key, with price and volume columns."""
    return C.scan_wide(_accepted(spark, data_dir), "hist", ["price", "volume"])


def cells_scan_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """All latest cells of the first ``n`` row keys in unsigned byte order."""
    return C.first_rows(_accepted(spark, data_dir), n)


def cells_count_rows(spark: SparkSession, data_dir: str, interval: int = 100) -> DataFrame:
    """Row (distinct key) count, with the key at every ``interval``-th row and a total row."""
    return C.count_rows(_accepted(spark, data_dir), interval)


def cells_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted put of the hist family, ranked newest first within its cell."""
    puts, families = _inputs(spark, data_dir)
    # one family is picked before copies are removed, so only its puts are read and shuffled
    return C.versions(C.accepted(puts.where(F.col("family") == "hist"), families, dedupe=True), "hist")


def hot_row_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` row keys with the most accepted puts and their share of all puts."""
    return C.hot_keys(_accepted(spark, data_dir, dedupe=True), k)


def region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted puts and distinct keys per pre-split key range, empty ranges included."""
    return C.region_load(_accepted(spark, data_dir, dedupe=True), REGION_SPLITS)


def cell_batch_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every put as one distributed append; return the mutations that fail."""
    puts, families = _inputs(spark, data_dir)
    ws = Workspace(spark, "cell_batch_put")
    table = create_cell_table(ws)
    checked = C.rejected(puts, families)
    C.put(spark, table, checked.where(F.col("reason").isNull()))
    rejects = checked.where(F.col("reason").isNotNull()).select("row_key", "family", "qualifier", "seq", "reason")
    write_checked(rejects, ws.path("rejects"), "parquet")
    total, applied = puts.count(), spark.table(table).count()
    rejected = spark.read.parquet(ws.path("rejects")).count()
    if applied + rejected != total:
        raise RuntimeError(f"batch put: {applied} applied + {rejected} rejected != {total} puts")
    return spark.read.parquet(ws.path("rejects"))


def cells_major_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the cell table keeping the versions each family retains."""
    puts, families = _inputs(spark, data_dir)
    ws = Workspace(spark, "cells_major_compaction")
    table = create_cell_table(ws)
    C.put(spark, table, puts)
    compacted = C.retain_versions(C.accepted(spark.table(table), families), families)
    with C.small_splits(spark):
        staged_replace(spark, table, compacted.select("row_key", "qualifier", "ts", "seq", "value", "family"),
                       "parquet", ws.path("cells/v1"), partitioned_by=["family"])
    return spark.table(table).select(*C.CELL_COLUMNS)


def cells_alter_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add family ``x``, set ``hist`` to GZ and delete family ``m`` with its cells."""
    puts, families = _inputs(spark, data_dir)
    ws = Workspace(spark, "cells_alter_family")
    fam_table = ws.table("families")
    write_checked(families.select("family", "max_versions", "compression"), ws.path("families/v0"), "parquet")
    declare_external(spark, fam_table, "parquet", ws.path("families/v0"))
    table = create_cell_table(ws)
    C.put(spark, table, C.accepted(puts, families))

    added = spark.createDataFrame([("x", 1, "NONE")], "family string, max_versions int, compression string")
    changed = (
        spark.table(fam_table).where(F.col("family") != "m")
        .withColumn("compression", F.when(F.col("family") == "hist", F.lit("GZ")).otherwise(F.col("compression")))
        .unionByName(added)
    )
    staged_replace(spark, fam_table, changed, "parquet", ws.path("families/v1"))
    # the table is external: dropping a partition keeps its files, overwriting it with no rows does not
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (family='m') "
              "SELECT CAST(null AS BINARY), '', 0L, 0L, CAST(null AS BINARY) WHERE false")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (family='m')")
    if spark.table(table).where(F.col("family") == "m").limit(1).count():
        raise RuntimeError("cells of the deleted family are still visible")
    return spark.table(fam_table)


# Expected results as DuckDB SQL over the raw tables; the tests compare each job with it.
_ACCEPTED_CELLS_SQL = """accepted AS (
  SELECT * FROM cell_puts
  WHERE octet_length(row_key) > 0 AND value IS NOT NULL
    AND family IN (SELECT family FROM cell_families)),
accepted_once AS (SELECT DISTINCT * FROM accepted),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn FROM accepted)
  WHERE rn = 1)"""

LATEST_CELLS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL}
SELECT row_key, family, qualifier, ts, value FROM latest"""

PUT_GET_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
both_puts AS (
  SELECT row_key, family, qualifier, ts, seq, value FROM accepted
  UNION ALL SELECT row_key, family, qualifier, ts, seq, encode('value' || seq) FROM accepted)
SELECT row_key, family, qualifier, ts, seq, value FROM both_puts
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC, value DESC) = 1"""

BALANCED_REGIONS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
keys AS (SELECT row_key, count(*) AS n FROM accepted_once GROUP BY row_key),
placed AS (SELECT row_key, n, sum(n) OVER (ORDER BY row_key) - n AS smaller, sum(n) OVER () AS total FROM keys)
SELECT CAST(7 * smaller // total AS INTEGER) AS region, min(row_key) AS start_key, count(*) AS row_keys, CAST(sum(n) AS BIGINT) AS cells
FROM placed GROUP BY 1"""

GET_COUNTERS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
keys AS (
  SELECT DISTINCT row_key FROM cell_puts WHERE hex(row_key) LIKE '726F7731%'
  UNION SELECT 'counter#global'::BLOB UNION SELECT 'nope'::BLOB)
SELECT k.row_key, l.value FROM keys k
LEFT JOIN (SELECT row_key, value FROM latest WHERE family = 'm' AND qualifier = 'count') l
  ON k.row_key = l.row_key"""

SCAN_COLUMN_SQL = f"""WITH {_ACCEPTED_CELLS_SQL}
SELECT row_key, ts, value FROM latest WHERE family = 'cf' AND qualifier = 'q'"""

SCAN_WIDE_HIST_SQL = f"""WITH {_ACCEPTED_CELLS_SQL}
SELECT row_key,
  max(CASE WHEN qualifier = 'price' THEN value END) AS price,
  max(CASE WHEN qualifier = 'volume' THEN value END) AS volume
FROM latest WHERE family = 'hist' GROUP BY row_key"""

FIRST_ROWS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
first_keys AS (SELECT DISTINCT row_key FROM accepted ORDER BY row_key LIMIT 5)
SELECT l.row_key, l.family, l.qualifier, l.ts, l.value FROM latest l JOIN first_keys USING (row_key)"""

COUNT_ROWS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
numbered AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS n
             FROM (SELECT DISTINCT row_key FROM accepted))
SELECT n AS count, row_key FROM numbered WHERE n % 100 = 0
UNION ALL SELECT count(*) AS count, NULL::BLOB AS row_key FROM numbered"""

HIST_VERSIONS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL}
SELECT row_key, qualifier, ts, seq, value,
  CAST(row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, seq DESC) AS INTEGER) AS version
FROM accepted_once WHERE family = 'hist'"""

MAJOR_COMPACTION_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
ranked AS (
  SELECT a.*, f.max_versions, row_number() OVER (
    PARTITION BY a.row_key, a.family, a.qualifier ORDER BY a.ts DESC, a.seq DESC) AS rn
  FROM accepted_once a JOIN cell_families f USING (family))
SELECT row_key, family, qualifier, ts, seq, value FROM ranked
WHERE max_versions IS NULL OR rn <= max_versions"""

ALTERED_FAMILIES_SQL = """SELECT family, max_versions,
  CASE WHEN family = 'hist' THEN 'GZ' ELSE compression END AS compression
FROM cell_families WHERE family <> 'm'
UNION ALL SELECT 'x', 1, 'NONE'"""

HOT_KEYS_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
per_key AS (SELECT row_key, count(*) AS puts FROM accepted_once GROUP BY row_key)
SELECT row_key, puts, puts / (SELECT count(*) FROM accepted_once) AS share
FROM per_key ORDER BY puts DESC, row_key LIMIT 10"""

REGION_LOAD_SQL = f"""WITH {_ACCEPTED_CELLS_SQL},
located AS (
  SELECT row_key,
    CAST((row_key >= 'aaaaaaaa'::BLOB) AS INTEGER) + CAST((row_key >= 'bbbbbbbb'::BLOB) AS INTEGER)
    + CAST((row_key >= 'cccccccc'::BLOB) AS INTEGER) + CAST((row_key >= 'dddddddd'::BLOB) AS INTEGER)
    + CAST((row_key >= 'eeeeeeee'::BLOB) AS INTEGER) + CAST((row_key >= 'ffffffff'::BLOB) AS INTEGER) AS region
  FROM accepted_once)
SELECT CAST(r.region AS INTEGER) AS region, count(l.row_key) AS cells, count(DISTINCT l.row_key) AS row_keys
FROM range(7) r(region) LEFT JOIN located l ON l.region = r.region GROUP BY r.region"""

BATCH_PUT_REJECTS_SQL = """SELECT row_key, family, qualifier, seq,
  CASE WHEN octet_length(row_key) = 0 THEN 'empty_row_key'
       WHEN family NOT IN (SELECT family FROM cell_families) OR family IS NULL THEN 'undeclared_family'
       ELSE 'null_value' END AS reason
FROM cell_puts
WHERE octet_length(row_key) = 0 OR value IS NULL
   OR family IS NULL OR family NOT IN (SELECT family FROM cell_families)"""

SCAN_FAMILY_SQL = f"""WITH {_ACCEPTED_CELLS_SQL}
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS cells
FROM latest WHERE family = 'cf' GROUP BY row_key"""
