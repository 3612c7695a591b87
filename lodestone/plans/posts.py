"""Jobs over landed social posts (``post_json``: line_id, body, landed_at).

Bodies are parsed once into a VARIANT to decide validity and a canonical text,
and once by the declared post schema. Redelivered copies are recognised by
equal JSON values, not equal text, so key order and escapes do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.functions.jsonfn import parsed, path_text, with_quoted_numbers
from lodestone.functions.regions import register_region_function, state_part, us_region
from lodestone.sources.posts import first_copies, posts, quarantine_reason


def _region() -> F.Column:
    return us_region(state_part(F.col("post.user.userlocation")))


def post_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct US regions of post authors; null when a location has no region."""
    p = posts(read_table(spark, data_dir, "post_json"))
    return p.select(_region().alias("region")).distinct()


def post_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per author region, null region included."""
    p = posts(read_table(spark, data_dir, "post_json"))
    return p.groupBy(_region().alias("region")).agg(F.count_distinct("doc_key").alias("posts"))


def _authored(spark: SparkSession, data_dir: str) -> DataFrame:
    p = posts(read_table(spark, data_dir, "post_json"))
    return (
        p.where(F.col("post.user.id").isNotNull())
        .select("doc_key", F.col("post.user.id").alias("user_id"), F.col("post.user.name").alias("name"))
        .distinct()
    )


def _main_names(authored: DataFrame) -> DataFrame:
    """Per author: distinct posts and the name used on most of them (ties: smallest)."""
    per_name = authored.groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("user_id").agg(
        F.sum("n").alias("posts"),
        F.min_by("name", F.struct(F.col("name").isNull(), -F.col("n"), F.col("name"))).alias("name"),
    )


def top_authors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` authors with the most distinct posts, ties by user id."""
    authors = _main_names(_authored(spark, data_dir))
    return (
        authors.orderBy(F.col("posts").desc(), F.col("user_id").asc())
        .limit(k)
        .select("user_id", "name", F.col("posts").cast("long").alias("posts"))
    )


def author_timeline_for(landed: DataFrame, author: DataFrame) -> DataFrame:
    """Distinct (tweetmessage, name, createddate) of posts whose user.name equals
    the one-row ``author`` frame's ``name``, in time order (null times last)."""
    p = posts(landed).select(
        F.col("post.tweetmessage").alias("tweetmessage"),
        F.col("post.user.name").alias("name"),
        F.col("post.createddate").alias("createddate"),
    )
    wanted = F.broadcast(author.select(F.col("name").alias("_wanted")).limit(1))
    return (
        p.join(wanted, p["name"] == wanted["_wanted"])
        .select("tweetmessage", "name", "createddate")
        .distinct()
        .orderBy(F.col("createddate").asc_nulls_last(), F.col("tweetmessage").asc_nulls_last())
    )


def author_timeline(spark: SparkSession, data_dir: str, user_id: int = 1001) -> DataFrame:
    """Timeline of the author whose main name belongs to ``user_id``."""
    author = _main_names(_authored(spark, data_dir)).where(F.col("user_id") == user_id)
    return author_timeline_for(read_table(spark, data_dir, "post_json"), author)


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land posts into a typed table; quarantine bad bodies; drop redelivered copies."""
    landed = read_table(spark, data_dir, "post_json")
    ws = Workspace(spark, "post_ingest")
    return ingest_posts(landed, ws)


def ingest_posts(landed: DataFrame, ws: Workspace) -> DataFrame:
    spark = landed.sparkSession
    checked = quarantine_reason(landed)
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "body", "landed_at", "reason")
    bad.write.mode("append").parquet(ws.path("quarantine"))

    # the fields of the table are taken first, so no body is shuffled
    good = posts(landed).select(
        "doc_key", "line_id",
        F.col("post.createddate").alias("createddate"),
        F.col("post.tweetmessage").alias("tweetmessage"),
        F.col("post.user.id").alias("user_id"),
        F.col("post.user.name").alias("user_name"),
        F.col("post.user.screenname").alias("screenname"),
        F.col("post.user.userlocation").alias("userlocation"),
        F.col("post.user.geoenabled").alias("geoenabled"),
        "landed_at",
    )
    copies = Observation("copies")
    kept = first_copies(good).observe(copies, F.sum(F.col("copies") - 1).alias("dropped"))
    table = ws.table("posts")
    spark.sql(
        f"CREATE TABLE {table} (line_id BIGINT, createddate STRING, tweetmessage STRING, "
        "user_id INT, user_name STRING, screenname STRING, userlocation STRING, "
        "geoenabled BOOLEAN, landed_at TIMESTAMP_NTZ) USING parquet"
    )
    kept.drop("doc_key", "copies").withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.insertInto(table)

    total = landed.count()
    n_bad = spark.read.parquet(ws.path("quarantine")).count()
    n_kept = spark.table(table).count()
    dropped = copies.get["dropped"] or 0
    if n_bad + n_kept + dropped != total:
        raise RuntimeError(f"post ingest: {n_bad} quarantined + {n_kept} kept + {dropped} copies != {total} landed posts")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('landed'='{total}', 'quarantined'='{n_bad}', 'dropped_copies'='{dropped}')")
    return spark.table(table)


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts that cannot be ingested, with the reason: null_body,
    empty_body, invalid_json or not_an_object."""
    checked = quarantine_reason(read_table(spark, data_dir, "post_json"))
    return checked.where(F.col("reason").isNotNull()).select("line_id", "reason")


def us_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct location state text, through a catalog SQL function."""
    ws = Workspace(spark, "us_region_lookup")
    p = posts(read_table(spark, data_dir, "post_json"))
    texts = (
        p.select(state_part(F.col("post.user.userlocation")).alias("state_text"))
        .where(F.col("state_text").isNotNull())
        .distinct()
    )
    view = f"state_texts_{ws.database}"
    texts.createOrReplaceTempView(view)

    catalog_fn = register_region_function(spark, f"{ws.database}.us_region", temporary=False)
    listed = {r[0] for r in spark.sql(f"SHOW USER FUNCTIONS IN {ws.database}").collect()}
    if not any(name.endswith("us_region") for name in listed):
        raise RuntimeError("region function missing from the catalog")
    result = spark.sql(f"SELECT state_text, {catalog_fn}(state_text) AS region FROM {view}")
    spark.sql(f"DROP FUNCTION {catalog_fn}")
    spark.catalog.dropTempView(view)
    register_region_function(spark, "us_region", temporary=True)
    return result


def json_path_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields by JSON path as text, without a schema; null for invalid bodies."""
    body = F.col("body")
    return read_table(spark, data_dir, "post_json").select(
        "line_id",
        path_text(body, "$.createddate").alias("createddate"),
        path_text(body, "$.user.screenname").alias("screenname"),
        path_text(body, "$.user.userlocation").alias("userlocation"),
    )


def json_tuple_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several keys per parse with chained ``LATERAL VIEW json_tuple``: the top
    level first, then the nested user object. Invalid bodies give nulls, and numbers
    come as they were written."""
    ws = Workspace(spark, "json_tuple_fields")
    view = f"posts_{ws.database}"
    body = F.col("body")
    valid = F.when(parsed(body).isNotNull(), with_quoted_numbers(body))
    read_table(spark, data_dir, "post_json").select("line_id", valid.alias("body")).createOrReplaceTempView(view)
    result = spark.sql(f"""
        SELECT p.line_id, t.tweetmessage, t.createddate, u.user_id, u.user_name
        FROM {view} p
        LATERAL VIEW json_tuple(p.body, 'tweetmessage', 'createddate', 'user') t AS tweetmessage, createddate, user
        LATERAL VIEW json_tuple(t.user, 'id', 'name') u AS user_id, user_name""")
    spark.catalog.dropTempView(view)
    return result


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
_POSTS_SQL = """posts AS (
  SELECT line_id, body, landed_at,
    json_extract_string(body, '$.createddate') AS createddate,
    json_extract_string(body, '$.tweetmessage') AS tweetmessage,
    CASE WHEN json_type(body, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(body, '$.user.id') AS INTEGER) END AS user_id,
    json_extract_string(body, '$.user.name') AS user_name,
    json_extract_string(body, '$.user.userlocation') AS userlocation
  FROM post_json
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
regions(name, region) AS (VALUES {regions}),
located AS (
  SELECT p.*, r.region FROM posts p
  LEFT JOIN regions r ON r.name = lower(split_part(p.userlocation, ',', 1)))"""


def _posts_sql() -> str:
    from lodestone.functions.regions import region_values_sql

    return _POSTS_SQL.format(regions=region_values_sql())


POST_REGIONS_SQL = f"WITH {_posts_sql()} SELECT DISTINCT region FROM located"

JSON_PATH_FIELDS_SQL = """SELECT line_id,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.createddate') END,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.user.screenname') END,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.user.userlocation') END
FROM post_json"""

JSON_TUPLE_FIELDS_SQL = """SELECT line_id,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.tweetmessage') END,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.createddate') END,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.user.id') END,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.user.name') END
FROM post_json"""

STATE_TEXT_REGIONS_SQL = f"""WITH {_posts_sql()}
SELECT DISTINCT split_part(userlocation, ',', 1) AS state_text, region
FROM located WHERE userlocation IS NOT NULL"""

POST_QUARANTINE_SQL = """SELECT line_id,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN trim(body) = '' THEN 'empty_body'
       WHEN NOT json_valid(body) THEN 'invalid_json'
       ELSE 'not_an_object' END AS reason
FROM post_json
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR trim(body) = ''"""

# Distinct posts, identified by their typed field values (equal JSON values give equal fields).
_DISTINCT_POSTS_SQL = """distinct_posts AS (
  SELECT DISTINCT createddate, json_extract_string(body, '$.geolocation') AS geolocation, tweetmessage,
    json_extract_string(body, '$.user.geoenabled') AS geoenabled, user_id, user_name,
    json_extract_string(body, '$.user.screenname') AS screenname, userlocation, region
  FROM located)"""

POST_REGION_COUNTS_SQL = f"""WITH {_posts_sql()}, {_DISTINCT_POSTS_SQL}
SELECT region, count(*) AS posts FROM distinct_posts GROUP BY region"""

TOP_AUTHORS_SQL = f"""WITH {_posts_sql()}, {_DISTINCT_POSTS_SQL},
per_name AS (SELECT user_id, user_name, count(*) AS n FROM distinct_posts WHERE user_id IS NOT NULL
             GROUP BY user_id, user_name),
authors AS (
  SELECT user_id, sum(n) AS posts,
    arg_min(user_name, (user_name IS NULL, -n, user_name)) AS name
  FROM per_name GROUP BY user_id)
SELECT user_id, name, posts FROM authors ORDER BY posts DESC, user_id LIMIT 5"""

AUTHOR_TIMELINE_SQL = f"""WITH {_posts_sql()}, {_DISTINCT_POSTS_SQL},
per_name AS (SELECT user_name, count(*) AS n FROM distinct_posts WHERE user_id = 1001 GROUP BY user_name),
author AS (SELECT user_name FROM per_name ORDER BY user_name IS NULL, n DESC, user_name LIMIT 1)
SELECT DISTINCT p.tweetmessage, p.user_name AS name, p.createddate
FROM posts p JOIN author a ON p.user_name = a.user_name"""
