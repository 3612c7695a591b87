"""Jobs over lines of text files (``file_lines``: path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import Workspace, read_table
from lodestone.functions.binary import utf8
from lodestone.functions.jsonfn import POST_SCHEMA, is_json_object, typed
from lodestone.functions.text import space_tokens
from lodestone.functions.xml import xml_to_json as convert_xml
from lodestone.operators.ordered import global_positions, rank_in_groups
from lodestone.operators.tables import write_checked
from lodestone.plans.cells import create_cell_table
from lodestone.sinks.files import write_json, write_pairs, write_per_record, write_text
from lodestone.sources.landing import under

WORD_COUNT_SCHEMA = "word string, count bigint"


def _lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return under(read_table(spark, data_dir, "file_lines"), folder)


def word_counts(lines: DataFrame) -> DataFrame:
    """Token frequencies; tokens split on the single space (see ``space_tokens``)."""
    tokens = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts saved as ``(word,count)`` text lines and as JSON lines; read back from JSON."""
    ws = Workspace(spark, "word_count")
    counts = word_counts(_lines(spark, data_dir, "library/"))
    # one aggregation: the text pairs are derived from the (small) written result
    write_json(counts, ws.path("json"), mode="overwrite")
    saved = spark.read.schema(WORD_COUNT_SCHEMA).json(ws.path("json"))
    write_pairs(saved, ws.path("pairs"), "word", "count")
    return saved


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of the library texts, ties by token."""
    counts = word_counts(_lines(spark, data_dir, "library/"))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration-file lines that cannot be converted, with the reason (dtd, malformed)."""
    lines = _lines(spark, data_dir, "conf/")
    converted = lines.select("path", "line_no", convert_xml(F.col("line")).alias("_r"))
    return converted.where(F.col("_r.json").isNull()).select("path", "line_no", F.col("_r.reason").alias("reason"))


def xml_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each configuration-file line to JSON; malformed and DTD lines are rejected."""
    ws = Workspace(spark, "xml_to_json")
    lines = _lines(spark, data_dir, "conf/")
    converted = lines.select("path", "line_no", "line", convert_xml(F.col("line")).alias("_r")).select(
        "path", "line_no", "line", "_r.json", "_r.reason")
    staged = ws.path("converted")
    write_checked(converted, staged, "parquet")
    converted = spark.read.parquet(staged)
    accepted = converted.where(F.col("json").isNotNull()).select("path", "line_no", "json")
    rejected = converted.where(F.col("json").isNull()).select("path", "line_no", "line", "reason")
    write_text(accepted, ws.path("documents"), column="json")
    write_checked(rejected, ws.path("rejects"), "parquet")
    n_in, n_ok, n_bad = lines.count(), accepted.count(), rejected.count()
    if n_ok + n_bad != n_in:
        raise RuntimeError(f"xml: {n_ok} accepted + {n_bad} rejected != {n_in} lines")
    return accepted


# Where two objects of an array dump meet: '}' and then ']', '[' and '{'.
_SEAM = r"\s*\]\s*\[\s*(?=\{)"


def _open_string(text: Column) -> Column:
    """Whether ``text`` ends inside a JSON string: it has an odd number of unescaped quotes."""
    return F.length(F.regexp_replace(F.regexp_replace(text, r"\\.", ""), '[^"]+', "")) % 2 == 1


def split_dump(text: Column) -> Column:
    """An array dump's text cut where two objects meet, but never inside a string."""
    def join(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.array_append(F.slice(done, 1, F.size(done) - 1), F.concat(last, part))
        return F.when((F.size(done) > 0) & _open_string(last), longer).otherwise(
            F.array_append(done, F.regexp_replace(part, "^" + _SEAM, "")))

    return F.aggregate(F.split(text, r"(?<=\})(?=" + _SEAM + ")", -1), F.array().cast("array<string>"), join)


def repaired_pieces(lines: DataFrame) -> DataFrame:
    """Array-dump lines as standalone pieces: the edge '[' and trailing ',' or ']'
    are stripped and seams split a line in two. A line that is an object already
    stays whole. Adds ``piece`` and ``ok``."""
    stripped = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\s*\[", ""), r"[,\]]\s*$", "")
    parts = F.when(is_json_object(stripped), F.array(stripped)).otherwise(split_dump(stripped))
    pieces = lines.select("path", "line_no", F.posexplode(parts).alias("piece", "doc"))
    return pieces.withColumn("piece", F.col("piece").cast("int")).withColumn("ok", is_json_object(F.col("doc")))


def json_repair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standalone JSON objects from array-dump lines; bad pieces go to rejects."""
    ws = Workspace(spark, "json_repair_lines")
    pieces = repaired_pieces(_lines(spark, data_dir, "dumps/"))
    bad = pieces.where(~F.col("ok")).select("path", "line_no", "piece", "doc", F.lit("not_a_json_object").alias("reason"))
    write_checked(bad, ws.path("rejects"), "parquet")
    return pieces.where("ok").select("path", "line_no", "piece", "doc")


def json_dump_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired documents stored under their ``id`` in column cf:json of a cell table."""
    ws = Workspace(spark, "json_dump_to_cells")
    pieces = repaired_pieces(_lines(spark, data_dir, "dumps/"))
    id_value = F.try_variant_get(F.try_parse_json("doc"), "$.id", "variant")
    with_id = pieces.withColumn(
        "id", F.when(F.schema_of_variant(id_value) == "STRING", F.try_variant_get(id_value, "$", "string")))
    good = with_id.where(F.col("ok") & (F.length("id") > 0))
    quarantine = with_id.where(~F.col("ok") | F.col("id").isNull() | (F.length("id") == 0)).select(
        "path", "line_no", "piece", "doc",
        F.when(~F.col("ok"), "not_a_json_object").otherwise("missing_id").alias("reason"))
    write_checked(quarantine, ws.path("quarantine"), "parquet")
    latest = good.groupBy("id").agg(F.max_by("doc", F.struct("path", "line_no", "piece")).alias("doc"))
    table = create_cell_table(ws)
    latest.select(
        utf8(F.col("id")).alias("row_key"), F.lit("json").alias("qualifier"), F.lit(0).cast("long").alias("ts"),
        F.lit(0).cast("long").alias("seq"), utf8(F.col("doc")).alias("value"), F.lit("cf").alias("family"),
    ).write.insertInto(table)
    return spark.table(table).select("row_key", "family", "qualifier", "value")


def pretty_records(lines: DataFrame) -> DataFrame:
    """Back-to-back pretty-printed objects as (path, ordinal, text).

    A record runs from a line ``{`` to the next line ``}``, without another ``{``
    between them; its ordinal counts the records of its file. Records are found with
    a running count of ``{`` lines over the (path, line_no) order, computed by
    range-partitioned positions, so a huge file is still split across tasks.
    """
    opens = F.col("line") == "{"
    numbered = global_positions(lines, ["path", "line_no"], flag=opens)
    # start and end of each record first (partial aggregates), so only the
    # lines of complete records are ever gathered
    bounds = numbered.groupBy("path", "_cum").agg(
        F.min(F.when(opens, F.col("line_no"))).alias("start"),
        F.min(F.when(F.col("line") == "}", F.col("line_no"))).alias("end"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    bounds = rank_in_groups(bounds, ["path"], ["_cum"], name="ordinal")
    inside = numbered.join(bounds, ["path", "_cum"]).where(F.col("line_no") <= F.col("end"))
    return inside.groupBy("path", "ordinal").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"))


def pretty_posts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretty-printed post records of the feed files, read with the post schema."""
    recs = pretty_records(_lines(spark, data_dir, "feeds/"))
    post = typed(F.col("text"), POST_SCHEMA)
    return recs.select(
        "path", "ordinal",
        post["createddate"].alias("createddate"), post["tweetmessage"].alias("tweetmessage"),
        post["user"]["id"].alias("user_id"), post["user"]["userlocation"].alias("userlocation"),
    )


def _people(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """People JSON lines landed as files and read back with an inferred schema."""
    write_text(_lines(spark, data_dir, "people/"), ws.path("people"))
    return spark.read.json(ws.path("people"))


def _person_columns(df: DataFrame) -> DataFrame:
    cols = {"age": "bigint", "city": "string", "name": "string"}
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])


def people_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name with age plus one (null stays null)."""
    people = _person_columns(_people(spark, data_dir, Workspace(spark, "people")))
    return people.select("name", (F.col("age") + 1).alias("age_plus_one"))


def people_over_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """People older than 21; null ages drop out."""
    people = _person_columns(_people(spark, data_dir, Workspace(spark, "people")))
    return people.where(F.col("age") > 21).select("name", "age")


def _through_global_view(df: DataFrame, view: str) -> DataFrame:
    """``df`` as another session of the application reads it from a global view."""
    df.createOrReplaceGlobalTempView(view)
    read = df.sparkSession.newSession().sql(f"SELECT * FROM global_temp.{view}")
    df.sparkSession.catalog.dropGlobalTempView(view)  # the query is already resolved
    return read


def people_global_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """People records as a second session reads them from a global view."""
    ws = Workspace(spark, "people_global_view")
    people = _person_columns(_people(spark, data_dir, ws))
    _through_global_view(people, f"people_{ws.database}").write.parquet(ws.path("read"))
    return spark.read.parquet(ws.path("read"))


def people_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred-schema people through selects, a filter, session and global views
    and a table bucketed by name; returns the age group counts.

    The result of every step is saved as JSON lines in the run's folder.
    """
    ws = Workspace(spark, "people_dataframe")
    raw = _people(spark, data_dir, ws)
    raw.printSchema()
    people = _person_columns(raw)
    view = f"people_{ws.database}"
    people.createOrReplaceTempView(view)
    results = {
        "names": people.select("name"),
        "ages_plus_one": people.select("name", (F.col("age") + 1).alias("age_plus_one")),
        "over_21": people.where(F.col("age") > 21),
        "names_over_21": spark.sql(f"SELECT name FROM {view} WHERE age > 21"),
        "other_session": _through_global_view(people, view),
    }
    for name, result in results.items():
        write_json(result, ws.path(name))
    spark.catalog.dropTempView(view)
    (people.repartition(42, "name").write.bucketBy(42, "name").sortBy("age")
     .option("path", ws.path("people_bucketed")).saveAsTable(ws.table("people_bucketed")))
    return spark.table(ws.table("people_bucketed")).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def per_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every people line written as the only line of its own file, then read back."""
    ws = Workspace(spark, "per_record_files")
    lines = _lines(spark, data_dir, "people/")
    folders = write_per_record(lines, ws.path("records"))
    read = spark.read.text(ws.path("records")).select(F.col("value").alias("line"), F.input_file_name().alias("file"))
    # the many files are opened once, by as many tasks as wrote them; left to itself, Spark gives a task only a few
    read.coalesce(folders).write.parquet(ws.path("read_back"))
    back = spark.read.parquet(ws.path("read_back"))
    files = back.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    if files.where(F.col("n") != 1).limit(1).count():
        raise RuntimeError("a per-record file holds more than one line")
    return back.select("line")


# Expected results as DuckDB SQL over the same tables; the tests compare each job with it.
WORD_COUNT_SQL = """SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM file_lines WHERE starts_with(path, 'library/'))
GROUP BY word"""

WORD_COUNT_TOP_20_SQL = f"SELECT * FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20"

_PEOPLE_SQL = """people AS (
  SELECT CAST(json_extract(line, '$.age') AS BIGINT) AS age, json_extract_string(line, '$.name') AS name
  FROM file_lines WHERE starts_with(path, 'people/'))"""

PEOPLE_AGE_PLUS_ONE_SQL = f"WITH {_PEOPLE_SQL} SELECT name, age + 1 FROM people"
PEOPLE_OVER_21_SQL = f"WITH {_PEOPLE_SQL} SELECT name, age FROM people WHERE age > 21"
PEOPLE_AGE_COUNTS_SQL = f"WITH {_PEOPLE_SQL} SELECT age, count(*) FROM people GROUP BY age"
PEOPLE_RECORDS_SQL = """SELECT CAST(json_extract(line, '$.age') AS BIGINT) AS age,
  json_extract_string(line, '$.city') AS city, json_extract_string(line, '$.name') AS name
FROM file_lines WHERE starts_with(path, 'people/')"""
PEOPLE_LINES_SQL = "SELECT line FROM file_lines WHERE starts_with(path, 'people/')"

PRETTY_POSTS_SQL = """WITH l AS (
  SELECT path, line_no, line,
    sum(CASE WHEN line = '{' THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY line_no) AS rec
  FROM file_lines WHERE starts_with(path, 'feeds/')),
b AS (
  SELECT path, rec, min(line_no) FILTER (WHERE line = '{') AS st, min(line_no) FILTER (WHERE line = '}') AS en
  FROM l WHERE rec > 0 GROUP BY path, rec),
t AS (
  SELECT b.path, b.rec, string_agg(l.line, chr(10) ORDER BY l.line_no) AS txt
  FROM b JOIN l ON l.path = b.path AND l.rec = b.rec AND l.line_no BETWEEN b.st AND b.en
  WHERE b.st IS NOT NULL AND b.en IS NOT NULL GROUP BY b.path, b.rec)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY rec) AS INTEGER) AS ordinal,
  json_extract_string(txt, '$.createddate'), json_extract_string(txt, '$.tweetmessage'),
  CASE WHEN json_type(txt, '$.user.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(txt, '$.user.id') AS INTEGER) END,
  json_extract_string(txt, '$.user.userlocation')
FROM t"""
