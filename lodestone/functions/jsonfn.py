"""JSON document functions: validity, canonical form, typed post schema, paths."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a landed social post.
POST_SCHEMA = T.StructType([
    T.StructField("createddate", T.StringType()),
    T.StructField("geolocation", T.StringType()),
    T.StructField("tweetmessage", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("geoenabled", T.BooleanType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenname", T.StringType()),
        T.StructField("userlocation", T.StringType()),
    ])),
])


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let documents be parsed that repeat a key, which is legal JSON; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


#: SQL for the document ``{doc}`` as a VARIANT, or null when the whole text is not one JSON value.
#: The parser stops after the first value, so the text is read as the first element of an array
#: whose second one, a hash of the text, is only found where nothing else follows the document.
PARSED_SQL = """CASE WHEN try_variant_get(try_parse_json(concat('[', {doc}, ',', xxhash64({doc}), ']')), '$[1]', 'bigint') = xxhash64({doc})
  THEN try_variant_get(try_parse_json(concat('[', {doc}, ',', xxhash64({doc}), ']')), '$[0]', 'variant') END"""


def parsed(doc: Column) -> Column:
    """The document as a VARIANT, or null when the whole text is not one JSON value (see ``PARSED_SQL``)."""
    accept_repeated_keys(SparkSession.active())
    mark = F.xxhash64(doc)
    both = F.try_parse_json(F.concat(F.lit("["), doc, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant"))


def is_object(value: Column) -> Column:
    """Whether a VARIANT (null included) holds an object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_json_object(doc: Column) -> Column:
    """True when the whole text is one JSON object and nothing else."""
    return is_object(parsed(doc))


def canonical_json(doc: Column) -> Column:
    """A canonical text of the parsed value (sorted keys, no spaces, unescaped Unicode).

    Two documents that parse to the same JSON value get the same text, whatever
    their key order, spacing or ``\\uXXXX`` escapes. Null for invalid JSON.
    """
    return F.to_json(parsed(doc))


def typed(doc: Column, schema: T.StructType = POST_SCHEMA) -> Column:
    """The document read by a declared schema; a field of the wrong type is null.

    The reader would turn numbers and objects into text, so text fields are taken only
    where the document holds a string.
    """
    value = F.try_parse_json(doc)

    def field(kind: T.DataType, read: Column, path: str) -> Column:
        if isinstance(kind, T.StructType):
            inner = [field(f.dataType, read[f.name], f"{path}.{f.name}").alias(f.name) for f in kind.fields]
            return F.when(read.isNotNull(), F.struct(*inner))
        if isinstance(kind, T.StringType):
            return F.when(F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING", read)
        return read

    return field(schema, F.from_json(doc, schema, {"mode": "PERMISSIVE"}), "$")


def with_quoted_numbers(doc: Column) -> Column:
    """A valid document with its numbers as strings, so that they are read as they were written.

    Outside of strings, digits only occur in numbers. Each match goes on where the last one
    ended, so what comes before a number always holds whole strings.
    """
    return F.regexp_replace(doc, r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)', '$1"$2"')


def path_text(doc: Column, path: str) -> Column:
    """Text at a JSON path of a valid document: strings unquoted, numbers as written.

    Missing paths, JSON null and invalid documents give null (a truncated document
    never yields the fields before the cut).
    """
    value = F.get_json_object(doc, path)
    as_written = F.when(value.rlike("^[{\\[]"), value).otherwise(F.get_json_object(with_quoted_numbers(doc), path))
    return F.when(parsed(doc).isNotNull(), as_written)


def integer_field(doc: Column, path: str) -> Column:
    """An integral JSON number at ``path`` as an int; text, fractions and bad JSON give null."""
    v = F.try_variant_get(parsed(doc), path, "variant")
    kind = F.schema_of_variant(v)
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, F.try_variant_get(v, "$", "int"))
