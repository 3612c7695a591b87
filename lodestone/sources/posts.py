"""Landed JSON posts: validity, canonical identity and the declared post schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.jsonfn import POST_SCHEMA, is_json_object, is_object, parsed, typed


def posts(landed: DataFrame) -> DataFrame:
    """Rows whose ``body`` parses as one JSON object, with ``post`` (typed) and
    ``doc_key``: the SHA-256 of the canonical JSON text, equal for bodies with
    the same JSON value, and a short key to shuffle instead of the whole text."""
    # one VARIANT parse serves both the object test and the canonical text
    objects = landed.withColumn("_v", parsed(F.col("body"))).where(is_object(F.col("_v")))
    return (
        objects.withColumn("post", typed(F.col("body"), POST_SCHEMA))
        .withColumn("doc_key", F.sha2(F.to_json("_v"), 256))
        .drop("_v")
    )


def quarantine_reason(landed: DataFrame) -> DataFrame:
    """``landed`` with ``reason``: null for good bodies, else why it is quarantined."""
    body = F.col("body")
    reason = (
        F.when(body.isNull(), "null_body")
        .when(F.trim(body) == "", "empty_body")
        .when(parsed(body).isNull(), "invalid_json")
        .when(~is_json_object(body), "not_an_object")
    )
    return landed.withColumn("reason", reason)


def first_copies(good: DataFrame) -> DataFrame:
    """One row per distinct JSON value: the copy with the smallest (landed_at, line_id),
    and the number of ``copies``.

    A partial ``min_by`` aggregate, so redelivery hot spots combine map-side.
    """
    cols = [c for c in good.columns if c != "doc_key"]
    kept = good.groupBy("doc_key").agg(
        F.min_by(F.struct(*cols), F.struct("landed_at", "line_id")).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return kept.select("doc_key", "copies", "_row.*")
