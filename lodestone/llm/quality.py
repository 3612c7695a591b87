"""Judge documents by text rules and by how often their host's documents fail them.

Only built-in column functions run here. Each document gets word statistics and
rule results; rule failures are then counted per host. A host with few documents
says little by itself, so its failure rate is shrunk towards the rate usual among
hosts: a beta prior is fitted to all hosts' rates by their mean and variance, and
the verdict uses the posterior mean. Host verdicts are joined back to documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, shared_root, work_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A host's documents are rejected when more than this share of them is expected to fail.
HOST_FAILURE_RATE = 0.5


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words in three-word windows that occur at least twice, from the windows' hashes in order."""

    def count(placed: Column) -> Column:
        repeated = F.filter(placed, lambda x, i: (F.get(placed, i - 1)["h"] == x["h"]) | (F.get(placed, i + 1)["h"] == x["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(placed, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Word statistics of a whole text and the rules it fails, as a struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that occur at least twice); ``base_failed``: under 50 words, or
    over half of them repeated; ``failed``: that, or full of symbols or repeated lines.
    A null text has no words.
    """

    def judged(s: Column) -> Column:
        base = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
        failed = base | (s["n_symbols"] * 4 > s["word_chars"]) | (s["n_dup_lines"] * 10 > s["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*(s[n].alias(n) for n in names), base.alias("base_failed"), failed.alias("failed"))

    def counted(t: Column, words: Column) -> Column:
        last = F.size(words) - 3
        windows = F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3))))
        )
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _with(windows, _repeated_words).cast("long").alias("n_repeat_words"),
        )

    whole = F.coalesce(text, F.lit(""))
    return _with(whole, lambda t: _with(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lambda w: _with(counted(t, w), judged)))


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """One row per non-null host: ``host``, ``n_docs``, ``failure_rate`` (shrunk) and ``host_ok``.

    The prior is a beta distribution with the mean and variance of the hosts' own
    rates, less the variance that counting alone explains. With hosts all alike, or
    only one, the prior is as strong as an average host is large.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed_col).cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("noise"), F.avg("n_docs").alias("usual"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    extra = F.col("spread") - chance * F.col("noise")
    strength = F.when(extra > 0, F.greatest(chance / F.nullif(extra, F.lit(0.0)) - 1, F.lit(1.0))).otherwise(F.col("usual"))
    prior = prior.select("mean", F.least(strength, F.col("usual")).alias("strength"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    # the prior is one aggregated row
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", shrunk.alias("failure_rate"), (shrunk <= HOST_FAILURE_RATE).alias("host_ok")
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id_col``, ``stats``, ``failure_rate`` of the host, and ``kept`` for every row.

    A document is kept if it passes the base rules and its host is not rejected. A
    null host is no host: such documents are judged by the base rules alone. Null and
    empty texts fail; repeated rows and null ids are judged like any other; an empty
    table gives an empty result. Statistics are computed once and checkpointed.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    picked = docs.select(F.col(id_col), F.col(host_col).alias("_host"), F.col(text_col).alias("_text"))
    judged = picked.select(id_col, "_host", text_statistics(F.col("_text")).alias("stats")).checkpoint()
    verdicts = host_verdicts(judged, "_host", "stats.failed").select(F.col("host").alias("_host"), "failure_rate", "host_ok")
    return judged.join(verdicts, "_host", "left").select(
        id_col, "stats", "failure_rate",
        (~F.col("stats.base_failed") & F.coalesce("host_ok", F.lit(True))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that :func:`judge_documents` would keep.

    Rows are saved once with what their own text failed. The rejected hosts are saved
    too, so that Spark knows how few there are and need not shuffle the texts by host.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality")
    judged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_statistics(F.col(text_col)).alias("stats"))
    judged.select("row", "stats.base_failed", "stats.failed").write.parquet(f"{folder}/judged", compression="zstd")
    saved = spark.read.parquet(f"{folder}/judged")
    host = F.col("row")[host_col].alias("host")
    host_verdicts(saved.select(host, "failed"), "host", "failed").where(~F.col("host_ok")).select("host").write.parquet(f"{folder}/rejected")
    passed = saved.where(~F.col("base_failed")).withColumn("host", host)
    return passed.join(spark.read.parquet(f"{folder}/rejected"), "host", "left_anti").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the keep-or-reject verdict of every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "stats.base_failed", "kept", "failure_rate",
    )
