"""Mix sources to target weights by systematic sampling.

Only built-in column functions run here. Every source gets a target number of
words. Its documents, in order of size, each carry the same expected number of
copies (target over size); these are summed along the order, one random offset per
source is added, and a document is taken once for every whole number the running
sum crosses, always whole. The order by size makes what is taken resemble the source.
Of several random offsets, a source uses the one whose words come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.context import read_table, shared_root
from lodestone.operators.ordered import global_positions

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating; null comes last.
SOURCE_WEIGHTS = (3, 1, 2)
#: Random offsets that every source chooses from.
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, source_col: str, size_col: str, share: float = 1.5, most: int = 2) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source, null included.

    ``share`` times all words are split by weight. No source exceeds ``most`` times its
    size; what it cannot take is split among the others by weight. That is the one
    level at which ``min(most * size, level * weight)`` adds up to the total, found from
    running sums over the sources (one row each) in order of cap per weight.
    """
    sources = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    caps = sources.withColumn("_weight", weight).withColumn("_cap", most * F.col("source_size"))
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    weights = F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = caps.withColumns({"_level": left / weights, "_place": F.row_number().over(rising)})
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_place", "_level"))
    level = F.min(fits).over(everywhere)["_level"]
    target = F.least(F.col("_cap").cast("double"), F.coalesce(level * F.col("_weight"), F.col("_cap").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def _copies(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at a document."""
    crossed = F.floor(F.col("_rank") * F.col("_rate") + offset) - F.floor((F.col("_rank") - 1) * F.col("_rate") + offset)
    return F.when(F.col("size") > 0, crossed).otherwise(0)


def mix_sources(
    docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """What the mix takes of every document.

    Returns ``id_col``, ``digest`` (of the text), ``size`` in words, ``source_size``,
    ``target`` of the source, ``copies`` (how often it is taken, 0 to 2) and ``taken``
    (words, repeats counted). A source misses its target by half of its longest
    document at most, and mostly by far less. Texts without words have size 0 and are never taken. A null source
    is a source of its own. Rows equal in id, source and text are one document and share
    its row's values; the result still has a row for each. The same ``seed`` gives the
    same mix. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("digest"), word_count(F.col(text_col)).alias("size")
    ).groupBy("_id", "source", "digest", "size").agg(F.count(F.lit(1)).alias("_rows"))
    placed = global_positions(sized, ["source", "size", "_id", "digest"]).checkpoint()
    targets = source_targets(placed.withColumn("_all", F.col("size") * F.col("_rows")), "source", "_all")
    firsts = placed.where("size > 0").groupBy(F.col("source").alias("_own")).agg(F.min("_pos").alias("_first"))
    rates = targets.join(firsts, F.col("source").eqNullSafe(F.col("_own")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_first", (F.col("target") / F.nullif("source_size", F.lit(0))).alias("_rate")
    ).checkpoint()
    # a few sources: Spark broadcasts them by their measured size
    rated = placed.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rank", F.col("_pos") - F.col("_first") + 1)

    def offset(number: int) -> Column:
        return F.pmod(F.xxhash64("_source", F.lit(seed), F.lit(number)), F.lit(1 << 20)) / (1 << 20)

    words = F.col("size") * F.col("_rows")
    sums = rated.groupBy("_source", "target").agg(*(F.sum(_copies(offset(k)) * words).alias(f"_words{k}") for k in range(OFFSETS)))
    misses = F.array(*(F.struct(F.abs(F.col(f"_words{k}") - F.col("target")).alias("miss"), offset(k).alias("offset")) for k in range(OFFSETS)))
    chosen = sums.select(F.col("_source").alias("_chooser"), F.array_min(misses)["offset"].alias("_offset"))
    found = rated.join(chosen, F.col("source").eqNullSafe(F.col("_chooser"))).withColumn("copies", _copies(F.col("_offset")).cast("int"))
    return found.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).select(
        F.col("_id").alias(id_col), F.col("source").alias(source_col), "digest", "size", "source_size", "target",
        "copies", (F.col("copies") * F.col("size")).alias("taken"),
    )


def take_mixture(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs`` as often as :func:`mix_sources` takes them, always whole."""
    keys = {"_id": F.col(id_col), "_source": F.col(source_col), "_digest": F.xxhash64(text_col)}
    mixed = mix_sources(docs, seed, id_col, text_col, source_col).where("copies > 0").select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("digest").alias("_digest"), F.col("copies").alias("_copies"),
    ).dropDuplicates(["_id", "_source", "_digest"])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(value.alias(f"_own{name}") for name, value in keys.items()))
    taken = rows.join(mixed, [F.col(f"_own{name}").eqNullSafe(F.col(name)) for name in keys])
    return taken.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from every document, beside its source's target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
