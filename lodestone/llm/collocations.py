"""Mine phrases that occur often and belong together, with a sample that proposes what to count.

A phrase can only be frequent if the two phrases without its last and without its first
word are. A sample of the texts proposes frequent phrases. One pass over all texts then
counts every proposed phrase exactly, and also the negative border: phrases that were not
proposed although both of those parts were. Where the sample missed frequent phrases,
further passes count what the newly found ones make possible, until nothing new is frequent.
The result is exact whatever the sample holds; a poor one only costs passes.

Proposals reach the tasks as a bit table of fixed size. Two phrases may share a bit, which
lets some infrequent phrases be counted, and never leaves out a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import slices
from lodestone.llm.words import mix, word_hashes
from lodestone.operators.ordered import top_k_per_group

MAX_WORDS = 4
#: One text in so many is sampled; there, a phrase is proposed from so many occurrences on.
SAMPLE_SHARE, SAMPLE_COUNT = 8, 2
#: Bits of a table of phrases (16 MB).
TABLE_BITS = 27
#: Distinct phrases whose counts a task holds before it passes them on.
HELD_PHRASES = 1 << 19
_SLICE_ROWS, _BATCH_ROWS = 512, 1 << 16
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans(_BREAKS + b"\t" + bytes(range(65, 91)), b"\n" * len(_BREAKS) + b" " + bytes(range(97, 123)))
_BREAK = word_hashes(["."])[0][0]
_NEXT = np.uint64(0xD6E8FEB86659FD93)
_COUNTED = "hash long, times long, lang string, phrase string"


class Phrases:
    """All phrases of some texts: ``hashes[n - 1][i]`` stands for the ``n`` words from word ``i`` on, in its language.

    Punctuation and line breaks are words of their own, which no phrase holds.
    """

    def __init__(self, texts: list[bytes | None], langs: list[str]):
        self._texts = [((t or b"").translate(_FOLDED) + b"\n").replace(b"\n", b" . ").decode("utf-8", "replace") for t in texts]
        words, self._firsts = word_hashes(self._texts)
        self.langs, lang = np.unique(np.array(langs, dtype=object).astype(str), return_inverse=True)
        #: which text each word is in, and its language
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self._firsts))
        self.lang = lang[self.owner]
        ends = np.flatnonzero(words == _BREAK)
        self._left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
        salts = np.array([xxhash.xxh64_intdigest(name.encode()) for name in self.langs], dtype=np.uint64)
        self.hashes = [mix(words ^ salts[self.lang])]
        for n in range(1, MAX_WORDS):
            shorter = self.hashes[-1]
            self.hashes.append(np.append(mix(shorter[:-n] * _NEXT + words[n:]), shorter[-n:]))

    def starts(self, n: int) -> np.ndarray:
        """Words from which on a piece has at least ``n`` words."""
        return np.flatnonzero(self._left >= n)

    def written(self, starts: np.ndarray, n: int) -> list[str]:
        """The ``n`` words from each of the ascending ``starts`` on, joined by spaces."""
        out, last, words = [], -1, []
        for i, owner in zip(starts.tolist(), self.owner[starts].tolist(), strict=True):
            if owner != last:
                last, first, words = owner, int(self._firsts[owner]), [w for w in self._texts[owner].split(" ") if w]
            out.append(" ".join(words[i - first : i - first + n]))
        return out


class PhraseTable:
    """A set of phrase hashes as bits; may hold a few that were not put in."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has a long column ``hash``; only the finished words of the table reach the driver."""
        self._unused = 64 - TABLE_BITS
        place = hashes.select(F.shiftrightunsigned("hash", self._unused).alias("bit"))
        words = place.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
        self.bits[words["at"].to_numpy()] = words["bits"].to_numpy()

    def with_all(self, other: PhraseTable) -> PhraseTable:
        both = copy(self)
        both.bits = self.bits | other.bits
        return both

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(self._unused)).astype(np.int64)
        return (self.bits[bit >> 6] >> (bit & 63) & 1).astype(bool)


class _Tally:
    """Counts by hash, passed on whenever there are too many to hold."""

    def __init__(self):
        self._keys, self._times, self._size = [], [], 0

    def add(self, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, times = np.unique(hashes, return_counts=True)
        self._keys.append(keys)
        self._times.append(times)
        self._size += len(keys)
        if self._size > HELD_PHRASES:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self._size:
            keys, place = np.unique(np.concatenate(self._keys), return_inverse=True)
            keys, times = keys.view(np.int64), np.bincount(place, np.concatenate(self._times)).astype(np.int64)
            for at in range(0, len(keys), _BATCH_ROWS):
                yield _rows(keys[at : at + _BATCH_ROWS], times[at : at + _BATCH_ROWS])
        self.__init__()


def _rows(hashes, times, langs=None, phrases=None) -> pa.RecordBatch:
    empty = pa.nulls(len(times), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes, pa.int64()), pa.array(times, pa.int64()), empty if langs is None else pa.array(langs, pa.string()),
         empty if phrases is None else pa.array(phrases, pa.string())],
        names=["hash", "times", "lang", "phrase"],
    )


def _count_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every phrase."""
    tally = _Tally()
    for part in slices(batches, _SLICE_ROWS):
        found = Phrases(part.column("text").to_pylist(), part.column("lang").to_pylist())
        for n in range(1, MAX_WORDS + 1):
            yield from tally.add(found.hashes[n - 1][found.starts(n)])
    yield from tally.rest()


def _count_possible(possible: Broadcast, before: Broadcast | None, unnamed: Broadcast | None, names_from: str):
    """Counts of the phrases whose parts are both ``possible``, but were not both in ``before``.

    Words count in the first pass, when there is no ``before``; then, a row for each language
    has its number of words. Phrases held by ``unnamed`` are also written out, once a task,
    where they occur in texts with a true ``names_from``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, named = _Tally(), np.empty(0, dtype=np.uint64)
        for part in slices(batches, _SLICE_ROWS):
            found = Phrases(part.column("text").to_pylist(), part.column("lang").to_pylist())
            if before is None:
                starts = found.starts(1)
                yield from tally.add(found.hashes[0][starts])
                yield _rows([None] * len(found.langs), np.bincount(found.lang[starts], minlength=len(found.langs)), found.langs)
            for n in range(2, MAX_WORDS + 1):
                shorter, starts = found.hashes[n - 2], found.starts(n)
                for table, wanted in ((possible, True), (before, False)):
                    if table is not None and len(starts):
                        both = table.value.holds(shorter[starts]) & table.value.holds(shorter[starts + 1])
                        starts = starts[both == wanted]
                yield from tally.add(found.hashes[n - 1][starts])
            if unnamed is not None:
                writes = part.column(names_from).to_numpy(zero_copy_only=False)[found.owner]
                if len(named) > HELD_PHRASES:
                    named = named[:0]
                for n in range(1, MAX_WORDS + 1):
                    starts = found.starts(n)
                    starts = starts[writes[starts]]
                    starts = starts[unnamed.value.holds(found.hashes[n - 1][starts])]
                    fresh, first = np.unique(found.hashes[n - 1][starts], return_index=True)
                    new = ~np.isin(fresh, named)
                    named = np.concatenate([named, fresh[new]])
                    first = np.sort(starts[first[new]])
                    yield _rows(found.hashes[n - 1][first].view(np.int64), np.zeros(len(first)), found.langs[found.lang[first]], found.written(first, n))
        yield from tally.rest()

    return run


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """Total counts, without those of infrequent phrases; a written phrase and a language have rows of their own."""
    total = counted.groupBy("hash", "lang", "phrase").agg(F.sum("times").alias("times"))
    return total.where((F.col("times") >= least) | F.col("lang").isNotNull())


def frequent_phrases(docs: DataFrame, least: int = 30, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words that occur at least ``least`` times in their language, and the languages.

    The first table has ``lang``, ``phrase`` (lower-case words joined by spaces) and ``f``, the
    second ``lang`` and ``n``, its number of words. A phrase never crosses punctuation or a
    line break. A null language is ``und``; null texts hold no phrases.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    texts = docs.select(
        F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"),
        (F.pmod(F.xxhash64(id_col), F.lit(SAMPLE_SHARE)) == 0).alias("sampled"), F.lit(True).alias("any"),
    )
    possible = PhraseTable(_frequent(texts.where("sampled").mapInArrow(_count_all, _COUNTED), SAMPLE_COUNT))
    before = unnamed = None
    passes = []
    while True:
        # a frequent phrase is probably in the sample too; the next pass writes out the few that are not
        names_from = "sampled" if len(passes) == 1 else "any"
        shipped = [table and spark.sparkContext.broadcast(table) for table in (possible, before, unnamed)]  # tables of fixed size
        passes.append(f"{folder}/pass={len(passes)}")
        _frequent(texts.mapInArrow(_count_possible(*shipped, names_from), _COUNTED), least).write.parquet(passes[-1])
        for table in filter(None, shipped):
            table.destroy()
        counted = spark.read.schema(_COUNTED).parquet(*passes)
        frequent = counted.where("lang is null").select("hash", F.col("times").alias("f"))
        named = counted.where("phrase is not null").select("hash", "lang", "phrase").distinct()
        missing = frequent.join(named, "hash", "left_anti")
        if missing.isEmpty():
            break
        unnamed = PhraseTable(missing)
        before, possible = possible, possible.with_all(unnamed)

    named.join(frequent, "hash").select("lang", "phrase", "f").write.parquet(f"{folder}/phrases")
    langs = counted.where("hash is null").select("lang", F.col("times").alias("n"))
    return spark.read.parquet(f"{folder}/phrases"), langs


def _parts(n: str, shortest: int, longest: str) -> str:
    """SQL for all runs of ``shortest`` to ``longest`` words within ``words``, an array of ``n`` words."""
    return f"""flatten(transform(sequence({shortest}, {longest}),
        size -> transform(sequence(1, {n} - size + 1), at -> array_join(slice(words, at, size), ' '))))"""


def top_collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Candidates have two to four words and occur at least ``least`` times. Cut into a first
    part that occurs ``l`` times and a rest that occurs ``r`` times, a phrase that occurs
    ``a`` times scores ``floor(2000000 * a / (l + r))``; its weakest cut counts, the first of
    equals. A phrase is left out if a longer candidate holds it and occurs at least 80% as
    often. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for the
    first ``top`` by score, then ``a``, then phrase. Repeated rows count each time; other
    columns are ignored, and an empty table gives an empty result.
    """
    phrases, langs = frequent_phrases(docs, least, id_col, text_col, lang_col)
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("f_part"))
    candidates = phrases.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    for name, words in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words) - k)")):
        cuts = cuts.withColumn("part", F.expr(f"array_join({words}, ' ')")).join(part.withColumnRenamed("f_part", name), ["lang", "part"]).drop("part")
    # 20-digit decimals, as the product may pass 64 bits
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut")).select("lang", "phrase", "cut.*")

    held = candidates.where("size(words) > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(_parts("size(words)", 2, "size(words) - 1"))).alias("phrase"))
    longest = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longest, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
    ranked = top_k_per_group(kept.select("lang", "phrase", "a", "l", "r", "score"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top)
    return ranked.join(langs, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return top_collocations(read_table(spark, data_dir, "documents"))
