"""Group texts whose SimHash fingerprints differ in at most two bits, by Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most
two bits, then for one of the segments, taken in a ring, they agree in it and differ in at
most one bit of the next. So each fingerprint gets keys made of one whole segment and of
the places of the codewords near the next one: in the perfect 23-bit Golay code every
segment has one codeword within three bits, and segments one bit apart always share a
codeword within four.

Equal fingerprints are handled once. Those with a common key are compared in blocks, and
a comparison reports what hangs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import slices
from lodestone.operators.components import connected_components

SEED = 42
MAX_DISTANCE = 2
#: Bits of the three segments, from the lowest.
SEGMENTS = (22, 21, 21)
#: Fingerprints with one key that a block holds; more are dealt to blocks that meet in pairs.
BLOCK_FINGERPRINTS = 4096
_HELD_ROWS = 1 << 17
_LENGTH, _CHECKS = 23, 11
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """What remains of 23-bit words divided by the generator: zero for codewords."""
    left = words.copy()
    for bit in range(_LENGTH - 1, _CHECKS - 1, -1):
        left ^= (left >> bit & 1) * (_GENERATOR << (bit - _CHECKS))
    return left


def _near_errors() -> np.ndarray:
    """For each syndrome the changes of up to four bits that lead to a codeword: one or six, others -1."""
    errors = np.full((1 << _CHECKS, 6), -1, dtype=np.int64)
    used = np.zeros(1 << _CHECKS, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(_LENGTH), weight)], dtype=np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _syndromes(patterns).tolist(), strict=True):
            errors[syndrome, used[syndrome]] = pattern
            used[syndrome] += 1
    return errors


_ERRORS = _near_errors()


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Places (0 to 4095) of the codewords near each segment, six columns, -1 where there are fewer."""
    errors = _ERRORS[_syndromes(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> _CHECKS)


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints, and the position of the fingerprint each belongs to."""
    segments, low = [], 0
    for bits in SEGMENTS:
        segments.append((fingerprints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64))
        low += bits
    keys, owners = [], []
    for ring, whole in enumerate(segments):
        near = near_codewords(segments[(ring + 1) % len(segments)])
        owner, column = np.nonzero(near >= 0)
        keys.append((np.int64(ring) << 34) | whole[owner] << 12 | near[owner, column])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprint(text: bytes | None) -> int:
    """SimHash over the three-word shingles of a UTF-8 text, each as often as it occurs."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        prints = np.array([fingerprint(t.as_py()) for t in part.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], names=["doc", "print"])


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 4096):
        prints = part.column(0).to_numpy()
        keys, owners = golay_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], names=["key", "print"])


def groups_in_runs(runs: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)`` that tie together all fingerprints of a run at most two bits apart.

    Rows of a run lie together. Row ``i`` is compared with row ``i + 1``, then ``i + 2`` and
    so on for all runs at once; each row that hangs together with others gets one link.
    """
    group = np.arange(len(prints))
    at, step = np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[runs[at] == runs[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_DISTANCE]
        a, b = group[near], group[near + step]
        while (a != b).any():
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
            a, b = group[near], group[near + step]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return prints[linked], prints[group[linked]]


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal ``run`` in sorted rows; holds whole runs, some at a time."""
    runs, prints = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def links(end: int) -> pa.RecordBatch:
        a, b = groups_in_runs(runs[:end], prints[:end].view(np.uint64))
        pairs = np.unique(np.stack([a.view(np.int64), b.view(np.int64)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    for batch in batches:
        runs = np.concatenate([runs, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if len(runs) > _HELD_ROWS:
            end = int(np.flatnonzero(runs == runs[-1])[0])
            if end:
                yield links(end)
                runs, prints = runs[end:], prints[end:]
    if len(runs):
        yield links(len(runs))


def _links(distinct: DataFrame) -> DataFrame:
    """Links between the distinct fingerprints in column ``print``."""
    keyed = distinct.mapInArrow(_keyed, "key long, print long")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_FINGERPRINTS)
    own = F.pmod(F.xxhash64("print"), blocks)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    dealt = keyed.join(shared, "key").select(F.explode(meets).alias("run"), "print")
    return dealt.repartition("run").sortWithinPartitions("run").mapInArrow(_compared, "a long, b long").distinct()


def link_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most two bits, directly or through others.

    Words are runs of characters other than spaces, tabs and line breaks, with ``A``-``Z``
    folded to lower case. Returns for every row ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id`` (the smallest id of its group). A text of one or two words is one
    shingle; null and blank texts have the fingerprint zero, which links like any other.
    Repeated rows and null ids are kept; a group of null ids only has a null
    ``component_id``. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    texts.mapInArrow(_fingerprints, f"doc {kind}, print long").write.parquet(f"{folder}/prints")
    saved = spark.read.parquet(f"{folder}/prints")
    saved.groupBy("print").agg(F.min("doc").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    _links(distinct.select("print")).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("id", "print")
    grouped = distinct.join(groups, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("print", "component").join(firsts, "component").select("print", "first")
    return saved.join(named, "print").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of documents with nearly the same one."""
    return link_fingerprints(read_table(spark, data_dir, "documents"))
