"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``length`` bytes picks an anchor: the short substring in it with the
smallest hash. Equal strings pick equal anchors, so only strings around anchors that
several documents hold can repeat, and all holders of a string meet in the task that
owns its anchor. That task builds a run-compressed Burrows-Wheeler index of the texts
around its anchors, streams matching statistics of them through it, and reports the
first document that holds each string. Documents are saved in chunks and never travel.

At the edges of a passage that very many documents share, an anchor has a different text
in each of them. The strings around such an anchor are dealt one by one, by their own
hash, so that many tasks share it; equal strings still meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import give_back_memory
from lodestone.llm.chunks import gather_answers, pack, read_chunk, save_chunks, split_by_range, tasks_for, unpack
from lodestone.llm.run_index import RunIndex
from lodestone.llm.words import mix

ANCHOR_BYTES = 24
#: Bytes hashed at a time, few enough that the arrays of one step stay in a processor's cache.
SLAB_BYTES = 1 << 16
#: Different texts around an anchor, beyond one in each chunk, from which its strings are dealt one by one.
CROWDED = 5_000
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width``-byte window, built from windows of powers of two."""
    total, done, size, block = None, 0, 1, _LETTERS[data]
    while size <= width:
        if width & size:
            part = block[done : done + len(data) - width + 1]
            total = part if total is None else total * np.uint64(pow(_BASE, size, 2**64)) + part
            done += size
        if 2 * size <= width:
            block = block[:-size] * np.uint64(pow(_BASE, size, 2**64)) + block[size:]
        size *= 2
    return mix(total)


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


class ChunkText:
    """The UTF-8 bytes of a chunk's texts, joined, with where each ends and the id of its row.

    The ids and texts are the last two columns of the chunk.
    """

    def __init__(self, table: pa.Table):
        docs, column = table.columns[-2:]
        texts = [(t or "").encode("utf-8", "replace") for t in column.to_pylist()]
        self.data = b"".join(texts)
        self.sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.ends = np.cumsum(self.sizes)
        #: rows without an id come after all others
        self.docs = docs.combine_chunks().fill_null(_LAST).to_numpy()

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The rows whose texts hold the bytes at ``places``."""
        return np.searchsorted(self.ends, places, "right")


class AnchoredRuns:
    """Runs of neighbouring strings of a chunk that share an anchor, in order of anchor."""

    def __init__(self, text: ChunkText, length: int):
        self.text, self.length = text, length
        data = np.frombuffer(text.data, dtype=np.uint8)
        found = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))]
        mask = np.uint64((1 << 21) - 1)
        for low in range(0, max(0, len(data) - length + 1), SLAB_BYTES):
            hashes = _window_hashes(data[low : low + SLAB_BYTES + length - 1], ANCHOR_BYTES)
            marked = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
            anchors = (_sliding_smallest(marked, length - ANCHOR_BYTES + 1) & mask).astype(np.int64)
            # a string that begins less than its length before the end of a text is none
            ends = text.ends[np.searchsorted(text.ends, low, "right") : np.searchsorted(text.ends, low + len(anchors) + length)] - low
            cut = np.unique((ends[:, None] - np.arange(1, length)).ravel())
            anchors[cut[(cut >= 0) & (cut < len(anchors))]] = -1
            first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            last = np.append(first[1:], len(anchors)) - 1
            whole = anchors[first] >= 0
            first, last = first[whole], last[whole]
            edges = hashes[first] * np.uint64(_BASE) + hashes[last + length - ANCHOR_BYTES]
            found.append((hashes[anchors[first]], first + low, last + low, edges))
        keys, firsts, lasts, edges = (np.concatenate(c) for c in zip(*found, strict=True))
        keys = mix(keys)  # anchors have small hashes, and key ranges must fill evenly
        order = np.argsort(keys)
        self.keys, self.firsts, self.lasts = keys[order], firsts[order], lasts[order]
        #: a hash of both ends of each run's text, to estimate how many differ
        self.edges = edges[order]
        self.starts = np.flatnonzero(np.append(True, self.keys[1:] != self.keys[:-1]))[: len(keys)]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors in order, and 1 for each that one document holds, else 1 more than its different texts."""
        if not len(self.keys):
            return self.keys, np.empty(0, dtype=np.uint32)
        owner = self.text.owners(self.firsts)
        several = np.minimum.reduceat(owner, self.starts) != np.maximum.reduceat(owner, self.starts)
        anchor = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.keys))))
        runs = np.flatnonzero(several[anchor])
        order = np.lexsort((self.edges[runs], anchor[runs]))
        anchor, edges = anchor[runs][order], self.edges[runs][order]
        fresh = np.append(True, (np.diff(anchor) != 0) | (edges[1:] != edges[:-1]))[: len(runs)]
        return self.keys[self.starts], (1 + np.bincount(anchor[fresh], minlength=len(self.starts))).astype(np.uint32)

    def passages(self, shared: np.ndarray) -> tuple[list[bytes], np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
        """The chunk's distinct texts around anchors that are ``shared`` (1) or crowded (2; 0 for others).

        Those around shared anchors come first, in order of anchor, then the single strings
        around crowded ones, in order of their hash. Returns the texts, the anchor or hash of
        each, how many come first, and the least id of each one's documents; then, for every
        place of such a text, where it starts and the number of its text.
        """
        kind = np.repeat(shared, np.diff(np.append(self.starts, len(self.keys))))
        runs, crowded = np.flatnonzero(kind == 1), np.flatnonzero(kind == 2)
        strings = self.lasts[crowded] - self.firsts[crowded] + 1
        step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        single = np.repeat(self.firsts[crowded], strings) + step
        firsts, stops = np.append(self.firsts[runs], single), np.append(self.lasts[runs], single) + self.length
        numbers: dict[bytes, int] = {}
        number = np.array(
            [numbers.setdefault(self.text.data[a:b], len(numbers)) for a, b in zip(firsts.tolist(), stops.tolist(), strict=True)], dtype=np.int64
        )
        keys, docs = np.zeros(len(numbers), dtype=np.uint64), np.full(len(numbers), _LAST)
        keys[number[: len(runs)]] = self.keys[runs]
        np.minimum.at(docs, number, self.text.docs[self.text.owners(firsts)])
        texts, whole = list(numbers), int(number[: len(runs)].max(initial=-1)) + 1
        if whole < len(texts):
            letters = np.frombuffer(b"".join(texts[whole:]), dtype=np.uint8)
            keys[whole:] = _window_hashes(letters, self.length)[:: self.length]
            order = np.append(np.arange(whole), whole + np.argsort(keys[whole:]))
            texts, keys, docs, number = [texts[i] for i in order.tolist()], keys[order], docs[order], np.argsort(order)[number]
        return texts, keys, whole, docs, firsts, number


def _anchor_questions(chunks: DataFrame, ranges: int, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                keys, holders = AnchoredRuns(ChunkText(read_chunk(path)), length).anchors()
                cuts = split_by_range(keys, ranges)
                pieces = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * ranges), pa.array(range(ranges), pa.int32()),
                     pa.array([pack(keys[a:b], 6) for a, b in pieces]), pa.array([pack(holders[a:b]) for a, b in pieces])],
                    names=["chunk", "part", "keys", "holders"],
                )

    return chunks.mapInArrow(run, "chunk string, part int, keys binary, holders binary")


def _anchor_answers(crowded: int):
    def run(key: tuple, asked: pa.Table) -> pa.Table:
        """For each chunk, which of its anchors in one key range several documents hold (1), and which are crowded (2)."""
        keys = [unpack(k, np.uint64, 6) for k in asked["keys"].to_pylist()]
        holders = np.concatenate([unpack(h, np.uint32) for h in asked["holders"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        several = (np.bincount(place, np.minimum(holders, 2), minlength=len(distinct)) > 1).astype(np.uint8)
        several[np.bincount(place, np.maximum(holders, 2) - 2, minlength=len(distinct)) > crowded] = 2
        bits = np.split(several[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": asked["chunk"], "part": asked["part"], "several": pa.array([pack(b) for b in bits])})

    return run


def _passage_questions(answered: DataFrame, ranges: int, length: int) -> DataFrame:
    """The texts around shared anchors by range of anchors, and a row per chunk (part below 0) with where they occur.

    Parts from ``ranges`` on hold the single strings around crowded anchors, by range of their hash.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                several = [unpack(p["several"], np.uint8) for p in sorted(parts, key=lambda p: p["part"])]
                texts, keys, whole, docs, firsts, number = AnchoredRuns(ChunkText(read_chunk(path)), length).passages(np.concatenate(several))
                sizes = np.fromiter(map(len, texts), dtype=np.uint8, count=len(texts))
                cuts = [*split_by_range(keys[:whole], ranges)[:-1].tolist(), *(whole + split_by_range(keys[whole:], ranges)).tolist()]
                rows = [(path, -1 - (zlib.crc32(path.encode()) >> 1), None, pack(sizes), None, pack(firsts), pack(number))] + [
                    (path, part, pack(np.frombuffer(b"".join(texts[a:b]), dtype=np.uint8)), pack(sizes[a:b]), pack(docs[a:b]), None, None)
                    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
                ]
                kinds = [pa.string(), pa.int32(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["chunk", "part", "texts", "sizes", "docs", "firsts", "numbers"],
                )

    return answered.mapInArrow(run, "chunk string, part int, texts binary, sizes binary, docs binary, firsts binary, numbers binary")


def _passage_answers(ranges: int, length: int):
    """Answers of one part: ``first`` for passages, and what a chunk keeps for itself as it came.

    A chunk's own rows travel along, so that the passages need not be saved before they are shuffled.
    """

    def run(key: tuple, asked: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return asked.select(["chunk", "part", "sizes", "firsts", "numbers"]).append_column("first", pa.nulls(len(asked), pa.binary()))
        answers = answer(key[0].as_py(), asked)
        none = pa.nulls(len(asked), pa.binary())
        return pa.table({"chunk": asked["chunk"], "part": asked["part"], "sizes": none, "firsts": none, "numbers": none, "first": pa.array(answers, pa.binary())})

    def answer(part: int, asked: pa.Table) -> list[bytes]:
        """The first document to hold each string of the passages around one range of anchors, for each chunk."""
        least: dict[bytes, int] = {}
        held = []
        for texts, sizes, docs in zip(*(asked[c].to_pylist() for c in ("texts", "sizes", "docs")), strict=True):
            data, ends = unpack(texts, np.uint8).tobytes(), np.cumsum(unpack(sizes, np.uint8).astype(np.int64)).tolist()
            held.append([data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])
            for text, doc in zip(held[-1], unpack(docs, np.int64).tolist(), strict=True):
                least[text] = min(doc, least.get(text, doc))
        if part >= ranges:  # single strings, which only equal ones can hold
            return [pack(np.array([least[t] for t in chunk], dtype=np.int64)) for chunk in held]
        texts = list(least)
        index = RunIndex(texts, np.array(list(least.values()), dtype=np.int64), length)
        first = {}
        for low in range(0, len(texts), 50_000):
            first.update(zip(texts[low : low + 50_000], index.least_holders(texts[low : low + 50_000]), strict=True))
        return [pack(np.concatenate([first[t] for t in chunk])) for chunk in held]

    return run


def _removed_spans(text: ChunkText, length: int, sizes: np.ndarray, firsts: np.ndarray, number: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Start and end, in the chunk's bytes, of every maximal run to remove.

    ``sizes`` are those of the chunk's passages, ``holders`` the first document to hold
    each string of them, and passage ``number`` occurs at each of ``firsts``.
    """
    strings = sizes.astype(np.int64) - length + 1
    change = np.zeros(len(text.data) + 1, dtype=np.int32)
    begins, docs = (np.cumsum(strings) - strings)[number], text.docs[text.owners(firsts)]
    for step in range(int(strings.max(initial=0))):
        runs = np.flatnonzero(strings[number] > step)
        later = firsts[runs[holders[begins[runs] + step] < docs[runs]]] + step
        # a string starts at one place only, so no place occurs twice here
        change[later] += 1
        change[later + length] -= 1
    covered = np.cumsum(change)[:-1] > 0
    edges = covered.astype(np.int8)
    begins = edges.copy()
    begins[1:] -= edges[:-1]
    heads = np.zeros(len(covered), dtype=bool)
    heads[np.concatenate([[0], text.ends[:-1]])[text.sizes > 0]] = True
    begin = np.flatnonzero((begins == 1) | (covered & heads))
    tails = np.roll(heads, -1)
    end = np.flatnonzero(covered & (tails | ~np.append(covered[1:], False))) + 1
    return np.stack([begin, end], axis=1)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without bytes covered by a ``length``-byte string that a document with a smaller id holds.

    Adds ``removed`` (the spans taken out, as byte offsets in the whole text) and ``kept``
    (the remaining bytes joined; they may cut through a character) to all columns, in
    place of columns of those names. Matches never cross documents. A null text is empty.
    Rows with a null id come last; rows with equal ids do not count as earlier than each
    other, so repeated rows stay as they are. ``length`` must be 32 to 100.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated passages")
    columns = [f for f in docs.schema.fields if f.name not in ("removed", "kept")]
    own = "_" * (1 + max((len(c) for c in docs.columns), default=0))  # longer than any other name
    saved = docs.select(*(F.col(f"`{f.name}`") for f in columns), F.col(id_col).cast("long").alias(f"{own}doc"), F.col(text_col).alias(f"{own}text"))
    chunks = save_chunks(saved, folder)
    tasks = tasks_for(chunks)

    _anchor_questions(chunks.repartition(tasks), 2 * tasks, length).groupBy("part").applyInArrow(
        _anchor_answers(CROWDED), "chunk string, part int, several binary"
    ).write.parquet(f"{folder}/anchors")
    anchors = gather_answers(spark.read.parquet(f"{folder}/anchors"), tasks, "several")
    # an index takes far more memory than its text, so ranges are small, and their number follows the input
    _passage_questions(anchors, 8 * tasks, length).groupBy("part").applyInArrow(
        _passage_answers(8 * tasks, length), "chunk string, part int, sizes binary, firsts binary, numbers binary, first binary"
    ).write.parquet(f"{folder}/first")
    passages = spark.read.parquet(f"{folder}/first")
    first = gather_answers(passages.where("part >= 0"), tasks, "first").withColumnRenamed("answers", "first")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, sizes, firsts, number, answers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table = read_chunk(path)
                text = ChunkText(table)
                found = [unpack(a["first"], np.int64) for a in sorted(answers or [], key=lambda a: a["part"])]
                holders = np.concatenate([np.empty(0, dtype=np.int64), *found])
                spans = _removed_spans(text, length, unpack(sizes, np.uint8), unpack(firsts, np.int64), unpack(number, np.int64), holders)
                cuts = np.searchsorted(spans[:, 0], np.concatenate([[0], text.ends])) if len(spans) else np.zeros(len(text.ends) + 1, dtype=int)
                removed, kept = [], []
                for start, end, a, b in zip((text.ends - text.sizes).tolist(), text.ends.tolist(), cuts[:-1], cuts[1:], strict=True):
                    own = spans[a:b].tolist()
                    removed.append([{"start": x - start, "end": y - start} for x, y in own])
                    edges = [start, *(e for span in own for e in span), end]
                    kept.append(b"".join(text.data[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                out = table.select(range(table.num_columns - 2))
                out = out.append_column("removed", pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
                yield from out.append_column("kept", pa.array(kept, pa.binary())).combine_chunks().to_batches()
        give_back_memory()

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*columns, T.StructField("removed", span), T.StructField("kept", T.BinaryType())])
    places = passages.where("part < 0").select("chunk", "sizes", "firsts", "numbers").repartition(tasks, "chunk")
    return places.join(first, "chunk", "left").select("chunk", "sizes", "firsts", "numbers", "first").mapInArrow(cut, schema)


@F.pandas_udf(T.StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Kept bytes as text, without characters that a removed passage cut through."""
    return kept.map(lambda b: None if b is None else b.decode("utf-8", "ignore"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
