"""Pack tokenised documents into fixed-length training sequences by reciprocal classes.

Harmonic packing puts an item longer than ``capacity / (j + 1)`` and at most
``capacity / j`` into class ``j``, whose sequences each take exactly ``j`` items.
Which sequence an item joins therefore depends on its own length alone, so every
task fills its own sequences and no rows are exchanged. Long documents and poorly
fitting ends are first cut to the exact class lengths; only short ends are left whole.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table
from lodestone.llm.batches import slices

#: Texts are tokenised in parts of about this many characters, cut before a blank.
PART_CHARS = 1 << 16
_WORD_THEN_BLANK = re.compile(r"\S(?=\s)")
#: How byte-level vocabularies split text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Ids of the byte-level vocabulary in a ``tokenizers`` JSON file.

    Ids follow merge order in such files, which lets the faster ``tiktoken`` merge
    them with equal results. Special strings inside a text become their own ids.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_characters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._special = set(special)
        self._plain = Tokenizer.from_file(path)
        self._encoding = tiktoken.Encoding(
            base64.b16encode(os.path.basename(path).encode()).decode(), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts whose ids, joined, are those of the whole text."""
        low = 0
        while len(text) - low > PART_CHARS:
            cut = _WORD_THEN_BLANK.search(text, low + PART_CHARS)
            if not cut:
                break
            yield text[low : cut.end()]
            low = cut.end()
        yield text[low:]

    def _part_ids(self, part: str) -> list[int]:
        try:
            return self._encoding.encode(part, allowed_special=self._special)
        except ValueError:  # a run of blanks too long for its pattern search
            return self._plain.encode(part, add_special_tokens=False).ids

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text as little-endian unsigned 32-bit numbers."""
        found = [np.array(self._part_ids(p), dtype="<u4") for p in self.parts(text or "")]
        return found[0] if len(found) == 1 else np.concatenate(found)


def cut_lengths(tokens: int, capacity: int, whole: int) -> list[int]:
    """Lengths of a document's pieces: exact class lengths, then an end of at most ``whole`` tokens.

    >>> cut_lengths(1350, 1024, 128)
    [1024, 256, 70]
    """
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest > whole and rest != capacity // (capacity // rest):
        lengths.append(capacity // (capacity // rest + 1))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


class _Filler:
    """Fills one task's sequences and hands out rows as sequences complete."""

    def __init__(self, task: int, capacity: int):
        self.capacity, self.next_id = capacity, task << 33
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, items: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in items:
            self.rows.append((doc, start, len(ids), total, self.next_id, at, ids.tobytes()))
            at += len(ids)
        self.next_id += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        per_sequence = self.capacity // len(ids)
        items = self.open.setdefault(per_sequence, [])
        items.append((doc, start, ids, total))
        if len(items) == per_sequence:
            self._close(self.open.pop(per_sequence))

    def finish(self) -> None:
        """Join what incomplete classes hold into full sequences and then ones of power-of-two length."""
        items = [item for _, group in sorted(self.open.items()) for item in group]
        self.open, left, items = {}, sum(len(i[2]) for i in items), items[::-1]
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, ids, total = items.pop()
                if len(ids) > room:
                    items.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                taken.append((doc, start, ids, total))
                room -= len(ids)
            self._close(taken)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every token of every document, once, in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``, so a null or empty text is one
    token long. Returns one row per piece: ``id_col``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``tokens`` (little-endian unsigned 32-bit ids). A sequence shorter
    than ``capacity`` needs padding unless its length is a power of two. Null ids and
    repeated rows are packed like any other; other columns are ignored. ``tokenizer``
    is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, filler = ByteTokenizer(tokenizer), _Filler(TaskContext.get().partitionId(), capacity)

        def filled() -> pa.RecordBatch:
            rows, filler.rows = filler.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        kinds = None
        for part in slices(batches, 256):
            kinds = [part.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids, start = np.append(encoder.ids(text), np.array([end_id], dtype="<u4")), 0
                for length in cut_lengths(len(ids), capacity, capacity // 8):
                    filler.add(doc, start, ids[start : start + length], len(ids))
                    start += length
            if filler.rows:
                yield filled()
        filler.finish()
        if filler.rows:
            yield filled()

    picked = docs.select(id_col, text_col)
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    kind = picked.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return picked.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 1024-token sequences, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents"), path))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
