"""Count a text's byte-pair tokens by merging whole batches of words at once.

Words of a batch lie end to end in one numpy array of symbols. Every step finds
each word's lowest-ranked adjacent pair and merges all its occurrences in all
words together, until no word has a pair left to merge; the symbols that survive
are the tokens. Only distinct words are merged, and recent counts are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table
from lodestone.llm.batches import slices
from lodestone.llm.packing import byte_characters

_BLANKS = re.compile("[ \t\n\r\f\v]+")
#: Words of these characters only are lower-cased and split here, as the vocabulary's own rules would.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]| |[^ a-z0-9ß-öø-ÿ]+")
_NONE = np.int32(2**31 - 1)
#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class PairMerger:
    """Token counts of words under a lower-case ``tokenizers`` JSON vocabulary with word ends.

    The file's own normaliser and pre-tokenizer split words with unusual characters;
    plain Latin words are split here by the same rules, many at a time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self._tokenizer = Tokenizer.from_file(path)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * 2**32 + vocab[b] for a, b in pairs], dtype=np.int64)
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._bytes = byte_characters()
        end = model.get("end_of_word_suffix") or ""
        self._inner, self._last = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
        for letter, byte in self._bytes.items():
            self._inner[byte], self._last[byte] = vocab[letter], vocab[letter + end]
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._counts: dict[str, int] = {}

    def _pieces(self, word: str) -> list[bytes]:
        text = self._tokenizer.normalizer.normalize_str(word)
        return [bytes(map(self._bytes.__getitem__, p)) for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece; ``data`` holds the pieces' bytes end to end, none empty."""
        if not len(sizes):
            return np.empty(0, dtype=np.int64)
        symbols = self._inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self._last[data[ends]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        counts = sizes.astype(np.int64)
        while len(symbols) > 1:
            pair = symbols[:-1] * 2**32 + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
            rank = np.where((self._keys[at] == pair) & (owner[:-1] == owner[1:]), self._order[at], _NONE)
            rank = np.append(rank, _NONE)
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, firsts)
            lengths = np.diff(np.append(firsts, len(owner)))
            places = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NONE))
            # of pairs that overlap, as in "aaa", the first, third, ... merge
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            within = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[within % 2 == 0]
            symbols[places] = self._merged[rank[places]]
            counts -= np.bincount(owner[places], minlength=len(counts))
            stay = np.repeat(lowest != _NONE, lengths)
            stay[places + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def _learn(self, words: Iterable[str]) -> None:
        plain, other = [], []
        for word in words:
            usual = _PLAIN.fullmatch(word) and not ("<" in word and self._special.search(word))
            (plain if usual else other).append(word)
        if plain:
            found = _PLAIN_PIECES.findall(" ".join(plain).lower())
            data = np.frombuffer("\0".join([*found, ""]).encode(), dtype=np.uint8)
            ends = np.flatnonzero(data == 0)
            sizes = np.diff(ends, prepend=-1) - 1
            blank = data[ends - 1] == 32
            owner = np.cumsum(blank)[~blank]
            keep = (data != 0) & (data != 32)
            totals = np.bincount(owner, self.merge(data[keep], sizes[~blank]), minlength=len(plain))
            self._counts.update(zip(plain, totals.astype(np.int64).tolist(), strict=True))
        for word in other:
            pieces = [p for part in self._special.split(word) if part for p in self._pieces(part)]
            sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            merged = self.merge(np.frombuffer(b"".join(pieces), dtype=np.uint8), sizes)
            self._counts[word] = len(self._special.findall(word)) + int(merged.sum())

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; null counts as empty."""
        words = [[w for w in _BLANKS.split(t or "") if w] for t in texts]
        if len(self._counts) > REMEMBERED_WORDS:
            self._counts.clear()
        self._learn(set().union(*words).difference(self._counts))
        return [sum(map(self._counts.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every whole text of ``docs``.

    ``tokenizer`` is a vocabulary file that every executor can read. A null text
    counts as empty (0 bytes, 0 tokens); repeated rows and null ids are kept as
    they are; other columns are ignored. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(tokenizer)
        for part in slices(batches):
            counts = merger.count(part.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())], names=names)

    picked = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col)
    )
    names = [id_col, "n_bytes", "n_tokens"]
    kind = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and lower-case word-vocabulary tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
