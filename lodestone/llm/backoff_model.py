"""Score texts with a smoothed three-word model walked as a weighted backoff automaton.

A state is the longest part of the last two words that occurs in the training texts:
a pair, a word, or nothing (the root). An arc for every sequence seen there leads on
with its smoothed log-probability. For any other word a failure arc costs the state's
backoff weight and drops the oldest word; the root knows every word. A text's score is
the sum along its one path from left to right.

The model grows with the corpus and is never held in one place. Documents are saved
in chunks; each chunk asks for the counts of just its own word sequences, which tasks
that own a range of keys add up over all chunks and send back. That gives every chunk
the part of the automaton that its texts can visit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import give_back_memory
from lodestone.llm.chunks import gather_answers, pack, read_chunk, save_chunks, split_by_range, tasks_for, unpack
from lodestone.llm.words import mix, word_hashes

#: Keys that stand for the end of a text and for its start, which only begins sequences.
END, START = np.uint64(1), np.uint64(2)
_NEXT = np.uint64(0xD6E8FEB86659FD93)
#: Low bits that the keys of pairs and triples lose, so that sorted keys pack tightly.
_DROPPED = np.uint64(12)
#: Weight of the shorter context, in occurrences, against what was seen after the longer one.
PRIOR = 2.0
#: Chunks whose distinct sequences, put together, fill one range of keys.
CHUNKS_PER_RANGE = 2
#: Tokens that are walked one after the other; longer texts are walked in several places at once.
SECTION_TOKENS = 256


class ChunkTokens:
    """The tokens of a chunk's texts (each text's words, then one end), and the sequences they end."""

    def __init__(self, texts: list[str | None]):
        hashes, offsets = word_hashes(texts)
        self.offsets = offsets + np.arange(len(offsets))
        self.firsts = self.offsets[:-1]
        self.words = np.full(len(hashes) + len(texts), END, dtype=np.uint64)
        inner = np.ones(len(self.words), dtype=bool)
        inner[self.offsets[1:] - 1] = False
        self.words[inner] = hashes
        before = np.append(START, self.words[:-1])
        before[self.firsts] = START
        pairs = mix(before * _NEXT + self.words)
        self.pairs = pairs >> _DROPPED
        later = np.ones(len(self.words), dtype=bool)
        later[self.firsts] = False
        #: Places of the tokens that end a sequence of three; a text's first token does not.
        self.thirds = np.flatnonzero(later)
        self.triples = mix(pairs[self.thirds - 1] * _NEXT + self.words[self.thirds]) >> _DROPPED

    def sequences(self) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Keys of all words, pairs and triples, the places where they end, and the bits of a key."""
        everywhere, bits = np.arange(len(self.words)), 64 - int(_DROPPED)
        return [(self.words, everywhere, 64), (self.pairs, everywhere, bits), (self.triples, self.thirds, bits)]


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which are small where keys are many."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _questions(chunks: DataFrame, ranges: int) -> DataFrame:
    """Every chunk's distinct words, pairs and triples with their training counts, cut by key range."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                table = read_chunk(path)
                tokens = ChunkTokens(table["text"].to_pylist())
                trains = np.repeat(table["trains"].to_numpy(), np.diff(tokens.offsets))
                keys, counts = [], []
                for found, places, bits in tokens.sequences():
                    distinct, number = np.unique(found, return_inverse=True)
                    times = np.bincount(number, trains[places], minlength=len(distinct)).astype(np.uint32)
                    cuts = split_by_range(distinct << np.uint64(64 - bits), ranges)
                    keys.append([_pack_keys(distinct[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
                    counts.append([pack(times[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * ranges), pa.array(range(ranges), pa.int32()), *(pa.array(list(map(list, zip(*c, strict=True)))) for c in (keys, counts))],
                    names=["chunk", "part", "keys", "counts"],
                )
        give_back_memory()

    return chunks.mapInArrow(run, "chunk string, part int, keys array<binary>, counts array<binary>")


def _answer(key: tuple, asked: pa.Table) -> pa.Table:
    """Sum one key range over all chunks; each chunk's row returns with totals in place of its counts."""
    rows, answers, summary = len(asked), [], (0, 0)
    all_keys, all_counts = asked["keys"].to_pylist(), asked["counts"].to_pylist()
    for order in range(3):
        keys = [_unpack_keys(k[order]) for k in all_keys]
        distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpack(c[order], np.uint32) for c in all_counts])
        total = np.bincount(number, counts, minlength=len(distinct)).astype(np.uint64)
        answers.append([pack(t) for t in np.split(total[number], np.cumsum([len(k) for k in keys])[:-1])])
        if order == 0:
            summary = int(total.sum()), int((total > 0).sum())
    first = np.arange(rows) == 0
    return pa.table({
        "chunk": asked["chunk"], "part": asked["part"], "totals": pa.array(list(map(list, zip(*answers, strict=True)))),
        "tokens": np.where(first, summary[0], 0), "types": np.where(first, summary[1], 0),
    })


class BackoffAutomaton:
    """The states and arcs that one chunk's texts can visit.

    After a context ``h`` seen ``c(h)`` times a word has the probability
    ``(c(h, word) + PRIOR * p(word after the shorter context)) / (c(h) + PRIOR)``, so the
    failure arc of ``h`` weighs ``PRIOR / (c(h) + PRIOR)``. The root gives
    ``(c(word) + 1) / (N + V + 1)``, which leaves room for one unknown word.

    States are numbered: the root, the start of a text, then the chunk's words and pairs.
    """

    def __init__(self, tokens: ChunkTokens, totals: list[np.ndarray], train_tokens: int, types: int):
        _, self.word = np.unique(tokens.words, return_inverse=True)
        _, pair_at, pair = np.unique(tokens.pairs, return_index=True, return_inverse=True)
        _, triple_at = np.unique(tokens.triples, return_index=True)
        words, pairs, triples = (t.astype(np.float64) for t in totals)
        self.counts, self._words = words, len(words)
        self.root = (words + 1) / (train_tokens + types + 1)
        texts = words[self.word[tokens.offsets[1] - 1]]  # every text has one end

        before = np.append(0, self.word[:-1] + 2)
        before[tokens.firsts] = 1
        seen = np.concatenate([[0, texts], words, pairs])
        self._weight = PRIOR / (seen + PRIOR)
        self._weight[0] = 1
        last = self.word[pair_at]
        known = np.where(words > 0, np.arange(len(words)) + 2, 0)
        self._shorter = np.concatenate([[0, 0], np.zeros(len(words), dtype=np.int64), known[last]])
        self._after_root = known

        source = before[pair_at]
        chance = (pairs + PRIOR * self.root[last]) / (seen[source] + PRIOR)
        place = tokens.thirds[triple_at]
        longer, target = pair[place - 1], pair[place]
        third = (triples + PRIOR * chance[target]) / (pairs[longer] + PRIOR)
        first_pair = len(words) + 2
        arcs = np.concatenate([source * self._words + last, (longer + first_pair) * self._words + self.word[place]])
        chances, targets = np.concatenate([chance, third]), np.concatenate([np.arange(len(pairs)), target]) + first_pair
        trained = np.flatnonzero(np.concatenate([pairs, triples]) > 0)
        trained = trained[np.argsort(arcs[trained])]
        self._arcs = np.append(arcs[trained], np.iinfo(np.int64).max)
        self._chances, self._targets = chances[trained], targets[trained]

    def follow(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each of several walks; returns their new states and the words' probabilities."""
        state, chance = state.copy(), np.ones(len(state))
        waiting = np.arange(len(state))
        for _ in range(2):  # a pair fails to its last word, a word to the root
            wanted = state[waiting] * self._words + word[waiting]
            arc = np.searchsorted(self._arcs, wanted)
            found = self._arcs[arc] == wanted
            moved, arc = waiting[found], arc[found]
            chance[moved] *= self._chances[arc]
            state[moved] = self._targets[arc]
            waiting = waiting[~found]
            chance[waiting] *= self._weight[state[waiting]]
            state[waiting] = self._shorter[state[waiting]]
        chance[waiting] *= self.root[word[waiting]]
        state[waiting] = self._after_root[word[waiting]]
        return state, chance

    def walk(self, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, whose tokens lie between two ``offsets``.

        Walks run side by side, one for each section of a text. A section first reads
        the two words before it, which lead to the state that the text has there.
        """
        sections = -(-np.diff(offsets) // SECTION_TOKENS)
        number = np.arange(sections.sum()) - np.repeat(np.cumsum(sections) - sections, sections)
        start = np.repeat(offsets[:-1], sections) + number * SECTION_TOKENS
        length = np.minimum(np.repeat(offsets[1:], sections) - start, SECTION_TOKENS)
        order = np.argsort(-length, kind="stable")
        start, length, state = start[order], length[order], (number[order] == 0).astype(np.int64)
        inner = np.flatnonzero(state == 0)
        for back in (2, 1):
            state[inner], _ = self.follow(state[inner], self.word[start[inner] - back])
        chances = np.empty(len(self.word))
        for step in range(int(length[0])):
            going = int(np.searchsorted(-length, -step, "left"))
            at = start[:going] + step
            state, chances[at] = self.follow(state[:going], self.word[at])
        return np.add.reduceat(np.log10(chances), offsets[:-1])


def score_texts(docs: DataFrame, trains: str = "true", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts picked by ``trains``.

    ``trains`` is an SQL condition; null counts as false. Returns ``id_col``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words only, plus-one smoothing) and ``score``. A null or empty
    text is its end alone. Repeated rows and null ids are scored and counted like any
    other. Without training texts every token is unknown. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language model")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(trains), F.lit(False)).alias("trains"))
    kind = picked.schema[0].dataType.simpleString()
    chunks = save_chunks(picked, folder)
    tasks, ranges = tasks_for(chunks), chunks.count() // CHUNKS_PER_RANGE + 1
    _questions(chunks.repartition(tasks), ranges).groupBy("part").applyInArrow(
        _answer, "chunk string, part int, totals array<binary>, tokens long, types long"
    ).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    train_tokens, types = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types"))).first()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                table = read_chunk(path)
                tokens = ChunkTokens(table["text"].to_pylist())
                parts = sorted(parts, key=lambda p: p["part"])
                totals = [np.concatenate([unpack(p["totals"][order], np.uint64) for p in parts]) for order in range(3)]
                model = BackoffAutomaton(tokens, totals, train_tokens, types)
                known = np.add.reduceat((model.counts > 0).astype(np.int64)[model.word], tokens.firsts)
                base = np.add.reduceat(np.log10(model.root)[model.word], tokens.firsts)
                yield pa.RecordBatch.from_arrays(
                    [table["id"].combine_chunks(), table["trains"].combine_chunks(), *map(pa.array, (np.diff(tokens.offsets), known)),
                     pa.array(np.full(len(known), train_tokens)), pa.array(base), pa.array(model.walk(tokens.offsets))],
                    names=["id", "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )
        give_back_memory()

    scored = gather_answers(answers, tasks, "totals").mapInArrow(
        run, f"id {kind}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability; a seventh of the documents never train the model."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    scored = score_texts(read_table(spark, data_dir, "documents"), f"not ({held_out})")
    return scored.select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
