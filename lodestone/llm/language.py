"""Tell a text's language with a string kernel and ridge regression.

Two texts are alike by the share of byte n-grams of one to four bytes that both
hold (the presence form of the blended spectrum kernel, scaled by set sizes). A
few hundred landmark texts stand in for all training texts (the Nyström method):
a text is described by its kernel values with the landmarks, and one ridge
regression per language against the rest turns those into scores. Scoring a batch
is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table
from lodestone.llm.batches import slices

#: n-grams are hashed into this many slots.
SLOTS = 1 << 14
LONGEST = 4
#: Labelled texts that the model is fitted on, and how many of them are landmarks.
TRAINING_ROWS, LANDMARKS = 3000, 192
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
_TO_BLANK = str.maketrans(_OTHER, " " * len(_OTHER))


def n_gram_sets(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: which n-gram slots its letters fill, scaled to unit length."""
    out = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer(f" {' '.join((text or '').lower().translate(_TO_BLANK).split())} ".encode("utf-8", "replace"), dtype=np.uint8)
        code = np.zeros(len(data), dtype=np.uint32)
        for n in range(1, min(LONGEST, len(data)) + 1):
            code = code[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
            row[(code * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
        row /= np.sqrt(max(1.0, row.sum()))
    return out


class LanguageModel:
    """Landmarks and regression weights; small enough to ship with every task."""

    def __init__(self, texts: np.ndarray, languages: Sequence[str], landmarks: int = LANDMARKS, ridge: float = 1e-3):
        self.languages = sorted(set(languages))
        labels = np.array([self.languages.index(x) for x in languages], dtype=int)
        # landmarks are dealt to languages in turn, so rare ones have some
        turn = np.empty(len(labels), dtype=int)
        for k in range(len(self.languages)):
            turn[labels == k] = np.arange((labels == k).sum())
        self.landmarks = texts[np.lexsort((labels, turn))[:landmarks]]
        kernel = (texts @ self.landmarks.T).astype(np.float64)
        among = (self.landmarks @ self.landmarks.T).astype(np.float64)
        wanted = np.eye(len(self.languages))[labels]
        square = kernel.T @ kernel + ridge * len(labels) * among + 1e-8 * len(labels) * np.eye(len(among))
        self.weights = np.linalg.solve(square, kernel.T @ wanted).astype(np.float32)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        scores = (n_gram_sets(texts) @ self.landmarks.T) @ self.weights
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model fitted on at most ``rows`` labelled texts, drawn by a hash of the row.

    Languages share the rows evenly, and one with fewer texts than its share gives them
    all, so a rare language is learnt too. Rows without text or language are left out;
    without any, there is no model. Texts become fixed-size n-gram sets on the executors,
    so what reaches the driver is bounded.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(id_col, text_col).alias("draw"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(rows).collect()
    if not counts:
        return None
    quotas, left = {}, rows
    for done, r in enumerate(reversed(counts)):
        quotas[r.lang] = min(r.n, left // (len(counts) - done))
        left -= quotas[r.lang]
    # somewhat more than each quota, as hashes do not fall evenly
    shares = [(r.lang, (quotas[r.lang] + 4 * quotas[r.lang] ** 0.5 + 8) / r.n) for r in counts]
    share = F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, share double"))  # at most ``rows`` rows

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            bits = [np.packbits(r > 0).tobytes() for r in n_gram_sets(part.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(bits, pa.binary())], names=["draw", "lang", "bits"])

    picked = usable.join(share, "lang").where(F.pmod("draw", F.lit(1 << 32)) < F.col("share") * (1 << 32))
    drawn = picked.select("draw", "lang", "text").mapInArrow(sets, "draw long, lang string, bits binary")
    found = []
    for r in sorted(drawn.limit(14 * rows).collect(), key=lambda r: (r.draw % (1 << 32), r.draw, r.lang, bytes(r.bits))):
        if quotas[r.lang]:
            quotas[r.lang] -= 1
            found.append(r)
    if not found:
        return None
    texts = np.unpackbits(np.frombuffer(b"".join(bytes(r.bits) for r in found), dtype=np.uint8)).reshape(len(found), -1).astype(np.float32)
    return LanguageModel(texts / np.sqrt(np.maximum(1, texts.sum(axis=1, keepdims=True))), [r.lang for r in found])


def predict_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when
    there is no model. Repeated rows and null ids are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(model)  # landmarks and weights only: about 13 MB at most

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            languages, scores = shipped.value.predict(part.column(1).to_pylist())
            known = part.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x if k else "und" for x, k in zip(languages, known, strict=True)]), pa.array(np.where(known, scores, 0.0))],
                names=[id_col, "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    picked = docs.select(F.col(id_col), F.col(text_col), lettered.alias("_lettered"))
    return picked.mapInArrow(run, f"`{id_col}` {picked.schema[0].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them never train the model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = predict_language(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
