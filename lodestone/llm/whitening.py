"""Whiten vectors with exact covariances counted from bit planes.

Components are scaled to whole numbers. A block of rows is turned into bit planes: for
every dimension and bit, one bit a row, 64 rows to a word. The sum of products of two
dimensions is then a sum of AND-popcounts of their planes, weighted by powers of two, so
partial sums are whole numbers that add up the same way in any order. They are centred
as whole numbers too, and only then divided for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.context import read_table, work_dir
from lodestone.llm.batches import slices

SCALE, SHIFT = 1024, 100_000
#: Rows in a block; with scaled components below 2**45, sums within a block fit 64 bits.
BLOCK_ROWS = 1 << 14
_LARGEST = float(1 << 45)
_EXACT = pa.decimal128(38, 0)


def scaled(values: np.ndarray) -> np.ndarray:
    """``floor(1024 * value) + 100000``; values beyond about 3.4e10 count as that."""
    return np.clip(np.floor(SCALE * values), -_LARGEST, _LARGEST - 1).astype(np.int64) + SHIFT


def products_from_bit_planes(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of every two columns, as Python integers."""
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = x - low
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, width), dtype=np.int64)
    padded[:rows] = shifted
    planes = np.stack([np.ascontiguousarray(np.packbits((padded >> b & 1).astype(np.uint8), axis=0).T).view(np.uint64) for b in range(bits)])
    weights = 1 << np.arange(bits, dtype=np.int64)
    total = np.zeros((width, width), dtype=object)
    for b in range(bits):
        for d in range(width):
            common = np.bitwise_count(planes & planes[b, d]).sum(axis=2, dtype=np.int64)
            total[d] += (weights @ common).astype(object) << b
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _by_width(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and scaled rows of the vectors of each length; empty vectors are left out."""
    lengths = column.value_lengths().to_numpy()
    for width in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == width)
        yield at, scaled(column.take(pa.array(at)).flatten().to_numpy().reshape(-1, width))


def _partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's row counts (``i`` = ``j`` = -1), sums (``j`` = -1) and sums of products."""
    held: dict[int, list] = {}
    for part in slices(batches, BLOCK_ROWS):
        for at, x in _by_width(part.column("v")):
            sums = held.setdefault(x.shape[1], [0, 0, 0])
            sums[0] += len(at)
            sums[1] = sums[1] + x.sum(axis=0).astype(object)
            sums[2] = sums[2] + products_from_bit_planes(x)
    for width, (count, sums, products) in held.items():
        i, j = np.triu_indices(width)
        totals = [count, *sums, *products[i, j]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(totals), width, dtype=np.int32)), pa.array(np.concatenate([[-1], np.arange(width), i]), pa.int32()),
             pa.array(np.concatenate([np.full(width + 1, -1), j]), pa.int32()), pa.array([Decimal(int(t)) for t in totals], _EXACT)],
            names=["width", "i", "j", "total"],
        )


@dataclass
class Whitening:
    """What turns the vectors of one length into uncorrelated components of variance one."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float | None]

    @classmethod
    def fit(cls, count: int, sums: list[int], products: dict[tuple[int, int], int], components: int) -> Whitening:
        width = len(sums)
        covariance = np.zeros((width, width))
        for (i, j), total in products.items():
            covariance[i, j] = covariance[j, i] = (count * total - sums[i] * sums[j]) / count**2
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        vectors = vectors * np.where(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0) < 0, -1.0, 1.0)
        trace = np.trace(covariance)
        # below this, a variance is nothing but rounding
        values = np.where(values > trace * width * np.finfo(float).eps, values, 0.0)
        return cls(count, np.array(sums, dtype=object), vectors, values, [float(v / trace) if trace else None for v in values])

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exactly: 64-bit where that fits, Python integers otherwise."""
        largest = self.count * int(np.abs(x).max(initial=0)) + max(abs(s) for s in self.sums)
        return self.count * x - self.sums.astype(np.int64) if largest < 1 << 62 else self.count * x.astype(object) - self.sums

    def squares(self, deviations: np.ndarray) -> pa.Array:
        """Sums of squares of each row; null beyond 38 digits."""
        if len(self.sums) * int(np.abs(deviations).max(initial=0)) ** 2 < 1 << 63:
            return pa.array((deviations.astype(np.int64) ** 2).sum(axis=1)).cast(_EXACT)
        exact = (deviations.astype(object) ** 2).sum(axis=1)
        return pa.array([Decimal(int(s)) if s < 10**38 else None for s in exact], _EXACT)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Whitened components; NaN for a component without variance."""
        centred = (deviations / self.count).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.components / np.sqrt(self.variances), np.nan)


def _fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """One model for each vector length; what reaches the driver grows with the length only."""
    summed = vectors.mapInArrow(_partial_sums, "width int, i int, j int, total decimal(38,0)").groupBy("width", "i", "j").agg(F.sum("total").alias("total"))
    totals: dict[int, dict[tuple[int, int], int]] = {}
    for row in summed.collect():
        totals.setdefault(row.width, {})[row.i, row.j] = int(row.total)
    return {
        width: Whitening.fit(found[-1, -1], [found[i, -1] for i in range(width)], {k: v for k, v in found.items() if k[1] >= 0}, components)
        for width, found in totals.items()
    }


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The leading whitened components of every vector, one row each.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (exact sum over dimensions of ``(n * x - sum)**2``; null beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of all whitened rows is from the identity). Vectors that are null, empty or
    hold a null or non-finite component are left out. Vectors of different lengths are
    whitened apart. A component without variance has a null ``whitened``, and takes no part
    in the error; without any variance ``explained`` is null too. Repeated rows count each
    time, null ids are kept, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")
    )
    models = _fit(usable.select("v"), components)
    kind = usable.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_ROWS):
            for at, x in _by_width(part.column("v")):
                model = models[x.shape[1]]
                away = model.deviations(x)
                white = model.project(away)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at)), pa.array(np.full(len(at), x.shape[1], dtype=np.int32)), model.squares(away), pa.array(list(white))],
                    names=["id", "width", "deviation", "white"],
                )

    folder = work_dir(spark, "whitened vectors")
    usable.mapInArrow(run, f"id {kind}, width int, deviation decimal(38,0), white array<double>").write.parquet(folder)
    white = spark.read.parquet(folder)

    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    errors = [F.abs(F.avg(F.nanvl(F.get("white", F.lit(i)) * F.get("white", F.lit(j)), F.lit(None))) - float(i == j)) for i, j in pairs]
    found = white.groupBy("width").agg(F.array_max(F.array(*errors)).alias("error")).collect()
    fitted = [(r.width, models[r.width].count, models[r.width].explained, r.error) for r in found]
    # one row for each vector length
    about = F.broadcast(spark.createDataFrame(fitted, "width int, n long, explained array<double>, identity_error double"))
    return white.join(about, "width").select("id", "n", "deviation", "explained", "identity_error", F.posexplode("white").alias("at", "value")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), "n", "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding.

    ``deviation`` is a long, null where it does not fit; ``exact_deviation`` has all digits.
    """
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", F.col("deviation").try_cast("long"))
