"""Save a table in chunks that later tasks open by themselves.

Some operators first send questions about a chunk of rows through a shuffle and
then need the same rows again to use the answers. The rows are written once, each
chunk as a Parquet file in a shared folder, and only answers travel to whoever
opens the chunk, so texts are never shuffled.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.batches import slices

CHUNK_BYTES = 8 << 20
CHUNKS_PER_TASK = 4


def save_chunks(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` under the new shared ``folder``; returns the saved list of ``chunk`` paths.

    A chunk holds about ``CHUNK_BYTES``, or one larger row. A task that runs again writes
    new files, and the list names only those of completed tasks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(f"{base}/chunks", recursive=True)
        held, size = [], 0

        def write() -> pa.RecordBatch:
            name = f"{base}/chunks/{uuid.uuid4().hex}.parquet"
            pq.write_table(pa.Table.from_batches(held), name, filesystem=files, compression="zstd")
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}{name.removeprefix(base)}"])], names=["chunk"])

        for part in slices(batches, 256):
            if held and size + part.nbytes > CHUNK_BYTES:
                yield write()
                held, size = [], 0
            held.append(part)
            size += part.nbytes
        if held:
            yield write()

    df.mapInArrow(run, "chunk string").write.parquet(f"{folder}/list")
    return df.sparkSession.read.parquet(f"{folder}/list")


def tasks_for(chunks: DataFrame) -> int:
    """How many tasks should share the chunks; their list is too short for Spark to tell from its size."""
    return max(1, -(-chunks.count() // CHUNKS_PER_TASK))


def gather_answers(answers: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """One row per chunk with the answers of all key ranges in ``answers``, spread over ``tasks``."""
    return answers.repartition(tasks, "chunk").groupBy("chunk").agg(F.collect_list(F.struct("part", *columns)).alias("answers"))


def read_chunk(path: str) -> pa.Table:
    """The rows of one chunk, in the order they were saved."""
    files, name = FileSystem.from_uri(path)
    return pq.read_table(name, filesystem=files, use_threads=False)


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Whole numbers as compressed bytes, ``width`` low bytes each (all by default)."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize)[:, : width or values.itemsize]
    return zlib.compress(raw.T.tobytes(), 1)


def unpack(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    """What :func:`pack` was given, with the bytes beyond ``width`` zero."""
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(width or size, -1)
    out = np.zeros((raw.shape[1], size), dtype=np.uint8)
    out[:, : raw.shape[0]] = raw.T
    return out.view(kind).ravel()


def split_by_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted 64-bit ``keys`` are cut into ``ranges`` equal parts of the key space."""
    edges = (np.arange(ranges + 1, dtype=np.float64) * (2.0**64 / ranges)).astype(object)
    inner = np.array([int(e) for e in edges[1:-1]], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])
