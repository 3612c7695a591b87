"""Walk Arrow batches in small slices, so a task's Python memory stays bounded."""

from __future__ import annotations

import ctypes

from collections.abc import Iterable, Iterator

import pyarrow as pa

_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
ROWS = 512
SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, and fewer where rows are large (about 8 MB each)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, min(rows, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps Python workers for later tasks, which may need none."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)
