"""Helpers for processing a partition in size-limited slices to bound memory use."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridpanel.executors import Batches, map_batches
from gridpanel.llm.arrays import unpack

# Intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 4 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by `slice_batches`."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column, max_bytes)), schema
    )


def iter_spans(
    offsets: np.ndarray, max_size: int, max_rows: int = 4096
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges of bounded size. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Slice batches by the byte size of ``column`` using `iter_spans`. Rows are never split."""
    for batch in batches:
        for start, end in iter_spans(unpack(batch[column])[1], max_bytes):
            yield batch[start:end]
            # Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()
