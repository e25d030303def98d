"""Tables of counters with a fixed size, filled by Spark tasks and merged through the shuffle.

They serve count-min sketches, Bloom filters and rough frequencies: every task that
needs one gets all of it, so its size is bounded by the caller and never grows with
the rows counted.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENT = 1 << 16


def mixed(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def count_cells(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], n_cells: int, limit: int) -> np.ndarray:
    """How often each of ``n_cells`` cells is named by ``cells`` over all batches of ``rows``, at most ``limit``.

    A task holds one table, of one byte per cell if ``limit`` is below 256, else of
    four, and passes on only the parts that it has filled.
    """
    kind = np.uint8 if limit < 256 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, kind)
        for batch in batches:
            found, n = np.unique(cells(batch), return_counts=True)
            counts[found] = np.minimum(counts[found] + n, limit)
        for at in range(0, n_cells, _SEGMENT):
            part = counts[at : at + _SEGMENT]
            if part.any():
                yield pa.record_batch([pa.array([at]), pa.array([zlib.compress(part.tobytes(), 1)])], names=["at", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, np.zeros(0, np.int64)

        def merged() -> pa.RecordBatch:
            return pa.record_batch([pa.array([held]), pa.array([total.astype(kind).tobytes()])], names=["at", "counts"])

        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zlib.decompress(part.as_py()), kind)
                if at != held:
                    if held is not None:
                        yield merged()
                    held, total = at, np.zeros(len(counts), np.int64)
                total = np.minimum(total + counts, limit)
        if held is not None:
            yield merged()

    schema = "at long, counts binary"
    parts = rows.mapInArrow(count, schema).repartition("at").sortWithinPartitions("at").mapInArrow(merge, schema)
    table = np.zeros(n_cells, kind)
    for at, counts in parts.collect():
        table[at : at + _SEGMENT] = np.frombuffer(counts, kind)
    return table
