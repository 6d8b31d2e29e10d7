"""Tables of counts of a fixed size, added up over all texts of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkrecs.llm.words import text_blocks

SLICES = 64


def count_table(docs: DataFrame, size: int, numbers: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` occurs in ``numbers(texts)`` over every block of ``docs.text``.

    Each task counts in numpy and hands on one table in slices; the slices are
    added up by tasks as they stream in, and the driver gets a single table.
    """
    width = -(-size // SLICES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLICES * width, np.int64)
        for batch in batches:
            for _, _, texts in text_blocks(batch.column("text")):
                counts += np.bincount(numbers(texts), minlength=len(counts))
        yield _slices(dict(enumerate(counts.reshape(SLICES, width))), np.uint32)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                total[k] = total.get(k, 0) + np.frombuffer(part.as_buffer(), np.uint32).astype(np.int64)
        yield _slices(total, np.int64)

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    table = np.zeros((SLICES, width), np.int64)
    for k, counts in rows:
        table[k] = np.frombuffer(counts, np.int64)
    return table.reshape(-1)[:size]


def _slices(parts: dict[int, np.ndarray], kind: type) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array([p.astype(kind).tobytes() for p in parts.values()], pa.binary())], ["slice", "counts"]
    )
