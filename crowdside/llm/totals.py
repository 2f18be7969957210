"""Distributed aggregation into a fixed-size array, such as a table of hashed counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_CHUNK_LENGTH = 1 << 15
_CHUNK_SCHEMA = "start long, numbers binary"


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum every batch of ``df`` into a zero-initialised array using ``accumulate(total, batch)``.

    Each partition is aggregated locally first. The partial arrays are then split into chunks that
    are summed separately, so the driver receives one array regardless of the partition count.
    """

    def serialize_chunk(start: int, chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"start": [start], "numbers": [zstandard.compress(chunk, 1)]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _CHUNK_LENGTH):
            chunk = total.ravel()[start : start + _CHUNK_LENGTH]
            if chunk.any():
                yield serialize_chunk(start, chunk)

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk.as_py() for batch in batches for chunk in batch["numbers"])
        yield serialize_chunk(
            key[0].as_py(), sum(_decompress_array(chunk, dtype) for chunk in chunks)
        )

    summed = (
        df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    result = np.zeros(shape, dtype)
    for start, compressed in summed.collect():
        result.ravel()[start : start + _CHUNK_LENGTH] = _decompress_array(
            compressed, dtype
        )
    return result


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), dtype)
