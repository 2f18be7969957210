"""Shuffle large numbers of small records by packing them into one row per batch and bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdside.llm.corpus import map_batches
from crowdside.operators.skew import get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def take(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``records[indices]``, copying whole records, which is much faster than per field."""
    return records.view(f"V{records.itemsize}")[indices].view(records.dtype)


def partition_records(
    df: DataFrame, to_records: Callable[[pa.RecordBatch], np.ndarray], min_buckets: int
) -> DataFrame:
    """Convert each batch of ``df`` to a structured array and bucket it by its unsigned ``key``."""
    num_buckets = max(min_buckets, _BUCKETS_PER_TASK * get_shuffle_partitions(df))

    def partition_batch(batch: pa.RecordBatch) -> Iterator[list]:
        records = to_records(batch)
        bucket_ids = (records["key"] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        unique_ids, starts = np.unique(bucket_ids[order], return_index=True)
        chunks = np.split(take(records, order), starts)[1:]
        yield [unique_ids.astype(np.int64), [chunk.tobytes() for chunk in chunks]]

    return map_batches(df, partition_batch, "bucket long, records binary")


def reduce_buckets(
    bucketed_df: DataFrame,
    dtype: np.dtype,
    reduce_func: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``reduce_func`` to all records of each bucket and return the resulting rows."""

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = b"".join(
            chunk for batch in batches for chunk in batch["records"].to_pylist()
        )
        yield from reduce_func(np.frombuffer(packed, dtype))

    return bucketed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema_ddl)
