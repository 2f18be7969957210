"""Distributed file listing that returns rows of ``path``, ``size`` and ``modified_at``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.sources.folder import Folder
from crowdside.sources.scratch import checkpoint

# A null size indicates a folder.
_LISTING_SCHEMA = "path string, size bigint, millis bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "millis": pa.int64()}
)


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``folder`` as Spark does, returning a PyArrow filesystem and path for executors."""
    return fs.FileSystem.from_uri(Folder(spark, folder).uri())


def list_files(
    spark: SparkSession, filesystem: fs.FileSystem, folders: list[str]
) -> DataFrame:
    """Recursively list all files under ``folders``. Each folder is listed by a single task."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from _iter_listing_batches(
                    filesystem, fs.FileSelector(folders[index], recursive=True)
                )

    n_partitions = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    return _files(
        spark.range(len(folders), numPartitions=n_partitions).mapInArrow(
            list_partition, _LISTING_SCHEMA
        )
    )


def walk_files(spark: SparkSession, filesystem: fs.FileSystem, root: str) -> DataFrame:
    """List all files under a ``root`` of unknown layout using breadth-first traversal.

    Each level's folders are repartitioned across all cores, and a task holds only one folder's
    entries in memory at a time. Names starting with a dot or an underscore are skipped.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _iter_listing_batches(filesystem, fs.FileSelector(path))

    is_visible = ~F.col("path").rlike(r"/[._][^/]*\z")
    folders = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    levels = []
    while not folders.isEmpty():
        repartitioned_df = folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        levels.append(
            checkpoint(
                repartitioned_df.mapInArrow(list_partition, _LISTING_SCHEMA).where(
                    is_visible
                )
            )
        )
        folders = levels[-1].where(F.col("size").isNull()).select("path")
    return _files(reduce(DataFrame.union, levels))


def _iter_listing_batches(
    filesystem: fs.FileSystem, selector: fs.FileSelector
) -> Iterator[pa.RecordBatch]:
    entries = [
        (entry.path, entry.size, entry.mtime_ns // 10**6 if entry.is_file else None)
        for entry in filesystem.get_file_info(selector)
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    if entries:
        yield pa.record_batch(list(map(list, zip(*entries))), _LISTING_ARROW_SCHEMA)


def _files(entries: DataFrame) -> DataFrame:
    files = entries.where(F.col("size").isNotNull())
    return files.select(
        "path", "size", F.timestamp_millis("millis").alias("modified_at")
    )
