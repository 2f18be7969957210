"""Read and write the landing folder, where collectors store each download as one raw file.

A file's IDs and fetch time are encoded in its path, so copying or touching it has no effect::

    <folder>/feed=<feed>/<day>/<shard>/<market_id>_<payload_id>_<fetched_at in microseconds>.doc

Partitioning by day and shard keeps folders small. Files are listed and read on the executors because
Spark's built-in file sources collect the listing on the driver and skip empty files, which still
count as downloads. Collectors also announce their files in manifests (see ``arrivals``), so
streams do not need to list them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.functions.clock import local_day
from crowdside.session import overridden
from crowdside.sources.arrivals import ARRIVALS, publish_manifests
from crowdside.sources.folder import Folder, read_bytes
from crowdside.sources.listing import list_files, resolve_filesystem, walk_files
from crowdside.sources.scratch import checkpoint

_SUFFIX = ".doc"
_PATH_PATTERN = r"/feed=([^/]*)/[^/]+/[^/]+/(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+)\.doc\z"

_TASK_BYTES = 64 << 20
_FILES_PER_BATCH = 256

# Without these, ``decode`` supports only Unicode charsets and fails on malformed byte sequences.
_LENIENT_DECODING_CONF = {
    "spark.sql.legacy.javaCharsets": True,
    "spark.sql.legacy.codingErrorAction": True,
}


def write_landing_folder(
    files: DataFrame, folder: str, n_shards: int = 8, collector: str | None = "default"
) -> None:
    """Write each row's ``raw_bytes`` to a file and announce it under ``collector``, if set.

    Files are written atomically and existing files are skipped, so task retries and reruns
    are safe.
    """
    relative_path = F.format_string(
        f"feed=%s/%s/%d/%d_%d_%d{_SUFFIX}",
        F.url_encode("feed"),
        local_day("fetched_at").cast("string"),
        F.pmod(F.xxhash64("payload_id"), F.lit(n_shards)),
        "market_id",
        "payload_id",
        F.unix_micros("fetched_at"),
    )
    filesystem, root = resolve_filesystem(files.sparkSession, folder)
    filesystem.create_dir(root)

    def write_file(path: str, content: bytes) -> None:
        parent = path.rpartition("/")[0]
        tmp_path = f"{parent}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(tmp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(tmp_path, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['name']}"
                if not filesystem.get_file_info(path).is_file:
                    write_file(path, row["raw_bytes"])
            yield batch.select(["name"])

    written_df = files.select(relative_path.alias("name"), "raw_bytes").mapInArrow(
        write_partition, "name string"
    )
    if collector:
        publish_manifests(written_df, folder, collector)
    else:
        written_df.write.format("noop").mode("append").save()


def announce_strays(
    spark: SparkSession,
    folder: str,
    since: date | None = None,
    collector: str = "strays",
) -> None:
    """Publish manifests for documents that are not in any manifest, so streams load them too.

    Such files come from collectors that do not write manifests or crashed before writing one.
    """
    landing, (_, root) = Folder(spark, folder), resolve_filesystem(spark, folder)
    listing_df = list_payloads(spark, folder, since=since)
    paths_df = listing_df.select(F.substr("path", F.lit(len(root) + 2)).alias("value"))
    if landing.exists(ARRIVALS):
        announced_df = spark.read.option("recursiveFileLookup", True).text(
            landing / ARRIVALS
        )
        paths_df = paths_df.join(announced_df, "value", "left_anti")
    publish_manifests(paths_df, folder, collector)


def scan_payloads(
    spark: SparkSession, folder: str, feed: str | None = None
) -> DataFrame:
    """Read one ``landing_files`` row per document of ``feed``, or of all feeds by default."""
    feeds = None if feed is None else [feed]
    return read_files(checkpoint(list_payloads(spark, folder, feeds)), folder)


def list_payloads(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """List each document's path metadata, ``path`` and ``size`` without reading its contents.

    Partitions outside ``feeds`` or before ``since`` are pruned. Files that do not match the
    document path pattern, such as in-progress temporary files, are skipped.
    """
    filesystem, root = resolve_filesystem(spark, folder)
    feed_dirs = None if feeds is None else {f"feed={feed}" for feed in feeds}
    shard_dirs = [
        f"{root}/{feed}/{day}/{shard}"
        for feed in _list_subfolders(filesystem, root)
        if (feed != ARRIVALS if feed_dirs is None else feed in feed_dirs)
        for day in _list_subfolders(filesystem, f"{root}/{feed}")
        if since is None or day >= since.isoformat()
        for shard in _list_subfolders(filesystem, f"{root}/{feed}/{day}")
    ]
    return parse_landing_paths(
        list_files(spark, filesystem, shard_dirs), "path", "size"
    )


def parse_landing_paths(files: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Filter ``files`` to documents and select the fields in ``path``, plus ``extra_cols``."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract("path", _PATH_PATTERN, group)

    return files.where(F.col("path").rlike(_PATH_PATTERN)).select(
        extract_group(3).try_cast("bigint").alias("payload_id"),
        extract_group(2).try_cast("bigint").alias("market_id"),
        F.url_decode(extract_group(1)).alias("feed"),
        F.timestamp_micros(extract_group(4).try_cast("bigint")).alias("fetched_at"),
        *extra_cols,
    )


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files under ``folder``, replacing ``path`` and ``size`` with ``raw_bytes``.

    ``listing_df`` is evaluated twice, first to choose the partition count, so checkpoint it.
    """
    spark = listing_df.sparkSession
    filesystem, _ = resolve_filesystem(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                contents = [
                    read_bytes(filesystem, path) for path in chunk["path"].to_pylist()
                ]
                yield chunk.append_column("raw_bytes", pa.array(contents, pa.binary()))

    n_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _TASK_BYTES)
    )
    schema = listing_df.withColumn("raw_bytes", F.lit(None).cast("binary")).schema
    return (
        listing_df.repartition(n_partitions, "path")
        .mapInArrow(read_partition, schema)
        .drop("path", "size")
    )


def receipts(files: DataFrame) -> DataFrame:
    """Return each file's IDs, feed and fetch time, with its size and SHA-256 checksum."""
    return files.select(
        "payload_id",
        "market_id",
        "feed",
        "fetched_at",
        F.octet_length("raw_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("raw_bytes", 256).alias("content_sha256"),
    )


def scan_loose_files(
    spark: SparkSession, folder: str, feed: str, market_id: int
) -> DataFrame:
    """Read one market's arbitrarily named downloads under ``folder`` as ``landing_files`` rows.

    ``fetched_at`` is the file's modification time, and ``payload_id`` is a hash of that time, the
    relative path, the feed and the market. Unlike a landing folder, this folder must be copied
    with modification times preserved.
    """
    filesystem, root = resolve_filesystem(spark, folder)
    relative_path = F.substr("path", F.lit(len(root) + 2))
    listing_df = walk_files(spark, filesystem, root).select(
        F.xxhash64(relative_path, "modified_at", F.lit(feed), F.lit(market_id)).alias(
            "payload_id"
        ),
        F.lit(market_id).cast("bigint").alias("market_id"),
        F.lit(feed).alias("feed"),
        F.col("modified_at").alias("fetched_at"),
        "path",
        "size",
    )
    return read_files(checkpoint(listing_df), folder)


def _list_subfolders(filesystem: fs.FileSystem, path: str) -> list[str]:
    entries = filesystem.get_file_info(fs.FileSelector(path))
    return sorted(entry.base_name for entry in entries if not entry.is_file)


def decode_payloads(files: DataFrame, fallback: str = "big5") -> DataFrame:
    """Decode ``raw_bytes`` into ``body`` and ``charset``, as UTF-8 if valid, else ``fallback``.

    Bytes that are also invalid in the fallback charset become U+FFFD, so no file is dropped.
    """
    text = F.col("raw_bytes").cast("string")
    is_utf8 = F.is_valid_utf8(text)
    with overridden(files.sparkSession, _LENIENT_DECODING_CONF):
        return files.withColumns(
            {
                "charset": F.when(is_utf8, "utf-8").otherwise(fallback),
                "body": F.when(is_utf8, text).otherwise(
                    F.decode("raw_bytes", fallback)
                ),
            }
        ).drop("raw_bytes")
