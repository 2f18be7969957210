"""Spark session setup with defaults tuned for these jobs. None of the defaults affect results."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pages are large and repetitive: zstd compresses them several times better than snappy, the
    # default 4,096-row batch can use gigabytes, and even 1 MB of shuffle data is costly to process.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A load generates more classes than the default codegen cache holds, and artifact isolation
    # would recompile them every time a streaming query starts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so state is never evicted and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_OVERRIDE_LOCK = threading.RLock()

# Maps (session, config key) to (reference count, original value) for each active override.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def build_session(
    app_name: str = "crowdside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configs while a query plan or stream captures them."""
    with _OVERRIDE_LOCK:
        original_values = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_values.items():
                spark.conf.set(name, value)


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Enable a boolean config for a long-running block without blocking other threads.

    The override is reference-counted, so blocks may overlap in any order. The last one to exit
    restores the original value.
    """
    key = spark, name
    with _OVERRIDE_LOCK:
        ref_count, original_value = _ACTIVE_OVERRIDES.get(key) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, "true")
        _ACTIVE_OVERRIDES[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            if remaining_refs := _ACTIVE_OVERRIDES.pop(key)[0] - 1:
                _ACTIVE_OVERRIDES[key] = remaining_refs, original_value
            else:
                spark.conf.set(name, original_value)
