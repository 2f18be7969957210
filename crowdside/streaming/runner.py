"""Source, trigger and checkpoint configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdside.schemas import INPUT_SCHEMAS
from crowdside.sources.arrivals import ArrivalSource
from crowdside.sources.folder import Folder

_SOURCE_STARTS = 3
_SLOW_START = "Python worker failed to connect back"


@dataclass(frozen=True)
class Run:
    """Checkpoint location, trigger and rate limit for a streaming job.

    Without an ``interval`` (such as ``"1 minute"``), the job processes the available files and
    stops. Restarting it with the same ``checkpoint`` resumes where it left off. A stateful job
    keeps the ``state_partitions`` of its first run, which defaults to the session's number of
    shuffle partitions.

    For an inbox of Parquet files, Spark tracks the name of every file within the maximum file age.
    By default that covers all files, so late files are never skipped. Lower ``max_file_age_days``
    to bound memory use if files are known never to be that much older than the newest one.
    Landing folders need no such tracking.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    max_file_age_days: int = 36_500

    def read(self, spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
        """Stream Parquet files recursively from ``inbox`` with the schema of ``table_name``."""
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": f"{self.max_file_age_days}d",
        }
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return (
            spark.readStream.schema(INPUT_SCHEMAS[table_name])
            .options(**options)
            .parquet(str(inbox))
        )

    def read_arrivals(
        self, spark: SparkSession, landing_dir: str, since: date | None = None
    ) -> DataFrame:
        """Stream the ``path`` and ``raw_bytes`` of the files in a landing folder's manifests."""
        spark.dataSource.register(ArrivalSource)
        return spark.readStream.load(
            format=ArrivalSource.name(),
            uri=Folder(spark, landing_dir).uri(),
            tasks=spark.sparkContext.defaultParallelism,
            since=since or "",
            catchUp=not self.interval,
            filesPerBatch=self.files_per_batch or 0,
            markUri=f"{Folder(spark, self.checkpoint).uri()}/arrivals.json",
            ignoreMissingFiles=spark.conf.get("spark.sql.files.ignoreMissingFiles"),
        )

    def start_arrivals(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query on ``read_arrivals``. Without an ``interval``, run it to completion.

        Spark's ``availableNow`` trigger would run only one batch for a Python data source. Spark also
        gives the source's process only ten seconds to start, so startup timeouts are retried.
        """
        if self.interval:
            return self.start(stream_df, write_batch)
        for retries_left in reversed(range(_SOURCE_STARTS)):
            query = replace(self, interval="0 seconds").start(stream_df, write_batch)
            try:
                query.processAllAvailable()
                return query
            except StreamingQueryException as error:
                if not retries_left or _SLOW_START not in str(error):
                    raise
            finally:
                query.stop()

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``, at least once."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, _: write_batch(batch_df))
            .start()
        )


def with_cached_batch(
    write_batch: Callable[[DataFrame], None],
) -> Callable[[DataFrame], None]:
    """Wrap ``write_batch`` to cache each batch, so multiple actions do not recompute it."""

    def write_cached(batch_df: DataFrame) -> None:
        try:
            write_batch(batch_df.persist())
        finally:
            batch_df.unpersist()

    return write_cached
