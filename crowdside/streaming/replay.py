"""Replay recorded tables through a streaming job to rebuild its output or test a change."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdside.plans.parallel import run_concurrently
from crowdside.sources.folder import TemporaryFolder
from crowdside.sources.scratch import scratch_root
from crowdside.streaming.runner import Run


def replay(
    tables: Mapping[str, DataFrame],
    job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Feed every row of the Parquet ``tables``, unchanged, to ``job(*inboxes, run=...)``.

    Rows arrive out of order across ``num_batches`` batches. The job stops after each batch and
    resumes from its checkpoint for the next, as it would under a scheduler.
    """
    spark = next(iter(tables.values())).sparkSession
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    with TemporaryFolder(spark, scratch_root(spark)) as temp_dir:

        def stage_table(name: str) -> None:
            batched_df = tables[name].withColumn(
                "delivery", F.pmod(position_hash, F.lit(num_batches))
            )
            batched_df.write.partitionBy("delivery").parquet(
                temp_dir / f"recorded/{name}"
            )
            temp_dir.make(f"inbox/{name}")

        run_concurrently(spark, *(partial(stage_table, name) for name in tables))
        run = Run(
            temp_dir / "checkpoint",
            state_partitions=spark.sparkContext.defaultParallelism,
        )
        for batch_index in range(num_batches):
            for name in tables:
                if temp_dir.exists(f"recorded/{name}/delivery={batch_index}"):
                    temp_dir.rename(
                        f"recorded/{name}/delivery={batch_index}",
                        f"inbox/{name}/{batch_index}",
                    )
            inboxes = (temp_dir / f"inbox/{name}" for name in tables)
            job(*inboxes, run=run).awaitTermination()
