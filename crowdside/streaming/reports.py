"""Materialized views over the typed position and ratio streams.

Both views are streaming ``max`` or ``min`` aggregations over the union of the streams. Duplicate
and late rows therefore need no special handling, there is no stream-stream join, and the state is
one small row per output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdside.operators import report
from crowdside.operators.skew import get_shuffle_partitions
from crowdside.schemas import (
    LATEST_REPORTS,
    MARKET_DAY_KEY,
    MICRO,
    MINI,
    READY_DAYS,
    TableSpec,
)
from crowdside.session import overridden
from crowdside.sources.scratch import checkpoint
from crowdside.sources.store import Store
from crowdside.streaming.runner import Run


def stream_latest_report(
    positions_inbox: str, ratios_inbox: str, store: Store, run: Run
) -> StreamingQuery:
    """Maintain ``LATEST_REPORTS``. Restating an older date never overwrites a newer one."""
    positions = run.read(store.spark, positions_inbox, "position_updates")
    ratios = run.read(store.spark, ratios_inbox, "ratio_updates")
    facts = report.build_report_facts(
        positions, report.drop_unreported_figures(ratios), versioned=True
    )
    reports = report.build_position_report(
        report.newest_records(facts, ["market_id"]), "market_id"
    )
    return _start_view_refresh(reports, store, LATEST_REPORTS, run)


def stream_day_ready(
    positions_inbox: str, ratios_inbox: str, store: Store, run: Run
) -> StreamingQuery:
    """Maintain ``READY_DAYS``: when each day's mini, micro and ratio were first all available."""
    positions = run.read(store.spark, positions_inbox, "position_updates")
    ratios = run.read(store.spark, ratios_inbox, "ratio_updates")
    kinds = (MINI, MICRO, "ratio")
    arrivals = (
        positions.where(F.col("product").isin(MINI, MICRO))
        .select(*MARKET_DAY_KEY, "fetched_at", F.col("product").alias("kind"))
        .union(ratios.select(*MARKET_DAY_KEY, "fetched_at", F.lit("ratio")))
    )
    arrival_cols = [f"{kind}_at" for kind in kinds]
    first_arrival_exprs = (
        F.min(F.when(F.col("kind") == kind, F.col("fetched_at"))) for kind in kinds
    )
    last_kind_exprs = (
        F.when(F.col(f"{kind}_at") == F.col("ready_at"), kind) for kind in kinds
    )
    ready_days = (
        arrivals.groupBy(*MARKET_DAY_KEY)
        .agg(
            *(expr.alias(name) for expr, name in zip(first_arrival_exprs, arrival_cols))
        )
        .dropna(subset=arrival_cols)
        .withColumn("ready_at", F.greatest(*arrival_cols))
        .withColumn("waited_for", F.coalesce(*last_kind_exprs))
    )
    return _start_view_refresh(ready_days, store, READY_DAYS, run)


def _start_view_refresh(
    view_df: DataFrame, store: Store, spec: TableSpec, run: Run
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame) -> None:
        # Spark's planner can fail on a sorted batch that is cached and then used twice in a plan.
        store.table(spec).overwrite_keys(checkpoint(batch_df))

    num_partitions = run.state_partitions or get_shuffle_partitions(view_df)
    with overridden(store.spark, {"spark.sql.shuffle.partitions": num_partitions}):
        return run.start(view_df, write_batch)
