"""Load downloaded documents into the store.

A load parses each document once, into a staging table. The quarantine table, the page archive,
the typed table and the load summary are then written from that table, each reading only the
columns it needs. The writes are independent and idempotent, so rerunning an interrupted load
completes whichever of them did not finish.

The staging job also observes which parts of each table the documents affect, and each merge
observes its own outcomes, so neither these metrics nor the load totals need a separate Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crowdside.functions.clock import is_weekend
from crowdside.operators.documents import (
    DOWNLOAD_KEY,
    POSITIONS_FEED,
    RATIOS_FEED,
    deduplicate_downloads,
    refused,
)
from crowdside.operators.merge import count_outcomes
from crowdside.operators.position_pages import validate_pages, position_rows
from crowdside.operators.ratio_payloads import validate_payloads, explode_ratio_rows
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import (
    FIGURE_COLUMNS,
    MARKET_DAY_KEY,
    MICRO,
    MINI,
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    QUARANTINED_PAGES,
    QUARANTINED_PAYLOADS,
    TableSpec,
)
from crowdside.sources.archive import with_digest
from crowdside.sources.scratch import checkpoint, staged
from crowdside.sources.store import Store
from crowdside.sources.table import MergeChanges

# ``delivered`` and ``refused`` document counts (duplicates included) and key counts by merge outcome.
Totals = dict[str, int]

_Staged = tuple[DataFrame, dict]

_log = logging.getLogger(__name__)


class Status(str, Enum):
    """Outcome of a ratio load. Only ``NOT_UPDATED_YET`` can be resolved by retrying later.

    ``FAILED_AND_WAITING`` applies to a whole load in which some markets failed and others are
    still pending.
    """

    UPDATED = "updated"
    NOT_UPDATED_YET = "not_updated_yet"
    FAILED = "failed"
    FAILED_AND_WAITING = "failed_and_waiting"


@dataclass(frozen=True)
class RatioLoad:
    """Result of a ratio load: the ``rows`` it merges, and per-market counts and ``status``.

    ``rows`` is evaluated lazily; using it parses the input.
    """

    rows: DataFrame
    markets: DataFrame

    def status(self) -> Status:
        """Return an overall status for a scheduler. A pending market never masks a failed one."""
        statuses = {
            Status(row.status)
            for row in self.markets.select("status").distinct().collect()
        }
        is_waiting = not statuses or Status.NOT_UPDATED_YET in statuses
        if Status.FAILED in statuses:
            return Status.FAILED_AND_WAITING if is_waiting else Status.FAILED
        return Status.NOT_UPDATED_YET if is_waiting else Status.UPDATED


def ingest_positions(
    pages: DataFrame,
    store: Store,
    products: DataFrame,
    force: bool = False,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Load position pages and return page counts and merge outcomes per market.

    ``force`` also loads pages fetched on a weekend; it does not delete anything. ``shifts`` lists
    the layouts whose net value is in a different cell, for example the output of
    ``net_columns.filter_confirmed_shifts``.
    """
    with _stage_pages(pages, store, products, force, shifts=shifts) as (
        staged_df,
        metrics,
    ):
        changes, page_counts = run_concurrently(
            store.spark,
            lambda: _write_pages(staged_df, metrics, store),
            lambda: checkpoint(_count_pages_by_market(staged_df)),
        )
    _build_totals(POSITIONS_FEED, metrics, changes)
    return page_counts.join(count_outcomes(changes.rows), "market_id", "left").fillna(0)


def ingest_ratios(
    payloads: DataFrame,
    store: Store,
    dry_run: bool = False,
    expected: DataFrame | None = None,
) -> RatioLoad:
    """Load put/call downloads. A dry run performs all validation but writes nothing.

    A ``market_id`` in ``expected`` that has no downloads is reported as not updated yet.
    """
    validated_df = validate_payloads(payloads)
    ratios_df = explode_ratio_rows(
        deduplicate_downloads(validated_df.drop("body"))
    ).select("payload_id", "row_idx", "fetched_at", *MARKET_DAY_KEY, *FIGURE_COLUMNS)
    if dry_run:
        return RatioLoad(ratios_df, _compute_market_statuses(validated_df, expected))
    with _stage_ratios(validated_df, store) as (staged_df, metrics):
        changes, market_statuses = run_concurrently(
            store.spark,
            lambda: _write_ratios(staged_df, metrics, store),
            lambda: checkpoint(_compute_market_statuses(staged_df, expected)),
        )
    _build_totals(RATIOS_FEED, metrics, changes)
    return RatioLoad(ratios_df, market_statuses)


def load_pages(
    pages: DataFrame,
    store: Store,
    products: DataFrame,
    force: bool = False,
    start: date = date.min,
    shifts: DataFrame | None = None,
) -> Totals:
    """Perform the writes of ``ingest_positions`` from ``start`` onward and return the totals."""
    with _stage_pages(pages, store, products, force, start, shifts) as (
        staged_df,
        metrics,
    ):
        return _build_totals(
            POSITIONS_FEED, metrics, _write_pages(staged_df, metrics, store)
        )


def load_payloads(
    payloads: DataFrame, store: Store, allow_stale: bool = False, start: date = date.min
) -> Totals:
    """Perform the writes of ``ingest_ratios`` from ``start`` onward and return the totals."""
    with _stage_ratios(validate_payloads(payloads, allow_stale), store, start) as (
        staged_df,
        metrics,
    ):
        return _build_totals(
            RATIOS_FEED, metrics, _write_ratios(staged_df, metrics, store)
        )


def load_both_feeds(
    pages: DataFrame,
    payloads: DataFrame,
    store: Store,
    products: DataFrame,
    shifts: DataFrame | None = None,
) -> dict[str, Totals]:
    """Load both feeds concurrently and return the totals for each."""
    totals = run_concurrently(
        store.spark,
        lambda: load_pages(pages, store, products, shifts=shifts),
        lambda: load_payloads(payloads, store),
    )
    return dict(zip((POSITIONS_FEED, RATIOS_FEED), totals))


def quarantine_pages(
    pages: DataFrame, store: Store, products: DataFrame, force: bool = False
) -> DataFrame:
    """Quarantine rejected pages and return the rows of the valid ones without merging them."""
    with staged(validate_pages(pages, products, force)) as staged_df:
        valid_df, _ = run_concurrently(
            store.spark,
            lambda: checkpoint(position_rows(deduplicate_downloads(staged_df))),
            lambda: store.add_refused_pages(refused(staged_df, POSITIONS_FEED)),
        )
    return valid_df


def quarantine_payloads(payloads: DataFrame, store: Store) -> DataFrame:
    """Quarantine rejected downloads and return the rows of the valid ones without merging them."""
    with staged(validate_payloads(payloads)) as staged_df:
        valid_df, _ = run_concurrently(
            store.spark,
            lambda: checkpoint(explode_ratio_rows(deduplicate_downloads(staged_df))),
            lambda: store.add_refused_payloads(refused(staged_df, RATIOS_FEED)),
        )
    return valid_df


def backfill(
    pages: DataFrame,
    payloads: DataFrame,
    store: Store,
    products: DataFrame,
    start: date,
    shifts: DataFrame | None = None,
) -> None:
    """Backfill both feeds from archived documents, from ``start`` onward.

    The fetch time of an archived document is irrelevant, so the weekend and staleness checks are
    disabled. Any other validation failure still rejects the whole document.
    """
    run_concurrently(
        store.spark,
        lambda: load_pages(
            pages, store, products, force=True, start=start, shifts=shifts
        ),
        lambda: load_payloads(payloads, store, allow_stale=True, start=start),
    )


def summarise_loaded_days(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Summarise the stored data per market and day, to check a backfill for completeness."""
    daily_positions = positions.groupBy(*MARKET_DAY_KEY).agg(
        F.count("*").alias("position_rows"),
        *(
            F.max(F.when(F.col("product") == code, F.col("retail_net"))).alias(
                f"{code}_retail_net"
            )
            for code in (MINI, MICRO)
        ),
    )
    daily_ratios = ratios.select(
        *MARKET_DAY_KEY, F.lit(True).alias("has_ratios"), *FIGURE_COLUMNS
    )
    summary_df = daily_positions.join(daily_ratios, list(MARKET_DAY_KEY), "full")
    return summary_df.fillna({"position_rows": 0, "has_ratios": False})


def _stage_pages(
    pages: DataFrame,
    store: Store,
    products: DataFrame,
    force: bool,
    start: date = date.min,
    shifts: DataFrame | None = None,
) -> AbstractContextManager[_Staged]:
    def parse() -> DataFrame:
        columns = (
            *DOWNLOAD_KEY,
            "reason",
            "report_date",
            "records",
            "body",
            _is_loadable(start),
        )
        validated_df = validate_pages(pages, products, force, shifts=shifts)
        return with_digest(validated_df.select(*columns), "body")

    targets = {"figures": POSITIONS, "archive": RAW_PAGES}
    return _stage_documents(parse, store, F.count("*"), QUARANTINED_PAGES, targets)


def _write_pages(staged_df: DataFrame, metrics: dict, store: Store) -> MergeChanges:
    loadable_df = staged_df.where("is_taken").withColumnRenamed("body", "html_content")
    changes, *_ = run_concurrently(
        store.spark,
        lambda: store.upsert_positions(position_rows(loadable_df), metrics["figures"]),
        lambda: store.upsert_raw_pages(loadable_df, metrics["archive"]),
        lambda: store.add_refused_pages(
            refused(staged_df, POSITIONS_FEED), metrics["quarantine"]
        ),
    )
    return changes


def _stage_ratios(
    validated_df: DataFrame, store: Store, start: date = date.min
) -> AbstractContextManager[_Staged]:
    """Stage accepted downloads as one row per record, and rejected ones as one row with the body."""
    is_rejected = F.col("reason").isNotNull()
    exploded_df = validated_df.select(
        *DOWNLOAD_KEY,
        "reason",
        "newest_date",
        F.when(is_rejected, F.col("body")).alias("body"),
        F.inline_outer(F.when(~is_rejected, F.col("records"))),
    )
    delivered = F.count_if(is_rejected | (F.col("row_idx") == 0))
    parse = partial(exploded_df.select, "*", _is_loadable(start))
    return _stage_documents(
        parse, store, delivered, QUARANTINED_PAYLOADS, {"figures": RATIOS}
    )


def _write_ratios(staged_df: DataFrame, metrics: dict, store: Store) -> MergeChanges:
    changes, _ = run_concurrently(
        store.spark,
        lambda: store.upsert_ratios(staged_df.where("is_taken"), metrics["figures"]),
        lambda: store.add_refused_payloads(
            refused(staged_df, RATIOS_FEED), metrics["quarantine"]
        ),
    )
    return changes


@contextmanager
def _stage_documents(
    parse: Callable[[], DataFrame],
    store: Store,
    delivered: Column,
    quarantine: TableSpec,
    targets: dict[str, TableSpec],
) -> Iterator[_Staged]:
    """Write parsed documents to a staging table and yield it with the write's observed metrics.

    The metrics are the document counts and the affected extent of each table. Any plain exports
    are imported into the target tables concurrently.
    """
    tables = {name: store.table(spec) for name, spec in targets.items()}
    is_rejected = F.col("reason").isNotNull()
    observation = Observation()
    metric_exprs = [
        delivered.alias("delivered"),
        F.count_if(is_rejected).alias("refused"),
        store.table(quarantine).extent(is_rejected).alias("quarantine"),
        *(
            table.extent(F.col("is_taken")).alias(name)
            for name, table in tables.items()
        ),
    ]
    with ExitStack() as stack:
        staged_df, *_ = run_concurrently(
            store.spark,
            lambda: stack.enter_context(
                staged(parse().observe(observation, *metric_exprs))
            ),
            *(table.adopt for table in tables.values()),
        )
        yield staged_df, observation.get


def _is_loadable(start: date) -> Column:
    start_date = F.lit(start.isoformat()).cast("date")
    return (F.col("reason").isNull() & (F.col("report_date") >= start_date)).alias(
        "is_taken"
    )


def _build_totals(feed: str, metrics: dict, changes: MergeChanges) -> Totals:
    totals = {
        "delivered": metrics["delivered"],
        "refused": metrics["refused"],
        **changes.totals,
    }
    _log.info("loaded %s: %s", feed, totals)
    return totals


def _count_pages_by_market(validated_df: DataFrame) -> DataFrame:
    is_accepted = F.col("reason").isNull()
    return (
        validated_df.select(*DOWNLOAD_KEY, "reason")
        .distinct()
        .groupBy("market_id")
        .agg(
            F.count_if(is_accepted).alias("pages_accepted"),
            F.count_if(~is_accepted).alias("pages_refused"),
            F.count_if(is_accepted & is_weekend("fetched_at")).alias("weekend_pages"),
        )
    )


def _compute_market_statuses(
    validated_df: DataFrame, expected: DataFrame | None
) -> DataFrame:
    reason = F.col("reason")
    counts = (
        validated_df.select(*DOWNLOAD_KEY, "reason")
        .distinct()
        .groupBy("market_id")
        .agg(
            F.count_if(reason.isNull()).alias("n_accepted"),
            F.count_if(reason == "stale").alias("n_stale"),
            F.count_if(reason != "stale").alias("n_malformed"),
        )
    )
    if expected is not None:
        counts = counts.join(
            expected.select("market_id").distinct(), "market_id", "full"
        ).fillna(0)
    status = (
        F.when(F.col("n_accepted") > 0, Status.UPDATED.value)
        .when((F.col("n_stale") == 0) & (F.col("n_malformed") > 0), Status.FAILED.value)
        .otherwise(Status.NOT_UPDATED_YET.value)
    )
    return counts.withColumn("status", status)
