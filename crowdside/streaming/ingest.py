"""Streaming position and ratio loads. Stored tables are the only state, so replays are safe."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdside.operators.documents import POSITIONS_FEED, RATIOS_FEED
from crowdside.plans.loads import load_both_feeds, load_pages, load_payloads
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.landing import decode_payloads, parse_landing_paths
from crowdside.sources.store import Store
from crowdside.streaming.runner import Run, with_cached_batch


def stream_positions(
    inbox: str,
    store: Store,
    products: DataFrame,
    run: Run,
    shifts: DataFrame | None = None,
) -> StreamingQuery:
    """Load incoming pages into the positions, page archive and quarantine tables."""

    def load_batch(pages: DataFrame) -> None:
        load_pages(repartition_for_parsing(pages), store, products, shifts=shifts)

    return run.start(run.read(store.spark, inbox, "position_pages"), load_batch)


def stream_ratios(inbox: str, store: Store, run: Run) -> StreamingQuery:
    """Update the ratios and quarantine tables. Staleness is based on each download's fetch time."""
    payloads = run.read(store.spark, inbox, "ratio_payloads")
    return run.start(
        payloads,
        lambda batch_df: load_payloads(repartition_for_parsing(batch_df), store),
    )


def stream_landing(
    landing_dir: str,
    store: Store,
    products: DataFrame,
    run: Run,
    since: date | None = None,
    shifts: DataFrame | None = None,
) -> StreamingQuery:
    """Load positions and ratios from the raw files in a landing folder's collector manifests.

    Each batch reads the new manifests instead of listing files, so its cost depends only on new
    data. Files for days before ``since`` are not opened.
    """

    def load_batch(files: DataFrame) -> None:
        feed_dfs = (
            files.where(F.col("feed") == feed) for feed in (POSITIONS_FEED, RATIOS_FEED)
        )
        load_both_feeds(*map(decode_payloads, feed_dfs), store, products, shifts)

    files = parse_landing_paths(
        run.read_arrivals(store.spark, landing_dir, since), "raw_bytes"
    )
    return run.start_arrivals(files, with_cached_batch(load_batch))
