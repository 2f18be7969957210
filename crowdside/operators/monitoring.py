"""Monitor collectors and markets: rejections, publication delays, redundant polls, layout drift.

Each document is reduced to a validation result, a width or a digest in the task that reads it,
so document bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import let, with_non_inlined_column
from crowdside.functions.clock import (
    PUBLICATION_SECOND_OF_DAY,
    local_day,
    second_of_day,
)
from crowdside.functions.text import utf8_length
from crowdside.operators.documents import (
    DOWNLOAD_KEY,
    POSITIONS_FEED,
    RATIOS_FEED,
    deduplicate_downloads,
)
from crowdside.operators.edit_distance import suggest_products
from crowdside.operators.page_layout import STANDARD_LAYOUT, PageLayout
from crowdside.operators.position_pages import (
    validate_pages,
    read_data_rows,
    read_labels,
)
from crowdside.operators.ratio_payloads import validate_payloads
from crowdside.operators.timeline import Timeline, apply_over_timelines
from crowdside.schemas import VERSION_COLUMNS
from crowdside.sources.scratch import checkpoint


def ingest_health_daily(
    pages: DataFrame, payloads: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate documents, markets, bytes and daily share by feed, fetch day and outcome."""
    documents_df = _union_feeds(
        validate_pages(pages, products),
        validate_payloads(payloads),
        "payload_id",
        "market_id",
        local_day("fetched_at").alias("fetch_day"),
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        utf8_length("body").alias("n_bytes"),
    )
    day_total = F.sum("n_documents").over(Window.partitionBy("feed", "fetch_day"))
    return (
        documents_df.distinct()
        .groupBy("feed", "fetch_day", "outcome")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_distinct("market_id").alias("n_markets"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .withColumn("day_share", F.col("n_documents") / day_total)
    )


def publication_delay(payloads: DataFrame) -> DataFrame:
    """Report when fresh ratios first arrived, and the rejections before that, per market and day."""
    keys = ("market_id", "fetch_day")
    dated_df = payloads.withColumn("fetch_day", local_day("fetched_at"))
    attempts_df = validate_payloads(dated_df).select(*keys, *VERSION_COLUMNS, "reason")
    reason = F.col("reason")
    is_before_arrival = ~F.col("has_arrived")

    def mark_arrival(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_max(df, has_arrived=reason.isNull())

    return (
        apply_over_timelines(
            attempts_df, keys, VERSION_COLUMNS, mark_arrival, sized_by=dated_df
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_attempts"),
            F.min(F.when(reason.isNull(), F.col("fetched_at"))).alias(
                "first_accepted_at"
            ),
            F.count_if(is_before_arrival & (reason == "stale")).alias("stale_before"),
            F.count_if(is_before_arrival & (reason != "stale")).alias(
                "malformed_before"
            ),
        )
        .withColumn(
            "delay_seconds",
            second_of_day("first_accepted_at") - PUBLICATION_SECOND_OF_DAY,
        )
    )


def unchanged_downloads(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count downloads identical to the previous one, and their bytes, per feed and market."""
    keys = ("feed", "market_id")
    digest = F.unhex(F.sha2(F.coalesce("body", F.lit("")), 256))
    downloads_df = _union_feeds(
        pages,
        payloads,
        *DOWNLOAD_KEY,
        digest.alias("digest"),
        utf8_length("body").alias("n_bytes"),
    )

    def with_previous(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df, "before", F.struct("digest"))

    is_unchanged = F.col("before.digest") == F.col("digest")
    return (
        apply_over_timelines(
            downloads_df, keys, VERSION_COLUMNS, with_previous, sized_by=downloads_df
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_downloads"),
            F.count_if(is_unchanged).alias("n_unchanged"),
            F.sum("n_bytes").alias("total_bytes"),
            F.sum(F.when(is_unchanged, F.col("n_bytes")).otherwise(0)).alias(
                "unchanged_bytes"
            ),
        )
    )


def page_layout_drift(
    pages: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Find pages whose most common value-cell count per row differs from the market's previous page.

    Nets are read by index, so a narrower page reads as zeros and a wider one may be misread.
    """
    row_widths = F.transform("data_rows", lambda row: layout.width(row))
    widths_df = with_non_inlined_column(
        read_data_rows(pages, layout), "width", let(row_widths, _array_mode)
    )
    widths_df = widths_df.where(F.col("width").isNotNull()).select(
        *DOWNLOAD_KEY, "width"
    )

    def with_previous(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df, "before", F.struct("payload_id", "width"))

    return (
        apply_over_timelines(
            widths_df, ["market_id"], VERSION_COLUMNS, with_previous, sized_by=pages
        )
        .where(F.col("width") != F.col("before.width"))
        .select(
            *DOWNLOAD_KEY,
            "width",
            F.col("before.payload_id").alias("previous_payload_id"),
            F.col("before.width").alias("previous_width"),
            (F.col("width") <= layout.net_index).alias("reads_as_zero"),
        )
    )


def find_untracked_products(
    pages: DataFrame, products: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Find page labels missing from the product dictionary: new listings or renamed products."""
    labels = F.array_remove(F.array_distinct(F.array_compact("labels")), "")
    labelled_df = read_labels(read_data_rows(pages, layout), layout)
    return (
        deduplicate_downloads(labelled_df.select(*DOWNLOAD_KEY, labels.alias("labels")))
        .select(*DOWNLOAD_KEY, F.explode("labels").alias("label"))
        .groupBy("label", "market_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .groupBy("label")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.count("*").alias("n_markets"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .join(products, F.col("label") == F.col("product_name"), "left_anti")
    )


def suggest_label_products(
    pages: DataFrame, products: DataFrame, max_share: float = 0.5
) -> DataFrame:
    """Suggest the most likely product for each untracked label. Suggestions are not applied."""
    labels_df = checkpoint(
        find_untracked_products(pages, products).select("label", "n_pages")
    )
    return suggest_products(labels_df, products, max_share)


def _union_feeds(
    pages: DataFrame, payloads: DataFrame, *columns: Column | str
) -> DataFrame:
    return pages.select(F.lit(POSITIONS_FEED).alias("feed"), *columns).union(
        payloads.select(F.lit(RATIOS_FEED).alias("feed"), *columns)
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent array element (the largest on a tie), or null for an empty array."""

    def count_occurrences(value: Column) -> Column:
        count = F.size(values) - F.size(F.array_remove(values, value))
        return F.struct(count.alias("count"), value.alias("value"))

    return F.array_max(F.transform(F.array_distinct(values), count_occurrences))[
        "value"
    ]
