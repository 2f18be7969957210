"""Data quality audits for issues that loads do not check: bad ratios, gaps and key conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.nets import nets_struct, retail_net
from crowdside.functions.numbers import finite_or_null
from crowdside.operators.calendar import build_trading_calendar
from crowdside.operators.documents import accepted
from crowdside.operators.position_pages import validate_pages
from crowdside.schemas import MARKET_DAY_KEY, NET_COLUMNS, POSITION_KEY, VERSION_COLUMNS


def audit_published_ratios(ratios: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return published ratios that are missing, unverifiable or inconsistent with their counts."""

    def build_comparison(measure: str) -> Column:
        computed_ratio = F.try_divide(
            100.0 * F.col(f"put_{measure}"), F.col(f"call_{measure}")
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            finite_or_null(f"pc_{measure}_ratio").alias("published"),
            computed_ratio.alias("computed"),
        )

    published = F.col("published")
    computed = F.col("computed")
    finding = (
        F.when(published.isNull() & computed.isNotNull(), "missing")
        .when(published.isNotNull() & computed.isNull(), "unverifiable")
        .when(F.abs(published - computed) > tolerance, "mismatch")
    )
    return (
        ratios.select(
            *MARKET_DAY_KEY,
            F.inline(F.array(build_comparison("volume"), build_comparison("oi"))),
        )
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
    )


def find_series_gaps(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing within each stored series, for backfilling.

    Gaps are detected from the day numbers of consecutive rows, without generating missing days.
    """
    series_key = ("table_name", "market_id", "product")
    stored_keys = positions.select(
        F.lit("positions").alias("table_name"), *POSITION_KEY
    ).union(ratios.select(F.lit("ratios"), "market_id", F.lit(""), "report_date"))
    day_window = Window.partitionBy(*series_key).orderBy("day_no")
    return (
        stored_keys.join(build_trading_calendar(stored_keys), "report_date")
        .select(
            *series_key,
            F.lag("day_after").over(day_window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(day_window) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .where(F.col("n_days") > 0)
    )


def compare_with_archive(
    raw_pages: DataFrame,
    positions: DataFrame,
    products: DataFrame,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Reparse the archived pages and return the rows that do not match ``positions``.

    ``finding`` is ``missing`` if no row is stored, ``outdated`` if the page is newer than the
    stored row, and ``conflict`` otherwise. Output rows contain the page's nets and version.
    ``shifts`` must match those used when the pages were loaded.
    """
    pages = raw_pages.withColumnsRenamed(
        {"html_content": "body", "report_date": "archived_date"}
    )
    parsed = accepted(
        validate_pages(pages, products, force=True, shifts=shifts)
    ).select(
        "market_id",
        F.col("archived_date").alias("report_date"),
        *VERSION_COLUMNS,
        F.inline("records"),
    )
    stored = positions.select(
        *POSITION_KEY,
        nets_struct().alias("stored_nets"),
        F.struct(*VERSION_COLUMNS).alias("stored_version"),
    )
    finding = (
        F.when(F.col("stored_nets").isNull(), "missing")
        .when(F.struct(*VERSION_COLUMNS) > F.col("stored_version"), "outdated")
        .otherwise("conflict")
    )
    return (
        parsed.join(stored, list(POSITION_KEY), "left")
        .where(~nets_struct().eqNullSafe(F.col("stored_nets")))
        .select(
            *POSITION_KEY,
            *NET_COLUMNS,
            "retail_net",
            retail_net(F.col("stored_nets")).alias("stored_retail_net"),
            finding.alias("finding"),
            *VERSION_COLUMNS,
        )
    )
