"""Look up the latest rows of the stored tables.

Spark keeps only the top rows of each market before the shuffle, so a lookup shuffles a few rows
per task however skewed the table is by market. Passing a ``market_id`` restricts a lookup to that
market, and the filter is pushed down to the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.nets import retail_net
from crowdside.functions.numbers import finite_or_null
from crowdside.operators.merge import without_nan
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.operators.timeline import Timeline, apply_over_timelines
from crowdside.schemas import (
    FIGURE_COLUMNS,
    MARKET_DAY_KEY,
    NET_COLUMNS,
    POSITION_KEY,
    SERIES_KEY,
    TableSpec,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def filter_by_market(df: DataFrame, market_id: int | None) -> DataFrame:
    """Filter to one market, or return all rows if ``market_id`` is ``None``."""
    return df if market_id is None else df.where(F.col("market_id") == market_id)


def latest_ratios(
    ratios: DataFrame, count: int | None = 5, market_id: int | None = None
) -> DataFrame:
    """Return the latest ``count`` put/call rows per market, ranked from 1; ``None`` returns all."""
    ranked_df = _top_n_per_market(
        filter_by_market(ratios, market_id).select(*MARKET_DAY_KEY, *FIGURE_COLUMNS),
        count,
    )
    return without_nan(ranked_df).select("row_rank", *MARKET_DAY_KEY, *FIGURE_COLUMNS)


def latest_positions(
    positions: DataFrame,
    product: str | None = None,
    count: int | None = 1,
    market_id: int | None = None,
) -> DataFrame:
    """Return the latest ``count`` rows per market, for ``product`` or across all products."""
    df = filter_by_market(positions, market_id)
    df = df.where(F.col("product") == product) if product else df
    return _top_n_per_market(
        df.select(*POSITION_KEY, *NET_COLUMNS), count, "product"
    ).select(
        F.lit(product or "").alias("product_filter"),
        "row_rank",
        *POSITION_KEY,
        *NET_COLUMNS,
        retail_net().alias("retail_net"),
    )


def latest_per_product(
    positions: DataFrame, products: DataFrame, market_id: int | None = None
) -> DataFrame:
    """Return the latest row for each tracked product in each market."""
    agg_exprs = (
        F.max_by(name, "report_date").alias(name)
        for name in ("report_date", *NET_COLUMNS)
    )
    latest_df = (
        filter_by_market(positions, market_id).groupBy(*SERIES_KEY).agg(*agg_exprs)
    )
    tracked_df = latest_df.join(products, "product", "left_semi")
    return tracked_df.select(
        *POSITION_KEY, *NET_COLUMNS, retail_net().alias("retail_net")
    )


def lookup_raw_page(
    raw_pages: DataFrame, report_date: date | None = None, market_id: int | None = None
) -> DataFrame:
    """Return each market's archived page for ``report_date``, or its latest page by default.

    The latest dates are computed from the key columns, and pages are read only for those dates.
    """
    raw_pages = filter_by_market(raw_pages, market_id)
    if report_date is not None:
        return raw_pages.where(F.col("report_date") == F.lit(report_date))
    latest_df = raw_pages.groupBy("market_id").agg(
        F.max("report_date").alias("report_date")
    )
    market_count_by_date = dict(
        latest_df.groupBy(F.col("report_date").cast("string")).count().collect()
    )
    latest_dates = [F.lit(day).cast("date") for day in market_count_by_date]
    pages_df = raw_pages.where(F.col("report_date").isin(latest_dates))
    return join_broadcast_or_salted(
        pages_df, latest_df, MARKET_DAY_KEY, sum(market_count_by_date.values())
    )


def preview_table(df: DataFrame, table: TableSpec, count: int = 5) -> DataFrame:
    """Return a table's latest ``count`` rows across markets, with ``row_rank`` and ``row_json``."""
    sort_cols = [F.desc(table.dated_by)] if table.dated_by else []
    sort_cols += [key for key in table.keys if key != table.dated_by]
    # orderBy followed by limit yields a single sorted partition, so the ids can serve as ranks.
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    top_df = df.orderBy(*sort_cols).limit(_validate_count(count))
    return top_df.withColumns({"row_json": row_json(df), "row_rank": rank})


def row_json(df: DataFrame) -> Column:
    """Serialize all columns to JSON, with ISO 8601 UTC timestamps and non-finite numbers as null."""
    fields = [
        finite_or_null(name).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def _top_n_per_market(
    df: DataFrame, count: int | None, *tie_breakers: str
) -> DataFrame:
    """Return the latest ``count`` rows per market, with ``row_rank`` 1 for the most recent."""
    in_top_n = (
        F.lit(True) if count is None else F.col("row_rank") <= _validate_count(count)
    )
    top_k_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count is not None and count <= top_k_limit:
        window = Window.partitionBy("market_id").orderBy(
            F.desc("report_date"), *tie_breakers
        )
        return df.withColumn("row_rank", F.row_number().over(window)).where(in_top_n)

    # Above the window group limit threshold, Spark would sort each market in full.
    def add_rank(market_df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_sum(market_df, row_rank=F.lit(1))

    with_age_df = df.withColumn("age", -F.unix_date("report_date"))
    ranked_df = apply_over_timelines(
        with_age_df, ["market_id"], ["age", *tie_breakers], add_rank
    ).where(in_top_n)
    return ranked_df.withColumn("row_rank", F.col("row_rank").cast("int"))


def _validate_count(count: int) -> int:
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    return count
